"""Test shared-key filtering within a single partition against a dictionary-based reference."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from moodmill.llm.screening import filter_shared_entries

SCHEMA = pa.schema({"doc_id": pa.int64(), "key": pa.int64(), "crowded": pa.bool_()})
ENTRIES = st.lists(
    st.tuples(
        st.integers(0, 5), st.integers(-3, 3), st.sampled_from([False] * 9 + [True])
    ),
    max_size=40,
)


@settings(deadline=None)
@given(ENTRIES, st.integers(1, 6), st.integers(1, 50))
def test_result_is_independent_of_chunk_size(entries, hot_key_threshold, chunk_size):
    doc_ids_by_key = defaultdict(list)
    for doc_id, key, _ in entries:
        doc_ids_by_key[key].append(doc_id)
    hot_keys = {
        key
        for _, key, is_hot in entries
        if is_hot or len(doc_ids_by_key[key]) > hot_key_threshold
    }
    expected = {
        (doc_id, key, key in hot_keys)
        for doc_id, key, _ in entries
        if len(set(doc_ids_by_key[key])) > 1
    }

    batches = (
        pa.record_batch([[value] for value in entry], schema=SCHEMA)
        for entry in entries
    )
    assert {
        tuple(row.values())
        for batch in filter_shared_entries(batches, hot_key_threshold, chunk_size)
        for row in batch.to_pylist()
    } == expected


def test_hot_key_rows_are_streamed_with_bounded_buffering():
    emitted_ids, buffer_sizes = set(), []

    def generate_batches():
        for start in range(0, 10_000, 20):
            buffer_sizes.append(start - len(emitted_ids))
            yield pa.record_batch(
                [np.arange(start, start + 20), np.full(20, 7), np.zeros(20, bool)],
                schema=SCHEMA,
            )

    for batch in filter_shared_entries(generate_batches(), crowd=50, step=100):
        emitted_ids.update(batch["doc_id"].to_pylist())
    assert emitted_ids == set(range(10_000))
    assert max(buffer_sizes) <= 200
