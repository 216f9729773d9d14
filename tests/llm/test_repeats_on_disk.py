"""Test that substring deduplication uses little disk space and that multi-pass runs give the same result."""

import numpy as np
import pyarrow as pa

from moodmill.llm import prefix_free, repeats, screening
from tests.llm.corpus import documents, generate_text
from tests.llm.test_repeats import expected_removals


def partition_into_blocks(keys, doc_ids, n_partitions):
    blocks = pa.concat_batches(
        screening._partition_chunk(
            pa.record_batch({"key": keys, "doc_id": doc_ids}), n_partitions
        )
    )
    entries = screening._decode_blocks(blocks).to_pydict()
    assert sorted(zip(entries["key"], entries["doc_id"])) == sorted(
        zip(keys.tolist(), doc_ids.tolist())
    )
    return blocks


def test_block_encoding_is_compact_without_repeated_doc_ids():
    keys = np.random.default_rng(1).integers(1000 << 32, size=200_000)
    assert partition_into_blocks(
        keys, 10**15 + np.arange(len(keys)) // 100, 1000
    ).nbytes < 5.5 * len(keys)


def test_blocks_round_trip_extreme_keys_and_ids():
    extremes = np.array([2**63 - 1, -(2**63), 0, -1, 5, 2**63 - 2])
    for n_partitions in (1, 3):
        partition_into_blocks(extremes, extremes[::-1].copy(), n_partitions)


def test_multi_pass_deduplication_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_MIN_WAVE_BYTES", 1)
    monkeypatch.setattr(repeats, "_PIECES_PER_PARCEL", 7)
    rows = [
        (
            seed,
            f"{generate_text(seed, 150)} {generate_text(f'passage {seed % 10}', 50)}",
        )
        for seed in range(20)
    ]
    actual = (
        prefix_free.remove_repeated_bytes(documents(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    expected = [spans for _, spans, _ in expected_removals(rows, str.encode, 50)]
    assert [list(map(tuple, row.removed_spans)) for row in actual] == expected
    assert sum(map(bool, expected)) == 10
