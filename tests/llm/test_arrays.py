"""Test the array and batch helpers against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from moodmill.llm import arrays, batches
from moodmill.llm.texts import Texts
from tests.llm.corpus import words

examples = settings(deadline=None, database=None, derandomize=True)
texts = st.lists(st.none() | st.text("aB é\n\t\x0b\x1c 😀", max_size=12), max_size=6)


@examples
@given(texts)
def test_words_and_shingles_respect_text_boundaries(input_texts):
    tokens = Texts.of(pa.array(["skipped", *input_texts], pa.string())[1:]).words()
    word_lists = arrays.to_list_array(tokens.column(), tokens.offsets).to_pylist()
    assert word_lists == [
        [word.encode() for word in words(text)] for text in input_texts
    ]
    starts, lengths, offsets = tokens.shingles(2)
    shingles = arrays.to_list_array(
        tokens.stretches(starts, lengths).column(), offsets
    ).to_pylist()
    assert shingles == [
        list(map(b" ".join, zip(doc_words, doc_words[1:]))) or doc_words
        for doc_words in word_lists
    ]


@examples
@given(st.lists(st.integers(0, 2**64 - 1), max_size=30), st.integers(1, 13))
def test_sliding_windows(values, width):
    windows = [
        values[start : start + width] for start in range(len(values) - width + 1)
    ]
    input_array = np.array(values, np.uint64)
    assert arrays.sliding_minima(input_array, width).tolist() == list(map(min, windows))
    polynomials = [
        sum(
            value * arrays.GOLDEN_RATIO_64 ** (width - i)
            for i, value in enumerate(window)
        )
        for window in windows
    ]
    assert arrays.rolling_hashes(input_array, width).tolist() == [
        value % 2**64 for value in polynomials
    ]


@examples
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(0, 10)), max_size=8))
def test_coverage_mask_handles_nested_and_overlapping_ranges(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    expected = [
        any(start <= i < start + length for start, length in spans) for i in range(30)
    ]
    assert arrays.covered(starts, starts + lengths, 30).tolist() == expected


def test_split_batches_isolates_oversized_text():
    batch = pa.record_batch({"text": ["ab", None, "cd", "x" * 50, "e"]})
    assert [len(chunk) for chunk in batches.split_batches([batch], "text", 4)] == [
        3,
        1,
        1,
    ]


def test_map_groups_reassembles_groups_across_batches(spark):
    def count_by_key(batch):
        yield pa.record_batch(
            list(np.unique(batch["key"].to_numpy(), return_counts=True)),
            names=["key", "n"],
        )

    df = spark.range(70_000).selectExpr("if(id < 25000, -1, id % 9) AS key")
    actual = batches.map_groups(
        df, "key", count_by_key, "key long, n long", 100
    ).collect()
    assert sorted(actual) == [(-1, 25_000), *((key, 5_000) for key in range(9))]
