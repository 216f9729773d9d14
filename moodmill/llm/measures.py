"""Exact full-text statistics used by the quality filters."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from moodmill.llm import arrays, batches
from moodmill.llm.texts import Texts, Words

REPEAT_WINDOW = 3

_NON_ASCII = bytes(range(0xC0, 0x100))
# Characters are counted by the leading byte of their UTF-8 encoding.
_FIRST_BYTES = {
    "word_chars": bytes(range(0x80)).translate(None, string.whitespace.encode())
    + _NON_ASCII,
    "n_symbols": b"#*$%&|<>",
    "n_letters": string.ascii_letters.encode() + _NON_ASCII,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
    "n_stops": b".?!",
}
COUNT_COLUMNS = (
    "n_words",
    *_FIRST_BYTES,
    "n_lines",
    "n_dup_lines",
    "n_distinct_words",
    "n_repeat_words",
)
SCHEMA = ", ".join(f"{name} long" for name in COUNT_COLUMNS)


def with_counts(docs: DataFrame) -> DataFrame:
    """Add the ``COUNT_COLUMNS``, which are all 0 for null or empty text.

    ``word_chars`` counts the code points in words, and ``n_letters`` treats every non-ASCII
    character as a letter. ``n_lines`` counts the non-blank lines, and ``n_dup_lines`` counts those
    that duplicate an earlier line. ``n_repeat_words`` counts the words in any three-word window that
    occurs more than once in the text, including its first occurrence.
    """
    return batches.with_arrow_columns(docs, ["text"], SCHEMA, count)


def count(column: pa.Array) -> list[np.ndarray]:
    """Compute the ``COUNT_COLUMNS`` for one batch of texts."""
    texts = Texts.of(column)
    words = texts.words()
    bin_indices = (
        np.repeat(np.arange(len(texts)) * 256, np.diff(texts.offsets)) + texts.data
    )
    histograms = np.bincount(bin_indices, minlength=256 * len(texts)).reshape(-1, 256)
    char_counts = [
        histograms[:, list(first_bytes)].sum(axis=1)
        for first_bytes in _FIRST_BYTES.values()
    ]
    return [
        np.diff(words.offsets),
        *char_counts,
        *_line_counts(texts, words),
        *_word_counts(words),
    ]


def _line_counts(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    lines = texts.lines()
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    is_duplicate = ~_is_first_occurrence(_factorize_per_text(lines))
    return arrays.sums(has_words, lines.offsets), arrays.sums(
        has_words & is_duplicate, lines.offsets
    )


def _word_counts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    codes = _factorize_per_text(words)
    starts = arrays.window_starts(words.offsets, REPEAT_WINDOW)
    windows = codes[starts]
    # Extend the windows one word at a time, pruning those that are already unique.
    for position in range(1, REPEAT_WINDOW):
        windows, _ = arrays.factorize(windows * len(words) + codes[starts + position])
        is_repeated = np.bincount(windows)[windows] > 1
        starts = starts[is_repeated]
        windows = windows[is_repeated]
    in_repeat = arrays.covered(starts, starts + REPEAT_WINDOW, len(words))
    return arrays.sums(_is_first_occurrence(codes), words.offsets), arrays.sums(
        in_repeat, words.offsets
    )


def _factorize_per_text(tokens: Words) -> np.ndarray:
    """Assign an integer code to each distinct (text, token) pair, in order of first appearance."""
    codes, distinct = arrays.factorize(tokens.column())
    return arrays.factorize(arrays.segment_ids(tokens.offsets) * len(distinct) + codes)[
        0
    ]


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
