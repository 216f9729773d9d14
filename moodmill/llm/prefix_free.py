"""Removes byte strings that occur in an earlier document, by suffix sorting with prefix-free parsing.

A trigger is a short string whose rolling hash is low. Triggers split a text into phrases that
overlap by one trigger. The distinct phrases are the dictionary, and the text as a sequence of them
is the parse. No phrase suffix that is longer than a trigger is a prefix of another, so a suffix of
the text is ordered by the rest of its phrase, found in the suffix array of the dictionary, and
then by the phrases that follow, found in the suffix array of the parse. Repetitive text has a
small dictionary and a short parse. See Boucher et al., "Prefix-free parsing for building big
BWTs" (2019).

Only the first ``window`` bytes of a suffix matter here, so buckets can be sorted independently:
suffixes that share this prefix end their phrase at the same offset, with the same surrounding bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from moodmill.llm import arrays, batches, repeats
from moodmill.llm.texts import Texts


@dataclass(frozen=True)
class PrefixFreeParsing:
    """Deduplication scheme for windows of ``window`` bytes. One in ``period`` strings of ``trigger`` bytes is a trigger."""

    window: int = 50
    trigger: int = 8
    period: int = 12

    def __post_init__(self) -> None:
        if not 1 <= self.trigger <= self.window or self.period < 2:
            raise ValueError(
                "trigger must be between 1 and window, and period at least 2"
            )

    @property
    def runs_per_byte(self) -> float:
        """Estimated runs per byte: up to two per phrase, plus one for each window without a trigger."""
        return 2 / self.period + (1 - 1 / self.period) ** (
            self.window - self.trigger + 1
        )

    def units(self, texts: Texts) -> Texts:
        """Return the texts unchanged, since windows consist of bytes."""
        return texts

    def runs(self, units: Texts) -> repeats.WindowRuns:
        """Parse the texts, and bucket the suffixes of each phrase by bytes common to all their windows.

        Short phrase suffixes are keyed by the start of the following parse suffix, and longer ones by
        the end of their phrase. Those longer than a window are keyed by their own prefix.
        """
        hashes = self._rolling_hashes(units.data)
        triggers = self._triggers(hashes)
        rows = arrays.segment_ids_at(units.offsets, triggers)
        min_starts = np.maximum(np.append(-1, triggers)[:-1] + 1, units.offsets[rows])
        max_starts = units.offsets[rows + 1] - self.window
        max_trigger_offset = self.window - self.trigger

        runs = []
        for min_offset, max_offset in (0, max_trigger_offset // 2), (
            max_trigger_offset // 2 + 1,
            max_trigger_offset,
        ):
            starts = np.maximum(min_starts, triggers - max_offset)
            counts = np.minimum(max_starts, triggers - min_offset) - starts + 1
            nonempty = np.flatnonzero(counts > 0)
            bucket_keys = self._hash(
                hashes,
                triggers[nonempty] - min_offset,
                self.window - max_offset + min_offset,
            )
            runs.append(
                repeats.WindowRuns(starts[nonempty], counts[nonempty], bucket_keys)
            )

        gap_starts = np.append(-1, triggers) + 1
        gap_lengths = (
            np.append(triggers - max_trigger_offset, len(units.data)) - gap_starts
        )
        inner_starts = arrays.concat_ranges(
            gap_starts[gap_lengths > 0], gap_lengths[gap_lengths > 0]
        )
        inner_starts = inner_starts[
            inner_starts + self.window
            <= units.offsets[arrays.segment_ids_at(units.offsets, inner_starts) + 1]
        ]
        runs.append(
            repeats.WindowRuns(
                inner_starts,
                np.ones_like(inner_starts),
                self._hash(hashes, inner_starts, self.window),
            )
        )
        return repeats.WindowRuns(*map(np.concatenate, zip(*runs)))

    def classes(self, units: Texts) -> np.ndarray:
        """Assign each window an equivalence class id by comparing adjacent windows in suffix order."""
        starts = arrays.window_starts(units.offsets, self.window)
        order = self.suffix_order(units, starts)
        windows = sliding_window_view(units.data, self.window)[starts[order]]
        classes = np.empty(len(starts), np.int64)
        classes[order] = arrays.segment_ids(
            arrays.run_offsets(windows.view(f"V{self.window}").ravel())
        )
        return classes

    def suffix_order(self, texts: Texts, positions: np.ndarray) -> np.ndarray:
        """Return the permutation that sorts the given positions by the suffix starting at each."""
        triggers = self._triggers(self._rolling_hashes(texts.data))
        fits_in_text = (
            triggers + self.trigger
            <= texts.offsets[arrays.segment_ids_at(texts.offsets, triggers) + 1]
        )
        is_phrase_start = np.zeros(len(texts.data) + 1, bool)
        is_phrase_start[triggers[fits_in_text]] = is_phrase_start[texts.offsets] = True
        bounds = np.flatnonzero(is_phrase_start)
        has_next = ~arrays.is_in(bounds[1:], texts.offsets)
        phrases = texts.stretches(
            bounds[:-1], np.diff(bounds) + self.trigger * has_next
        )
        parse, distinct = arrays.factorize(phrases.column())
        dictionary = Texts.of(distinct)

        phrase_indices = arrays.segment_ids_at(bounds, positions)
        dictionary_positions = (
            dictionary.offsets[parse[phrase_indices]]
            + positions
            - bounds[phrase_indices]
        )
        dictionary_ranks = _dictionary_suffix_ranks(dictionary, dictionary_positions)
        next_indices = np.where(has_next, np.arange(len(parse)) + 1, len(parse))
        parse_ranks = _parse_suffix_ranks(
            dictionary_ranks[dictionary.offsets[parse]], next_indices
        )
        return np.argsort(
            dictionary_ranks[dictionary_positions] * len(parse_ranks)
            + parse_ranks[next_indices[phrase_indices]]
        )

    def _rolling_hashes(self, data: np.ndarray) -> np.ndarray:
        """Hash the ``trigger`` bytes at each position. Eight-byte triggers are read as uint64 in a single pass."""
        if self.trigger != 8 or len(data) < 8:
            return arrays.rolling_hashes(data, self.trigger)
        return np.ndarray(len(data) - 7, "<u8", data, strides=1) * np.uint64(
            arrays.GOLDEN_RATIO_64
        )

    def _triggers(self, hashes: np.ndarray) -> np.ndarray:
        return np.flatnonzero(hashes < 2**64 // self.period)

    def _hash(self, hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        """Hash substrings of ``length`` bytes by combining the rolling hashes that cover them."""
        combined = hashes[starts + length - self.trigger]
        for offset in range(0, length - self.trigger, self.trigger):
            combined ^= combined >> 29
            combined *= arrays.GOLDEN_RATIO_64
            combined += hashes[starts + offset]
        return arrays.mix64(combined).view(np.int64)


def _dictionary_suffix_ranks(dictionary: Texts, positions: np.ndarray) -> np.ndarray:
    """Compute the dictionary's inverse suffix array for whole phrases and the suffixes at ``positions``.

    Ranks start at 1, and equal suffixes of different phrases have the same rank.
    """
    ranks = np.zeros(len(dictionary.data), np.int64)
    ranks[positions] = ranks[dictionary.offsets[:-1]] = 1
    starts = np.flatnonzero(ranks)
    ends = dictionary.offsets[arrays.segment_ids_at(dictionary.offsets, starts) + 1]
    suffixes = dictionary.stretches(starts, ends - starts).column()
    ranks[starts] = pc.rank(suffixes, tiebreaker="dense").to_numpy()
    return ranks


def _parse_suffix_ranks(symbols: np.ndarray, next_indices: np.ndarray) -> np.ndarray:
    """Compute the parse's inverse suffix array by prefix doubling. An extra last entry ranks the empty suffix."""
    end = len(symbols)
    ranks = np.append(symbols, 0)
    successors = np.append(next_indices, end)
    while True:
        ranks = np.unique(
            ranks * (ranks.max() + 1) + ranks[successors], return_inverse=True
        )[1]
        successors = successors[successors]
        if ranks.max() == end or successors.min() == end:
            return ranks


def remove_repeated_bytes(
    docs: DataFrame,
    scheme: PrefixFreeParsing = PrefixFreeParsing(),
    max_bucket_pieces: int = repeats.MAX_BUCKET_PIECES,
) -> DataFrame:
    """Remove each UTF-8 byte in a window that also occurs in a document with a smaller ``doc_id``.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (half-open, in bytes) and ``kept_bytes``, which
    is binary because a span may end inside a character. Windows are matched against the original input.

    Null text is treated as empty, and text shorter than a window is unchanged. Repeats within a
    document or between rows with the same id are kept. Rows with a null id are excluded from matching.
    Buckets of more than ``max_bucket_pieces`` phrases are split, which does not affect the result.
    """
    spans_col = batches.unique_column_name(docs, "repeats")
    annotated_df = repeats.with_repeated_spans(
        docs, scheme, spans_col, max_bucket_pieces
    )
    schema = f"n_bytes long, n_removed long, removed_spans {repeats.SPAN_LIST}, kept_bytes binary"
    return batches.with_arrow_columns(
        annotated_df, ["text", spans_col], schema, _remove_repeated_spans
    ).drop(spans_col)


def _remove_repeated_spans(column: pa.Array, found: pa.StructArray) -> list:
    texts = Texts.of(column)
    starts, ends = repeats.merge_spans(found, texts.offsets)
    return [
        *repeats.span_columns(starts, ends, texts.offsets),
        texts.without(starts, ends).column(),
    ]
