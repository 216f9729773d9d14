"""Removes passages that appear verbatim in an earlier document, using super-k-mer partitioning.

This adapts k-mer counting from genomics, with words in place of bases. A window's minimiser is its
word n-gram with the lowest hash. Identical windows have the same minimiser, as do most adjacent
windows. Adjacent windows are shuffled to their minimiser's bucket as one string, a super-k-mer,
rather than individually. Sorting the windows in each bucket then groups the duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, when

from moodmill.llm import arrays, batches, repeats
from moodmill.llm.texts import Texts, Words

_BYTES_PER_WORD = 5


@dataclass(frozen=True)
class SuperKmers:
    """A scheme that buckets windows of ``window`` words by their minimiser of ``minimiser`` words."""

    window: int = 50
    minimiser: int = 12

    def __post_init__(self) -> None:
        if not 1 <= self.minimiser <= self.window:
            raise ValueError("minimiser must be between 1 and window")

    @property
    def runs_per_byte(self) -> float:
        """The expected density of random minimisers."""
        return 2 / (self.window - self.minimiser + 2) / _BYTES_PER_WORD

    def units(self, texts: Texts) -> Words:
        """Split texts into words, the units that make up a window."""
        return texts.words()

    def runs(self, units: Words) -> repeats.WindowRuns:
        """Return the super-k-mers, splitting overlong runs from periodic text, whose minimiser never changes."""
        ngrams_per_window = self.window - self.minimiser + 1
        ngram_hashes = arrays.rolling_hashes(units.hashes(), self.minimiser)
        starts = arrays.window_starts(units.offsets, self.window)
        minimisers = arrays.sliding_minima(ngram_hashes, ngrams_per_window)[starts]
        text_ids = arrays.segment_ids(
            arrays.lengths_to_offsets(arrays.window_counts(units.offsets, self.window))
        )
        run_lengths = np.diff(arrays.run_offsets(minimisers, text_ids))
        run_starts = np.flatnonzero(
            arrays.concat_ranges(np.zeros_like(run_lengths), run_lengths)
            % ngrams_per_window
            == 0
        )
        buckets = arrays.mix64(minimisers[run_starts]).view(np.int64)
        return repeats.WindowRuns(
            starts[run_starts], np.diff(run_starts, append=len(starts)), buckets
        )

    def classes(self, units: Words) -> np.ndarray:
        """Return each window's equivalence class. Sorting by word codes rather than hashes makes this exact."""
        codes, vocab = arrays.factorize(units.column())
        codes = codes.astype(np.min_scalar_type(len(vocab)))
        windows = sliding_window_view(codes, self.window)[
            arrays.window_starts(units.offsets, self.window)
        ]
        return np.unique(
            windows.view(f"V{self.window * codes.itemsize}").ravel(),
            return_inverse=True,
        )[1]


def remove_repeated_passages(
    docs: DataFrame,
    scheme: SuperKmers = SuperKmers(),
    max_bucket_pieces: int = repeats.MAX_BUCKET_PIECES,
) -> DataFrame:
    """Remove every word in a window that also occurs in a document with a smaller ``doc_id``.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (half-open word ranges) and ``kept_text``, which
    preserves the remaining words and their spacing. Windows are matched against the original input.

    Null texts and texts shorter than a window are unchanged. Duplicates within a document or between
    rows with the same id are kept. Rows with a null id are excluded from matching on both sides.
    Buckets with more than ``max_bucket_pieces`` super-k-mers are split without affecting the result.
    """
    spans_col = batches.unique_column_name(docs, "repeats")
    annotated_df = repeats.with_repeated_spans(
        docs, scheme, spans_col, max_bucket_pieces
    )
    schema = f"n_words long, n_removed long, removed_spans {repeats.SPAN_LIST}, kept_text string"
    return batches.with_arrow_columns(
        annotated_df, ["text", spans_col], schema, _remove_repeated_spans
    ).drop(spans_col)


def without_repeated_passages(
    docs: DataFrame, scheme: SuperKmers = SuperKmers(), length_column: str | None = None
) -> DataFrame:
    """Apply :func:`remove_repeated_passages` to ``text``, returning the same columns as the input.

    Documents that have all their words removed are dropped. If ``length_column`` is present, it is
    updated to the new character count of each modified text.
    """
    work_col = batches.unique_column_name(docs, "repeats")
    remaining_col = batches.unique_column_name(docs, "words_left")

    def remove_spans(column: pa.Array, spans: pa.StructArray) -> list:
        n_words, n_removed, _, kept_text = _remove_repeated_spans(column, spans)
        return [kept_text, pa.array(n_words - n_removed, mask=n_removed == 0)]

    annotated_df = repeats.with_repeated_spans(
        docs, scheme, work_col, repeats.MAX_BUCKET_PIECES
    )
    deduplicated_df = batches.with_arrow_columns(
        annotated_df,
        ["text", work_col],
        f"{work_col} string, {remaining_col} long",
        remove_spans,
    )
    updates = {"text": col(work_col)}
    if length_column in docs.columns:
        updates[length_column] = when(
            col(remaining_col).isNull(), col(length_column)
        ).otherwise(length(work_col))
    return (
        deduplicated_df.filter(~col(remaining_col).eqNullSafe(0))
        .withColumns(updates)
        .drop(work_col, remaining_col)
    )


def _remove_repeated_spans(column: pa.Array, found: pa.StructArray) -> list:
    texts = Texts.of(column)
    words = texts.words()
    starts, ends = repeats.merge_spans(found, words.offsets)
    # Remove each passage with its trailing whitespace, or its leading whitespace if it ends the text.
    rows = arrays.segment_ids_at(words.offsets, starts)
    at_text_start = starts == words.offsets[rows]
    at_text_end = ends == words.offsets[rows + 1]
    previous_ends = np.where(at_text_start, texts.offsets[rows], words.ends[starts - 1])
    byte_starts = np.where(at_text_end, previous_ends, words.starts[starts])
    byte_ends = np.where(
        at_text_end,
        texts.offsets[rows + 1],
        words.starts[np.minimum(ends, len(words) - 1)],
    )
    kept_text = texts.without(byte_starts, byte_ends).column().view(pa.string())
    nullable_indices = pa.array(
        np.arange(len(column)), mask=column.is_null().to_numpy(zero_copy_only=False)
    )
    return [
        *repeats.span_columns(starts, ends, words.offsets),
        kept_text.take(nullable_indices),
    ]
