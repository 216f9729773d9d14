"""Quality filter that flags repetitive and incompressible text by its zstandard compression ratio.

The ratio is compressed size divided by uncompressed size. Longer prose compresses better, so each
length band has its own thresholds. Long texts are also checked in fixed-size chunks, because a
repetitive section and a random section can average out to a normal ratio.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from moodmill.llm import arrays, batches, measures
from moodmill.llm.texts import Texts

_SCHEMA = "n_bytes long, ratio double, n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long"


class RatioBand(NamedTuple):
    """Allowed compression ratio range for a text or chunk of at least ``from_bytes`` bytes."""

    from_bytes: int
    lowest: float
    highest: float


# Tuned for zstd level 3. Lower bounds are about half the ratio of prose; upper bounds are just below that of base64.
RATIO_BANDS = (
    RatioBand(0, 0.35, 1.15),
    RatioBand(256, 0.30, 0.90),
    RatioBand(512, 0.26, 0.80),
    RatioBand(1024, 0.23, 0.76),
    RatioBand(4096, 0.19, 0.73),
    RatioBand(16384, 0.15, 0.70),
    RatioBand(65536, 0.12, 0.68),
)


@dataclass(frozen=True)
class CompressionRules:
    """Filter thresholds. ``max_odd_chunks`` is the maximum fraction of a text's chunks outside their ratio band."""

    bands: tuple[RatioBand, ...] = RATIO_BANDS
    chunk_bytes: int = 1024
    max_odd_chunks: float = 0.3
    level: int = 3
    min_words: int = 50
    max_repeat_percent: int = 50

    def __post_init__(self) -> None:
        band_starts = [band.from_bytes for band in self.bands]
        if (
            band_starts[:1] != [0]
            or band_starts != sorted(set(band_starts))
            or self.chunk_bytes < 1
        ):
            raise ValueError(
                "bands must rise from 0 bytes, and chunk_bytes must be positive"
            )

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add the ``measures`` counts, compression metrics, ``base_failed``, ``reason`` and ``kept``.

        ``base_failed`` flags texts with too few words or too many repeated words. ``reason`` is the
        first failed rule, or null if the text is kept. Null or empty text has a null ratio and fails
        as too short. Ratio bounds are inclusive. Runs in a single pass without a shuffle.
        """
        metrics_df = batches.with_arrow_columns(
            docs, ["text"], f"{measures.SCHEMA}, {_SCHEMA}", self._measure
        )
        is_too_short = col("n_words") < self.min_words
        has_excess_repeats = 100 * col(
            "n_repeat_words"
        ) > self.max_repeat_percent * col("n_words")
        n_outlier_chunks = col("n_repetitive_chunks") + col("n_incompressible_chunks")
        reason = (
            when(is_too_short, "too_short")
            .when(has_excess_repeats, "repeated_words")
            .when(col("ratio") < self._limit("lowest"), "repetitive")
            .when(col("ratio") > self._limit("highest"), "incompressible")
            .when(
                n_outlier_chunks > self.max_odd_chunks * col("n_chunks"), "odd_chunks"
            )
        )
        return metrics_df.withColumns(
            {
                "base_failed": is_too_short | has_excess_repeats,
                "reason": reason,
                "kept": reason.isNull(),
            }
        )

    def _limit(self, bound: str) -> Column:
        thresholds = (
            when(col("n_bytes") >= band.from_bytes, getattr(band, bound))
            for band in self.bands[::-1]
        )
        return coalesce(*thresholds)

    def _measure(self, column: pa.Array) -> list:
        texts = Texts.of(column)
        compressor = zstandard.ZstdCompressor(self.level)
        data = memoryview(texts.data)
        sizes = np.diff(texts.offsets)

        def compute_ratios(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            compressed_sizes = [
                len(compressor.compress(data[start:end]))
                for start, end in zip(starts, ends)
            ]
            return compressed_sizes / np.maximum(ends - starts, 1)

        # Align the last chunk to the end of the text, overlapping the previous one, so all chunks are the same size.
        n_chunks = np.where(sizes > self.chunk_bytes, -(-sizes // self.chunk_bytes), 0)
        chunk_offsets = arrays.lengths_to_offsets(n_chunks)
        row_ids = arrays.segment_ids(chunk_offsets)
        chunk_ends = (
            texts.offsets[row_ids]
            + arrays.concat_ranges(np.ones_like(n_chunks), n_chunks) * self.chunk_bytes
        )
        chunk_ends = np.minimum(chunk_ends, texts.offsets[row_ids + 1])
        chunk_ratios = compute_ratios(chunk_ends - self.chunk_bytes, chunk_ends)
        chunk_band = max(
            band for band in self.bands if band.from_bytes <= self.chunk_bytes
        )
        return [
            *measures.count(column),
            sizes,
            pa.array(
                compute_ratios(texts.offsets[:-1], texts.offsets[1:]), mask=sizes == 0
            ),
            n_chunks,
            arrays.sums(chunk_ratios < chunk_band.lowest, chunk_offsets),
            arrays.sums(chunk_ratios > chunk_band.highest, chunk_offsets),
        ]
