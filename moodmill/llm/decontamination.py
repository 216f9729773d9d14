"""Detects documents that contain benchmark items, to keep test data out of the training corpus.

A document contains an item if it has most of the item's word shingles. MinHash estimates Jaccard
similarity, which is tiny between a short item and a long document. Items are therefore partitioned
by size, and for each partition a document is sketched in blocks of about that size. This gives a
lower bound on the probability that a block and a contained item share a MinHash value, wherever in
the document the item's shingles occur. See Zhu et al., "LSH Ensemble: internet-scale domain search" (2016).

A shared MinHash value only produces a candidate, which is then verified against the exact shingles.
Boilerplate, such as an instruction that opens many items, would make all of them candidates for every
document that has it. Item sketches therefore omit such shingles and use more hash functions to compensate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from moodmill.llm import arrays, batches
from moodmill.llm.texts import NORMALIZE_WORDS_TABLE, Texts
from moodmill.operators import layout

_MATCHES_TYPE = "array<struct<item_id: long, containment: double>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])
)

# A shingle that occurs in more items than this is treated as boilerplate.
_MAX_ITEMS_PER_SHINGLE = 8
# Rounding the filter size up to a power of two can double this.
_FILTER_BYTES_PER_ITEM = 768


class _SketchPartition(NamedTuple):
    """A MinHash index of the items sketched from up to ``block`` shingles.

    Holds the sorted MinHash values, the item index of each, and a membership filter. Values are selected
    and filtered on 32 bits for speed, but stored in 64 bits to avoid collisions.
    """

    block: int
    hash_count: int
    minima: np.ndarray
    items: np.ndarray
    may_hold: np.ndarray

    @classmethod
    def of(
        cls,
        block_size: int,
        hash_count: int,
        shingles: np.ndarray,
        item_indices: np.ndarray,
    ) -> _SketchPartition:
        """Build a partition from the items' concatenated shingles and the item index of each shingle."""
        high_bits = _high_32_bits(shingles)
        offsets = arrays.run_offsets(item_indices)
        membership_filter = np.zeros(
            2 ** max((_FILTER_BYTES_PER_ITEM * (len(offsets) - 1)).bit_length(), 18),
            bool,
        )
        sketches = []
        for multiplier in _hash_multipliers(hash_count):
            hashed = high_bits * multiplier
            is_minimum = hashed == np.minimum.reduceat(hashed, offsets[:-1]).repeat(
                np.diff(offsets)
            )
            membership_filter[hashed[is_minimum] % len(membership_filter)] = True
            sketches.append(
                (shingles[is_minimum] * multiplier, item_indices[is_minimum])
            )
        minima, items = map(np.concatenate, zip(*sketches))
        order = np.argsort(minima)
        return cls(
            block_size, hash_count, minima[order], items[order], membership_filter
        )


@dataclass(frozen=True)
class ContainmentSearch:
    """Finds documents that have at least ``threshold`` of an item's distinct ``width``-word shingles.

    ASCII case and punctuation are ignored. The false negative probability is at most ``miss_rate``.
    An index of up to ``max_index_bytes`` is broadcast and searched as the documents are read, without
    a shuffle. A larger index is split into slices of about that size, each requiring one pass over
    the documents, so that no process holds more than one slice at a time.
    """

    width: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    max_index_bytes: int = 2**26

    def __post_init__(self) -> None:
        if not (self.width >= 1 and 0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError(
                "width must be positive, and threshold and miss_rate between 0 and 1"
            )

    def find(
        self, docs: DataFrame, items: DataFrame, output_col: str = "matches"
    ) -> DataFrame:
        """Add an array column with the ``item_id`` and exact ``containment`` of each match, sorted by id.

        ``items`` must have ``item_id`` and ``text`` columns. Identical entries are deduplicated. A document
        or item that is null or shorter than a shingle matches nothing. The threshold is inclusive.
        """
        slices = self._slices(items)
        if len(slices) > 1:
            return self._find_in_passes(docs, slices, output_col)
        return self._with_matches(docs, self._index(slices[0]), output_col)

    def drop_contaminated(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Filter out the documents that contain a benchmark item, leaving the rest unchanged."""
        matches_col = batches.unique_column_name(docs, "matches")
        return (
            self.find(docs, items, matches_col)
            .filter(size(matches_col) == 0)
            .drop(matches_col)
        )

    def _find_in_passes(
        self, docs: DataFrame, slices: list[DataFrame], output_col: str
    ) -> DataFrame:
        """Search one slice per pass, then attach all matches to the documents with a single join.

        Each pass materializes only its matches and then destroys its broadcast index.
        """
        key = batches.unique_column_name(docs, "document")
        tmp_col = batches.unique_column_name(docs, "found")
        keyed = docs.select(batches.document_key().alias(key), "text")
        results = []
        with layout.scratch_tables(docs.sparkSession) as store:
            for items in slices:
                index = self._index(items)
                results.append(
                    store(
                        self._with_matches(keyed, index, tmp_col).select(
                            key, explode(tmp_col).alias(tmp_col)
                        )
                    )
                )
                index.destroy()
            # Deduplicate, because duplicate input rows produce the same matches.
            by_document = reduce(DataFrame.union, results).distinct().groupBy(key)
            matches_df = layout.settle(
                by_document.agg(sort_array(collect_list(tmp_col)).alias(tmp_col))
            )
        joined = docs.join(matches_df, batches.document_key() == col(key), "left")
        return joined.withColumn(
            output_col, coalesce(tmp_col, array().cast(_MATCHES_TYPE))
        ).drop(*({key, tmp_col} - {output_col}))

    def _with_matches(
        self, docs: DataFrame, index: Broadcast, output_col: str
    ) -> DataFrame:
        df = batches.with_arrow_columns(
            docs,
            ["text"],
            f"{output_col} {_MATCHES_TYPE}",
            partial(self._search, index),
        )
        return df.withColumn(output_col, sort_array(array_distinct(output_col)))

    def _slices(self, items: DataFrame) -> list[DataFrame]:
        items = (
            items.select(col("item_id").cast("long"), "text")
            .filter(col("text").isNotNull())
            .distinct()
        )
        # Each MinHash value takes 8 bytes, plus 4 for its item index.
        sketch_bytes = (
            12 * self._hash_count(self.threshold / 2) + 2 * _FILTER_BYTES_PER_ITEM
        )
        index_bytes = (
            items.agg(F.sum(octet_length("text") + sketch_bytes)).first()[0] or 1
        )
        n_slices = math.ceil(index_bytes / self.max_index_bytes)
        return [
            items.filter(pmod(xxhash64("item_id", "text"), lit(n_slices)) == i)
            for i in range(n_slices)
        ]

    def _index(self, items: DataFrame) -> Broadcast:
        item_table = items.toArrow()
        partitions = [
            tuple(partition)
            for partition in self._partitions(item_table["text"].combine_chunks())
        ]
        return items.sparkSession.sparkContext.broadcast((item_table, partitions))

    def _partitions(self, texts: pa.Array) -> Iterator[_SketchPartition]:
        shingles, offsets, min_overlaps = self._sketched_shingles(texts)
        sizes = np.diff(offsets)
        block_sizes = np.where(
            sizes > 0, 2 ** np.ceil(np.log2(np.maximum(sizes, 1))), 0
        ).astype(np.int64)
        for block_size in np.unique(block_sizes[sizes > 0]).tolist():
            rows = np.flatnonzero(block_sizes == block_size).astype(np.int32)
            hashes = shingles[arrays.concat_ranges(offsets[rows], sizes[rows])]
            yield _SketchPartition.of(
                block_size,
                self._hash_count(min_overlaps[rows].min()),
                hashes,
                rows.repeat(sizes[rows]),
            )

    def _sketched_shingles(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the shingles to sketch per item, their offsets, and the minimum fraction that a match contains.

        Boilerplate shingles are dropped, most frequent first, while that fraction stays at least half the threshold.
        """
        shingles, offsets = self._shingle_hashes(texts)
        codes, distinct = arrays.factorize(shingles)
        items, codes = np.divmod(
            np.unique(arrays.segment_ids(offsets) * len(distinct) + codes),
            len(distinct),
        )
        item_freq = np.bincount(codes)[codes]

        sizes = np.bincount(items, minlength=len(texts))
        n_rare = np.bincount(
            items[item_freq <= _MAX_ITEMS_PER_SHINGLE], minlength=len(texts)
        )
        max_missing = (1 - self.threshold) * sizes
        min_kept = (max_missing / (1 - self.threshold / 2)).astype(np.int64) + 1
        n_kept = np.clip(min_kept, n_rare, sizes)
        rarest = np.lexsort((item_freq, items))[
            arrays.concat_ranges(arrays.lengths_to_offsets(sizes)[:-1], n_kept)
        ]
        return (
            distinct.to_numpy()[codes[rarest]],
            arrays.lengths_to_offsets(n_kept),
            1 - max_missing / np.maximum(n_kept, 1),
        )

    def _hash_count(self, overlap: float) -> int:
        """Return the number of hash functions needed to meet ``miss_rate``.

        A document with the fraction ``overlap`` of an item's sketched shingles has the one with the minimum
        hash with probability ``overlap``. A block has fewer than twice as many shingles as the sketch, so
        that shingle is also the block's minimum with probability at least 1/3.
        """
        return math.ceil(math.log(self.miss_rate) / math.log(1 - overlap / 3))

    def _search(self, index: Broadcast, texts: pa.Array) -> list[pa.Array]:
        items, partitions = index.value
        shingles, offsets = self._shingle_hashes(texts)
        candidates = [set() for _ in range(len(texts))]
        for partition in partitions:
            for row, item in self._candidates(
                _SketchPartition(*partition), shingles, offsets
            ):
                candidates[row].add(item)
        matches = (
            self._verify(text, items.take(sorted(idx))) if idx else []
            for text, idx in zip(texts, candidates)
        )
        return [pa.array(matches, _MATCHES_ARROW_TYPE)]

    def _candidates(
        self, partition: _SketchPartition, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the (text, item) index pairs that share a MinHash value in any block of the text.

        Blocks can span text boundaries. A block's minimum counts for every text that has its shingle.
        """
        # Lay out one block per column to vectorize the minima. The last block wraps around.
        shape = math.ceil(len(shingles) / partition.block), partition.block
        blocks = np.resize(_high_32_bits(shingles), shape).T.copy()
        for multiplier in _hash_multipliers(partition.hash_count):
            hashed = blocks * multiplier
            minima = hashed.min(axis=0)
            candidate_blocks = np.flatnonzero(
                partition.may_hold.take(minima & (len(partition.may_hold) - 1))
            )
            offsets_in_block, hits = np.nonzero(
                hashed[:, candidate_blocks] == minima[candidate_blocks]
            )
            positions = (
                candidate_blocks[hits] * partition.block + offsets_in_block
            ) % len(shingles)
            rows, lookup_keys = (
                arrays.segment_ids_at(offsets, positions),
                shingles[positions] * multiplier,
            )
            left, right = (
                np.searchsorted(partition.minima, lookup_keys, side)
                for side in ("left", "right")
            )
            items = partition.items[arrays.concat_ranges(left, right - left)]
            yield from zip(rows.repeat(right - left).tolist(), items.tolist())

    def _verify(self, text: pa.Scalar, items: pa.Table) -> list[tuple[int, float]]:
        doc_shingles = self._shingles(text)
        containments = (
            len(shingles & doc_shingles) / len(shingles)
            for shingles in map(self._shingles, items["text"])
        )
        return [
            match
            for match in zip(items["item_id"].to_pylist(), containments)
            if match[1] >= self.threshold
        ]

    def _shingles(self, text: pa.Scalar) -> set[tuple[bytes, ...]]:
        words = text.as_buffer().to_pybytes().translate(NORMALIZE_WORDS_TABLE).split()
        return set(zip(*(words[start:] for start in range(self.width))))

    def _shingle_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Texts.of(texts).translated(NORMALIZE_WORDS_TABLE).words()
        hashes = arrays.rolling_hashes(words.hashes(), self.width)[
            arrays.window_starts(words.offsets, self.width)
        ]
        return hashes, arrays.lengths_to_offsets(
            arrays.window_counts(words.offsets, self.width)
        )


def _hash_multipliers(count: int) -> np.ndarray:
    """Return one multiplier per hash function. Multiplying by an odd number permutes the 32-bit values."""
    return (arrays.mix64(np.arange(1, count + 1)) >> 32).astype(np.uint32) | 1


def _high_32_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 32).astype(np.uint32)
