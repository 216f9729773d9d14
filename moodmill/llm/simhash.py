"""Groups near-duplicate texts by the Hamming distance between their SimHash fingerprints."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, row_number, struct
from xxhash import xxh64_intdigest

from moodmill.llm import arrays, batches, components, pigeonhole
from moodmill.llm.texts import LOWER_CASE_TABLE, Texts
from moodmill.operators import layout, skew

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class SimHash:
    """SimHash over ``width``-word shingles. Fingerprints match if at most ``distance`` bits differ.

    Shingles, including duplicates, are ASCII-lowercased and hashed with XXH64. A bit is set if more
    than half of the hashes have it set, so a tie gives 0. A text shorter than ``width`` is a single
    shingle. A null text or one with no words has fingerprint 0, which is matched like any other.
    """

    width: int = 4
    distance: int = 4
    seed: int = 42
    max_tile_side: int = pigeonhole.MAX_TILE_SIDE

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 <= self.distance <= 15:
            raise ValueError("width must be positive, and distance between 0 and 15")

    def with_fingerprints(self, docs: DataFrame) -> DataFrame:
        """Add ``bits``, the fingerprint as a signed 64-bit integer."""
        return batches.with_arrow_columns(
            docs, ["text"], "bits long", self._fingerprints
        )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id``, hex ``fingerprint`` and ``component_id`` of every row.

        ``component_id`` is the smallest id in the connected component, or null if all its ids are null.
        """
        components_df = skew.with_group_minimum(
            self._members(docs), "root", "doc_id", "component_id"
        )
        return components_df.select(
            "doc_id",
            format_string("%016x", "bits").alias("fingerprint"),
            "component_id",
        )

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one unchanged row per near-duplicate group, choosing the smallest id (nulls last)."""
        key_col = batches.unique_column_name(docs, "document")
        row_number_col = batches.unique_column_name(docs, "copy")
        first_doc = F.min(
            struct(col("doc_id").isNull(), struct("doc_id", "text_hash").alias(key_col))
        )
        canonical_keys_df = (
            self._members(docs)
            .groupBy("root")
            .agg(first_doc[key_col].cast("string").alias(key_col))
            .select(key_col)
        )
        # Duplicate rows are dropped before the shuffle. The join reuses that shuffle only if the join
        # key types match exactly, which holds for strings but not for structs read from a table.
        numbered_df = docs.withColumn(key_col, batches.document_key().cast("string"))
        numbered_df = numbered_df.withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        return (
            numbered_df.filter(col(row_number_col) == 1)
            .join(canonical_keys_df, key_col, "left_semi")
            .drop(key_col, row_number_col)
        )

    def _members(self, docs: DataFrame) -> DataFrame:
        """Return each row's key, fingerprint and ``root``, the smallest fingerprint in its component."""
        keyed_df = docs.select(batches.document_key().alias("key"), "text")
        with layout.scratch_tables(docs.sparkSession) as materialize:
            fingerprints_df = materialize(
                self.with_fingerprints(keyed_df).select("key.*", "bits")
            )
            distinct_df = materialize(fingerprints_df.select("bits").distinct())
            edges_df = pigeonhole.find_near_duplicate_edges(
                distinct_df, self.distance, materialize, self.max_tile_side
            )
            roots_df = components.connected_components(edges_df, materialize).toDF(
                "bits", "root"
            )
            members_df = skew.salted_join(
                fingerprints_df, roots_df, "bits", "doc_id", "left"
            )
            return layout.settle(
                members_df.withColumn("root", coalesce("root", "bits"))
            )

    def _fingerprints(self, column: pa.Array) -> list[np.ndarray]:
        words = Texts.of(column).translated(LOWER_CASE_TABLE).words()
        shingle_starts, lengths, offsets = words.shingles(self.width)
        joined, word_offsets = words.single_spaced()
        text, seed = joined.data.tobytes(), self.seed
        spans = zip(
            word_offsets[shingle_starts].tolist(),
            (word_offsets[shingle_starts + lengths] - 1).tolist(),
        )
        hashes = np.array(
            [xxh64_intdigest(text[start:end], seed) for start, end in spans], "<u8"
        )
        # Counting the hashes' byte values takes 8 passes, versus 64 for individual bits.
        bin_offsets = arrays.segment_ids(offsets) * 256
        bit_counts = [
            np.bincount(bin_offsets + byte, minlength=256 * len(column)).reshape(
                -1, 256
            )
            @ _BITS_OF_BYTE
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        majority = 2 * np.hstack(bit_counts) > np.diff(offsets)[:, None]
        return [np.packbits(majority, bitorder="little").view("<i8")]
