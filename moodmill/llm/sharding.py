"""Redistributes a stored corpus into shards of given sizes while moving as few bytes as possible.

A shard is a list of Parquet files in a manifest. Resharding solves a minimum-cost flow for the
number of bytes to transfer from each old shard to each new one. Transfers are mapped to blocks of
consecutive rows, and only files with an outgoing block are rewritten. No text is shuffled, and no
file is modified or deleted, so the old manifest stays valid.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    octet_length,
    shiftright,
    struct,
)
from pyspark.sql.types import StructType

from moodmill.llm import batches, flow
from moodmill.operators import layout
from moodmill.sources import folders

MANIFEST = "manifest.json"

_ROWS_PER_CHUNK = 128


class ShardFile(NamedTuple):
    """A file's shard, URI, row count and total document size in bytes."""

    shard: int
    uri: str
    rows: int
    size: int


class _Block(NamedTuple):
    """A half-open byte range of a file, assigned to one shard."""

    uri: str
    start: int
    end: int
    shard: int


def document_size() -> Column:
    """Return a document's size in a shard: the UTF-8 byte length of its text plus a separator."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


@dataclass(frozen=True)
class ShardManifest:
    """A manifest of ``count`` shards and their files in read order. Empty files are omitted."""

    spark: SparkSession
    schema: StructType
    count: int
    files: Sequence[ShardFile]

    @classmethod
    def adopt(cls, spark: SparkSession, path: str, num_shards: int) -> ShardManifest:
        """Assign the files of an unpartitioned Parquet table round-robin to ``num_shards`` shards."""
        df = spark.read.parquet(path)
        files = [
            ShardFile(index % num_shards, *stats)
            for index, stats in enumerate(_measure(df))
        ]
        return cls(spark, df.schema, num_shards, files)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ShardManifest:
        """Load the manifest that :meth:`reshard` wrote to ``folder``."""
        manifest = folders.read_json(spark, folders.join(folder, MANIFEST))
        files = [ShardFile(**file) for file in manifest["files"]]
        return cls(
            spark, StructType.fromJson(manifest["schema"]), manifest["count"], files
        )

    def sizes(self) -> np.ndarray:
        """Return the size of each shard in bytes."""
        sizes = np.zeros(self.count, np.int64)
        for file in self.files:
            sizes[file.shard] += file.size
        return sizes

    def equal_capacities(self, num_shards: int) -> np.ndarray:
        """Return ``num_shards`` capacities that differ by at most one byte and sum to the total size."""
        base_capacity, remainder = divmod(int(self.sizes().sum()), num_shards)
        return base_capacity + (np.arange(num_shards) < remainder)

    def read(self) -> DataFrame:
        """Read all rows, adding ``shard`` and ``slot``, a contiguous zero-based index within the shard."""
        row_counts, file_offsets = Counter(), []
        for file in self.files:
            file_offsets.append((file.uri, file.shard, row_counts[file.shard]))
            row_counts[file.shard] += file.rows
        df, location_col = self._located(self.files)
        start_col = batches.unique_column_name(df, "start")
        offsets_df = layout.create_local_df(
            self.spark, file_offsets, "uri string, shard int, slot long"
        )
        offsets_df = layout.broadcast_if_small(
            offsets_df.select(struct("*").alias(start_col))
        )
        joined_df = df.join(
            offsets_df, col(f"{location_col}.uri") == col(f"{start_col}.uri")
        )
        slot = col(f"{start_col}.slot") + col(f"{location_col}.row")
        return joined_df.withColumns(
            {"shard": col(f"{start_col}.shard"), "slot": slot}
        ).drop(location_col, start_col)

    def transfers(
        self, capacities: Sequence[int], costs: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute the bytes sent from each old shard to each new one. The default cost is 1 per byte moved."""
        if costs is None:
            costs = 1 - np.eye(self.count, len(capacities), dtype=np.int64)
        return flow.min_cost_flow(self.sizes(), np.asarray(capacities), costs)

    def reshard(
        self, capacities: Sequence[int], folder: str, costs: np.ndarray | None = None
    ) -> ShardManifest:
        """Build one shard per capacity, saving the rewritten files and then the manifest to a new folder.

        Rows are assigned by their midpoint byte, so a shard deviates from its planned size by at most
        half a document at each end of a transfer. Each row is assigned independently, including
        duplicates and rows with nulls. Very few rows, or one huge row, can leave some shards empty.
        """
        blocks = list(self._blocks(self.transfers(capacities, costs)))
        shard_by_uri = {file.uri: file.shard for file in self.files}
        affected_uris = {
            block.uri for block in blocks if block.shard != shard_by_uri[block.uri]
        }
        files = [file for file in self.files if file.uri not in affected_uris]
        if affected_uris:
            files += self._rewrite(
                [block for block in blocks if block.uri in affected_uris],
                folders.join(folder, "files"),
            )
        file_entries = [file._asdict() for file in files]
        manifest = {
            "schema": self.schema.jsonValue(),
            "count": len(capacities),
            "files": file_entries,
        }
        folders.write_json(self.spark, folders.join(folder, MANIFEST), manifest)
        return replace(self, count=len(capacities), files=files)

    def _blocks(self, transfers: np.ndarray) -> Iterator[_Block]:
        """Map each shard's transfers to file byte ranges, retained bytes first so that few files are split."""
        remaining = transfers.copy()
        for file in self.files:
            start, pending_bytes = 0, remaining[file.shard]
            while start < file.size:
                stays_in_shard = (
                    file.shard < len(pending_bytes) and pending_bytes[file.shard] > 0
                )
                target = (
                    file.shard
                    if stays_in_shard
                    else int(np.flatnonzero(pending_bytes)[0])
                )
                end = min(start + int(pending_bytes[target]), file.size)
                yield _Block(file.uri, start, end, target)
                pending_bytes[target] -= end - start
                start = end

    def _rewrite(self, blocks: Sequence[_Block], path: str) -> list[ShardFile]:
        uris = {block.uri for block in blocks}
        df, location_col = self._located(
            [file for file in self.files if file.uri in uris]
        )
        block_col = batches.unique_column_name(df, "block")
        target_col = batches.unique_column_name(df, "to_shard")
        with layout.scratch_tables(self.spark) as materialize:
            sizes_df = materialize(
                df.select(f"{location_col}.*", document_size().alias("size"))
            )
            byte_ranges_df = layout.create_local_df(
                self.spark, blocks, "uri string, start long, end long, shard int"
            )
            row_ranges_df = layout.broadcast_if_small(
                _row_ranges(sizes_df, byte_ranges_df).select(
                    struct("*").alias(block_col)
                )
            )
        in_block = col(f"{location_col}.row").between(
            col(f"{block_col}.first"), col(f"{block_col}.last")
        )
        assigned_df = df.join(
            row_ranges_df,
            (col(f"{location_col}.uri") == col(f"{block_col}.uri")) & in_block,
        )
        assigned_df.withColumn(target_col, col(f"{block_col}.shard")).drop(
            location_col, block_col
        ).write.partitionBy(target_col).parquet(path)
        written_files = _measure(self.spark.read.parquet(path))
        return [
            ShardFile(int(uri.split("/")[-2].rpartition("=")[2]), uri, *stats)
            for uri, *stats in written_files
        ]

    def _located(self, files: Sequence[ShardFile]) -> tuple[DataFrame, str]:
        """Read ``files``, returning the rows and the name of an added struct column of ``uri`` and ``row``."""
        # Spark reports paths as URIs but interprets input paths as glob patterns.
        patterns = [
            re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(file.uri)) for file in files
        ]
        df = self.spark.read.schema(self.schema).parquet(*patterns)
        metadata = df.metadataColumn("_metadata")
        location_col = batches.unique_column_name(df, "place")
        return (
            df.withColumn(
                location_col,
                struct(
                    metadata.file_path.alias("uri"), metadata.row_index.alias("row")
                ),
            ),
            location_col,
        )


def _measure(df: DataFrame) -> list[tuple[str, int, int]]:
    """Collect each file's URI, row count and size. The result is no larger than Spark's own file listing."""
    by_file = df.groupBy(df.metadataColumn("_metadata").file_path)
    return sorted(
        map(tuple, by_file.agg(F.count("*"), F.sum(document_size())).collect())
    )


def _row_ranges(sizes_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Return each block's first and last row. Running sums are chunked so that no task sorts a whole file."""

    def bytes_before(order_col: str, *partition_cols: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - col("size")

    sizes_df = sizes_df.withColumn("stretch", floor(col("row") / _ROWS_PER_CHUNK))
    chunk_sizes_df = sizes_df.groupBy("uri", "stretch").agg(F.sum("size").alias("size"))
    chunk_offsets_df = chunk_sizes_df.select(
        "uri", "stretch", bytes_before("stretch", "uri").alias("origin")
    )
    midpoint = (
        col("origin") + bytes_before("row", "uri", "stretch") + shiftright("size", 1)
    )
    return (
        sizes_df.join(chunk_offsets_df, ["uri", "stretch"])
        .withColumn("middle", midpoint)
        .join(layout.broadcast_if_small(blocks_df), "uri")
        .filter((col("start") <= col("middle")) & (col("middle") < col("end")))
        .groupBy("uri", "shard")
        .agg(F.min("row").alias("first"), F.max("row").alias("last"))
    )
