"""Tree ensembles stored as one row per tree, with executor-side scoring of sparse vectors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from moodmill.models.histograms import lengths_to_offsets
from moodmill.sources import folders

_FOLDER = "trees"
_CELLS_PER_BATCH = 2**21
_STEPS_PER_BATCH = 2**16


@dataclass(frozen=True)
class TreeTable:
    """A table of trees, each with a ``depth`` and per-node lists ``place``, ``threshold``, ``left`` and ``value``.

    A row goes to node ``left + 1`` if the feature at index ``place`` exceeds the threshold. A leaf's
    ``left`` points to itself and its threshold is infinite. ``value`` has a fixed number of entries per node.
    """

    spark: SparkSession
    table: pa.Table

    @classmethod
    def of(cls, spark: SparkSession, trees: Sequence[dict]) -> TreeTable:
        """Build a table from the given trees, numbered in input order."""
        columns = {name: [tree[name] for tree in trees] for name in trees[0]}
        return cls(spark, pa.table({"tree_no": np.arange(len(trees)), **columns}))

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a table written by :meth:`save` exists at ``path``."""
        return folders.exists(spark, folders.join(path, _FOLDER))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeTable:
        """Load a table written by :meth:`save`."""
        return cls(
            spark,
            spark.read.parquet(folders.join(path, _FOLDER))
            .toArrow()
            .sort_by("tree_no"),
        )

    def save(self, path: str) -> None:
        """Write the trees as Parquet under ``path``, which must not already contain a saved table."""
        self.spark.createDataFrame(self.table).write.parquet(
            folders.join(path, _FOLDER)
        )

    def sums(self, features: Column, num_outputs: int) -> Column:
        """Sum each vector's leaf values round-robin into an array of length ``num_outputs``.

        The vector is the UDF's only argument, so one just produced by a Python worker avoids a JVM round trip.
        """
        broadcast_nodes = self.shared

        def sum_leaf_values(vectors: pa.Array) -> pa.Array:
            leaf_batches = iter_leaf_values(
                broadcast_nodes.value, *_vectors_to_csr_arrays(vectors)
            )
            totals = [
                batch.reshape(len(batch), -1, num_outputs).sum(axis=1).ravel()
                for batch in leaf_batches
            ]
            offsets = np.arange(len(vectors) + 1, dtype=np.int32) * num_outputs
            return pa.ListArray.from_arrays(
                offsets, np.concatenate([np.zeros(0), *totals])
            )

        return arrow_udf(sum_leaf_values, "array<double>")(features)

    @cached_property
    def nodes(self) -> SimpleNamespace:
        """The nodes of all trees concatenated into flat arrays, for :func:`iter_leaf_values`."""
        list_columns = [
            self.table[name].combine_chunks()
            for name in ("place", "threshold", "left", "value")
        ]
        feature_indices, threshold, left, value = (
            column.flatten().to_numpy() for column in list_columns
        )
        node_counts = list_columns[0].value_lengths().to_numpy()
        roots, (used_features, column_indices) = lengths_to_offsets(node_counts)[
            :-1
        ], np.unique(feature_indices, return_inverse=True)
        return SimpleNamespace(
            depth=int(self.table["depth"].to_numpy().max()),
            roots=roots,
            used=used_features,
            column=column_indices,
            threshold=threshold,
            left=left + roots.repeat(node_counts),
            value=value.reshape(len(feature_indices), -1),
        )

    @cached_property
    def shared(self) -> Broadcast:
        """The :attr:`nodes` as a broadcast variable, sent once to each executor."""
        return self.spark.sparkContext.broadcast(self.nodes)


def to_csr_arrays(
    indices: pa.ListArray, values: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert Arrow list arrays to CSR offsets, indices and values."""
    offsets = lengths_to_offsets(indices.value_lengths().fill_null(0).to_numpy())
    return offsets, indices.flatten().to_numpy(), values.flatten().to_numpy()


def iter_leaf_values(
    nodes: SimpleNamespace, offsets: np.ndarray, indices: np.ndarray, values: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the leaf values for each row and tree, one batch of rows at a time."""
    # Features not used by any tree map to an extra trailing column.
    num_columns = len(nodes.used) + 1
    feature_to_column = np.full(
        max(nodes.used[-1], indices.max(initial=0)) + 1, num_columns - 1
    )
    feature_to_column[nodes.used] = np.arange(num_columns - 1)
    batch_size = max(
        1, min(_CELLS_PER_BATCH // num_columns, _STEPS_PER_BATCH // len(nodes.roots))
    )
    dense = np.zeros(batch_size * num_columns)
    for batch_start in range(0, len(offsets) - 1, batch_size):
        batch_offsets = offsets[batch_start : batch_start + batch_size + 1]
        row_starts = np.arange(len(batch_offsets) - 1) * num_columns
        batch_slice = slice(batch_offsets[0], batch_offsets[-1])
        dense_indices = row_starts.repeat(
            np.diff(batch_offsets)
        ) + feature_to_column.take(indices[batch_slice])
        dense[dense_indices] = values[batch_slice]
        node_ids = np.repeat(nodes.roots[:, None], len(row_starts), axis=1)
        for _ in range(nodes.depth):
            node_ids = nodes.left.take(node_ids) + (
                dense.take(nodes.column.take(node_ids) + row_starts)
                > nodes.threshold.take(node_ids)
            )
        dense[dense_indices] = 0
        yield nodes.value.take(node_ids.T, axis=0)


def _vectors_to_csr_arrays(
    vectors: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like :func:`to_csr_arrays`, for Spark vector structs. Dense vectors store no indices and get the full range."""
    _, _, sparse_indices, values = vectors.flatten()
    if not sparse_indices.null_count:
        return to_csr_arrays(sparse_indices, values)
    lengths = values.value_lengths().fill_null(0).to_numpy()
    offsets = lengths_to_offsets(lengths)
    indices = np.arange(offsets[-1]) - offsets[:-1].repeat(lengths)
    indices[
        sparse_indices.is_valid().to_numpy(zero_copy_only=False).repeat(lengths)
    ] = sparse_indices.flatten().to_numpy()
    return offsets, indices, values.flatten().to_numpy()
