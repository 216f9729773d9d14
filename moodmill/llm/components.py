"""Skew-tolerant connected components for graphs with 64-bit node ids and unbounded node degree."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit

from moodmill.llm import batches
from moodmill.llm.batches import Batches
from moodmill.operators import layout, skew

EDGE_SCHEMA = "node long, parent long"

_EDGES_PER_BATCH = 2**19


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce in-memory edges to a star forest, linking each non-root node to its component's smallest node."""
    nodes, codes = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = codes.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
    )


def connected_components(edges_df: DataFrame, materialize: layout.Store) -> DataFrame:
    """Given edges from ``node`` to a smaller ``parent``, map each ``node`` to its component's smallest node.

    Each iteration uses pointer jumping to halve long chains, then each task contracts its edges
    locally. A node's parent edges are co-located, but its potentially many child edges are never grouped.
    """

    def contract_edges(batch: pa.RecordBatch) -> Batches:
        yield to_star_edges(batch["node"].to_numpy(), batch["parent"].to_numpy())

    while True:
        edges_df = materialize(
            batches.map_groups(
                edges_df.distinct(),
                "node",
                contract_edges,
                EDGE_SCHEMA,
                _EDGES_PER_BATCH,
            )
        )
        if _is_star_forest(edges_df):
            return edges_df
        min_parents_df = edges_df.groupBy(col("node").alias("via")).agg(
            F.min("parent").alias("above")
        )
        joined_df = skew.salted_join(
            edges_df.withColumnRenamed("parent", "via"),
            min_parents_df,
            "via",
            "node",
            "left",
        )
        edges_df = joined_df.select("node", coalesce("above", "via").alias("parent"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that no node has multiple parents, or both a parent and a child."""
    roles_df = edges_df.select("node", lit(True).alias("is_child")).union(
        edges_df.select("parent", lit(False))
    )
    role_count = count_if("is_child") + bool_or(~col("is_child")).cast("int")
    return (
        roles_df.groupBy("node")
        .agg(role_count.alias("ties"))
        .filter(col("ties") > 1)
        .isEmpty()
    )
