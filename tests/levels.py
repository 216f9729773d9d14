"""Generators for random training rows, binned partitions and tree levels."""

from types import SimpleNamespace

import numpy as np
from pyspark.sql.functions import array_repeat, expr, lit

from moodmill.functions import vectors
from moodmill.models import histograms

ROWS, REACH = 400, 8


def random_binned_block(rng, num_features):
    """Generate a binned block of sparse rows, each with up to 40 positive or negative values."""
    sizes = rng.integers(0, min(num_features, 40) + 1, ROWS)
    indices = np.concatenate(
        [np.sort(rng.choice(num_features, size, replace=False)) for size in sizes]
    )
    values = rng.normal(0, 2, len(indices))
    block = SimpleNamespace(
        number=0, category=None, weight=None, sizes=sizes, places=indices, values=values
    )
    offsets = 4 * np.arange(num_features + 1)
    bin_edges = SimpleNamespace(
        values=np.tile([-2, -0.5, 0.5, 2], num_features),
        offsets=offsets,
        zero=offsets[:-1] + 2,
    )
    return histograms.binned(
        block, SimpleNamespace(**vars(bin_edges), bin_type=np.int8)
    )


def random_tree_level(rng, num_features, features_per_node, num_nodes):
    """Generate per-row node IDs, bagging counts and statistics, and a feature sample per active node."""
    node_ids = rng.integers(0, num_nodes + 1, ROWS).astype(
        np.min_scalar_type(num_nodes)
    )
    start_offsets = np.append(-1, rng.integers(num_features, size=num_nodes))
    feature_sample = (
        rng.permutation(num_features),
        start_offsets,
        features_per_node,
        np.zeros(num_nodes + 1),
    )
    return (
        node_ids,
        rng.integers(1, 4, ROWS, np.uint8),
        rng.normal(size=(3, ROWS)),
        feature_sample,
    )


def training_rows(spark, num_rows):
    """Generate unit-weight rows with 10 of 100 features set, at indices correlated with the class."""
    indices_sql = "transform(sequence(0, 9), n -> int(n * 10 + category + pmod(xxhash64(id, n), 8)))"
    features = vectors.sparse_vector(
        lit(100), expr(indices_sql), array_repeat(lit(1.0), 10)
    )
    df = spark.range(num_rows).selectExpr(
        "id", "int(id % 3) AS category", "1d AS weight"
    )
    return df.withColumn("features", features)
