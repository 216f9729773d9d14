"""Tests for broadcasting feature subsets in large forests and routing rows through levels with many splits."""

from functools import partial

import numpy as np

from moodmill.models import forest, histograms, sparse_growth
from tests.levels import ROWS, random_binned_block, training_rows


def test_broadcast_feature_subsets_grow_same_trees_as_per_task_sampling(
    spark, monkeypatch
):
    context = spark.sparkContext
    broadcast = spark.sparkContext.broadcast
    broadcast_sizes = []
    monkeypatch.setattr(
        context,
        "broadcast",
        lambda value: broadcast_sizes.append(len(value)) or broadcast(value),
    )

    with sparse_growth.TreeGrower.of(training_rows(spark, 600), 600, 8, 1) as grower:
        grow = partial(
            grower.grow,
            grower.blocks,
            partial(forest._bootstrap_samples, 60, 5),
            60,
            3,
            10,
            (5,),
        )
        result_with_broadcast = grow()
        monkeypatch.setattr(sparse_growth, "_FEW_TREES", 60)
        np.testing.assert_equal(grow(), result_with_broadcast)
    assert broadcast_sizes == [60, 60, 60]


def test_routes_rows_with_more_than_256_split_features():
    rng = np.random.default_rng(31)
    width = 320
    num_nodes = 300
    block = random_binned_block(rng, width)
    nodes = rng.integers(0, num_nodes + 1, ROWS).astype(np.uint16)
    split_features = np.append(-1, rng.permutation(width)[:num_nodes])
    thresholds = rng.integers(-2, 2, num_nodes + 1)
    children = (
        np.append([0, 0], np.arange(2 * num_nodes) + 1).astype(np.uint16).reshape(-1, 2)
    )
    (row_offsets, feature_indices, bin_values), bins = block.by_row, np.zeros(
        (ROWS, width), int
    )
    bins[np.arange(ROWS).repeat(np.diff(row_offsets)), feature_indices] = bin_values
    expected = children[
        nodes,
        (bins[np.arange(ROWS), split_features[nodes]] > thresholds[nodes]).astype(int),
    ]
    assert (
        histograms.route_to_children(
            block, nodes, split_features, thresholds, children
        ).tolist()
        == expected.tolist()
    )
