"""Tests for finding each node's best split, checked against exhaustive search."""

import tracemalloc

import numpy as np
import pytest

from moodmill.models import histograms
from tests.levels import REACH, ROWS, random_binned_block, random_tree_level


@pytest.mark.parametrize("min_rows", [1, 15, ROWS])
def test_best_splits_match_exhaustive_search_with_min_leaf_size(min_rows):
    rng, num_features = np.random.default_rng(43), 60
    block, (nodes, _, _, feature_sample) = random_binned_block(
        rng, num_features
    ), random_tree_level(rng, num_features, num_features, 8)
    weights = rng.uniform(1, 2, ROWS)
    targets = rng.normal(size=ROWS)
    row_stats = np.array([np.ones(ROWS), weights, weights * targets])
    totals = np.array([np.bincount(nodes, stat) for stat in row_stats])
    partitions = [nodes * (np.arange(ROWS) % 2 == partition) for partition in range(2)]
    partial_sums = [
        histograms.cell_sums(
            block, partition, np.ones(ROWS), row_stats, feature_sample, REACH
        )
        for partition in partitions
    ]
    splits = histograms.find_best_splits(
        *map(np.hstack, zip(*partial_sums)), totals, REACH, min_rows
    )

    (offsets, feature_indices, bin_values), bins = block.by_row, np.zeros(
        (ROWS, num_features), int
    )
    bins[np.arange(ROWS).repeat(np.diff(offsets)), feature_indices] = bin_values

    def sum_squared_errors(mask):
        return (
            weights[mask]
            @ (targets[mask] - np.average(targets[mask], weights=weights[mask])) ** 2
        )

    def compute_gain(node, feature, threshold):
        left = (nodes == node) & (bins[:, feature] <= threshold)
        right = (nodes == node) & (bins[:, feature] > threshold)
        if min(left.sum(), right.sum()) < min_rows:
            return 0
        return (
            sum_squared_errors(left | right)
            - sum_squared_errors(left)
            - sum_squared_errors(right)
        ) / totals[1, node]

    candidates = [
        (feature, threshold)
        for feature in range(num_features)
        for threshold in range(-2, 2)
    ]
    best_gains = {
        node: max_gain
        for node in range(1, 9)
        if (max_gain := max(compute_gain(node, *candidate) for candidate in candidates))
    }
    assert dict(zip(splits["node"], splits["gain"])) == pytest.approx(best_gains)
    assert list(
        map(compute_gain, splits["node"], splits["place"], splits["cut"])
    ) == pytest.approx(list(best_gains.values()))


def test_features_below_min_leaf_size_use_no_ranking_memory():
    cells = (np.arange(100_000) * 2 + 1) * 2 * REACH + REACH + 1
    sums = np.ones((3, len(cells)))
    totals = np.array([[0, 1000.0]] * 3)
    tracemalloc.start()
    try:
        splits = histograms.find_best_splits(cells, sums, totals, REACH, 2)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert not len(splits["node"]) and peak_bytes < 130 * len(cells)
