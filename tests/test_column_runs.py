"""Tests that large feature samples are aggregated in small batches of columns."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pytest

from moodmill.models import histograms
from tests.levels import REACH, random_binned_block, random_tree_level


@pytest.mark.parametrize("entries", [1, 97, 10**6])
@pytest.mark.parametrize("most_draws", [1, 3])
def test_sums_are_independent_of_batch_size(monkeypatch, entries, most_draws):
    rng = np.random.default_rng(41)
    block, (nodes, bag_counts, row_stats, feature_sample) = random_binned_block(
        rng, 3000
    ), random_tree_level(rng, 3000, 1700, 6)
    row_stats[0] = 1
    args = (
        block,
        nodes,
        bag_counts.clip(max=most_draws),
        row_stats,
        feature_sample,
        REACH,
    )
    monkeypatch.setattr(histograms, "_ENTRIES_AT_A_TIME", entries)
    cells, sums = histograms.cell_sums_by_node(*args)
    np.testing.assert_equal(
        (np.sort(cells), sums[:, cells.argsort()]), histograms.cell_sums(*args)
    )


@pytest.mark.parametrize("filled", [0, 5000])
def test_peak_memory_is_bounded_for_large_partition(filled):
    num_features, ones = 400, np.ones(5000, np.uint8)
    row_indices = np.tile(np.arange(filled, dtype=np.uint16), num_features)
    block = SimpleNamespace(
        by_place=(
            filled * np.arange(num_features + 1),
            row_indices,
            np.ones(len(row_indices), np.int8),
        )
    )
    feature_sample = np.arange(num_features), np.array([-1, 0]), num_features, None
    tracemalloc.start()
    try:
        _, [sums] = histograms.cell_sums_by_node(
            block, ones, ones, ones[None] / 2, feature_sample, REACH
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sums.tolist() == ([filled / 2] * num_features if filled else [])
    assert peak_bytes < 4_000_000
