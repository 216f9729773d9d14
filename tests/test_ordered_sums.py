"""Tests that per-node histogram sums over large feature subsets match the sort-based aggregation."""

import numpy as np
import pytest

from moodmill.models import histograms
from tests.levels import REACH, random_binned_block, random_tree_level


@pytest.mark.parametrize(
    ("width", "count", "num_nodes"),
    [(128, 70, 5), (256, 256, 300), (1, 1, 1), (50, 20, 0)],
)
def test_cell_sums_by_node_matches_cell_sums_without_sorting(
    monkeypatch, width, count, num_nodes
):
    rng = np.random.default_rng(21)
    block = random_binned_block(rng, width)
    level = random_tree_level(rng, width, count, num_nodes)
    expected_cells, expected_sums = histograms.cell_sums(block, *level, REACH)
    monkeypatch.delattr(histograms, "_grouped")
    cells, sums = histograms.cell_sums_by_node(block, *level, REACH)
    assert np.sort(cells).tolist() == expected_cells.tolist()
    assert sums[:, cells.argsort()].tolist() == expected_sums.tolist()
