"""Tests for sparse row routing and histogram sums at one tree level, checked against dense arrays."""

from types import SimpleNamespace

import numpy as np
import pytest

from moodmill.models import histograms

ROWS, WIDTH, REACH = 300, 128, 8


@pytest.fixture
def level():
    """Return a dense bin matrix, the equivalent sparse block, and each row's node ID."""
    rng = np.random.default_rng(11)
    bins = (
        rng.integers(-3, 6, (ROWS, WIDTH)) * (rng.random((ROWS, WIDTH)) < 0.3)
    ).astype(np.int8)
    csr, csc = (
        (
            histograms.lengths_to_offsets((matrix != 0).sum(axis=1)),
            matrix.nonzero()[1].astype(np.int32),
            matrix[matrix != 0],
        )
        for matrix in (bins, bins.T)
    )
    return (
        bins,
        SimpleNamespace(by_row=csr, by_place=csc),
        rng.integers(0, 5, ROWS).astype(np.uint8),
    )


def test_rows_are_routed_to_children_using_only_split_columns(level):
    bins, block, nodes = level
    split_features = np.array([-1, 7, -1, 7, 0])
    thresholds = np.array([0, 2, 0, -1, 0])
    children = np.array([[0, 0], [1, 2], [0, 0], [3, 4], [0, 5]], np.uint8)
    next_nodes = histograms.route_to_children(
        SimpleNamespace(by_place=block.by_place),
        nodes,
        split_features,
        thresholds,
        children,
    )
    above_threshold = bins[np.arange(ROWS), split_features[nodes]] > thresholds[nodes]
    assert next_nodes.tolist() == children[nodes, above_threshold.astype(int)].tolist()


@pytest.mark.parametrize("fractions", [[0] * 5, [1] * 5, [0, 1, 0, 1, 0]])
def test_row_and_column_scans_give_same_sums(level, fractions):
    bins, block, nodes = level
    feature_order = np.random.default_rng(12).permutation(WIDTH)
    start_offsets = np.array([-1, 0, 127, 120, 60])
    bag_counts = np.arange(ROWS) % 3 + 1
    row_stats = np.linspace(1, 2, ROWS)[None]
    expected = np.zeros((WIDTH, 5, 2 * REACH))
    for row, feature in zip(*bins.nonzero()):
        if (
            nodes[row]
            and feature in np.roll(feature_order, -start_offsets[nodes[row]])[:20]
        ):
            expected[feature, nodes[row], bins[row, feature] + REACH] += (
                bag_counts[row] * row_stats[0, row]
            )
    cells, [sums] = histograms.cell_sums(
        block,
        nodes,
        bag_counts,
        row_stats,
        (feature_order, start_offsets, 20, np.array(fractions)),
        REACH,
    )
    assert cells.tolist() == np.flatnonzero(expected).tolist()
    assert sums.tolist() == expected.take(cells).tolist()
