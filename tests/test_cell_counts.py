"""Tests that single-pass class counts for unweighted rows match the general weighted sums."""

import numpy as np
import pytest

from moodmill.models import histograms
from tests.levels import REACH, ROWS, random_binned_block, random_tree_level


def class_amounts(categories):
    return np.vstack([np.ones((2, ROWS)), categories == np.arange(3)[:, None]])


@pytest.mark.parametrize("num_classes", [1, 2, 3])
@pytest.mark.parametrize(
    ("width", "count", "num_nodes"),
    [(1, 1, 1), (50, 8, 0), (50, 8, 3), (1000, 32, 300)],
)
def test_packed_counts_match_cell_sums(num_classes, width, count, num_nodes):
    rng = np.random.default_rng(37)
    block, (nodes, bag_counts, _, feature_sample) = random_binned_block(
        rng, width
    ), random_tree_level(rng, width, count, num_nodes)
    row_stats = class_amounts(rng.integers(num_classes, size=ROWS))
    actual = histograms.cell_counts(
        block,
        nodes,
        bag_counts,
        histograms.pack_counters(row_stats, int(bag_counts.sum())),
        feature_sample,
        REACH,
    )
    np.testing.assert_equal(
        actual,
        histograms.cell_sums(
            block, nodes, bag_counts, row_stats, feature_sample, REACH
        ),
    )


def test_bit_fields_do_not_overflow_at_max_count():
    row_stats = class_amounts(np.arange(ROWS) % 3)
    max_count = 2**16 - 1
    packed, shifts, mask = histograms.pack_counters(row_stats, max_count)
    np.testing.assert_equal(packed * max_count >> shifts & mask, row_stats * max_count)


def test_fractional_weights_and_oversized_counts_are_not_packed():
    row_stats = class_amounts(np.arange(ROWS) % 3)
    assert histograms.pack_counters(row_stats * 0.5, ROWS) is None
    assert histograms.pack_counters(row_stats, 2**16) is None
