"""Tests that histogram sums are losslessly downcast to reduce shuffle size during tree training."""

from types import SimpleNamespace

import numpy as np
import pytest

from moodmill.models import histograms, sparse_growth
from tests.levels import REACH, random_binned_block, random_tree_level


@pytest.mark.parametrize(
    ("number", "size"),
    [
        (255, 1),
        (256, 2),
        (65_536, 4),
        (2**32, 8),
        (-1, 8),
        (0.5, 8),
        (np.inf, 8),
        (np.nan, 8),
    ],
)
def test_only_non_negative_integer_sums_are_downcast(number, size):
    sums = np.array([[0.0, 3.0], [number, 1.0]])
    downcast = histograms.downcast_unsigned(sums)
    assert downcast.itemsize == size and np.array_equal(downcast, sums, equal_nan=True)


def test_downcast_handles_empty_histogram():
    assert histograms.downcast_unsigned(np.zeros((5, 0))).shape == (5, 0)


def test_row_counts_are_downcast_independently_of_weighted_sums():
    rng = np.random.default_rng(23)
    block, (nodes, bag_counts, row_stats, _) = random_binned_block(
        rng, 1000
    ), random_tree_level(rng, 1000, 600, 1)
    row_stats[0] = 1
    level_params = {
        "width": 1000,
        "features": 600,
        "reach": REACH,
        "shares": 1,
        "seed": (0,),
    }
    level = SimpleNamespace(
        **level_params, totals={0: None}, fractions={0: np.arange(2)}
    )
    [(_, (_, _, *emitted_arrays))] = sparse_growth._emit_partial_histograms(
        level, (block, [bag_counts], [row_stats], {0: nodes})
    )
    assert [array.itemsize for array in emitted_arrays] == [2, 1, 8]
    assert block.by_row[1].itemsize == block.by_place[1].itemsize == 2
