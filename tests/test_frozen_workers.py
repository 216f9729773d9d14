"""Tests that tree-training workers exclude loaded modules from the garbage collection run after each task."""

import gc

import numpy as np

from moodmill.models import sparse_growth
from tests.levels import training_rows


def test_tree_training_excludes_worker_modules_from_gc(spark):
    def make_gc_probe_targets(block):
        is_gc_tracked = any(obj is np for obj in gc.get_objects())
        return np.ones((1, len(block.weight)), np.uint8), np.full(
            (1, 1, len(block.weight)), float(is_gc_tracked)
        )

    with sparse_growth.TreeGrower.of(training_rows(spark, 600), 600, 8, 1) as grower:
        [tree] = grower.grow(grower.blocks, make_gc_probe_targets, 1, 1, 10, (5,))
    assert tree["value"].tolist() == [0]
    assert any(obj is np for obj in gc.get_objects())
