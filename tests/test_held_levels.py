"""Tests that forest training caches row-to-node assignments at only some tree levels."""

from functools import partial

import numpy as np

from moodmill.models import forest, sparse_growth
from tests.levels import training_rows


def test_caching_every_third_level_matches_caching_every_level(spark, monkeypatch):
    with sparse_growth.TreeGrower.of(training_rows(spark, 600), 600, 8, 1) as grower:
        grow = partial(
            grower.grow,
            grower.blocks,
            partial(forest._bootstrap_samples, 200, 5),
            200,
            5,
            10,
            (5,),
        )
        original_keep = sparse_growth.keep
        cached_states = []
        monkeypatch.setattr(
            sparse_growth,
            "keep",
            lambda state: cached_states.append(state) or original_keep(state),
        )
        trees = grow()
        assert [state.is_cached for state in cached_states] == [False, False]
        monkeypatch.setattr(sparse_growth, "_STEPS_TO_REPEAT", 0)
        np.testing.assert_equal(grow(), trees)
