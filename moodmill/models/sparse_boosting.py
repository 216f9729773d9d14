"""Sparse implementation of the ``GBTClassifier`` boosting loop that trains all three classes together."""

from __future__ import annotations

import math
from contextlib import ExitStack
from functools import partial
from types import SimpleNamespace

import numpy as np
from pyspark.sql import SparkSession

from moodmill.functions.labels import NUM_CLASSES
from moodmill.models.sparse_growth import TreeGrower, make_rng, keep
from moodmill.models.tree_table import TreeTable, iter_leaf_values
from moodmill.settings import BoostingSettings
from moodmill.sources import folders

# Checkpoint the rows and their margins at this interval to truncate the RDD lineage.
_ROUNDS_PER_COPY = 20


def fit_boosted_trees(
    spark: SparkSession, grower: TreeGrower, settings: BoostingSettings
) -> TreeTable:
    """Fit boosted trees, ordered by round and then by class. Leaf values are deltas to the class's log odds."""
    trees = []
    with ExitStack() as checkpoint_stack:
        max_features = math.ceil(settings.colsample_bytree * grower.width)
        prev_blocks = blocks = grower.blocks.map(
            lambda block: SimpleNamespace(**vars(block), margins=0.0)
        )
        try:
            for round_no in range(settings.n_estimators):
                targets_fn, seed = partial(_gradients, vars(settings), round_no), (
                    settings.random_state,
                    round_no,
                )
                new_trees = grower.grow(
                    blocks,
                    targets_fn,
                    NUM_CLASSES,
                    settings.max_depth,
                    max_features,
                    seed,
                )
                for tree in new_trees:
                    tree["value"] *= 2 * (settings.learning_rate if round_no else 1)
                trees += map(grower.with_thresholds, new_trees)
                prev_blocks.unpersist()
                prev_blocks, blocks = blocks, blocks.map(
                    partial(_update_margins, TreeTable.of(spark, new_trees).nodes)
                )
                if (round_no + 1) % _ROUNDS_PER_COPY == 0:
                    with checkpoint_stack.pop_all():
                        path = folders.join(
                            checkpoint_stack.enter_context(
                                folders.scratch_folder(spark)
                            ),
                            "rows",
                        )
                        blocks.saveAsPickleFile(path, 1)
                    blocks = spark.sparkContext.pickleFile(path, 1)
                keep(blocks)
        finally:
            prev_blocks.unpersist()
            blocks.unpersist()
    return TreeTable.of(spark, trees)


def _gradients(
    settings: dict, round_no: int, block: SimpleNamespace
) -> tuple[np.ndarray, np.ndarray]:
    """Return row sample masks and targets: +1/-1 labels in the first round, then negative log loss gradients."""
    labels = np.where(block.category == np.arange(NUM_CLASSES)[:, None], 1.0, -1.0)
    targets = (
        4 * labels * np.exp(-np.logaddexp(0, labels * block.margins))
        if round_no
        else labels
    )
    fraction = settings["subsample"] if settings["sample_rows"] else 1
    sample_mask = (
        make_rng(settings["random_state"], round_no, block.number).random(
            len(block.category)
        )
        < fraction
    )
    return np.tile(sample_mask.astype(np.uint8), (NUM_CLASSES, 1)), targets[:, None]


def _update_margins(nodes: SimpleNamespace, block: SimpleNamespace) -> SimpleNamespace:
    deltas = np.concatenate(list(iter_leaf_values(nodes, *block.by_row)))[:, :, 0].T
    return SimpleNamespace(**{**vars(block), "margins": block.margins + deltas})
