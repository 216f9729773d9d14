"""Distributed tree training for datasets too large and wide for Spark ML's dense representation.

The algorithm is the same as Spark ML's: features are binned, and one Spark job per level trains all trees
in parallel. Each partition aggregates its rows by node, feature and bin, the histograms are shuffled by
tree and feature, and only each node's best split is collected to the driver. The difference is that the
cost scales with the number of non-zero values.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, partial
from operator import itemgetter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, SparkContext, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from moodmill.functions import vectors
from moodmill.models import histograms

# Spark ML stores four bytes per row and feature, and scans them all for every tree level.
MAX_DENSE_CELLS = 2**27

_ROWS_PER_PARTITION = 25_000
_MIN_PARTITIONS = 8
# Up to this many steps (one level of one tree each), recomputing node assignments is cheaper than persisting them.
_STEPS_TO_REPEAT = 500
# Sampling a tree's rows costs about as much as this many steps.
_STEPS_TO_ROOT = 3
# A node that samples more than this fraction of the features is aggregated with a sequential scan of all columns.
_WIDE_DRAW = 0.25
# Up to this many trees, recomputing their feature samples in every task is cheaper than a broadcast.
_FEW_TREES = 50
_ARRAYS = {
    "category": np.int8,
    "weight": np.float64,
    "sizes": np.int32,
    "places": np.int32,
    "values": np.float64,
}

# Maps a partition to each tree's per-row sample counts, and to target sets assigned to the trees round-robin.
type Lessons = Callable[[SimpleNamespace], tuple[np.ndarray, np.ndarray]]


def should_fit_dense(num_rows: int, num_features: int) -> bool:
    """Return whether a dataset of this shape is small enough for Spark ML's built-in estimators."""
    return num_rows * num_features <= MAX_DENSE_CELLS


def num_features(rows: DataFrame) -> int:
    """Return the vector size of the ``features`` column."""
    return rows.select(vectors.size(col("features"))).first()[0]


def keep(blocks: RDD) -> RDD:
    """Persist the RDD on the executors. Lost partitions can be recomputed from lineage."""
    return blocks.persist(StorageLevel.MEMORY_AND_DISK)


@dataclass(frozen=True)
class TreeGrower:
    """Trains trees on binned ``blocks``, one block per partition of the training data."""

    blocks: RDD
    cuts: SimpleNamespace
    max_bins: int
    min_rows: int

    @classmethod
    @contextmanager
    def of(
        cls, rows: DataFrame, num_rows: int, max_bins: int, min_rows: int
    ) -> Iterator[TreeGrower]:
        """Bin the output of ``training_rows`` and yield a grower that requires at least ``min_rows`` per leaf."""
        feature_count = num_features(rows)
        num_partitions = max(_MIN_PARTITIONS, math.ceil(num_rows / _ROWS_PER_PARTITION))
        indexed_df = rows.select(
            "category",
            "weight",
            *vectors.as_arrays(),
            monotonically_increasing_id().alias("row"),
        )
        repartitioned_df = (
            indexed_df.repartition(num_partitions)
            .sortWithinPartitions("row")
            .drop("row")
        )
        packed_df = repartitioned_df.mapInArrow(
            _pack_partition, ", ".join(f"`{name}` binary" for name in _ARRAYS)
        )
        persisted = [keep(packed_df.rdd.mapPartitionsWithIndex(_unpack_partition))]
        try:
            by_feature = (
                persisted[0]
                .flatMap(partial(_partition_feature_values, num_partitions))
                .groupByKey(num_partitions)
            )
            thresholds_by_feature = dict(
                by_feature.values()
                .flatMap(
                    partial(_compute_feature_thresholds, num_rows, max_bins, min_rows)
                )
                .collect()
            )
            thresholds = [
                thresholds_by_feature.get(feature_index, np.zeros(0))
                for feature_index in range(feature_count)
            ]
            offsets = histograms.lengths_to_offsets(
                [len(values) for values in thresholds]
            )
            cuts = SimpleNamespace(
                values=np.concatenate(thresholds),
                offsets=offsets,
                zero=offsets[:-1] + [values.searchsorted(0) for values in thresholds],
                bin_type=np.min_scalar_type(-max_bins),
            )
            persisted.append(
                keep(persisted[0].map(partial(histograms.binned, cuts=cuts)))
            )
            yield cls(persisted[1], cuts, max_bins, min_rows)
        finally:
            for blocks in persisted:
                blocks.unpersist()

    @property
    def width(self) -> int:
        """The number of features."""
        return len(self.cuts.zero)

    def grow(
        self,
        blocks: RDD,
        lessons: Lessons,
        count: int,
        depth: int,
        features: int,
        seed: tuple,
    ) -> list[dict]:
        """Train ``count`` trees with bin indices as thresholds. ``features`` is the feature sample size per node."""
        num_partitions = self.blocks.getNumPartitions()
        trees = [_PartialTree() for _ in range(count)]
        split_params = {
            "width": self.width,
            "features": features,
            "reach": self.max_bins,
            "min_rows": self.min_rows,
        }
        state = blocks.map(partial(_init_root_state, lessons))
        persisted = []
        uncached_steps = 0
        try:
            for level_index in range(max(depth, 1)):
                active_totals = {
                    tree_id: tree.totals
                    for tree_id, tree in enumerate(trees)
                    if len(tree.open)
                }
                if not active_totals:
                    break
                if level_index:
                    routes = {
                        tree_id: trees[tree_id].routes for tree_id in active_totals
                    }
                    state = state.map(partial(_advance_level, routes))
                uncached_steps += len(active_totals) * (
                    1 if level_index else _STEPS_TO_ROOT
                )
                if uncached_steps > _STEPS_TO_REPEAT:
                    persisted, uncached_steps = [*persisted, keep(state)], 0
                num_shards = max(1, num_partitions // len(active_totals))
                level = SimpleNamespace(
                    **split_params,
                    totals=active_totals,
                    shares=num_shards,
                    seed=(*seed, level_index),
                )
                level.fractions = {
                    tree_id: trees[tree_id].fractions for tree_id in active_totals
                }
                with _broadcast_feature_samples(
                    blocks.context, level
                ) as feature_samples:
                    partial_histograms = state.flatMap(
                        partial(_emit_partial_histograms, level, draws=feature_samples)
                    ).groupByKey(min(num_partitions, num_shards * count))
                    best_splits = dict(
                        partial_histograms.map(
                            partial(_find_best_splits, level)
                        ).collect()
                    )
                for tree_id in active_totals:
                    shard_splits = [
                        best_splits[tree_id * num_shards + shard]
                        for shard in range(num_shards)
                    ]
                    trees[tree_id].split(shard_splits, self.min_rows, allowed=depth > 0)
                if len(persisted) > 1:
                    persisted.pop(0).unpersist()
        finally:
            for state in persisted:
                state.unpersist()
        return [tree.finished() for tree in trees]

    def with_thresholds(self, tree: dict) -> dict:
        """Return a trained tree with its thresholds converted from bin indices to feature values."""
        threshold = tree["threshold"].copy()
        is_internal = np.isfinite(threshold)
        threshold[is_internal] = self.cuts.values[
            self.cuts.zero[tree["place"][is_internal]]
            + threshold[is_internal].astype(int)
        ]
        return {**tree, "threshold": threshold}


class _PartialTree:
    """A tree in training, with its splittable frontier nodes (``open``), their ``totals`` and the ``routes`` to them."""

    def __init__(self):
        self.place = np.zeros(1, int)
        self.cut = np.full(1, np.inf)
        self.left = np.zeros(1, int)
        self.open, self.depth = np.zeros(1, int), 0
        self.sums = self.totals = self.routes = None

    @property
    def fractions(self) -> np.ndarray:
        """The fraction of the tree's rows in each node of the current level."""
        return np.arange(2) if self.totals is None else self.totals[0] / self.sums[0, 0]

    def split(
        self, shard_splits: list[tuple[np.ndarray, dict]], min_rows: int, allowed: bool
    ) -> None:
        """Add a level using each node's best candidate split across the feature shards."""
        if self.sums is None:
            self.sums = shard_splits[0][0][None]
        candidates = {
            name: np.concatenate([splits[name] for _, splits in shard_splits])
            for name in shard_splits[0][1]
        }
        best = (
            histograms.highest(candidates["node"], candidates["gain"])
            if allowed
            else []
        )
        nodes, feature_indices, thresholds, left_sums = (
            candidates[name][best] for name in ("node", "place", "cut", "left")
        )
        parents = self.open[nodes - 1]
        children = len(self.left) + np.arange(2 * len(nodes))
        self.place[parents], self.cut[parents], self.left[parents] = (
            feature_indices,
            thresholds,
            children[::2],
        )
        child_sums = np.stack(
            [left_sums, self.sums[parents] - left_sums], axis=1
        ).reshape(-1, self.sums.shape[1])
        self.place = np.append(self.place, np.zeros_like(children))
        self.cut = np.append(self.cut, np.full(len(children), np.inf))
        self.left, self.sums = np.append(self.left, children), np.vstack(
            [self.sums, child_sums]
        )

        splittable = child_sums[:, 0] >= 2 * min_rows
        num_slots = len(self.open) + 1
        self.routes = (
            np.full(num_slots, -1),
            np.zeros(num_slots, int),
            np.zeros((num_slots, 2), np.min_scalar_type(len(children))),
        )
        for route, values in zip(
            self.routes,
            (
                feature_indices,
                thresholds,
                (splittable.cumsum() * splittable).reshape(-1, 2),
            ),
        ):
            route[nodes] = values
        self.open, self.totals = children[splittable], np.pad(
            child_sums[splittable].T, [(0, 0), (1, 0)]
        )
        self.depth += bool(len(nodes))

    def finished(self) -> dict:
        """Return the tree as a ``TreeTable`` row, with the weighted target means as node values."""
        means = (
            self.sums[:, 2:] / np.where(self.sums[:, 1:2] > 0, self.sums[:, 1:2], 1)
        ).ravel()
        return {
            "depth": self.depth,
            "place": self.place,
            "threshold": self.cut,
            "left": self.left,
            "value": means,
        }


def make_rng(*seed: int) -> np.random.Generator:
    """Create a random generator that produces the same sequence in every task given the same seed values."""
    return np.random.default_rng([len(seed), *(value % 2**64 for value in seed)])


def _pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        category, weight, indices, values = pa.concat_batches(batches).columns
        columns = (
            category,
            weight,
            indices.value_lengths(),
            indices.flatten(),
            values.flatten(),
        )
        packed = [
            [column.to_numpy().astype(dtype).tobytes()]
            for column, dtype in zip(columns, _ARRAYS.values())
        ]
        yield pa.record_batch(packed, names=list(_ARRAYS))


def _unpack_partition(number: int, rows: Iterable) -> Iterator[SimpleNamespace]:
    for row in rows:
        yield SimpleNamespace(
            number=number,
            **{
                name: np.frombuffer(row[name], dtype) for name, dtype in _ARRAYS.items()
            },
        )


def _partition_feature_values(shares: int, block: SimpleNamespace) -> Iterator[tuple]:
    shard_ids = block.places % shares
    for shard in range(shares):
        mask = (shard_ids == shard) & (block.values != 0)
        yield shard, (block.places[mask], block.values[mask])


def _compute_feature_thresholds(
    num_rows: int, max_bins: int, min_rows: int, parts: Iterable[tuple]
) -> Iterator[tuple]:
    indices, values = map(np.concatenate, zip(*parts))
    order = np.argsort(indices)
    unique_indices, starts = np.unique(indices[order], return_index=True)
    for feature_index, column in zip(
        unique_indices.tolist(), np.split(values[order], starts[1:])
    ):
        if len(column) >= min_rows:
            yield feature_index, histograms.compute_bin_thresholds(
                column, num_rows, max_bins
            )


@cache
def _freeze_worker_gc() -> None:
    """Exclude loaded modules from the garbage collection that a Python worker runs after every task."""
    gc.collect()
    gc.freeze()


def _init_root_state(lessons: Lessons, block: SimpleNamespace) -> tuple:
    _freeze_worker_gc()
    sample_counts, target_sets = lessons(block)
    stat_sets = [
        np.vstack([np.ones_like(block.weight), block.weight, block.weight * targets])
        for targets in target_sets
    ]
    return (
        block,
        sample_counts,
        stat_sets,
        dict(enumerate((sample_counts > 0).astype(np.uint8))),
    )


def _advance_level(routes: dict, state: tuple) -> tuple:
    block, sample_counts, stat_sets, node_ids = state
    return (
        block,
        sample_counts,
        stat_sets,
        {
            tree_id: histograms.route_to_children(
                block, node_ids[tree_id], *routes[tree_id]
            )
            for tree_id in routes
        },
    )


def _sample_features(
    level: SimpleNamespace, tree_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature permutation and each node's start offset. A wrap-around slice from there is a uniform sample."""
    rng = make_rng(*level.seed, tree_id)
    totals = level.totals[tree_id]
    permutation = rng.permutation(level.width).astype(np.min_scalar_type(level.width))
    return permutation, np.append(
        -1, rng.integers(level.width, size=1 if totals is None else totals.shape[1] - 1)
    )


@contextmanager
def _broadcast_feature_samples(
    context: SparkContext, level: SimpleNamespace
) -> Iterator[Broadcast | None]:
    """Compute a level's feature samples once and broadcast them, or yield ``None`` if there are few trees."""
    if len(level.totals) <= _FEW_TREES:
        yield None
        return
    feature_samples = context.broadcast(
        {tree_id: _sample_features(level, tree_id) for tree_id in level.totals}
    )
    try:
        yield feature_samples
    finally:
        feature_samples.destroy()


def _emit_partial_histograms(
    level: SimpleNamespace, state: tuple, draws: Broadcast | None = None
) -> Iterator[tuple]:
    block, sample_counts, stat_sets, node_ids = state
    max_sampled_rows = max(
        int(sample_counts[tree_id].sum()) for tree_id in level.totals
    )
    counter_sets = [
        histograms.pack_counters(row_stats, max_sampled_rows) for row_stats in stat_sets
    ]
    for tree_id, totals in level.totals.items():
        permutation, start_offsets = (
            draws.value[tree_id] if draws else _sample_features(level, tree_id)
        )
        row_stats, packed_counters = (
            stat_sets[tree_id % len(stat_sets)],
            counter_sets[tree_id % len(stat_sets)],
        )
        feature_sample = (
            permutation.astype(np.intp),
            start_offsets,
            level.features,
            level.fractions[tree_id],
        )
        if level.features > _WIDE_DRAW * level.width:
            cells, sums = histograms.cell_sums_by_node(
                block,
                node_ids[tree_id],
                sample_counts[tree_id],
                row_stats,
                feature_sample,
                level.reach,
            )
        elif packed_counters:
            cells, sums = histograms.cell_counts(
                block,
                node_ids[tree_id],
                sample_counts[tree_id],
                packed_counters,
                feature_sample,
                level.reach,
            )
        else:
            cells, sums = histograms.cell_sums(
                block,
                node_ids[tree_id],
                sample_counts[tree_id],
                row_stats,
                feature_sample,
                level.reach,
            )
        root_sums = (
            (row_stats * sample_counts[tree_id]).sum(axis=1) if totals is None else 0
        )
        arrays = [
            histograms.downcast_unsigned(array) for array in (cells, sums[:1], sums[1:])
        ]
        if level.shares == 1:
            yield tree_id, (block.number, root_sums, *arrays)
            continue
        shard_ids = cells // (len(start_offsets) * 2 * level.reach) % level.shares
        for shard in range(level.shares):
            shard_positions = np.flatnonzero(shard_ids == shard)
            yield tree_id * level.shares + shard, (
                block.number,
                root_sums,
                *(array.take(shard_positions, axis=-1) for array in arrays),
            )


def _find_best_splits(level: SimpleNamespace, group: tuple[int, Iterable]) -> tuple:
    key, partial_histograms = group
    # Sum in partition order so that floating-point rounding does not depend on shuffle arrival order.
    _, partial_root_sums, cells, counts, sums = zip(
        *sorted(partial_histograms, key=itemgetter(0))
    )
    root_sums = sum(partial_root_sums)
    totals = level.totals[key // level.shares]
    totals = np.column_stack([0 * root_sums, root_sums]) if totals is None else totals
    cells = np.hstack(cells, dtype=np.int64)
    sums = np.vstack([np.hstack(counts), np.hstack(sums)], dtype=float)
    return key, (
        root_sums,
        histograms.find_best_splits(cells, sums, totals, level.reach, level.min_rows),
    )
