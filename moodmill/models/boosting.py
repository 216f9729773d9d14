"""Three-class, one-vs-rest gradient-boosted trees.

Trains with Spark ML's ``GBTClassifier`` when the data fits in dense form, and ``sparse_boosting`` otherwise.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, struct

from moodmill.functions import vectors
from moodmill.functions.labels import NUM_CLASSES
from moodmill.models import fitting, sparse_boosting, sparse_growth
from moodmill.models.spark_trees import GBTModel, GBTEstimator
from moodmill.models.tree_table import TreeTable, iter_leaf_values, to_csr_arrays
from moodmill.settings import BoostingSettings
from moodmill.sources import folders

CLASSES = range(NUM_CLASSES)
MARGINS = tuple(f"margin_{label}" for label in CLASSES)

# Each partition sends its own histograms for every tree node, so prefer a few large partitions.
_ROWS_PER_PARTITION = (5_000, 20_000)

_ROUND_SUMS_SCHEMA = (
    "round_no int, num_rows bigint, num_correct bigint, weight double, loss double"
)
_ROWS_PER_BATCH = 500

# Maps the input columns of a batch to margin deltas with shape (class, row, round).
type Changes = Callable[..., np.ndarray]


class BoostedTrees(ABC):
    """One-vs-rest model with one ensemble per class. Predicts the class with the highest margin."""

    kind = "boosted_trees"
    fitted_rows: int | None

    @classmethod
    def fit(cls, examples: DataFrame, settings: BoostingSettings) -> BoostedTrees:
        """Fit a model that predicts ``category`` from ``features``, using the ``weight`` column if present."""
        return Booster(examples, settings).fit(settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        """Load a model written by :meth:`save`."""
        if TreeTable.is_saved(spark, path):
            return SparseBoostedTrees(TreeTable.load(spark, path))
        slicer_path, *ensemble_paths = component_paths = _component_paths(path)
        if not all(
            folders.exists(spark, component_path) for component_path in component_paths
        ):
            raise FileNotFoundError(f"no saved model at {path}")
        ensembles = fitting.run_concurrently(
            spark, GBTModel.load, ensemble_paths, NUM_CLASSES
        )
        return DenseBoostedTrees(spark, VectorSlicer.load(slicer_path), ensembles)

    @abstractmethod
    def save(self, path: str) -> None:
        """Save the model to a new path."""

    @abstractmethod
    def margins(self, df: DataFrame) -> DataFrame:
        """Add a margin column (one-vs-rest log odds) for each class."""

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted`` class for each row's ``features``. Ties go to the lowest class label."""
        # Reference each margin only once, so Spark can inline tree evaluation into a conditional branch.
        ranked = (
            struct(col(MARGINS[label]).alias("margin"), lit(-label).alias("code"))
            for label in CLASSES
        )
        return self.margins(df).select(
            *df.columns, (-greatest(*ranked).code).alias("predicted")
        )

    def by_round(self, examples: DataFrame) -> DataFrame:
        """Return ``num_rows``, ``accuracy`` and weighted mean log ``loss`` after each boosting round.

        Class probabilities are normalized to sum to 1, and round 0 is the model with no trees.
        All rounds are evaluated in one pass using a cumulative sum of each row's leaf values.
        """
        weighted_df = (
            examples
            if "weight" in examples.columns
            else examples.withColumn("weight", lit(1.0))
        )
        input_df, compute_deltas = self._changes(weighted_df)
        partial_sums_df = input_df.mapInArrow(
            partial(_sum_by_round, compute_deltas), _ROUND_SUMS_SCHEMA
        )
        return partial_sums_df.groupBy("round_no").agg(
            F.sum("num_rows").alias("num_rows"),
            (F.sum("num_correct") / F.sum("num_rows")).alias("accuracy"),
            (F.sum("loss") / F.sum("weight")).alias("loss"),
        )

    @abstractmethod
    def _changes(self, df: DataFrame) -> tuple[DataFrame, Changes]:
        """Return ``category``, ``weight`` and input columns, plus a function mapping the inputs to margin deltas."""


@dataclass(frozen=True)
class SparseBoostedTrees(BoostedTrees):
    """Boosted trees stored in a single table, ordered by round and then by class."""

    trees: TreeTable
    fitted_rows: int | None = None

    def save(self, path: str) -> None:
        self.trees.save(path)

    def margins(self, df: DataFrame) -> DataFrame:
        leaf_sums = self.trees.sums(col("features"), NUM_CLASSES)
        return df.withColumns({MARGINS[label]: leaf_sums[label] for label in CLASSES})

    def _changes(self, df: DataFrame) -> tuple[DataFrame, Changes]:
        broadcast_nodes = self.trees.shared

        def compute_deltas(indices: pa.Array, values: pa.Array) -> np.ndarray:
            leaf_values = np.concatenate(
                list(
                    iter_leaf_values(
                        broadcast_nodes.value, *to_csr_arrays(indices, values)
                    )
                )
            )
            return leaf_values.reshape(len(indices), -1, NUM_CLASSES).transpose(2, 0, 1)

        return df.select("category", "weight", *vectors.as_arrays()), compute_deltas


@dataclass(frozen=True)
class DenseBoostedTrees(BoostedTrees):
    """One Spark ML ensemble per class, plus a slicer that selects the splittable features."""

    spark: SparkSession
    slicer: VectorSlicer
    ensembles: Sequence[GBTModel]
    fitted_rows: int | None = None

    def save(self, path: str) -> None:
        components = dict(zip(_component_paths(path), [self.slicer, *self.ensembles]))
        fitting.run_concurrently(
            self.spark,
            lambda dest: components[dest].save(dest),
            components,
            len(components),
        )

    def margins(self, df: DataFrame) -> DataFrame:
        scored_df = self._transform(df, "rawPredictionCol", MARGINS)
        # Spark's raw prediction is half the log odds.
        return scored_df.withColumns(
            {name: 2 * vector_to_array(col(name))[1] for name in MARGINS}
        )

    def _changes(self, df: DataFrame) -> tuple[DataFrame, Changes]:
        leaf_cols = [f"leaves_{label}" for label in CLASSES]
        tables = self._leaf_values

        def compute_deltas(*leaves: pa.Array) -> np.ndarray:
            leaf_ids = (
                column.flatten().to_numpy().astype(int).reshape(len(column), -1)
                for column in leaves
            )
            return np.array(
                [
                    table[np.arange(len(table)), ids]
                    for table, ids in zip(tables.value, leaf_ids)
                ]
            )

        leaf_arrays = (
            vector_to_array(col(name), "float32").alias(name) for name in leaf_cols
        )
        return (
            self._transform(df, "leafCol", leaf_cols).select(
                "category", "weight", *leaf_arrays
            ),
            compute_deltas,
        )

    def _transform(
        self, df: DataFrame, output_param: str, output_cols: Sequence[str]
    ) -> DataFrame:
        """Apply each class's ensemble with ``output_param`` set to the matching name in ``output_cols``."""
        df = self.slicer.transform(df)
        for name, ensemble in zip(output_cols, self.ensembles):
            df = ensemble.transform(df, {ensemble.getParam(output_param): name})
        return df.drop(self.slicer.getOutputCol())

    @cached_property
    def _leaf_values(self) -> Broadcast:
        """Broadcast lookup tables of margin deltas, one per class, indexed by round and leaf.

        A tree has at most ``max_train_rows / min_child_samples`` leaves, which bounds the broadcast size.
        """
        tables = []
        for ensemble in self.ensembles:
            trees = [
                re.findall(r"Predict: (\S+)", tree)
                for tree in ensemble.toDebugString.split("  Tree ")[1:]
            ]
            table = np.zeros((len(trees), max(map(len, trees))))
            for row, leaves, weight in zip(
                table, trees, ensemble.treeWeights, strict=True
            ):
                row[: len(leaves)] = 2 * weight * np.array(leaves, float)
            tables.append(table)
        return self.spark.sparkContext.broadcast(tables)


class Booster:
    """Prepares and partitions training data once for reuse across fits.

    Spark stores rows densely, so features that no tree could split on are dropped: those present
    in fewer than ``min_child_samples`` rows.
    """

    def __init__(self, examples: DataFrame, settings: BoostingSettings):
        self._rows, self._count = fitting.training_rows(
            examples, settings, _ROWS_PER_PARTITION
        )
        indices_df = self._rows.select(
            explode(vectors.indices(col("features"))).alias("place")
        )
        frequent_df = (
            indices_df.groupBy("place")
            .count()
            .filter(col("count") >= settings.min_child_samples)
        )
        splittable_indices = sorted(row.place for row in frequent_df.collect())
        # Training requires at least one feature, even if the tree ends up as a single leaf.
        self._slicer = VectorSlicer(
            inputCol="features",
            outputCol="splittable",
            indices=splittable_indices or [0],
        )

    def fit(self, settings: BoostingSettings) -> BoostedTrees:
        """Train the three ensembles in parallel. Each round fits a tree to the previous round's pseudo-residuals."""
        with self.sharing_bins(settings) as fit:
            return fit(settings)

    @contextmanager
    def sharing_bins(
        self, base: BoostingSettings
    ) -> Iterator[Callable[[BoostingSettings], BoostedTrees]]:
        """Yield a :meth:`fit` function for settings with the same ``max_bins`` and ``min_child_samples`` as ``base``.

        Sparse data is binned once, reused across fits, and released when the context exits.
        """
        if sparse_growth.should_fit_dense(self._count, len(self._slicer.getIndices())):
            yield self._fit_densely
            return
        with sparse_growth.TreeGrower.of(
            self._rows, self._count, base.max_bins, base.min_child_samples
        ) as grower:
            yield partial(self._fit_sparsely, grower)

    def _fit_sparsely(
        self, grower: sparse_growth.TreeGrower, settings: BoostingSettings
    ) -> BoostedTrees:
        return SparseBoostedTrees(
            sparse_boosting.fit_boosted_trees(
                self._rows.sparkSession, grower, settings
            ),
            self._count,
        )

    def _fit_densely(self, settings: BoostingSettings) -> BoostedTrees:
        def fit_one_vs_rest(label: int) -> GBTModel:
            estimator = GBTEstimator(
                featuresCol=self._slicer.getOutputCol(),
                weightCol="weight",
                maxIter=settings.n_estimators,
                maxDepth=settings.max_depth,
                maxBins=settings.max_bins,
                minInstancesPerNode=settings.min_child_samples,
                stepSize=settings.learning_rate,
                featureSubsetStrategy=str(float(settings.colsample_bytree)),
                subsamplingRate=settings.subsample if settings.sample_rows else 1.0,
                seed=settings.random_state,
            )
            ensemble = estimator.fit(
                train_df.withColumn("label", (col("category") == label).cast("double"))
            )
            return (
                ensemble.setPredictionCol("")
                .setProbabilityCol("")
                .setRawPredictionCol("")
            )

        spark = self._rows.sparkSession
        train_df = self._slicer.transform(self._rows)
        ensembles = fitting.run_concurrently(
            spark, fit_one_vs_rest, CLASSES, NUM_CLASSES
        )
        return DenseBoostedTrees(spark, self._slicer, ensembles, self._count)


def _component_paths(path: str) -> list[str]:
    return [
        folders.join(path, name)
        for name in ("features", *(f"class-{label}" for label in CLASSES))
    ]


def _sum_by_round(
    changes: Changes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    num_rows = 0
    total_weight = 0.0
    num_correct = 0
    loss = 0.0
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            category, weight, *input_cols = batch.slice(start, _ROWS_PER_BATCH).columns
            category = category.to_numpy()
            weight = weight.to_numpy()
            margins = np.pad(
                changes(*input_cols).cumsum(axis=2), [(0, 0), (0, 0), (1, 0)]
            )
            log_probs = -np.logaddexp(0, -margins)
            true_class_log_probs = log_probs[category, np.arange(len(category))]
            loss += weight @ (
                np.logaddexp.reduce(log_probs, axis=0) - true_class_log_probs
            )
            num_correct += (margins.argmax(axis=0) == category[:, None]).sum(axis=0)
            num_rows = num_rows + len(category)
            total_weight = total_weight + weight.sum()
    if num_rows:
        yield pa.record_batch(
            {
                "round_no": np.arange(len(loss), dtype=np.int32),
                "num_rows": np.full(len(loss), num_rows),
                "num_correct": num_correct,
                "weight": np.full(len(loss), total_weight),
                "loss": loss,
            }
        )
