"""Random forests, trained with Spark ML when the data fits in dense form and ``sparse_growth`` otherwise."""

from __future__ import annotations

import math
from functools import partial
from types import SimpleNamespace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_position, col

from moodmill.functions.labels import NUM_CLASSES
from moodmill.models import fitting, sparse_growth
from moodmill.models.spark_trees import RandomForestModel, TreeVoteLearner
from moodmill.models.sparse_growth import TreeGrower, make_rng
from moodmill.models.tree_table import TreeTable
from moodmill.settings import ForestSettings
from moodmill.sources import folders

# Spark ML trees store rows densely at four bytes per feature, so partitions must stay small.
_ROWS_PER_PARTITION = (400, 10_000)


class Forest:
    """A fitted random forest."""

    kind = "random_forest"

    def __init__(
        self, model: RandomForestModel | TreeTable, fitted_rows: int | None = None
    ):
        self._model = model
        self.fitted_rows = fitted_rows

    @classmethod
    def fit(
        cls, examples: DataFrame, settings: ForestSettings = ForestSettings()
    ) -> Forest:
        """Fit a model that predicts ``category`` from ``features``, using the ``weight`` column if present."""
        train_df, num_rows = fitting.training_rows(
            examples, settings, _ROWS_PER_PARTITION
        )
        if not sparse_growth.should_fit_dense(
            num_rows, sparse_growth.num_features(train_df)
        ):
            return cls(_grow_sparse_trees(train_df, num_rows, settings), num_rows)
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": NUM_CLASSES}}
        estimator = TreeVoteLearner(
            labelCol="category",
            weightCol="weight",
            numTrees=settings.n_estimators,
            maxDepth=settings.max_depth,
            maxBins=settings.max_bins,
            featureSubsetStrategy="sqrt",
            seed=settings.random_state,
        )
        return cls(
            estimator.fit(train_df.withMetadata("category", label_metadata)), num_rows
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        """Load a model written by :meth:`save`."""
        if not folders.exists(spark, path):
            raise FileNotFoundError(f"no saved model at {path}")
        return cls(
            TreeTable.load(spark, path)
            if TreeTable.is_saved(spark, path)
            else RandomForestModel.load(path)
        )

    def save(self, path: str) -> None:
        """Save the model to a new path."""
        self._model.save(path)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted`` class for each row's ``features``."""
        if isinstance(self._model, TreeTable):
            votes = self._model.sums(col("features"), NUM_CLASSES)
            return df.select(
                "*",
                (array_position(votes, array_max(votes)) - 1)
                .cast("int")
                .alias("predicted"),
            )
        predicted = col("prediction").cast("int").alias("predicted")
        return self._model.transform(df).select(*df.columns, predicted)


def _grow_sparse_trees(
    train_df: DataFrame, num_rows: int, settings: ForestSettings
) -> TreeTable:
    """Train trees on sparse data. Leaf values are weighted class proportions."""
    num_trees = settings.n_estimators
    seed = settings.random_state
    with TreeGrower.of(train_df, num_rows, settings.max_bins, min_rows=1) as grower:
        targets_fn = partial(_bootstrap_samples, num_trees, seed)
        max_features = math.ceil(math.sqrt(grower.width))
        trees = grower.grow(
            grower.blocks,
            targets_fn,
            num_trees,
            settings.max_depth,
            max_features,
            (seed,),
        )
    return TreeTable.of(
        train_df.sparkSession, [grower.with_thresholds(tree) for tree in trees]
    )


def _bootstrap_samples(
    count: int, seed: int, block: SimpleNamespace
) -> tuple[np.ndarray, np.ndarray]:
    rng = make_rng(seed, block.number)
    sample_counts = np.array(
        [rng.poisson(1, len(block.category)).astype(np.uint8) for _ in range(count)]
    )
    return sample_counts, (block.category == np.arange(NUM_CLASSES)[:, None])[None]
