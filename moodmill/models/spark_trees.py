"""Spark ML tree ensembles that skip creating a Python wrapper for each tree.

PySpark eagerly wraps every tree in an ensemble at about 10 ms each, which adds up to about
30 seconds when loading a boosted model. The JVM models and on-disk format are unchanged.
"""

from __future__ import annotations

from typing import Self

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)


class _WithoutTreeObjects:
    trees = None

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a saved model."""
        spark_class = cls.__bases__[-1]
        model = cls(spark_class.read()._jread.load(path))
        model._transfer_params_from_java()
        return model


class GBTModel(_WithoutTreeObjects, GBTClassificationModel):
    """Gradient-boosted trees model for binary classification."""


class RandomForestModel(_WithoutTreeObjects, RandomForestClassificationModel):
    """Random forest classification model."""


class GBTEstimator(GBTClassifier):
    """Estimator that fits a :class:`GBTModel`."""

    def _create_model(self, java_model) -> GBTModel:
        return GBTModel(java_model)


class TreeVoteLearner(RandomForestClassifier):
    """Estimator that fits a :class:`RandomForestModel`."""

    def _create_model(self, java_model) -> RandomForestModel:
        return RandomForestModel(java_model)
