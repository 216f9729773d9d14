"""A model bundled with its training vocabulary, saved and loaded as a single artifact."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from moodmill.models import fitting
from moodmill.models.boosting import BoostedTrees, Booster
from moodmill.models.forest import Forest
from moodmill.operators import rebalancing
from moodmill.operators.splitting import filter_labelled, split
from moodmill.operators.vectorizing import TFIDF, Vocabulary
from moodmill.settings import BoostingSettings, ForestSettings, VocabularySettings
from moodmill.sources import folders

_MODEL_KINDS = {model_cls.kind: model_cls for model_cls in (BoostedTrees, Forest)}
_METADATA_FILE = "classifier.json"


@dataclass(frozen=True)
class Classifier:
    """Classifies cleaned comments that have numeric features. ``params`` holds the training parameters."""

    vocabulary: Vocabulary
    weighting: str
    model: BoostedTrees | Forest
    params: Mapping[str, Any]

    @classmethod
    def of(
        cls,
        vocabulary: Vocabulary,
        weighting: str,
        model: BoostedTrees | Forest,
        settings: BoostingSettings | ForestSettings,
        imbalance_method: str,
    ) -> Classifier:
        """Build a classifier, recording its feature config, hyperparameters and imbalance method in ``params``."""
        params = {
            "vectorizer_type": weighting,
            "ngram_range": str(vocabulary.settings.ngram_range),
            "vectorizer_max_features": vocabulary.settings.max_features,
            "text_features": len(vocabulary.entries),
            "numerical_features": len(vocabulary.measure_places),
            "total_features": vocabulary.num_features,
            "imbalance_method": imbalance_method,
            "fitted_rows": model.fitted_rows,
            **asdict(settings),
        }
        return cls(vocabulary, weighting, model, params)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        """Load a classifier written by :meth:`save`. Raises FileNotFoundError if any component is missing."""
        if not folders.exists(spark, folders.join(path, _METADATA_FILE)):
            raise FileNotFoundError(f"no saved classifier at {path}")
        metadata = folders.read_json(spark, folders.join(path, _METADATA_FILE))
        vocabulary = Vocabulary.load(spark, folders.join(path, "vocabulary"))
        model = _MODEL_KINDS[metadata["kind"]].load(spark, folders.join(path, "model"))
        return cls(vocabulary, metadata["weighting"], model, metadata["params"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new path. The metadata file is written last and serves as the completion marker."""
        self.vocabulary.save(spark, folders.join(path, "vocabulary"))
        self.model.save(folders.join(path, "model"))
        metadata = {
            "kind": self.model.kind,
            "weighting": self.weighting,
            "params": dict(self.params),
        }
        folders.write_json(spark, folders.join(path, _METADATA_FILE), metadata)

    def predict(self, comments_df: DataFrame) -> DataFrame:
        """Add the model's input ``features`` and the ``predicted`` class label."""
        return self.model.predict(self.vocabulary.assemble(comments_df, self.weighting))

    def confusion(self, examples: DataFrame) -> dict[tuple[int, int], int]:
        """Return confusion matrix counts keyed by (actual, predicted). Collects at most nine rows."""
        counts = (
            self.predict(examples).groupBy("category", "predicted").count().collect()
        )
        return {(actual, predicted): count for actual, predicted, count in counts}


def train_boosted_classifier(
    processed_df: DataFrame,
    boosting: BoostingSettings = BoostingSettings(),
    vocab_settings: VocabularySettings = VocabularySettings(),
) -> Classifier:
    """Fit a TF-IDF vocabulary and class-weighted boosted trees on the train split only."""
    [classifier] = train_boosted_classifiers(
        processed_df, [boosting.n_estimators], boosting, vocab_settings
    )
    return classifier


def train_boosted_classifiers(
    processed_df: DataFrame,
    round_counts: Sequence[int],
    boosting: BoostingSettings = BoostingSettings(),
    vocab_settings: VocabularySettings = VocabularySettings(),
) -> list[Classifier]:
    """Train one boosted classifier per value in ``round_counts``, reusing the vocabulary and partitioned data."""
    vocabulary = Vocabulary.fit(split(processed_df, "train"), vocab_settings)
    examples, _ = fitting.sample_training_rows(
        rebalancing.with_class_weights(filter_labelled(processed_df, "train")), boosting
    )
    booster = Booster(vocabulary.assemble(examples, TFIDF), boosting)
    grid = (replace(boosting, n_estimators=num_rounds) for num_rounds in round_counts)
    return [
        Classifier.of(
            vocabulary, TFIDF, booster.fit(settings), settings, "class_weights"
        )
        for settings in grid
    ]
