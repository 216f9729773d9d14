"""Tests for boosted trees and forests, checked against a brute-force booster, held-out data and saved models."""

import json
import math
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit

from moodmill.models import fitting
from moodmill.models.boosting import MARGINS, BoostedTrees
from moodmill.models.classifier import Classifier, train_boosted_classifier
from moodmill.operators.splitting import filter_labelled, split
from moodmill.settings import SMALL_BOOSTER, BoostingSettings, ForestSettings
from tests.compare import macro_recall
from tests.points import make_examples_df


def fit_reference_boosted_stumps(points, labels, num_rounds, learning_rate):
    """Run textbook one-vs-rest gradient boosting on binary features, yielding margins after each round."""
    half_margins = np.zeros((len(points), 3))
    for round_no in range(num_rounds):
        for label in range(3):
            signs = np.where(labels == label, 1, -1)
            residuals = (
                4 * signs / (1 + np.exp(2 * signs * half_margins[:, label]))
                if round_no
                else signs
            )
            split_stats = [
                (np.bincount(feature, residuals), np.bincount(feature), feature)
                for feature in points.T
            ]
            residual_sums, leaf_sizes, feature = max(
                split_stats, key=lambda s: (s[0] ** 2 / s[1]).sum()
            )
            half_margins[:, label] += (learning_rate if round_no else 1) * (
                residual_sums / leaf_sizes
            )[feature]
        yield 2 * half_margins


def test_each_boosting_round_matches_reference_implementation(spark, tmp_path):
    rng = np.random.default_rng(3)
    points = (rng.random((400, 9)) < 0.3).astype(int)
    labels = (
        points[:, [7, 2, 5]] + points[:, [1, 8, 3]] / 2 + rng.random((400, 3))
    ).argmax(axis=1)
    df = make_examples_df(spark, points.astype(float), labels)
    BoostedTrees.fit(df, BoostingSettings(4, 1, 5, 0.7, 1)).save(
        str(tmp_path / "model")
    )
    model = BoostedTrees.load(spark, str(tmp_path / "model"))

    expected = [
        np.zeros((400, 3)),
        *fit_reference_boosted_stumps(points, labels, 4, 0.7),
    ]
    assert np.allclose(
        model.margins(df).orderBy("comment_id").select(*MARGINS).collect(), expected[-1]
    )
    for row, margins in zip(
        sorted(model.by_round(df).collect()), expected, strict=True
    ):
        probs = 1 / (1 + np.exp(-margins))
        assert row.loss == pytest.approx(
            -np.log(probs[np.arange(400), labels] / probs.sum(axis=1)).mean()
        )
        assert row.accuracy == pytest.approx((margins.argmax(axis=1) == labels).mean())


def test_trees_can_use_all_features_meeting_min_leaf_size(spark):
    rng = np.random.default_rng(5)
    points = (rng.random((1500, 400)) < 0.4).astype(float)
    labels = rng.integers(0, 3, 1500)
    points[1:, 0] = 0
    df = make_examples_df(spark, points, labels)
    model = BoostedTrees.fit(df, BoostingSettings(n_estimators=3, min_child_samples=2))
    assert model.slicer.getIndices() == list(range(1, 400))
    assert (
        min(ensemble.featureImportances.numNonzeros() for ensemble in model.ensembles)
        > 256
    )
    num_correct = model.predict(df).filter("predicted = category").count()
    assert max(model.by_round(df).collect()).accuracy == num_correct / 1500


def test_downsampling_is_stratified_and_independent_of_partitioning(spark):
    df = make_examples_df(
        spark, np.arange(1001.0)[:, None], [0] * 700 + [1] * 300 + [2]
    )
    settings = ForestSettings(max_train_rows=103)
    sampled_df, count = fitting.training_rows(df, settings, (10, 100))
    assert (
        Counter(row.category for row in sampled_df.collect()) == {0: 70, 1: 30, 2: 1}
        and count == 101
    )
    assert (
        fitting.training_rows(df.repartition(7), settings, (10, 100))[0].collect()
        == sampled_df.collect()
    )


def test_model_with_fewer_rounds_is_prefix_of_longer_model(spark):
    points = np.random.default_rng(4).random((200, 5))
    df = make_examples_df(spark, points, points[:, :3].argmax(axis=1))
    short_model, long_model = (
        BoostedTrees.fit(df, BoostingSettings(num_rounds, 2, 5, 0.2))
        for num_rounds in (3, 8)
    )
    assert (
        sorted(short_model.by_round(df).collect())
        == sorted(long_model.by_round(df).collect())[:4]
    )


def test_model_depends_only_on_train_split(spark, processed, model_dir):
    val_df = filter_labelled(processed, "val")
    saved = Classifier.load(spark, model_dir)
    retrained = train_boosted_classifier(
        split(processed, "train").repartition(3), SMALL_BOOSTER
    )
    predictions = sorted(
        saved.predict(val_df).select("comment_id", "category", "predicted").collect()
    )
    assert retrained.vocabulary == saved.vocabulary
    assert (
        sorted(
            retrained.predict(val_df)
            .select("comment_id", "category", "predicted")
            .collect()
        )
        == predictions
    )
    assert macro_recall(row[1:] for row in predictions) >= 0.65


def test_training_succeeds_with_empty_vocabulary(spark, processed, tmp_path):
    train_df = (
        filter_labelled(processed, "train")
        .limit(4)
        .withColumn("clean_comment", lit("x !"))
    )
    train_boosted_classifier(train_df, BoostingSettings(n_estimators=2)).save(
        spark, str(tmp_path)
    )
    classifier = Classifier.load(spark, str(tmp_path))
    assert classifier.vocabulary.num_features == 4
    assert sum(classifier.confusion(train_df).values()) == 4


@pytest.fixture
def params_file(tmp_path):
    path = tmp_path / "params.toml"
    path.write_text("[model_building]\nn_estimators = 20\nmax_features = 500\n")
    return str(path)


@pytest.mark.parametrize("missing", ["classifier", "vocabulary", "model"])
def test_load_error_names_missing_artifact(spark, model_dir, tmp_path, missing):
    for artifact in Path(model_dir.removeprefix("file:")).iterdir():
        if missing not in artifact.name:
            (tmp_path / artifact.name).symlink_to(artifact)
    with pytest.raises(FileNotFoundError, match=f"no saved {missing}"):
        Classifier.load(spark, str(tmp_path))
