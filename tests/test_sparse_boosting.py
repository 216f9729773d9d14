"""Tests for sparse gradient boosting, checked against Spark ML trees."""

import numpy as np
import pytest

from moodmill.models import histograms, sparse_boosting, sparse_growth
from moodmill.models.boosting import MARGINS, BoostedTrees, SparseBoostedTrees
from moodmill.settings import BoostingSettings
from tests.points import make_examples_df


def test_sparse_margins_match_spark_ml_above_dense_limit(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(6)
    points = rng.integers(-3, 6, (900, 12)) * (rng.random((900, 12)) < 0.4)
    labels = (
        points[:, [7, 2, 5]] - points[:, [1, 8, 3]] / 2 + 4 * rng.random((900, 3))
    ).argmax(axis=1)
    df = make_examples_df(spark, points.astype(float), labels).selectExpr(
        "*", "1.5 + sin(comment_id) AS weight"
    )
    settings = BoostingSettings(3, 3, 20, 0.3, 1)
    dense_model = BoostedTrees.fit(df, settings)

    monkeypatch.setattr(sparse_growth, "MAX_DENSE_CELLS", points.size - 1)
    monkeypatch.setattr(sparse_boosting, "_ROUNDS_PER_COPY", 2)
    BoostedTrees.fit(df, settings).save(str(tmp_path / "model"))
    sparse_model = BoostedTrees.load(spark, str(tmp_path / "model"))
    assert isinstance(sparse_model, SparseBoostedTrees)
    for evaluate in (
        lambda model: model.margins(df).select("comment_id", *MARGINS),
        lambda model: model.by_round(df),
    ):
        assert np.allclose(
            sorted(evaluate(sparse_model).collect()),
            sorted(evaluate(dense_model).collect()),
        )


@pytest.mark.parametrize("max_bins", [2, 3, 32])
def test_rare_feature_gets_zero_bin_and_equal_frequency_bins(max_bins):
    values = np.linspace(1, 2, 620)
    thresholds = histograms.compute_bin_thresholds(values, 1_000_000, max_bins)
    bin_counts = np.bincount(thresholds.searchsorted(values))
    assert len(thresholds) == max_bins - 1 and thresholds[0] == 0.5
    assert bin_counts[0] == 0 and np.ptp(bin_counts[1:]) <= 2
