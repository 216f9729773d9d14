"""Tests for model registration validation and run comparison metrics."""

import pytest

from moodmill.operators import agreement, metrics
from moodmill.operators.layout import create_local_df
from moodmill.plans import tracking_sql
from moodmill.sources.tables import SCHEMAS, read_table
from moodmill.tracking.registry import validate_registrations
from tests.compare import assert_matches_sql, assert_same_rows


def test_validation_keeps_all_registrations_when_most_are_invalid(spark):
    payloads = [
        '{"run_id": "known", "model_path": "m"}',
        '{"run_id": "other", "model_path": "m"}',
        *["{}"] * 8,
    ]
    records = ((i, None, "name", None, payloads[i % 10]) for i in range(2_000))
    registrations_df = create_local_df(spark, records, SCHEMAS["model_registrations"])
    result_df = validate_registrations(
        registrations_df, create_local_df(spark, [("known",)], "run_id string")
    )
    assert dict(result_df.groupBy("reason").count().collect()) == {
        None: 200,
        "unknown_run": 200,
        "no_run_id": 1_600,
    }


def test_tiled_model_agreement_matches_sql(spark, medium_dir):
    tiled_df = agreement.model_agreement(
        read_table(spark, medium_dir, "holdout_predictions"), runs_per_tile=2
    )
    assert_matches_sql(tiled_df, medium_dir, tracking_sql.MODEL_AGREEMENT)


def test_classification_report_matches_hand_computed_values(spark):
    label_pairs = [(0, 0)] * 3 + [(0, 1), (1, 1), (1, 1), (2, 1), (None, 1)]
    records = (
        ("run", example_id, *pair) for example_id, pair in enumerate(label_pairs)
    )
    predictions_df = create_local_df(spark, records, SCHEMAS["holdout_predictions"])
    assert_same_rows(
        metrics.classification_report(metrics.confusion_counts(predictions_df))
        .drop("run_id")
        .collect(),
        [
            ("0", 1.0, 3 / 4, 6 / 7, 4),
            ("1", 1 / 2, 1.0, 2 / 3, 2),
            ("2", 0.0, 0.0, 0.0, 1),
            ("macro avg", 1 / 2, 7 / 12, 32 / 63, 7),
            ("weighted avg", 5 / 7, 5 / 7, 100 / 147, 7),
        ],
    )
