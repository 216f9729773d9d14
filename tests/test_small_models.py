"""Tests for the two model versions that seed a new registry."""

from unittest.mock import Mock

from moodmill.models import fitting
from moodmill.operators.vectorizing import Vocabulary
from moodmill.plans import serving


def test_both_versions_share_vocabulary_and_training_rows(spark, data_dir, monkeypatch):
    monkeypatch.setattr(Vocabulary, "fit", Mock(wraps=Vocabulary.fit))
    monkeypatch.setattr(fitting, "training_rows", Mock(wraps=fitting.training_rows))
    predictions = serving.score_with_registered_model(spark, data_dir).collect()
    assert {row.model_version for row in predictions} == {2}
    assert Vocabulary.fit.call_count == fitting.training_rows.call_count == 1
