"""Tests that training with a row limit vectorizes only the sampled rows and yields the same model."""

from dataclasses import replace

import pytest

from moodmill.models.boosting import MARGINS, BoostedTrees
from moodmill.models.classifier import train_boosted_classifier
from moodmill.operators import rebalancing
from moodmill.operators.splitting import filter_labelled
from moodmill.operators.vectorizing import TFIDF, Vocabulary
from moodmill.settings import SMALL_BOOSTER, VocabularySettings

SMALL_VOCABULARY = VocabularySettings((1, 1), 100)


@pytest.fixture
def assembled(monkeypatch):
    """Record the row count of each DataFrame passed to `Vocabulary.assemble`."""
    row_counts = []
    original_assemble = Vocabulary.assemble

    def assemble_spy(vocabulary, comments, weighting):
        row_counts.append(comments.count())
        return original_assemble(vocabulary, comments, weighting)

    monkeypatch.setattr(Vocabulary, "assemble", assemble_spy)
    return row_counts


def test_booster_samples_rows_before_vectorizing(processed, assembled):
    settings = replace(SMALL_BOOSTER, n_estimators=2, max_depth=2, max_train_rows=400)
    classifier = train_boosted_classifier(processed, settings, SMALL_VOCABULARY)
    assert assembled == [classifier.model.fitted_rows] and assembled[0] <= 400

    examples_df = classifier.vocabulary.assemble(
        rebalancing.with_class_weights(filter_labelled(processed, "train")), TFIDF
    )
    models = classifier.model, BoostedTrees.fit(examples_df, settings)
    actual, expected = (
        sorted(model.margins(examples_df).select("comment_id", *MARGINS).collect())
        for model in models
    )
    assert actual == expected
