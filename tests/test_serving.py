"""Tests that all scoring paths return the same score for a text and that invalid input does not fail a job."""

import json

import pytest
from pyspark.sql.functions import col, raise_error, when

from moodmill.functions.labels import POLARITIES
from moodmill.models.boosting import MARGINS, BoostedTrees
from moodmill.operators.cleaning import has_words
from moodmill.operators.layout import create_local_df
from moodmill.plans import inputs, serving, serving_sql
from moodmill.sources.outputs import OutputTable
from tests.compare import assert_same_rows, macro_recall, query_records


@pytest.fixture(scope="module")
def requests(data_dir):
    return query_records(data_dir, f"FROM {serving_sql.VALIDATED_REQUESTS}")


@pytest.fixture(scope="module")
def scores(spark, data_dir, model_dir, requests):
    """Map each stripped request text to its score, computed independently of the request."""
    texts = {text.strip() for request in requests for text in request["comments"] or []}
    comments_df = create_local_df(spark, zip(texts), "comment_text string")
    scored_df = inputs.load_scorer(spark, data_dir, model_dir).score(comments_df)
    return dict(scored_df.select("comment_text", "score").collect())


def read_responses(spark, folder):
    responses_df = OutputTable(spark, folder).read().filter("response IS NOT NULL")
    return {row.request_id: json.loads(row.response) for row in responses_df.collect()}


def test_scores_entire_corpus(spark, data_dir, model_dir):
    scored_df = serving.score_comments(spark, data_dir, model_dir)
    rows = (
        inputs.raw_comments(spark, data_dir)
        .join(scored_df, "comment_id", "full")
        .collect()
    )
    results = {
        (row.comment_text and row.comment_text.strip(), *row[3:]) for row in rows
    }
    results_by_text = {result[0]: result[1:] for result in results}
    assert len(results_by_text) == len(results)
    assert results_by_text[None] == ("null_comment", None, None, None)
    assert results_by_text[""] == ("empty_comment", None, None, None)
    assert results_by_text["http://only.url/path"] == (None, False, 0, "neutral")
    eval_rows = [
        row
        for row in rows
        if row.comment_id > 0 and row.sentiment in POLARITIES and not row.error
    ]
    assert all(POLARITIES[row.score_name] == row.score for row in eval_rows)
    assert macro_recall((row.sentiment, row.score_name) for row in eval_rows) >= 0.6


def test_skips_margins_for_text_without_words(spark, data_dir, model_dir, monkeypatch):
    original_margins = BoostedTrees.margins

    def compute_guarded_margins(model, df):
        guarded = {
            name: when(has_words(), col(name)).otherwise(raise_error("no words"))
            for name in MARGINS
        }
        return original_margins(model, df).withColumns(guarded)

    monkeypatch.setattr(BoostedTrees, "margins", compute_guarded_margins)
    scored_df = inputs.load_scorer(spark, data_dir, model_dir).score(
        inputs.raw_comments(spark, data_dir)
    )
    assert {row.used_model for row in scored_df.collect()} == {True, False, None}


def test_scores_single_requests(spark, data_dir, model_dir, requests, scores, tmp_path):
    expected_rows, expected_responses = [], {}
    for request in (r for r in requests if r["endpoint"] == "/predict"):
        text = request["comments"][0] if request["status_code"] == 200 else None
        expected_rows.append(
            (
                request["request_id"],
                request["status_code"],
                text,
                text and scores[text.strip()],
            )
        )
        if text:
            expected_responses[request["request_id"]] = {
                "comment": text,
                "sentiment": scores[text.strip()],
            }
    result_df = serving.score_single_requests(spark, data_dir, model_dir, str(tmp_path))
    assert_same_rows(result_df.collect(), expected_rows)
    assert read_responses(spark, tmp_path / "single_responses") == expected_responses


def test_batch_responses_preserve_comment_order(
    spark, data_dir, model_dir, requests, scores, tmp_path
):
    expected_rows, expected_responses = [], {}
    for request in (r for r in requests if r["endpoint"] == "/batch_predict"):
        texts = request["comments"] if request["status_code"] == 200 else None
        sentiments = texts and [scores[text.strip()] for text in texts]
        expected_rows.append(
            (request["request_id"], request["status_code"], texts, sentiments)
        )
        if texts is not None:
            expected_responses[request["request_id"]] = [
                {"comment": t, "sentiment": scores[t.strip()]} for t in texts
            ]
    result_df = serving.score_batch_requests(spark, data_dir, model_dir, str(tmp_path))
    assert_same_rows(result_df.collect(), expected_rows)
    assert read_responses(spark, tmp_path / "batch_responses") == expected_responses


def test_scores_with_latest_registered_version(spark, data_dir, requests):
    rows = serving.score_with_registered_model(spark, data_dir).collect()
    valid_requests = [
        r
        for r in requests
        if r["endpoint"].endswith("_registry") and r["status_code"] == 200
    ]
    expected_rows = [
        (r["request_id"], i, text, 2)
        for r in valid_requests
        for i, text in enumerate(r["comments"])
    ]
    assert_same_rows((row[:4] for row in rows), expected_rows)
    assert all(
        row.sentiment in ((-1, 0, 1) if row.used_model else (0,)) for row in rows
    )


def test_missing_model_fails_before_writing_output(spark, data_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="no saved classifier"):
        serving.score_comments(
            spark, data_dir, str(tmp_path / "nowhere"), str(tmp_path)
        )
    assert not list(tmp_path.iterdir())
