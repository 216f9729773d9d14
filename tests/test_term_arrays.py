"""Tests for Arrow-based term counting and weighting, checked against built-in Spark expressions and transformers."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import count, count_distinct, lit, nullif

from moodmill.models.boosting import SparseBoostedTrees
from moodmill.models.tree_table import TreeTable
from moodmill.operators import term_arrays
from moodmill.operators.cleaning import MEASURES
from moodmill.operators.vectorizing import (
    BAG_OF_WORDS,
    TFIDF,
    Vocabulary,
    term_counts,
    term_occurrences,
)
from moodmill.settings import VocabularySettings

# These comments are synthetic test data.
TEXTS = [
    "good good video, good video!",
    "",
    "a b",
    "not a good_one 42 x9",
    "café naïve\tGood 日本 video",
    "video",
    "?",
]


@pytest.fixture
def comments(spark, monkeypatch):
    monkeypatch.setattr(term_arrays, "_BYTES_AT_A_TIME", 40)
    records = [(i, text, i % 3, 0, len(text), i) for i, text in enumerate(TEXTS * 3)]
    return spark.createDataFrame(
        records, ["comment_id", "clean_comment", *MEASURES]
    ).coalesce(2)


@pytest.fixture
def stumps(spark):
    """Return boosted stumps that predict class 2 if the second feature is positive and class 0 otherwise."""
    tree = {
        "depth": 1,
        "place": [1, 0, 0],
        "threshold": [0.0, np.inf, np.inf],
        "left": [1, 1, 2],
    }
    return SparseBoostedTrees(
        TreeTable.of(
            spark, [{**tree, "value": [0.0, 0.0, label]} for label in range(3)]
        )
    )


@pytest.mark.parametrize("ngram_range", [(1, 3), (2, 9)])
def test_term_counts_match_aggregated_occurrences(comments, ngram_range):
    df = comments.withColumn("clean_comment", nullif("clean_comment", lit("?")))
    expected_df = (
        term_occurrences(df, ngram_range)
        .groupBy("term")
        .agg(count("*"), count_distinct("comment_id"))
    )
    assert sorted(term_counts(df, ngram_range).collect()) == [
        ("", 18, 18),
        *sorted(expected_df.collect()),
    ]


@pytest.mark.parametrize(
    ("weighting", "ngram_range"),
    [(TFIDF, (1, 3)), (BAG_OF_WORDS, (1, 1)), (TFIDF, (9, 9))],
)
def test_vectors_match_spark_ml_exactly(comments, weighting, ngram_range):
    vocabulary = Vocabulary.fit(comments, VocabularySettings(ngram_range, 12))
    assembler = VectorAssembler(
        inputCols=["term_vector"] * bool(vocabulary.entries) + [*MEASURES],
        outputCol="expected",
    )
    rows = assembler.transform(
        vocabulary.vectorize(vocabulary.assemble(comments, weighting), weighting)
    ).collect()
    assert len(rows) == 21 and all(
        row.features == row.expected and row.features.values.all() for row in rows
    )


def test_vectorization_and_prediction_share_one_arrow_eval_node(
    comments, stumps, capsys
):
    stumps.predict(Vocabulary.fit(comments).assemble(comments, TFIDF)).select(
        "predicted"
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == plan.count("summed(assembled(") == 1


def test_trees_accept_dense_and_sparse_vectors_in_one_batch(spark, stumps):
    vectors = [
        Vectors.dense(0, 2, 0),
        Vectors.sparse(3, {2: 1}),
        Vectors.sparse(3, {1: 1}),
        Vectors.dense(1, 0, 1),
    ]
    df = spark.createDataFrame(
        [(vector,) for vector in vectors], ["features"]
    ).coalesce(1)
    assert [row.predicted for row in stumps.predict(df).collect()] == [2, 0, 2, 0]
