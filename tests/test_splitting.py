"""Tests that samples and splits have exact sizes, are deterministic and are not biased by ID."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from moodmill.operators import layout, rebalancing, splitting
from moodmill.plans import ingestion, inputs_sql
from moodmill.plans.rebalancing import random_undersample, rebalanced_class_sizes
from moodmill.settings import SplitSettings
from tests.compare import assert_matches_sql, query_rows

CLASS_SIZES = {
    "positive": 700,
    "neutral": 200,
    "negative": 100,
    None: 25,
    "": 3,
    "mixed": 1,
}


@pytest.fixture
def comments(spark):
    labels = [label for label, size in CLASS_SIZES.items() for _ in range(size)]
    return layout.create_local_df(
        spark, enumerate(labels), "comment_id bigint, sentiment string"
    )


def test_splits_preserve_label_proportions_regardless_of_partitioning(
    comments, monkeypatch
):
    assignments = sorted(splitting.assign_splits(comments, SplitSettings()).collect())
    sizes = Counter((row.sentiment, row.split_name) for row in assignments)
    assert {
        label: [sizes[label, name] for name in ("train", "val", "test")]
        for label in CLASS_SIZES
    } == {
        "positive": [490, 70, 140],
        "neutral": [140, 20, 40],
        "negative": [70, 10, 20],
        None: [17, 3, 5],
        "": [2, 0, 1],
        "mixed": [1, 0, 0],
    }
    assert 50 < sum(row.split_name == "test" for row in assignments[:350]) < 90

    monkeypatch.setattr(layout, "MAX_BROADCAST_ROWS", 2)
    join_fallback_df = splitting.assign_splits(
        comments.repartition(5), SplitSettings(stratify_column="Sentiment")
    )
    assert sorted(join_fallback_df.collect()) == assignments


def test_split_sizes_are_exact_with_large_buckets(spark):
    df = spark.range(200_005).select(
        col("id").alias("comment_id"), lit("x").alias("sentiment")
    )
    sizes_df = (
        splitting.assign_splits(df, SplitSettings()).groupBy("split_name").count()
    )
    assert dict(sizes_df.collect()) == {"test": 40_001, "val": 20_001, "train": 140_003}


def test_missing_stratify_column_only_logs_warning(comments, caplog):
    splits_df = splitting.assign_splits(comments, SplitSettings(stratify_column="mood"))
    sizes = dict(splits_df.groupBy("split_name").count().collect())
    total = comments.count()
    assert "no column 'mood'" in caplog.text
    for name, fraction in {"train": 0.7, "val": 0.1, "test": 0.2}.items():
        assert abs(sizes[name] - fraction * total) <= 2 * total**0.5 + 1


@pytest.mark.parametrize(
    ("test_size", "val_size"), [(0, 0.1), (0.2, -0.1), (1, 0.1), (0.5, 0.5)]
)
def test_rejects_invalid_split_fractions(test_size, val_size):
    with pytest.raises(ValueError, match="test_size"):
        SplitSettings(test_size, val_size)


def test_sample_depends_only_on_seed(comments):
    sampled_rows = set(splitting.sample(comments, 5, 42).collect())
    assert len(sampled_rows) == 5
    assert (
        set(splitting.sample(comments.repartition(7), 5, 42).collect()) == sampled_rows
    )
    assert set(splitting.sample(comments, 5, 43).collect()) != sampled_rows
    assert splitting.sample(comments.limit(3), 5, 42).count() == 3


def test_undersampling_reduces_every_class_to_minority_size(spark):
    labels = [0] * 300 + [1] * 500 + [2] * 40
    examples_df = layout.create_local_df(
        spark, enumerate(labels), "comment_id bigint, category int"
    )
    sampled_rows = set(rebalancing.undersample(examples_df).collect())
    assert Counter(row.category for row in sampled_rows) == {0: 40, 1: 40, 2: 40}
    assert sampled_rows <= set(examples_df.collect())
    assert (
        set(rebalancing.undersample(examples_df.repartition(3)).collect())
        == sampled_rows
    )


def test_split_jobs_assign_each_comment_once(spark, data_dir):
    labels = dict(
        query_rows(data_dir, "SELECT comment_id, sentiment FROM raw_comments")[1]
    )
    stratified_rows = ingestion.stratified_split(spark, data_dir).collect()
    assert sorted(row[:2] for row in stratified_rows) == sorted(labels.items())
    test_counts = Counter(
        row.sentiment for row in stratified_rows if row.split_name == "test"
    )
    assert all(
        test_counts[label] == (2 * size + 5) // 10
        for label, size in Counter(labels.values()).items()
    )
    random_rows = ingestion.random_split(spark, data_dir).collect()
    assert sorted(row.comment_id for row in random_rows) == sorted(labels)
    assert sum(row.split_name == "train" for row in random_rows) / len(
        labels
    ) == pytest.approx(0.7, abs=0.06)


def test_rebalancing_jobs_balance_train_classes(spark, data_dir):
    train_sql = f"FROM ({inputs_sql.PROCESSED_SPLITS}) WHERE split_name = 'train' AND category IS NOT NULL"
    examples = query_rows(
        data_dir, f"SELECT comment_id, category, clean_comment {train_sql}"
    )[1]
    sizes = Counter(label for _, label, _ in examples)
    sampled_rows = set(random_undersample(spark, data_dir).collect())
    assert sampled_rows <= set(examples)
    assert Counter(row.category for row in sampled_rows) == dict.fromkeys(
        sizes, min(sizes.values())
    )
    rebalanced_sizes = {
        row[:2]: row[2:] for row in rebalanced_class_sizes(spark, data_dir).collect()
    }
    for label, size in sizes.items():
        assert rebalanced_sizes["class_weights", label] == pytest.approx(
            (size, sizes.total() / 3)
        )
        assert rebalanced_sizes["oversampling", label][0] == max(sizes.values())
        assert rebalanced_sizes["undersampling", label][0] == min(sizes.values())


def test_prepare_then_split_keeps_each_comment_once(spark, data_dir):
    prepared_df = ingestion.prepare_then_split(spark, data_dir)
    single_split_sql = "(SELECT *, '' AS split_name FROM raw_comments)"
    expected_sql = (
        f"SELECT * EXCLUDE split_name FROM ({inputs_sql.processed(single_split_sql)})"
    )
    assert_matches_sql(prepared_df.drop("split_name"), data_dir, expected_sql)
    sizes = Counter(prepared_df.select("category", "split_name").collect())
    for label in (0, 1, 2, None):
        total = sum(sizes[label, name] for name in ("train", "val", "test"))
        assert (sizes[label, "test"], sizes[label, "val"]) == (
            (2 * total + 5) // 10,
            (total + 5) // 10,
        )
