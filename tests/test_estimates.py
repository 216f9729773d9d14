"""Tests for approximate and heuristic statistics, checked against exact or brute-force results."""

import bisect
from collections import defaultdict

import numpy as np
import pytest

from moodmill.operators import distributions, sketches, word_clouds
from moodmill.operators.layout import create_local_df
from moodmill.plans import exploration, features, inputs_sql
from moodmill.plans.exploration_sql import EXPLORE_COMMENTS
from tests.compare import query_records, query_rows


@pytest.fixture(scope="module")
def term_counts(data_dir):
    cleaned_sql = f"({inputs_sql.with_clean_comment(inputs_sql.DISTINCT_COMMENTS)})"
    sql = f"SELECT term, count(*) FROM ({inputs_sql.clean_terms(cleaned_sql)}) GROUP BY term"
    return dict(query_rows(data_dir, sql)[1])


@pytest.fixture(scope="module")
def sorted_measures(data_dir):
    groups = defaultdict(list)
    for row in query_records(data_dir, EXPLORE_COMMENTS):
        for measure in exploration.ALL_MEASURES:
            bisect.insort(groups[row["sentiment"], measure], row[measure])
    return groups


def test_frequent_terms_are_exact_below_sketch_capacity(spark, data_dir, term_counts):
    estimates = dict(features.approx_vocabulary(spark, data_dir).collect())
    assert len(estimates) == 10_000
    assert estimates.items() <= term_counts.items()
    assert max(
        count for term, count in term_counts.items() if term not in estimates
    ) <= min(estimates.values())


@pytest.mark.parametrize("count", [20, 500])
def test_saturated_sketches_retain_frequent_terms(spark, count):
    texts = [f"common{i % 20} rare{i}" for i in range(30_000)]
    comments_df = create_local_df(spark, zip(texts), "clean_comment string")
    estimates = dict(
        sketches.frequent_terms(
            comments_df, (1, 1), count, terms_per_sketch=48
        ).collect()
    )
    assert len(estimates) == count
    assert all(
        abs(estimates[f"common{i}"] - 1_500) <= 60_000 * 3.5 / (64 * 64)
        for i in range(20)
    )


def test_distinct_term_estimates_are_within_five_percent(spark, data_dir, term_counts):
    estimates = features.approx_distinct_terms(spark, data_dir).collect()
    assert sorted(row.ngram_size for row in estimates) == [1, 2, 3]
    for ngram_size, occurrences, num_distinct in estimates:
        counts = [
            count
            for term, count in term_counts.items()
            if len(term.split()) == ngram_size
        ]
        assert occurrences == sum(counts)
        assert num_distinct == pytest.approx(len(counts), rel=0.05)


def test_ngram_sizes_without_terms_have_zero_counts(spark):
    comments_df = create_local_df(spark, [("one",), ("",)], "clean_comment string")
    assert sorted(sketches.distinct_terms(comments_df, 3).collect()) == [
        (1, 1, 1),
        (2, 0, 0),
        (3, 0, 0),
    ]


def test_quantile_estimates_are_within_rank_error_bound(
    spark, data_dir, sorted_measures
):
    estimates = exploration.approx_measure_quantiles(spark, data_dir).collect()
    assert len(estimates) == 3 * 4 * 4
    for label, measure, percentile, num_rows, estimate in estimates:
        values = sorted_measures[label, measure]
        assert num_rows == len(values) and estimate in values
        assert (
            bisect.bisect_left(values, estimate)
            <= (percentile / 100 + 0.002) * num_rows + 1
        )
        assert (
            bisect.bisect_right(values, estimate)
            >= (percentile / 100 - 0.002) * num_rows - 1
        )


def test_confidence_intervals_contain_median_even_for_small_groups(
    spark, data_dir, sorted_measures
):
    for row in exploration.median_intervals(spark, data_dir).collect():
        values = sorted_measures[row.sentiment, row.measure]
        assert (row.num_rows, row.median) == (len(values), np.median(values))
        assert values[0] <= row.ci_low <= row.median <= row.ci_high <= values[-1]


def test_median_confidence_interval_matches_bootstrap(spark):
    values = np.arange(401)
    medians = np.median(
        np.random.default_rng(0).choice(values, (20_000, len(values))), axis=1
    )
    df = create_local_df(
        spark, (("all", int(value)) for value in values), "label string, size int"
    )
    interval = (
        distributions.medians(df, ["size"], "label").select("ci_low", "ci_high").first()
    )
    assert list(interval) == pytest.approx(np.percentile(medians, [2.5, 97.5]), abs=1)


def test_word_cloud_detects_collocations_and_merges_word_variants(spark):
    texts = ["New York, the cats the 2025 Cat The cat the boss"] * 40 + [
        "new news lens"
    ]
    records = ((text.split(), "mixed") for text in texts)
    comments_df = create_local_df(
        spark, records, "words array<string>, sentiment string"
    )
    cloud_df = word_clouds.phrase_weights(
        comments_df, create_local_df(spark, [("the",)], "word string"), 4
    )
    assert sorted(cloud_df.collect()) == [
        ("all", "New", 1, 2, 2 / 120),
        ("all", "New York", 2, 40, 40 / 120),
        ("all", "boss", 1, 40, 40 / 120),
        ("all", "cat", 1, 120, 1.0),
    ]


def test_word_in_every_comment_forms_only_significant_collocations(spark):
    texts = [f"left{i} video right{i}" for i in range(3_000)] + ["music video"] * 300
    comments_df = create_local_df(
        spark,
        ((text.split(), None) for text in texts),
        "words array<string>, sentiment string",
    )
    cloud_df = word_clouds.phrase_weights(
        comments_df, create_local_df(spark, [("the",)], "word string"), 2
    )
    assert sorted(cloud_df.collect()) == [
        ("all", "music video", 2, 300, 0.1),
        ("all", "video", 1, 3_000, 1.0),
    ]


def test_word_cloud_is_built_for_each_label(spark, data_dir):
    phrases = exploration.word_cloud_phrases(spark, data_dir).collect()
    for scope in ("all", "positive", "neutral", "negative"):
        weights = [row.weight for row in phrases if row.scope == scope]
        assert len(weights) == 200 and max(weights) == 1 and min(weights) > 0
