"""Small test cases with hand-computed expected values."""

import math

import pytest

from moodmill.operators import agreement, distributions, matrices
from moodmill.operators.layout import create_local_df
from moodmill.operators.vectorizing import TFIDF, Vocabulary
from moodmill.settings import UNIGRAM_SETTINGS
from moodmill.sources.tables import SCHEMAS
from tests.compare import assert_same_rows


def sizes(spark, **groups):
    records = (
        (label, size) for label, group_sizes in groups.items() for size in group_sizes
    )
    return create_local_df(spark, records, "label string, size int")


def test_box_plots(spark):
    df = sizes(
        spark, outlier=[1, 2, 3, 4, 5, 100], on_the_fence=[1, 2, 3, 4, 7], alone=[9]
    )
    assert sorted(distributions.boxplots(df, "size", "label").collect()) == [
        ("alone", 1, 9, 9, 9, 9, 9, 0, 9),
        ("on_the_fence", 5, 2, 3, 4, 1, 7, 0, 7),
        ("outlier", 6, 2.25, 3.5, 4.75, 1, 5, 1, 100),
    ]


def test_densities(spark):
    # For the values 0 and 2 the bandwidth is sqrt(2) * 2 ** -0.2, or 1.23114.
    density_df = distributions.densities(
        sizes(spark, two=[0, 2], flat=[5, 5]), ["size"], "label", points=3
    )
    labels, x_values, densities = zip(
        *sorted(density_df.select("label", "x", "density").collect())
    )
    assert labels == ("two",) * 3
    assert x_values == pytest.approx([-3.69343, 1, 5.69343], abs=1e-5)
    assert densities == pytest.approx([0.00180, 0.23299, 0.00180], abs=1e-5)


def test_tfidf_weights(spark):
    records = [(1, "good good film"), (2, "bad film"), (3, "x")]
    comments_df = create_local_df(
        spark, records, "comment_id bigint, clean_comment string"
    )
    entries_df = matrices.document_term_entries(
        comments_df, Vocabulary.fit(comments_df, UNIGRAM_SETTINGS), TFIDF
    )
    rare_idf = 1 + math.log(4 / 2)
    common_idf = 1 + math.log(4 / 3)
    first_norm = math.hypot(2 * rare_idf, common_idf)
    second_norm = math.hypot(rare_idf, common_idf)
    assert_same_rows(
        entries_df.select("comment_id", "term", "weight").collect(),
        [
            (1, "good", 2 * rare_idf / first_norm),
            (1, "film", common_idf / first_norm),
            (2, "bad", rare_idf / second_norm),
            (2, "film", common_idf / second_norm),
        ],
    )


def test_model_agreement(spark):
    true_labels = {1: 0, 2: 1, 70: 2, -5: None, 9: 1}
    runs = {
        "a": {1: 0, 2: 1, 70: 0, -5: 1, 9: 1},
        "b": {1: 0, 2: 2, 70: 2, -5: 0, 9: None},
        "c": {1: None},
    }
    records = [
        (run, example_id, true_labels[example_id], predicted)
        for run in runs
        for example_id, predicted in runs[run].items()
    ]
    predictions_df = create_local_df(
        spark, records + records[:2], SCHEMAS["holdout_predictions"]
    )
    assert agreement.model_agreement(predictions_df).collect() == [
        ("a", "b", 4, 3, 0.25, 1, 1)
    ]
