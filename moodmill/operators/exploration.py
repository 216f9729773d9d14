"""Per-comment text measures that underlie all length statistics, and label counts for the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    expr,
    length,
    try_divide,
    when,
)

from moodmill.functions import labels, text
from moodmill.operators import layout, quality
from moodmill.operators.cleaning import Cleaner, count_words, has_words
from moodmill.operators.word_maps import WordMap, get_stop_word_list


def measure_comments(
    comments: DataFrame, stop_words: DataFrame | None = None
) -> DataFrame:
    """Deduplicate comments and add ``tidy_text`` with its word, character and punctuation counts.

    If ``stop_words`` is given, also add ``num_stop_words``, which includes negations.
    """
    return _with_measures(quality.deduplicate_comments(comments), stop_words).drop(
        "comment_text"
    )


def distinct_measures(
    comments: DataFrame, stop_words: DataFrame | None = None
) -> DataFrame:
    """Return only the ``sentiment`` and measure columns of :func:`measure_comments`.

    Measures are computed before the shuffle, and deduplication uses a content hash instead of the full text.
    """
    measures_df = _with_measures(
        comments.filter(quality.is_complete()).select(*quality.CONTENT), stop_words
    )
    measure_cols = [
        name
        for name in measures_df.columns
        if name not in (*quality.CONTENT, "tidy_text")
    ]
    by_content = measures_df.groupBy(quality.content_hash().alias("key"), "sentiment")
    return by_content.agg(*(F.min(name).alias(name) for name in measure_cols)).drop(
        "key"
    )


def _with_measures(comments: DataFrame, stop_words: DataFrame | None) -> DataFrame:
    normalized_text = col("tidy_text")
    df = comments.withColumn(
        "tidy_text", text.normalize_whitespace(col("comment_text"))
    )
    # Whitespace normalization does not change the words, so a plan that only counts words can skip it.
    if stop_words is None:
        df = df.withColumn("word_count", array_size(text.words(col("comment_text"))))
    else:
        stop_word_map = WordMap.dropping(get_stop_word_list(stop_words, "cleaning"))
        df = count_words(df, col("comment_text"), stop_word_map)
    return df.withColumns(
        {
            "num_chars": length(normalized_text),
            "num_punctuation_chars": text.count_punctuation(normalized_text),
        }
    )


def label_distribution(comments: DataFrame) -> DataFrame:
    """Return the count and percentage of distinct comments per label, rounded half up to two decimals."""
    by_label = quality.deduplicate_comments(comments).groupBy("sentiment")
    counts = layout.materialize(by_label.agg(count("*").alias("num_rows")))
    total = counts.select(F.sum("num_rows")).scalar()
    # Use integer arithmetic so that floating-point error cannot round an exact tie down.
    basis_points = expr("(20000 * num_rows + total) div (2 * total)")
    return counts.withColumn("total", total).select(
        "sentiment", "num_rows", (basis_points / 100).alias("percent")
    )


def split_report(raw_splits: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Compute row counts and percentages per split and class, before and after preprocessing, in a single scan."""
    label = col("sentiment")
    content_counts = raw_splits.groupBy("split_name", *quality.CONTENT).count()
    is_valid = quality.is_complete() & has_words()
    counts = (
        cleaner.clean(content_counts)
        .groupBy(
            "split_name",
            when(labels.is_known(label), label).otherwise("other").alias("class_name"),
        )
        .agg(
            F.sum("count").alias("raw_rows"), count_if(is_valid).alias("processed_rows")
        )
    )
    split_window = Window.partitionBy("split_name")
    total_rows = raw_splits.select(count("*")).scalar()
    return counts.withColumns(
        {
            "split_percent": 100 * F.sum("raw_rows").over(split_window) / total_rows,
            "class_percent": try_divide(
                100 * col("processed_rows"), F.sum("processed_rows").over(split_window)
            ),
        }
    )
