"""Jobs that report data quality issues in the raw corpus and filter out unusable rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodmill.functions import labels
from moodmill.operators import cleaning, exploration, quality, splitting
from moodmill.plans import inputs


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the corpus: each column's data type and its non-null and null counts."""
    return quality.profile_columns(inputs.raw_comments(spark, data_dir))


def missing_text_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with null comment text for each label."""
    return quality.missing_text_by_label(inputs.raw_comments(spark, data_dir))


def duplicate_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each duplicate of a labelled comment with the ID of its first occurrence."""
    return quality.find_duplicates(inputs.raw_comments(spark, data_dir))


def repeats_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each label's duplicate count and largest duplicate group size to detect copy-paste spam."""
    return quality.duplicate_stats_by_label(inputs.raw_comments(spark, data_dir))


def usable_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete, deduplicated, non-blank comments with their text unchanged."""
    return quality.filter_usable_comments(inputs.raw_comments(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by each preprocessing filter."""
    return cleaning.preprocessing_funnel(
        inputs.raw_comments(spark, data_dir), inputs.cleaner(spark, data_dir)
    )


def text_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find comments that are blank or contain leading or trailing spaces, newlines or URLs."""
    return quality.flag_text_issues(inputs.raw_comments(spark, data_dir))


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each comment's label as a class index and signed polarity, and flag unknown labels."""
    label = col("sentiment")
    return inputs.raw_comments(spark, data_dir).select(
        "comment_id",
        labels.category(label).alias("category"),
        labels.polarity(label).alias("polarity"),
        labels.is_known(label).alias("is_known"),
    )


def sample_comments(
    spark: SparkSession, data_dir: str, size: int = 5, seed: int = 42
) -> DataFrame:
    """Sample comments for manual inspection; the sample is deterministic for a given seed."""
    return splitting.sample(inputs.raw_comments(spark, data_dir), size, seed)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of distinct comments for each label."""
    return exploration.label_distribution(inputs.raw_comments(spark, data_dir))
