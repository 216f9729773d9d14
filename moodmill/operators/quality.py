"""Data quality checks for missing values, duplicates and blank text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from moodmill.functions import text
from moodmill.operators import layout

# Two rows are duplicates when they match exactly on these columns.
CONTENT = ("comment_text", "sentiment")

# How many of the largest duplicate groups are resolved by a broadcast join, at 40 bytes each.
HOT_GROUPS = 10_000


def is_complete() -> Column:
    """Check whether a comment has both text and a label."""
    return col("comment_text").isNotNull() & col("sentiment").isNotNull()


def content_hash() -> Column:
    """Return a 32-byte digest shared by duplicates, to store or shuffle instead of their text."""
    return unhex(sha2(to_json(array(*CONTENT)), 256))


def deduplicate_comments(comments: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate complete comments, keeping the lowest id and the number of ``copies``.

    The ``within`` columns extend the deduplication key. An aggregation is used instead of a window
    so that even a heavily duplicated text is reduced to one row per task before the shuffle.
    """
    return (
        comments.filter(is_complete())
        .groupBy(*within, *CONTENT)
        .agg(F.min("comment_id").alias("comment_id"), count("*").alias("copies"))
    )


def filter_usable_comments(comments: DataFrame) -> DataFrame:
    """Return complete, deduplicated, non-blank comments with their text unchanged."""
    non_blank = comments.filter(~text.is_blank(col("comment_text")))
    return deduplicate_comments(non_blank).select("comment_id", *CONTENT)


def find_duplicates(comments: DataFrame) -> DataFrame:
    """Return each occurrence of a complete comment after the first, with the original's id as ``first_id``.

    Rows in the largest groups are resolved by a broadcast join and then shuffled by their
    own id, so no task receives all the rows of a hot key.
    """
    hashed = comments.filter(is_complete()).withColumn("key", content_hash())
    duplicate_groups = layout.materialize(
        hashed.groupBy("key")
        .agg(F.min("comment_id").alias("first_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    hot_keys = (
        duplicate_groups.orderBy(desc("copies"), "first_id")
        .limit(HOT_GROUPS)
        .select("key", col("first_id").alias("hot_first_id"))
    )
    row_key = col("comment_id").cast("string").cast("binary")
    return (
        hashed.join(broadcast(hot_keys), "key", "left")
        .withColumn(
            "key", when(col("hot_first_id").isNull(), col("key")).otherwise(row_key)
        )
        .join(duplicate_groups, "key", "left")
        .select(
            "comment_id",
            coalesce("hot_first_id", "first_id").alias("first_id"),
            *CONTENT,
        )
        .filter(col("first_id") < col("comment_id"))
    )


def duplicate_stats_by_label(comments: DataFrame) -> DataFrame:
    """Count complete rows, distinct texts and duplicates per label, with the largest duplicate group's size."""
    return (
        deduplicate_comments(comments)
        .groupBy("sentiment")
        .agg(
            F.sum("copies").alias("num_rows"),
            count("*").alias("num_distinct"),
            F.sum(col("copies") - 1).alias("num_repeats"),
            F.max("copies").alias("largest_group"),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type and its non-null and null counts, in a single scan."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("num_rows"),
            count(df[name]).alias("num_filled"),
            (count("*") - count(df[name])).alias("num_null"),
        )
        for name, data_type in df.dtypes
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def missing_text_by_label(comments: DataFrame) -> DataFrame:
    """Count labelled rows with null text, per label."""
    return (
        comments.filter(col("comment_text").isNull() & col("sentiment").isNotNull())
        .groupBy("sentiment")
        .agg(count("*").alias("num_rows"))
    )


def flag_text_issues(comments: DataFrame) -> DataFrame:
    """Return issue flags for comments that are blank or contain leading or trailing spaces, newlines or URLs."""
    comment_text = col("comment_text")
    return comments.select(
        "comment_id",
        text.is_blank(comment_text).alias("is_blank"),
        text.has_edge_space(comment_text).alias("has_edge_space"),
        text.has_newline(comment_text).alias("has_newline"),
        text.has_url(comment_text).alias("has_url"),
    ).filter("is_blank OR has_edge_space OR has_newline OR has_url")
