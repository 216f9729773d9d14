"""Reproducible random sampling and train/val/test splitting."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    row_number,
    shiftright,
    struct,
    when,
)

from moodmill.functions import draws
from moodmill.operators import layout
from moodmill.settings import SplitSettings

log = logging.getLogger(__name__)

# Each stratum is divided into 2^14 buckets by the leading bits of each row's random value.
_BUCKET_BITS = 14

QuotaFn = Callable[[Column], Column]


def sample(
    df: DataFrame, size: int, seed: int, key: Sequence[str] = ("comment_id",)
) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement."""
    return df.orderBy(draws.random_bits(seed, "sample", *key), *key).limit(size)


def assign_splits(
    df: DataFrame, settings: SplitSettings, key: Sequence[str] = ("comment_id",)
) -> DataFrame:
    """Add a randomly assigned ``split_name``; ``key`` must uniquely identify each row.

    With a stratify column, each stratum (including null) is split in exactly the configured
    proportions, rounded half up. Without one, rows are assigned independently with no shuffle,
    so the proportions are approximate.
    """
    column = settings.stratify_column
    if column and column.lower() not in map(str.lower, df.columns):
        log.warning(
            "there is no column %r to stratify by; splitting without regard to it",
            column,
        )
        column = None
    marked_df = (
        _mark_stratified_splits(df, column, settings, key)
        if column
        else _mark_random_splits(df, settings, key)
    )
    split_name = (
        when(col("_test"), "test").when(col("_held_out"), "val").otherwise("train")
    )
    return marked_df.select(*df.columns, split_name.alias("split_name"))


def split(df: DataFrame, *split_names: str) -> DataFrame:
    """Return the rows in the given splits."""
    return df.filter(col("split_name").isin(*split_names))


def filter_labelled(df: DataFrame, *split_names: str) -> DataFrame:
    """Return the labelled rows in the given splits, for use in training or evaluation."""
    return split(df, *split_names).filter(col("category").isNotNull())


def split_sizes(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return row counts and percentages of the total, grouped by split and any ``by`` columns."""
    total = df.select(count("*")).scalar()
    counts_df = df.groupBy("split_name", *by).agg(count("*").alias("num_rows"))
    return counts_df.withColumn("percent", 100 * col("num_rows") / total)


def log_split_sizes(df: DataFrame) -> None:
    """Log the sizes of the train, val and test splits."""
    sizes = dict(
        split(df, "train", "val", "test").groupBy("split_name").count().collect()
    )
    for name, size in sorted(sizes.items()):
        log.info(
            "split %s: %d rows (%.2f%%)", name, size, 100 * size / sum(sizes.values())
        )


def mark_quotas(
    df: DataFrame, stratify_column: str, sort_key: Column, quotas: Mapping[str, QuotaFn]
) -> DataFrame:
    """Add a boolean column per quota that flags the first N rows of each stratum by ``sort_key``.

    Each quota computes N from the stratum size. To avoid sorting a whole stratum, cumulative
    bucket counts locate the bucket containing the Nth row, and only that bucket is ranked to find
    the cutoff key. Every row is then compared with the cutoff within its own partition.
    """
    # Wrap the stratum in a struct, which is never null, to make the join key null-safe.
    keyed_df = df.withColumns(
        {"_stratum": struct(stratify_column), "_ticket": sort_key}
    )
    bucketed_df = keyed_df.select(
        "_stratum",
        "_ticket",
        shiftright("_ticket.draw", 64 - _BUCKET_BITS).alias("bucket"),
    )
    stratum_window = Window.partitionBy("_stratum")
    target_ranks = array(
        *(
            struct(
                lit(name).alias("quota"),
                (quota_fn(col("total")) - col("before")).alias("place"),
            )
            for name, quota_fn in quotas.items()
        )
    )
    boundaries_df = (
        bucketed_df.groupBy("_stratum", "bucket")
        .count()
        .withColumns(
            {
                "before": F.sum("count").over(stratum_window.orderBy("bucket"))
                - col("count"),
                "total": F.sum("count").over(stratum_window),
            }
        )
        .select("_stratum", "bucket", "count", inline(target_ranks))
        .filter(col("place").between(1, col("count")))
    )
    bucket_window = Window.partitionBy("_stratum", "quota").orderBy("_ticket")
    cutoffs_df = (
        bucketed_df.join(
            layout.broadcast_if_small(boundaries_df), ["_stratum", "bucket"]
        )
        .withColumn("rank", row_number().over(bucket_window))
        .filter(col("rank") == col("place"))
        .groupBy("_stratum")
        .agg(
            *(
                F.max(when(col("quota") == name, col("_ticket"))).alias(name)
                for name in quotas
            )
        )
    )
    flags = [
        coalesce(col("_ticket") <= col(name), lit(False)).alias(name) for name in quotas
    ]
    return keyed_df.join(
        layout.broadcast_if_small(cutoffs_df), "_stratum", "left"
    ).select(*df.columns, *flags)


def _mark_stratified_splits(
    df: DataFrame, column: str, settings: SplitSettings, key: Sequence[str]
) -> DataFrame:
    def make_quota(fraction: float) -> QuotaFn:
        return lambda total: F.round(total * lit(Decimal(str(fraction)))).cast("bigint")

    test_quota = make_quota(settings.test_size)
    val_quota = make_quota(settings.val_size)
    quotas = {
        "_test": test_quota,
        "_held_out": lambda total: test_quota(total) + val_quota(total),
    }
    return mark_quotas(
        df, column, draws.random_sort_key(settings.random_state, "split", *key), quotas
    )


def _mark_random_splits(
    df: DataFrame, settings: SplitSettings, key: Sequence[str]
) -> DataFrame:
    random_value = draws.random_fraction(settings.random_state, "split", *key)
    holdout_fraction = settings.test_size + settings.val_size
    return df.withColumns(
        {
            "_test": random_value < settings.test_size,
            "_held_out": random_value < holdout_fraction,
        }
    )
