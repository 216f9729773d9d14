"""Distribution statistics for integer measures, such as words per comment.

All exact statistics are derived from :func:`value_counts`. A corpus of n characters has at most
about sqrt(2n) distinct lengths, so each group's frequency table stays small regardless of its row
count, and window functions over it are safe.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    percentile_approx,
    posexplode,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from moodmill.operators import layout

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Box plot fences lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.959964

# Densities below this threshold are reported as 0.
MIN_DENSITY = 1e-12


def value_counts(
    df: DataFrame, measures: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``frequency`` of each ``value`` per group and ``measure``.

    ``up_to`` is the cumulative frequency up to and including the value; ``total`` is the group's row count.
    """
    window = Window.partitionBy(*group_cols, "measure")
    return (
        _unpivot_measures(df, measures, group_cols)
        .groupBy(*group_cols, "measure", "value")
        .agg(count("*").alias("frequency"))
        .withColumns(
            {
                "up_to": F.sum("frequency").over(window.orderBy("value")),
                "total": F.sum("frequency").over(window),
            }
        )
    )


def describe(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of each measure."""
    summary_df = (
        _with_moments(value_counts(df, measures), Window.partitionBy("measure"))
        .groupBy("measure")
        .agg(
            F.sum("frequency").alias("num_rows"),
            F.max("mean").alias("mean_value"),
            F.max("std_dev").alias("std_dev"),
            F.min("value").alias("min_value"),
            *(
                _quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            F.max("value").alias("max_value"),
        )
    )
    measures_df = layout.create_local_df(
        df.sparkSession, zip(measures), "measure string"
    )
    return measures_df.join(summary_df, "measure", "left").fillna({"num_rows": 0})


def medians(df: DataFrame, measures: Sequence[str], group_col: str) -> DataFrame:
    """Return each group's exact median and its 95% bootstrap confidence interval.

    Under resampling, the rank of the median is approximately normal around the middle rank with a
    standard deviation of sqrt(n) / 2. The bounds are looked up by rank, so no resampling is needed.
    """
    total = col("total")
    median_rank = (total - 1) / 2
    margin = Z_95 * sqrt(total) / 2
    return (
        value_counts(df, measures, [group_col])
        .groupBy(group_col, "measure")
        .agg(
            F.sum("frequency").alias("num_rows"),
            _quantile(0.5).alias("median"),
            _value_at_rank(floor(median_rank - margin)).cast("double").alias("ci_low"),
            _value_at_rank(least(ceil(median_rank + margin), total - 1))
            .cast("double")
            .alias("ci_high"),
        )
    )


def boxplots(df: DataFrame, measure: str, group_col: str) -> DataFrame:
    """Return each group's quartiles, whiskers and outlier count."""
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    window = Window.partitionBy(group_col, "measure")
    lower_fence = q1 - IQR_MULTIPLIER * (q3 - q1)
    upper_fence = q3 + IQR_MULTIPLIER * (q3 - q1)
    return (
        value_counts(df, [measure], [group_col])
        .withColumns(
            {
                name: _quantile(probability, window)
                for name, probability in QUARTILES.items()
            }
        )
        .groupBy(group_col, "measure")
        .agg(
            F.sum("frequency").alias("num_rows"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.min(least(when(value >= lower_fence, value), q1)).alias("whisker_low"),
            F.max(greatest(when(value <= upper_fence, value), q3)).alias(
                "whisker_high"
            ),
            F.sum(
                when(value.between(lower_fence, upper_fence), 0).otherwise(
                    col("frequency")
                )
            ).alias("num_outliers"),
            F.max(value).alias("max_value"),
        )
        .drop("measure")
    )


def histograms(df: DataFrame, measures: Sequence[str], num_bins: int) -> DataFrame:
    """Count rows in equal-width bins from each measure's minimum to its maximum, including empty bins."""
    if num_bins < 1:
        raise ValueError("a histogram needs at least one bin")
    window = Window.partitionBy("measure")
    low = col("low")
    span = col("span")
    bin_no = col("bin_no")
    bin_start = low + bin_no * span / num_bins
    return (
        value_counts(df, measures)
        .withColumn("low", F.min("value").over(window).cast("bigint"))
        .withColumn("span", greatest(F.max("value").over(window) - low, lit(1)))
        .withColumn(
            "bin_no",
            least(F.expr(f"{num_bins} * (value - low) div span"), lit(num_bins - 1)),
        )
        .groupBy("measure", "low", "span", "bin_no")
        .agg(F.sum("frequency").alias("num_rows"))
        .groupBy("measure", "low", "span")
        .agg(
            map_from_entries(collect_list(struct("bin_no", "num_rows"))).alias("filled")
        )
        .withColumn("bin_no", explode(sequence(lit(0), lit(num_bins - 1))))
        .select(
            "measure",
            "bin_no",
            bin_start.alias("bin_start"),
            (bin_start + span / num_bins).alias("bin_end"),
            coalesce(col("filled")[bin_no], lit(0)).alias("num_rows"),
        )
    )


def densities(
    df: DataFrame, measures: Sequence[str], group_col: str, points: int = 200
) -> DataFrame:
    """Compute Gaussian kernel density estimates with Scott's rule, to three bandwidths beyond the min and max.

    Groups with zero variance have no usable bandwidth and produce no rows.
    """
    window = Window.partitionBy(group_col, "measure")
    low = col("low")
    high = col("high")
    bandwidth = col("bandwidth")
    x = (
        low
        - 3 * bandwidth
        + col("point_no") * (high - low + 6 * bandwidth) / (points - 1)
    )
    kernel = exp(-F.pow((col("x") - col("value")) / bandwidth, 2) / 2)
    density = F.sum(
        col("frequency") * kernel / (col("total") * bandwidth * math.sqrt(2 * math.pi))
    )
    return (
        _with_moments(value_counts(df, measures, [group_col]), window)
        .withColumns(
            {
                "low": F.min("value").over(window),
                "high": F.max("value").over(window),
                "bandwidth": col("std_dev") * F.pow("total", -1 / 5),
            }
        )
        .filter(low < high)
        .withColumn("point_no", explode(sequence(lit(0), lit(points - 1))))
        .withColumn("x", x)
        .groupBy("measure", group_col, "point_no", "x")
        .agg(when(density < MIN_DENSITY, 0.0).otherwise(density).alias("density"))
    )


def approximate_quantiles(
    df: DataFrame,
    measures: Sequence[str],
    group_col: str,
    percentiles: Sequence[int],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate each group's percentiles using mergeable sketches, with a relative error of at most ``rank_error`` in rank."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        _unpivot_measures(df, measures, [group_col])
        .groupBy(group_col, "measure")
        .agg(
            count("*").alias("num_rows"),
            percentile_approx("value", probabilities, math.ceil(1 / rank_error)).alias(
                "estimates"
            ),
        )
        .select("*", posexplode("estimates").alias("at", "estimate"))
        .withColumn("percentile", lit(list(percentiles))[col("at")])
        .select(group_col, "measure", "percentile", "num_rows", "estimate")
    )


def _unpivot_measures(
    df: DataFrame, measures: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    return df.unpivot(list(group_cols), list(measures), "measure", "value")


def _value_at_rank(rank: Column) -> Column:
    """Return an aggregate expression for the value at a zero-based rank within the group."""
    return F.min(when(col("up_to") > rank, col("value")))


def _quantile(probability: float, window: WindowSpec | None = None) -> Column:
    """Return the linearly interpolated quantile as an aggregate, or as a window expression if ``window`` is given."""
    rank = probability * (col("total") - 1)
    agg_exprs = (
        _value_at_rank(floor(rank)),
        _value_at_rank(ceil(rank)),
        F.max(rank - floor(rank)),
    )
    lower, upper, fraction = (
        expr if window is None else expr.over(window) for expr in agg_exprs
    )
    return lower + (upper - lower) * fraction


def _with_moments(counts: DataFrame, window: WindowSpec) -> DataFrame:
    value = col("value")
    frequency = col("frequency")
    total = col("total")
    sum_of_squares = F.sum(frequency * F.pow(value - col("mean"), 2)).over(window)
    return counts.withColumn(
        "mean", F.sum(frequency * value).over(window) / total
    ).withColumn("std_dev", sqrt(try_divide(sum_of_squares, total - 1)))
