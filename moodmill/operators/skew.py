"""Salted joins for arbitrarily skewed join keys.

Each row gets a salt that distributes the rows of a key across all tasks. The other side is replicated
only for the salts that occur with its key: once for a rare key, and once per task for a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from moodmill.operators import layout

_SALT_COLUMN = "_salt"


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Perform a salted ``inner`` or ``left`` join to a lookup table with one row per key.

    ``salt_by`` is any value that varies among rows with the same key. ``df`` is scanned twice.
    """
    salted_df = _with_salt(df, salt_by)
    replicated_df = (
        salted_df.select(join_key, _SALT_COLUMN).distinct().join(lookup_df, join_key)
    )
    return salted_df.join(replicated_df, [join_key, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def with_group_minimum(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the minimum ``value_col`` per key to each row. Keys must be non-null. ``df`` is scanned twice."""
    salted_df = _with_salt(df, value_col)
    group_min_df = (
        salted_df.groupBy(key, _SALT_COLUMN)
        .agg(F.min(value_col).alias(output_col))
        .withColumn(output_col, F.min(output_col).over(Window.partitionBy(key)))
    )
    return salted_df.join(group_min_df, [key, _SALT_COLUMN]).drop(_SALT_COLUMN)


def _with_salt(df: DataFrame, salt_by: Column | str) -> DataFrame:
    num_salts = layout.shuffle_partition_count(df.sparkSession)
    return df.withColumn(_SALT_COLUMN, pmod(xxhash64(salt_by), lit(num_salts)))
