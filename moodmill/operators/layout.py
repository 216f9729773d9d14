"""Data layout utilities: materialization, partitioning, row numbering and skew-aware joins."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    max_by,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodmill.sources import folders

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 16 * 2**20

_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_SCAN_TASKS = "spark.sql.files.minPartitionNum"

type Store = Callable[[DataFrame], DataFrame]


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the rows to Parquet, in the shared folder by default, and read them back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the table supports
    column pruning and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = folders.join(
        folder or folders.shared_folder(spark), f"rows-{uuid.uuid4().hex}"
    )
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def settle(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize the rows and delete their upstream shuffle files from the executors.

    By default, Spark keeps shuffle files until garbage collection finds them unreferenced.
    """
    with folders.setting(rows.sparkSession, _DROP_SHUFFLE_FILES, "true"):
        return materialize(rows, folder)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a variant of :func:`settle` whose tables are deleted when the context exits."""
    with folders.scratch_folder(spark) as folder:
        yield partial(settle, folder=folder)


def task_per_file(materialized_df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily scan a materialized table with as many tasks as wrote it, instead of fewer, larger ones."""
    return folders.setting(
        materialized_df.sparkSession,
        _MIN_SCAN_TASKS,
        max(len(materialized_df.inputFiles()), 1),
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition an input of a few small files across all cores. Larger inputs are returned unchanged."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if len(rows.inputFiles()) < num_cores and rows.rdd.getNumPartitions() <= num_cores:
        return rows.repartition(num_cores)
    return rows


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a stage that is bound by CPU rather than data volume."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def create_local_df(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame that Spark can use without starting Python workers."""
    struct = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def collect_if_small(rows: DataFrame) -> pa.Table | None:
    """Collect all rows if they fit the broadcast row and byte limits, otherwise return None."""
    head = rows.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    is_small = (
        head.num_rows <= MAX_BROADCAST_ROWS and head.nbytes <= MAX_BROADCAST_BYTES
    )
    return head if is_small else None


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Broadcast a join input if it is small enough, otherwise materialize it.

    Intended for inputs that are almost always tiny, such as one row per label. Materializing a
    larger one makes the join shuffle both sides, so adaptive execution can split skewed partitions.
    """
    collected = collect_if_small(rows)
    if collected is None:
        return materialize(rows)
    return broadcast(rows.sparkSession.createDataFrame(collected, rows.schema))


def with_row_number(
    rows: DataFrame,
    group: str,
    order_by: Sequence[Column | str],
    output_col: str,
    store: Store | None = None,
) -> DataFrame:
    """Add a zero-based row number within each group, without shuffling a whole group to one task.

    ``order_by`` must define a total order. Rows are range-partitioned, sorted and checkpointed so
    that their positions are stable across task retries. A row's number is its position within its
    group in that partition plus the group's row count in earlier partitions.
    Checkpointing sorts the rows twice; passing ``store`` replaces the checkpoint and sorts them once.
    """
    folders.shared_folder(rows.sparkSession)
    sorted_df = (
        rows.repartitionByRange(group, *order_by)
        .sortWithinPartitions(group, *order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    sorted_df = store(sorted_df) if store else sorted_df.checkpoint()
    cumulative_window = Window.partitionBy(group).orderBy("_range")
    offsets = (
        sorted_df.groupBy(group, "_range")
        .agg(F.count("*").alias("size"), F.min("_place").alias("start"))
        .select(
            group,
            "_range",
            (F.sum("size").over(cumulative_window) - col("size") - col("start")).alias(
                "_shift"
            ),
        )
    )
    return sorted_df.join(broadcast_if_small(offsets), [group, "_range"]).select(
        *rows.columns, (col("_place") + col("_shift")).alias(output_col)
    )


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key. Each task shuffles one row per key."""
    value_cols = [name for name in rows.columns if name not in key]
    latest = max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    return rows.groupBy(*key).agg(latest).select(*key, "_latest.*")


def top_n(
    rows: DataFrame, order_by: Sequence[Column | str], count: int, rank_col: str
) -> DataFrame:
    """Return the ``count`` rows with the lowest ``order_by`` values, ranked from 1, without a full sort."""
    entry = F.struct(
        F.struct(*order_by).alias("order"), F.struct(*rows.columns).alias("row")
    )
    top = (
        rows.orderBy(*order_by)
        .limit(count)
        .agg(sort_array(collect_list(entry)).alias("top"))
    )
    ranked = top.select(posexplode("top.row").alias("at", "row"))
    return ranked.select("row.*", (col("at") + 1).alias(rank_col))


def top_n_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, ranked from 1.

    For a count of up to 1,000, Spark applies the group limit in each task before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return rows.withColumn(rank_col, rank).where(col(rank_col) <= count)
