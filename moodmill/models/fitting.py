"""Shared training utilities: deterministic sampling and partitioning, and concurrent fits."""

from __future__ import annotations

import logging
import math
import operator
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, xxhash64

from moodmill.functions import draws
from moodmill.operators import layout, splitting
from moodmill.settings import BoostingSettings, ForestSettings
from moodmill.sources import folders

log = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")

_FEW_PARTITIONS = 8


def sample_training_rows(
    examples: DataFrame, settings: BoostingSettings | ForestSettings
) -> tuple[DataFrame, int]:
    """Return the training sample and its row count.

    Above ``max_train_rows``, takes a seeded stratified sample with at least one row per class.
    Sampling depends only on IDs and class labels, so it can run before features are computed.
    """
    class_sizes = [size for _, size in examples.groupBy("category").count().collect()]
    num_rows = total_rows = sum(class_sizes)
    if total_rows > settings.max_train_rows:
        fraction = (settings.max_train_rows - len(class_sizes)) / total_rows
        sort_key = draws.random_sort_key(
            settings.random_state, "training rows", *_id_columns(examples)
        )
        quota = {"_drawn": lambda size: floor(size * fraction) + 1}
        flagged_df = splitting.mark_quotas(examples, "category", sort_key, quota)
        examples = layout.materialize(flagged_df.filter("_drawn").drop("_drawn"))
        num_rows = sum(math.floor(size * fraction) + 1 for size in class_sizes)
        log.info("drew %d of %d rows", num_rows, total_rows)
    return examples, num_rows


def training_rows(
    examples: DataFrame,
    settings: BoostingSettings | ForestSettings,
    rows_per_partition: tuple[int, int],
) -> tuple[DataFrame, int]:
    """Return the training sample's checkpointed ``category``, ``weight`` and ``features``, and its row count.

    Spark ML samples each tree's rows by partition and position. Partitioning and sorting by ID hash
    makes the model independent of input file layout and cluster size. The target partition size starts
    at ``rows_per_partition[0]`` and grows to ``rows_per_partition[1]`` once ``_FEW_PARTITIONS`` is reached.
    """
    folders.shared_folder(examples.sparkSession)
    id_cols, (examples, num_rows) = _id_columns(examples), sample_training_rows(
        examples, settings
    )
    if num_rows == 0:
        raise ValueError("there are no labelled rows to learn from")
    log.info("fitting on %d rows", num_rows)

    weight = col("weight") if "weight" in examples.columns else lit(1.0)
    df = examples.select(
        "category",
        weight.alias("weight"),
        "features",
        xxhash64(*id_cols).alias("order"),
    )
    max_parts, min_parts = (math.ceil(num_rows / size) for size in rows_per_partition)
    sorted_df = df.repartition(
        max(min_parts, min(max_parts, _FEW_PARTITIONS)), "order"
    ).sortWithinPartitions("order")
    return sorted_df.drop("order").checkpoint(), num_rows


def total_executor_memory(spark: SparkSession) -> int:
    """Return the total on-heap storage memory across all executors, in bytes."""
    executors = spark._jsc.sc().statusTracker().getExecutorInfos()
    return sum(executor.totalOnHeapStorageMemory() for executor in executors)


def run_concurrently(
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Iterable[Item],
    at_a_time: int,
) -> list[Result]:
    """Apply ``work`` to each item in a thread pool, overlapping their Spark jobs to reduce idle time."""
    with ThreadPoolExecutor(at_a_time) as pool:
        calls = [
            partial(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return list(pool.map(operator.call, calls))


def _id_columns(examples: DataFrame) -> list[str]:
    return [name for name in ("comment_id", "copy_no") if name in examples.columns]
