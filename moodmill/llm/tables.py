"""Readers for the corpus jobs' input tables, each stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodmill.operators import layout
from moodmill.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Read the document ids and texts, repartitioning if needed to use all cores."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return layout.repartition_if_small(docs.select("doc_id", "text", *extra_cols))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``item_id`` and ``text`` of the benchmark items that must be excluded from the corpus."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and one label column, ``quality`` or ``toxic``, aliased as ``label``."""
    return spark.read.parquet(table_path(data_dir, "labels")).select(
        "doc_id", col(label_col).alias("label")
    )
