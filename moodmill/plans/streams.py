"""Streaming jobs that process all available input and return their updated output table.

When restarted with the same ``output_dir``, each job resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from moodmill.functions import labels
from moodmill.plans import inputs
from moodmill.sources import downloads, folders
from moodmill.sources.tables import read_table, stream_table
from moodmill.streaming.comments import FileIngestionJob, PreprocessingJob
from moodmill.streaming.requests import DailyCountsJob, ScoringJob
from moodmill.streaming.run_logs import RunLogUpsertJob


def stream_comment_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the downloads, ingest each new CSV file once, and return record counts per file."""
    base_dir = inputs.resolve_output_dir(spark, output_dir)
    raw_dir = folders.join(base_dir, "raw")
    downloads.land_files(
        read_table(spark, data_dir, "dataset_files"), raw_dir, for_stream=True
    )
    with folders.batched_listing(spark):
        records = FileIngestionJob(spark, base_dir, raw_dir).catch_up(
            downloads.stream_csv_paths(spark, raw_dir)
        )
    return records.groupBy("file_path").agg(
        count("*").alias("num_records"),
        count_if(col("comment_text").isNull()).alias("num_missing_text"),
        count_if(labels.is_known(col("sentiment"))).alias("num_known_label"),
    )


def stream_preprocess(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the processed splits, deduplicating across micro-batches."""
    job = PreprocessingJob(
        spark,
        inputs.resolve_output_dir(spark, output_dir),
        inputs.cleaner(spark, data_dir),
    )
    return job.catch_up(stream_table(spark, data_dir, "split_comments")).drop("content")


def stream_scores(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score each comment in the request stream exactly once."""
    job = ScoringJob(
        spark,
        inputs.resolve_output_dir(spark, output_dir),
        inputs.load_scorer(spark, data_dir, model_dir),
    )
    return job.catch_up(stream_table(spark, data_dir, "service_requests"))


def stream_daily_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts of successful and rejected requests, handling late and duplicate log rows."""
    job = DailyCountsJob(spark, inputs.resolve_output_dir(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "service_requests"))


def stream_run_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest parameters, tags and metrics for each run."""
    job = RunLogUpsertJob(spark, inputs.resolve_output_dir(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "run_logs")).drop("logged_at")
