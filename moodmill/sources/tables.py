"""The input tables, each read with its declared schema from ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodmill.sources import folders

SCHEMAS = {
    "raw_comments": "comment_id bigint, comment_text string, sentiment string",
    "split_comments": "comment_id bigint, split_name string, comment_text string, sentiment string",
    "dataset_files": "file_path string, dataset_name string, file_text string",
    "service_requests": (
        "request_id bigint, received_at timestamp_ntz, endpoint string, request_body string"
    ),
    "tracking_runs": (
        "run_id string, experiment_id bigint, run_name string, started_at timestamp_ntz,"
        " run_status string"
    ),
    "run_logs": (
        "entry_id bigint, run_id string, logged_at timestamp_ntz, entry_kind string,"
        " entry_name string, text_value string, metric_value double"
    ),
    "holdout_predictions": "run_id string, example_id bigint, actual int, predicted int",
    "model_registrations": (
        "registration_id bigint, requested_at timestamp_ntz, model_name string,"
        " model_alias string, model_info string"
    ),
    "stop_words": "word string, list_name string",
    "cloud_stop_words": "word string",
    "noun_lexicon": "noun string, irregular_form string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return folders.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a stream that processes each new file once."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", max_files_per_batch
    )
    path = table_path(data_dir, name)
    if folders.is_file(spark, path):
        # The file stream source requires a directory or glob, so match a single file with a glob.
        path = folders.join(data_dir, f"{{{name}.parquet}}")
    return reader.parquet(path)
