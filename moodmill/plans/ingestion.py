"""Jobs that ingest, split and preprocess comments."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from moodmill import stages
from moodmill.operators import cleaning, exploration, layout, quality, splitting
from moodmill.plans import inputs
from moodmill.settings import SplitSettings, load_settings
from moodmill.sources import comment_files, downloads, folders, splits
from moodmill.sources.tables import read_table


def land_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the downloaded files to the raw directory and select each download's CSV file."""
    files_df = read_table(spark, data_dir, "dataset_files")
    return stages.land(files_df, inputs.resolve_output_dir(spark, output_dir))


def read_comment_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the downloads and read all their comment CSV files, quarantining bad records."""
    target_dir = inputs.resolve_output_dir(spark, output_dir)
    landed_df = downloads.land_files(
        read_table(spark, data_dir, "dataset_files"), folders.join(target_dir, "raw")
    )
    return stages.read_landed(landed_df, target_dir).records.drop("record_no")


def ingest_and_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params_file: str | None = None,
) -> DataFrame:
    """Run stage one: write downloaded comments as raw splits and return counts by split and label."""
    settings = load_settings(params_file).split
    target_dir = inputs.resolve_output_dir(spark, output_dir)
    stages.ingest(
        stages.land(read_table(spark, data_dir, "dataset_files"), target_dir),
        settings,
        target_dir,
    )
    return splitting.split_sizes(
        stages.raw_splits(spark, target_dir).read(), by=["sentiment"]
    )


def ingest_download_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params_file: str | None = None,
) -> DataFrame:
    """Run stage one on a directory: land and split the downloads and report the status of each.

    ``data_dir`` contains one subdirectory per download. The status is ``loaded``, ``no_csv``, or
    ``bad_header`` if the selected file has an invalid header.
    """
    settings = load_settings(params_file).split
    target_dir = inputs.resolve_output_dir(spark, output_dir)
    report_df = stages.ingest(
        stages.land_folder(spark, data_dir, target_dir), settings, target_dir
    )
    return report_df.withColumnRenamed("dataset_name", "download")


def store_raw_splits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run stage one on a pre-split corpus: write it for downstream stages and return the split sizes."""
    table = stages.raw_splits(spark, inputs.resolve_output_dir(spark, output_dir))
    return splitting.split_sizes(
        table.replace(read_table(spark, data_dir, "split_comments"))
    )


def preprocess_splits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    splits_dir: str | None = None,
) -> DataFrame:
    """Run stage two: deduplicate and clean each split, add numeric features and write the result.

    Reads the stage one output from ``splits_dir`` if given, otherwise the ``split_comments`` table.
    """
    raw_df = inputs.raw_splits(spark, data_dir, splits_dir)
    return stages.preprocess(
        raw_df,
        inputs.cleaner(spark, data_dir),
        inputs.resolve_output_dir(spark, output_dir),
    )


def export_split_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    splits_dir: str | None = None,
) -> DataFrame:
    """Export each raw and processed split as CSV for external tools and return the rows read back.

    Each dataset, such as ``train`` or ``train_processed``, is a subdirectory of ``<output_dir>/csv``.
    """
    csv_dir = folders.join(inputs.resolve_output_dir(spark, output_dir), "csv")
    raw_df = inputs.raw_splits(spark, data_dir, splits_dir)
    processed_df = inputs.processed_splits(spark, data_dir, splits_dir=splits_dir)

    def export_csv(df: DataFrame, dataset_name: str) -> DataFrame:
        return splits.replace_csv(df, folders.join(csv_dir, dataset_name)).withColumn(
            "data_set", lit(dataset_name)
        )

    exported_dfs = []
    for split_name in ("train", "val", "test"):
        comments_df = (
            splitting.split(raw_df, split_name)
            .select(*quality.CONTENT)
            .toDF(*comment_files.HEADER)
        )
        features_df = splitting.split(processed_df, split_name).select(
            *cleaning.FEATURE_COLUMNS, "category"
        )
        exported_dfs.append(
            export_csv(comments_df, split_name).toDF(*quality.CONTENT, "data_set")
        )
        exported_dfs.append(
            export_csv(features_df, f"{split_name}_processed").withColumnRenamed(
                "clean_comment", "comment_text"
            )
        )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), exported_dfs
    )
    return combined_df.select(
        "data_set", *quality.CONTENT, *cleaning.MEASURES, "category"
    )


def prepare_then_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params_file: str | None = None,
) -> DataFrame:
    """Preprocess the corpus before splitting it so that duplicates cannot leak across splits."""
    settings = replace(load_settings(params_file).split, stratify_column="category")
    processed_df = cleaning.preprocess(
        inputs.raw_comments(spark, data_dir), inputs.cleaner(spark, data_dir)
    )
    with layout.scratch_tables(spark) as materialize:
        splits_df = splitting.assign_splits(materialize(processed_df), settings)
        stored_df = stages.processed_splits(
            spark, inputs.resolve_output_dir(spark, output_dir)
        ).replace(splits_df)
    splitting.log_split_sizes(stored_df)
    return stored_df


def stratified_split(
    spark: SparkSession, data_dir: str, params_file: str | None = None
) -> DataFrame:
    """Assign each comment to train, val or test, preserving label proportions exactly."""
    settings = load_settings(params_file).split
    splits_df = splitting.assign_splits(inputs.raw_comments(spark, data_dir), settings)
    splitting.log_split_sizes(splits_df)
    return splits_df.select("comment_id", "sentiment", "split_name")


def random_split(
    spark: SparkSession,
    data_dir: str,
    test_size: float = 0.2,
    val_size: float = 0.1,
    seed: int = 42,
    stratify_column: str | None = None,
) -> DataFrame:
    """Randomly assign each comment to train, val or test, without stratification by default.

    If ``stratify_column`` is not in the corpus, warn and fall back to the unstratified split.
    """
    settings = SplitSettings(test_size, val_size, seed, stratify_column)
    splits_df = splitting.assign_splits(inputs.raw_comments(spark, data_dir), settings)
    return splits_df.select("comment_id", "split_name")


def split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare split sizes and class distributions before and after preprocessing."""
    raw_df = read_table(spark, data_dir, "split_comments")
    return exploration.split_report(raw_df, inputs.cleaner(spark, data_dir))
