"""The five pipeline stages, from downloaded files to a registered model.

Each stage reads persisted upstream output and writes its own, so it can run independently.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, isnull, when, xxhash64

from moodmill.functions import vectors
from moodmill.models.classifier import Classifier, train_boosted_classifier
from moodmill.models.experiments import assess
from moodmill.operators import cleaning, splitting
from moodmill.operators.cleaning import Cleaner
from moodmill.settings import Settings, SplitSettings
from moodmill.sources import downloads, folders
from moodmill.sources.comment_files import CommentFiles
from moodmill.sources.outputs import OutputTable
from moodmill.sources.splits import SplitTable
from moodmill.sources.tables import SCHEMAS
from moodmill.tracking.registry import Registry
from moodmill.tracking.runs import MODEL_PATH, Run, RunStore

log = logging.getLogger(__name__)

MODEL_NAME = "comment_sentiment"
EVALUATION = "evaluation"
NUM_EXAMPLE_INPUTS = 5

_RAW_SPLIT_SCHEMA = f"{SCHEMAS['split_comments']}, file_path string, record_no bigint"
_PROCESSED_SCHEMA = (
    "comment_id bigint, split_name string, word_count int, num_stop_words int, num_chars int,"
    " clean_comment string, num_chars_cleaned int, category int"
)


def raw_splits(spark: SparkSession, folder: str) -> SplitTable:
    """Return the output table of :func:`ingest`."""
    return SplitTable(spark, folders.join(folder, "raw_splits"), _RAW_SPLIT_SCHEMA)


def processed_splits(spark: SparkSession, folder: str) -> SplitTable:
    """Return the output table of :func:`preprocess`."""
    return SplitTable(
        spark, folders.join(folder, "processed_splits"), _PROCESSED_SCHEMA
    )


def report_issues(issues_df: DataFrame, folder: str, table_name: str) -> None:
    """Write data quality issues to ``table_name`` and log a warning if there are any."""
    table = OutputTable(issues_df.sparkSession, folders.join(folder, table_name))
    if count := table.replace(issues_df).count():
        log.warning("%d %s; see %s", count, table_name.replace("_", " "), table.path)


def land(files_df: DataFrame, folder: str) -> DataFrame:
    """Copy a table of downloaded files to ``raw``, and mark each download's ``chosen`` CSV file."""
    return _select_csv_files(
        downloads.land_files(files_df, folders.join(folder, "raw")), folder
    )


def land_folder(spark: SparkSession, downloads_dir: str, folder: str) -> DataFrame:
    """Copy a directory of downloads to ``raw``, and mark each download's ``chosen`` CSV file."""
    return _select_csv_files(
        downloads.land_folder(spark, downloads_dir, folders.join(folder, "raw")), folder
    )


def read_landed(landed_df: DataFrame, folder: str) -> CommentFiles:
    """Read the landed CSV files, reporting quarantined records and files with unexpected headers."""
    files = CommentFiles.read(landed_df.filter("is_csv"), folders.join(folder, "raw"))
    report_issues(files.quarantined, folder, "quarantined_records")
    report_issues(files.foreign_files, folder, "files_with_another_header")
    return files


def ingest(landed_df: DataFrame, settings: SplitSettings, folder: str) -> DataFrame:
    """Stage 1: write the chosen files' comments as raw splits, and return a summary per download."""
    files = read_landed(landed_df.filter("chosen"), folder)
    record_key = ("file_path", "record_no")
    splits_df = splitting.assign_splits(files.records, settings, key=record_key)
    table = raw_splits(landed_df.sparkSession, folder)
    splitting.log_split_sizes(
        table.replace(splits_df.select(xxhash64(*record_key).alias("comment_id"), "*"))
    )

    count_cols = ["num_records", "num_quarantined"]
    totals_df = files.totals.join(landed_df, "file_path").select(
        "dataset_name", *count_cols
    )
    status = when(isnull("chosen_path"), "no_csv").when(
        isnull("num_records"), "bad_header"
    )
    summary_df = downloads.summarize_downloads(landed_df)
    joined_df = summary_df.join(totals_df, "dataset_name", "left")
    return joined_df.select(
        *summary_df.columns, status.otherwise("loaded").alias("status"), *count_cols
    ).fillna(0, count_cols)


def preprocess(raw_df: DataFrame, cleaner: Cleaner, folder: str) -> DataFrame:
    """Stage 2: deduplicate and clean each raw split, and compute text statistics."""
    processed_df = cleaning.preprocess(raw_df, cleaner, within=["split_name"])
    return processed_splits(raw_df.sparkSession, folder).replace(processed_df)


def build(processed_df: DataFrame, settings: Settings, model_dir: str) -> None:
    """Stage 3: fit the vocabulary and the boosted trees on the train split, and save both."""
    if folders.last_glob_match(processed_df.sparkSession, folders.join(model_dir, "*")):
        raise FileExistsError(
            f"{model_dir} is in use; a saved classifier is never overwritten"
        )
    classifier = train_boosted_classifier(
        processed_df, settings.boosting, settings.vocabulary
    )
    classifier.save(processed_df.sparkSession, model_dir)


def evaluate(
    model_dir: str,
    processed_df: DataFrame,
    store: RunStore,
    params: Mapping[str, Any] | None = None,
) -> Run:
    """Stage 4: evaluate the saved classifier on the test split, and record it as a new run.

    The run's artifacts include a copy of the classifier, a signature with feature names and
    examples, and a ``model_info.json`` used for registration.
    """
    spark = store.spark
    classifier = Classifier.load(spark, model_dir)
    test_df = splitting.filter_labelled(processed_df, "test")
    classifier = replace(classifier, params={**classifier.params, **(params or {})})
    run = assess(EVALUATION, "test split", classifier, test_df, store)
    signature = _build_model_signature(classifier, test_df)
    folders.write_json(
        spark, store.artifact_path(run.run_id, MODEL_PATH, "signature.json"), signature
    )
    store.record([run], metric_prefix="test_", with_support=False)
    return run


def register(
    run_id: str, store: RunStore, registry: Registry, model_name: str = MODEL_NAME
) -> Row:
    """Stage 5: register a run's classifier as a new model version under the staging alias."""
    return registry.register_run(store, store.model_info(run_id), model_name)


def _select_csv_files(landed_df: DataFrame, folder: str) -> DataFrame:
    missing_csv_df = downloads.summarize_downloads(landed_df).filter(
        col("chosen_path").isNull()
    )
    report_issues(
        missing_csv_df.select("dataset_name"), folder, "downloads_without_csv"
    )
    return downloads.mark_chosen(landed_df)


def _build_model_signature(
    classifier: Classifier, test_df: DataFrame
) -> dict[str, Any]:
    examples_df = test_df.orderBy("comment_id").limit(NUM_EXAMPLE_INPUTS)
    examples = (
        classifier.predict(examples_df)
        .select(*vectors.as_arrays(), "predicted")
        .collect()
    )
    return {
        "feature_names": classifier.vocabulary.feature_names,
        "examples": [example.asDict() for example in examples],
    }
