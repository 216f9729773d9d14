"""Experiment tracking jobs for holdout predictions, run logs and the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from moodmill.functions import labels
from moodmill.operators import agreement, layout, metrics
from moodmill.plans import inputs
from moodmill.sources import folders
from moodmill.sources.outputs import OutputTable
from moodmill.sources.tables import read_table
from moodmill.tracking import logs, registry


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_predictions")


def _load_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(_read_predictions(spark, data_dir))


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tracking_runs")


def decode_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map predicted class codes to the sentiment values and names returned by the service."""
    return (
        _read_predictions(spark, data_dir)
        .select(
            "run_id",
            "example_id",
            labels.category_to_polarity(col("predicted")).alias("sentiment"),
        )
        .distinct()
        .withColumn("sentiment_name", labels.polarity_to_label(col("sentiment")))
    )


def run_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy on its holdout set."""
    return metrics.accuracy(_load_confusion_counts(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix, including zero-count cells."""
    return metrics.confusion_matrix(_load_confusion_counts(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's per-class precision, recall, F1 and support, plus macro and weighted averages."""
    return metrics.classification_report(_load_confusion_counts(spark, data_dir))


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each pair of runs disagrees on shared examples, and which run is correct."""
    return agreement.model_agreement(_read_predictions(spark, data_dir))


def log_run_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest logged metrics, then upsert the test metrics computed from predictions."""
    path = folders.join(inputs.resolve_output_dir(spark, output_dir), "current_metrics")
    table = OutputTable(spark, path, key=["run_id", "metric_name"])
    logged_metrics = logs.current_metrics(read_table(spark, data_dir, "run_logs"))
    table.replace(logged_metrics.withColumn("origin", lit("logged")))
    computed_metrics = metrics.named_metrics(
        _load_confusion_counts(spark, data_dir), prefix="test_"
    )
    table.add(computed_metrics.withColumn("origin", lit("computed")))
    return table.read()


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run with its latest parameters and metrics."""
    return logs.compare_runs(
        _read_runs(spark, data_dir), read_table(spark, data_dir, "run_logs")
    )


def best_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the finished run with the highest validation accuracy in each experiment."""
    return logs.best_runs(
        _read_runs(spark, data_dir), read_table(spark, data_dir, "run_logs")
    )


def register_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage 5: create a model version per valid registration and point each alias to its latest version."""
    model_registry = inputs.registry(spark, output_dir)
    model_registry.register(
        read_table(spark, data_dir, "model_registrations"), _read_runs(spark, data_dir)
    )
    return model_registry.listing()


def resolve_model_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each model reference (an alias or ``latest``) to its version and run."""
    registrations = read_table(spark, data_dir, "model_registrations")
    validated = layout.materialize(
        registry.validate_registrations(registrations, _read_runs(spark, data_dir))
    )
    return registry.resolve_references(registry.assign_versions(validated))
