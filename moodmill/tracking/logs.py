"""Queries over training run logs: latest metrics, run comparisons and best runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, max_by, min_by, nanvl, struct, when

from moodmill.operators import layout

# The deduplication key for log entries, and the ordering that selects the latest entry per key.
ENTRY_KEY = ("run_id", "entry_kind", "entry_name")
ENTRY_ORDER = ("logged_at", "entry_id")

# Maps each comparison column to the (kind, name) of its source log entry.
COMPARISON_COLUMNS = {
    "model_type": ("tag", "model_type"),
    "vectorizer_type": ("param", "vectorizer_type"),
    "ngram_range": ("param", "ngram_range"),
    "vectorizer_max_features": ("param", "vectorizer_max_features"),
    "n_estimators": ("param", "n_estimators"),
    "max_depth": ("param", "max_depth"),
    "imbalance_method": ("param", "imbalance_method"),
    "accuracy": ("metric", "accuracy"),
    "macro_f1": ("metric", "macro avg_f1-score"),
}


def current_metrics(entries_df: DataFrame) -> DataFrame:
    """Return each run's latest ``metric_value`` per ``metric_name``, even if null or NaN."""
    metrics_df = entries_df.filter(col("entry_kind") == "metric").select(
        *ENTRY_KEY, *ENTRY_ORDER, "metric_value"
    )
    latest_df = layout.latest_per_key(metrics_df, ENTRY_KEY, ENTRY_ORDER)
    return latest_df.select(
        "run_id", col("entry_name").alias("metric_name"), "metric_value"
    )


def compare_runs(runs_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Return one row per run with its latest settings and metrics. Missing and NaN values become null."""
    run_info_df = runs_df.select("run_id", "experiment_id", "run_name", "run_status")
    return run_info_df.join(
        _pivot_latest_entries(entries_df, COMPARISON_COLUMNS), "run_id", "left"
    )


def best_runs(runs_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Return each experiment's finished run with the highest accuracy, breaking ties by earliest start."""
    accuracy_df = _pivot_latest_entries(
        entries_df, {"accuracy": COMPARISON_COLUMNS["accuracy"]}
    ).dropna()
    candidates_df = runs_df.filter(col("run_status") == "FINISHED").join(
        accuracy_df, "run_id"
    )
    best_run = min_by(
        struct("run_id", "accuracy"), struct(-col("accuracy"), "started_at", "run_id")
    )
    return (
        candidates_df.groupBy("experiment_id")
        .agg(best_run.alias("best"), count("*").alias("num_candidates"))
        .select("experiment_id", "best.*", "num_candidates")
    )


def _pivot_latest_entries(
    entries_df: DataFrame, entry_by_column: dict[str, tuple[str, str]]
) -> DataFrame:
    """Pivot each run's latest entry values into columns in a single aggregation."""

    def matches_entry(kind: str, name: str) -> Column:
        return (col("entry_kind") == kind) & (col("entry_name") == name)

    def get_latest_value(kind: str, name: str) -> Column:
        value = (
            nanvl("metric_value", lit(None)) if kind == "metric" else col("text_value")
        )
        return max_by(value, when(matches_entry(kind, name), struct(*ENTRY_ORDER)))

    entry_names = [name for _, name in entry_by_column.values()]
    return (
        entries_df.filter(col("entry_name").isin(*entry_names))
        .groupBy("run_id")
        .agg(
            *(
                get_latest_value(*entry).alias(column)
                for column, entry in entry_by_column.items()
            )
        )
    )
