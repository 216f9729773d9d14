"""Classification metrics for any number of runs at once, all derived from confusion counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

# Maps each score column of the classification report to its logged metric name.
SCORE_NAMES = {"precision": "precision", "recall": "recall", "f1_score": "f1-score"}


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Count distinct examples as ``num_rows`` per run, actual and predicted class, skipping null classes."""
    valid_predictions = predictions.select(
        "run_id", "example_id", "actual", "predicted"
    ).filter(col("actual").isNotNull() & col("predicted").isNotNull())
    return (
        valid_predictions.distinct()
        .groupBy("run_id", "actual", "predicted")
        .agg(count("*").alias("num_rows"))
    )


def accuracy(counts: DataFrame) -> DataFrame:
    """Return the example count, number of correct predictions and accuracy for each run."""
    return (
        counts.groupBy("run_id")
        .agg(
            F.sum("num_rows").alias("num_rows"),
            F.sum(_correct_rows()).alias("num_correct"),
        )
        .withColumn("accuracy", col("num_correct") / col("num_rows"))
    )


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """Build a dense confusion matrix over the classes in each run, filling missing cells with zero."""
    all_cells = (
        counts.select("run_id", explode(array("actual", "predicted")).alias("code"))
        .groupBy("run_id")
        .agg(collect_set("code").alias("codes"))
        .withColumn("actual", explode("codes"))
        .select("run_id", "actual", explode("codes").alias("predicted"))
    )
    return all_cells.join(counts, ["run_id", "actual", "predicted"], "left").fillna(
        {"num_rows": 0}
    )


def classification_report(counts: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support per run and class, plus macro and weighted averages.

    A score with a zero denominator is 0. Per-class rows are computed like the averages, as a
    weighted mean over a single class.
    """
    num_rows = col("num_rows")
    zero = lit(0).cast("bigint")
    true_positives = F.sum("hits")
    support = F.sum("support")
    num_predicted = F.sum("claimed")

    def count_struct(class_col: str, *values: Column) -> Column:
        fields = zip((col(class_col), *values), ("code", "support", "claimed", "hits"))
        return struct(*(value.alias(name) for value, name in fields))

    def report_row(label: Column, weight: Column) -> Column:
        return struct(label.alias("class_label"), weight.cast("bigint").alias("weight"))

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(0.0))

    class_counts = array(
        count_struct("actual", num_rows, zero, _correct_rows()),
        count_struct("predicted", zero, num_rows, zero),
    )
    report_rows = array(
        report_row(col("code").cast("string"), lit(1)),
        report_row(lit("macro avg"), lit(1)),
        report_row(lit("weighted avg"), col("support")),
    )
    return (
        counts.select("run_id", inline(class_counts))
        .groupBy("run_id", "code")
        .agg(
            safe_divide(true_positives, num_predicted).alias("precision"),
            safe_divide(true_positives, support).alias("recall"),
            safe_divide(2 * true_positives, num_predicted + support).alias("f1_score"),
            support.alias("support"),
        )
        .select("*", inline(report_rows))
        .groupBy("run_id", "class_label")
        .agg(
            *(
                (F.sum(col("weight") * col(name)) / F.sum("weight")).alias(name)
                for name in SCORE_NAMES
            ),
            support.alias("support"),
        )
    )


def named_metrics(
    counts: DataFrame, prefix: str = "", with_support: bool = False
) -> DataFrame:
    """Unpivot accuracy and the report into ``metric_name`` (such as "test_1_recall") and ``metric_value``."""
    score_cols = [*SCORE_NAMES.values(), *(["support"] if with_support else [])]
    scores = (
        classification_report(counts)
        .withColumnsRenamed(SCORE_NAMES)
        .unpivot(["run_id", "class_label"], score_cols, "score", "metric_value")
        .withColumn(
            "metric_name", concat(lit(prefix), "class_label", lit("_"), "score")
        )
        .select("run_id", "metric_name", "metric_value")
    )
    return scores.union(
        accuracy(counts).select("run_id", lit(f"{prefix}accuracy"), "accuracy")
    )


def _correct_rows() -> Column:
    return when(col("actual") == col("predicted"), col("num_rows")).otherwise(0)
