"""Training data utilities for the classifiers: fold assignment, label deduplication and bounded sampling."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, xxhash64


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def join_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join each row to its binary ``label`` on ``doc_id``.

    Null labels, null ids and documents with conflicting labels are excluded.
    """
    valid_labels_df = (
        labels.select("doc_id", col("label").cast("int").alias("label"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(col("label") == col("highest"))
    )
    return df.join(valid_labels_df.drop("highest"), "doc_id")


def sample(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` rows in a pseudorandom order that does not depend on the partitioning."""
    return df.orderBy(xxhash64("doc_id", lit(seed)), *df.columns).limit(max_rows)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of label 1, with a pseudo-count of 0.5 per class to keep the result finite."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
