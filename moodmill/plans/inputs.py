"""Shared helpers for loading job inputs and resolving output directories."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from moodmill import stages
from moodmill.models.classifier import Classifier, train_boosted_classifier
from moodmill.models.scoring import Scorer
from moodmill.operators import cleaning, layout, quality
from moodmill.operators.cleaning import Cleaner
from moodmill.settings import SMALL_BOOSTER
from moodmill.sources import folders
from moodmill.sources.tables import read_table
from moodmill.tracking.registry import Registry
from moodmill.tracking.runs import RunStore

log = logging.getLogger(__name__)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new directory under the shared directory."""
    return str(output_dir) if output_dir else folders.new_folder(spark, "output")


def raw_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw labelled corpus."""
    return read_table(spark, data_dir, "raw_comments")


def distinct_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, dropping incomplete rows and keeping the first of any duplicates."""
    return quality.deduplicate_comments(raw_comments(spark, data_dir))


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the named stop word lists."""
    return read_table(spark, data_dir, "stop_words")


def cleaner(spark: SparkSession, data_dir: str) -> Cleaner:
    """Build a text cleaner from the stop words and noun lexicon in ``data_dir``."""
    return Cleaner(
        stop_words(spark, data_dir), read_table(spark, data_dir, "noun_lexicon")
    )


def cased_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated comments with their cleaned ``words``, preserving case."""
    return cleaner(spark, data_dir).cased_words(distinct_comments(spark, data_dir))


def raw_splits(
    spark: SparkSession, data_dir: str, splits_dir: str | None = None
) -> DataFrame:
    """Read the raw splits from ``splits_dir`` if given, otherwise from the ``split_comments`` table."""
    if splits_dir:
        return stages.raw_splits(spark, splits_dir).read()
    return read_table(spark, data_dir, "split_comments")


def processed_splits(
    spark: SparkSession,
    data_dir: str,
    *split_names: str,
    text_cleaner: Cleaner | None = None,
    splits_dir: str | None = None,
) -> DataFrame:
    """Return the named processed splits, or all splits if none are named.

    Reads the stage two output from ``splits_dir`` if given, otherwise preprocesses the raw splits.
    """
    split_filter = col("split_name").isin(*split_names) if split_names else lit(True)
    if splits_dir:
        return stages.processed_splits(spark, splits_dir).read().filter(split_filter)
    raw_df = raw_splits(spark, data_dir).filter(split_filter)
    text_cleaner = text_cleaner or cleaner(spark, data_dir)
    return layout.materialize(cleaning.preprocess(raw_df, text_cleaner, ["split_name"]))


def open_run_store(spark: SparkSession, output_dir: str | None) -> RunStore:
    """Open the run tracking store under the output directory."""
    return RunStore(spark, folders.join(resolve_output_dir(spark, output_dir), "runs"))


def registry(spark: SparkSession, output_dir: str | None) -> Registry:
    """Open the model registry under the output directory."""
    return Registry(
        spark, folders.join(resolve_output_dir(spark, output_dir), "registry")
    )


def train_fallback_classifier(processed_df: DataFrame) -> str:
    """Train and save a small boosted classifier for jobs run without a model; return its directory."""
    spark = processed_df.sparkSession
    model_dir = folders.new_folder(spark, "classifier")
    log.warning("no model was given; training a small one into %s", model_dir)
    train_boosted_classifier(processed_df, SMALL_BOOSTER).save(spark, model_dir)
    return model_dir


def load_scorer(spark: SparkSession, data_dir: str, model_dir: str | None) -> Scorer:
    """Build a scorer from the classifier in ``model_dir``, training a small fallback if none is given."""
    text_cleaner = cleaner(spark, data_dir)
    if model_dir is None:
        model_dir = train_fallback_classifier(
            processed_splits(spark, data_dir, "train", text_cleaner=text_cleaner)
        )
    return Scorer(text_cleaner, Classifier.load(spark, model_dir))
