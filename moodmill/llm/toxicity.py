"""Scores texts for toxicity with a convolutional network and per-language thresholds.

The network's confidence varies by language, so a single threshold would not suit all of them. The
language is detected from the text, which therefore remains the only input needed for scoring.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    create_map,
    exp,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    struct,
    try_element_at,
)

from moodmill.llm import batches, convolution, labelled, language
from moodmill.llm.stems import HashedWords
from moodmill.operators import layout

# The threshold search grid covers log odds from -8 to 8.
_STEPS_PER_UNIT = 10
_STEPS_EACH_WAY = 80


@dataclass(frozen=True)
class ToxicityModel:
    """A language detector and a broadcast of the network's known hash buckets followed by its weights."""

    languages: language.LanguageModel
    network: Broadcast

    def with_margins(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``margin``, the network's log odds for the whole text.

        A null text or one with no words gets the margin of an all-padding input.
        """
        return batches.with_arrow_columns(
            docs, ["text"], "lang_pred string, margin double", self._predict
        )

    def _predict(self, column: pa.Array) -> list:
        known_buckets, *weights = self.network.value
        margins = convolution.margins(
            HashedWords.of(column), known_buckets, convolution.Weights(*weights)
        )
        return [self.languages.predict(column)[0], margins]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    trainer: convolution.Trainer = convolution.Trainer(),
    max_train_rows: int = 20_000,
    max_train_bytes: int = 2**26,
) -> ToxicityModel:
    """Fit a model on documents with a ``lang`` column and a table of ``doc_id`` and ``label``.

    Training uses a seeded sample of untruncated labelled documents, capped at ``max_train_rows`` rows
    and ``max_train_bytes`` of text in total. Unless both classes are present, all margins are equal.
    """
    spark = docs.sparkSession
    keyed_df = docs.select(
        "doc_id", batches.document_key().alias("key"), "text", "lang"
    )
    sizes_df = keyed_df.select(
        "key.*", coalesce(octet_length("text"), lit(0)).alias("size")
    )
    eligible_df = labelled.join_labels(
        sizes_df.where(col("size") <= max_train_bytes).distinct(), labels
    )
    sampled_rows = labelled.sample(eligible_df, max_train_rows, trainer.seed).toArrow()
    sampled_rows = sampled_rows.filter(
        np.cumsum(sampled_rows["size"].to_numpy()) <= max_train_bytes
    )
    sampled_keys_df = spark.createDataFrame(sampled_rows, eligible_df.schema).select(
        struct("doc_id", "text_hash").alias("key"), "label"
    )
    with layout.scratch_tables(spark) as materialize:
        sample_df = materialize(
            keyed_df.join(broadcast(sampled_keys_df), "key").dropDuplicates(["key"])
        )
        language_model = language.fit_language_model(sample_df)
        examples = _hashed_examples(sample_df)
    known_buckets, weights = trainer.fit(*examples)
    return ToxicityModel(
        language_model, spark.sparkContext.broadcast((known_buckets, *weights))
    )


def calibrate_thresholds(
    margins: DataFrame, labels: DataFrame, cutoff: float = 0.3
) -> dict[str, float]:
    """Return the margin threshold for each language that has the lowest cost over all labelled rows.

    A false negative costs ``1 - cutoff`` and a false positive costs ``cutoff``. An L1 penalty of 1 per
    unit of distance from the network's default threshold regularizes languages with few labels.
    """
    bin_index = floor(col("margin") * _STEPS_PER_UNIT) + _STEPS_EACH_WAY
    bin_index = least(greatest(bin_index, lit(0)), lit(2 * _STEPS_EACH_WAY))
    binned_df = margins.select("doc_id", "lang_pred", bin_index.alias("step"))
    histograms_df = (
        labelled.join_labels(binned_df, labels)
        .groupBy("lang_pred", "label", "step")
        .count()
    )
    candidates = np.arange(-_STEPS_EACH_WAY, _STEPS_EACH_WAY + 1) / _STEPS_PER_UNIT
    thresholds = {}
    for lang, histogram in histograms_df.toArrow().to_pandas().groupby("lang_pred"):
        counts = np.zeros((2, len(candidates)))
        counts[histogram["label"], histogram["step"]] = histogram["count"]
        true_negatives, false_negatives = np.cumsum(counts, axis=1) - counts
        costs = (
            (1 - cutoff) * false_negatives
            - cutoff * true_negatives
            + np.abs(candidates - _logit(cutoff))
        )
        thresholds[lang] = float(candidates[costs.argmin()])
    return thresholds


def score_toxicity(
    margins: DataFrame, thresholds: Mapping[str, float], cutoff: float = 0.3
) -> DataFrame:
    """Add ``score``, shifted so that each language's threshold maps to ``cutoff``, and ``predicted``.

    ``predicted`` is 1 when ``score >= cutoff``. Languages without a threshold are not shifted.
    """
    map_entries = [
        lit(item)
        for lang, threshold in thresholds.items()
        for item in (lang, _logit(cutoff) - threshold)
    ]
    shift_by_lang = create_map(*map_entries).cast("map<string, double>")
    shift = coalesce(try_element_at(shift_by_lang, col("lang_pred")), lit(0.0))
    scored_df = margins.withColumn("score", 1 / (1 + exp(-col("margin") - shift)))
    return scored_df.withColumn("predicted", (col("score") >= cutoff).cast("int"))


def _hashed_examples(sample_df: DataFrame) -> tuple[HashedWords, np.ndarray]:
    """Collect hashed words and labels in a deterministic order. The raw texts are freed before training."""
    rows = (
        sample_df.orderBy("key.doc_id", "key.text_hash")
        .select("label", "text")
        .toArrow()
    )
    return HashedWords.of_many(rows["text"]), rows["label"].to_numpy().copy()


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
