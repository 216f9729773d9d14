"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from moodmill.llm import arrays, batches
from moodmill.llm.batches import Batches
from moodmill.llm.texts import Texts
from moodmill.operators import layout

UNDETERMINED = "und"
MAX_MODEL_CELLS = 2**25

_LANGUAGES_COUNTED_AT_ONCE = 64


@dataclass(frozen=True)
class CharacterNgrams:
    """Extracts n-grams of 1 to ``longest`` characters from lowercased text and hashes them to ``bits`` bits."""

    longest: int = 3
    bits: int = 17

    def of(self, texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
        """Return one sparse text-by-feature matrix per n-gram length, as column indices and shared row offsets.

        Texts are padded with spaces so that a text's n-grams do not depend on its neighbours.
        """
        padding = " " * max(self.longest - 1, 1)
        padded = [padding + text.lower() for text in texts]
        offsets = arrays.lengths_to_offsets(np.fromiter(map(len, padded), np.int64))
        code_points = np.frombuffer(
            "".join([*padded, padding]).encode("utf-32-le"), np.uint32
        )
        hashes = np.zeros(offsets[-1], np.uint32)
        features = []
        for position in range(self.longest):
            hashes ^= hashes >> 15
            hashes += code_points[position:][: len(hashes)]
            hashes *= arrays.GOLDEN_RATIO_64 >> 32
            features.append((hashes >> (32 - self.bits)).astype(np.intp))
        return features, offsets


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: sorted languages, their log priors, and a broadcast matrix of n-gram log probabilities."""

    grams: CharacterNgrams
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: Broadcast

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its posterior probability ``score``, using only the ``text`` column.

        A text that is null or has no letters gets ``und`` with a score of 0, as does every text if
        the model has no languages. Ties are broken by language name, in ascending order.
        """
        return batches.with_arrow_columns(
            docs, ["text"], "lang_pred string, score double", self.predict
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.65) -> DataFrame:
        """Return the documents, unchanged, whose language is identified with a score of at least ``min_score``."""
        flag_col = batches.unique_column_name(docs, "identified")

        def is_identified(column: pa.Array) -> list[np.ndarray]:
            _, scores = self.predict(column)
            return [(scores > 0) & (scores >= min_score)]

        return (
            batches.with_arrow_columns(
                docs, ["text"], f"{flag_col} boolean", is_identified
            )
            .filter(flag_col)
            .drop(flag_col)
        )

    def predict(self, column: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the predicted languages and their scores for one batch of texts."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(column)), np.zeros(len(column))
        texts = _decode_texts(column)
        matrices, offsets = self.grams.of(texts)
        log_likelihoods = np.column_stack(
            [
                sum(
                    np.add.reduceat(row.take(features), offsets[:-1], dtype=float)
                    for features in matrices
                )
                for row in self.log_probabilities.value
            ]
        )
        # Rescale, because counting every character once per n-gram length would make the scores overconfident.
        log_joint = log_likelihoods / self.grams.longest + self.log_priors
        scores = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letters = np.array([any(map(str.isalpha, text)) for text in texts])
        labels = pa.array([*self.languages, UNDETERMINED])
        return (
            labels.take(
                np.where(has_letters, log_joint.argmax(axis=1), len(self.languages))
            ),
            scores * has_letters,
        )


def fit_language_model(
    docs: DataFrame, ngrams: CharacterNgrams = CharacterNgrams(), smoothing: float = 0.1
) -> LanguageModel:
    """Fit a model on the n-gram counts of all documents with a non-null ``lang`` and non-empty text.

    Each task emits one partial count per language and feature. The model is limited to
    ``MAX_MODEL_CELLS`` counts regardless of corpus size; too many languages raise a ``ValueError``.
    """

    def count_ngrams(stream: Batches) -> Batches:
        totals = defaultdict(int)
        for batch in batches.split_batches(stream, "text"):
            for language in batch["lang"].unique():
                texts = _decode_texts(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                features = np.concatenate(ngrams.of(texts)[0])
                # Store the document count in an extra element after the feature counts.
                totals[language.as_py()] += np.append(
                    np.bincount(features, minlength=n_features), len(texts)
                )
                if len(totals) > _LANGUAGES_COUNTED_AT_ONCE:
                    yield from _flush_counts(totals)
        yield from _flush_counts(totals)

    spark = docs.sparkSession
    n_features = 2**ngrams.bits
    batches.limit_arrow_batch_size(spark)
    train_df = docs.select("text", "lang").filter(
        col("lang").isNotNull() & (col("text") != "")
    )
    partial_counts = train_df.mapInArrow(
        count_ngrams, "lang string, feature long, n long"
    )
    with layout.scratch_tables(spark) as store:
        feature_counts = store(
            partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n"))
        )
        if (
            feature_counts.filter(col("feature") == n_features).count() * n_features
            > MAX_MODEL_CELLS
        ):
            raise ValueError(f"too many languages for {ngrams.bits} bits of features")
        feature_counts = feature_counts.toArrow()

    languages = sorted(feature_counts["lang"].unique().to_pylist())
    rows = pc.index_in(
        feature_counts["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts = np.zeros((len(languages), n_features + 1), np.float32)
    counts[rows, feature_counts["feature"].to_numpy()] = feature_counts["n"].to_numpy()
    n_docs = counts[:, n_features]
    smoothed = counts[:, :n_features] + smoothing
    log_probs = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return LanguageModel(
        ngrams,
        languages,
        np.log(n_docs / n_docs.sum()),
        spark.sparkContext.broadcast(log_probs),
    )


def _decode_texts(column: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace") for text in Texts.of(column).column().to_pylist()
    ]


def _flush_counts(totals: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    while totals:
        language, counts = totals.popitem()
        features = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(features)),
                "feature": features,
                "n": counts[features],
            }
        )
