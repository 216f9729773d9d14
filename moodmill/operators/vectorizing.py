"""Vocabulary fitting and sparse count and TF-IDF vectorization of cleaned comments."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, desc, explode, lit, split

from moodmill.functions import terms, vectors
from moodmill.operators import layout, term_arrays
from moodmill.operators.cleaning import MEASURES
from moodmill.settings import VocabularySettings
from moodmill.sources import folders

BAG_OF_WORDS = "BoW"
TFIDF = "TF-IDF"

_SCHEMA = (
    "term string, term_index int, total_count bigint, doc_count bigint, idf double"
)


class Term(NamedTuple):
    """A term with its counts and inverse document frequency in the training set."""

    text: str
    total_count: int
    doc_count: int
    idf: float


@dataclass(frozen=True)
class Vocabulary:
    """The terms used as features, indexed in code point order."""

    entries: tuple[Term, ...]
    settings: VocabularySettings

    @classmethod
    def fit(
        cls, train_df: DataFrame, settings: VocabularySettings = VocabularySettings()
    ) -> Vocabulary:
        """Fit a vocabulary of the most frequent ``clean_comment`` terms, breaking ties by code point order."""
        return cls.from_counts(term_counts(train_df, settings.ngram_range), settings)

    @classmethod
    def from_counts(
        cls, counts_df: DataFrame, settings: VocabularySettings
    ) -> Vocabulary:
        """Build a vocabulary from :func:`term_counts` output, using a top-k to avoid a full sort."""
        sort_keys = (
            col("term") != term_arrays.EVERY_COMMENT,
            desc("total_count"),
            "term",
        )
        top_rows = (
            counts_df.orderBy(*sort_keys).limit(settings.max_features + 1).collect()
        )
        num_comments = top_rows[0].doc_count if top_rows else 0
        entries = (
            Term(
                term,
                total_count,
                doc_count,
                math.log((1 + num_comments) / (1 + doc_count)) + 1,
            )
            for term, total_count, doc_count in top_rows[1:]
        )
        return cls(tuple(sorted(entries)), settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Load a vocabulary written by :meth:`save`."""
        if not folders.exists(spark, folders.join(path, "vocabulary.json")):
            raise FileNotFoundError(f"no saved vocabulary at {path}")
        saved_settings = folders.read_json(spark, folders.join(path, "vocabulary.json"))
        terms_df = spark.read.schema(_SCHEMA).parquet(folders.join(path, "terms"))
        entries = (Term(*row) for row in terms_df.drop("term_index").collect())
        return cls(tuple(sorted(entries)), VocabularySettings(**saved_settings))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the terms as Parquet, then the settings file, which acts as the completion marker."""
        self.table(spark).coalesce(1).write.parquet(folders.join(path, "terms"))
        folders.write_json(
            spark, folders.join(path, "vocabulary.json"), asdict(self.settings)
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per term with its index, counts and IDF."""
        records = (
            (term.text, index, *term[1:]) for index, term in enumerate(self.entries)
        )
        return layout.create_local_df(spark, records, _SCHEMA)

    def by_frequency(self) -> list[Term]:
        """Return the terms by descending frequency, breaking ties by code point order."""
        return sorted(self.entries, key=lambda term: (-term.total_count, term.text))

    def most_frequent(self, max_features: int) -> Vocabulary:
        """Return a truncated vocabulary, equivalent to refitting with a smaller ``max_features``."""
        entries = tuple(sorted(self.by_frequency()[:max_features]))
        return Vocabulary(entries, replace(self.settings, max_features=max_features))

    @property
    def feature_names(self) -> list[str]:
        """The feature names in index order."""
        return [*(term.text for term in self.entries), *MEASURES]

    @property
    def num_features(self) -> int:
        """The size of the feature vector."""
        return len(self.entries) + len(MEASURES)

    @property
    def measure_places(self) -> range:
        """The feature indices of the measures, reversed so that the character-based ones come first."""
        return range(len(self.entries), self.num_features)[::-1]

    def term_array(self) -> Column:
        """Return the terms in index order as a constant array column."""
        return split(lit(self._lines), "\n")

    def vectorize(self, comments_df: DataFrame, weighting: str) -> DataFrame:
        """Add ``term_vector``, holding term counts or L2-normalized TF-IDF weights.

        Out-of-vocabulary terms are ignored. This is a narrow transformation with no shuffle.
        """
        _check_weighting(weighting)
        counts_df = self.count_terms(comments_df)
        if weighting == BAG_OF_WORDS:
            return counts_df.select(
                *comments_df.columns, col("counts").alias("term_vector")
            )
        return self.weigh(counts_df).select(*comments_df.columns, "term_vector")

    def assemble(self, df: DataFrame, weighting: str) -> DataFrame:
        """Add the model input column ``features``: the term vector followed by the unscaled measures."""
        _check_weighting(weighting)
        ngram_range = self.settings.ngram_range
        vocabulary = pa.array([term.text for term in self.entries], pa.large_string())
        idf = (
            np.array([term.idf for term in self.entries])
            if weighting == TFIDF
            else None
        )

        def assemble_batch(texts: pa.Array, *measures: pa.Array) -> pa.Array:
            measure_matrix = np.column_stack(
                [measure.to_numpy() for measure in measures]
            )
            return term_arrays.build_feature_vectors(
                vocabulary, idf, ngram_range, texts, measure_matrix
            )

        features = arrow_udf(assemble_batch, VectorUDT())("clean_comment", *MEASURES)
        return df.select(
            "*",
            features.alias(
                "features", metadata={"ml_attr": {"num_attrs": self.num_features}}
            ),
        )

    def count_terms(self, comments_df: DataFrame) -> DataFrame:
        """Add the ``all_terms`` array and a ``counts`` vector of the in-vocabulary terms."""
        terms_df = with_terms(comments_df, self.settings.ngram_range)
        if not self.entries:
            return terms_df.withColumn(
                "counts", vectors.sparse_vector(lit(0), array(), array())
            )
        return self._counter.transform(terms_df)

    def weigh(self, counts_df: DataFrame) -> DataFrame:
        """Add the TF-IDF ``term_vector`` to the result of :meth:`count_terms`."""
        if not self.entries:
            return counts_df.withColumn("term_vector", col("counts"))
        idf = Vectors.dense([term.idf for term in self.entries])
        scaler = ElementwiseProduct(
            scalingVec=idf, inputCol="counts", outputCol="_scaled"
        )
        normalizer = Normalizer(p=2.0, inputCol="_scaled", outputCol="term_vector")
        return normalizer.transform(scaler.transform(counts_df)).drop("_scaled")

    @cached_property
    def _counter(self) -> CountVectorizerModel:
        # ``from_vocabulary`` would make one call to the JVM per term; this sends them all at once.
        jvm = SparkSession.active()._jvm
        java_terms = jvm.java.util.regex.Pattern.compile("\n").split(self._lines)
        vectorizer = CountVectorizerModel(
            jvm.org.apache.spark.ml.feature.CountVectorizerModel(java_terms)
        )
        return vectorizer.setInputCol("all_terms").setOutputCol("counts")

    @property
    def _lines(self) -> str:
        return "\n".join(term.text for term in self.entries)


def with_terms(comments_df: DataFrame, ngram_range: tuple[int, int]) -> DataFrame:
    """Add ``all_terms``, an array of every n-gram in ``clean_comment``, including duplicates."""
    return _with_tokens(comments_df).withColumn(
        "all_terms", terms.terms(col("tokens"), ngram_range)
    )


def term_occurrences(comments_df: DataFrame, ngram_range: tuple[int, int]) -> DataFrame:
    """Explode the comments into one row per ``term`` occurrence."""
    return _with_tokens(comments_df).withColumn(
        "term", explode(terms.terms(col("tokens"), ngram_range))
    )


def term_counts(train_df: DataFrame, ngram_range: tuple[int, int]) -> DataFrame:
    """Compute ``total_count`` and ``doc_count`` per term; the empty sentinel term holds the comment count.

    A comment never spans batches, so a single shuffle of partial aggregates gives both counts.
    """
    counts_df = train_df.select("clean_comment").mapInArrow(
        partial(term_arrays.partial_counts, ngram_range),
        "term string, total_count bigint, doc_count bigint",
    )
    return counts_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("total_count", "doc_count"))
    )


def fit_vocabularies_by_max_ngram(
    train_df: DataFrame, max_ngram_sizes: Sequence[int], max_features: int
) -> dict[int, Vocabulary]:
    """Fit a vocabulary of 1- to n-grams for each n in ``max_ngram_sizes``, counting terms only once."""
    counts_df = layout.materialize(term_counts(train_df, (1, max(max_ngram_sizes))))
    ngram_size = terms.ngram_size(col("term"))
    return {
        n: Vocabulary.from_counts(
            counts_df.filter(ngram_size <= n), VocabularySettings((1, n), max_features)
        )
        for n in max_ngram_sizes
    }


def _check_weighting(weighting: str) -> None:
    if weighting not in (BAG_OF_WORDS, TFIDF):
        raise ValueError(
            f"weighting must be {BAG_OF_WORDS!r} or {TFIDF!r}, not {weighting!r}"
        )


def _with_tokens(comments_df: DataFrame) -> DataFrame:
    return comments_df.withColumn("tokens", terms.clean_tokens(col("clean_comment")))
