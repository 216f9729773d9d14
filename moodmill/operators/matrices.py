"""Tabular views of feature vectors, and feature space dimensions computed before training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    size,
    transform,
)

from moodmill.functions import vectors
from moodmill.operators import layout
from moodmill.operators.cleaning import MEASURES
from moodmill.operators.vectorizing import (
    Vocabulary,
    fit_vocabularies_by_max_ngram,
    term_occurrences,
)


def document_term_entries(
    comments: DataFrame, vocabulary: Vocabulary, weighting: str
) -> DataFrame:
    """Return one row per in-vocabulary ``term`` in each comment, with its ``term_index`` and ``weight``."""
    vector = col("term_vector")
    entries = arrays_zip(
        vectors.indices(vector).alias("term_index"),
        vectors.values(vector).alias("weight"),
    )
    return (
        vocabulary.vectorize(comments, weighting)
        .select(*comments.columns, inline(entries))
        .withColumn("term", vocabulary.term_array()[col("term_index")])
    )


def with_weighted_terms(comments: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add in-vocabulary ``terms``, their TF-IDF ``weights``, and out-of-vocabulary occurrences as ``num_unseen``."""
    vocab_terms = vocabulary.term_array()
    in_vocab_count = aggregate(
        vectors.values(col("counts")), lit(0.0), lambda acc, x: acc + x
    )
    return vocabulary.weigh(vocabulary.count_terms(comments)).select(
        *comments.columns,
        transform(
            vectors.indices(col("counts")), lambda index: vocab_terms[index]
        ).alias("terms"),
        vectors.values(col("term_vector")).alias("weights"),
        (size("all_terms") - in_vocab_count).cast("int").alias("num_unseen"),
    )


def feature_space_shapes(
    train_df: DataFrame,
    val_df: DataFrame,
    max_ngrams: Sequence[int],
    vocab_sizes: Sequence[int],
) -> DataFrame:
    """Count features, nonzero cells and empty validation rows for each maximum n-gram and vocabulary size.

    A smaller vocabulary is a prefix of a larger one, so each term and covered comment is tagged with
    the frequency rank at which it first counts, and each vocabulary size aggregates up to its own rank.
    """
    spark = train_df.sparkSession
    ranked_terms = layout.create_local_df(
        spark,
        (
            (n, term.text, rank, term.doc_count)
            for n, vocabulary in fit_vocabularies_by_max_ngram(
                train_df, max_ngrams, max(vocab_sizes)
            ).items()
            for rank, term in enumerate(vocabulary.by_frequency(), start=1)
        ),
        "max_ngram int, term string, rank int, doc_count bigint",
    )
    # Safe to broadcast: the vocabulary sizes bound the number of ranked terms.
    covered_comments = (
        term_occurrences(val_df, (1, max(max_ngrams)))
        .join(broadcast(ranked_terms), "term")
        .groupBy("max_ngram", "comment_id")
        .agg(F.min("rank").alias("rank"))
    )
    placeholder_rows = layout.create_local_df(
        spark, [(n, 0) for n in max_ngrams], "max_ngram int, rank int"
    )
    return (
        ranked_terms.unionByName(covered_comments, allowMissingColumns=True)
        .unionByName(placeholder_rows, allowMissingColumns=True)
        .withColumn("max_features", explode(lit(list(vocab_sizes))))
        .filter(col("rank") <= col("max_features"))
        .groupBy("max_ngram", "max_features")
        .agg(
            count("term").cast("int").alias("text_features"),
            (count("term") + len(MEASURES)).cast("int").alias("total_features"),
            lit(train_df.count()).cast("bigint").alias("train_rows"),
            coalesce(F.sum("doc_count"), lit(0)).alias("nonzero_cells"),
            (val_df.count() - count("comment_id")).alias("empty_val_rows"),
        )
    )
