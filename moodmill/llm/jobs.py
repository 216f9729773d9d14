"""Jobs that each apply one operator to the full ``documents`` table in a data directory.

Each job returns a report with one row per document. Transformed text is reported as its SHA-256 digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from moodmill.llm import (
    labelled,
    language,
    measures,
    prefix_free,
    quality,
    sharding,
    super_kmers,
    toxicity,
)
from moodmill.llm.byte_pairs import BytePairCodec
from moodmill.llm.compression import CompressionRules
from moodmill.llm.decontamination import ContainmentSearch
from moodmill.llm.simhash import SimHash
from moodmill.llm.tables import read_benchmark, read_documents, read_labels
from moodmill.llm.texts import WHITE_SPACE
from moodmill.operators import layout
from moodmill.sources import folders, tables

# (number of folds, index of the fold held out from training)
_LANGUAGE_HOLDOUT = (3, 1)
_LABEL_HOLDOUT = (4, 2)


def find_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matching benchmark items and maximum containment."""
    matches_df = ContainmentSearch().find(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return matches_df.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").alias("n_items"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("containment"),
        col("matches.item_id").alias("item_ids"),
    )


def remove_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the 50-byte substrings that occur in an earlier document and report on the remaining text."""
    return prefix_free.remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    held_out = labelled.in_fold(*_LANGUAGE_HOLDOUT)
    model = language.fit_language_model(
        read_documents(spark, data_dir, "lang").filter(~held_out)
    )
    predictions_df = model.identify(read_documents(spark, data_dir))
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def balance_shards(
    spark: SparkSession, data_dir: str, count: int = 16, output_dir: str | None = None
) -> DataFrame:
    """Rebalance the table's files into shards of equal byte size and report each document's shard and slot."""
    manifest = sharding.ShardManifest.adopt(
        spark, tables.table_path(data_dir, "documents"), count
    )
    balanced = manifest.reshard(
        manifest.equal_capacities(count),
        output_dir or folders.new_folder(spark, "shards"),
    )
    return balanced.read().select(
        "doc_id",
        sharding.document_size().alias("size"),
        coalesce(crc32(col("text").cast("binary")), lit(0)).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the 50-word passages that occur in an earlier document and report on the remaining text."""
    normalized_text = trim(
        regexp_replace(coalesce("kept_text", lit("")), WHITE_SPACE, " ")
    )
    return super_kmers.remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on three quarters of the labels."""
    labels = _training_labels(spark, data_dir, "toxic")
    model = toxicity.fit_toxicity_model(read_documents(spark, data_dir, "lang"), labels)
    margins_df = layout.settle(
        model.with_margins(read_documents(spark, data_dir)).drop("text")
    )
    return _score_report(
        toxicity.score_toxicity(
            margins_df, toxicity.calibrate_thresholds(margins_df, labels)
        )
    )


def tokenize(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Tokenize each document and report its token count and the digests of its token ids and decoded bytes."""
    encoded_df = BytePairCodec(spark, ranks_path).encode(
        read_documents(spark, data_dir), decode=True
    )
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with rules fitted on three quarters of the labels."""
    counts_df = layout.settle(
        measures.with_counts(read_documents(spark, data_dir)).drop("text")
    )
    rules = quality.fit_quality_rules(
        counts_df, _training_labels(spark, data_dir, "quality")
    )
    return _score_report(quality.score_quality(counts_df, rules))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the first document in its near-duplicate group."""
    return SimHash().groups(read_documents(spark, data_dir))


def judge_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the length, repetition and compression ratio filters."""
    cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    return (
        CompressionRules()
        .judge(read_documents(spark, data_dir))
        .select("doc_id", *cols, "kept", "reason", "ratio")
    )


def _training_labels(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_labels(spark, data_dir, kind).filter(~labelled.in_fold(*_LABEL_HOLDOUT))


def _score_report(scored_df: DataFrame) -> DataFrame:
    return scored_df.select(
        "doc_id",
        labelled.in_fold(*_LABEL_HOLDOUT).alias("held_out"),
        "score",
        "predicted",
    )
