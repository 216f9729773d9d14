"""Training corpus preprocessing pipeline, from raw documents to token ids.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages except the last preserve the input
columns. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha2

from moodmill.llm import language, super_kmers
from moodmill.llm.byte_pairs import BytePairCodec
from moodmill.llm.decontamination import ContainmentSearch
from moodmill.llm.simhash import SimHash
from moodmill.llm.tables import read_benchmark
from moodmill.operators import layout
from moodmill.sources import tables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that fail language identification: null text, no letters or low confidence.

    The model is fitted on documents with a ``lang`` label. If there are none, all documents are dropped.
    """
    docs = layout.repartition_if_small(docs)
    return language.fit_language_model(docs).keep_identified(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated rows and identical or near-duplicate texts, keeping the smallest id per group."""
    return SimHash().drop_near_copies(layout.repartition_if_small(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document.

    Documents that lose all their words are dropped. ``n_chars`` is recomputed for shortened documents.
    """
    return super_kmers.without_repeated_passages(
        layout.repartition_if_small(docs), length_column="n_chars"
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return ContainmentSearch().drop_contaminated(
        layout.repartition_if_small(docs), read_benchmark(spark, sf_dir)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and add a round-trip check. Null text yields no tokens."""
    encoded_df = BytePairCodec(spark).encode(
        layout.repartition_if_small(docs), decode=True
    )
    checks = {
        "decoded_sha256": sha2("decoded_bytes", 256),
        "round_trip": col("decoded_bytes") == coalesce("text", lit("")).cast("binary"),
    }
    return encoded_df.withColumns(checks).drop("text", "decoded_bytes", "decoded_text")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = spark.read.parquet(tables.table_path(sf_dir, "documents"))
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with layout.scratch_tables(spark) as materialize:
        for stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return layout.settle(final_stage(spark, docs, sf_dir))
