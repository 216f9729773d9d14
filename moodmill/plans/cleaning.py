"""Jobs that return the corpus after each text cleaning step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lower

from moodmill.functions import text
from moodmill.operators import cleaning, frequencies, layout
from moodmill.plans import inputs
from moodmill.sources.tables import read_table


def _read_comment_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout.repartition_if_small(
        inputs.raw_comments(spark, data_dir).select("comment_id", "comment_text")
    )


def strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each comment, then remove and count its URLs."""
    lowercase_text = lower("comment_text")
    return _read_comment_texts(spark, data_dir).select(
        "comment_id",
        text.remove_links(lowercase_text).alias("stripped_text"),
        text.count_links(lowercase_text).alias("num_links"),
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each comment to lowercase ASCII words and basic punctuation."""
    words = text.normal_words(col("comment_text"))
    return _read_comment_texts(spark, data_dir).select(
        "comment_id", array_join(words, " ").alias("normal_text")
    )


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each normalized comment, keeping negation and contrast words."""
    filtered_df = cleaning.remove_stop_words(
        _read_comment_texts(spark, data_dir), inputs.stop_words(spark, data_dir)
    )
    return filtered_df.select(
        "comment_id", array_join("kept_words", " ").alias("kept_text"), "num_removed"
    )


def lemmatize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the noun lemma and occurrence count of each word left after stop word removal."""
    filtered_df = cleaning.remove_stop_words(
        _read_comment_texts(spark, data_dir), inputs.stop_words(spark, data_dir)
    )
    return frequencies.word_lemmas(
        filtered_df, "kept_words", read_table(spark, data_dir, "noun_lexicon")
    )


def clean_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each comment with the same preprocessing used for model input."""
    cleaned_df = inputs.cleaner(spark, data_dir).clean(
        _read_comment_texts(spark, data_dir)
    )
    return cleaned_df.select("comment_id", "clean_comment")


def clean_comments_cased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the deduplicated comments for word statistics, preserving case."""
    cased_df = inputs.cased_words(spark, data_dir)
    return cased_df.select(
        "comment_id", "sentiment", array_join("words", " ").alias("cased_text")
    )


def comment_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the 1- to 3-grams in each raw comment, using Unicode-aware tokenization."""
    return frequencies.ngrams_per_comment(_read_comment_texts(spark, data_dir), (1, 3))
