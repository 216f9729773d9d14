"""Jobs that profile the corpus: lengths, characters, words and phrases."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    lit,
    when,
)

from moodmill.functions import labels, text
from moodmill.operators import distributions, exploration, frequencies, word_clouds
from moodmill.plans import inputs
from moodmill.sources import folders
from moodmill.sources.outputs import OutputTable
from moodmill.sources.tables import read_table

log = logging.getLogger(__name__)

WORD_MEASURES = ("word_count", "num_stop_words")
ALL_MEASURES = (*WORD_MEASURES, "num_chars", "num_punctuation_chars")


def _load_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    comments_df = inputs.raw_comments(spark, data_dir)
    return exploration.distinct_measures(
        comments_df, inputs.stop_words(spark, data_dir)
    )


def _load_labelled_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_measures(spark, data_dir).filter(labels.is_known(col("sentiment")))


def explore_comments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated, normalized comments with their measures, and log dropped row counts."""
    path = folders.join(
        inputs.resolve_output_dir(spark, output_dir), "explored_comments"
    )
    measures_df = exploration.measure_comments(
        inputs.raw_comments(spark, data_dir), inputs.stop_words(spark, data_dir)
    )
    output_df = OutputTable(spark, path).replace(measures_df)
    tidy_text = col("tidy_text")
    n_distinct, n_complete, n_invalid = output_df.agg(
        F.count("*"),
        coalesce(F.sum("copies"), lit(0)),
        count_if(text.has_edge_space(tidy_text) | text.has_newline(tidy_text)),
    ).first()
    n_missing = inputs.raw_comments(spark, data_dir).count() - n_complete
    log.info(
        "kept %d comments; dropped %d as missing, %d as repeated",
        n_distinct,
        n_missing,
        n_complete - n_distinct,
    )
    if n_invalid:
        raise RuntimeError(
            f"{n_invalid} comments hold an edge space or a line feed after tidying"
        )
    return output_df.select("comment_id", "sentiment", "tidy_text", *ALL_MEASURES)


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize length and punctuation: count, mean, standard deviation, min, max and exact quartiles."""
    measures_df = exploration.distinct_measures(inputs.raw_comments(spark, data_dir))
    return distributions.describe(
        measures_df, ("word_count", "num_chars", "num_punctuation_chars")
    )


def medians_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median word and stop word counts per label."""

    def pivot_median(measure: str):
        return F.max(when(col("measure") == measure, col("median")))

    return (
        median_intervals(spark, data_dir)
        .groupBy("sentiment", "num_rows")
        .agg(
            pivot_median("word_count").alias("median_word_count"),
            pivot_median("num_stop_words").alias("median_stop_words"),
        )
    )


def median_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median word and stop word counts per label, with 95% confidence intervals."""
    return distributions.medians(
        _load_measures(spark, data_dir), WORD_MEASURES, "sentiment"
    )


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of words per comment, for the whole corpus and for each label."""
    measures_df = exploration.distinct_measures(inputs.raw_comments(spark, data_dir))
    scopes = array(lit("all"), concat(lit("label:"), "sentiment"))
    return distributions.boxplots(
        measures_df.withColumn("scope", explode(scopes)), "word_count", "scope"
    )


def measure_histograms(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Compute histograms of the word and stop word counts per comment."""
    return distributions.histograms(
        _load_measures(spark, data_dir), WORD_MEASURES, bins
    )


def density_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability density of the word and stop word counts for each label."""
    measures_df = _load_labelled_measures(spark, data_dir)
    return distributions.densities(measures_df, WORD_MEASURES, "sentiment")


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 99th percentile of every measure for each label."""
    measures_df = _load_labelled_measures(spark, data_dir)
    return distributions.approximate_quantiles(
        measures_df, ALL_MEASURES, "sentiment", (25, 50, 75, 99)
    )


def char_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count character frequencies before and after removing non-English characters."""
    return frequencies.characters_by_stage(inputs.distinct_comments(spark, data_dir))


def rare_characters(spark: SparkSession, data_dir: str, count: int = 50) -> DataFrame:
    """List the rarest characters to surface edge cases for text cleaning."""
    return frequencies.rarest_characters(
        inputs.distinct_comments(spark, data_dir), count
    )


def top_stop_words(spark: SparkSession, data_dir: str, count: int = 25) -> DataFrame:
    """Rank the most frequent stop words."""
    comments_df = inputs.distinct_comments(spark, data_dir)
    return frequencies.top_stop_words(
        comments_df, inputs.stop_words(spark, data_dir), count
    )


def top_phrases(spark: SparkSession, data_dir: str, count: int = 25) -> DataFrame:
    """Rank the most frequent bigrams and trigrams, excluding stop words."""
    comments_df = inputs.distinct_comments(spark, data_dir)
    return frequencies.top_phrases(
        comments_df, inputs.stop_words(spark, data_dir), count
    )


def top_words(spark: SparkSession, data_dir: str, count: int = 50) -> DataFrame:
    """Rank the most frequent words in the cleaned corpus."""
    return frequencies.top_words(inputs.cased_words(spark, data_dir), count)


def top_words_by_label(
    spark: SparkSession, data_dir: str, count: int = 20, start: int = 0
) -> DataFrame:
    """Break down the counts of the most frequent words across the three labels."""
    return frequencies.top_words_by_label(
        inputs.cased_words(spark, data_dir), count, start
    )


def word_cloud_weights(
    spark: SparkSession, data_dir: str, max_words: int = 200
) -> DataFrame:
    """Compute weights for the most frequent unigrams, for the whole corpus and for each label."""
    return word_clouds.word_weights(inputs.cased_words(spark, data_dir), max_words)


def word_cloud_phrases(
    spark: SparkSession, data_dir: str, max_words: int = 200
) -> DataFrame:
    """Compute word cloud entries, detecting collocations and merging spelling variants."""
    stop_words_df = read_table(spark, data_dir, "cloud_stop_words")
    return word_clouds.phrase_weights(
        inputs.cased_words(spark, data_dir), stop_words_df, max_words
    )
