"""Word cloud entries and weights for the whole corpus and for each label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bool_or,
    broadcast,
    col,
    desc,
    explode,
    greatest,
    inline,
    left,
    length,
    lit,
    log,
    lower,
    min_by,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring_index,
    when,
)

from moodmill.functions import labels, terms
from moodmill.operators import layout, skew
from moodmill.operators.frequencies import occurrences
from moodmill.operators.word_maps import WordMap

# A bigram becomes a single entry when its likelihood-ratio score exceeds this threshold.
COLLOCATION_THRESHOLD = 30

# Placeholder for a removed stop word, so that no bigram spans the gap. Never occurs in a real token.
_GAP_MARKER = "|"


def word_weights(comments_df: DataFrame, max_words: int) -> DataFrame:
    """Return the most frequent ``words`` per scope, unmodified and weighted relative to the highest count."""
    return _top_weighted_entries(
        _count_by_scope(comments_df, col("words"), "word"), "word", max_words
    )


def phrase_weights(
    comments_df: DataFrame, stop_words_df: DataFrame, max_words: int
) -> DataFrame:
    """Return the weighted words and collocations for each scope's word cloud.

    Punctuation, numbers and stop words are removed. Case variants and plurals are merged into
    their most common singular spelling. A bigram that occurs far more often than expected by
    chance becomes one entry, and its count is subtracted from both of its words.
    """
    spellings_df = _count_by_scope(
        _with_entries(comments_df, stop_words_df), col("entries"), "spelling"
    )
    entries_df = layout.materialize(_merge_spellings(spellings_df))
    unigrams_df = entries_df.filter(col("ngram_size") == 1)
    collocations_df = _find_collocations(
        entries_df.filter(col("ngram_size") == 2), unigrams_df
    )

    def make_delta(phrase_col: str, sign: int) -> Column:
        return struct(
            col(phrase_col).alias("phrase"),
            (sign * col("occurrences")).alias("occurrences"),
        )

    count_deltas = array(
        make_delta("phrase", 1),
        make_delta("first_phrase", -1),
        make_delta("second_phrase", -1),
    )
    adjusted_counts_df = (
        unigrams_df.select("scope", "phrase", "occurrences")
        .unionByName(collocations_df.select("scope", inline(count_deltas)))
        .groupBy("scope", "phrase")
        .agg(F.sum("occurrences").alias("occurrences"))
        .filter(col("occurrences") > 0)
    )
    return _top_weighted_entries(adjusted_counts_df, "phrase", max_words).select(
        "scope",
        "phrase",
        terms.ngram_size(col("phrase")).alias("ngram_size"),
        "occurrences",
        "weight",
    )


def likelihood_ratio(
    bigram_count: Column, first_count: Column, second_count: Column, total: Column
) -> Column:
    """Compute Dunning's (1993) log-likelihood ratio, which scores the association between two words."""

    def log_likelihood(
        successes: Column, trials: Column, probability: Column
    ) -> Column:
        def safe_log(value: Column) -> Column:
            return log(greatest(value, lit(1e-10)))

        return successes * safe_log(probability) + (trials - successes) * safe_log(
            1 - probability
        )

    def log_ratio(k: Column, n: Column) -> Column:
        return log_likelihood(k, n, k / n) - log_likelihood(k, n, second_count / total)

    score = 2 * (
        log_ratio(bigram_count, first_count)
        + log_ratio(second_count - bigram_count, total - first_count)
    )
    return when(total > greatest(first_count, second_count), score).otherwise(0.0)


def _count_by_scope(comments_df: DataFrame, items: Column, item_col: str) -> DataFrame:
    """Count items per label and roll them up into the "all" scope, scanning the corpus only once."""
    label = col("sentiment")
    label_counts_df = occurrences(
        comments_df.withColumn("label", when(labels.is_known(label), label)),
        items,
        item_col,
        ["label"],
    )
    scopes = array_compact(array(lit("all"), col("label")))
    return (
        label_counts_df.withColumn("scope", explode(scopes))
        .groupBy("scope", item_col)
        .agg(F.sum("occurrences").alias("occurrences"))
    )


def _top_weighted_entries(
    counts_df: DataFrame, item_col: str, max_words: int
) -> DataFrame:
    top_df = layout.top_n_per_group(
        counts_df, ["scope"], (desc("occurrences"), item_col), max_words, "rank"
    )
    weight = col("occurrences") / F.max("occurrences").over(Window.partitionBy("scope"))
    return top_df.select("scope", item_col, "occurrences", weight.alias("weight"))


def _with_entries(comments_df: DataFrame, stop_words_df: DataFrame) -> DataFrame:
    """Add ``entries``, an array of the unigrams and bigrams that contain no stop words."""
    non_numeric_tokens = regexp_extract_all(
        array_join("words", " "), lit(r"\b\d*+\w+"), 0
    )
    stop_word_map = WordMap(stop_words_df.select("word", lit(_GAP_MARKER)))
    tokens_df = stop_word_map.rewrite(
        comments_df, non_numeric_tokens, "tokens", key=lower
    )
    entries = F.filter(
        terms.terms(col("tokens"), (1, 2)), lambda entry: ~entry.contains(_GAP_MARKER)
    )
    return tokens_df.withColumn("entries", entries)


def _singularize(lowercase_term: Column) -> Column:
    return regexp_replace(lowercase_term, "(?<!s)s$", "")


def _merge_spellings(spellings_df: DataFrame) -> DataFrame:
    """Aggregate to one row per scope and ``stem``, using its most common spelling.

    A plural's trailing "s" is stripped only if the singular occurs in the same scope.
    """
    spelling, stem = col("spelling"), col("stem")
    has_singular = bool_or(lower(spelling) == stem).over(
        Window.partitionBy("scope", "stem")
    )
    return (
        spellings_df.withColumn("stem", _singularize(lower(spelling)))
        .withColumn(
            "spelling",
            when(has_singular, left(spelling, length(stem))).otherwise(spelling),
        )
        .groupBy("scope", "stem", "spelling")
        .agg(F.sum("occurrences").alias("occurrences"))
        .groupBy("scope", "stem")
        .agg(
            min_by(spelling, struct(-col("occurrences"), spelling)).alias("phrase"),
            F.sum("occurrences").alias("occurrences"),
        )
        .withColumn("ngram_size", terms.ngram_size(col("phrase")))
    )


def _find_collocations(bigrams_df: DataFrame, unigrams_df: DataFrame) -> DataFrame:
    """Return the bigrams that score above the threshold, joined to their two unigrams.

    Common words appear in many bigrams and skew the join key, so the joins are salted by bigram.
    """
    for side, word_index in (("first", 1), ("second", -1)):
        word_df = unigrams_df.select(
            struct("scope", "stem").alias("word"),
            col("phrase").alias(f"{side}_phrase"),
            col("occurrences").alias(f"{side}_count"),
        )
        stem = _singularize(lower(substring_index("phrase", " ", word_index))).alias(
            "stem"
        )
        bigrams_df = skew.salted_join(
            bigrams_df.withColumn("word", struct("scope", stem)),
            word_df,
            "word",
            "phrase",
        )
    # Safe to broadcast: one row per scope, and there are only four scopes.
    totals_df = broadcast(
        unigrams_df.groupBy("scope").agg(F.sum("occurrences").alias("total"))
    )
    score = likelihood_ratio(
        *map(col, ("occurrences", "first_count", "second_count", "total"))
    )
    return bigrams_df.join(totals_df, "scope").filter(score > COLLOCATION_THRESHOLD)
