"""Scores text quality with rules learned from text statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, try_divide

from moodmill.llm import labelled
from moodmill.llm.rule_ensemble import RuleEnsemble, RuleLearner

# Ratio features, as (numerator, denominator) count columns from ``measures``.
_RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "letter_share": ("n_letters", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
}


def statistic_columns() -> dict[str, Column]:
    """Return the feature columns available to rules, by name. A ratio with a zero denominator is 0."""
    ratios = {
        name: coalesce(try_divide(*count_cols), lit(0.0))
        for name, count_cols in _RATIOS.items()
    }
    return {"words": col("n_words").cast("double"), **ratios}


def fit_quality_rules(
    counts_df: DataFrame,
    labels_df: DataFrame,
    learner: RuleLearner = RuleLearner(),
    max_train_rows: int = 20_000,
) -> RuleEnsemble:
    """Learn rules from the output of ``measures.with_counts`` and a table of ``doc_id`` and ``label``.

    Training uses only the features of a seeded sample of at most ``max_train_rows`` labelled rows.
    With no labels every text scores 0.5; with a single class, all texts get the same score.
    """
    feature_cols = [column.alias(name) for name, column in statistic_columns().items()]
    labelled_df = labelled.join_labels(
        counts_df.select("doc_id", *feature_cols), labels_df
    )
    sample = labelled.sample(labelled_df, max_train_rows, learner.seed).toArrow()
    return learner.fit(
        {name: sample[name].to_numpy() for name in statistic_columns()},
        sample["label"].to_numpy(),
    )


def score_quality(
    counts_df: DataFrame, rules: RuleEnsemble, cutoff: float = 0.7
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 when ``score >= cutoff``.

    The rules run as generated code in the JVM. Null text gets the same score as empty text.
    """
    scored_df = counts_df.withColumn("score", rules.probability(statistic_columns()))
    return scored_df.withColumn("predicted", (col("score") >= cutoff).cast("int"))
