"""Preprocess raw comments into model inputs: cleaned text and four numeric features."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    count_if,
    inline,
    length,
    lit,
    lower,
    struct,
    when,
)

from moodmill.functions import labels, text
from moodmill.operators import quality
from moodmill.operators.word_maps import (
    WordMap,
    build_lemma_table,
    get_removable_stop_words,
)

# Numeric features, in the order they follow the term features in a model's input.
MEASURES = ("word_count", "num_stop_words", "num_chars", "num_chars_cleaned")

# Columns produced by cleaning and featurizing a comment.
FEATURE_COLUMNS = (
    "word_count",
    "num_stop_words",
    "num_chars",
    "clean_comment",
    "num_chars_cleaned",
)


class Cleaner:
    """Cleans and featurizes the ``comment_text`` column, for both training and scoring.

    ``tokenizer`` splits text into normalised words; pass a custom one to change how text is cleaned.
    """

    def __init__(
        self,
        stop_words: DataFrame,
        noun_lexicon: DataFrame,
        tokenizer: Callable[[Column], Column] = text.normal_words,
    ):
        self._stop_words = WordMap.dropping(get_removable_stop_words(stop_words))
        self._lemmas = WordMap(build_lemma_table(noun_lexicon))
        self._to_words = tokenizer

    def clean(self, comments: DataFrame) -> DataFrame:
        """Add ``clean_comment``: lowercased, lemmatized text without links, special characters or stop words."""
        df = self._stop_words.rewrite(
            comments, self._to_words(col("comment_text")), "_kept"
        )
        df = self._lemmas.rewrite(df, col("_kept"), "_kept")
        return df.withColumn("clean_comment", array_join("_kept", " ")).drop("_kept")

    def cased_words(self, comments: DataFrame) -> DataFrame:
        """Add ``words`` for word statistics, preserving case and tokens left over from links.

        Comments with no plain words are dropped; comments containing only stop words are kept.
        """
        text_col = col("comment_text")
        df = comments.filter(text.has_plain_word(text_col))
        df = self._stop_words.rewrite(
            df, text.extract_plain_words(text_col), "words", key=lower
        )
        return self._lemmas.rewrite(df, col("words"), "words")

    def featurize(self, comments: DataFrame, *, stripped: bool = False) -> DataFrame:
        """Add the feature columns. With ``stripped``, ``num_chars`` excludes leading and trailing whitespace."""
        text_col = col("comment_text")
        return count_words(
            self.clean(comments), text_col, self._stop_words
        ).withColumns(
            {
                "num_chars": length(text.strip(text_col) if stripped else text_col),
                "num_chars_cleaned": length("clean_comment"),
            }
        )


def has_words() -> Column:
    """Return a predicate for comments that are non-empty after cleaning."""
    return col("clean_comment") != ""


def count_words(df: DataFrame, text_col: Column, stop_words: WordMap) -> DataFrame:
    """Add ``word_count`` and ``num_stop_words``. Stop word matching is case-sensitive."""
    df = stop_words.rewrite(
        df.withColumn("_all", text.words(text_col)), col("_all"), "_others"
    )
    return df.withColumns(
        {
            "word_count": array_size("_all"),
            "num_stop_words": array_size("_all") - array_size("_others"),
        }
    ).drop("_all", "_others")


def remove_stop_words(comments: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add ``kept_words``, the normalised words excluding stop words, and ``num_removed``."""
    df = comments.withColumn("_all", text.normal_words(col("comment_text")))
    df = WordMap.dropping(get_removable_stop_words(stop_words)).rewrite(
        df, col("_all"), "kept_words"
    )
    num_removed = array_size("_all") - array_size("kept_words")
    return df.withColumn("num_removed", num_removed).drop("_all")


def preprocess(
    comments: DataFrame,
    cleaner: Cleaner,
    within: Sequence[str] = (),
    extra_cols: Sequence[Column] = (),
) -> DataFrame:
    """Drop incomplete, duplicate and empty comments, then add the feature columns and class label.

    Deduplication is scoped to groups defined by the ``within`` columns, such as the dataset split.
    ``extra_cols`` are computed from the raw text and label before those columns are dropped.
    """
    features_df = cleaner.featurize(
        quality.deduplicate_comments(comments, within)
    ).filter(has_words())
    category = labels.category(col("sentiment")).alias("category")
    return features_df.select(
        "comment_id", *within, *FEATURE_COLUMNS, category, *extra_cols
    )


def preprocessing_funnel(comments: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Count the input, dropped and output rows of each :func:`preprocess` filter in a single scan."""
    is_complete = quality.is_complete()
    content_counts = comments.groupBy(
        *(when(is_complete, col(c)).alias(c) for c in quality.CONTENT)
    ).count()
    is_non_blank = ~text.is_blank(col("comment_text"))
    rows_in = coalesce(F.sum("count"), lit(0))
    rows_out_by_step = {
        "missing": coalesce(F.sum(when(is_complete, col("count"))), lit(0)),
        "repeated": count_if(is_complete),
        "blank": count_if(is_non_blank),
        "empty_after_cleaning": count_if(is_non_blank & has_words()),
    }
    steps = []
    for step_no, (name, rows_out) in enumerate(rows_out_by_step.items(), start=1):
        steps.append(
            struct(
                lit(step_no).alias("step_no"),
                lit(name).alias("step_name"),
                rows_in.alias("rows_in"),
                (rows_in - rows_out).alias("rows_dropped"),
                rows_out.alias("rows_out"),
            )
        )
        rows_in = rows_out
    return (
        cleaner.clean(content_counts)
        .agg(array(*steps).alias("steps"))
        .select(inline("steps"))
    )
