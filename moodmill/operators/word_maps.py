"""Lookup-based stop word removal and noun lemmatization for arrays of words."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    from_json,
    inline,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from moodmill.functions.evaluation import evaluate_once
from moodmill.operators import layout

# Negation and contrast words carry sentiment, so cleaning never drops them.
SENTIMENT_WORDS = ("not", "but", "however", "no", "yet")

# (plural suffix, singular suffix) pairs for regular nouns.
PLURAL_SUFFIX_RULES = (
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
)

_DROP_MARKER = ""
_MAX_INLINE_WORDS = 5_000
_WORDS_PER_BUCKET = 6

ColumnFn = Callable[[Column], Column]


def get_stop_word_list(stop_words_df: DataFrame, list_name: str) -> DataFrame:
    """Return the ``word`` column of the given stop word list."""
    return stop_words_df.filter(col("list_name") == list_name).select("word")


def get_removable_stop_words(stop_words_df: DataFrame) -> DataFrame:
    """Return the "cleaning" stop word list, excluding the sentiment words."""
    return get_stop_word_list(stop_words_df, "cleaning").filter(
        ~col("word").isin(*SENTIMENT_WORDS)
    )


def build_lemma_table(noun_lexicon_df: DataFrame) -> DataFrame:
    """Build a lookup table from ``word`` to noun ``lemma``, omitting words that are their own lemma.

    Plural forms are generated from the lexicon, so the table has a few rows per noun regardless
    of corpus size. Suffix rules do not apply to irregular forms. The shortest candidate lemma is
    chosen; ties prefer the word itself, then the first in code point order.
    """
    noun = col("noun")

    def make_form(word: Column, kind: str) -> Column:
        return struct(word.alias("word"), lit(kind).alias("kind"))

    def pluralize(plural_suffix: str, singular_suffix: str) -> Column:
        stem = left(noun, length(noun) - len(singular_suffix))
        return when(noun.endswith(singular_suffix), concat(stem, lit(plural_suffix)))

    forms = array(
        make_form(noun, "itself"),
        make_form(col("irregular_form"), "irregular"),
        *(make_form(pluralize(*rule), "regular") for rule in PLURAL_SUFFIX_RULES),
    )
    kind = col("kind")
    sort_key = struct(length(noun), noun != col("word"), noun)
    best_candidate = when(
        bool_or(kind == "irregular"), F.min(when(kind != "regular", sort_key))
    ).otherwise(F.min(sort_key))
    return (
        noun_lexicon_df.select(noun, inline(forms))
        .filter(col("word").isNotNull())
        .groupBy("word")
        .agg(best_candidate["noun"].alias("lemma"))
        .filter(col("lemma") != col("word"))
    )


class WordMap:
    """Replaces or drops words in an array column, preserving order.

    Small mappings are inlined in the query plan to avoid a shuffle. Larger ones are joined to the
    exploded words, with the same result.
    """

    def __init__(self, mapping_df: DataFrame):
        """``mapping_df`` has two columns: a word and its single replacement ("" to drop the word)."""
        self._table = mapping_df.toDF("_key", "_replacement")
        local_table = layout.collect_if_small(self._table)
        mapping = (
            {} if local_table is None else dict(zip(*local_table.to_pydict().values()))
        )
        replacements = {
            word: replacement
            for word, replacement in mapping.items()
            if replacement != _DROP_MARKER
        }
        self._dropped = sorted(mapping.keys() - replacements.keys())
        self._fits_in_plan = (
            local_table is not None and len(self._dropped) <= _MAX_INLINE_WORDS
        )
        self._find = _build_hash_lookup(replacements) if replacements else None

    @classmethod
    def dropping(cls, words_df: DataFrame) -> WordMap:
        """Create a map that drops every ``word`` in ``words_df``."""
        return cls(words_df.select("word", lit(_DROP_MARKER)))

    def rewrite(
        self,
        df: DataFrame,
        words: Column,
        output_col: str,
        key: ColumnFn = lambda word: word,
    ) -> DataFrame:
        """Set ``output_col`` to the mapped ``words``, using ``key`` to derive each word's lookup key."""
        if not self._fits_in_plan:
            return self._rewrite_by_join(
                df.withColumn(output_col, words), output_col, key
            )
        if self._dropped:
            words = F.filter(words, lambda word: ~key(word).isin(self._dropped))
        if self._find:
            words = transform(words, lambda word: coalesce(self._find(key(word)), word))
        return df.withColumn(output_col, evaluate_once(words))

    def _rewrite_by_join(
        self, df: DataFrame, words_col: str, key: ColumnFn
    ) -> DataFrame:
        indexed_df = layout.materialize(
            df.withColumn("_row", monotonically_increasing_id())
        )
        rewritten_df = (
            indexed_df.select("_row", posexplode(words_col).alias("at", "word"))
            .join(
                layout.broadcast_if_small(self._table.distinct()),
                key(col("word")) == col("_key"),
                "left",
            )
            .withColumn("word", coalesce("_replacement", "word"))
            .filter(col("word") != _DROP_MARKER)
            .groupBy("_row")
            .agg(sort_array(collect_list(struct("at", "word")))["word"].alias("_words"))
        )
        empty_array = F.slice(words_col, 1, 0)
        return (
            indexed_df.join(rewritten_df, "_row", "left")
            .withColumn(words_col, coalesce("_words", empty_array))
            .select(*df.columns)
        )


def _build_hash_lookup(mapping: dict[str, str]) -> ColumnFn:
    """Return a function that builds a constant-time lookup expression for a word.

    Spark map lookups are linear scans, so the entries are hashed into many small maps. They are
    passed as a single JSON literal, which the optimizer constant-folds.
    """
    buckets: list[dict[str, str]] = [
        {} for _ in range(len(mapping) // _WORDS_PER_BUCKET + 64)
    ]
    for word in sorted(mapping):
        buckets[zlib.crc32(word.encode()) % len(buckets)][word] = mapping[word]
    hash_table = from_json(lit(json.dumps(buckets)), "array<map<string,string>>")
    return lambda word: hash_table[
        (crc32(word.cast("binary")) % len(buckets)).cast("int")
    ][word]
