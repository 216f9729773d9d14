"""Character, word and n-gram frequencies. Ties are always broken by code point order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    sort_array,
    split,
    when,
    xxhash64,
)

from moodmill.functions import labels, terms, text
from moodmill.operators import layout
from moodmill.operators.word_maps import WordMap, build_lemma_table, get_stop_word_list

# A phrase dominates its hash bucket once its relative frequency exceeds 1 / _PHRASE_BUCKETS. Top phrases keep
# their relative frequency as a corpus grows, so the bucket count is fixed, which bounds every broadcast.
_PHRASE_BUCKETS = 2**17

# Counting a few extra buckets is cheap and usually avoids another scan of the tokens.
_BUCKETS_PER_RANK = 8


def occurrences(
    df: DataFrame, array_col: Column | str, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``occurrences`` of each element of ``array_col``, using map-side partial aggregation."""
    exploded = df.select(*by, explode(array_col).alias(output_col))
    return exploded.groupBy(*by, output_col).agg(F.count("*").alias("occurrences"))


def character_counts(comments: DataFrame) -> DataFrame:
    """Return the ``frequency`` of each ``symbol`` in the whitespace-normalized texts, as if joined by single spaces."""
    padded_text = concat(text.normalize_whitespace(col("comment_text")), lit(" "))
    trailing_space_count = (col("symbol") == " ").cast("int")
    return (
        occurrences(comments, split(padded_text, ""), "symbol")
        .select(
            F.ascii("symbol").alias("code_point"),
            "symbol",
            (col("occurrences") - trailing_space_count).alias("frequency"),
        )
        .filter(col("frequency") > 0)
    )


def characters_by_stage(comments: DataFrame) -> DataFrame:
    """Count characters before and after special characters are removed."""
    is_retained = text.remove_special_characters(col("symbol")) != ""
    stages = array_compact(array(lit("before"), when(is_retained, "after")))
    return character_counts(comments).select(
        explode(stages).alias("stage"), "code_point", "frequency"
    )


def rarest_characters(comments: DataFrame, count: int) -> DataFrame:
    """Return the least frequent characters, breaking ties by descending code point."""
    order_by = ("frequency", -col("code_point"))
    return layout.top_n(character_counts(comments), order_by, count, "rarity_rank")


def top_stop_words(comments: DataFrame, stop_words: DataFrame, count: int) -> DataFrame:
    """Return the most frequent stop words in the cleaning list. Matching is case- and punctuation-sensitive."""
    words = comments.select(explode(text.words(col("comment_text"))).alias("word"))
    matched = words.join(
        layout.broadcast_if_small(get_stop_word_list(stop_words, "cleaning")),
        "word",
        "left_semi",
    )
    counts = matched.groupBy("word").agg(F.count("*").alias("occurrences"))
    return layout.top_n(counts, (-col("occurrences"), "word"), count, "word_rank")


def top_phrases(comments: DataFrame, stop_words: DataFrame, count: int) -> DataFrame:
    """Return the most frequent bigrams and trigrams after removing the phrase stop words.

    The ranking is exact but avoids shuffling the long tail of rare phrases, because a hash bucket's
    total is an upper bound on the count of any phrase in it. Phrases in the largest buckets are counted
    first, followed by those in any other bucket whose total reaches the last-ranked phrase's count.
    """
    tokens = WordMap.dropping(get_stop_word_list(stop_words, "phrases")).rewrite(
        comments, terms.unicode_tokens(col("comment_text")), "tokens"
    )
    with layout.scratch_tables(comments.sparkSession) as store:
        tokens = store(tokens.select("tokens"))
        totals = store(_bucket_totals(tokens))
        top_buckets = _top_buckets(totals, count)
        ranked = _top_phrases_in_buckets(tokens, top_buckets, count)
        extra_buckets = _candidate_buckets(totals, ranked, count).join(
            broadcast(top_buckets), "bucket", "left_anti"
        )
        if extra_buckets.isEmpty():
            return ranked
        return _rank_phrases(
            ranked.union(_top_phrases_in_buckets(tokens, extra_buckets, count)), count
        )


def _phrase_bucket(phrase: Column) -> Column:
    return pmod(xxhash64(phrase), _PHRASE_BUCKETS)


def _bucket_totals(tokens: DataFrame) -> DataFrame:
    """Count the bigrams (``pairs``) and trigrams (``triples``) in each ``bucket``, including duplicates."""
    size, pos = col("size"), col("at")
    return (
        tokens.withColumn("size", explode(lit([2, 3])))
        .select("*", posexplode("tokens").alias("at", "token"))
        .filter(pos + size <= F.size("tokens"))
        .groupBy(
            _phrase_bucket(terms.ngram_at(col("tokens"), pos, size)).alias("bucket")
        )
        .agg(count_if(size == 2).alias("pairs"), count_if(size == 3).alias("triples"))
    )


def _top_buckets(totals: DataFrame, count: int) -> DataFrame:
    """Return the buckets most likely to contain the top ``count`` bigrams and the top ``count`` trigrams."""
    limit = min(max(count, 0) * _BUCKETS_PER_RANK, _PHRASE_BUCKETS)
    by_bigrams, by_trigrams = (
        totals.orderBy(desc(name), "bucket").limit(limit)
        for name in ("pairs", "triples")
    )
    return by_bigrams.union(by_trigrams)


def _candidate_buckets(totals: DataFrame, ranked: DataFrame, count: int) -> DataFrame:
    """Return the buckets where a phrase could reach rank ``count``. If that rank is unfilled, any phrase qualifies."""
    cutoffs = dict(
        ranked.filter(col("phrase_rank") == count)
        .select("ngram_size", "occurrences")
        .collect()
    )
    return totals.filter(
        (col("pairs") >= cutoffs.get(2, 1)) | (col("triples") >= cutoffs.get(3, 1))
    )


def _top_phrases_in_buckets(
    tokens: DataFrame, buckets: DataFrame, count: int
) -> DataFrame:
    """Rank the phrases in the given buckets. Spark filters out the other phrases before aggregating."""
    counts = occurrences(tokens, terms.terms(col("tokens"), (2, 3)), "phrase")
    candidates = counts.join(
        broadcast(buckets), _phrase_bucket(col("phrase")) == col("bucket"), "left_semi"
    )
    # If no phrase dominates, every bucket is selected and each task holds all the phrases it reads.
    with layout.task_per_file(tokens):
        return layout.materialize(_rank_phrases(candidates, count))


def _rank_phrases(counts: DataFrame, count: int) -> DataFrame:
    ngram_counts = counts.select(
        terms.ngram_size(col("phrase")).alias("ngram_size"), "phrase", "occurrences"
    )
    order_by = (desc("occurrences"), "phrase")
    return layout.top_n_per_group(
        ngram_counts, ["ngram_size"], order_by, count, "phrase_rank"
    )


def top_words(comments: DataFrame, count: int) -> DataFrame:
    """Return the most frequent words in the ``words`` column."""
    counts = occurrences(comments, "words", "word")
    return layout.top_n(counts, (-col("occurrences"), "word"), count, "word_rank")


def top_words_by_label(comments: DataFrame, count: int, start: int = 0) -> DataFrame:
    """Return the ``count`` words after rank ``start``, with their counts per label."""
    label = col("sentiment")
    counts = (
        comments.filter(labels.is_known(label))
        .select(label, explode("words").alias("word"))
        .groupBy("word")
        .agg(
            *(
                count_if(label == name).alias(f"{name}_count")
                for name in sorted(labels.LABELS)
            ),
            F.count("*").alias("total_count"),
        )
    )
    ranked = layout.top_n(
        counts, (-col("total_count"), "word"), start + count, "word_rank"
    )
    return ranked.filter(col("word_rank") > start)


def word_lemmas(comments: DataFrame, words: str, noun_lexicon: DataFrame) -> DataFrame:
    """Return each distinct word with its noun lemma and occurrence count."""
    return (
        occurrences(comments, words, "word")
        .join(build_lemma_table(noun_lexicon), "word", "left")
        .select("word", coalesce("lemma", "word").alias("lemma"), "occurrences")
    )


def ngrams_per_comment(comments: DataFrame, ngram_range: tuple[int, int]) -> DataFrame:
    """Count the occurrences of each term in each raw comment, without a shuffle.

    The sorted terms are exploded before counting so that Spark can use code generation. A
    higher-order function over the array would be interpreted term by term.
    """
    min_n, max_n = ngram_range
    terms_by_size = (
        sort_array(terms.terms(col("tokens"), (size, size)))
        for size in range(min_n, max_n + 1)
    )
    sorted_terms = col("ordered")
    term = col("term")
    pos = col("at")
    return (
        comments.withColumn("tokens", terms.unicode_tokens(col("comment_text")))
        .select("comment_id", explode(array(*terms_by_size)).alias("ordered"))
        .withColumn("ngram_size", terms.ngram_size(get(sorted_terms, 0)))
        .select("*", posexplode(sorted_terms).alias("at", "term"))
        .filter(terms.is_run_start(sorted_terms, term, pos))
        .select(
            "comment_id",
            "term",
            "ngram_size",
            terms.run_length(sorted_terms, term, pos).alias("term_count"),
        )
    )
