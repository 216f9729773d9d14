"""Approximate term statistics from fixed-size sketches, for corpora with too many terms to count exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    bool_and,
    col,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from moodmill.functions import draws, terms
from moodmill.operators import layout
from moodmill.operators.vectorizing import term_occurrences

# A frequent-items sketch with 2^16 slots tracks three quarters as many terms, with an error of at most
# 3.5 / 2^16 of its input count. Hash-partitioning the terms across 64 sketches brings the error
# below a millionth of all occurrences and lets the sketches be merged in parallel.
_NUM_SKETCHES = 64
_TERMS_PER_SKETCH = 3 * 2**14
_CANDIDATE_FACTOR = 4

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
_REGISTER_BITS = 14


def frequent_terms(
    comments: DataFrame,
    ngram_range: tuple[int, int],
    count: int,
    terms_per_sketch: int = _TERMS_PER_SKETCH,
) -> DataFrame:
    """Return the approximate top ``count`` terms in ``clean_comment``, each with an ``estimated_count``.

    Tasks shuffle sketches instead of the long tail of rare terms. A sketch only reports terms above its
    error bound. If too few qualify, the other terms are interchangeable within that bound, so the result
    is padded from a hash-based sample of about four times ``count`` terms, regardless of corpus size.
    """
    occurrences = term_occurrences(comments, ngram_range)
    order_by = (desc("estimated_count"), "term")
    sketches = layout.materialize(
        occurrences.groupBy(pmod(xxhash64("term"), _NUM_SKETCHES).alias("sketch")).agg(
            expr(
                f"approx_top_k(term, {min(count, terms_per_sketch)}, {terms_per_sketch})"
            ).alias("top"),
            F.count("*").alias("seen"),
            approx_count_distinct("term").alias("terms"),
        )
    )
    reported_total = aggregate(
        "top.count", lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    has_enough_expr = (F.sum(F.size("top")) >= count) | bool_and(
        reported_total == col("seen")
    )
    has_enough, num_terms = sketches.select(has_enough_expr, F.sum("terms")).first()
    estimates = sketches.select(inline("top")).toDF("term", "estimated_count")
    if num_terms and not has_enough:
        is_sampled = (
            draws.random_fraction(0, "spare terms", "term")
            < _CANDIDATE_FACTOR * max(count, 100) / num_terms
        )
        sampled = occurrences.filter(is_sampled).groupBy("term").count()
        estimates = (
            estimates.union(sampled)
            .groupBy("term")
            .agg(F.min("estimated_count").alias("estimated_count"))
        )
    return estimates.orderBy(*order_by).limit(count)


def distinct_terms(comments: DataFrame, longest: int) -> DataFrame:
    """Return the exact ``occurrences`` and estimated ``distinct_terms`` for each n-gram size up to ``longest``."""
    sizes = range(1, longest + 1)
    ngrams_by_size = array(
        *(
            struct(
                lit(size).alias("ngram_size"),
                terms.ngrams(col("tokens"), size).alias("found"),
            )
            for size in sizes
        )
    )
    sketch = hll_sketch_agg(xxhash64("term"), _REGISTER_BITS)
    estimates = (
        comments.select(terms.clean_tokens(col("clean_comment")).alias("tokens"))
        .select(inline(ngrams_by_size))
        .select("ngram_size", explode("found").alias("term"))
        .groupBy("ngram_size")
        .agg(
            F.count("*").alias("occurrences"),
            hll_sketch_estimate(sketch).alias("distinct_terms"),
        )
    )
    all_sizes = layout.create_local_df(
        comments.sparkSession, [(size,) for size in sizes], "ngram_size int"
    )
    return all_sizes.join(estimates, "ngram_size", "left").fillna(0)
