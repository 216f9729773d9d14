"""Tokenization and n-gram expressions for building vocabularies and ranking phrases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    transform,
    when,
)

# Exponential search steps for finding the end of a run, so cost scales with run length rather than array length.
_LOOK_AHEAD = (8, 64, 512, 4096, 32768)


def unicode_tokens(text: Column) -> Column:
    """Extract lowercase tokens of two or more Unicode letters, numbers or underscores."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}_]{2,}"), 0)


def clean_tokens(clean_text: Column) -> Column:
    """Tokenize text that is already lowercase ASCII. A faster equivalent of :func:`unicode_tokens`."""
    return regexp_extract_all(clean_text, lit(r"\w{2,}"), 0)


def ngrams(tokens: Column, n: int) -> Column:
    """Return all n-grams of ``n`` consecutive tokens, joined by spaces.

    ``tokens`` is evaluated once per n-gram, so pass a column reference rather than an expression.
    """
    if n == 1:
        return tokens
    first_tokens = F.slice(tokens, 1, greatest(size(tokens) - (n - 1), lit(0)))

    def build_ngram(first_token: Column, index: Column) -> Column:
        remaining_parts = (
            part
            for offset in range(1, n)
            for part in (lit(" "), tokens[index + offset])
        )
        return concat(first_token, *remaining_parts)

    return transform(first_tokens, build_ngram)


def ngram_at(tokens: Column, index: Column, n: Column) -> Column:
    """Return the n-gram starting at the zero-based ``index``, formatted as in :func:`ngrams`."""
    return array_join(F.slice(tokens, index + 1, n), " ")


def terms(tokens: Column, ngram_range: tuple[int, int]) -> Column:
    """Return the n-grams of every size in ``ngram_range``, inclusive."""
    min_n, max_n = ngram_range
    return concat(*(ngrams(tokens, n) for n in range(min_n, max_n + 1)))


def ngram_size(term: Column) -> Column:
    """Count the tokens in a term."""
    return octet_length(term) - octet_length(replace(term, lit(" "))) + 1


def is_run_start(sorted_terms: Column, term: Column, index: Column) -> Column:
    """Check whether ``term`` at ``index`` in a sorted array differs from the previous element."""
    return ~term.eqNullSafe(get(sorted_terms, index - 1))


def run_length(sorted_terms: Column, term: Column, index: Column) -> Column:
    """Count the occurrences of ``term`` in a sorted array, given the ``index`` where its run starts."""

    def ends_within(distance: int) -> Column:
        return ~term.eqNullSafe(get(sorted_terms, index + distance))

    window_size = coalesce(
        *(when(ends_within(step), step) for step in _LOOK_AHEAD), size(sorted_terms)
    )
    window = F.slice(sorted_terms, index + 1, window_size)
    return when(ends_within(1), 1).otherwise(
        size(window) - size(array_remove(window, term))
    )
