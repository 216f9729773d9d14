"""Deterministic pseudorandom values derived from a seed and a row key.

Unlike ``rand()``, results are stable across row ordering, partitioning and task retries.
``namespace`` keeps different uses of the same seed independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, struct, xxhash64

_DOUBLE_BITS = 53


def random_bits(seed: int, namespace: str, *key_cols: Column | str) -> Column:
    """Return a bigint uniformly distributed over the full 64-bit range."""
    return xxhash64(lit(f"{namespace}:{seed}"), *key_cols)


def random_fraction(seed: int, namespace: str, *key_cols: Column | str) -> Column:
    """Return a double uniformly distributed in [0, 1)."""
    bits = shiftrightunsigned(
        random_bits(seed, namespace, *key_cols), 64 - _DOUBLE_BITS
    )
    return bits / float(2**_DOUBLE_BITS)


def random_index(
    size: Column, seed: int, namespace: str, *key_cols: Column | str
) -> Column:
    """Return a bigint uniformly distributed in [0, size)."""
    return pmod(random_bits(seed, namespace, *key_cols), size)


def random_sort_key(seed: int, namespace: str, *key_cols: str) -> Column:
    """Return a struct for random ordering: a random ``draw``, then the key columns as tiebreakers."""
    return struct(random_bits(seed, namespace, *key_cols).alias("draw"), *key_cols)
