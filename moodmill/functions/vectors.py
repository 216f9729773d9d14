"""Expressions for Spark ML vectors that preserve sparsity and run entirely in the JVM."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    coalesce,
    col,
    from_json,
    lit,
    struct,
    to_json,
    transform,
    unwrap_udt,
    when,
)
from pyspark.sql.types import StructField, StructType

# Type tag for sparse vectors in the struct underlying VectorUDT.
_SPARSE = 0


def indices(vector: Column) -> Column:
    """Return the indices of a vector's non-zero values in ascending order."""
    vector_struct = unwrap_udt(vector)
    dense_indices = array_compact(
        transform(vector_struct["values"], lambda x, i: when(x != 0, i))
    )
    return when(vector_struct["type"] == _SPARSE, vector_struct["indices"]).otherwise(
        dense_indices
    )


def values(vector: Column) -> Column:
    """Return the values corresponding to :func:`indices`."""
    vector_struct = unwrap_udt(vector)
    dense_values = array_remove(vector_struct["values"], 0.0)
    return when(vector_struct["type"] == _SPARSE, vector_struct["values"]).otherwise(
        dense_values
    )


def as_arrays(vector_col: str = "features") -> tuple[Column, Column]:
    """Split a vector column into ``feature_indices`` and ``feature_values`` array columns."""
    return indices(col(vector_col)).alias("feature_indices"), values(
        col(vector_col)
    ).alias("feature_values")


def size(vector: Column) -> Column:
    """Return the dimension of a vector."""
    vector_struct = unwrap_udt(vector)
    return coalesce(vector_struct["size"], F.size(vector_struct["values"]))


def sparse_vector(
    num_features: Column, feature_indices: Column, feature_values: Column
) -> Column:
    """Build a sparse vector from ascending indices and their values.

    Spark cannot cast a struct to a vector, so this uses a lossless JSON round trip.
    """
    vector_struct = struct(
        lit(_SPARSE).alias("type"),
        num_features.alias("size"),
        feature_indices.alias("indices"),
        feature_values.alias("values"),
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return from_json(to_json(struct(vector_struct.alias("vector"))), schema)["vector"]
