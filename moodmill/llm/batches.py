"""Helpers for running NumPy code over DataFrame partitions in size-limited Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from moodmill.llm import arrays

# Maximum bytes or list items per batch, small enough for arrays of 8-byte elements to fit in the CPU cache.
MAX_BATCH_SIZE = 2**19

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

type Batches = Iterable[pa.RecordBatch]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size if unset. Larger batches are split anyway and only waste memory."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 8 * MAX_BATCH_SIZE)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def document_key() -> Column:
    """Return a non-null composite key that distinguishes documents even with null or duplicate ids."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def split_batches(
    batches: Batches, column: int | str, max_size: int = MAX_BATCH_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has at most ``max_size`` bytes or list items in ``column``, or a single row."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        for row_slice in arrays.slices_by_size(
            length_fn(values).fill_null(0).to_numpy(), max_size
        ):
            yield batch[row_slice]


def coalesce_batches(batches: Batches, target_rows: int) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches until they reach ``target_rows`` rows. Never yields an empty batch."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= target_rows:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_rows = 0
            yield combined
    if buffered_rows:
        yield pa.concat_batches(buffer)


def with_arrow_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    schema: str,
    func: Callable[..., Sequence[np.ndarray | pa.Array]],
) -> DataFrame:
    """Add the columns in ``schema``, replacing existing columns of the same name. Does not shuffle.

    ``func`` takes one Arrow array per input column and returns one array per new column. It is
    called on batches sized by the first column in ``input_cols``.
    """
    limit_arrow_batch_size(df.sparkSession)
    added_schema = StructType.fromDDL(schema)
    arrow_types = [to_arrow_type(field.dataType) for field in added_schema]
    column_names = [name.lower() for name in df.columns]
    input_indices = [column_names.index(name.lower()) for name in input_cols]
    passthrough_indices = [
        i for i, name in enumerate(column_names) if name not in added_schema.names
    ]
    output_fields = [*(df.schema[i] for i in passthrough_indices), *added_schema]
    # Use positional column names, since the originals may contain dots or backticks.
    positional_schema = StructType(
        [StructField(f"_{i}", field.dataType) for i, field in enumerate(output_fields)]
    )

    def process_partition(batches: Batches) -> Batches:
        # Python workers are reused, so release memory that Arrow retained from earlier tasks.
        pa.default_memory_pool().release_unused()
        for batch in split_batches(batches, input_indices[0]):
            results = func(*(batch[i] for i in input_indices))
            new_cols = [
                pa.array(values).cast(dtype)
                for values, dtype in zip(results, arrow_types, strict=True)
            ]
            yield pa.record_batch(
                [*(batch[i] for i in passthrough_indices), *new_cols],
                names=positional_schema.names,
            )

    positional_df = df.toDF(*(f"_{i}" for i in range(len(column_names))))
    return positional_df.mapInArrow(process_partition, positional_schema).toDF(
        *(field.name for field in output_fields)
    )


def map_groups(
    df: DataFrame,
    key_col: str,
    func: Callable[[pa.RecordBatch], Batches],
    schema: str,
    target_rows: int,
) -> DataFrame:
    """Repartition by an integer key and apply ``func`` to batches of complete groups, in key order.

    Like ``applyInArrow``, but packs small groups into batches of about ``target_rows`` rows to
    amortize per-call overhead. The caller must bound the group size.
    """

    def process_partition(batches: Batches) -> Batches:
        carryover = []
        for batch in coalesce_batches(batches, target_rows):
            batch = pa.concat_batches([*carryover, batch])
            keys = batch[key_col].to_numpy()
            split_index = (
                int(np.searchsorted(keys, keys[-1]))
                if len(batch) >= target_rows
                else len(batch)
            )
            carryover = [batch[split_index:]] if split_index < len(batch) else []
            if split_index:
                yield from func(batch[:split_index])
        for batch in carryover:
            yield from func(batch)

    return (
        df.repartition(key_col)
        .sortWithinPartitions(key_col)
        .mapInArrow(process_partition, schema)
    )


def sum_count_vectors(
    df: DataFrame, count_fn: Callable[[pa.RecordBatch], np.ndarray], vector_size: int
) -> np.ndarray:
    """Sum the count vectors that ``count_fn`` returns for each batch. Each task emits one partial sum."""

    def process_partition(batches: Batches) -> Batches:
        partial_counts = sum(map(count_fn, batches), np.zeros(vector_size, np.int64))
        nonzero_indices = np.flatnonzero(partial_counts)
        yield pa.record_batch(
            {"place": nonzero_indices, "n": partial_counts[nonzero_indices]}
        )

    counts_table = (
        df.mapInArrow(process_partition, "place long, n long")
        .groupBy("place")
        .agg(F.sum("n"))
        .toArrow()
    )
    totals = np.zeros(vector_size, np.int64)
    totals[counts_table[0].to_numpy()] = counts_table[1].to_numpy()
    return totals
