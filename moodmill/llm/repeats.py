"""Finds every window of a text that also occurs in a document with a smaller id.

A :class:`DedupScheme` splits texts into pieces, each a run of consecutive windows, and assigns each
piece a bucket key such that equal windows always share a bucket. This module shuffles the pieces:

1. Only the bucket keys are shuffled at first. A bucket with a single document cannot contain a
   repeat, so most text is never shuffled.
2. The other pieces are sent to their buckets as packed strings, where the scheme sorts their windows.
   Among duplicate pieces a task sends only the first document's, as the others are fully repeated.
   Pieces are staged in serialised batches, in text order so that their overlaps compress well.
3. A skewed bucket, such as that of a very common passage, is never collected in one task. Its pieces
   are deduplicated by aggregation, and those that remain are split into a bucket per window. A piece
   that occurs many times in one document is shuffled once, with a list of its start offsets.

Texts and pieces are shuffled in passes, and each pass's files are freed before the next begins.
"""

from __future__ import annotations

import math
from functools import partial, reduce
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodmill.llm import arrays, batches, screening
from moodmill.llm.batches import Batches
from moodmill.llm.texts import Texts, Words
from moodmill.operators import layout, skew
from moodmill.sources import folders

MAX_BUCKET_PIECES = 1024
SPAN_LIST = "array<struct<start: long, end: long>>"

_PIECES_PER_SORT = 4096
_PIECES_PER_MERGE = 2**17
_PIECES_PER_PARCEL = 2**13
# An ``origins`` list covers at most this many units of a text, which bounds its length.
_UNITS_PER_LIST = 2**13
_MIN_WAVE_BYTES = 2**26
_BYTES_PER_SHARE = 2**24
_PARQUET_CODEC = "spark.sql.parquet.compression.codec"

_PLACE = ["doc_id", "text_hash", "start", "end"]
_SPANS = "doc_id long, text_hash long, start int, end int"
# A piece known to be fully repeated keeps only its span, and ``packed`` is null.
_PIECES = f"{_SPANS}, packed binary"
# In a skewed bucket, a piece's span is relative to each offset in ``origins``.
_ORIGINS = "origins array<int>"
# A row holds either one such piece, or a serialised batch of non-skewed pieces and their total text size in bytes.
_STORED = f"{_PIECES}, {_ORIGINS}, parcel binary, parcel_bytes long"
# Pieces are shuffled in blocks: one record per piece, plus their concatenated texts.
_BLOCKS = "share long, records binary, texts binary"
_RECORD = np.dtype(
    [
        ("doc_id", "<i8"),
        ("text_hash", "<i8"),
        ("bucket", "<i4"),
        ("start", "<i4"),
        ("length", "<i4"),
    ]
)


class WindowRuns(NamedTuple):
    """Runs of consecutive windows: the start offset, window count and bucket key of each."""

    starts: np.ndarray
    windows: np.ndarray
    buckets: np.ndarray


class DedupScheme(Protocol):
    """Strategy for bucketing windows and identifying duplicates."""

    window: int

    @property
    def runs_per_byte(self) -> float:
        """Estimated number of runs per byte of typical text."""

    def units(self, texts: Texts) -> Texts | Words:
        """Convert texts to the units that windows consist of: bytes or words."""

    def runs(self, units: Texts | Words) -> WindowRuns:
        """Return runs that cover each window exactly once. A window's bucket depends only on its content."""

    def classes(self, units: Texts | Words) -> np.ndarray:
        """Return a class id for each window, in order. Two windows share an id if and only if they are equal."""


def with_repeated_spans(
    docs: DataFrame, scheme: DedupScheme, output_col: str, max_bucket_pieces: int
) -> DataFrame:
    """Add a column with each document's repeated spans, to be read by :func:`merge_spans`."""
    spark = docs.sparkSession
    batches.limit_arrow_batch_size(spark)
    keyed_df = docs.where(col("doc_id").isNotNull()).select(
        batches.document_key().alias("key"), "text"
    )
    corpus_bytes = _total_bytes(keyed_df, "text")
    with layout.scratch_tables(spark) as store, folders.setting(
        spark, _PARQUET_CODEC, "zstd"
    ):
        with layout.scratch_tables(spark) as temp_store:
            pieces_df = _find_candidate_pieces(
                keyed_df.select("key.*", "text"),
                corpus_bytes,
                scheme,
                max_bucket_pieces,
                temp_store,
            )
            skewed_df = pieces_df.where("packed IS NOT NULL").select(
                *_PLACE, "packed", "origins"
            )
            span_dfs = [
                store(
                    pieces_df.where("doc_id IS NOT NULL AND packed IS NULL").select(
                        *_PLACE
                    )
                ),
                _find_repeats_in_skewed_buckets(skewed_df, scheme, store),
            ]
            for pass_df in _split_into_passes(
                pieces_df.where("parcel_bytes IS NOT NULL"),
                _max_bytes_per_pass(corpus_bytes),
            ):
                span_dfs.append(store(_find_repeats_in_partitions(pass_df, scheme)))
        # A document's spans are scattered across partitions, so map-side aggregation would only enlarge the shuffle.
        by_document = (
            reduce(DataFrame.union, span_dfs)
            .repartition("doc_id", "text_hash")
            .groupBy("doc_id", "text_hash")
        )
        span_lists = struct(
            collect_list("start").alias("starts"), collect_list("end").alias("ends")
        )
        repeats_df = layout.settle(by_document.agg(span_lists.alias(output_col)))
    join_key = batches.unique_column_name(docs, "document")
    repeats_df = repeats_df.select(
        struct("doc_id", "text_hash").alias(join_key), output_col
    )
    return docs.join(repeats_df, batches.document_key() == col(join_key), "left").drop(
        join_key
    )


def merge_spans(
    repeats: pa.StructArray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping and adjacent repeated spans, returning their starts and ends relative to the batch."""
    (starts, list_offsets), (ends, _) = map(arrays.from_lists, repeats.flatten())
    doc_starts = offsets[arrays.segment_ids(list_offsets)]
    return arrays.find_true_runs(
        arrays.covered(starts + doc_starts, ends + doc_starts, offsets[-1]), offsets
    )


def span_columns(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> list:
    """Return each document's length, total span length, and spans relative to its start."""
    list_offsets = np.searchsorted(starts, offsets)
    doc_starts = offsets[arrays.segment_ids(list_offsets)]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return [
        np.diff(offsets),
        arrays.sums(ends - starts, list_offsets),
        arrays.to_list_array(spans, list_offsets),
    ]


def _total_bytes(df: DataFrame, column: str) -> int:
    return df.agg(F.sum(octet_length(column))).first()[0] or 0


def _max_bytes_per_pass(corpus_bytes: int) -> int:
    return max(math.ceil(corpus_bytes / 2), _MIN_WAVE_BYTES)


def _split_into_passes(serialized_df: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split the buckets into sequential shuffle passes. Pieces overlap, so their total size can exceed the corpus."""
    total_bytes = serialized_df.agg(F.sum("parcel_bytes")).first()[0] or 0
    num_passes = math.ceil(total_bytes / max_bytes)
    num_partitions = max(
        math.ceil(min(total_bytes, max_bytes) / _BYTES_PER_SHARE),
        layout.shuffle_partition_count(serialized_df.sparkSession),
    )

    def emit_blocks(pass_index: int, stream: Batches) -> Batches:
        deserialized = (
            _deserialize_pieces(payload.as_buffer())
            for batch in stream
            for payload in batch["parcel"]
        )
        pass_batches = (
            pieces.filter(pieces["bucket"].to_numpy() % num_passes == pass_index)
            for pieces in deserialized
        )
        for pieces in batches.coalesce_batches(pass_batches, _PIECES_PER_MERGE):
            yield _to_blocks(pieces, num_partitions)

    return [
        serialized_df.select("parcel").mapInArrow(
            partial(emit_blocks, pass_index), _BLOCKS
        )
        for pass_index in range(num_passes)
    ]


def _to_blocks(pieces: pa.RecordBatch, shares: int) -> pa.RecordBatch:
    partition_ids = (arrays.mix64(pieces["bucket"].to_numpy()) % shares).astype(
        np.min_scalar_type(shares)
    )
    order = np.argsort(partition_ids, kind="stable")
    pieces, partition_ids = pieces.take(order), partition_ids[order].astype(np.int64)
    texts = Texts.of(pieces["packed"])
    bounds = arrays.run_offsets(partition_ids)
    fields = [
        *(pieces[name].to_numpy() for name in _RECORD.names[:-1]),
        np.diff(texts.offsets),
    ]
    records = np.frombuffer(np.rec.fromarrays(fields, _RECORD), np.uint8)
    return pa.record_batch(
        {
            "share": partition_ids[bounds[:-1]],
            "records": Texts(records, bounds * _RECORD.itemsize).column(),
            "texts": Texts(texts.data, texts.offsets[bounds]).column(),
        }
    )


def _find_repeats_in_partitions(blocks_df: DataFrame, scheme: DedupScheme) -> DataFrame:
    """Find the repeated spans in one pass. Each partition's buckets are sorted a few thousand pieces at a time."""

    def process_partition(partition: pa.Table) -> pa.Table:
        records, texts = (
            Texts.of(partition[name].combine_chunks()).data
            for name in ("records", "texts")
        )
        records = records.view(_RECORD)
        packed = Texts(texts, arrays.lengths_to_offsets(records["length"])).column()
        order = np.argsort(records["bucket"])
        pieces = pa.record_batch({name: records[name][order] for name in _RECORD.names})
        pieces = pieces.append_column("packed", packed.take(order))
        bounds = arrays.run_offsets(pieces["bucket"].to_numpy())
        chunks = (
            pieces[bounds[buckets.start] : bounds[buckets.stop]]
            for buckets in arrays.slices_by_size(np.diff(bounds), _PIECES_PER_SORT)
        )
        return pa.Table.from_batches(
            [
                spans
                for chunk in chunks
                for spans in _find_repeats_in_buckets(scheme, chunk)
            ]
        )

    return blocks_df.groupBy("share").applyInArrow(process_partition, _SPANS)


def _serialize_pieces(pieces: pa.RecordBatch) -> Batches:
    """Serialise non-skewed pieces as compressed Arrow IPC streams of a few thousand pieces each."""
    doc_codes, _ = arrays.factorize(pieces["doc_id"])
    order = np.argsort(doc_codes << 32 | pieces["start"].to_numpy(), kind="stable")
    for offset in range(0, len(order), _PIECES_PER_PARCEL):
        chunk = pieces.take(order[offset : offset + _PIECES_PER_PARCEL])
        texts = Texts.of(chunk["packed"])
        columns = {
            **{name: chunk[name] for name in ("doc_id", "text_hash", "bucket")},
            "step": np.diff(chunk["start"].to_numpy(), prepend=np.int32(0)),
            "length": np.diff(texts.offsets).astype(np.int32),
            "byte": texts.data,
        }
        row = pa.record_batch(
            {
                name: arrays.to_list_array(values, [0, len(values)])
                for name, values in columns.items()
            }
        )
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, row.schema, options=options) as writer:
            writer.write_batch(row)
        yield pa.record_batch(
            {
                "parcel": [sink.getvalue().to_pybytes()],
                "parcel_bytes": [len(texts.data)],
            }
        )


def _deserialize_pieces(parcel: pa.Buffer) -> pa.RecordBatch:
    row = pa.ipc.open_stream(
        parcel, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    *key_columns, start_deltas, lengths, data = (
        column.flatten().to_numpy() for column in row.columns
    )
    columns = [
        *key_columns,
        np.cumsum(start_deltas, dtype=np.int32),
        Texts(data, arrays.lengths_to_offsets(lengths)).column(),
    ]
    return pa.record_batch(
        columns, names=["doc_id", "text_hash", "bucket", "start", "packed"]
    )


def _find_candidate_pieces(
    docs: DataFrame, size: int, scheme: DedupScheme, crowd: int, store: layout.Store
) -> DataFrame:
    """Return the pieces whose bucket is shared by more than one document."""
    expected_runs = size * scheme.runs_per_byte
    num_keys = screening.key_space_size(docs.sparkSession, expected_runs)
    stored_schema = to_arrow_schema(StructType.fromDDL(_STORED))

    def compute_runs(units: Texts | Words) -> WindowRuns:
        # Collisions in the reduced key space are harmless: those buckets are just sorted together.
        runs = scheme.runs(units)
        return runs._replace(buckets=runs.buckets % num_keys)

    def extract_bucket_keys(batch: pa.RecordBatch) -> pa.RecordBatch:
        units = scheme.units(Texts.of(batch["text"]))
        runs = compute_runs(units)
        rows = arrays.segment_ids_at(units.offsets, runs.starts)
        return pa.record_batch(
            {"key": runs.buckets, "doc_id": batch["doc_id"].take(rows)}
        )

    def extract_pieces(stream: Batches) -> Batches:
        for batch in batches.split_batches(stream, "text"):
            units = scheme.units(Texts.of(batch["text"]))
            runs = compute_runs(units)
            is_skewed = arrays.is_in(runs.buckets, batch["crowded"].flatten())
            is_candidate = is_skewed | arrays.is_in(
                runs.buckets, batch["ordinary"].flatten()
            )
            starts = runs.starts[is_candidate]
            lengths = runs.windows[is_candidate] + scheme.window - 1
            packed = units.stretches(starts, lengths).column()
            routing = {
                "bucket": runs.buckets[is_candidate].astype(np.int32),
                "crowded": is_skewed[is_candidate],
            }
            yield pa.record_batch(
                {
                    **_locate_spans(batch, units, starts, lengths),
                    "packed": packed,
                    **routing,
                }
            )

    def emit_candidates(stream: Batches) -> Batches:
        for pieces in batches.coalesce_batches(
            extract_pieces(stream), _PIECES_PER_MERGE
        ):
            for batch in _deduplicate_pieces(pieces):
                columns = dict(zip(batch.column_names, batch.columns))
                yield pa.record_batch(
                    [
                        columns.get(f.name, pa.nulls(len(batch), f.type))
                        for f in stored_schema
                    ],
                    stored_schema.names,
                )

    num_passes = max(1, math.ceil(size / _max_bytes_per_pass(size)))
    pass_filters = [
        pmod(xxhash64("doc_id"), lit(num_passes)) == pass_index
        for pass_index in range(num_passes)
    ]
    with layout.scratch_tables(docs.sparkSession) as temp_store:
        shared_keys_df = temp_store(
            screening.find_shared_keys(
                docs.select("doc_id", "text"), extract_bucket_keys, expected_runs, crowd
            )
        )
        joined_dfs = (
            docs.where(pass_filter).join(shared_keys_df.where(pass_filter), "doc_id")
            for pass_filter in pass_filters
        )
        return reduce(
            DataFrame.union,
            [store(df.mapInArrow(emit_candidates, _STORED)) for df in joined_dfs],
        )


def _deduplicate_pieces(pieces: pa.RecordBatch) -> Batches:
    """Yield the pieces not found in an earlier document of the batch, then the merged spans of the duplicates."""
    doc_ids = pieces["doc_id"].to_numpy()
    codes, _ = arrays.factorize(pieces["packed"])
    is_repeated = _min_by_group(codes, doc_ids)[codes] < doc_ids
    is_skewed = pieces["crowded"].to_numpy(zero_copy_only=False)
    yield from _group_duplicate_pieces(pieces.filter(~is_repeated & is_skewed))
    yield from _serialize_pieces(pieces.filter(~is_repeated & ~is_skewed))

    spans = (
        pieces.select(_PLACE)
        .filter(is_repeated)
        .sort_by([(name, "ascending") for name in _PLACE])
    )
    doc_ids, text_hashes, starts, ends = (column.to_numpy() for column in spans.columns)
    bounds = arrays.run_offsets(
        doc_ids, text_hashes, np.cumsum(starts > np.roll(ends, 1))
    )
    merged_columns = [
        *spans.take(bounds[:-1]).columns[:-1],
        np.maximum.reduceat(ends, bounds[:-1]),
    ]
    yield pa.record_batch(merged_columns, names=_PLACE)


def _group_duplicate_pieces(pieces: pa.RecordBatch) -> Batches:
    """Collapse duplicate pieces within a document segment into one row, listing their starts in ``origins``."""
    names = pieces.column_names
    starts = pieces["start"].to_numpy()
    columns = dict(
        zip(names, pieces.columns),
        start=np.zeros_like(starts),
        end=pieces["end"].to_numpy() - starts,
    )
    table = pa.table(
        {**columns, "origin": starts, "stretch": starts // _UNITS_PER_LIST}
    )
    merged = table.group_by([*names, "stretch"], use_threads=False).aggregate(
        [("origin", "distinct")]
    )
    return (
        merged.select(names)
        .append_column("origins", merged["origin_distinct"])
        .to_batches()
    )


def _locate_spans(
    batch: pa.RecordBatch, units: Texts | Words, starts: np.ndarray, lengths: np.ndarray
) -> dict:
    """Map spans in a batch of documents or pieces to their document key and document-relative offsets."""
    rows = arrays.segment_ids_at(units.offsets, starts)
    return _spans_in_rows(batch, rows, starts - units.offsets[rows], lengths)


def _spans_in_rows(
    batch: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> dict:
    if "start" in batch.column_names:
        starts = starts + batch["start"].to_numpy()[rows]
    return {
        "doc_id": batch["doc_id"].take(rows),
        "text_hash": batch["text_hash"].take(rows),
        "start": starts.astype(np.int32),
        "end": (starts + lengths).astype(np.int32),
    }


def _find_repeats_in_buckets(scheme: DedupScheme, pieces: pa.RecordBatch) -> Batches:
    """Find the repeated spans in a batch of complete buckets. Duplicate pieces are unpacked and sorted only once."""
    doc_ids = pieces["doc_id"].to_numpy()
    codes, distinct = arrays.factorize(pieces["packed"])
    units = scheme.units(Texts.of(distinct))
    counts = arrays.window_counts(units.offsets, scheme.window)
    classes = scheme.classes(units)
    min_doc_ids = _min_by_group(
        classes, np.repeat(_min_by_group(codes, doc_ids), counts)
    )[classes]

    windows = arrays.concat_ranges(
        arrays.lengths_to_offsets(counts)[codes], counts[codes]
    )
    offsets = arrays.lengths_to_offsets(counts[codes])
    starts, ends = arrays.find_true_runs(
        min_doc_ids[windows] < np.repeat(doc_ids, counts[codes]), offsets
    )
    rows = arrays.segment_ids_at(offsets, starts)
    lengths = ends - starts + scheme.window - 1
    yield pa.record_batch(_spans_in_rows(pieces, rows, starts - offsets[rows], lengths))


def _min_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    minimums = np.full(groups.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(minimums, groups, values)
    return minimums


def _find_repeats_in_skewed_buckets(
    pieces_df: DataFrame, scheme: DedupScheme, store: layout.Store
) -> DataFrame:
    """Find the repeated spans in skewed buckets. Individual windows are compared by their SHA-256 digest."""

    def explode_windows(stream: Batches) -> Batches:
        for batch in batches.split_batches(
            stream, "packed", batches.MAX_BATCH_SIZE // 8
        ):
            units = scheme.units(Texts.of(batch["packed"]))
            starts = arrays.window_starts(units.offsets, scheme.window)
            lengths = np.full(len(starts), scheme.window)
            packed = units.stretches(starts, lengths).column()
            origins = batch["origins"].take(
                arrays.segment_ids_at(units.offsets, starts)
            )
            yield pa.record_batch(
                {
                    **_locate_spans(batch, units, starts, lengths),
                    "packed": packed,
                    "origins": origins,
                }
            )

    span_cols = [*_PLACE, "origins"]
    is_repeated = col("first_holder") < col("doc_id")
    pieces_df = skew.with_group_minimum(pieces_df, "packed", "doc_id", "first_holder")
    with layout.scratch_tables(pieces_df.sparkSession) as temp_store:
        pieces_df = temp_store(
            pieces_df.select(
                *span_cols, when(~is_repeated, col("packed")).alias("packed")
            )
        )
        windows_df = pieces_df.where("packed IS NOT NULL").mapInArrow(
            explode_windows, f"{_PIECES}, {_ORIGINS}"
        )
        windows_df = temp_store(
            windows_df.select(*span_cols, unhex(sha2("packed", 256)).alias("digest"))
        )
        windows_df = skew.with_group_minimum(
            windows_df, "digest", "doc_id", "first_holder"
        )
        repeats_df = store(
            pieces_df.where("packed IS NULL")
            .select(*span_cols)
            .union(windows_df.where(is_repeated).select(*span_cols))
        )
    absolute_offsets = {name: col("origin") + col(name) for name in ("start", "end")}
    return (
        repeats_df.withColumn("origin", explode("origins"))
        .withColumns(absolute_offsets)
        .select(*_PLACE)
    )
