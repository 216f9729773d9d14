"""Finds the 64-bit keys that occur in more than one document of a large corpus.

There can be a key for every few bytes of text, too many to shuffle as individual rows. Keys are
instead shuffled in blocks, one per input chunk and key-space partition (the ``share`` column), and
each partition is sorted in one pass. Only partitions skewed by a hot key are processed
incrementally. Results are also shuffled back to their documents in blocks. Each block packs its
integers into as few bytes as their range allows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from moodmill.llm import arrays, batches
from moodmill.llm.batches import Batches
from moodmill.llm.texts import Texts
from moodmill.operators import layout

_KEYS_PER_CHUNK = 2**20
_KEYS_PER_PARTITION = 2**20
_MAX_DUPLICATES_PER_CHUNK = 32
_KEYS_PER_STEP = 2 * _KEYS_PER_PARTITION

# A key's high bits select its partition; this many low bits identify it within the partition.
_KEY_BITS_PER_PARTITION = 32
_LOW_BYTE_MASKS = np.array([256**width - 1 for width in range(9)], np.uint64)

_BLOCK_SCHEMA = "share long, crowded boolean, size long, lowest_key long, keys binary, first_id long, id_steps binary"
_KEY_LISTS_SCHEMA = "doc_id long, ordinary array<long>, crowded array<long>"


def key_space_size(spark: SparkSession, expected_keys: float) -> int:
    """Return a hash modulus at which keys pack into four bytes and about 1 in 4,000 collides."""
    return _partition_count(spark, expected_keys) << _KEY_BITS_PER_PARTITION


def find_shared_keys(
    docs: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], pa.RecordBatch],
    expected_keys: float,
    crowd: int,
) -> DataFrame:
    """Return each ``doc_id`` with its ``ordinary`` and ``crowded`` keys that occur in another document.

    ``extract_keys`` maps a batch of documents to rows of ``key`` and ``doc_id``. A key is classified
    as ordinary or crowded (hot) consistently across documents, and an ordinary key occurs at most
    ``crowd`` times. Hot keys may be listed more than once. Documents with no shared keys are omitted.
    The load is balanced if the keys are hashes, either full-width or modulo :func:`key_space_size`.
    """
    num_partitions = _partition_count(docs.sparkSession, expected_keys)

    def partition_keys(doc_batches: Batches) -> Batches:
        for chunk in batches.coalesce_batches(
            map(extract_keys, batches.split_batches(doc_batches, "text")),
            _KEYS_PER_CHUNK,
        ):
            yield from _partition_chunk(chunk, num_partitions)

    def filter_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shared_entries in batches.coalesce_batches(
            filter_shared_entries(map(_decode_blocks, blocks), crowd), _KEYS_PER_CHUNK
        ):
            yield from _partition_results(shared_entries, num_partitions)

    def build_key_lists(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _group_by_document(pa.concat_batches(map(_decode_blocks, blocks)))

    # A key's partition depends on its chunk, so a retried task must produce the same chunks.
    return (
        docs.sortWithinPartitions("doc_id", "text")
        .mapInArrow(partition_keys, _BLOCK_SCHEMA)
        .groupBy("share")
        .applyInArrow(filter_partition, _BLOCK_SCHEMA)
        .groupBy("share")
        .applyInArrow(build_key_lists, _KEY_LISTS_SCHEMA)
    )


def filter_shared_entries(
    entries: Batches, crowd: int, step: int = _KEYS_PER_STEP
) -> Batches:
    """Filter one partition's ``doc_id``, ``key`` and ``crowded`` rows to those with a shared key.

    A key can be rare in every chunk and still have arbitrarily many rows overall. Once it is known
    to be both shared and hot, its classification is final, so its rows are emitted between steps and
    only two are retained. No shared key keeps more than ``crowd`` rows in memory beyond a step.
    """
    buffered, is_shared = None, None
    for batch in batches.coalesce_batches(entries, step):
        if buffered is not None:
            is_final = is_shared & buffered["crowded"].to_numpy(zero_copy_only=False)
            yield from _deduplicate_entries(buffered.filter(is_final))
            keys, doc_ids = _first_and_last_docs(buffered.filter(is_final))
            representatives = pa.record_batch(
                [doc_ids, keys, np.ones(len(keys), bool)], schema=buffered.schema
            )
            batch = pa.concat_batches(
                [buffered.filter(~is_final), representatives, batch]
            )
        buffered, is_shared = _classify_keys(batch, crowd)
    if buffered is not None:
        yield from _deduplicate_entries(buffered.filter(is_shared))


def _partition_count(spark: SparkSession, expected_keys: float) -> int:
    return max(
        math.ceil(expected_keys / _KEYS_PER_PARTITION),
        layout.shuffle_partition_count(spark),
    )


def _partition_chunk(chunk: pa.RecordBatch, num_partitions: int) -> Batches:
    """Encode one chunk as blocks partitioned by key.

    Keys that are frequent in the chunk would skew their partitions, so they go to a chunk-specific
    partition. Their regular partitions receive only two documents per key, flagged as hot.
    """
    keys = chunk["key"].to_numpy()
    doc_ids = chunk["doc_id"].to_numpy()
    sorted_keys = np.sort(keys)
    shifted_keys = sorted_keys[_MAX_DUPLICATES_PER_CHUNK:]
    is_hot = arrays.is_in(
        keys, np.unique(shifted_keys[shifted_keys == sorted_keys[: len(shifted_keys)]])
    )
    rare_keys = keys[~is_hot]
    yield _blocks(
        (rare_keys >> _KEY_BITS_PER_PARTITION) % num_partitions,
        rare_keys,
        doc_ids[~is_hot],
        crowded=False,
    )
    if is_hot.any():
        chunk_partition_id = -1 - int(arrays.mix64(doc_ids).sum() >> 1)
        yield _blocks(
            np.full(is_hot.sum(), chunk_partition_id),
            keys[is_hot],
            doc_ids[is_hot],
            crowded=True,
        )
        hot_keys, boundary_doc_ids = _first_and_last_docs(chunk.filter(is_hot))
        yield _blocks(
            (hot_keys >> _KEY_BITS_PER_PARTITION) % num_partitions,
            hot_keys,
            boundary_doc_ids,
            crowded=True,
        )


def _partition_results(shared_entries: pa.RecordBatch, num_partitions: int) -> Batches:
    """Encode shared entries as blocks partitioned by document."""
    doc_ids, keys, is_hot = (
        column.to_numpy(zero_copy_only=False) for column in shared_entries.columns
    )
    partition_ids = (arrays.mix64(doc_ids) % num_partitions).view(np.int64)
    order = np.argsort(doc_ids)
    for crowded in np.unique(is_hot):
        rows = order[is_hot[order] == crowded]
        yield _blocks(partition_ids[rows], keys[rows], doc_ids[rows], crowded)


def _group_by_document(entries: pa.RecordBatch) -> pa.RecordBatch:
    entries = entries.take(np.argsort(entries["doc_id"].to_numpy()))
    doc_ids, keys, is_hot = (
        column.to_numpy(zero_copy_only=False) for column in entries.columns
    )
    offsets = arrays.run_offsets(doc_ids)
    key_lists = (
        arrays.to_list_array(keys[mask], arrays.lengths_to_offsets(mask)[offsets])
        for mask in (~is_hot, is_hot)
    )
    return pa.record_batch(
        [doc_ids[offsets[:-1]], *key_lists], names=["doc_id", "ordinary", "crowded"]
    )


def _first_and_last_docs(entries: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each key twice, with its min and max ``doc_id``, which suffice to tell if it is shared."""
    bounds = (
        pa.table(entries)
        .group_by("key", use_threads=False)
        .aggregate([("doc_id", "min"), ("doc_id", "max")])
    )
    doc_ids = np.concatenate(
        [bounds["doc_id_min"].to_numpy(), bounds["doc_id_max"].to_numpy()]
    )
    return np.tile(bounds["key"].to_numpy(), 2), doc_ids


def _blocks(
    partition_ids: np.ndarray, keys: np.ndarray, doc_ids: np.ndarray, crowded: bool
) -> pa.RecordBatch:
    codes, distinct_partitions = arrays.factorize(partition_ids)
    # A stable sort preserves document order, which keeps the id deltas small.
    order = np.argsort(
        codes.astype(np.min_scalar_type(len(distinct_partitions))), kind="stable"
    )
    keys = keys[order].astype(np.int64)
    doc_ids = doc_ids[order].astype(np.int64)
    sizes = np.bincount(codes)
    offsets = arrays.lengths_to_offsets(sizes)
    min_keys = np.minimum.reduceat(keys, offsets[:-1])
    id_deltas = np.diff(doc_ids, prepend=0)
    id_deltas[offsets[:-1]] = 0
    return pa.record_batch(
        {
            "share": distinct_partitions,
            "crowded": np.full(len(distinct_partitions), crowded),
            "size": sizes,
            "lowest_key": min_keys,
            "keys": _pack_integers(keys - np.repeat(min_keys, sizes), offsets),
            "first_id": doc_ids[offsets[:-1]],
            "id_steps": _pack_integers(id_deltas, offsets),
        }
    )


def _decode_blocks(blocks: pa.RecordBatch) -> pa.RecordBatch:
    sizes = blocks["size"].to_numpy()
    keys = _unpack_integers(blocks["keys"], sizes) + np.repeat(
        blocks["lowest_key"].to_numpy(), sizes
    )
    doc_ids = np.cumsum(_unpack_integers(blocks["id_steps"], sizes))
    doc_ids += np.repeat(
        blocks["first_id"].to_numpy() - doc_ids[arrays.lengths_to_offsets(sizes)[:-1]],
        sizes,
    )
    is_hot = np.repeat(blocks["crowded"].to_numpy(zero_copy_only=False), sizes)
    return pa.record_batch({"doc_id": doc_ids, "key": keys, "crowded": is_hot})


def _pack_integers(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each sequence of 64-bit integers as bytes, dropping high bytes that are zero in all values."""
    unsigned = values.astype("<u8")
    width = max(1, math.ceil(int(unsigned.max(initial=0)).bit_length() / 8))
    low_bytes = np.ndarray(len(unsigned), f"V{width}", unsigned, strides=8)
    return Texts(np.frombuffer(low_bytes.copy(), np.uint8), offsets * width).column()


def _unpack_integers(column: pa.Array, sizes: np.ndarray) -> np.ndarray:
    """Decode the output of :func:`_pack_integers` into a flat array. Sequences must be non-empty."""
    packed = Texts.of(column)
    widths = np.diff(packed.offsets) // sizes
    uint64_windows = np.ndarray(
        len(packed.data),
        "<u8",
        np.append(packed.data, np.zeros(8, np.uint8)),
        strides=1,
    )
    starts = arrays.lengths_to_offsets(np.repeat(widths, sizes))[:-1]
    return (uint64_windows[starts] & np.repeat(_LOW_BYTE_MASKS[widths], sizes)).view(
        np.int64
    )


def _classify_keys(
    entries: pa.RecordBatch, crowd: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the entries with ``crowded`` set consistently per key, and a mask of those with a shared key."""
    doc_ids, keys, was_hot = (
        column.to_numpy(zero_copy_only=False) for column in entries.columns
    )
    sorted_keys = np.sort(keys)
    # Most keys occur only once, and their entries need no update.
    order = np.flatnonzero(
        arrays.is_in(keys, sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    )
    order = order[np.argsort(keys[order])]
    offsets = arrays.run_offsets(keys[order])
    sizes = np.diff(offsets)
    grouped_doc_ids = doc_ids[order]

    is_shared = np.zeros(len(keys), bool)
    is_hot = was_hot.copy()
    is_shared[order] = np.repeat(
        arrays.sums(
            grouped_doc_ids != np.repeat(grouped_doc_ids[offsets[:-1]], sizes), offsets
        )
        > 0,
        sizes,
    )
    is_hot[order] = np.repeat(
        (arrays.sums(was_hot[order], offsets) > 0) | (sizes > crowd), sizes
    )
    return (
        pa.record_batch({"doc_id": doc_ids, "key": keys, "crowded": is_hot}),
        is_shared,
    )


def _deduplicate_entries(entries: pa.RecordBatch) -> Batches:
    return (
        pa.table(entries)
        .group_by(entries.column_names, use_threads=False)
        .aggregate([])
        .to_batches()
    )
