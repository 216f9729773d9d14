"""Land downloaded datasets in the raw directory and select one CSV file per dataset."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    regexp_replace,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from moodmill.operators import layout
from moodmill.sources import folders
from moodmill.sources.storage import TaskFolder

# Spark's file stream source ignores names starting with "_" or "." and fails on colons. Such CSV files
# are discovered through marker files in this subdirectory, at the same path with those characters escaped.
_ESCAPED_NAMES_PREFIX = "escaped-names/"
_IGNORED_PATH_PATTERN = r"(^|/)[_.]|:"

_LANDED_SCHEMA = "file_path string, dataset_name string, size_bytes bigint"
_LISTING_SCHEMA = "file_path string, is_file boolean"

type Batches = Iterator[pa.RecordBatch]


def is_csv(path: Column) -> Column:
    """Return whether a path ends in ".csv" (case-insensitive)."""
    return path.rlike(r"(?i)\.csv\z")


def land_files(files: DataFrame, raw_dir: str, for_stream: bool = False) -> DataFrame:
    """Write each ``file_text`` to its ``file_path`` under ``raw_dir`` and return a manifest of the files.

    Executors write each file under a hidden temporary name until it is complete. Reruns and task
    retries are idempotent. ``for_stream`` adds the marker files that :func:`stream_csv_paths` needs.
    """
    path = col("file_path")
    marker_path = when(
        lit(for_stream) & is_csv(path) & path.rlike(_IGNORED_PATH_PATTERN),
        _escape_path(path),
    )
    payloads = files.select(
        path,
        "dataset_name",
        col("file_text").cast("binary"),
        marker_path.alias("notice"),
    )
    write_partition = partial(_write_texts, _raw(files.sparkSession, raw_dir))
    return layout.materialize(
        payloads.mapInArrow(write_partition, _LANDED_SCHEMA)
    ).withColumn("is_csv", is_csv(path))


def land_folder(spark: SparkSession, folder: str, raw_dir: str) -> DataFrame:
    """Like :func:`land_files`, but copy files of any type and size from a directory with a subdirectory per dataset."""
    source = TaskFolder.of(spark, folder)
    path = col("file_path")
    if not folders.exists(spark, folder):
        raise FileNotFoundError(f"no downloads at {folder}")
    if f"{folders.qualify_path(spark, raw_dir)}/".startswith(
        f"{folders.qualify_path(spark, folder)}/"
    ):
        raise ValueError("the raw folder must lie outside the folder of downloads")
    with layout.scratch_tables(spark) as materialize:
        files = _list_files(spark, source, materialize).select(
            path, substring_index(path, "/", 1).alias("dataset_name")
        )
        copy_partition = partial(_copy_files, source, _raw(spark, raw_dir))
        copied = files.repartition(
            layout.shuffle_partition_count(spark), path
        ).mapInArrow(copy_partition, _LANDED_SCHEMA)
        return layout.materialize(copied).withColumn("is_csv", is_csv(path))


def stream_csv_paths(
    spark: SparkSession, raw_dir: str, max_files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the ``file_path`` of each new CSV file under ``raw_dir`` without opening any files."""
    file_stream = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .options(
            recursiveFileLookup=True,
            pathGlobFilter="*.[cC][sS][vV]",
            maxFilesPerTrigger=max_files_per_batch,
        )
        # Files moved into the directory keep their modification time and must not be skipped as too old.
        .option("maxFileAge", "36500d")
        .load(raw_dir)
    )
    depth = sum(
        1 for segment in folders.qualify_path(spark, raw_dir).split("/") if segment
    )
    relative_uri = regexp_replace("_metadata.file_path", f"^([^/]+/+){{{depth}}}", "")
    relative_path = _percent_decode(relative_uri)
    marker_target = _percent_decode(
        substr(relative_path, lit(len(_ESCAPED_NAMES_PREFIX) + 1))
    )
    path = when(
        relative_uri.startswith(_ESCAPED_NAMES_PREFIX), marker_target
    ).otherwise(relative_path)
    return file_stream.filter(~relative_uri.rlike(_IGNORED_PATH_PATTERN)).select(
        path.alias("file_path")
    )


def summarize_downloads(manifest: DataFrame) -> DataFrame:
    """Return ``num_files``, ``size_bytes`` and ``chosen_path`` (first CSV by path, or null) per dataset."""
    return manifest.groupBy("dataset_name").agg(
        count("*").alias("num_files"),
        F.sum("size_bytes").alias("size_bytes"),
        F.min(when(col("is_csv"), col("file_path"))).alias("chosen_path"),
    )


def mark_chosen(manifest: DataFrame) -> DataFrame:
    """Flag each dataset's selected CSV as ``chosen``. Joining on the unique path avoids skew from large datasets."""
    paths = summarize_downloads(manifest).select(
        col("chosen_path").alias("file_path"), lit(True).alias("chosen")
    )
    return manifest.join(paths, "file_path", "left").fillna({"chosen": False})


def _raw(spark: SparkSession, raw_dir: str) -> TaskFolder:
    folders.make_folder(spark, raw_dir)
    return TaskFolder.of(spark, raw_dir)


def _escape_path(path: Column) -> Column:
    for pattern, replacement in (
        ("%", "%25"),
        (":", "%3A"),
        ("(?<![^/])_", "%5F"),
        (r"(?<![^/])\.", "%2E"),
    ):
        path = regexp_replace(path, pattern, replacement)
    return concat(lit(_ESCAPED_NAMES_PREFIX), path)


def _percent_decode(path: Column) -> Column:
    return url_decode(replace(path, lit("+"), lit("%2B")))


def _list_files(
    spark: SparkSession, folder: TaskFolder, materialize: layout.Store
) -> DataFrame:
    """Recursively list all files, including hidden and empty ones, using one job per directory level."""

    def list_directories(batches: Batches) -> Batches:
        for batch in batches:
            for entries in filter(
                None, map(folder.entries, batch["file_path"].to_pylist())
            ):
                yield pa.record_batch(
                    {"file_path": list(entries), "is_file": list(entries.values())}
                )

    levels = [layout.create_local_df(spark, [("", False)], _LISTING_SCHEMA)]
    while not (pending_dirs := levels[-1].filter("NOT is_file")).isEmpty():
        repartitioned = pending_dirs.repartition(
            layout.shuffle_partition_count(spark), "file_path"
        )
        levels.append(
            materialize(repartitioned.mapInArrow(list_directories, _LISTING_SCHEMA))
        )
    return reduce(DataFrame.union, levels).filter("is_file")


def _write_texts(raw: TaskFolder, batches: Batches) -> Batches:
    for batch in batches:
        files = zip(batch["file_path"].to_pylist(), batch["file_text"])
        yield _build_landed_batch(
            batch,
            [
                raw.write(path, pa.BufferReader(text.as_buffer()))
                for path, text in files
            ],
        )
        for marker_path in batch["notice"].drop_null().to_pylist():
            raw.write(marker_path, pa.BufferReader(b"\n"))


def _copy_files(source: TaskFolder, raw: TaskFolder, batches: Batches) -> Batches:
    for batch in batches:
        yield _build_landed_batch(
            batch,
            [
                raw.write(path, source.read(path))
                for path in batch["file_path"].to_pylist()
            ],
        )


def _build_landed_batch(files: pa.RecordBatch, sizes: list[int]) -> pa.RecordBatch:
    metadata = files.select(["file_path", "dataset_name"])
    return metadata.append_column("size_bytes", pa.array(sizes, pa.int64()))
