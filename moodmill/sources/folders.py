"""Helpers for paths, small files and the shared working directory on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark.sql import SparkSession

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def join(folder: str, *parts: str) -> str:
    """Join path components onto a directory path or URI."""
    return posixpath.join(str(folder), *parts)


def shared_folder(spark: SparkSession) -> str:
    """Return the application's working directory, which is shared by all executors and survives executor loss.

    It is located under ``spark.checkpoint.dir``. Only local sessions may omit that setting, falling back
    to a temporary directory. Also sets the checkpoint directory if needed, so ``checkpoint()`` works.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="moodmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return join(root, f"moodmill-{sc.applicationId}")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared working directory."""
    return join(shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory in the shared working directory and delete it recursively on exit."""
    path = new_folder(spark, "scratch")
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that is renamed to ``path`` if the block succeeds.

    Any existing data at ``path`` is archived in a sibling ``replaced`` directory.
    """
    parent, name = posixpath.split(path)
    unique_name = f"{name}-{uuid.uuid4().hex}"
    staging_path = join(parent, f"draft-{unique_name}")
    yield staging_path
    if exists(spark, path):
        make_folder(spark, join(parent, "replaced"))
        _rename(spark, path, join(parent, "replaced", unique_name))
    _rename(spark, staging_path, path)


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap file listing parallelism at two tasks per core instead of one per directory."""
    num_tasks = min(
        int(spark.conf.get(_LISTING_PARALLELISM_KEY)),
        2 * spark.sparkContext.defaultParallelism,
    )
    return setting(spark, _LISTING_PARALLELISM_KEY, num_tasks)


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _locate(spark, source)
    if not fs.rename(source_path, _locate(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or None if there is no match."""
    fs, hadoop_path = _locate(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().toString() if matches else None


def write_json(spark: SparkSession, path: str, record: Any) -> None:
    """Atomically write a small record to a new JSON file."""
    fs, target_path = _locate(spark, path)
    if fs.exists(target_path):
        raise FileExistsError(path)
    staging_path = target_path.suffix(f".{uuid.uuid4().hex}.tmp")
    stream = fs.create(staging_path, False)
    try:
        stream.write(bytearray(json.dumps(record, indent=2).encode()))
    finally:
        stream.close()
    if not fs.rename(staging_path, target_path):
        raise OSError(f"could not write {path}")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small record written by :func:`write_json`."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small directory, such as a saved model. The target must not already exist."""
    source_fs, source_path = _locate(spark, source)
    target_fs, target_path = _locate(spark, target)
    if target_fs.exists(target_path):
        raise FileExistsError(target)
    delete_source = False
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        source_fs,
        source_path,
        target_fs,
        target_path,
        delete_source,
        source_fs.getConf(),
    )
