"""Output tables that support atomic overwrite, append and upsert without disrupting readers."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from moodmill.operators.layout import latest_per_key
from moodmill.sources import folders

# Compact this many parts of the same level into one, so each row is rewritten only a few times.
PARTS_PER_FOLD = 16


class OutputTable:
    """A table of immutable Parquet directories (parts), with a manifest listing the current ones.

    Each change is written to a new directory before its manifest is committed, so a job that fails
    midway leaves the table unchanged. Nothing is deleted: directories that the latest manifest does
    not reference can be expired by the storage layer. Only one writer at a time is supported.

    With a ``key``, added rows are upserted: the row with the highest ``newest`` values is kept,
    falling back to the most recently added. Upserts are merge-on-read, so their cost depends only
    on the added rows. ``partition_by`` must name string columns without nulls.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        newest: Sequence[Column | str] = (),
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = str(path)
        self._key = key
        self._newest = newest
        self._partition_by = partition_by
        self._records = folders.join(path, "current")

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._current()["version"] > 0

    def read(self) -> DataFrame:
        """Read the latest committed version of the table."""
        manifest = self._current()
        if not manifest["parts"]:
            raise FileNotFoundError(f"no finished table at {self.path}")
        return self._merge(manifest["parts"], StructType.fromJson(manifest["schema"]))

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        self._publish(self._current(), [self._write(df, 0)], df.schema, None)
        return self.read()

    def add(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df``, or upsert it if the table has a key.

        Streaming jobs pass ``batch_id`` so that replaying a micro-batch is idempotent.
        """
        manifest = self._current()
        # A replayed batch must still be computed, because that commits the stream's state.
        parts = [*manifest["parts"], self._write(df, 0)]
        if batch_id is not None and batch_id == manifest["batch_id"]:
            return
        while (
            len(parts) >= PARTS_PER_FOLD
            and parts[-PARTS_PER_FOLD]["folds"] == parts[-1]["folds"]
        ):
            compacted_df = self._merge(parts[-PARTS_PER_FOLD:], df.schema)
            parts[-PARTS_PER_FOLD:] = [
                self._write(compacted_df, parts[-1]["folds"] + 1)
            ]
        self._publish(manifest, parts, df.schema, batch_id)

    def _write(self, df: DataFrame, folds: int) -> dict:
        part_name = f"part-{uuid.uuid4().hex}"
        df.write.parquet(
            folders.join(self.path, part_name), partitionBy=list(self._partition_by)
        )
        return {"folder": part_name, "folds": folds}

    def _merge(self, parts: list[dict], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(schema)
        df = reduce(
            DataFrame.unionByName,
            (
                reader.parquet(folders.join(self.path, part["folder"])).withColumn(
                    "_age", lit(index)
                )
                for index, part in enumerate(parts)
            ),
        )
        # Spark reads an empty-string partition value back as null.
        df = df.withColumns(
            {name: coalesce(name, lit("")) for name in self._partition_by}
        )
        if self._key and len(parts) > 1:
            df = latest_per_key(df, self._key, [*self._newest, "_age"])
        return df.select(*schema.names)

    def _current(self) -> dict:
        manifest_path = folders.last_glob_match(
            self.spark, folders.join(self._records, "*.json")
        )
        if manifest_path is None:
            return {"version": 0, "parts": [], "batch_id": None}
        return folders.read_json(self.spark, manifest_path)

    def _publish(
        self,
        previous: dict,
        parts: list[dict],
        schema: StructType,
        batch_id: int | None,
    ) -> None:
        version = previous["version"] + 1
        manifest = {
            "version": version,
            "parts": parts,
            "batch_id": batch_id,
            "schema": schema.jsonValue(),
        }
        folders.write_json(
            self.spark, folders.join(self._records, f"{version:012d}.json"), manifest
        )
