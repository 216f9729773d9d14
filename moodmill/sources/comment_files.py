"""Read comment CSV files by path. Each file is parsed by a single task in bounded batches.

Spark's built-in CSV reader is unsuitable: it skips hidden files, and a single record that exceeds
its column limit fails the entire read. This reader quarantines such records instead.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.pandas.types import from_arrow_schema

from moodmill.operators import layout
from moodmill.sources.storage import TaskFolder

# Expected header of a comment file.
HEADER = ["Comment", "Sentiment"]

# Field values treated as null, whether quoted or not.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "record_no": pa.int64(),
        "kind": pa.string(),
        "comment_text": pa.string(),
        "sentiment": pa.string(),
        "record_text": pa.string(),
    }
)

_RECORDS_PER_BATCH = 5_000

# Only LF and CRLF end a record. Mask lone CRs during parsing with a surrogate, which cannot occur in UTF-8.
_LONE_CR = re.compile(r"\r(?!\n)")
_STAND_IN = "\ud800"


@dataclass(frozen=True)
class CommentFiles:
    """Parsed CSV files, materialized as rows of ``SCHEMA``. Each file's header has ``record_no`` 0."""

    parsed: DataFrame

    @classmethod
    def read(
        cls,
        files: DataFrame,
        folder: str,
        materialize: layout.Store = layout.materialize,
    ) -> CommentFiles:
        """Parse only the files listed in ``file_path``, relative to ``folder``, as RFC 4180 CSV."""
        spark = files.sparkSession
        paths = files.select("file_path").repartition(
            layout.shuffle_partition_count(spark), "file_path"
        )
        return cls(
            materialize(
                paths.mapInArrow(
                    partial(_parse_csv_files, TaskFolder.of(spark, folder)),
                    from_arrow_schema(SCHEMA),
                )
            )
        )

    @property
    def records(self) -> DataFrame:
        """``file_path``, ``record_no``, ``comment_text`` and ``sentiment`` of successfully parsed records."""
        column_names = ("comment_text", "sentiment")
        columns = (
            when(~col(name).isin(*NULL_MARKERS), col(name)).alias(name)
            for name in column_names
        )
        return self.parsed.where("kind = 'record'").select(
            "file_path", "record_no", *columns
        )

    @property
    def quarantined(self) -> DataFrame:
        """``file_path``, ``record_no`` and ``record_text`` of records with too many fields."""
        return self.parsed.where("kind = 'too_wide'").select(
            "file_path", "record_no", "record_text"
        )

    @property
    def foreign_files(self) -> DataFrame:
        """``file_path`` and ``header`` of files with an unexpected header."""
        return self.parsed.where("kind = 'other_header'").select(
            "file_path", col("record_text").alias("header")
        )

    @property
    def totals(self) -> DataFrame:
        """``file_path``, ``num_records`` and ``num_quarantined`` of each file with the expected header."""
        kind = col("kind")
        by_file = self.parsed.where(kind != "other_header").groupBy("file_path")
        return by_file.agg(
            count_if(kind == "record").alias("num_records"),
            count_if(kind == "too_wide").alias("num_quarantined"),
        )


def _parse_csv_files(
    folder: TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(2**31 - 1)
    rows = chain.from_iterable(
        _rows(folder, path.as_py()) for batch in batches for path in batch["file_path"]
    )
    for chunk in batched(rows, _RECORDS_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk)), schema=SCHEMA)


def _rows(folder: TaskFolder, path: str) -> Iterator[tuple]:
    for record_no, (fields, text) in enumerate(_records(folder.read(path))):
        if record_no == 0:
            yield path, record_no, (
                "header" if fields == HEADER else "other_header"
            ), None, None, text
            if fields != HEADER:
                return
        elif len(fields) > len(HEADER):
            yield path, record_no, "too_wide", None, None, text
        else:
            yield path, record_no, "record", *[*fields, None][: len(HEADER)], None


def _records(stream: pa.NativeFile) -> Iterator[tuple[list[str], str]]:
    """Yield each record's parsed fields and raw text, skipping any byte order mark and empty lines."""
    raw_lines = []

    def buffer_and_mask(line: str) -> str:
        raw_lines.append(line)
        return _LONE_CR.sub(_STAND_IN, line)

    with io.TextIOWrapper(
        io.BufferedReader(stream, 2**20), "utf-8-sig", "replace", newline="\n"
    ) as lines:
        for fields in csv.reader(map(buffer_and_mask, lines)):
            if fields:
                text = "".join(raw_lines).removesuffix("\n").removesuffix("\r")
                yield [field.replace(_STAND_IN, "\r") for field in fields], text
            raw_lines.clear()
