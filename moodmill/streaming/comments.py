"""Streaming jobs that ingest comment CSV files and preprocess raw splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not

from moodmill.operators import layout, quality
from moodmill.operators.cleaning import Cleaner, preprocess
from moodmill.sources import folders
from moodmill.sources.comment_files import CommentFiles
from moodmill.sources.outputs import OutputTable
from moodmill.streaming.job import StreamJob


class FileIngestionJob(StreamJob):
    """Appends each new CSV file's records once, quarantining bad records and files with unexpected headers.

    The source is :func:`moodmill.sources.downloads.stream_csv_paths` over the raw directory.
    """

    def __init__(self, spark: SparkSession, folder: str, raw_folder: str):
        super().__init__(OutputTable(spark, folders.join(folder, "records")))
        self._raw_folder = raw_folder
        self.quarantined = OutputTable(
            spark, folders.join(folder, "quarantined_records")
        )
        self.foreign_files = OutputTable(
            spark, folders.join(folder, "files_with_another_header")
        )

    def store(self, batch_df: DataFrame, batch_id: int | None) -> None:
        with layout.scratch_tables(batch_df.sparkSession) as materialize:
            files = CommentFiles.read(batch_df, self._raw_folder, materialize)
            self.quarantined.add(files.quarantined, batch_id)
            self.foreign_files.add(files.foreign_files, batch_id)
            self.table.add(files.records, batch_id)


class PreprocessingJob(StreamJob):
    """Incrementally updates the processed splits from a stream of raw split comments.

    The table is keyed by split and ``content`` hash, and keeps the lowest comment ID. Duplicates
    are therefore removed however far apart they arrive, and the stream itself is stateless.
    """

    def __init__(self, spark: SparkSession, folder: str, cleaner: Cleaner):
        table = OutputTable(
            spark,
            folders.join(folder, "processed_comments"),
            key=["split_name", "content"],
            newest=[bitwise_not("comment_id")],
            partition_by=["split_name"],
        )
        super().__init__(table)
        self._cleaner = cleaner

    def store(self, batch_df: DataFrame, batch_id: int | None) -> None:
        content_hash = quality.content_hash().alias("content")
        self.table.add(
            preprocess(batch_df, self._cleaner, ["split_name"], [content_hash]),
            batch_id,
        )
