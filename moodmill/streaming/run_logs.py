"""Streaming job that upserts log entries from training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodmill.operators import layout
from moodmill.sources import folders
from moodmill.sources.outputs import OutputTable
from moodmill.streaming.job import StreamJob
from moodmill.tracking.logs import ENTRY_KEY, ENTRY_ORDER


class RunLogUpsertJob(StreamJob):
    """Upserts each run's latest parameters, tags and metrics.

    The table keeps the latest entry by event time rather than arrival order, so it handles late
    and redelivered entries without streaming state.
    """

    def __init__(self, spark: SparkSession, folder: str):
        path = folders.join(folder, "current_entries")
        super().__init__(OutputTable(spark, path, key=ENTRY_KEY, newest=ENTRY_ORDER))

    def store(self, batch_df: DataFrame, batch_id: int | None) -> None:
        self.table.add(
            layout.latest_per_key(batch_df, ENTRY_KEY, ENTRY_ORDER), batch_id
        )
