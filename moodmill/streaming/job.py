"""Base class for streaming jobs that maintain an output table and resume from a checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from moodmill.sources import folders
from moodmill.sources.outputs import OutputTable

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob:
    """A streaming job that checkpoints inside its table's directory, so the two stay in sync.

    A restart resumes after the last committed micro-batch and replays any interrupted one. Tables
    track their last committed batch ID, so a replay neither loses nor duplicates rows.

    State can exceed the heap, so it is kept in RocksDB unless the session configures another provider.
    """

    def __init__(self, table: OutputTable):
        self.table = table

    def start(
        self, source_df: DataFrame, trigger_interval: str = "1 minute"
    ) -> StreamingQuery:
        """Start a query that processes the source at each trigger interval until stopped."""
        return self._start(source_df, processingTime=trigger_interval)

    def catch_up(self, source_df: DataFrame) -> DataFrame:
        """Process all available data and return the table's contents."""
        self._start(source_df, availableNow=True).awaitTermination()
        if not self.table.exists():
            self.store(
                source_df.sparkSession.createDataFrame(
                    [], self.prepare(source_df).schema
                ),
                None,
            )
        return self.table.read()

    def prepare(self, source_df: DataFrame) -> DataFrame:
        """Apply any stateful transformations that span micro-batches."""
        return source_df

    def store(self, batch_df: DataFrame, batch_id: int | None) -> None:
        """Write one micro-batch of the prepared stream to the table."""
        self.table.add(batch_df, batch_id)

    def _start(self, source_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        writer = (
            self.prepare(source_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
            .option("checkpointLocation", folders.join(self.table.path, "checkpoint"))
        )
        spark = source_df.sparkSession
        with folders.setting(
            spark,
            _STATE_STORE_PROVIDER_KEY,
            spark.conf.get(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER),
        ):
            return writer.trigger(**trigger).start()
