"""Streaming jobs that compute scores and daily counts from the request log.

Redelivered requests must be deduplicated however late they arrive, so these jobs set no watermark and
keep every request ID in state. The state is a few bytes per request, partitioned by ID and kept on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, to_date

from moodmill.models.scoring import Scorer
from moodmill.operators import requests
from moodmill.sources import folders
from moodmill.sources.outputs import OutputTable
from moodmill.streaming.job import StreamJob

_DAILY_COUNT_KEY = ("request_day", "endpoint", "status_code")


class ScoringJob(StreamJob):
    """Appends the score of each requested comment once, and quarantines malformed requests."""

    def __init__(self, spark: SparkSession, folder: str, scorer: Scorer):
        super().__init__(OutputTable(spark, folders.join(folder, "request_scores")))
        self.quarantined = OutputTable(
            spark, folders.join(folder, "quarantined_requests")
        )
        self._scorer = scorer

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return requests.deduplicate_requests(source_df)

    def store(self, batch_df: DataFrame, batch_id: int | None) -> None:
        validated_df = requests.validate(batch_df).persist()
        try:
            malformed_df = validated_df.filter(
                col("status_code") == requests.STATUS_MALFORMED
            )
            self.quarantined.add(malformed_df.select(*batch_df.columns), batch_id)
            comments_df = requests.explode_comments(validated_df).select(
                "request_id", "comment_pos", "comment_text"
            )
            self.table.add(self._scorer.score(comments_df, "sentiment"), batch_id)
        finally:
            validated_df.unpersist()


class DailyCountsJob(StreamJob):
    """Upserts changed request and comment counts per day, endpoint and status code."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            OutputTable(
                spark, folders.join(folder, "daily_requests"), key=_DAILY_COUNT_KEY
            )
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return (
            requests.validate(requests.deduplicate_requests(source_df))
            .withColumn("request_day", to_date("received_at"))
            .groupBy(*_DAILY_COUNT_KEY)
            .agg(
                count("*").alias("num_requests"),
                coalesce(F.sum("num_comments"), lit(0)).alias("num_comments"),
            )
        )
