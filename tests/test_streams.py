"""Tests that streaming jobs match batch results regardless of input order, micro-batch boundaries and restarts."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from moodmill.operators import requests
from moodmill.plans import inputs, streams, streams_sql
from moodmill.sources import downloads, folders
from moodmill.sources.tables import read_table, stream_table
from moodmill.streaming.comments import FileIngestionJob, PreprocessingJob
from moodmill.streaming.requests import DailyCountsJob, ScoringJob
from moodmill.streaming.run_logs import RunLogUpsertJob
from tests.compare import assert_matches_sql, assert_same_rows


def crash_after_first_batch(job, source_df):
    """Fail the job after it writes the first micro-batch but before it commits the checkpoint."""
    original_store = job.store

    def store_and_crash(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise RuntimeError("made-up crash")

    job.store = store_and_crash
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.catch_up(source_df)


@pytest.fixture
def deliver(spark, data_dir, tmp_path):
    """Return a function that streams a table to a job as three shuffled files, crashing and restarting once."""

    def run(table_name, job_factory):
        table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        source_dir = tmp_path / f"{table_name}.parquet"
        source_dir.mkdir()
        for i, row_indices in enumerate(
            np.array_split(np.random.default_rng(0).permutation(len(table)), 3)
        ):
            pq.write_table(table.take(row_indices), source_dir / f"{i}.parquet")
            if i == 0:
                crash_after_first_batch(
                    job_factory(), stream_table(spark, str(tmp_path), table_name)
                )
        return job_factory().catch_up(
            stream_table(spark, str(tmp_path), table_name, max_files_per_batch=1)
        )

    return run


def test_preprocessing(spark, data_dir, cleaner, deliver, tmp_path):
    result_df = deliver(
        "split_comments", lambda: PreprocessingJob(spark, str(tmp_path), cleaner)
    )
    assert_matches_sql(
        result_df.drop("content"), data_dir, streams_sql.STREAM_PREPROCESS
    )


def test_daily_counts(spark, data_dir, deliver, tmp_path):
    result_df = deliver(
        "service_requests", lambda: DailyCountsJob(spark, str(tmp_path))
    )
    assert_matches_sql(result_df, data_dir, streams_sql.STREAM_DAILY_REQUESTS)


def test_run_log_upserts(spark, data_dir, deliver, tmp_path):
    result_df = deliver("run_logs", lambda: RunLogUpsertJob(spark, str(tmp_path)))
    assert_matches_sql(
        result_df.drop("logged_at"), data_dir, streams_sql.STREAM_RUN_LOGS
    )


def test_scoring(spark, data_dir, model_dir, deliver, tmp_path):
    scorer = inputs.load_scorer(spark, data_dir, model_dir)
    result_df = deliver(
        "service_requests", lambda: ScoringJob(spark, str(tmp_path), scorer)
    )
    validated_df = requests.validate(
        requests.deduplicate_requests(read_table(spark, data_dir, "service_requests"))
    )
    batch_df = scorer.score(
        requests.explode_comments(validated_df), "sentiment"
    ).select(result_df.columns)
    assert_same_rows(result_df.collect(), batch_df.collect())
    assert_same_rows(
        streams.stream_scores(spark, data_dir, model_dir).collect(), result_df.collect()
    )
    quarantined_df = ScoringJob(spark, str(tmp_path), scorer).quarantined.read()
    malformed_df = validated_df.filter("status_code = 422").select(
        quarantined_df.columns
    )
    assert_same_rows(quarantined_df.collect(), malformed_df.collect())


def test_files_are_ingested_exactly_once(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    wide_record = "," * 200_000
    (raw_dir / "deep er").mkdir(parents=True)

    def create_job_and_source():
        return FileIngestionJob(
            spark, str(tmp_path), str(raw_dir)
        ), downloads.stream_csv_paths(spark, str(raw_dir))

    assert FileIngestionJob.catch_up(*create_job_and_source()).collect() == []
    (raw_dir / "first.csv").write_text(
        'Comment,Sentiment\n"two\nlines",neutral\ntoo,many,fields\n'
    )
    crash_after_first_batch(*create_job_and_source())
    (raw_dir / "deep er" / "second.CSV").write_text(
        f"Comment,Sentiment\nNA,positive\n{wide_record}\nlast,x"
    )
    job, source_df = create_job_and_source()
    shared_dir = Path(folders.shared_folder(spark).removeprefix("file:"))
    paths_before = set(shared_dir.glob("*"))
    assert sorted(job.catch_up(source_df).collect()) == [
        ("deep er/second.CSV", 1, None, "positive"),
        ("deep er/second.CSV", 3, "last", "x"),
        ("first.csv", 1, "two\nlines", "neutral"),
    ]
    expected_quarantined = [
        ("deep er/second.CSV", 2, wide_record),
        ("first.csv", 2, "too,many,fields"),
    ]
    assert sorted(job.quarantined.read().collect()) == expected_quarantined
    assert set(shared_dir.glob("*")) == paths_before


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, data_dir, tmp_path
):
    DailyCountsJob(spark, str(tmp_path)).catch_up(
        stream_table(spark, data_dir, "service_requests")
    )
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "daily_requests/checkpoint/offsets/0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
