"""Tests for the stored splits used by standalone pipeline stages and their CSV export for other tools."""

import csv
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from moodmill import stages
from moodmill.operators.layout import create_local_df
from moodmill.plans import ingestion, inputs_sql
from moodmill.sources import splits
from moodmill.sources.tables import SCHEMAS, read_table
from tests.compare import assert_same_rows, query_records


def read_csv_records(folder, expected_header):
    for path in folder.glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            actual_header, *records = csv.reader(csv_file)
        assert actual_header == expected_header
        yield from map(tuple, records)


def test_failed_write_leaves_splits_unchanged(spark, tmp_path):
    table = stages.raw_splits(spark, str(tmp_path))
    records = [(1, "", "a", None), (2, "01", None, "b")]
    df = create_local_df(spark, records, SCHEMAS["split_comments"])
    assert table.replace(df.limit(0)).collect() == []
    table.replace(df)
    with pytest.raises(PySparkException):
        table.replace(
            df.repartition(2).withColumn(
                "sentiment", raise_error("lost").cast("string")
            )
        )
    assert sorted(row[:4] for row in table.read().collect()) == records


def test_export_is_idempotent_and_preserves_records(spark, data_dir, tmp_path):
    ingestion.export_split_files(spark, data_dir, str(tmp_path))
    exported_rows = ingestion.export_split_files(
        spark, data_dir, str(tmp_path)
    ).collect()

    split_filter = "split_name IN ('train', 'val', 'test')"
    raw_rows = (
        read_table(spark, data_dir, "split_comments").filter(split_filter).collect()
    )
    numeric_cols = (
        "word_count",
        "num_stop_words",
        "num_chars",
        "num_chars_cleaned",
        "category",
    )
    expected = [
        (row.split_name, row.comment_text or None, row.sentiment or None, *[None] * 5)
        for row in raw_rows
    ]
    for row in query_records(
        data_dir, f"FROM ({inputs_sql.PROCESSED_SPLITS}) WHERE {split_filter}"
    ):
        expected.append(
            (
                f"{row['split_name']}_processed",
                row["clean_comment"],
                None,
                *map(row.get, numeric_cols),
            )
        )
    assert_same_rows(exported_rows, expected)
    train = Counter(
        (row.comment_text or "", row.sentiment or "")
        for row in raw_rows
        if row.split_name == "train"
    )
    assert (
        Counter(read_csv_records(tmp_path / "csv" / "train", ["Comment", "Sentiment"]))
        == train
    )


def test_edge_case_texts_round_trip_through_csv(spark, tmp_path):
    texts = [None, "null", "NA", " a ", "\r", "a\rb", "a\r", "\r\n", "\n\n"]
    texts += ['"', '\\"', "a\\", ",", "#x", "\0", "\ufeff", "\t"]
    pairs = [(first, second) for first in texts for second in texts]
    result_df = splits.replace_csv(
        create_local_df(spark, pairs, "a string, b string"), str(tmp_path / "set")
    )
    assert_same_rows(result_df.collect(), pairs)
    assert Counter(read_csv_records(tmp_path / "set", ["a", "b"])) == Counter(
        (a or "", b or "") for a, b in pairs
    )
