"""Tests for output tables and the underlying data layout helpers."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, md5, raise_error, spark_partition_id, when

from moodmill.operators import layout, quality, skew
from moodmill.sources import folders, outputs
from moodmill.sources.outputs import OutputTable
from moodmill.sources.tables import SCHEMAS


def pairs(spark, *records):
    return layout.create_local_df(spark, records, "name string, value int")


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = OutputTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(pairs(spark, ("null", 1)))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).select(
                when(col("id") == 8, raise_error("lost")).otherwise("x")
            )
        )
    assert table.read().collect() == [("null", 1)]
    assert table.replace(pairs(spark)).collect() == []


def test_upserts_survive_compaction_and_replayed_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(outputs, "PARTS_PER_FOLD", 2)
    upsert_table = OutputTable(spark, tmp_path / "a", key=["name"])
    append_table = OutputTable(spark, tmp_path / "b")
    for batch_id in (0, 1, 1, 2, 3, 4):
        for table in (upsert_table, append_table):
            table.add(
                pairs(spark, ("every", -batch_id), (f"only {batch_id}", None)), batch_id
            )
    assert dict(upsert_table.read().collect()) == {
        "every": -4,
        **{f"only {n}": None for n in range(5)},
    }
    assert append_table.read().count() == 10


def test_partitions_preserve_values_and_are_readable_individually(spark, tmp_path):
    records = [("", 0), ("01", 1), ("a/b=c", 2), ("train", 3)]
    stored_df = OutputTable(spark, tmp_path, partition_by=["name"]).replace(
        pairs(spark, *records)
    )
    assert sorted(stored_df.collect()) == records
    [partition_dir] = tmp_path.glob("*/name=train")
    assert spark.read.parquet(str(partition_dir)).collect() == [(3,)]


def test_skewed_group_is_numbered_across_partitions(spark):
    group = when(col("id") % 3 > 0, "hot").otherwise((col("id") % 50).cast("string"))
    df = spark.range(300_000).withColumns(
        {"group": group, "padding": md5(col("id").cast("string"))}
    )
    numbered_df = layout.with_row_number(df, "group", ["id"], "number").withColumn(
        "task", spark_partition_id()
    )
    result_pdf = numbered_df.toPandas().sort_values("id")
    assert (result_pdf.number == result_pdf.groupby("group").cumcount()).all()
    assert result_pdf[result_pdf.group == "hot"].task.nunique() > 1


def test_salted_join_distributes_hot_key_without_dropping_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    df = session.range(3_000).selectExpr(
        "id", "nullif(if(id % 3 > 0, 0, id), 9) AS key"
    )
    lookup_df = session.range(10).selectExpr("id AS key", "-id AS name")
    joined_df = skew.salted_join(df, lookup_df, "key", "id", "left")
    assert (
        set(joined_df.collect()) == set(df.join(lookup_df, "key", "left").collect())
        and joined_df.count() == 3_000
    )
    assert (
        len(
            {
                part_id
                for key, part_id in joined_df.select(
                    "key", spark_partition_id()
                ).collect()
                if key == 0
            }
        )
        > 3
    )
    rows_with_min = skew.with_group_minimum(
        df.dropna(), "key", "id", "lowest"
    ).collect()
    assert len(rows_with_min) == 2_999 and all(
        row.lowest == row.key for row in rows_with_min
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with layout.scratch_tables(spark) as write_scratch:
        scratch_df = write_scratch(spark.range(3))
        materialized_df = layout.settle(scratch_df)
    assert not any(folders.exists(spark, path) for path in scratch_df.inputFiles())
    assert materialized_df.count() == 3


def test_duplicate_groups_above_broadcast_limit_are_joined(spark, monkeypatch):
    monkeypatch.setattr(quality, "HOT_GROUPS", 1)
    records = [(i, text, "neutral") for i, text in enumerate("aabacbd")]
    duplicates_df = quality.find_duplicates(
        layout.create_local_df(spark, records, SCHEMAS["raw_comments"])
    )
    assert sorted(row[:2] for row in duplicates_df.collect()) == [
        (1, 0),
        (3, 0),
        (5, 2),
    ]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
