"""Tests for landing downloads and parsing their CSV files, checked against Python's csv module."""

import csv
import io
import random
from collections import Counter

import pytest
from pyspark.errors import PythonException

from moodmill import stages
from moodmill.operators.layout import create_local_df
from moodmill.plans import ingestion, streams
from moodmill.settings import SplitSettings
from moodmill.sources import downloads
from moodmill.sources.comment_files import NULL_MARKERS
from moodmill.sources.outputs import OutputTable
from moodmill.sources.storage import TaskFolder
from moodmill.sources.tables import SCHEMAS, read_table
from tests.compare import assert_same_rows

BYTE_ORDER_MARK = "\ufeff"


def parse(files):
    """Return valid records, the path of each record with extra fields, and paths with an unexpected header."""
    records = []
    extra_field_paths = []
    bad_header_paths = []
    csv.field_size_limit(2**30)
    for path, _, content in files:
        reader = csv.reader(
            io.StringIO(content.removeprefix(BYTE_ORDER_MARK), newline="")
        )
        rows = [row for row in reader if row] if path.lower().endswith(".csv") else []
        if rows and rows[0] != ["Comment", "Sentiment"]:
            bad_header_paths.append((path,))
            continue
        for row in rows[1:]:
            if len(row) > 2:
                extra_field_paths.append((path,))
            else:
                records.append(
                    (path, *(None if f in NULL_MARKERS else f for f in [*row, ""][:2]))
                )
    return records, extra_field_paths, bad_header_paths


def random_files(num_files, records=60):
    """Generate well-formed CSV files from characters that parsers commonly mishandle."""
    rng = random.Random(7)
    fragments = ["b c", "\r\n", *'a \t,"\n\r\\#\x1f\x85\u2028\ufeff😀']
    headers = ["Comment,Sentiment"] * 6 + [
        '"Comment","Sentiment"',
        "comment,sentiment",
        "Comment,Sentiment,",
    ]

    def make_field():
        value = "".join(rng.choices(fragments, k=rng.randrange(5)))
        value = rng.choice(NULL_MARKERS) if rng.random() < 0.1 else value
        should_quote = rng.random() < 0.3 or any(char in value for char in ',"\r\n')
        return '"{}"'.format(value.replace('"', '""')) if should_quote else value

    for file_index in range(num_files):
        line_endings = rng.choice([["\n"], ["\r\n"], ["\n", "\r\n"]])
        lines = [""] * rng.choice([0, 0, 0, 2]) + [rng.choice(headers)]
        field_counts = rng.choices([0, 1, 2, 2, 2, 3, 4], k=records)
        lines += [
            ",".join(make_field() for _ in range(num_fields))
            for num_fields in field_counts
        ]
        content = "".join(line + rng.choice(line_endings) for line in lines)
        content += rng.choice(["", make_field(), "x,y"])
        yield f"set/{file_index}.csv", "set", rng.choice(
            ["", BYTE_ORDER_MARK]
        ) + content


def read(spark, files, folder):
    landed_df = stages.land(
        create_local_df(spark, files, SCHEMAS["dataset_files"]), str(folder)
    )
    return stages.read_landed(landed_df, str(folder)).records


def test_parsing_matches_python_csv_reader_on_random_files(spark, tmp_path):
    files = [
        *random_files(80),
        ("set/empty.csv", "set", ""),
        ("set/mark.csv", "set", "\ufeff"),
    ]
    records, extra_field_paths, bad_header_paths = parse(files)

    assert_same_rows(read(spark, files, tmp_path).drop("record_no").collect(), records)
    for name, expected in (
        ("quarantined_records", extra_field_paths),
        ("files_with_another_header", bad_header_paths),
    ):
        assert_same_rows(
            OutputTable(spark, tmp_path / name).read().select("file_path").collect(),
            expected,
        )


def test_files_and_records_larger_than_parser_buffer_are_not_truncated(spark, tmp_path):
    [(_, _, large_content)] = random_files(1, records=300_000)
    long_record = '"{}",neutral\r\n'.format('a ""long"",\r\n' * 200_000)
    files = [
        (
            "a/large.csv",
            "a",
            f"Comment,Sentiment\r\n{long_record}{large_content.removeprefix(BYTE_ORDER_MARK)}",
        )
    ]
    actual = read(spark, files, tmp_path).drop("record_no").collect()
    assert Counter(map(tuple, actual)) == Counter(parse(files)[0])


def test_malformed_quoting_does_not_affect_other_files(spark, tmp_path):
    # Both files are synthetic; the first is deliberately malformed.
    files = [
        (
            "a/broken.csv",
            "a",
            'Comment,Sentiment\nsay "hi,neutral\n"open" ended,x\n"never closed,positive\n',
        ),
        ("b/whole.csv", "b", "Comment,Sentiment\nfine,positive\nComment,Sentiment\n"),
    ]
    valid_df = read(spark, files, tmp_path).filter("file_path = 'b/whole.csv'")
    records = [row[1:] for row in sorted(valid_df.collect())]
    assert records == [(1, "fine", "positive"), (2, "Comment", "Sentiment")]


def test_reads_files_that_spark_would_skip_by_name(spark, data_dir):
    files = read_table(spark, data_dir, "dataset_files").collect()
    records = parse(files)[0]
    assert_same_rows(ingestion.read_comment_files(spark, data_dir).collect(), records)
    streamed_df = streams.stream_comment_files(spark, data_dir).select(
        "file_path", "num_records"
    )
    assert dict(streamed_df.collect()) == Counter(path for path, *_ in records)


def test_landing_is_idempotent(spark, data_dir, tmp_path):
    folder = tmp_path / "with space"

    def land_and_snapshot():
        rows = sorted(ingestion.land_dataset(spark, data_dir, str(folder)).collect())
        return rows, {
            path: path.read_bytes()
            for path in (folder / "raw").rglob("*")
            if path.is_file()
        }

    rows, landed_files = land_and_snapshot()
    assert land_and_snapshot() == (rows, landed_files)
    for path, _, content in read_table(spark, data_dir, "dataset_files").collect():
        assert landed_files[folder / "raw" / path] == content.encode()
    assert OutputTable(spark, folder / "downloads_without_csv").read().collect() == [
        ("no csv",)
    ]


def test_rejects_path_traversal_outside_raw_folder(spark, tmp_path):
    files_df = create_local_df(
        spark, [("a/../../escape.csv", "a", "x")], SCHEMAS["dataset_files"]
    )
    with pytest.raises(PythonException, match="outside the folder"):
        downloads.land_files(files_df, str(tmp_path / "raw"))
    assert not (tmp_path / "escape.csv").exists()


def test_only_line_feed_terminates_record(spark, tmp_path):
    files = [
        (
            "a/a.csv",
            "a",
            'Comment,Sentiment\r\none\rtwo,"x\r\n\n""y"""\r\n\r\n\\,NA\nalone',
        )
    ]
    expected = [(1, "one\rtwo", 'x\r\n\n"y"'), (2, "\\", None), (3, "alone", None)]
    assert [
        row[1:] for row in sorted(read(spark, files, tmp_path).collect())
    ] == expected


def test_download_folder_ingestion_copies_exact_bytes_and_reports_status(
    spark, tmp_path
):
    header = b"Comment,Sentiment\n"
    wide_record = b"," * 200_000 + b"\n"
    files = {
        "one/.hidden.csv": header
        + b"before,neutral\n"
        + wide_record
        + b"after,positive\n",
        "one/_unchosen.csv": header + wide_record + b"never,read\n",
        "one/deep/er/a b.gz": bytes(range(256)),
        "_two/a:b.CSV": header,
        "Set:three/empty.csv": b"",
        "four/other.csv": b"a,b\n1,2,3\n",
        "five/notes.txt": b"none",
    }
    for path, content in files.items():
        (tmp_path / "downloads" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "downloads" / path).write_bytes(content)

    def ingest():
        return sorted(
            ingestion.ingest_download_folder(
                spark, str(tmp_path / "downloads"), str(tmp_path)
            ).collect()
        )

    dataset_one_bytes = sum(
        len(content) for path, content in files.items() if path.startswith("one/")
    )
    assert (
        ingest()
        == ingest()
        == [
            ("Set:three", 1, 0, "Set:three/empty.csv", "bad_header", 0, 0),
            ("_two", 1, len(header), "_two/a:b.CSV", "loaded", 0, 0),
            ("five", 1, 4, None, "no_csv", 0, 0),
            ("four", 1, 10, "four/other.csv", "bad_header", 0, 0),
            ("one", 3, dataset_one_bytes, "one/.hidden.csv", "loaded", 2, 1),
        ]
    )
    raw_dir = tmp_path / "raw"
    assert {
        str(path.relative_to(raw_dir)): path.read_bytes()
        for path in raw_dir.rglob("*")
        if path.is_file()
    } == files
    splits_df = spark.read.parquet(str(tmp_path / "raw_splits"))
    assert sorted(row.comment_text for row in splits_df.collect()) == [
        "after",
        "before",
    ]
    quarantined_df = OutputTable(spark, tmp_path / "quarantined_records").read()
    assert quarantined_df.collect() == [
        ("one/.hidden.csv", 2, wide_record.decode().strip())
    ]


def test_unselected_file_is_never_opened(spark, tmp_path):
    files = [("a/1.csv", "a", "Comment,Sentiment\nfine,neutral\n")]
    landed_df = stages.land(
        create_local_df(spark, files, SCHEMAS["dataset_files"]), str(tmp_path)
    )
    missing_file_df = create_local_df(
        spark, [("a/2.csv", "a", 9, True, False)], landed_df.schema.toDDL()
    )
    assert (
        stages.ingest(landed_df.union(missing_file_df), SplitSettings(), str(tmp_path))
        .first()
        .num_records
        == 1
    )


def test_task_folder_translates_hadoop_schemes_and_credentials():
    # These credentials are fake.
    hadoop_conf = {
        "fs.s3a.access.key": "general",
        "fs.s3a.bucket.lake.access.key": "own",
        "fs.s3a.secret.key": "made-up",
        "fs.azure.account.key.team.blob.core.windows.net": "made-up",
    }
    s3 = TaskFolder.from_uri("s3a://lake/raw files", hadoop_conf.get)
    assert s3 == TaskFolder(
        "S3FileSystem", "lake/raw files", {"access_key": "own", "secret_key": "made-up"}
    )
    assert "made-up" not in repr(s3)
    azure = TaskFolder.from_uri(
        "wasbs://box@team.blob.core.windows.net/raw", hadoop_conf.get
    )
    assert azure == TaskFolder(
        "AzureFileSystem", "box/raw", {"account_name": "team", "account_key": "made-up"}
    )
    assert TaskFolder.from_uri("hdfs://name:8020/a b", hadoop_conf.get) == TaskFolder(
        None, "hdfs://name:8020/a%20b"
    )


def test_ingestion_splits_selected_files_and_overwrites_on_rerun(
    spark, data_dir, tmp_path
):
    params_path = tmp_path / "params.toml"
    params_path.write_text("[data_ingestion]\ntest_size = 0.5\n")
    ingestion.ingest_and_split(spark, data_dir, str(tmp_path), str(params_path))
    split_sizes = ingestion.ingest_and_split(spark, data_dir, str(tmp_path)).collect()

    files = sorted(read_table(spark, data_dir, "dataset_files").collect(), reverse=True)
    selected_files = {
        file.dataset_name: file
        for file in files
        if file.file_path.lower().endswith(".csv")
    }
    records = parse(selected_files.values())[0]
    splits_df = spark.read.parquet(str(tmp_path / "raw_splits"))
    assert_same_rows(
        splits_df.select("file_path", "comment_text", "sentiment").collect(), records
    )
    expected = []
    for label, total in Counter(label for *_, label in records).items():
        num_test = (2 * total + 5) // 10
        num_val = (total + 5) // 10
        split_counts = {
            "test": num_test,
            "val": num_val,
            "train": total - num_test - num_val,
        }
        expected += [
            (name, label, n, 100 * n / len(records))
            for name, n in split_counts.items()
            if n
        ]
    assert_same_rows(split_sizes, expected)


def test_rejects_invalid_split_fractions_before_writing(spark, data_dir, tmp_path):
    params_path = tmp_path / "params.json"
    params_path.write_text('{"data_ingestion": {"test_size": 0.6, "val_size": 0.4}}')
    with pytest.raises(ValueError, match="leave rows for train"):
        ingestion.ingest_and_split(
            spark, data_dir, str(tmp_path / "out"), str(params_path)
        )
    assert not (tmp_path / "out").exists()
