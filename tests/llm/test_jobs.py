"""Test the jobs and pipeline end to end using reference SQL, held-out labels and synthetic documents."""

import hashlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from moodmill.llm import jobs, jobs_sql
from moodmill.operators import layout
from tests.compare import assert_same_rows, macro_recall
from tests.llm import corpus
from tests.llm.corpus import generate_text


@pytest.fixture(scope="module")
def small_dir(tables_root, tmp_path_factory):
    """Copy the sf0.001 tables to a temporary directory, adding null, empty and whitespace-only documents."""
    folder = tmp_path_factory.mktemp("corpus")
    extra_rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate([None, "", " \n"], -3)
    ]
    for name in ("documents", "labels", "benchmark"):
        table = pq.read_table(tables_root / "sf0.001" / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            extra_rows if name == "documents" else [], table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_cases]), folder / f"{name}.parquet"
        )
    return str(folder)


def column(folder, table_name, column_name):
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


@pytest.mark.parametrize(
    "job",
    [
        jobs.find_benchmark_items,
        jobs.remove_repeated_bytes,
        jobs.remove_repeated_passages,
    ],
)
def test_job_matches_reference_sql(spark, small_dir, job):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{small_dir}/{name}.parquet'"
            )
        expected = connection.sql(getattr(jobs_sql, job.__name__.upper()))
        actual = job(spark, small_dir)
        assert actual.columns == expected.columns
        assert_same_rows(actual.collect(), expected.fetchall())


@pytest.mark.parametrize(
    ("job", "table", "label", "answer", "least"),
    [
        (jobs.identify_languages, "documents", "lang", "lang_pred", 0.97),
        (jobs.score_quality, "labels", "quality", "predicted", 0.95),
        (jobs.score_toxicity, "labels", "toxic", "predicted", 0.8),
    ],
)
def test_held_out_recall(spark, medium_dir, job, table, label, answer, least):
    true_labels = column(medium_dir, table, label)
    predictions = job(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(
        column(medium_dir, "documents", "text")
    )
    held_out_rows = [
        row for row in predictions if row.held_out and row.doc_id in true_labels
    ]
    assert (
        macro_recall((true_labels[row.doc_id], row[answer]) for row in held_out_rows)
        >= least
    )


def test_remaining_jobs_process_every_document(spark, small_dir):
    texts = {
        doc_id: text or ""
        for doc_id, text in column(small_dir, "documents", "text").items()
    }
    digests = dict(
        jobs.tokenize(spark, small_dir).select("doc_id", "decoded_sha256").collect()
    )
    assert digests == {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in texts.items()
    }

    groups = jobs.group_near_copies(spark, small_dir).collect()
    assert len({(texts[row.doc_id], row.component_id) for row in groups}) == len(
        set(texts.values())
    )

    sizes = [
        size
        for _, size in jobs.balance_shards(spark, small_dir)
        .groupBy("shard")
        .sum("size")
        .collect()
    ]
    lengths = [len(text.encode()) + 1 for text in texts.values()]
    assert len(sizes) == 16 and sum(sizes) == sum(lengths)
    assert all(abs(size - sum(sizes) / 16) <= max(lengths) for size in sizes)

    quality_labels = column(small_dir, "labels", "quality")
    results = jobs.judge_compression(spark, small_dir).collect()
    assert len(results) == len(texts) and all(
        row.kept != row.base_failed for row in results if quality_labels.get(row.doc_id)
    )


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    # All documents and the benchmark item are synthetic.
    item = generate_text("item", 30)
    passage = generate_text("passage", 60)
    original = generate_text("original", 3000)
    pq.write_table(
        pa.table({"item_id": [1], "text": [item]}), tmp_path / "benchmark.parquet"
    )
    texts = {doc_id: generate_text(doc_id, 150) for doc_id in range(10)}
    texts |= {
        10: "1234 ...",
        11: original,
        12: original,
        13: f"{original} extra",
        14: f"{generate_text(14, 200)} {item}",
    }
    texts |= {
        15: f"{generate_text(15, 200)} {passage}",
        16: f"{passage}\n{generate_text(16, 200)}",
        17: passage,
    }
    docs = corpus.documents(spark, [*texts.items(), *corpus.edge_case_rows()])
    docs = corpus.with_clashing_columns(
        docs.selectExpr("*", "if(doc_id = 3, NULL, 'xx') AS lang", "0L AS n_chars")
    )

    expected_dtypes = docs.dtypes
    remaining_ids = set(texts)
    dropped_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = layout.materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == expected_dtypes
        dropped_by_stage.append(remaining_ids - {row.doc_id for row in docs.collect()})
        remaining_ids -= dropped_by_stage[-1]
    assert dropped_by_stage == [{10}, {12, 13}, {17}, {14}]
    changed = [
        row[:4] for row in docs.collect() if row.text != texts.get(row.doc_id, row.text)
    ]
    assert changed == [(16, generate_text(16, 200), "xx", len(generate_text(16, 200)))]

    encoded = corpus_pipeline.tokenize(spark, docs, str(tmp_path)).collect()
    assert Counter(row.doc_id for row in encoded if row.round_trip) == Counter(
        row.doc_id for row in docs.collect()
    )
    corpus.assert_clashing_columns_survive(encoded)


def test_pipeline_handles_empty_tables(spark, small_dir, tmp_path):
    for name in ("documents.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_schema(f"{small_dir}/{name}").empty_table(), tmp_path / name
        )
    assert (
        corpus_pipeline.run(spark, str(tmp_path))
        .select("doc_id", "token_ids")
        .collect()
        == []
    )
