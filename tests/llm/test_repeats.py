"""Test word- and byte-level substring deduplication against a brute-force index of all windows."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from moodmill.llm import arrays, prefix_free, repeats, screening, super_kmers
from moodmill.llm.prefix_free import PrefixFreeParsing
from moodmill.llm.super_kmers import SuperKmers
from moodmill.llm.texts import Texts
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text, words


def expected_removals(rows, split_units, window):
    """Yield the units (words or bytes), removed spans and retained units for each row."""
    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        units = split_units(text)
        for start in range(len(units) - window + 1):
            first_doc_ids.setdefault(units[start : start + window], doc_id)
    for doc_id, text in rows:
        units = split_units(text)
        is_removed = [False] * len(units)
        for start in range(len(units) - window + 1 if doc_id is not None else 0):
            if first_doc_ids[units[start : start + window]] < doc_id:
                is_removed[start : start + window] = [True] * window
        runs = [
            list(run)
            for flag, run in groupby(range(len(units)), is_removed.__getitem__)
            if flag
        ]
        yield units, [(run[0], run[-1] + 1) for run in runs], [
            unit for unit, flag in zip(units, is_removed) if not flag
        ]


def repetitive_rows():
    """Build rows with duplicates, whitespace variants, near-window-length passages and a passage shared by a third of rows."""
    rng = random.Random(1)
    common = generate_text("common", 60, "abcdeé")
    source = words(generate_text("source", 600))
    texts = [
        f"{generate_text(seed, 40)} {common}\n{generate_text(-seed, 40)}"
        for seed in range(1, 50)
    ]
    texts += [
        " ".join(source),
        "\n\t ".join(source),
        f"{generate_text('own', 60)} " * 3,
        *[generate_text("copy", 90)] * 40,
    ]
    for seed, length in enumerate([7, 8, 9, 49, 50, 51, 120] * 4):
        start = rng.randrange(len(source) - length)
        parts = [
            generate_text(f"before {seed}", seed % 3),
            *source[start : start + length],
            generate_text(f"after {seed}", seed % 2),
        ]
        texts.append(" ".join(parts))
    rng.shuffle(texts)
    return [*enumerate(texts, -5), *corpus.edge_case_rows()]


@pytest.mark.parametrize(
    ("scheme", "max_pieces"), [(SuperKmers(), 1024), (SuperKmers(8, 3), 2)]
)
def test_remove_repeated_passages_matches_reference(spark, scheme, max_pieces):
    rows = repetitive_rows()
    docs = corpus.with_clashing_columns(documents(spark, rows)).selectExpr(
        "*", "'stale' AS N_Words"
    )
    actual = super_kmers.remove_repeated_passages(docs, scheme, max_pieces).collect()
    expected = expected_removals(rows, lambda text: tuple(words(text)), scheme.window)
    assert Counter(
        (
            row.doc_id,
            row.text,
            row.n_words,
            row.n_removed,
            *map(tuple, row.removed_spans),
            *words(row.kept_text),
        )
        for row in actual
    ) == Counter(
        (*row, len(units), len(units) - len(retained), *spans, *retained)
        for row, (units, spans, retained) in zip(rows, expected)
    )
    assert all(row.kept_text == row.text for row in actual if not row.n_removed)
    corpus.assert_clashing_columns_survive(actual)


@pytest.mark.parametrize(
    ("scheme", "max_pieces"),
    [(PrefixFreeParsing(), 1024), (PrefixFreeParsing(21, 3, 9), 2)],
)
def test_remove_repeated_bytes_matches_reference(spark, scheme, max_pieces):
    rows = repetitive_rows()
    docs = corpus.with_clashing_columns(documents(spark, rows))
    actual = prefix_free.remove_repeated_bytes(docs, scheme, max_pieces).collect()
    expected = expected_removals(
        rows, lambda text: (text or "").encode(), scheme.window
    )
    assert Counter(
        (
            row.doc_id,
            row.text,
            row.n_bytes,
            row.n_removed,
            *map(tuple, row.removed_spans),
            bytes(row.kept_bytes),
        )
        for row in actual
    ) == Counter(
        (*row, len(units), len(units) - len(retained), *spans, bytes(retained))
        for row, (units, spans, retained) in zip(rows, expected)
    )
    corpus.assert_clashing_columns_survive(actual)


def test_removes_all_occurrences_of_line_seen_in_earlier_document(spark):
    line = generate_text("line", 25)
    texts = [
        "".join(f"{line} {doc_id}.{line_number}\n" for line_number in range(200))
        for doc_id in range(3)
    ]
    rows = [*enumerate(texts), (1, texts[1]), (-1, line[:70])]
    actual = sorted(prefix_free.remove_repeated_bytes(documents(spark, rows)).collect())
    expected = expected_removals(sorted(rows), str.encode, 50)
    assert [row.removed_spans for row in actual] == [spans for _, spans, _ in expected]


def test_segments_exceeding_corpus_size_are_sorted_in_multiple_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(repeats, "_MIN_WAVE_BYTES", 1)
    rows = [
        (doc_id, f"{doc_id} {generate_text(doc_id // 2, 40)}") for doc_id in range(40)
    ]
    actual = sorted(prefix_free.remove_repeated_bytes(documents(spark, rows)).collect())
    assert [bytes(row.kept_bytes) for row in actual] == [
        bytes(retained) for *_, retained in expected_removals(rows, str.encode, 50)
    ]


@pytest.mark.parametrize(
    "remove", [super_kmers.remove_repeated_passages, prefix_free.remove_repeated_bytes]
)
def test_empty_input_produces_empty_output(spark, remove):
    assert remove(documents(spark, [])).select("n_removed").collect() == []


def test_passage_removal_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c"),
        (2, " x\ty a  b c\nz "),
        (3, "x\na b c\n"),
        (4, " a b c "),
        (5, None),
        (6, " "),
    ]
    docs = documents(spark, rows).selectExpr("*", "-1L AS n_chars")
    deduped_df = super_kmers.without_repeated_passages(
        docs, SuperKmers(3, 2), "n_chars"
    )
    assert deduped_df.dtypes == docs.dtypes
    assert sorted(deduped_df.collect()) == [
        (1, "a b c", -1),
        (2, " x\ty z ", 7),
        (3, "x", 1),
        (5, None, -1),
        (6, " ", -1),
    ]


@pytest.mark.parametrize("seed", range(40))
def test_prefix_free_parsing_builds_correct_suffix_array(seed):
    rng = random.Random(seed)
    texts = [
        bytes(rng.choices(b"\0ab\xff"[: rng.randint(1, 4)], k=rng.randrange(90)))
        for _ in range(6)
    ]
    texts += [texts[0] * 3 + b"a", texts[1]]
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    scheme = PrefixFreeParsing(10, rng.randint(1, 5), rng.randint(2, 6))
    order = scheme.suffix_order(Texts.of(pa.array(texts)), np.arange(len(suffixes)))
    assert [suffixes[i] for i in order] == sorted(suffixes)


@pytest.mark.parametrize(
    "scheme",
    [
        SuperKmers(6, 2),
        SuperKmers(4, 4),
        PrefixFreeParsing(12, 3, 5),
        PrefixFreeParsing(4, 4, 2),
    ],
)
def test_each_window_maps_to_one_bucket_by_content(scheme):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(200)]
    units = scheme.units(Texts.of(pa.array(texts)))
    runs = scheme.runs(units)
    starts = arrays.concat_ranges(runs.starts, runs.windows)
    assert sorted(starts) == arrays.window_starts(units.offsets, scheme.window).tolist()
    contents = (
        units.stretches(starts, np.full(len(starts), scheme.window))
        .column()
        .to_pylist()
    )
    assert len(set(zip(contents, runs.buckets.repeat(runs.windows)))) == len(
        set(contents)
    )


@pytest.mark.parametrize("texts", [[None], ["", ""], ["short"]])
@pytest.mark.parametrize("scheme", [SuperKmers(), PrefixFreeParsing()])
def test_batch_without_full_window_has_no_runs(scheme, texts):
    assert (
        len(scheme.runs(scheme.units(Texts.of(pa.array(texts, pa.string())))).starts)
        == 0
    )


def test_hot_keys_are_flagged_consistently_across_documents(spark):
    def extract_keys(batch):
        texts = Texts.of(batch["text"])
        doc_ids = batch["doc_id"].take(arrays.segment_ids(texts.offsets))
        return pa.record_batch({"key": texts.data.astype(np.int64), "doc_id": doc_ids})

    rows = [
        (1, "a" * 40 + "z" * 40 + "bq"),
        (2, "ab"),
        *((doc_id, "c") for doc_id in range(3, 60)),
        (60, "rr"),
    ]
    actual = screening.find_shared_keys(
        documents(spark, rows), extract_keys, 100, crowd=50
    ).collect()
    expected = {
        1: (b"b", b"a"),
        2: (b"b", b"a"),
        **dict.fromkeys(range(3, 60), (b"", b"c")),
    }
    assert {
        row.doc_id: (bytes(set(row.ordinary)), bytes(set(row.crowded)))
        for row in actual
    } == expected
