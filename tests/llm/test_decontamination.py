"""Test containment search against a brute-force comparison of document and benchmark shingles."""

import re
import string
from collections import Counter
from functools import cache

import pytest

from moodmill.llm.decontamination import ContainmentSearch
from moodmill.operators.layout import create_local_df
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text, words

# Synthetic benchmark items of varying lengths, including null, short and duplicate items.
BENCHMARK_ITEMS = [
    (size, generate_text(f"item {size}", size))
    for size in (5, 6, 9, 14, 21, 37, 54, 300)
]
BENCHMARK_ITEMS += [
    (1, None),
    (2, ""),
    (3, "too few words"),
    (None, generate_text("nameless", 20)),
    (4, "ab " * 30),
    BENCHMARK_ITEMS[3],
]


@cache
def shingles(text):
    tokens = words(
        re.sub(f"[{re.escape(string.punctuation)}]", " ", text or "")
        .encode()
        .lower()
        .decode()
    )
    return {tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)}


def matches(text, items=BENCHMARK_ITEMS):
    doc_shingles = shingles(text)
    scores = (
        (item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for item_id, item in set(items)
        if (item_shingles := shingles(item))
    )
    return frozenset(match for match in scores if match[1] >= 0.8)


@pytest.fixture(scope="module")
def rows():
    texts = [
        " ".join(item or "" for _, item in BENCHMARK_ITEMS),
        f"{generate_text(1, 40_000)} {BENCHMARK_ITEMS[0][1]} {generate_text(2, 40_000)}",
    ]
    for seed, (_, item) in enumerate(BENCHMARK_ITEMS):
        tokens, filler = words(item), generate_text(seed, 200 + seed)
        texts += [
            " ".join([filler, *tokens[: len(tokens) - n_dropped]])
            for n_dropped in (0, 1, 2, 3, 10, 11)
        ]
        texts += [
            ",\n".join(tokens).upper(),
            " ".join(
                [*tokens[: len(tokens) // 2], filler, *tokens[len(tokens) // 2 :]]
            ),
        ]
    return [*enumerate(texts), *corpus.edge_case_rows()]


@pytest.fixture(scope="module")
def items(spark):
    return create_local_df(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize("max_index_bytes", [2**26, 9000])
def test_containment_search_matches_brute_force(spark, rows, items, max_index_bytes):
    docs = corpus.with_clashing_columns(documents(spark, rows))
    actual = (
        ContainmentSearch(max_index_bytes=max_index_bytes).find(docs, items).collect()
    )
    assert Counter(
        (row.doc_id, frozenset(map(tuple, row.matches)), len(row.matches))
        for row in actual
    ) == Counter((doc_id, matches(text), len(matches(text))) for doc_id, text in rows)
    assert any(match.containment == 0.8 for row in actual for match in row.matches)
    corpus.assert_clashing_columns_survive(actual)


@pytest.mark.parametrize("stock_words", [10, 30, 37, 43, 50, 54])
def test_finds_items_with_shared_prefix_at_threshold(spark, stock_words):
    # Each synthetic item has 50 shingles. Dropping the last 10 words removes its rarest shingles.
    item_rows = [
        (
            seed,
            f"{generate_text('stock', stock_words)} {generate_text(seed, 54 - stock_words)}",
        )
        for seed in range(60)
    ]
    texts = [
        " ".join([generate_text(item, 300), *words(item)[:length]])
        for _, item in item_rows
        for length in (43, 44, 54)
    ]
    items = create_local_df(spark, item_rows, "item_id long, text string")
    actual = (
        ContainmentSearch().find(documents(spark, enumerate(texts)), items).collect()
    )
    assert [frozenset(map(tuple, row.matches)) for row in sorted(actual)] == [
        matches(text, item_rows) for text in texts
    ]


def test_shared_boilerplate_alone_generates_no_candidates(spark):
    class UnverifiedSearch(ContainmentSearch):
        def _verify(self, text, items):
            return [(item_id, 0.0) for item_id in items["item_id"].to_pylist()]

    # All items and documents start with the same synthetic instruction. The seed number ends the shared prefix.
    prefixed_rows = [
        (seed, f"{generate_text('stock', 30)} {seed} {generate_text(seed, 20)}")
        for seed in range(400)
    ]
    items = create_local_df(spark, prefixed_rows[:210], "item_id long, text string")
    candidates_df = UnverifiedSearch().find(
        documents(spark, prefixed_rows[200:]), items
    )
    assert sorted(
        candidates_df.selectExpr("doc_id", "explode(matches.item_id)").collect()
    ) == [(n, n) for n in range(200, 210)]


def test_large_benchmark_index_is_not_retained_in_query_plan(spark, rows, items):
    docs = documents(spark, rows).selectExpr("*", "7 AS found")
    clean_df = ContainmentSearch(max_index_bytes=15_000).drop_contaminated(docs, items)
    assert "MapInArrow" not in clean_df._jdf.queryExecution().optimizedPlan().toString()
    assert Counter(clean_df.collect()) == Counter(
        (*row, 7) for row in rows if not matches(row[1])
    )
    assert (
        ContainmentSearch(max_index_bytes=15_000)
        .find(documents(spark, []), items)
        .collect()
        == []
    )


def test_drop_contaminated_keeps_only_clean_documents(spark, rows, items):
    docs = documents(spark, rows).selectExpr("*", "7 AS matches")
    clean_rows = ContainmentSearch().drop_contaminated(docs, items).collect()
    assert Counter(clean_rows) == Counter(
        (*row, 7) for row in rows if not matches(row[1])
    )


def test_empty_inputs_produce_no_matches(spark, rows, items):
    assert ContainmentSearch().find(documents(spark, []), items).collect() == []
    assert ContainmentSearch().find(documents(spark, [(1, None)]), items).collect() == [
        (1, None, [])
    ]
    for unmatchable_items in items.limit(0), items.filter("item_id < 4"):
        assert ContainmentSearch().drop_contaminated(
            documents(spark, rows), unmatchable_items
        ).count() == len(rows)
