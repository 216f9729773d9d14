"""Tests for per-comment n-gram counts, checked against a pure Python implementation."""

import re
from collections import Counter

import pytest

from moodmill.operators.frequencies import ngrams_per_comment
from moodmill.operators.layout import create_local_df, materialize

# Synthetic test comments.
EDGE_CASE_COMMENTS = [
    (1, "Good film, good film; a GOOD film!"),
    (1, "Good film, good film; a GOOD film!"),
    (1, "good"),
    (None, "no id no id"),
    (None, "no id"),
    (2, None),
    (3, ""),
    (4, " a ? b \n"),
    (5, "ha ha ha ha hat"),
    (6, "Über über 東京 東京 x_1\nÜBER über"),
]


def comments(spark, records):
    return materialize(
        create_local_df(spark, records, "comment_id bigint, comment_text string")
    )


def counted(records, ngram_range):
    rows = Counter()
    for comment_id, text in records:
        tokens = re.findall(r"\w{2,}", (text or "").lower())
        for size in range(ngram_range[0], ngram_range[1] + 1):
            term_counts = Counter(
                " ".join(tokens[i : i + size]) for i in range(len(tokens) - size + 1)
            )
            rows.update(
                (comment_id, term, size, count) for term, count in term_counts.items()
            )
    return rows


@pytest.mark.parametrize("ngram_range", [(1, 3), (1, 1), (2, 9)])
@pytest.mark.parametrize("records", [EDGE_CASE_COMMENTS, []], ids=["odd", "empty"])
def test_ngrams_are_counted_independently_per_row(spark, records, ngram_range):
    ngrams_df = ngrams_per_comment(comments(spark, records), ngram_range)
    assert (
        ngrams_df.schema.simpleString()
        == "struct<comment_id:bigint,term:string,ngram_size:int,term_count:int>"
    )
    assert Counter(map(tuple, ngrams_df.collect())) == counted(records, ngram_range)


def test_repeated_tokens_are_fully_counted_for_any_run_length(spark):
    lengths = [8**power + offset for power in range(6) for offset in (-1, 0, 1)]
    records = [
        (length, f"aa {'mm ' * length}{suffix}")
        for length in lengths
        for suffix in ("", "zz zz")
    ]
    ngrams_df = ngrams_per_comment(comments(spark, records), (1, 3))
    assert Counter(map(tuple, ngrams_df.collect())) == counted(records, (1, 3))


def test_plan_uses_whole_stage_codegen_without_shuffle(spark, capsys):
    ngrams_per_comment(comments(spark, EDGE_CASE_COMMENTS), (1, 3)).explain()
    plan = capsys.readouterr().out
    last_generator = next(line for line in plan.splitlines() if "Generate" in line)
    assert re.search(r"\*\(\d+\) Generate", last_generator)
    assert "Exchange" not in plan
