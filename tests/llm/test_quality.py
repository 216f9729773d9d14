"""Test text statistics, compression ratio bands and the rule ensemble."""

import base64
import random
from collections import Counter

import numpy as np
import pytest
import zstandard
from pyspark.sql.functions import col

from moodmill.llm import labelled, measures, quality, rule_ensemble
from moodmill.llm.compression import RatioBand, CompressionRules
from moodmill.llm.rule_ensemble import RuleLearner
from moodmill.operators.layout import create_local_df
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text, words

VOCABULARY = words(generate_text("vocabulary", 3000, "aeinorstl"))


def generate_prose(seed, n_words):
    """Generate synthetic text with a compression ratio similar to natural prose."""
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n_words))


def generate_noise(n_words):
    rng = random.Random(n_words)
    return " ".join(
        base64.b85encode(rng.randbytes(16)).decode() for _ in range(n_words)
    )


def counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_distinct_words": len(set(tokens)),
        "n_repeat_words": len(
            {start + offset for start in repeat_starts for offset in range(3)}
        ),
    }


def test_counts_and_ratios_match_reference(spark):
    rng, fragments = random.Random(6), [
        "a ",
        "b ",
        "é#",
        "\n",
        "\r\n",
        " ",
        "\xa0",
        "<",
    ]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(300)]
    rows = [*enumerate(texts), *corpus.edge_case_rows()]
    actual = (
        CompressionRules()
        .judge(corpus.with_clashing_columns(documents(spark, rows)))
        .collect()
    )
    assert len(actual) == len(rows)
    for row in actual:
        expected, data = counts(row.text), (row.text or "").encode()
        assert {name: row[name] for name in expected} == expected
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.ratio == (
            len(zstandard.compress(data, 3)) / len(data) if data else None
        )
        assert row.kept == (row.reason is None) and not (row.kept and row.base_failed)
    corpus.assert_clashing_columns_survive(actual)


def test_each_rule_reports_expected_rejection_reason(spark):
    repetitive_text = " ".join(f"{'=' * 40}{i}" for i in range(200))
    cases = [
        *((generate_prose(size, size), None) for size in (50, 300, 5000, 60_000)),
        (generate_prose(1, 49), "too_short"),
        (f"{generate_prose(2, 40)} " * 2, "repeated_words"),
        (repetitive_text, "repetitive"),
        (generate_noise(200), "incompressible"),
        (f"{repetitive_text} {generate_noise(400)}", "odd_chunks"),
    ]
    result_df = CompressionRules().judge(
        documents(spark, enumerate(text for text, _ in cases))
    )
    assert [row.reason for row in sorted(result_df.collect())] == [
        reason for _, reason in cases
    ]


def test_ratio_bounds_depend_on_length_and_are_inclusive(spark):
    short_text = generate_prose(1, 60)
    long_text = generate_prose(1, 120)
    ratio = len(zstandard.compress(short_text.encode(), 3)) / len(short_text)
    rules = CompressionRules(
        bands=(RatioBand(0, ratio, ratio), RatioBand(len(long_text), 0.99, 1.0))
    )
    result_df = rules.judge(documents(spark, enumerate([short_text, long_text])))
    assert [row.reason for row in sorted(result_df.collect())] == [None, "repetitive"]
    assert rules.judge(documents(spark, [])).collect() == []


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(7)
    design = np.column_stack([np.ones(2000), rng.random((2000, 12)) < 0.3]).astype(
        np.float32
    )
    labels = rng.random(2000) < labelled.sigmoid(design[:, :3] @ [-1, 2, -1.5])
    weights = rule_ensemble.lasso_logistic(design, labels, 0.02, 500)
    gradient = (labelled.sigmoid(design @ weights) - labels) @ design / len(labels)
    assert np.flatnonzero(weights).tolist() == [0, 1, 2]
    assert (
        gradient[:3] == pytest.approx([0, -0.02, 0.02], abs=1e-4)
        and np.abs(gradient[3:]).max() < 0.02
    )


def test_learns_conjunction_and_compiles_equivalent_spark_expression(spark):
    points = np.random.default_rng(8).random((3000, 3))
    features = dict(zip("xyz", points.T))
    labels = (points[:, 0] > 0.6) & (points[:, 1] <= 0.5)
    model = RuleLearner(max_rules=5).fit(
        dict(zip("xyz", points[:2000].T)), labels[:2000].astype(int)
    )
    terms = (
        weight * rule_ensemble.evaluate_rule(rule, features)
        for rule, weight in model.weights.items()
    )
    margins = model.intercept + sum(terms)
    assert ((margins > 0) == labels)[2000:].mean() > 0.99
    assert len(model.weights) <= 5 and "x > 0." in str(model)
    features_df = create_local_df(
        spark, points.tolist(), "x double, y double, z double"
    )
    actual = features_df.select(
        model.probability({name: col(name) for name in features})
    ).collect()
    assert [row[0] for row in actual] == pytest.approx(labelled.sigmoid(margins))


def test_held_out_and_edge_case_scores_depend_only_on_text(spark):
    rows = [
        (i, generate_prose(i, 60 + i).replace(" ", " " if i % 3 else " ### "))
        for i in range(150)
    ]
    label_rows = [(i, int(i % 3 > 0)) for i in range(100)]
    label_rows += [label_rows[5], (None, 1), (101, None), (102, 0), (102, 1), (-1, 0)]
    labels_df = create_local_df(spark, label_rows, "doc_id long, label int")
    counts_df = measures.with_counts(
        corpus.with_clashing_columns(documents(spark, rows + corpus.edge_case_rows()))
    )
    rules = quality.fit_quality_rules(counts_df, labels_df, max_train_rows=80)
    assert (
        quality.fit_quality_rules(
            counts_df.filter("doc_id < 100").repartition(5),
            labels_df,
            max_train_rows=80,
        )
        == rules
    )
    scored = quality.score_quality(counts_df, rules).collect()
    assert all(
        0 < row.score < 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    assert all(
        row.predicted == (row.doc_id % 3 > 0)
        for row in scored
        if row.doc_id in range(150)
    )
    assert len({row.score for row in scored if not row.text}) == 1
    corpus.assert_clashing_columns_survive(scored)


def test_score_is_constant_with_fewer_than_two_classes(spark):
    counts_df = measures.with_counts(documents(spark, [(1, "a"), (2, None)]))
    for label_rows, score in ([], 0.5), ([(1, 1)], 0.75):
        rules = quality.fit_quality_rules(
            counts_df, create_local_df(spark, label_rows, "doc_id long, label int")
        )
        assert [
            row.score for row in quality.score_quality(counts_df, rules).collect()
        ] == pytest.approx([score] * 2)
    assert quality.score_quality(counts_df.limit(0), rules).collect() == []
