"""Tests for the convolutional toxicity classifier: forward pass, gradients, training and thresholds."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from moodmill.llm import arrays, convolution, toxicity
from moodmill.llm.convolution import Trainer, Weights
from moodmill.llm.stems import NO_BUCKET, STEM_LENGTHS, HashedWords
from moodmill.operators.layout import create_local_df
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text, words

TEXTS = [[1, 2, 3, 4, 1], [], [5], [0, 3, 0, 2, 2, 5, 4]]
WORDS = np.array(sum(TEXTS, []))
OFFSETS = arrays.lengths_to_offsets(list(map(len, TEXTS)))

# Made-up insults.
INSULTS = ["Blorg!", "snarf", "GRUNK,"]


@pytest.fixture
def weights():
    rng = np.random.default_rng(9)
    random_weights = Weights(
        *(rng.normal(size=shape) for shape in [(6, 3), (4, 6), 4, 4, 1])
    )
    random_weights.embeddings[0] = 0
    return random_weights


def test_margins_match_naive_implementation_for_any_batch_size(weights, monkeypatch):
    expected = []
    for text in TEXTS:
        padded = [0, 0, *text, 0]
        responses = [
            weights.filters @ weights.embeddings[list(pair)].ravel()
            for pair in zip(padded, padded[1:])
        ]
        pooled = np.maximum(np.max(responses, axis=0) + weights.filter_bias, 0)
        expected.append(pooled @ weights.output + weights.output_bias[0])
    assert weights.margins(WORDS, OFFSETS) == pytest.approx(expected)
    monkeypatch.setattr(convolution, "_POSITIONS_AT_ONCE", 3)
    assert weights.margins(WORDS, OFFSETS) == pytest.approx(expected)


def test_gradient_matches_finite_differences(weights, monkeypatch):
    monkeypatch.setattr(convolution, "_POSITIONS_AT_ONCE", 4)
    labels = np.array([1, 0, 0, 1])

    def compute_loss():
        return np.logaddexp(
            0, weights.margins(WORDS, OFFSETS) * (1 - 2 * labels)
        ).mean()

    used_ids, gradient = weights.gradient(WORDS, OFFSETS, labels)
    embedding_grads = np.zeros_like(weights.embeddings)
    embedding_grads[used_ids] = gradient.embeddings
    for params, grads in zip(
        [weights.embeddings[1:], *weights[1:]], [embedding_grads[1:], *gradient[1:]]
    ):
        for index in np.ndindex(params.shape):
            base_loss = compute_loss()
            params[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                grads[index], abs=1e-4
            )


def test_wider_filters_learn_word_order():
    rng = np.random.default_rng(10)
    labels = rng.integers(0, 2, 1200)
    texts = rng.integers(2, 40, (1200, 12))
    texts[:, 5], texts[:, 6] = labels, 1 - labels
    trainer = Trainer(epochs=12, embedding_rate=0.2)
    buckets = np.arange(40)[:, None]
    model = trainer.fit(
        HashedWords(texts[:1000].ravel(), np.arange(1001) * 12, buckets), labels[:1000]
    )
    margins = convolution.margins(
        HashedWords(texts[1000:].ravel(), np.arange(201) * 12, buckets), *model
    )
    assert ((margins > 0) == labels[1000:]).mean() > 0.95


def test_word_gradient_propagates_to_each_subword(weights):
    subword_ids = np.array([[1, 2], [2, 0], [3, 3], [0, 0], [4, 5]])
    labels = np.array([1, 0, 0, 1])

    def compute_loss():
        return np.logaddexp(
            0, weights.for_words(subword_ids).margins(WORDS, OFFSETS) * (1 - 2 * labels)
        ).mean()

    used_ids, gradient = weights.gradient_of_parts(subword_ids, WORDS, OFFSETS, labels)
    grads = np.zeros_like(weights.embeddings)
    grads[used_ids] = gradient.embeddings
    assert not grads[0].any()
    for index in np.ndindex(grads[1:].shape):
        base_loss = compute_loss()
        weights.embeddings[1:][index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            grads[1:][index], abs=1e-4
        )


def test_words_share_hash_bucket_iff_they_share_stem():
    texts = ["ab ba abc abcd", None, "", "дом дома домами éèêë éèêï 😀😀😀 😀😀😀😀"]
    texts += ["overlong overlonger", generate_text(3, 300, "abé")]
    all_words = [word for text in texts for word in words(text)]
    for hashed in HashedWords.of(pa.array(texts)), HashedWords.of_many(
        pa.chunked_array([texts[:2], texts[2:]])
    ):
        assert np.diff(hashed.offsets).tolist() == [len(words(text)) for text in texts]
        pairs = set()
        for word, buckets in zip(
            all_words, hashed.buckets[hashed.words].tolist(), strict=True
        ):
            stems = [
                f"{word[:length]}-" if len(word) >= length else None
                for length in STEM_LENGTHS
            ]
            pairs.update(zip([word, *stems], buckets, strict=True))
        assert (None, NO_BUCKET) in pairs
        assert len(pairs) == len(dict(pairs)) == len({bucket for _, bucket in pairs})


def test_detects_unseen_inflections_of_insult():
    rng = random.Random(12)
    vocabulary = words(generate_text("polite", 400))
    labels = (np.arange(500) % 5 == 0).astype(int)
    # A made-up insult with a different suffix in each toxic text.
    insults = [f" блорг{row}" * label for row, label in enumerate(labels)]
    texts = [" ".join(rng.choices(vocabulary, k=40)) + insult for insult in insults]
    model = Trainer().fit(HashedWords.of(pa.array(texts[:400])), labels[:400])
    assert np.array_equal(
        convolution.margins(HashedWords.of(pa.array(texts[400:])), *model) > 0,
        labels[400:],
    )


def test_detects_insults_at_any_position_in_held_out_texts(spark):
    rng = random.Random(11)
    vocabulary = words(generate_text("polite", 400))

    def make_text(is_toxic):
        tokens = rng.choices(vocabulary, k=60) + rng.choices(INSULTS, k=2 * is_toxic)
        return " ".join(rng.sample(tokens, len(tokens)))

    rows = [(doc_id, make_text(doc_id % 5 == 0)) for doc_id in range(500)] + [
        (500, f"{generate_text(1, 100_000)} blorg snarf")
    ]
    docs_df = corpus.with_clashing_columns(
        documents(spark, rows + corpus.edge_case_rows())
    )
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)] + [
        (None, 1),
        (401, None),
        (9000, 0),
        (9013, 0),
    ]
    labels_df = create_local_df(spark, label_rows, "doc_id long, label int")
    model = toxicity.fit_toxicity_model(
        docs_df.withColumn("lang", when(col("doc_id") > 9, "xx")), labels_df
    )
    margins_df = model.with_margins(docs_df)
    scored = toxicity.score_toxicity(
        margins_df, toxicity.calibrate_thresholds(margins_df, labels_df)
    ).collect()
    assert len(scored) == docs_df.count()
    assert {row.doc_id for row in scored if row.predicted} == set(range(0, 501, 5))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    assert len({(row.text or "", row.score) for row in scored}) == len(
        {row.text or "" for row in scored}
    )
    corpus.assert_clashing_columns_survive(scored)


def test_thresholds_are_calibrated_per_language(spark):
    cases = [
        ("sure", 2.0, 0),
        ("sure", 4.0, 1),
        ("shy", -6.0, 0),
        ("shy", -3.0, 1),
    ] * 20 + [("rare", 3.0, 0)]
    records = ((doc_id, *case) for doc_id, case in enumerate(cases))
    df = create_local_df(
        spark, records, "doc_id long, lang_pred string, margin double, label int"
    )
    scored = toxicity.score_toxicity(
        df, toxicity.calibrate_thresholds(df, df)
    ).collect()
    assert [row.lang_pred for row in scored if row.predicted != row.label] == ["rare"]


@pytest.mark.parametrize(
    ("rows", "scores"), [([], []), ([(1, "a b"), (2, None)], [0.5, 0.5])]
)
def test_scores_default_to_one_half_without_labels(spark, rows, scores):
    docs_df = documents(spark, rows).withColumn("lang", lit("xx"))
    labels_df = create_local_df(spark, [], "doc_id long, label int")
    margins_df = toxicity.fit_toxicity_model(docs_df, labels_df).with_margins(docs_df)
    scored_df = toxicity.score_toxicity(
        margins_df, toxicity.calibrate_thresholds(margins_df, labels_df)
    )
    assert [row.score for row in scored_df.collect()] == scores
