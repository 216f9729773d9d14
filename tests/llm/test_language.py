"""Test language identification against a reference naive Bayes model over unhashed n-grams."""

import math
from collections import Counter

import pytest

from moodmill.llm import language
from moodmill.llm.language import CharacterNgrams, fit_language_model
from moodmill.operators.layout import create_local_df
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text

# Three synthetic languages, each with its own alphabet.
ALPHABETS = {"aa": "abcdefgh", "bb": "cdefghié", "cc": "абвгд"}
TRAIN = [
    (generate_text(f"{lang}{seed}", 30, alphabet), lang)
    for lang, alphabet in ALPHABETS.items()
    for seed in range(len(alphabet))
]


def make_labelled_df(spark, rows):
    return create_local_df(spark, rows, "text string, lang string")


def grams(text):
    padded = f"  {text.lower()}  "
    return [
        padded[start : start + size]
        for size in (1, 2, 3)
        for start in range(len(padded) - 2)
    ]


def posteriors(text, n_features):
    joint = {}
    for lang in ALPHABETS:
        samples = [sample for sample, label in TRAIN if label == lang]
        counts = Counter(gram for sample in samples for gram in grams(sample))
        log_likelihood = sum(
            math.log((counts[gram] + 0.1) / (counts.total() + 0.1 * n_features))
            for gram in grams(text)
        )
        joint[lang] = math.exp(log_likelihood / 3) * len(samples)
    return {lang: value / sum(joint.values()) for lang, value in joint.items()}


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "aa"), ("", "dd"), ("абв", None)]
    return fit_language_model(
        make_labelled_df(spark, TRAIN + invalid_rows), CharacterNgrams(bits=21)
    )


def test_scores_match_reference_naive_bayes(spark, model):
    for row in model.identify(
        documents(spark, enumerate(["cd", "Fed ch", "bad", "HÉ", "да", "xyz"]))
    ).collect():
        expected = posteriors(row.text, 2**21)
        assert row.lang_pred == max(expected, key=expected.get)
        assert row.score == pytest.approx(expected[row.lang_pred], rel=1e-4)


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = model.identify(
        corpus.with_clashing_columns(documents(spark, corpus.edge_case_rows()))
    ).collect()
    assert len(predictions) == len(corpus.edge_case_rows())
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ALPHABETS and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    corpus.assert_clashing_columns_survive(predictions)


def test_long_text_is_not_truncated(spark, model):
    text = f"{generate_text(1, 20_000, ALPHABETS['aa'])} {generate_text(2, 90_000, ALPHABETS['cc'])}"
    assert model.identify(documents(spark, [(1, text)])).first().lang_pred == "cc"


def test_ties_break_alphabetically_and_are_filtered_as_low_confidence(spark):
    model = fit_language_model(
        make_labelled_df(spark, [("same", "b"), ("same", "a"), ("другой", "c")])
    )
    docs = documents(spark, [(1, "same"), (2, "другой"), (3, None)]).selectExpr(
        "*", "5 AS score"
    )
    assert min(model.identify(docs).collect()) == (
        1,
        "same",
        "a",
        pytest.approx(0.5, abs=1e-3),
    )
    assert model.keep_identified(docs).collect() == [(2, "другой", 5)]


def test_handles_empty_tables(spark, model):
    assert model.identify(documents(spark, [])).collect() == []
    empty_model = fit_language_model(make_labelled_df(spark, []))
    assert empty_model.identify(documents(spark, [(1, "word")])).collect() == [
        (1, "word", "und", 0.0)
    ]


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_CELLS", 2**18)
    with pytest.raises(ValueError, match="too many languages"):
        fit_language_model(make_labelled_df(spark, TRAIN))
