"""Tests for text cleaning and feature extraction, checked against hand-computed results."""

import pytest
from pyspark.sql.functions import col

from moodmill.functions import strict_json, text
from moodmill.operators import layout
from moodmill.operators.cleaning import FEATURE_COLUMNS, Cleaner
from moodmill.operators.layout import create_local_df
from moodmill.operators.word_maps import build_lemma_table
from moodmill.sources.tables import SCHEMAS
from tests import awkward

STOP_WORDS = [
    (word, "cleaning") for word in ("this", "is", "a", "the", "not", "don't", "can")
]
REGULAR_NOUNS = (
    "video man men city box class wolf church dish glass glasses can tax taxe"
)
NOUNS = [
    *((noun, None) for noun in REGULAR_NOUNS.split()),
    ("axis", "axes"),
    ("ax", None),
    ("foot", "feet"),
    ("base", "bases"),
    ("basis", "bases"),
]

CLEANING_CASES = {
    "This is a great video! \U0001f60a": "great video!",
    "Check https://Ex.com/a?b=c&d=%20e#frag now": "check frag now",
    "see www.site.org/x_y, ok": "see ok",
    "don't STOP... it's 5\xa0o'clock": "dont stop... its 5 oclock",
    "x http:// y https://~t z": "x http y httpst z",
    "İstanbul \u212a caf\xe9": "istanbul k caf",
    "not the videos, the. Videos cans": "not videos, the. video can",
    "http://only.url/path": "",
    None: None,
}


@pytest.fixture(params=["in the row", "by join"])
def small_cleaner(request, spark, monkeypatch):
    if request.param == "by join":
        monkeypatch.setattr(layout, "MAX_BROADCAST_ROWS", 2)
    return Cleaner(
        create_local_df(spark, STOP_WORDS * 2, SCHEMAS["stop_words"]),
        create_local_df(spark, NOUNS * 2, SCHEMAS["noun_lexicon"]),
    )


def test_cleans_comments_and_extracts_features(spark, small_cleaner):
    rows = small_cleaner.featurize(
        create_local_df(spark, zip(CLEANING_CASES), "comment_text string")
    ).collect()
    assert {row.comment_text: row.clean_comment for row in rows} == CLEANING_CASES
    features_by_text = {
        row.comment_text: [row[name] for name in FEATURE_COLUMNS] for row in rows
    }
    assert features_by_text["This is a great video! \U0001f60a"] == [
        6,
        2,
        24,
        "great video!",
        12,
    ]
    assert features_by_text[None] == [None] * 5


def test_lemmas_follow_plural_rules(spark):
    lemmas = dict(
        build_lemma_table(
            create_local_df(spark, NOUNS, SCHEMAS["noun_lexicon"])
        ).collect()
    )
    expected = {
        "cities": "city",
        "boxes": "box",
        "classes": "class",
        "wolves": "wolf",
        "churches": "church",
        "dishes": "dish",
        "glasses": "glass",
        "taxes": "tax",
        "feet": "foot",
        "bases": "base",
        "axes": "axis",
        "men": "men",
        "videos!": "videos!",
    }
    assert {word: lemmas.get(word, word) for word in expected} == expected


def test_whitespace_detection_matches_python(spark):
    chars = [
        chr(code_point) for code_point in (*range(0xD800), *range(0xE000, 0x10100))
    ]
    blank_df = create_local_df(spark, zip(chars), "symbol string").filter(
        text.is_blank(col("symbol"))
    )
    assert {row.symbol for row in blank_df.collect()} == set(filter(str.isspace, chars))


def test_strip_and_split_match_python(spark):
    body = col("body")
    df = create_local_df(spark, zip(awkward.TEXTS), "body string")
    for original, stripped, words in df.select(
        body, text.strip(body), text.words(body)
    ).collect():
        assert (stripped, words) == (original.strip(), original.split())


def test_json_parsing_is_strict(spark):
    expected = {
        '{"a": "first", "a": "last"}': "last",
        '{"a": "x", "b": {"k": 1, "k": 2}}': "x",
        '{"a": "x",}': None,
        '{"a": "x", "b": NaN}': None,
        '{"a": "x", "b": 01}': None,
        '{"a": "x"} // note': None,
    }
    value = strict_json.as_string(
        strict_json.parse_object_fields(col("body"), "a")["a"]
    )
    assert (
        dict(
            create_local_df(spark, zip(expected), "body string")
            .select("body", value)
            .collect()
        )
        == expected
    )
