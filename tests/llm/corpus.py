"""Small synthetic corpora with edge-case rows, and assertions that every operator must satisfy."""

import random
import re
import string

from pyspark.sql.functions import lit

from moodmill.operators.layout import create_local_df

# Column names that collide with the operators' internal columns or need special handling.
CLASHING_COLUMNS = (
    "key",
    "document",
    "repeats",
    "copy",
    "place",
    "start",
    "block",
    "_salt",
    "_0",
    "a.b",
    "root",
)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, alphabet=string.ascii_lowercase):
    """Generate a reproducible string of random words that differs for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def edge_case_rows(first_id=9000):
    """Return null, blank, short, repetitive and very long texts, plus duplicate rows and null or duplicate IDs."""
    shared_text = generate_text("odd", 70)
    texts = [
        None,
        None,
        "",
        " \t\r\n\x0b\x0c",
        "x",
        "12 345 !?",
        "\0",
        "a b c d",
        "😀" * 40,
        "é" * 90,
    ]
    texts += ["ab " * 400, "ab " * 300, generate_text("long", 120_000), shared_text]
    rows = list(enumerate(texts, first_id))
    duplicate_id = first_id + len(texts)
    return [
        *rows,
        rows[-1],
        (None, shared_text),
        (None, None),
        (duplicate_id, shared_text),
        (duplicate_id, generate_text("twin", 70)),
        (2**62, shared_text),
    ]


def documents(spark, rows):
    return create_local_df(spark, rows, "doc_id long, text string").repartition(3)


def with_clashing_columns(docs_df):
    return docs_df.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def assert_clashing_columns_survive(rows):
    assert rows and all(row[name] == name for row in rows for name in CLASHING_COLUMNS)
