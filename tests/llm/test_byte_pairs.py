"""Test byte-level BPE for parity with tiktoken IDs, tokenizer library offsets and round-trip decoding."""

import base64
import hashlib
import os
import random
import struct
from pathlib import Path

import pytest
import tiktoken

from moodmill.llm import byte_pairs
from moodmill.llm.byte_pairs import BytePairCodec
from moodmill.operators.layout import create_local_df
from tests.llm import corpus
from tests.llm.corpus import documents

WHITESPACE_CHARS = " \t\n\r\x0b\x1c\x85\xa0   　"
TEXT_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"'.,!1é漢😀\0",
    "  ",
    "'s",
    "'ll",
    "re",
    "The",
    "42",
    "<|endoftext|>",
]


def ranks_path(name=byte_pairs.RANKS_FILE):
    return Path(os.environ["TOKENIZER_DIR"], name)


def random_rows(count):
    rng = random.Random(5)
    return [
        (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))))
        for doc_id in range(count)
    ]


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark)


@pytest.mark.parametrize("name", [byte_pairs.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    lines = map(bytes.split, ranks_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        "test",
        pat_str=byte_pairs.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    rows = random_rows(3000) + corpus.edge_case_rows()
    docs = corpus.with_clashing_columns(documents(spark, rows))
    actual = BytePairCodec(spark, ranks_path(name)).encode(docs, decode=True).collect()
    assert len(actual) == len(rows)
    for row in actual:
        ids = reference.encode_ordinary(row.text or "")
        assert (row.token_ids, row.n_tokens, row.decoded_text) == (
            ids,
            len(ids),
            row.text or "",
        )
        assert (
            row.ids_sha256
            == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        )
    corpus.assert_clashing_columns_survive(actual)


def test_offsets_match_tokenizer_library(spark, codec):
    tokenizer = byte_pairs.tokenizer_from_ranks(ranks_path())
    for row in codec.encode(documents(spark, random_rows(500)), offsets=True).collect():
        assert (
            list(zip(row.token_starts, row.token_ends))
            == tokenizer.encode(row.text).offsets
        )


def test_decode_handles_multi_token_characters_and_invalid_ids(spark, codec):
    ids = codec.encode(documents(spark, [(1, "a😀")])).first().token_ids
    id_lists = [ids, ids[:-1], [], None, [ids[0], 10**6], [-1], [None]]
    tokens_df = create_local_df(
        spark, enumerate(id_lists), "doc_id long, token_ids array<int>"
    )
    decoded = sorted(codec.decode(tokens_df).collect())
    assert [row.decoded_text for row in decoded] == [
        "a😀",
        "a�",
        "",
        "",
        None,
        None,
        None,
    ]
    assert "a😀".encode().startswith(decoded[1].decoded_bytes)


def test_handles_invalid_utf8_null_text_and_empty_input(spark, codec):
    # The text is intentionally invalid UTF-8.
    malformed_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert codec.encode(malformed_df, decode=True).select("decoded_text").collect() == [
        ("a�b",)
    ]
    assert (
        codec.encode(documents(spark, [(1, None)]), offsets=True, decode=True)
        .first()
        .token_starts
        == []
    )
    assert codec.decode(codec.encode(documents(spark, []))).collect() == []
