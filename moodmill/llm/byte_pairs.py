"""Byte-level BPE: encode text to token ids and offsets, and decode ids back to bytes and text.

The ``tokenizers`` library applies the merges. It operates on characters, so each byte is mapped to
a printable character. Decoding reverses the mapping and concatenates the bytes of all tokens before
interpreting them as UTF-8, because a token may contain only part of a character.
"""

from __future__ import annotations

import base64
import hashlib
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from moodmill.llm import arrays, batches
from moodmill.llm.texts import Texts, Words

RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ENCODED_SCHEMA = "token_ids array<int>, n_tokens long, ids_sha256 string"
_OFFSETS_SCHEMA = "token_starts array<int>, token_ends array<int>"
_DECODED_SCHEMA = "decoded_bytes binary"
_MAX_CACHE_BYTES = 2**22
# Lookup table of the UTF-8 lead bytes of all whitespace characters.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3]
)


def bytes_to_unicode() -> dict[int, str]:
    """Map each byte to a character: visible Latin-1 to itself, the rest to code points from U+0100."""
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
    ]
    return {
        byte: chr(0x100 + unprintable.index(byte) if byte in unprintable else byte)
        for byte in range(256)
    }


def tokenizer_from_ranks(path: str | Path) -> Tokenizer:
    """Build a tokenizer from a file of base64 tokens and ranks, ordering merges by the merged token's rank."""
    byte_encoder = bytes_to_unicode()
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    ranks = {
        base64.b64decode(token).decode("latin-1").translate(byte_encoder): int(rank)
        for token, rank in lines
    }
    if not ranks.keys() >= set(byte_encoder.values()):
        raise ValueError(f"{path} lacks a token for some byte")
    merges = [
        (token[:i], token[i:])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


class BytePairCodec:
    """BPE encoder and decoder for DataFrames. Broadcasts the vocabulary once and does not shuffle.

    ``ranks_path`` is a file on the driver and defaults to ``RANKS_FILE`` in the ``TOKENIZER_DIR``
    directory. There are no special tokens: their strings are encoded as ordinary text.
    """

    def __init__(
        self, spark: SparkSession, ranks_path: str | Path | None = None
    ) -> None:
        tokenizer = tokenizer_from_ranks(
            ranks_path or Path(os.environ["TOKENIZER_DIR"], RANKS_FILE)
        )
        self._definition = spark.sparkContext.broadcast(tokenizer.to_str())
        self._remembered: dict[str, bytes] = {}
        self._remembered_bytes = 0

    def encode(
        self, docs: DataFrame, offsets: bool = False, decode: bool = False
    ) -> DataFrame:
        """Add ``token_ids``, ``n_tokens`` and ``ids_sha256``, a hash of the ids as little-endian int32.

        ``offsets`` adds ``token_starts`` and ``token_ends`` as half-open character offsets. A token with
        part of a character spans the whole character. ``decode`` adds the :meth:`decode` columns in
        the same pass. Null text yields no tokens, and invalid UTF-8 is replaced with U+FFFD.
        """

        def encode_batch(column: pa.Array) -> list:
            texts = _to_valid_utf8(column)
            ids, row_offsets = self._encode(texts)
            digests = [
                hashlib.sha256(ids[start:end]).hexdigest()
                for start, end in zip(row_offsets, row_offsets[1:])
            ]
            columns = [
                arrays.to_list_array(ids, row_offsets),
                np.diff(row_offsets),
                digests,
            ]
            if offsets:
                columns += self._character_offsets(texts, ids, row_offsets)
            if decode:
                columns.append(self._decode(ids, row_offsets))
            return columns

        schema = ", ".join(
            [_ENCODED_SCHEMA, *[_OFFSETS_SCHEMA] * offsets, *[_DECODED_SCHEMA] * decode]
        )
        encoded_df = batches.with_arrow_columns(docs, ["text"], schema, encode_batch)
        return _with_decoded_text(encoded_df) if decode else encoded_df

    def decode(self, df: DataFrame) -> DataFrame:
        """Add ``decoded_bytes`` and ``decoded_text`` for any ``token_ids``, including partial sequences.

        Truncated characters become U+FFFD in the text. A null list decodes to an empty value. A list
        containing a null or unknown id decodes to null.
        """

        def decode_batch(column: pa.ListArray) -> list:
            row_offsets = arrays.lengths_to_offsets(
                column.value_lengths().fill_null(0).to_numpy()
            )
            return [
                self._decode(column.flatten().fill_null(-1).to_numpy(), row_offsets)
            ]

        return _with_decoded_text(
            batches.with_arrow_columns(df, ["token_ids"], _DECODED_SCHEMA, decode_batch)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition.value)

    @cached_property
    def _tokens(self) -> Texts:
        """Token bytes indexed by id, with a trailing empty sentinel for unknown ids."""
        byte_decoder = {
            ord(character): byte for byte, character in bytes_to_unicode().items()
        }
        vocab = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        }
        tokens = [
            vocab.get(token_id, "").translate(byte_decoder).encode("latin-1")
            for token_id in range(max(vocab) + 2)
        ]
        return Texts.of(pa.array(tokens))

    def _encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return a batch's flat token ids and row offsets. Chunks are cached per task to avoid re-encoding."""
        chunks = _split_independent_chunks(texts)
        codes, unique_chunks = arrays.factorize(chunks.column())
        unique_chunks = (
            unique_chunks.view(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        if self._remembered_bytes > _MAX_CACHE_BYTES:
            self._remembered, self._remembered_bytes = {}, 0
        self._remember(
            [chunk for chunk in unique_chunks if chunk not in self._remembered]
        )
        packed_ids = Texts.of(
            pa.array(
                list(map(self._remembered.get, unique_chunks)), pa.large_binary()
            ).take(codes)
        )
        return packed_ids.data.view("<i4"), packed_ids.offsets[chunks.offsets] // 4

    def _remember(self, chunks: list[str]) -> None:
        sizes = np.fromiter((len(chunk.encode()) for chunk in chunks), np.int64)
        for batch_slice in arrays.slices_by_size(sizes, 2**12):
            encoding = self._tokenizer.encode(
                chunks[batch_slice], is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, "<i4")
            token_starts = arrays.lengths_to_offsets(self._token_sizes(ids))
            offsets, packed_ids = (
                4
                * np.searchsorted(
                    token_starts, arrays.lengths_to_offsets(sizes[batch_slice])
                )
            ).tolist(), ids.tobytes()
            self._remembered.update(
                zip(
                    chunks[batch_slice],
                    (packed_ids[start:end] for start, end in zip(offsets, offsets[1:])),
                )
            )
        self._remembered_bytes += int(sizes.sum())

    def _token_sizes(self, ids: np.ndarray) -> np.ndarray:
        return self._tokens.offsets[1:][ids] - self._tokens.offsets[ids]

    def _character_offsets(
        self, texts: Texts, ids: np.ndarray, row_offsets: np.ndarray
    ) -> list[pa.ListArray]:
        byte_offsets = arrays.lengths_to_offsets(self._token_sizes(ids))
        char_offsets = arrays.lengths_to_offsets(texts.data & 0xC0 != 0x80)
        text_starts = np.repeat(char_offsets[texts.offsets[:-1]], np.diff(row_offsets))
        starts = char_offsets[byte_offsets[:-1] + 1] - 1
        ends = char_offsets[byte_offsets[1:]]
        return [
            arrays.to_list_array(starts - text_starts, row_offsets),
            arrays.to_list_array(ends - text_starts, row_offsets),
        ]

    def _decode(self, ids: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
        unknown_id = len(self._tokens) - 1
        tokens = Texts.of(
            self._tokens.column().take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
        )
        row_ids = np.arange(len(row_offsets) - 1)
        invalid_rows = arrays.segment_ids_at(
            row_offsets, np.flatnonzero(tokens.offsets[1:] == tokens.offsets[:-1])
        )
        return (
            Texts(tokens.data, tokens.offsets[row_offsets])
            .column()
            .take(pa.array(row_ids, mask=np.isin(row_ids, invalid_rows)))
        )


def _with_decoded_text(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "decoded_text", make_valid_utf8(col("decoded_bytes").cast("string"))
    )


def _to_valid_utf8(column: pa.Array) -> Texts:
    texts = Texts.of(column).column().to_pylist()
    return Texts.of(
        pa.array([text.decode(errors="replace") for text in texts], pa.large_string())
    )


def _split_independent_chunks(texts: Texts) -> Words:
    """Split texts at positions where ``SPLIT_PATTERN`` always splits, regardless of wider context.

    These are before a space followed by non-whitespace, and between an ASCII letter and a
    following ASCII non-letter.
    """
    data = texts.data
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == 0x20) & ~_IS_WHITESPACE_LEAD_BYTE.take(data[1:])
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Words(
        data,
        boundaries[:-1],
        boundaries[1:],
        np.searchsorted(boundaries, texts.offsets),
    )
