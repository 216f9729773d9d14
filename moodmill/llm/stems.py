"""Tokenizes texts into words and hashes each word along with its stems (prefixes).

In many languages a word has dozens of inflected forms, too many for each to appear in labelled
data. The forms share a prefix, so prefix features let a model generalize from one form to the
others. See Bojanowski et al., "Enriching word vectors with subword information" (2017).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from moodmill.llm import arrays, batches
from moodmill.llm.texts import NORMALIZE_WORDS_TABLE, Texts

HASH_BITS = 31
STEM_LENGTHS = np.arange(3, 9)
NO_BUCKET = -1


class HashedWords(NamedTuple):
    """Hashed texts: word ``j`` has buckets ``buckets[words[j]]``, and text ``i`` starts at word ``offsets[i]``.

    A word's first bucket is the hash of the whole word. The rest are the hashes of its stems, or
    ``NO_BUCKET`` where the word is shorter than the stem length.
    """

    words: np.ndarray
    offsets: np.ndarray
    buckets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> HashedWords:
        """Hash one batch of texts, ignoring ASCII case and punctuation. A null text has no words."""
        words = Texts.of(column).translated(NORMALIZE_WORDS_TABLE).words()
        codes, vocab = arrays.factorize(words.column())
        return cls(codes, words.offsets, _hash_to_buckets(Texts.of(vocab)))

    @classmethod
    def of_many(cls, column: pa.ChunkedArray) -> HashedWords:
        """Hash a chunked column one batch at a time, merging the words into a single vocabulary."""
        vocab_hashes, lengths = np.zeros(0, np.int32), np.zeros(0, np.int64)
        new_buckets = [np.zeros((0, len(STEM_LENGTHS) + 1), np.int32)]
        encoded_batches = []
        for batch in batches.split_batches(
            pa.table({"text": column}).to_batches(), "text"
        ):
            words, offsets, buckets = cls.of(batch["text"])
            batch_hashes, first_indices, codes = np.unique(
                buckets[:, 0], return_index=True, return_inverse=True
            )
            positions = np.searchsorted(vocab_hashes, batch_hashes)
            is_new = positions == np.searchsorted(vocab_hashes, batch_hashes, "right")
            vocab_hashes, lengths = np.insert(
                vocab_hashes, positions[is_new], batch_hashes[is_new]
            ), np.append(lengths, np.diff(offsets))
            new_buckets.append(buckets[first_indices[is_new]])
            encoded_batches.append(
                (
                    batch_hashes,
                    codes.astype(np.min_scalar_type(len(batch_hashes)))[words],
                )
            )
        buckets = np.concatenate(new_buckets)
        words = (
            np.searchsorted(vocab_hashes, batch_hashes).astype(np.int32)[codes]
            for batch_hashes, codes in encoded_batches
        )
        return cls(
            np.concatenate([vocab_hashes[:0], *words]),
            arrays.lengths_to_offsets(lengths),
            buckets[buckets[:, 0].argsort()],
        )


def find_redundant_stems(codes: np.ndarray, doc_freqs: np.ndarray) -> np.ndarray:
    """Return a mask of the stem buckets whose document frequency equals that of a longer stem or word.

    Such a stem adds no information and would only transfer that word's meaning to others that happen
    to share its prefix. ``codes`` holds the indices of each word's buckets, and ``doc_freqs`` holds
    the document frequency for each index, with 0 for ``NO_BUCKET``.
    """
    is_redundant = np.zeros(len(doc_freqs), bool)
    longer_codes = codes[:, 0]
    for stem_codes in codes.T[:0:-1]:
        is_redundant[stem_codes[doc_freqs[stem_codes] == doc_freqs[longer_codes]]] = (
            True
        )
        longer_codes = np.where(doc_freqs[stem_codes] > 0, stem_codes, longer_codes)
    return is_redundant


def _hash_to_buckets(words: Texts) -> np.ndarray:
    """Hash words and stems as sums of (position, byte) hashes, so one prefix sum covers all stems."""
    lengths = np.diff(words.offsets)
    positions = arrays.concat_ranges(np.ones_like(lengths), lengths)
    prefix_sums = np.append(
        np.uint64(0), arrays.mix64(256 * positions + words.data).cumsum()
    )
    char_starts = np.flatnonzero(np.append(words.data & 0xC0 != 0x80, True))
    first_char_indices = np.searchsorted(char_starts, words.offsets)[:, None]
    ends = np.column_stack(
        [
            words.offsets[1:],
            char_starts.take(first_char_indices[:-1] + STEM_LENGTHS, mode="clip"),
        ]
    )
    hashes = prefix_sums[ends] - prefix_sums[words.offsets[:-1], None]
    # Rehash whole words to distinguish them from identical stems of longer words.
    hashes[:, 0] = arrays.mix64(hashes[:, 0])
    buckets = (hashes >> (64 - HASH_BITS)).astype(np.int32)
    buckets[:, 1:][np.diff(first_char_indices, axis=0) < STEM_LENGTHS] = NO_BUCKET
    return buckets
