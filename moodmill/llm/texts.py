"""Represents a batch of texts and their words as one byte array, avoiding per-item Python objects."""

from __future__ import annotations

from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from moodmill.llm import arrays

# Regular expression for the word delimiter: ASCII whitespace.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
# Tables for ``Texts.translated``. Both lowercase A-Z; the second also maps ASCII punctuation to spaces.
LOWER_CASE_TABLE = bytes(range(256)).lower()
NORMALIZE_WORDS_TABLE = LOWER_CASE_TABLE.translate(
    bytes.maketrans(punctuation.encode(), b" " * len(punctuation))
)


def _binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Texts:
    """Concatenated byte strings: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Create a view of an Arrow string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def column(self) -> pa.Array:
        """Return the texts as an Arrow binary column."""
        return _binary_column(self.data, self.offsets).cast(pa.binary())

    def translated(self, table: bytes) -> Texts:
        """Return the texts with every byte mapped through a translation table."""
        return Texts(
            np.frombuffer(self.data.tobytes().translate(table), np.uint8), self.offsets
        )

    def stretches(self, starts: np.ndarray, lengths: np.ndarray) -> Texts:
        """Return copies of the given byte ranges, which may overlap."""
        return Texts(
            self.data[arrays.concat_ranges(starts, lengths)],
            arrays.lengths_to_offsets(lengths),
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Remove the given byte ranges, which must be sorted, disjoint and each within one text."""
        removed_bytes = arrays.lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return Texts(
            self.data[~arrays.covered(starts, ends, len(self.data))],
            self.offsets - removed_bytes,
        )

    def words(self) -> Words:
        """Split the texts into words on ASCII whitespace."""
        data = self.data
        return self._split((data != 0x20) & ((data < 0x09) | (data > 0x0D)))

    def lines(self) -> Words:
        """Split the texts into non-empty lines. Only a line feed terminates a line."""
        return self._split(self.data != 0x0A)

    def _split(self, token_mask: np.ndarray) -> Words:
        starts, ends = arrays.find_true_runs(token_mask, self.offsets)
        return Words(self.data, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """Tokenized texts: word ``j`` is ``data[starts[j]:ends[j]]``, and text ``i`` starts at word ``offsets[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def column(self) -> pa.Array:
        """Return all words as an Arrow binary column."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        words_and_gaps = _binary_column(self.data, boundaries)
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        codes, vocab = arrays.factorize(self.column())
        hashes = map(xxhash.xxh3_64_intdigest, vocab.to_numpy(zero_copy_only=False))
        return np.fromiter(hashes, np.uint64, len(vocab))[codes]

    def single_spaced(self) -> tuple[Texts, np.ndarray]:
        """Return all words as one space-separated text, and the byte offset of each word in it."""
        all_words = arrays.to_list_array(self.column(), np.array([0, len(self)]))
        joined = pc.binary_join(all_words, pa.scalar(b" ", pa.large_binary()))
        return Texts.of(joined), arrays.lengths_to_offsets(self.ends - self.starts + 1)

    def stretches(self, starts: np.ndarray, lengths: np.ndarray) -> Texts:
        """Return copies of the given non-empty word ranges, with words joined by single spaces."""
        joined, word_offsets = self.single_spaced()
        return joined.stretches(
            word_offsets[starts],
            word_offsets[starts + lengths] - word_offsets[starts] - 1,
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each shingle's first word index and length, and the offsets of each text's shingles.

        A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
        """
        n_words = np.diff(self.offsets)
        counts = np.maximum(n_words - width + 1, n_words > 0)
        lengths = np.repeat(np.minimum(n_words, width), counts)
        return (
            arrays.concat_ranges(self.offsets[:-1], counts),
            lengths,
            arrays.lengths_to_offsets(counts),
        )
