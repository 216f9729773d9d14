"""Term extraction, counting and weighting, vectorized over Arrow batches.

Spark interprets array expressions one element at a time, which is several times slower.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sentinel term, counted once per comment to give the document count. Real tokens are never empty.
EVERY_COMMENT = ""

# Terms use many times the memory of their source texts, so large batches are processed in chunks.
_BYTES_AT_A_TIME = 2**21

_WORD_BYTES = bytes(
    byte if bytes([byte]).isalnum() or byte == ord("_") else ord(" ")
    for byte in range(256)
)


def partial_counts(
    ngram_range: tuple[int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the partial ``total_count`` and ``doc_count`` per ``term`` for each chunk of texts."""
    for batch in batches:
        texts = batch[0].drop_null()
        for chunk in _chunk_slices(texts):
            rows, terms = _extract_ngrams(texts[chunk], ngram_range)
            encoded_terms = terms.dictionary_encode()
            packed_keys = np.sort(rows << 32 | encoded_terms.indices.to_numpy())
            term_ids = packed_keys.astype(np.int32)
            num_docs = chunk.stop - chunk.start
            yield pa.record_batch(
                {
                    "term": pa.concat_arrays(
                        [
                            encoded_terms.dictionary.cast(pa.string()),
                            pa.array([EVERY_COMMENT]),
                        ]
                    ),
                    "total_count": np.append(np.bincount(term_ids), num_docs),
                    "doc_count": np.append(
                        np.bincount(term_ids[np.diff(packed_keys, prepend=-1) != 0]),
                        num_docs,
                    ),
                }
            )


def build_feature_vectors(
    vocabulary: pa.Array,
    idf: np.ndarray | None,
    ngram_range: tuple[int, int],
    texts: pa.Array,
    measures: np.ndarray,
) -> pa.StructArray:
    """Build sparse vectors of term counts (L2-normalized TF-IDF if ``idf`` is given) followed by ``measures``."""
    key_chunks = [np.zeros(0, np.int64)]
    for chunk in _chunk_slices(texts):
        rows, terms = _extract_ngrams(texts[chunk], ngram_range)
        term_ids = pc.index_in(terms, value_set=vocabulary).fill_null(-1).to_numpy()
        key_chunks.append(((rows + chunk.start) << 32 | term_ids)[term_ids >= 0])
    packed_keys, counts = np.unique(np.concatenate(key_chunks), return_counts=True)
    rows = packed_keys >> 32
    term_ids = packed_keys.astype(np.int32)
    values = counts.astype(float)
    if idf is not None:
        values *= idf.take(term_ids)
        values /= np.sqrt(np.bincount(rows, values * values)).take(rows)

    measure_rows, measure_cols = measures.nonzero()
    row_ends = rows.searchsorted(measure_rows, side="right")
    row_bounds = np.arange(len(texts) + 1)
    offsets = rows.searchsorted(row_bounds) + measure_rows.searchsorted(row_bounds)
    vector_fields = {
        "type": np.zeros(len(texts), np.int8),
        "size": np.full(len(texts), len(vocabulary) + measures.shape[1], np.int32),
        "indices": pa.ListArray.from_arrays(
            offsets, np.insert(term_ids, row_ends, len(vocabulary) + measure_cols)
        ),
        "values": pa.ListArray.from_arrays(
            offsets, np.insert(values, row_ends, measures[measure_rows, measure_cols])
        ),
    }
    return pa.record_batch(vector_fields).to_struct_array()


def _chunk_slices(texts: pa.Array) -> list[slice]:
    cumulative_bytes = pc.binary_length(texts).fill_null(0).to_numpy().cumsum()
    chunk_starts = np.flatnonzero(
        np.diff(cumulative_bytes // _BYTES_AT_A_TIME, prepend=-1)
    )
    return [slice(*bounds) for bounds in pairwise([*chunk_starts.tolist(), len(texts)])]


def _extract_ngrams(
    texts: pa.Array, ngram_range: tuple[int, int]
) -> tuple[np.ndarray, pa.Array]:
    """Return each n-gram's row index and text. Tokens are runs of two or more ASCII letters, digits or underscores."""
    # A slice shares its parent batch's buffers; concatenating copies out only the slice's bytes.
    texts = pa.concat_arrays([texts.fill_null("")]).cast(pa.large_string())
    _, offsets, data_buffer = texts.buffers()
    cleaned_buffer = pa.py_buffer(bytes(data_buffer or b"").translate(_WORD_BYTES))
    words = pc.ascii_split_whitespace(
        pa.LargeStringArray.from_buffers(len(texts), offsets, cleaned_buffer)
    )
    is_token = pc.greater(pc.binary_length(words.flatten()), 1)
    tokens = words.flatten().filter(is_token)
    token_rows = words.value_parent_indices().filter(is_token).to_numpy()

    rows = []
    terms = []
    separator = pa.scalar(" ", tokens.type)
    for n in range(ngram_range[0], ngram_range[1] + 1):
        num_ngrams = max(len(tokens) - n + 1, 0)
        is_same_row = token_rows[:num_ngrams] == token_rows[n - 1 :]
        ngrams = pc.binary_join_element_wise(
            *(tokens.slice(shift, num_ngrams) for shift in range(n)), separator
        )
        rows.append(token_rows[:num_ngrams][is_same_row])
        terms.append(ngrams.filter(is_same_row))
    return np.concatenate(rows, dtype=np.int64), pa.concat_arrays(terms)
