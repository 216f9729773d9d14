"""Executor-side routines for training trees on sparse data: binning, histogram building and split finding.

Bins are numbered so that zero maps to bin 0, which is never stored: its statistics are the node totals minus
those of the other bins. The statistics are the row count, the weight sum and the weighted sum of each target.
Active nodes at each tree level are numbered from 1, and node 0 holds the inactive rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from types import SimpleNamespace

import numpy as np

# Gains below this threshold are floating-point noise.
_MIN_GAIN = 1e-15
# Approximate chunk size at which the working arrays still fit in a core's cache.
_ENTRIES_AT_A_TIME = 2**15


def lengths_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def compute_bin_thresholds(
    values: np.ndarray, num_rows: int, max_bins: int
) -> np.ndarray:
    """Compute thresholds from non-zero ``values``: all midpoints if they fit, else around zero and at quantiles."""
    distinct, counts = np.unique(
        np.append(values, [0.0] * (len(values) < num_rows)), return_counts=True
    )
    split_idx = np.arange(len(distinct) - 1)
    if len(split_idx) >= max_bins:
        zero_splits = split_idx[(distinct[:-1] == 0) | (distinct[1:] == 0)][
            : max_bins - 1
        ]
        ranks = np.linspace(0, counts.sum(), max_bins - len(zero_splits) + 1)[1:-1]
        split_idx = np.union1d(
            zero_splits, np.searchsorted(counts.cumsum(), ranks).clip(max=split_idx[-1])
        )
    return (distinct[split_idx] + distinct[split_idx + 1]) / 2


def binned(block: SimpleNamespace, cuts: SimpleNamespace) -> SimpleNamespace:
    """Bin a partition's feature values and return them in both CSR and CSC layout, with columns sorted by bin."""
    width = len(cuts.zero)
    rows = downcast_unsigned(np.arange(len(block.sizes))).repeat(block.sizes)
    features = block.places.astype(np.min_scalar_type(width))
    order = np.argsort(features, kind="stable")
    offsets = lengths_to_offsets(np.bincount(features, minlength=width))
    bins = np.zeros(len(features), cuts.bin_type)
    for feature in np.flatnonzero(np.diff(offsets)):
        idx, (start, end) = (
            order[offsets[feature] : offsets[feature + 1]],
            cuts.offsets[feature : feature + 2],
        )
        bins[idx] = (
            cuts.values[start:end].searchsorted(block.values[idx])
            + start
            - cuts.zero[feature]
        )
    mask = bins != 0
    order = np.lexsort([bins, features])
    order = order[mask[order]]
    return SimpleNamespace(
        number=block.number,
        category=block.category,
        weight=block.weight,
        by_row=(
            lengths_to_offsets(np.bincount(rows[mask], minlength=len(block.sizes))),
            features[mask],
            bins[mask],
        ),
        by_place=(
            lengths_to_offsets(np.bincount(features[mask], minlength=width)),
            rows[order],
            bins[order],
        ),
    )


def cell_sums(
    block: SimpleNamespace,
    nodes: np.ndarray,
    sample_counts: np.ndarray,
    stats: np.ndarray,
    subsets: tuple,
    reach: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-empty histogram cells (packed feature, node, bin keys) of the sampled features and their sums."""
    cells, group_ids, rows = _grouped(*_keyed_entries(block, nodes, subsets, reach))
    counts = sample_counts.take(rows).astype(float)
    return cells, np.array(
        [np.bincount(group_ids, stat.take(rows) * counts) for stat in stats], float
    )


def pack_counters(
    stats: np.ndarray, max_count: int
) -> tuple[np.ndarray, np.ndarray, int] | None:
    """Bit-pack 0/1 statistics into one integer per row. Return the packed values, shifts and field mask.

    Each field counts up to ``max_count``, and identical statistics share one. Return None if non-binary or over 64 bits.
    """
    if not ((stats == 0) | (stats == 1)).all():
        return None
    first_matches = [
        next(i for i, other in enumerate(stats) if np.array_equal(stat, other))
        for stat in stats
    ]
    (distinct, fields), bits = (
        np.unique(first_matches, return_inverse=True),
        max_count.bit_length(),
    )
    if len(distinct) * bits > 64:
        return None
    shifts = (fields * bits).astype(np.uint64)[:, None]
    return (
        (stats[distinct].astype(np.uint64) << shifts[distinct]).sum(axis=0),
        shifts,
        2**bits - 1,
    )


def cell_counts(
    block: SimpleNamespace,
    nodes: np.ndarray,
    sample_counts: np.ndarray,
    counters: tuple,
    subsets: tuple,
    reach: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute :func:`cell_sums` in a single pass over statistics packed by :func:`pack_counters`."""
    (packed, shifts, mask), (keys, is_first, rows) = counters, _sort_pairs(
        *_keyed_entries(block, nodes, subsets, reach)
    )
    starts = np.flatnonzero(is_first)
    sums = np.add.reduceat(packed.take(rows) * sample_counts.take(rows), starts)
    return keys.take(starts), (sums >> shifts & mask).astype(np.min_scalar_type(mask))


def cell_sums_by_node(
    block: SimpleNamespace,
    nodes: np.ndarray,
    sample_counts: np.ndarray,
    stats: np.ndarray,
    subsets: tuple,
    reach: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute :func:`cell_sums` grouped by node, for subsets that cover a large fraction of the features.

    Columns are already sorted by bin, so no further sort is needed after grouping entries by node.
    A statistic that is 1 in every row skips summation and uses each cell's entry count.
    """
    (offsets, row_ids, bins), (permutation, subset_starts, count, _) = (
        block.by_place,
        subsets,
    )
    width = len(permutation)
    stride = len(subset_starts) * 2 * reach
    positions = _invert_permutation(permutation)
    base_keys = (np.arange(width) * stride + reach).astype(
        np.min_scalar_type(-width * stride - 1)
    )
    subset_starts = subset_starts.astype(positions.dtype).take(nodes)
    cells = []
    sums = []
    stats = [(stat, (stat == 1).all()) for stat in stats * sample_counts]
    for start, end in _column_chunks(offsets):
        chunk = slice(offsets[start], offsets[end])
        sizes = np.diff(offsets[start : end + 1])
        rows = row_ids[chunk].astype(np.intp)
        node_ids = nodes.take(rows) * _in_feature_subset(
            positions[start:end].repeat(sizes) - subset_starts.take(rows), count, width
        )
        keys = (
            base_keys[start:end].repeat(sizes)
            + node_ids.astype(base_keys.dtype) * (2 * reach)
            + bins[chunk]
        )
        order = node_ids.argsort(kind="stable")[
            len(node_ids) - np.count_nonzero(node_ids) :
        ]
        rows, keys, is_first = (
            rows.take(order),
            keys.take(order),
            np.ones(len(order), bool),
        )
        np.not_equal(keys[1:], keys[:-1], out=is_first[1:])
        group_starts, group_ids = (
            np.flatnonzero(is_first),
            is_first.astype(np.intp).cumsum(),
        )
        cells.append(keys.take(group_starts))
        lengths = np.diff(group_starts, append=len(order))
        sums.append(
            [
                lengths if all_ones else np.bincount(group_ids, stat.take(rows))[1:]
                for stat, all_ones in stats
            ]
        )
    return np.concatenate(cells), np.hstack(sums, dtype=float)


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast to the smallest unsigned dtype (up to 32 bits) if lossless, e.g. for cell keys and unweighted sums."""
    if values.min(initial=0) >= 0 and (max_value := values.max(initial=0)) < 2**32:
        downcast = values.astype(np.min_scalar_type(int(max_value)))
        if (downcast == values).all():
            return downcast
    return values


def find_best_splits(
    cells: np.ndarray, sums: np.ndarray, totals: np.ndarray, reach: int, min_rows: int
) -> dict:
    """Find each node's best split by variance reduction, which equals Gini gain for one-hot class targets."""
    keys, is_first, order = _sort_pairs(cells, np.arange(len(cells)))
    cells = keys.compress(is_first)
    ranks = np.empty_like(order)
    ranks[order] = is_first.astype(np.intp).cumsum()
    cumsums = np.array(
        [np.bincount(ranks, stat, minlength=1).cumsum() for stat in sums], float
    )
    hist_ids = cells // (2 * reach)
    bins = cells - hist_ids * (2 * reach) - reach
    is_first = np.diff(hist_ids, prepend=-1) != 0
    offsets = np.append(np.flatnonzero(is_first), len(cells))

    # Below the root, most features occur in too few of a node's rows to meet the minimum leaf size.
    frequent = np.flatnonzero(np.diff(cumsums[0].take(offsets)) >= min_rows)
    starts = offsets.take(frequent)
    ends = offsets.take(frequent + 1)
    sizes = ends - starts
    idx = _concat_ranges(starts, sizes)
    nodes = (hist_ids.take(starts) % totals.shape[1]).repeat(sizes)

    # The side of the split that excludes zero spans from the candidate bin to the outer end of its histogram.
    is_positive = bins.take(idx) > 0
    low = np.where(is_positive, idx, starts.repeat(sizes))
    high = np.where(is_positive, ends.repeat(sizes), idx + 1)
    side_rows = cumsums[0].take(high) - cumsums[0].take(low)
    valid = np.flatnonzero(
        (side_rows >= min_rows) & (totals[0].take(nodes) - side_rows >= min_rows)
    )
    nodes = nodes.take(valid)
    low = low.take(valid)
    high = high.take(valid)
    side = cumsums.take(high, axis=1) - cumsums.take(low, axis=1)
    parent = totals.take(nodes, axis=1)
    other = parent - side
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = (
            side[1]
            * other[1]
            / parent[1] ** 2
            * ((side[2:] / side[1] - other[2:] / other[1]) ** 2).sum(axis=0)
        )
    candidates = np.flatnonzero(gains > _MIN_GAIN)
    best = candidates[highest(nodes[candidates], gains[candidates])]
    best_idx = idx[valid[best]]
    return {
        "node": nodes[best],
        "gain": gains[best],
        "place": hist_ids[best_idx] // totals.shape[1],
        "cut": np.where(
            bins[best_idx] > 0,
            np.where(is_first[best_idx], 0, bins[best_idx - 1].clip(0)),
            bins[best_idx],
        ),
        "left": np.where(bins[best_idx] > 0, other[:, best], side[:, best]).T,
    }


def highest(nodes: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """Return the argmax of ``gains`` per node, in ascending node order. Ties go to the first occurrence."""
    max_gains = np.zeros(nodes.max(initial=0) + 1)
    np.maximum.at(max_gains, nodes, gains)
    max_idx = np.flatnonzero(gains == max_gains[nodes])
    return max_idx[np.unique(nodes[max_idx], return_index=True)[1]]


def route_to_children(
    block: SimpleNamespace,
    nodes: np.ndarray,
    places: np.ndarray,
    cuts: np.ndarray,
    children: np.ndarray,
) -> np.ndarray:
    """Return each row's node at the next level. Rows whose bin exceeds the threshold go to the right child.

    Only split feature columns are read, and each is read once regardless of how many nodes split on it.
    """
    (offsets, rows, bins), nodes = block.by_place, nodes.astype(np.intp)
    split_features = np.array(sorted(set(places.tolist()) - {-1}), np.intp)
    starts = offsets.take(split_features)
    ends = offsets.take(split_features + 1)
    # Splits favour frequent features, so the columns are few and long. Copy each as a contiguous slice and
    # match entries to their row's split by feature rank, which usually fits in one byte.
    row_ids = np.concatenate(
        [
            rows[:0],
            *(rows[start:end] for start, end in zip(starts.tolist(), ends.tolist())),
        ]
    )
    ranks = np.arange(
        1, len(split_features) + 1, dtype=np.min_scalar_type(len(split_features))
    ).repeat(ends - starts)
    split_ranks = (
        split_features.searchsorted(places, "right").astype(ranks.dtype).take(nodes)
    )
    matches = np.flatnonzero(split_ranks.take(row_ids) == ranks)
    matched_rows = row_ids.take(matches)
    idx = matches + (ends - (ends - starts).cumsum()).take(ranks.take(matches) - 1)
    parents = nodes.take(matched_rows)
    next_nodes = np.where(cuts < 0, children[:, 1], children[:, 0]).take(nodes)
    next_nodes[matched_rows] = children.take(
        2 * parents + (bins.take(idx) > cuts.take(parents))
    )
    return next_nodes


def _keyed_entries(
    block: SimpleNamespace, nodes: np.ndarray, subsets: tuple, reach: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the histogram cell key and row index of each entry from :func:`_gather_entries`."""
    rows, features, bins = _gather_entries(block, nodes, *subsets)
    return (features.astype(np.int64) * len(subsets[1]) + nodes.take(rows)) * (
        2 * reach
    ) + bins + reach, rows


def _gather_entries(
    block: SimpleNamespace,
    nodes: np.ndarray,
    permutation: np.ndarray,
    subset_starts: np.ndarray,
    count: int,
    fractions: np.ndarray,
) -> list[np.ndarray]:
    """Return the row indices, feature indices and bins of the entries in each node's feature subset.

    A subset is a circular window of ``count`` features in ``permutation``; a start of -1 skips the node.
    Large nodes are scanned by column and small nodes by row, based on their ``fractions`` of all rows.
    """
    (row_offsets, features, row_bins), (col_offsets, rows, bins) = (
        block.by_row,
        block.by_place,
    )
    wrapped = np.concatenate([permutation, permutation[:count]])
    sizes = (col_offsets[1:] - col_offsets[:-1]).take(wrapped)
    offsets = lengths_to_offsets(sizes)
    is_large = offsets[subset_starts + count] - offsets[
        subset_starts
    ] < fractions * len(features)

    large_nodes = np.flatnonzero((subset_starts >= 0) & is_large)
    positions = (subset_starts[large_nodes, None] + np.arange(count)).ravel()
    sampled_features = wrapped.take(positions)
    sizes = sizes.take(positions)
    idx = _concat_ranges(col_offsets.take(sampled_features), sizes)
    node_ids = large_nodes.astype(nodes.dtype).repeat(
        sizes.reshape(-1, count).sum(axis=1)
    )
    matches = np.flatnonzero(nodes.take(rows.take(idx)) == node_ids)
    idx = idx.take(matches)
    from_columns = [
        rows.take(idx),
        sampled_features.astype(features.dtype).repeat(sizes).take(matches),
        bins.take(idx),
    ]

    is_small = (subset_starts >= 0) & ~is_large
    if not is_small.any():
        return from_columns
    small_node_rows = np.flatnonzero(is_small.take(nodes))
    starts = row_offsets.take(small_node_rows)
    sizes = row_offsets.take(small_node_rows + 1) - starts
    idx = _concat_ranges(starts, sizes)
    relative_pos = _invert_permutation(permutation).take(features.take(idx))
    relative_pos -= (
        subset_starts.astype(relative_pos.dtype)
        .take(nodes.take(small_node_rows))
        .repeat(sizes)
    )
    matches = np.flatnonzero(_in_feature_subset(relative_pos, count, len(permutation)))
    idx = idx.take(matches)
    from_rows = (
        small_node_rows.astype(rows.dtype).repeat(sizes).take(matches),
        features.take(idx),
        row_bins.take(idx),
    )
    return [np.concatenate(pair) for pair in zip(from_columns, from_rows)]


def _column_chunks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return (start, end) ranges that group whole columns into chunks for aggregation."""
    boundaries = offsets.searchsorted(np.arange(0, offsets[-1], _ENTRIES_AT_A_TIME))
    return pairwise(sorted({0, *boundaries.tolist(), len(offsets) - 1}))


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    positions = np.empty(len(permutation), np.min_scalar_type(-len(permutation) - 1))
    positions[permutation] = np.arange(len(permutation), dtype=positions.dtype)
    return positions


def _in_feature_subset(relative_pos: np.ndarray, count: int, width: int) -> np.ndarray:
    """Check whether positions relative to a subset's start fall in its circular window of ``count`` features."""
    return (relative_pos >= 0) & (relative_pos < count) | (relative_pos < count - width)


def _grouped(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, plus each pair's group ID and value in key order. Inputs must be non-negative."""
    keys, is_first, values = _sort_pairs(keys, values)
    return keys.compress(is_first), is_first.astype(np.intp).cumsum() - 1, values


def _sort_pairs(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort (key, value) pairs and return the keys, a mask of each key's first occurrence, and the values."""
    bits = int(values.max(initial=0)).bit_length()
    if int(keys.max(initial=0)).bit_length() + bits < 64:
        # Sorting packed pairs directly is several times faster than an argsort.
        pairs = np.sort(keys << bits | values)
        keys = pairs >> bits
        values = pairs & (2**bits - 1)
    else:
        order = np.lexsort([values, keys])
        keys, values = keys[order], values[order]
    is_first = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=is_first[1:])
    return keys, is_first, values


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    offsets = lengths_to_offsets(sizes)
    positions = np.repeat(starts - offsets[:-1], sizes)
    positions += np.arange(offsets[-1])
    return positions
