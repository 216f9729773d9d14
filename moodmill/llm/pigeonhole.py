"""Finds all 64-bit fingerprints within a Hamming distance, using the generalised pigeonhole principle.

Split the bits into parts and assign each a threshold of -1 or more. If the thresholds plus one sum
to the distance plus one, two fingerprints within the distance are within the threshold in some part.
Any such allocation finds every match, so each fingerprint uses the one expected to produce the
fewest candidates: it skips the parts in which its bits are common, and probes a larger radius in
the others. See Qin et al., "GPH: similarity search in Hamming space" (2018).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from moodmill.llm import arrays, batches, components
from moodmill.llm.batches import Batches
from moodmill.operators import layout

BITS = 64
MAX_TILE_SIDE = 512

# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 100
_MAX_HISTOGRAM_BITS = 13
_PAIRS_AT_ONCE = 2**19
_PROBES_AT_ONCE = 2**18
_VISITS_AT_ONCE = 2**16

type Part = Sequence[int]


def find_near_duplicate_edges(
    fingerprints_df: DataFrame,
    distance: int,
    store: layout.Store,
    max_tile_side: int = MAX_TILE_SIDE,
) -> DataFrame:
    """Return edges whose connected components are exactly the near-duplicate clusters of distinct ``bits`` values.

    Every fingerprint is indexed in one cell per part and probes the cells within its thresholds.
    Skewed cells are split into tiles, and each tile's matching pairs are reduced to one edge per fingerprint.
    """
    cooccurrence = batches.sum_count_vectors(
        fingerprints_df, _count_bit_pairs, (BITS + 1) ** 2
    ).reshape(BITS + 1, BITS + 1)
    count = int(cooccurrence[BITS, BITS])
    parts = partition_correlated_bits(
        cooccurrence[:BITS, :BITS] / max(count, 1), part_count(count, distance)
    )
    groups = [group for part in parts for group in _histogram_groups(part)]
    histograms = batches.sum_count_vectors(
        fingerprints_df,
        partial(_histograms, groups),
        len(groups) * 2**_MAX_HISTOGRAM_BITS,
    )
    frequencies = fingerprints_df.sparkSession.sparkContext.broadcast(
        histograms.reshape(len(groups), -1) / max(count, 1)
    )
    emit_entries = partial(_emit_cell_entries, parts, frequencies, count, distance)
    entries_df = store(
        fingerprints_df.mapInArrow(
            emit_entries, "cell long, bits long, is_probe boolean"
        )
    )
    verify = partial(_verify, distance)
    # A retried task may choose different edges. Materialise them so that output from two attempts cannot mix.
    return store(
        batches.map_groups(
            _tile_skewed_cells(entries_df, max_tile_side),
            "tile",
            verify,
            components.EDGE_SCHEMA,
            _VISITS_AT_ONCE,
        )
    )


def part_count(num_fingerprints: int, distance: int) -> int:
    """Return the number of parts with the lowest cost, assuming uniformly distributed fingerprints."""

    def estimate_cost(parts: int) -> float:
        width = BITS // parts
        num_probes = sum(
            _hamming_ball_sizes(width, distance)[len(allocation)]
            for allocation in np.array_split(range(distance + 1), parts)
        )
        return (
            parts + num_probes
        ) * _PROBE_COST + num_probes * num_fingerprints / 2**width

    return min(range(2, max(distance, 1) + 2), key=estimate_cost)


def partition_correlated_bits(cooccurrence: np.ndarray, count: int) -> list[Part]:
    """Partition the bits into parts of nearly equal size, given their pairwise co-occurrence rates.

    Putting correlated bits in one part concentrates the data skew where thresholds can avoid it.
    """
    means = cooccurrence.diagonal()
    std_devs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    affinity = np.abs(cooccurrence - np.outer(means, means)) / np.outer(
        std_devs, std_devs
    )
    np.fill_diagonal(affinity, 0)
    unassigned, parts = list(range(BITS)), []
    for size in map(len, np.array_split(unassigned, count)):
        part = [
            unassigned.pop(
                affinity[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(part) < size:
            part.append(
                unassigned.pop(affinity[np.ix_(unassigned, part)].sum(axis=1).argmax())
            )
        parts.append(part)
    return parts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds for each fingerprint, using dynamic programming over its parts.

    ``costs[fingerprint, part, threshold + 1]`` is given for thresholds from -1 to the distance.
    """
    num_fingerprints, num_parts, num_options = costs.shape
    min_costs, choices = costs[:, 0], []
    for part in range(1, num_parts):
        total_costs = np.full((num_fingerprints, num_options, num_options), np.inf)
        for option in range(num_options):
            total_costs[:, option:, option] = (
                min_costs[:, : num_options - option] + costs[:, part, option, None]
            )
        min_costs = total_costs.min(axis=2)
        choices.append(total_costs.argmin(axis=2))
    remaining = np.full(num_fingerprints, num_options - 1)
    allocated = []
    for choice in reversed(choices):
        allocated.append(choice[np.arange(num_fingerprints), remaining])
        remaining = remaining - allocated[-1]
    return np.column_stack([remaining, *reversed(allocated)]) - 1


def _hamming_ball_sizes(width: int, distance: int) -> np.ndarray:
    """Count the values of ``width`` bits within each threshold from -1 to the distance."""
    return np.cumsum([0.0, *(math.comb(width, flips) for flips in range(distance + 1))])


def _histogram_groups(part: Part) -> list[np.ndarray]:
    return np.array_split(part, math.ceil(len(part) / _MAX_HISTOGRAM_BITS))


def _unpack_bits(batch: pa.RecordBatch) -> np.ndarray:
    return np.unpackbits(
        batch["bits"].to_numpy().view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def _project_bits(bits: np.ndarray, part: Part) -> np.ndarray:
    return bits[:, part] @ (1 << np.arange(len(part)))


def _count_bit_pairs(batch: pa.RecordBatch) -> np.ndarray:
    """Count co-occurrences for each pair of bits. An extra bit that is always set gives the row count."""
    bits = np.column_stack([_unpack_bits(batch), np.ones(len(batch))])
    return (bits.T @ bits).astype(np.int64).ravel()


def _histograms(groups: Sequence[Part], batch: pa.RecordBatch) -> np.ndarray:
    bits = _unpack_bits(batch)
    return np.concatenate(
        [
            np.bincount(_project_bits(bits, group), minlength=2**_MAX_HISTOGRAM_BITS)
            for group in groups
        ]
    )


def _fractions_by_distance(shares: np.ndarray, distance: int) -> np.ndarray:
    """Return the fraction of fingerprints at each distance from each value of a bit group."""
    table = np.zeros((len(shares), distance + 1))
    table[:, 0] = shares
    for bit in range(_MAX_HISTOGRAM_BITS):
        table[:, 1:] += table[np.arange(len(shares)) ^ (1 << bit), :-1]
    return table


def _estimate_selectivity(
    bits: np.ndarray, part: Part, tables: Iterator[np.ndarray]
) -> np.ndarray:
    """Estimate the fraction of fingerprints within each threshold, assuming a part's groups are independent."""
    pmf, *other_pmfs = (
        next(tables)[_project_bits(bits, group)] for group in _histogram_groups(part)
    )
    for other_pmf in other_pmfs:
        convolved = [
            (pmf[:, : flips + 1] * other_pmf[:, flips::-1]).sum(axis=1)
            for flips in range(other_pmf.shape[1])
        ]
        pmf = np.column_stack(convolved)
    return np.pad(pmf.cumsum(axis=1), ((0, 0), (1, 0)))


def _emit_cell_entries(
    parts: Sequence[Part], shares: Broadcast, count: int, distance: int, stream: Batches
) -> Batches:
    """Emit a row for each cell that a fingerprint is indexed in, and for each cell that it probes."""
    tables = [_fractions_by_distance(group, distance) for group in shares.value]
    probe_counts = np.array(
        [_hamming_ball_sizes(len(part), distance) for part in parts]
    )
    for batch in filter(len, stream):
        values, bits, table_iter = (
            batch["bits"].to_numpy(),
            _unpack_bits(batch),
            iter(tables),
        )
        candidate_counts = count * np.stack(
            [_estimate_selectivity(bits, part, table_iter) for part in parts], axis=1
        )
        thresholds = allocate_thresholds(candidate_counts + _PROBE_COST * probe_counts)
        for part_index, part in enumerate(parts):
            cells = _project_bits(bits, part) | (part_index << BITS // 2)
            yield _build_cell_batch(cells, values, is_probe=False)
            for flips in range(thresholds[:, part_index].max() + 1):
                masks = np.array(
                    [
                        sum(1 << bit for bit in flipped_bits)
                        for flipped_bits in combinations(range(len(part)), flips)
                    ]
                )
                probe_rows = np.flatnonzero(thresholds[:, part_index] >= flips)
                for rows in np.array_split(
                    probe_rows,
                    math.ceil(len(probe_rows) * len(masks) / _PROBES_AT_ONCE),
                ):
                    yield _build_cell_batch(
                        (cells[rows, None] ^ masks).ravel(),
                        values[rows].repeat(len(masks)),
                        is_probe=True,
                    )


def _build_cell_batch(
    cells: np.ndarray, values: np.ndarray, is_probe: bool
) -> pa.RecordBatch:
    return pa.record_batch(
        {"cell": cells, "bits": values, "is_probe": np.full(len(cells), is_probe)}
    )


def _tile_skewed_cells(visits: DataFrame, side: int) -> DataFrame:
    """Salt each skewed cell into a grid of tiles, replicating probes across a row and indexed values down a column."""
    grid_sizes_df = visits.groupBy("cell").agg(
        ceil(count_if("is_probe") / side).alias("rows"),
        ceil(count_if(~col("is_probe")) / side).alias("columns"),
    )
    skewed_df = layout.broadcast_if_small(
        grid_sizes_df.filter(greatest("rows", "columns") > 1)
    )
    rows, columns = (greatest(name, lit(1)) for name in ("rows", "columns"))
    salt = pmod(xxhash64("bits"), when(col("is_probe"), rows).otherwise(columns))
    replica_ids = sequence(
        lit(0).cast("long"), when(col("is_probe"), columns).otherwise(rows) - 1
    )
    replicated_df = visits.join(skewed_df, "cell", "left").withColumns(
        {"own": salt, "other": explode(replica_ids)}
    )
    tile = when(col("is_probe"), xxhash64("cell", "own", "other")).otherwise(
        xxhash64("cell", "other", "own")
    )
    return replicated_df.select(tile.alias("tile"), "bits", "is_probe")


def _verify(distance: int, visits: pa.RecordBatch) -> Batches:
    tiles = visits["tile"].to_numpy()
    values = visits["bits"].to_numpy()
    is_probe = visits["is_probe"].to_numpy(zero_copy_only=False)
    probes = values[is_probe]
    indexed = values[~is_probe]
    starts = np.searchsorted(tiles[~is_probe], tiles[is_probe])
    counts = np.searchsorted(tiles[~is_probe], tiles[is_probe], "right") - starts
    for chunk in arrays.slices_by_size(counts, _PAIRS_AT_ONCE):
        probe = probes[chunk].repeat(counts[chunk])
        candidate = indexed[arrays.concat_ranges(starts[chunk], counts[chunk])]
        is_match = (
            np.bitwise_count((probe ^ candidate).view(np.uint64)) <= distance
        ) & (candidate < probe)
        yield components.to_star_edges(probe[is_match], candidate[is_match])
