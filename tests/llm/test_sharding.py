"""Test resharding for min-cost flow optimality, lossless round trips and reuse of unchanged files."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from moodmill.llm.flow import min_cost_flow
from moodmill.llm.sharding import ShardManifest
from tests.llm import corpus
from tests.llm.corpus import generate_text

EXTRA_COLUMNS = (*corpus.CLASHING_COLUMNS, "to_shard", "_metadata", "slot")
SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        *((name, pa.string()) for name in ("text", *EXTRA_COLUMNS)),
    ]
)


def make_shards(spark, folder, rows_by_file, n_shards):
    folder.mkdir()
    for file_index, rows in enumerate(rows_by_file):
        table = pa.Table.from_pylist(
            [dict(zip(SCHEMA.names, (*row, *EXTRA_COLUMNS))) for row in rows], SCHEMA
        )
        pq.write_table(
            table, folder / f"part [{file_index}] 5%.parquet", row_group_size=100
        )
    return ShardManifest.adopt(spark, str(folder), n_shards)


def assert_shards_match_rows(manifest, rows):
    actual = manifest.read().collect()
    slots_by_shard = defaultdict(list)
    sizes = [0] * manifest.count
    assert Counter(row[:2] for row in actual) == Counter(rows)
    for row in actual:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += len((row.text or "").encode()) + 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert manifest.sizes().tolist() == sizes
    corpus.assert_clashing_columns_survive(actual)


@pytest.mark.parametrize("seed", range(30))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    supplies = rng.integers(0, 3, 3)
    capacities = rng.integers(2, 4, 3)
    costs = rng.integers(0, 9, (3, 3))
    sources = np.repeat(range(3), supplies)
    assignments = map(list, product(range(3), repeat=len(sources)))
    feasible = (
        sinks
        for sinks in assignments
        if all(sinks.count(i) <= capacities[i] for i in range(3))
    )
    flow = min_cost_flow(supplies, capacities, costs)
    assert (
        (flow >= 0).all()
        and (flow.sum(axis=1) == supplies).all()
        and (flow.sum(axis=0) <= capacities).all()
    )
    assert (flow * costs).sum() == min(
        costs[sources, sinks].sum() for sinks in feasible
    )


def test_reshard_moves_only_rows_exceeding_capacity(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id, 1 + doc_id % 20)) for doc_id in range(1500)]
    old = make_shards(
        spark, tmp_path / "old", [rows[:100], rows[100:1300], rows[1300:]], 3
    )
    capacities = old.equal_capacities(4)
    old.reshard(capacities, str(tmp_path / "new"))
    new = ShardManifest.load(spark, str(tmp_path / "new"))

    assert_shards_match_rows(new, rows)
    max_row_bytes = max(len(text) for _, text in rows) + 1
    assert np.abs(new.sizes() - capacities).max() <= max_row_bytes
    assert [file in new.files for file in old.files] == [True, False, True]
    before, after = (
        dict(manifest.read().select("doc_id", "shard").collect())
        for manifest in (old, new)
    )
    moved_bytes = sum(
        len(text) + 1 for doc_id, text in rows if before[doc_id] != after[doc_id]
    )
    assert abs(moved_bytes - (old.sizes()[1] - capacities[1])) <= max_row_bytes / 2

    assert new.reshard(new.sizes() + 1, str(tmp_path / "roomier")).files == new.files
    assert_shards_match_rows(
        new.reshard(new.equal_capacities(2), str(tmp_path / "fewer")), rows
    )
    with pytest.raises(ValueError, match="cannot take"):
        new.reshard([10, 10], str(tmp_path / "cramped"))


def test_reshard_preserves_edge_case_rows(spark, tmp_path):
    old = make_shards(spark, tmp_path / "old", [corpus.edge_case_rows(), []], 16)
    assert_shards_match_rows(
        old.reshard(old.equal_capacities(16), str(tmp_path / "new")),
        corpus.edge_case_rows(),
    )


def test_empty_input_produces_empty_shards(spark, tmp_path):
    old = make_shards(spark, tmp_path / "old", [[]], 4)
    assert (
        old.reshard(old.equal_capacities(2), str(tmp_path / "new"))
        .read()
        .select("shard", "slot")
        .collect()
        == []
    )
