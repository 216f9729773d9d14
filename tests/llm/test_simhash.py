"""Test SimHash fingerprints, near-duplicate edges and groups against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
import xxhash

from moodmill.llm import components, pigeonhole
from moodmill.llm.simhash import SimHash
from moodmill.operators import layout
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text, words


def fingerprint(text):
    tokens = [word.encode().lower() for word in words(text)]
    shingles = [
        tokens[start : start + 4] for start in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def group_fingerprints(fingerprints, max_distance):
    groups = []
    for value in set(fingerprints):
        adjacent = [
            group
            for group in groups
            if any(
                ((value ^ other) % 2**64).bit_count() <= max_distance for other in group
            )
        ]
        groups = [group for group in groups if group not in adjacent] + [
            {value}.union(*adjacent)
        ]
    return {value: group for group in groups for value in group}


@pytest.fixture(scope="module")
def rows():
    """Build rows with incrementally edited texts, duplicates, tied SimHash bit votes and unrelated texts."""
    rng = random.Random(3)
    tokens = words(generate_text("base", 400))
    texts = []
    for edit in range(60):
        tokens[rng.randrange(len(tokens))] = f"edit{edit}"
        texts.append(" ".join(tokens))
    texts += [generate_text("copy", 30), generate_text("copy", 30).upper()] * 25 + [
        "one two three four five",
        "É",
        "é",
    ]
    texts += [generate_text(seed, 50) for seed in range(30)]
    rng.shuffle(texts)
    return [*enumerate(texts), *corpus.edge_case_rows(), (None, "only this row")]


def test_near_duplicate_groups_match_brute_force(spark, rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    groups = group_fingerprints(fingerprints, 4)
    doc_fingerprints = [
        (doc_id, value) for (doc_id, _), value in zip(rows, fingerprints)
    ]
    min_doc_ids = {
        value: min(
            (i for i, other in doc_fingerprints if other in group and i is not None),
            default=None,
        )
        for value, group in groups.items()
    }
    docs = corpus.with_clashing_columns(documents(spark, rows))
    assert max(map(len, groups.values())) > 10
    assert Counter(SimHash().groups(docs).collect()) == Counter(
        (i, f"{value:016x}", min_doc_ids[value]) for i, value in doc_fingerprints
    )

    deduped_rows = SimHash().drop_near_copies(docs).collect()
    assert Counter(row.doc_id for row in deduped_rows) == Counter(
        min_doc_ids[value] for value in set(map(min, groups.values()))
    )
    assert list(deduped_rows[0].asDict()) == docs.columns
    corpus.assert_clashing_columns_survive(deduped_rows)


def test_empty_input_produces_no_groups(spark):
    assert SimHash().groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("parts", [2, 3, 5])
def test_bit_partitioning_and_tiling_preserve_connected_components(
    spark, parts, monkeypatch
):
    monkeypatch.setattr(pigeonhole, "part_count", lambda *_: parts)
    rng = random.Random(parts)

    def flip_bits(value, count, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, count))

    centres = [rng.getrandbits(64) for _ in range(120)]
    values = centres + [
        flip_bits(centre, 4 + i % 2) for i, centre in enumerate(centres)
    ]
    values += [
        flip_bits(centres[0], rng.randint(3, 10), range(30, 64)) for _ in range(700)
    ]
    values = np.array(sorted(set(values)), np.uint64).view(np.int64).tolist()
    with layout.scratch_tables(spark) as store:
        edges_df = pigeonhole.find_near_duplicate_edges(
            layout.create_local_df(spark, zip(values), "bits long"),
            4,
            store,
            max_tile_side=40,
        )
        actual = dict(components.connected_components(edges_df, store).collect())
    assert actual == {
        value: min(group)
        for value, group in group_fingerprints(values, 4).items()
        if value != min(group)
    }


def test_allocated_thresholds_cover_distance_at_minimum_cost():
    costs = np.random.default_rng(0).exponential(size=(50, 3, 6)).cumsum(axis=2)
    for part_costs, thresholds in zip(costs, pigeonhole.allocate_thresholds(costs)):
        feasible_costs = [
            part_costs[range(3), allocation].sum()
            for allocation in product(range(6), repeat=3)
            if sum(allocation) == 5
        ]
        assert (thresholds + 1).sum() == 5
        assert part_costs[range(3), thresholds + 1].sum() == pytest.approx(
            min(feasible_costs)
        )


def test_correlated_bits_are_assigned_to_same_partition():
    bits = np.random.default_rng(1).integers(0, 2, (4000, 64))
    bits[:, [9, 33, 60]] = bits[:, [2]]
    parts = pigeonhole.partition_correlated_bits(bits.T @ bits / len(bits), 5)
    assert sorted(bit for part in parts for bit in part) == list(range(64))
    assert any({2, 9, 33, 60} <= set(part) for part in parts)


def test_part_count_decreases_with_corpus_size():
    assert [
        pigeonhole.part_count(size, 4) for size in (0, 10**5, 10**8, 10**11)
    ] == [5, 5, 3, 2]


def test_connected_components_resolves_path_and_star_graphs_across_partitions(spark):
    path_nodes = random.Random(4).sample(range(1000), 300)
    edges = [(max(pair), min(pair)) for pair in zip(path_nodes, path_nodes[1:])] + [
        (9999, leaf) for leaf in range(2000, 2300)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    edges_df = layout.create_local_df(session, edges, components.EDGE_SCHEMA)
    with layout.scratch_tables(session) as store:
        actual = components.connected_components(edges_df, store).collect()
    assert Counter(parent for _, parent in actual) == {min(path_nodes): 299, 2000: 300}
