"""Tests for nearest-neighbour search and oversampling, checked against brute force on dense vectors."""

from collections import Counter

import numpy as np
import pytest

from moodmill.operators import rebalancing
from moodmill.operators.rebalancing import Rebalancer
from moodmill.operators.splitting import filter_labelled
from moodmill.plans import rebalancing as jobs
from moodmill.sources.outputs import OutputTable
from tests.points import pairwise_distances, make_examples_df

FEATURE_INDICES = range(12, 15)


def dense(rows):
    points = np.zeros((len(rows), 1 + max(row.feature_indices[-1] for row in rows)))
    for point, row in zip(points, rows):
        assert (
            row.feature_indices == sorted(set(row.feature_indices))
            and 0 not in row.feature_values
        )
        point[row.feature_indices] = row.feature_values
    return points


@pytest.fixture(scope="module")
def cloud():
    """Return labelled random points, a third of them identical, with an outlier, zero vector and singleton class."""
    rng = np.random.default_rng(1)
    points = np.hstack(
        [rng.poisson(0.3, (600, 12)), rng.integers(0, 25, (600, 3))]
    ).astype(float)
    points[::3], points[1], points[2] = points[0], 3e6, 0
    labels = rng.integers(0, 2, 600)
    labels[5] = 2
    return points, labels


def test_singleton_class_row_is_its_own_neighbour(spark, monkeypatch):
    monkeypatch.setattr(rebalancing, "_COPIES_PER_CHUNK", 4)
    points = np.arange(12.0 * 15).reshape(12, 15)
    rebalancer = Rebalancer(
        make_examples_df(spark, points, [2] + [0] * 11), FEATURE_INDICES
    )
    synthetic_rows = rebalancer.smote.filter("category = 2 AND copy_no > 0").collect()
    lineage = sorted(
        (row.base_id, row.copy_no, row.neighbour_id) for row in synthetic_rows
    )
    assert lineage == [(0, copy_no, 0) for copy_no in range(1, 11)]
    assert all((row.features.toArray() == points[0]).all() for row in synthetic_rows)

    class_sizes = {row[:2]: row[2:] for row in rebalancer.class_sizes().collect()}
    singleton_sizes = [class_sizes[method, 2] for method in rebalancing.METHODS]
    assert singleton_sizes == [(1, 6), (11, 11), (11, 11), (1, 1), (11, 11)]
    with pytest.raises(ValueError, match="unknown method"):
        rebalancer.rebalance("guessing")


def check_synthetic_rows(rows):
    """Assert that each synthetic row interpolates between its base row and a same-class neighbour.

    Return the original rows, their pairwise distances and the synthetic row count per base row index.
    """
    rows = sorted(rows, key=lambda row: (row.copy_no, row.base_id))
    originals = [row for row in rows if row.copy_no == 0]
    index_by_id = {row.base_id: i for i, row in enumerate(originals)}
    points = dense(rows)
    labels = np.array([row.category for row in originals])
    distances = pairwise_distances(points[: len(originals)])
    assert all(row.neighbour_id is None and row.gap is None for row in originals)
    synthetic_counts = Counter()
    for row, point in list(zip(rows, points))[len(originals) :]:
        base = index_by_id[row.base_id]
        neighbour = index_by_id[row.neighbour_id]
        synthetic_counts[base] += 1
        assert row.copy_no == synthetic_counts[base] and 0 <= row.gap < 1
        assert row.category == labels[base] == labels[neighbour]
        assert (
            distances[base, neighbour]
            <= 1.25 * np.sort(distances[base, labels == row.category])[4]
        )
        assert np.allclose(
            point, points[base] + row.gap * (points[neighbour] - points[base])
        )
    return originals, distances, synthetic_counts


def test_smote_balances_classes_and_enn_flags_rows_with_other_class_neighbours(
    spark, data_dir, tmp_path
):
    oversampled = sorted(jobs.smote_oversample(spark, data_dir).collect())
    originals, _, _ = check_synthetic_rows(oversampled)
    majority_size = max(Counter(row.category for row in originals).values())
    assert Counter(row.category for row in oversampled) == dict.fromkeys(
        [0, 1, 2], majority_size
    )

    enn_rows = sorted(jobs.smote_enn_resample(spark, data_dir, str(tmp_path)).collect())
    assert [row[:5] for row in enn_rows] == [row[:5] for row in oversampled]
    distances = pairwise_distances(dense(oversampled))
    index_by_key = {row[:2]: i for i, row in enumerate(enn_rows)}
    for row, row_distances in zip(enn_rows, distances):
        neighbour_indices = [index_by_key[tuple(key)] for key in row.nearest]
        assert (
            len(set(neighbour_indices)) == 3
            and (np.diff(row_distances[neighbour_indices]) >= -1e-6).all()
        )
        assert row_distances[neighbour_indices[-1]] <= 1.25 * np.sort(row_distances)[2]
        assert row.kept == all(
            enn_rows[i].category == row.category for i in neighbour_indices
        )
    written_rows = OutputTable(spark, tmp_path / "resampled_train").read().collect()
    assert sorted(row[:2] for row in written_rows) == [
        row[:2] for row in enn_rows if row.kept
    ]


def test_adasyn_oversamples_in_proportion_to_hardness(spark, data_dir):
    originals, distances, synthetic_counts = check_synthetic_rows(
        jobs.adasyn_oversample(spark, data_dir).collect()
    )
    class_sizes = Counter(row.category for row in originals)
    for i, row in enumerate(originals):
        shortfall = max(class_sizes.values()) - class_sizes[row.category]
        if shortfall == 0:
            assert row.hardness is None and synthetic_counts[i] == 0
            continue
        neighbour_indices = np.argsort(distances[i], kind="stable")[:5]
        assert row.hardness == sum(
            originals[other].category != row.category for other in neighbour_indices
        )
        total_hardness = sum(
            other.hardness for other in originals if other.category == row.category
        )
        assert synthetic_counts[i] == round(shortfall * row.hardness / total_hardness)


def test_neighbour_jobs_cover_every_labelled_train_row(spark, data_dir):
    enn_by_id = {
        row.comment_id: row for row in jobs.edited_neighbours(spark, data_dir).collect()
    }
    for row in enn_by_id.values():
        assert len(set(row.neighbour_ids) - {row.comment_id}) == 3
        assert row.kept == all(
            enn_by_id[neighbour_id].category == row.category
            for neighbour_id in row.neighbour_ids
        )
    pairs = sorted(jobs.class_neighbours(spark, data_dir).collect())
    assert [pair[:2] for pair in pairs] == [
        (key, rank) for key in sorted(enn_by_id) for rank in range(1, 6)
    ]
    assert pairs == sorted(
        pairs, key=lambda pair: (pair.comment_id, pair.distance, pair.neighbour_id)
    )
    assert all(enn_by_id[pair.neighbour_id].category == pair.category for pair in pairs)
