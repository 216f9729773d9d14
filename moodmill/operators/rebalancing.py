"""Five methods for handling class imbalance in training data."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from functools import partial, reduce, wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    bround,
    coalesce,
    col,
    count,
    explode,
    forall,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from moodmill.functions import draws, labels, vectors
from moodmill.operators import interpolation, layout, splitting
from moodmill.operators.neighbours import NeighbourSearch

METHODS = ("class_weights", "oversampling", "adasyn", "undersampling", "smote_enn")

# Number of candidate neighbours for interpolation, and number that must share a row's class for ENN to keep it.
SYNTHESIS_NEIGHBOURS = 5
EDITING_NEIGHBOURS = 3

_COPIES_PER_CHUNK = 10_000


def class_weights(examples: DataFrame) -> DataFrame:
    """Return each class's row count and the ``weight`` that gives all classes the same total weight."""
    sizes = _class_totals(examples, lit(1))
    records = (
        (code, size, sum(sizes.values()) / (len(sizes) * size))
        for code, size in sizes.items()
    )
    return layout.create_local_df(
        examples.sparkSession, records, "category int, num_rows bigint, weight double"
    )


def with_class_weights(examples: DataFrame) -> DataFrame:
    """Add each example's class ``weight`` by broadcasting a lookup table of at most three rows."""
    return examples.join(
        broadcast(class_weights(examples).drop("num_rows")), "category"
    )


def undersample(examples: DataFrame, seed: int = 42) -> DataFrame:
    """Randomly undersample every class to the size of the smallest, without replacement."""
    minority_size = min(_class_totals(examples, lit(1)).values(), default=0)
    sort_key = draws.random_sort_key(seed, "undersample", "comment_id")
    flagged = splitting.mark_quotas(
        examples, "category", sort_key, {"_stays": lambda _: lit(minority_size)}
    )
    return flagged.filter("_stays").drop("_stays")


def edited_nearest_neighbours(
    df: DataFrame, key: Sequence[str], search: NeighbourSearch
) -> DataFrame:
    """Find each row's three nearest ``neighbours`` of any class and flag it as ``kept`` if all share its class."""
    nearest = search.nearest(df, key, EDITING_NEIGHBOURS, same_class=False)
    all_same_class = forall(
        "neighbours", lambda neighbour: neighbour["category"] == col("category")
    )
    return nearest.withColumn("kept", all_same_class)


def _locked_cached_property(compute: Callable) -> property:
    """Create a thread-safe cached property. The first thread computes the value while others block."""

    @wraps(compute)
    def getter(self: Rebalancer):
        with self._locks.setdefault(compute, threading.Lock()):
            if compute not in self._results:
                self._results[compute] = compute(self)
            return self._results[compute]

    return property(getter)


class Rebalancer:
    """Rebalances a set of examples, reusing neighbour searches across methods where possible.

    Examples have a unique ``comment_id``, a ``category`` and ``features``. ``axes`` are the indices
    of the features that vary most. An oversampled row is identified by its ``base_id`` and
    ``copy_no``: copy 0 is the original example, and every other copy is interpolated a fraction
    ``gap`` of the way from it to the example ``neighbour_id``.
    """

    def __init__(self, examples: DataFrame, axes: Sequence[int], seed: int = 42):
        self._examples = layout.materialize(
            examples.select("comment_id", "category", "features")
        )
        self._search = NeighbourSearch(axes, seed=seed)
        self._seed = seed
        self._locks, self._results = {}, {}

    def rebalance(self, method: str) -> DataFrame:
        """Return the training rows produced by one of the :data:`METHODS`."""
        if method == "class_weights":
            return with_class_weights(self._examples)
        if method == "undersampling":
            return undersample(self._examples, self._seed)
        if method == "oversampling":
            resampled = self.smote
        elif method == "adasyn":
            resampled = self.adasyn
        elif method == "smote_enn":
            resampled = self.smote_enn.filter("kept")
        else:
            raise ValueError(
                f"unknown method {method!r}; choose one of {', '.join(METHODS)}"
            )
        return resampled.select(
            col("base_id").alias("comment_id"), "copy_no", "category", "features"
        )

    def class_sizes(self) -> DataFrame:
        """Return ``num_rows`` and ``total_weight`` after rebalancing, per method and class."""
        rebalanced = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            (
                self.rebalance(method).withColumn("imbalance_method", lit(method))
                for method in METHODS
            ),
        )
        return rebalanced.groupBy("imbalance_method", "category").agg(
            count("*").alias("num_rows"),
            F.sum(coalesce("weight", lit(1.0))).alias("total_weight"),
        )

    @_locked_cached_property
    def class_neighbours(self) -> DataFrame:
        """The five nearest same-class ``neighbours`` of each example in a minority class."""
        bases = self._examples.filter(self._shortfall > 0)
        return self._search.nearest(
            bases, ["comment_id"], SYNTHESIS_NEIGHBOURS, same_class=True
        )

    @_locked_cached_property
    def smote(self) -> DataFrame:
        """SMOTE (Chawla et al., 2002): oversample every class to the majority size from random base examples."""
        samples = reduce(
            DataFrame.union, map(self._pick_bases, labels.CATEGORIES.values())
        )
        quotas = samples.groupBy("category", "number").agg(count("*").alias("wanted"))
        bases = layout.with_row_number(
            self._examples.drop("features"), "category", ["comment_id"], "number"
        )
        return layout.materialize(
            self._with_synthetic(bases.join(quotas, ["category", "number"]))
        )

    @_locked_cached_property
    def adasyn(self) -> DataFrame:
        """ADASYN (He et al., 2008): oversample base examples in proportion to their ``hardness``.

        Hardness is the number of an example's five nearest neighbours that belong to another class.
        It is null for a majority class, which is not oversampled.
        """
        shortfall = self._shortfall
        nearest = self._search.nearest(
            self._examples,
            ["comment_id"],
            SYNTHESIS_NEIGHBOURS,
            same_class=False,
            seekers=shortfall > 0,
        )
        other_class_neighbours = F.filter(
            "neighbours", lambda neighbour: neighbour["category"] != col("category")
        )
        hardness = nearest.select(
            "comment_id", "category", F.size(other_class_neighbours).alias("hardness")
        )
        total_hardness = labels.translate(
            col("category"), _class_totals(hardness, col("hardness"))
        )
        num_synthetic = bround(
            try_divide(shortfall.cast("bigint") * col("hardness"), total_hardness)
        )
        resampled = self._with_synthetic(
            hardness.withColumn("wanted", num_synthetic.cast("bigint"))
        )
        hardness_by_base = hardness.select(
            col("comment_id").alias("base_id"), "hardness"
        )
        return layout.materialize(resampled).join(hardness_by_base, "base_id", "left")

    @_locked_cached_property
    def smote_enn(self) -> DataFrame:
        """The :attr:`smote` rows with the ``kept`` flag from :func:`edited_nearest_neighbours`."""
        key = ["base_id", "copy_no"]
        enn_flags = edited_nearest_neighbours(self.smote, key, self._search)
        return self.smote.join(enn_flags.drop("category"), key)

    @_locked_cached_property
    def _sizes(self) -> dict[int, int]:
        return _class_totals(self._examples, lit(1))

    @property
    def _shortfalls(self) -> dict[int, int]:
        return {
            code: max(self._sizes.values()) - size for code, size in self._sizes.items()
        }

    @property
    def _shortfall(self) -> Column:
        return labels.translate(col("category"), self._shortfalls)

    def _pick_bases(self, code: int) -> DataFrame:
        """Sample a base row ``number`` from the class, with replacement, for each synthetic row it needs."""
        base_index = draws.random_index(
            lit(self._sizes.get(code, 1)), self._seed, f"base of {code}", "id"
        )
        sample_ids = self._examples.sparkSession.range(self._shortfalls.get(code, 0))
        return sample_ids.select(
            lit(code).alias("category"), base_index.alias("number")
        )

    def _recipes(self, quotas: DataFrame) -> DataFrame:
        """Sample a neighbour and interpolation gap for each of the ``wanted`` synthetic rows per ``comment_id``."""
        neighbour_ids = col("neighbours.key.comment_id")
        candidate_ids = col("partners")
        bases = (
            quotas.filter(col("wanted") > 0)
            .join(self.class_neighbours, "comment_id")
            .select(
                col("comment_id").alias("base_id"),
                "wanted",
                when(F.size(neighbour_ids) > 0, neighbour_ids)
                .otherwise(array("comment_id"))
                .alias("partners"),
            )
        )
        neighbour_index = draws.random_index(
            F.size(candidate_ids), self._seed, "partner", "base_id", "copy_no"
        )
        return _replicate_rows(bases).select(
            "base_id",
            "copy_no",
            candidate_ids[neighbour_index.cast("int")].alias("neighbour_id"),
            draws.random_fraction(self._seed, "gap", "base_id", "copy_no").alias("gap"),
        )

    def _with_synthetic(self, quotas: DataFrame) -> DataFrame:
        """Return all original examples plus the synthetic rows specified by ``quotas``."""
        originals = self._examples.withColumnRenamed("comment_id", "base_id")
        neighbour_features = self._examples.select("comment_id", "features").toDF(
            "neighbour_id", "end"
        )
        pairs = (
            self._recipes(quotas)
            .join(neighbour_features, "neighbour_id")
            .join(originals, "base_id")
        )
        metadata_cols = ("base_id", "copy_no", "category", "neighbour_id", "gap")
        synthetic = pairs.select(
            *metadata_cols,
            vectors.size(col("features")).alias("size"),
            struct(*vectors.as_arrays()).alias("start"),
            struct(*vectors.as_arrays("end")).alias("end"),
        ).mapInArrow(
            interpolation.between_ends, pairs.select(*metadata_cols, "features").schema
        )
        return synthetic.unionByName(
            originals.withColumn("copy_no", lit(0)), allowMissingColumns=True
        )


def _replicate_rows(bases: DataFrame) -> DataFrame:
    """Replicate each base row ``wanted`` times with ``copy_no`` from 1, in chunks to avoid task skew."""
    chunk_start = col("first")
    num_copies = col("wanted")
    chunk_end = least(chunk_start + (_COPIES_PER_CHUNK - 1), num_copies)
    return (
        bases.withColumn(
            "first", explode(sequence(lit(1), num_copies, lit(_COPIES_PER_CHUNK)))
        )
        .repartition(
            layout.shuffle_partition_count(bases.sparkSession), "base_id", "first"
        )
        .withColumn(
            "copy_no", explode(sequence(chunk_start.cast("int"), chunk_end.cast("int")))
        )
    )


def _class_totals(examples: DataFrame, value: Column) -> dict[int, int]:
    """Sum ``value`` for each of the three known classes, omitting those with no rows."""
    labelled = examples.filter(col("category").isin(*labels.CATEGORIES.values()))
    return dict(
        labelled.groupBy("category").agg(coalesce(F.sum(value), lit(0))).collect()
    )
