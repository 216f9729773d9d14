"""Pairwise model agreement on shared examples, and which model is correct when they disagree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bit_or,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from moodmill.operators import layout

# Approximate number of runs per tile (salt bucket) within one block of examples.
RUNS_PER_TILE = 128


def model_agreement(
    predictions: DataFrame, runs_per_tile: int = RUNS_PER_TILE
) -> DataFrame:
    """Return agreement metrics for each pair of runs with at least one predicted example in common.

    To avoid a row-level self-join, each run's predictions are packed into bitmasks over blocks of 64
    example ids, which also deduplicates them, and runs are compared block by block. Skewed blocks
    covered by many runs are salted into tiles to spread their comparisons across tasks.
    """
    masks = layout.materialize(_build_prediction_masks(predictions))
    tile_counts = masks.groupBy("block").agg(
        ceil(count("*") / runs_per_tile).alias("tiles")
    )
    skewed_blocks = layout.broadcast_if_small(tile_counts.filter(col("tiles") > 1))
    tiled_masks = masks.join(skewed_blocks, "block", "left").fillna({"tiles": 1})
    hashed_tile = pmod(xxhash64("run_id"), col("tiles"))
    all_tiles = explode(sequence(lit(0), col("tiles") - 1))

    def build_join_side(alias: str, tile: Column) -> DataFrame:
        run = struct("run_id", "covered", "right", "by_code").alias(alias)
        salted_df = tiled_masks.select("block", tile.alias("tile"), run)
        return salted_df.repartition(
            layout.shuffle_partition_count(predictions.sparkSession), "block", "tile"
        )

    def count_set_bits(mask: Column) -> Column:
        return F.sum(bit_count(mask))

    shared_mask = col("a.covered").bitwiseAND(col("b.covered"))
    agreement_mask = aggregate(
        map_values(
            map_zip_with("a.by_code", "b.by_code", lambda _, a, b: a.bitwiseAND(b))
        ),
        lit(0).cast("bigint"),
        lambda acc, mask: coalesce(acc.bitwiseOR(mask), acc),
    )

    def count_exclusively_correct(side: str, other_side: str) -> Column:
        mask = col(f"{side}.right").bitwiseAND(bitwise_not(f"{other_side}.right"))
        return count_set_bits(shared_mask.bitwiseAND(mask)).alias(f"only_{side}_right")

    return (
        build_join_side("a", hashed_tile)
        .join(build_join_side("b", all_tiles), ["block", "tile"])
        .filter((col("a.run_id") < col("b.run_id")) & (shared_mask != 0))
        .groupBy(col("a.run_id").alias("run_a"), col("b.run_id").alias("run_b"))
        .agg(
            count_set_bits(shared_mask).alias("num_shared"),
            (count_set_bits(shared_mask) - count_set_bits(agreement_mask)).alias(
                "num_disagree"
            ),
            (count_set_bits(agreement_mask) / count_set_bits(shared_mask)).alias(
                "agreement"
            ),
            count_exclusively_correct("a", "b"),
            count_exclusively_correct("b", "a"),
        )
    )


def _build_prediction_masks(predictions: DataFrame) -> DataFrame:
    """Build example bitmasks per run and block: predicted (``covered``), correct (``right``) and per class code."""
    bit = expr("shiftleft(1L, int(example_id & 63))")
    return (
        predictions.filter(col("predicted").isNotNull())
        .groupBy("run_id", shiftright("example_id", 6).alias("block"), "predicted")
        .agg(
            bit_or(bit).alias("mask"),
            bit_or(when(col("actual") == col("predicted"), bit).otherwise(0)).alias(
                "right"
            ),
        )
        .groupBy("run_id", "block")
        .agg(
            bit_or("mask").alias("covered"),
            bit_or("right").alias("right"),
            map_from_entries(collect_list(struct("predicted", "mask"))).alias(
                "by_code"
            ),
        )
    )
