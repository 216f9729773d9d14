"""Jobs that rebalance the train split's classes. Neighbour distances use bag-of-words count vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from moodmill.functions import vectors
from moodmill.operators import rebalancing
from moodmill.operators.neighbours import NeighbourSearch
from moodmill.operators.rebalancing import SYNTHESIS_NEIGHBOURS, Rebalancer
from moodmill.operators.splitting import filter_labelled
from moodmill.operators.vectorizing import BAG_OF_WORDS, Vocabulary
from moodmill.plans import inputs
from moodmill.settings import UNIGRAM_SETTINGS
from moodmill.sources import folders
from moodmill.sources.outputs import OutputTable

_RECIPE = ("base_id", "copy_no", "category", "neighbour_id", "gap")


def _load_train_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_labelled(inputs.processed_splits(spark, data_dir, "train"), "train")


def _build_count_vectors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, range]:
    """Return the labelled train rows with count vectors, and the vector indices of the numeric features."""
    train_df = inputs.processed_splits(spark, data_dir, "train")
    vocabulary = Vocabulary.fit(train_df, UNIGRAM_SETTINGS)
    return (
        vocabulary.assemble(filter_labelled(train_df, "train"), BAG_OF_WORDS),
        vocabulary.measure_places,
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights so that every class has the same total training weight."""
    return rebalancing.class_weights(_load_train_examples(spark, data_dir))


def random_undersample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Randomly undersample each train class to the size of the smallest class."""
    sampled_df = rebalancing.undersample(_load_train_examples(spark, data_dir), seed)
    return sampled_df.select("comment_id", "category", "clean_comment")


def class_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each train comment's five nearest neighbours within the same class."""
    vectors_df, numeric_indices = _build_count_vectors(spark, data_dir)
    neighbours_df = NeighbourSearch(numeric_indices).nearest(
        vectors_df, ["comment_id"], SYNTHESIS_NEIGHBOURS, same_class=True
    )
    return neighbours_df.select(
        "*", posexplode("neighbours").alias("at", "other")
    ).select(
        "comment_id",
        (col("at") + 1).alias("neighbour_rank"),
        "category",
        col("other.key.comment_id").alias("neighbour_id"),
        "other.distance",
    )


def edited_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ENN: flag a train comment as ``kept`` if its three nearest neighbours all share its class."""
    vectors_df, numeric_indices = _build_count_vectors(spark, data_dir)
    return rebalancing.edited_nearest_neighbours(
        vectors_df, ["comment_id"], NeighbourSearch(numeric_indices)
    ).select(
        "comment_id",
        "category",
        col("neighbours.key.comment_id").alias("neighbour_ids"),
        "kept",
    )


def smote_oversample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Apply SMOTE: interpolate between neighbours to grow minority train classes to the majority size."""
    synthetic_df = Rebalancer(*_build_count_vectors(spark, data_dir), seed).smote
    return synthetic_df.select(*_RECIPE, *vectors.as_arrays())


def adasyn_oversample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Apply ADASYN: oversample minority train classes, favouring rows with neighbours in other classes."""
    synthetic_df = Rebalancer(*_build_count_vectors(spark, data_dir), seed).adasyn
    return synthetic_df.select(*_RECIPE, "hardness", *vectors.as_arrays())


def rebalanced_class_sizes(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Report each class's row count and total weight under each rebalancing method, without training."""
    return Rebalancer(*_build_count_vectors(spark, data_dir), seed).class_sizes()


def smote_enn_resample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Oversample with SMOTE, flag the rows that ENN keeps, and write those rows as a training set."""
    rebalancer = Rebalancer(*_build_count_vectors(spark, data_dir), seed)
    path = folders.join(inputs.resolve_output_dir(spark, output_dir), "resampled_train")
    OutputTable(spark, path).replace(rebalancer.rebalance("smote_enn"))
    return rebalancer.smote_enn.select(
        *_RECIPE, col("neighbours.key").alias("nearest"), "kept"
    )
