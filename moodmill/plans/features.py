"""Jobs that fit vocabularies and vectorize comments into sparse feature matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from moodmill.functions import vectors
from moodmill.operators import matrices, sketches
from moodmill.operators.splitting import split
from moodmill.operators.vectorizing import BAG_OF_WORDS, TFIDF, Vocabulary
from moodmill.plans import inputs
from moodmill.settings import UNIGRAM_SETTINGS, VOCABULARY_SIZES, VocabularySettings
from moodmill.sources import folders


def fit_vocabulary(
    spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None
) -> DataFrame:
    """Select the train split's most frequent terms and save them with their index and IDF."""
    vocabulary = Vocabulary.fit(inputs.processed_splits(spark, data_dir, "train"))
    vocabulary.save(spark, vocabulary_dir or folders.new_folder(spark, "vocabulary"))
    return vocabulary.table(spark)


def bow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bag-of-words matrix for all splits using the train vocabulary."""
    splits_df = inputs.processed_splits(spark, data_dir)
    entries_df = matrices.document_term_entries(
        splits_df,
        Vocabulary.fit(split(splits_df, "train"), UNIGRAM_SETTINGS),
        BAG_OF_WORDS,
    )
    term_count = col("weight").cast("int").alias("term_count")
    return entries_df.select(
        "comment_id", "term", "split_name", "term_index", term_count
    )


def tfidf_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the TF-IDF matrix for the train split, L2-normalised per comment."""
    train_df = inputs.processed_splits(spark, data_dir, "train")
    entries_df = matrices.document_term_entries(
        train_df, Vocabulary.fit(train_df), TFIDF
    )
    return entries_df.select("comment_id", "term", "term_index", "weight")


def tfidf_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute val and test TF-IDF weights with the train vocabulary and count out-of-vocabulary terms."""
    splits_df = inputs.processed_splits(spark, data_dir)
    weighted_df = matrices.with_weighted_terms(
        split(splits_df, "val", "test"), Vocabulary.fit(split(splits_df, "train"))
    )
    return weighted_df.select(
        "comment_id", "split_name", "terms", "weights", "num_unseen"
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each comment's feature vector: TF-IDF weights followed by the four numeric features."""
    splits_df = inputs.processed_splits(spark, data_dir)
    vocabulary = Vocabulary.fit(split(splits_df, "train"))
    num_features = lit(vocabulary.num_features).alias("num_features")
    return vocabulary.assemble(splits_df, TFIDF).select(
        "comment_id", "split_name", "category", num_features, *vectors.as_arrays()
    )


def feature_space_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature matrix shape for each n-gram range and vocabulary size without building it."""
    splits_df = inputs.processed_splits(spark, data_dir, "train", "val")
    return matrices.feature_space_shapes(
        split(splits_df, "train"), split(splits_df, "val"), (1, 2, 3), VOCABULARY_SIZES
    )


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent terms using sketches, with count error within 1e-6 of total occurrences."""
    comments_df = inputs.cleaner(spark, data_dir).clean(
        inputs.distinct_comments(spark, data_dir)
    )
    settings = VocabularySettings()
    return sketches.frequent_terms(
        comments_df, settings.ngram_range, settings.max_features
    )


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct unigrams, bigrams and trigrams in the corpus."""
    comments_df = inputs.cleaner(spark, data_dir).clean(
        inputs.distinct_comments(spark, data_dir)
    )
    return sketches.distinct_terms(comments_df, longest=3)
