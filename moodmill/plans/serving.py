"""Batch equivalents of the scoring service, run on a comments table or the request log.

Scoring jobs load the classifier from ``model_dir``. If it is not set, they train a small model first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, inline, lit

from moodmill import stages
from moodmill.functions import labels, text, vectors
from moodmill.models.classifier import Classifier, train_boosted_classifiers
from moodmill.models.experiments import assess
from moodmill.models.scoring import Scorer
from moodmill.operators import layout, requests
from moodmill.operators.cleaning import FEATURE_COLUMNS, Cleaner, has_words
from moodmill.operators.splitting import filter_labelled
from moodmill.operators.vectorizing import TFIDF, Vocabulary
from moodmill.plans import inputs
from moodmill.settings import SMALL_BOOSTER
from moodmill.sources import folders
from moodmill.sources.outputs import OutputTable
from moodmill.sources.tables import read_table
from moodmill.tracking.registry import Registry
from moodmill.tracking.runs import RunStore

_COMMENT_KEY = ("request_id", "comment_pos")


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each scoring request body and return the service's HTTP status code for it."""
    return _load_validated_requests(spark, data_dir).select(
        "request_id", "endpoint", "status_code", "num_comments"
    )


def request_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode well-formed requests into one row per comment, flagging blank comments."""
    error = text.comment_validation_error(col("comment_text")).alias("error")
    comments = requests.explode_comments(_load_validated_requests(spark, data_dir))
    return comments.select(*_COMMENT_KEY, "endpoint", "comment_text", error)


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip, clean and featurize each request comment the same way as the service."""
    features = _featurize_requests(spark, data_dir, inputs.cleaner(spark, data_dir))
    return features.select(*_COMMENT_KEY, *FEATURE_COLUMNS)


def request_vectors(
    spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None
) -> DataFrame:
    """Vectorize request comments with a saved vocabulary, fitting a new one if none is given."""
    cleaner = inputs.cleaner(spark, data_dir)
    if vocabulary_dir is None:
        vocabulary_dir = folders.new_folder(spark, "vocabulary")
        train = inputs.processed_splits(spark, data_dir, "train", text_cleaner=cleaner)
        Vocabulary.fit(train).save(spark, vocabulary_dir)
    features = _featurize_requests(spark, data_dir, cleaner).filter(has_words())
    assembled = Vocabulary.load(spark, vocabulary_dir).assemble(features, TFIDF)
    return assembled.select(*_COMMENT_KEY, *vectors.as_arrays())


def score_comments(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score all comments and write the scores. Invalid comments are flagged without failing the job."""
    scorer = inputs.load_scorer(spark, data_dir, model_dir)
    comments = layout.repartition_if_small(
        inputs.raw_comments(spark, data_dir).select("comment_id", "comment_text")
    )
    scores = scorer.score(comments).withColumn(
        "score_name", labels.polarity_to_label(col("score"))
    )
    path = folders.join(inputs.resolve_output_dir(spark, output_dir), "scores")
    return OutputTable(spark, path).replace(scores.drop("comment_text"))


def score_single_requests(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score single-comment requests with the local model and write the JSON responses."""
    scorer = inputs.load_scorer(spark, data_dir, model_dir)
    responses = scorer.answer(
        _load_validated_requests(spark, data_dir, requests.SINGLE_ENDPOINT)
    )
    saved = _write_output(responses, output_dir, "single_responses").withColumn(
        "only", get("answers", 0)
    )
    return saved.select(
        "request_id", "status_code", "only.comment_text", "only.sentiment"
    )


def score_batch_requests(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score batch requests with the local model, preserving comment order, and write the JSON responses."""
    scorer = inputs.load_scorer(spark, data_dir, model_dir)
    responses = scorer.answer(
        _load_validated_requests(spark, data_dir, requests.BATCH_ENDPOINT)
    )
    return _write_output(responses, output_dir, "batch_responses").select(
        "request_id",
        "status_code",
        col("answers.comment_text").alias("comment_texts"),
        col("answers.sentiment").alias("sentiments"),
    )


def score_with_registered_model(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    model_ref: str = f"models:/{stages.MODEL_NAME}/latest",
    output_dir: str | None = None,
) -> DataFrame:
    """Score registry endpoint requests with a registered model version and write the JSON responses.

    ``workspace`` is the directory where retraining stores its runs and registry. If it is not set, a
    new registry is seeded with two versions: a one-round model, then one with more boosting rounds.
    """
    cleaner = inputs.cleaner(spark, data_dir)
    workspace_dir = workspace or folders.new_folder(spark, "workspace")
    store = inputs.open_run_store(spark, workspace_dir)
    registry = inputs.registry(spark, workspace_dir)
    if workspace is None:
        processed = inputs.processed_splits(
            spark, data_dir, "train", "val", text_cleaner=cleaner
        )
        _register_small_models(processed, store, registry)
    version = registry.resolve(model_ref)
    scorer = Scorer(cleaner, Classifier.load(spark, store.locate(version.model_uri)))
    validated = _load_validated_requests(
        spark,
        data_dir,
        requests.SINGLE_REGISTRY_ENDPOINT,
        requests.BATCH_REGISTRY_ENDPOINT,
    )
    responses = scorer.answer(validated).withColumn(
        "model_version", lit(version.model_version)
    )
    comments = _write_output(responses, output_dir, "registry_responses").select(
        "*", inline("answers")
    )
    return comments.select(
        *_COMMENT_KEY, "comment_text", "model_version", "used_model", "sentiment"
    )


def _load_validated_requests(
    spark: SparkSession, data_dir: str, *endpoints: str
) -> DataFrame:
    request_log = read_table(spark, data_dir, "service_requests").drop("received_at")
    return requests.validate(requests.deduplicate_requests(request_log, *endpoints))


def _featurize_requests(
    spark: SparkSession, data_dir: str, cleaner: Cleaner
) -> DataFrame:
    valid_comments = request_comments(spark, data_dir).filter(col("error").isNull())
    return cleaner.featurize(valid_comments, stripped=True)


def _write_output(
    responses: DataFrame, output_dir: str | None, table_name: str
) -> DataFrame:
    spark = responses.sparkSession
    return OutputTable(
        spark, folders.join(inputs.resolve_output_dir(spark, output_dir), table_name)
    ).replace(responses)


def _register_small_models(
    processed: DataFrame, store: RunStore, registry: Registry
) -> None:
    rounds = (1, SMALL_BOOSTER.n_estimators)
    val = filter_labelled(processed, "val")
    models = zip(rounds, train_boosted_classifiers(processed, rounds, SMALL_BOOSTER))
    runs = [
        assess("small models", f"{num_rounds} rounds", classifier, val, store)
        for num_rounds, classifier in models
    ]
    store.record(runs)
    for run in runs:
        stages.register(run.run_id, store, registry)
