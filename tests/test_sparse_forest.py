"""Tests for random forests on feature vectors too wide for dense storage."""

from pyspark.sql.functions import array_repeat, expr, lit

from moodmill.functions import vectors
from moodmill.models import forest
from moodmill.models.forest import Forest
from moodmill.settings import ForestSettings


def test_wide_vectors_use_sparse_training_independent_of_partitioning(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(forest, "TreeVoteLearner")
    indices_sql = "transform(sequence(0, 59), n -> int(category * 600 + n * 10 + pmod(xxhash64(comment_id, n), 10)))"
    features = vectors.sparse_vector(
        lit(50_000), expr(indices_sql), array_repeat(lit(1.0), 60)
    )
    df = (
        spark.range(3300)
        .selectExpr("id AS comment_id", "int(id % 3) AS category")
        .withColumn("features", features)
    )
    train_df = df.filter("comment_id < 3000")
    test_df = df.filter("comment_id >= 3000")
    settings = ForestSettings(60, 3)

    model = Forest.fit(train_df, settings)
    assert (
        Forest.fit(train_df.repartition(5), settings)._model.table == model._model.table
    )
    assert (model.fitted_rows, model._model.table["depth"].to_pylist()) == (
        3000,
        [3] * 60,
    )
    model.save(str(tmp_path / "model"))
    loaded_model = Forest.load(spark, str(tmp_path / "model"))
    assert loaded_model.predict(test_df).filter("predicted = category").count() >= 285
