"""Score raw comments and build responses to logged requests, matching the service's behaviour."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)

from moodmill.functions import labels, text
from moodmill.models.classifier import Classifier
from moodmill.operators import requests
from moodmill.operators.cleaning import Cleaner, has_words


@dataclass(frozen=True)
class Scorer:
    """Cleans and scores raw comments row by row. Invalid input never fails the job."""

    cleaner: Cleaner
    classifier: Classifier

    def score(self, comments_df: DataFrame, output_col: str = "score") -> DataFrame:
        """Score ``comment_text`` into ``output_col`` and add ``error`` and ``used_model`` columns.

        Null or blank text gets only an error. Text that is empty after cleaning is scored as neutral.
        The model's prediction is not used in either case.
        """
        raw = col("comment_text")
        validated_df = comments_df.withColumns(
            {
                "error": text.comment_validation_error(raw),
                "_raw": raw,
                "comment_text": coalesce(raw, lit("")),
            }
        )
        predictions_df = self.classifier.predict(
            self.cleaner.featurize(validated_df, stripped=True)
        )
        is_valid = col("error").isNull()
        score = labels.category_to_polarity(when(has_words(), col("predicted")))
        return predictions_df.withColumn("comment_text", col("_raw")).select(
            *comments_df.columns,
            "error",
            when(is_valid, has_words()).alias("used_model"),
            when(is_valid, score).alias(output_col),
        )

    def answer(self, validated_df: DataFrame) -> DataFrame:
        """Return one row per validated request, with its ordered ``answers`` and JSON ``response``.

        Both are null for rejected requests. Each answer has ``comment_pos``, ``comment_text``,
        ``used_model`` and ``sentiment``. Collecting per request is safe because each arrived as a single row.
        """
        requests_df = validated_df.withColumn(
            "comments", when(requests.is_scorable(), col("comments"))
        )
        scored_df = self.score(
            requests.explode_comments(requests_df, keep_empty=True), "sentiment"
        )
        answer = struct("comment_pos", "comment_text", "used_model", "sentiment")
        sorted_answers = sort_array(
            collect_list(when(col("comment_pos").isNotNull(), answer))
        )
        return (
            scored_df.groupBy("request_id", "endpoint", "status_code")
            .agg(when(requests.is_scorable(), sorted_answers).alias("answers"))
            .withColumn("response", requests.response(col("answers")))
        )
