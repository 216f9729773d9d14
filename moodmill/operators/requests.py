"""Parse the scoring service's request log and derive the response status of each request."""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    exists,
    get,
    posexplode,
    posexplode_outer,
    struct,
    to_json,
    transform,
    when,
)

from moodmill.functions import strict_json, text
from moodmill.functions.evaluation import evaluate_once

# The scoring endpoints. The first two use the local model, the others the registered one.
SINGLE_ENDPOINT = "/predict"
BATCH_ENDPOINT = "/batch_predict"
SINGLE_REGISTRY_ENDPOINT = "/predict_registry"
BATCH_REGISTRY_ENDPOINT = "/batch_predict_registry"
ENDPOINTS = (
    SINGLE_ENDPOINT,
    BATCH_ENDPOINT,
    SINGLE_REGISTRY_ENDPOINT,
    BATCH_REGISTRY_ENDPOINT,
)

# HTTP status codes returned by the service. One blank comment fails its whole batch.
STATUS_OK = HTTPStatus.OK.value
STATUS_BLANK_SINGLE = HTTPStatus.BAD_REQUEST.value
STATUS_MALFORMED = HTTPStatus.UNPROCESSABLE_ENTITY.value
STATUS_BLANK_IN_BATCH = HTTPStatus.INTERNAL_SERVER_ERROR.value


def deduplicate_requests(request_log: DataFrame, *endpoints: str) -> DataFrame:
    """Return deduplicated requests to the given endpoints, or to all scoring endpoints by default."""
    requests = request_log.filter(col("endpoint").isin(*(endpoints or ENDPOINTS)))
    # Redelivered rows are identical, so streaming state only needs the id. In batch mode,
    # hashing whole rows is faster than sorting to find the first row for each id.
    return (
        requests.dropDuplicates(["request_id"])
        if request_log.isStreaming
        else requests.distinct()
    )


def validate(requests: DataFrame) -> DataFrame:
    """Add the decoded ``comments``, ``num_comments`` and ``status_code``.

    A body is well formed if it is a JSON object whose "comment" field is a string, or an array of
    strings for a batch request. Malformed bodies get null ``comments``.
    """
    is_single = _is_single_endpoint()
    field = col("_member")
    comments = col("comments")
    comment = strict_json.as_string(field)
    status = (
        when(comments.isNull(), STATUS_MALFORMED)
        .when(~exists(comments, text.is_blank), STATUS_OK)
        .when(is_single, STATUS_BLANK_SINGLE)
        .otherwise(STATUS_BLANK_IN_BATCH)
    )
    decoded = when(~is_single, strict_json.as_string_array(field)).when(
        comment.isNotNull(), array(comment)
    )
    return (
        requests.withColumn(
            "_member",
            strict_json.parse_object_fields(col("request_body"), "comment")["comment"],
        )
        .withColumn("comments", evaluate_once(decoded))
        .withColumns({"status_code": status, "num_comments": array_size(comments)})
        .drop("_member")
    )


def explode_comments(
    validated_requests: DataFrame, *, keep_empty: bool = False
) -> DataFrame:
    """Explode requests into one row per comment, with its ``comment_pos`` and ``comment_text``.

    With ``keep_empty``, a request without comments is kept as one row with both columns null.
    """
    explode = posexplode_outer if keep_empty else posexplode
    return validated_requests.select(
        "*", explode("comments").alias("comment_pos", "comment_text")
    ).drop("comments", "request_body")


def is_scorable() -> Column:
    """Check whether the request is valid for scoring."""
    return col("status_code") == STATUS_OK


def response(predictions: Column) -> Column:
    """Build the JSON response body: one object per comment, wrapped in an array for batch requests."""
    records = transform(
        predictions,
        lambda pred: struct(
            pred["comment_text"].alias("comment"), pred["sentiment"].alias("sentiment")
        ),
    )
    return when(_is_single_endpoint(), to_json(get(records, 0))).otherwise(
        to_json(records)
    )


def _is_single_endpoint() -> Column:
    return col("endpoint").isin(SINGLE_ENDPOINT, SINGLE_REGISTRY_ENDPOINT)
