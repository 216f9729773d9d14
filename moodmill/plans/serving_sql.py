"""DuckDB SQL equivalents of the serving jobs that do not require a model."""

from moodmill.plans import inputs_sql as sql
from moodmill.plans.features_sql import feature_vectors_sql, with_vocabulary

VALIDATED_REQUESTS = f"""(
    WITH bodies AS (
        SELECT DISTINCT request_id, received_at, endpoint, endpoint LIKE '/predict%' AS is_single,
               if(json_valid(request_body), request_body, '{{}}') AS body
        FROM service_requests
        WHERE endpoint IN ('/predict', '/batch_predict', '/predict_registry', '/batch_predict_registry')),
    decoded AS (
        SELECT *, CASE WHEN is_single AND json_type(body, '$.comment') = 'VARCHAR'
                       THEN [json_extract_string(body, '$.comment')]
                       WHEN NOT is_single AND json_type(body, '$.comment') = 'ARRAY'
                            AND list_has_all(['VARCHAR'], json_type(body, '$.comment[*]'))
                       THEN json_extract_string(body, '$.comment[*]') END AS comments
        FROM bodies)
    SELECT *, len(comments)::INT AS num_comments,
           CASE WHEN comments IS NULL THEN 422
                WHEN len([1 FOR part IN comments IF {sql.is_blank("part")}]) = 0 THEN 200
                WHEN is_single THEN 400 ELSE 500 END AS status_code
    FROM decoded)"""

VALIDATE_REQUESTS = (
    f"SELECT request_id, endpoint, status_code, num_comments FROM {VALIDATED_REQUESTS}"
)

REQUEST_COMMENTS = f"""
    SELECT *, CASE WHEN {sql.is_blank("comment_text")} THEN 'empty_comment' END AS error
    FROM (SELECT request_id, (generate_subscripts(comments, 1) - 1)::INT AS comment_pos, endpoint,
                 unnest(comments) AS comment_text
          FROM {VALIDATED_REQUESTS})"""

SERVING_FEATURES = f"""
    WITH requested AS (
        SELECT request_id, comment_pos, {sql.strip("comment_text")} AS comment_text
        FROM ({REQUEST_COMMENTS}) WHERE error IS NULL)
    SELECT request_id, comment_pos, {sql.feature_record("comment_text")} FROM ({sql.with_clean_comment("requested")})"""

REQUEST_VECTORS = f"""{with_vocabulary()},
    served AS MATERIALIZED (FROM ({SERVING_FEATURES}) WHERE clean_comment <> ''),
    served_terms AS ({sql.clean_terms("served", "request_id, comment_pos")})
    {feature_vectors_sql("served", "served_terms", "request_id, comment_pos")}"""
