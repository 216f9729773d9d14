"""DuckDB reference queries for the expected results of the data quality jobs."""

from moodmill.plans.inputs_sql import (
    CATEGORY,
    DISTINCT_COMMENTS,
    HTTP_URL_PATTERN,
    KNOWN_LABEL,
    with_clean_comment,
    is_blank,
)

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS num_rows,
               count({name}) AS num_filled, count(*) - count({name}) AS num_null FROM raw_comments"""
    for name, data_type in (
        ("comment_id", "bigint"),
        ("comment_text", "string"),
        ("sentiment", "string"),
    )
)

MISSING_TEXT_BY_LABEL = """
    SELECT sentiment, count(*) AS num_rows FROM raw_comments
    WHERE comment_text IS NULL AND sentiment IS NOT NULL GROUP BY sentiment"""

DUPLICATE_COMMENTS = """
    SELECT comment_id, min(comment_id) OVER (PARTITION BY comment_text, sentiment) AS first_id,
           comment_text, sentiment
    FROM raw_comments WHERE comment_text IS NOT NULL AND sentiment IS NOT NULL
    QUALIFY comment_id > first_id"""

REPEATS_BY_LABEL = """
    SELECT sentiment, count(*) AS num_rows, count(DISTINCT comment_text) AS num_distinct,
           num_rows - num_distinct AS num_repeats, max(copies) AS largest_group
    FROM (SELECT *, count(*) OVER (PARTITION BY comment_text, sentiment) AS copies FROM raw_comments)
    WHERE comment_text IS NOT NULL AND sentiment IS NOT NULL GROUP BY sentiment"""

USABLE_COMMENTS = (
    f"SELECT * FROM {DISTINCT_COMMENTS} WHERE NOT {is_blank('comment_text')}"
)

CLEANING_FUNNEL = f"""
    WITH usable AS ({USABLE_COMMENTS}),
    sizes(step_no, step_name, rows_out) AS (
        SELECT 0, 'all', count(*) FROM raw_comments
        UNION ALL SELECT 1, 'missing', count(comment_text || sentiment) FROM raw_comments
        UNION ALL SELECT 2, 'repeated', count(*) FROM {DISTINCT_COMMENTS}
        UNION ALL SELECT 3, 'blank', count(*) FROM usable
        UNION ALL SELECT 4, 'empty_after_cleaning', count(*)
        FROM ({with_clean_comment("usable")}) WHERE clean_comment <> '')
    SELECT step_no, step_name, lag(rows_out) OVER (ORDER BY step_no) AS rows_in,
           rows_in - rows_out AS rows_dropped, rows_out
    FROM sizes QUALIFY step_no > 0"""

TEXT_FLAGS = f"""
    SELECT comment_id, {is_blank("comment_text")} AS is_blank,
           comment_text LIKE ' %' OR comment_text LIKE '% ' AS has_edge_space,
           contains(comment_text, chr(10)) AS has_newline,
           regexp_matches(comment_text, {HTTP_URL_PATTERN}) AS has_url
    FROM raw_comments WHERE is_blank OR has_edge_space OR has_newline OR has_url"""

ENCODE_LABELS = f"""
    SELECT comment_id, {CATEGORY} AS category, if(category = 2, -1, category) AS polarity,
           coalesce({KNOWN_LABEL}, false) AS is_known
    FROM raw_comments"""

LABEL_DISTRIBUTION = f"""
    SELECT sentiment, count(*) AS num_rows,
           round(10000 * count(*) / sum(count(*)) OVER ()) / 100 AS percent
    FROM {DISTINCT_COMMENTS} GROUP BY sentiment"""
