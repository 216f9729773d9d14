"""DuckDB reference queries for the exact expected results of the ingestion jobs."""

from moodmill.plans.inputs_sql import KNOWN_LABEL, PROCESSED_SPLITS

LAND_DATASET = """
    SELECT file_path, dataset_name, strlen(file_text) AS size_bytes, file_path ILIKE '%.csv' AS is_csv,
           is_csv AND file_path = min(file_path) OVER (PARTITION BY dataset_name, is_csv) AS chosen
    FROM dataset_files"""

PREPROCESS_SPLITS = PROCESSED_SPLITS

SPLIT_REPORT = f"""
    SELECT *, 100 * sum(raw_rows) OVER (PARTITION BY split_name) / sum(raw_rows) OVER () AS split_percent,
           100 * processed_rows / nullif(sum(processed_rows) OVER (PARTITION BY split_name), 0)
               AS class_percent
    FROM (SELECT split_name, if({KNOWN_LABEL}, sentiment, 'other') AS class_name,
                 count(*) AS raw_rows, count(clean_comment) AS processed_rows
          FROM split_comments LEFT JOIN ({PROCESSED_SPLITS}) USING (comment_id, split_name) GROUP BY ALL)"""
