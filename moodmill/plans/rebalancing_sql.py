"""DuckDB reference queries for the exact expected results of the rebalancing jobs."""

from moodmill.plans.inputs_sql import PROCESSED_SPLITS

CLASS_WEIGHTS = f"""
    SELECT category, count(*) AS num_rows, avg(count(*)) OVER () / count(*) AS weight
    FROM ({PROCESSED_SPLITS}) WHERE split_name = 'train' AND category IS NOT NULL GROUP BY category"""
