"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from moodmill.plans.inputs_sql import PROCESSED_SPLITS
from moodmill.plans.serving_sql import VALIDATED_REQUESTS
from moodmill.plans.tracking_sql import CURRENT_ENTRIES

STREAM_PREPROCESS = PROCESSED_SPLITS

STREAM_RUN_LOGS = CURRENT_ENTRIES

STREAM_DAILY_REQUESTS = f"""
    SELECT received_at::DATE AS request_day, endpoint, status_code, count(*) AS num_requests,
           coalesce(sum(num_comments), 0)::BIGINT AS num_comments
    FROM {VALIDATED_REQUESTS} GROUP BY ALL"""
