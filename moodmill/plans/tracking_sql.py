"""DuckDB SQL equivalents of the tracking jobs."""

_VALID_PREDICTIONS = "(SELECT DISTINCT * FROM holdout_predictions WHERE actual IS NOT NULL AND predicted IS NOT NULL)"
_CLASSES = f"(SELECT DISTINCT run_id, unnest([actual, predicted]) AS code FROM {_VALID_PREDICTIONS})"

CURRENT_ENTRIES = """
    SELECT run_id, entry_kind, entry_name, entry_id, text_value, metric_value FROM run_logs
    QUALIFY row_number() OVER (PARTITION BY run_id, entry_kind, entry_name
                               ORDER BY logged_at DESC, entry_id DESC) = 1"""

DECODE_PREDICTIONS = """
    SELECT DISTINCT run_id, example_id, CASE predicted WHEN 1 THEN 1 WHEN 2 THEN -1 ELSE 0 END AS sentiment,
           CASE predicted WHEN 1 THEN 'positive' WHEN 2 THEN 'negative' ELSE 'neutral' END AS sentiment_name
    FROM holdout_predictions"""

RUN_ACCURACY = f"""
    SELECT run_id, count(*) AS num_rows, count(*) FILTER (actual = predicted) AS num_correct,
           num_correct / num_rows AS accuracy
    FROM {_VALID_PREDICTIONS} GROUP BY run_id"""

CONFUSION_MATRIX = f"""
    SELECT run_id, actual, predicted, count(example_id) AS num_rows
    FROM (SELECT run_id, a.code AS actual, p.code AS predicted
          FROM {_CLASSES} a JOIN {_CLASSES} p USING (run_id))
    LEFT JOIN {_VALID_PREDICTIONS} USING (run_id, actual, predicted) GROUP BY ALL"""

CLASSIFICATION_REPORT = f"""
    WITH counted AS (
        SELECT run_id, code, count(*) FILTER (actual = code) AS support,
               count(*) FILTER (predicted = code) AS claimed,
               count(*) FILTER (actual = code AND predicted = code) AS hits
        FROM {_CLASSES} JOIN {_VALID_PREDICTIONS} USING (run_id) GROUP BY ALL),
    scored AS (
        SELECT *, coalesce(hits / nullif(claimed, 0), 0) AS p, coalesce(hits / nullif(support, 0), 0) AS r,
               coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
        FROM counted)
    SELECT run_id, code::VARCHAR AS class_label, p AS "precision", r AS recall, f AS f1_score, support
    FROM scored
    UNION ALL
    SELECT run_id, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM scored GROUP BY run_id
    UNION ALL
    SELECT run_id, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
           sum(f * support) / sum(support), sum(support)::BIGINT
    FROM scored GROUP BY run_id"""

MODEL_AGREEMENT = """
    WITH answers AS (SELECT DISTINCT *, coalesce(actual = predicted, false) AS is_right
                     FROM holdout_predictions WHERE predicted IS NOT NULL)
    SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS num_shared,
           count(*) FILTER (a.predicted <> b.predicted) AS num_disagree,
           1 - num_disagree / num_shared AS agreement,
           count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
           count(*) FILTER (b.is_right AND NOT a.is_right) AS only_b_right
    FROM answers a JOIN answers b ON a.example_id = b.example_id AND a.run_id < b.run_id
    GROUP BY run_a, run_b"""

LOG_RUN_METRICS = f"""
    SELECT * FROM (
        SELECT run_id, entry_name AS metric_name, metric_value, 'logged' AS origin
        FROM ({CURRENT_ENTRIES}) WHERE entry_kind = 'metric'
        UNION ALL SELECT run_id, 'test_accuracy', accuracy, 'computed' FROM ({RUN_ACCURACY})
        UNION ALL SELECT run_id, 'test_' || class_label || unnest(['_precision', '_recall', '_f1-score']),
                         unnest(["precision", recall, f1_score]), 'computed'
        FROM ({CLASSIFICATION_REPORT}))
    QUALIFY row_number() OVER (PARTITION BY run_id, metric_name ORDER BY origin = 'logged') = 1"""


def _current(entry_kind: str, entry_name: str, value_expr: str = "text_value") -> str:
    return f"max({value_expr}) FILTER (entry_kind = '{entry_kind}' AND entry_name = '{entry_name}')"


_SCORE = "if(isnan(metric_value), NULL, metric_value)"
_PARAMS = (
    "vectorizer_type",
    "ngram_range",
    "vectorizer_max_features",
    "n_estimators",
    "max_depth",
    "imbalance_method",
)

RUN_COMPARISON = f"""
    SELECT run_id, experiment_id, run_name, run_status, {_current("tag", "model_type")} AS model_type,
           {", ".join(f"{_current('param', name)} AS {name}" for name in _PARAMS)},
           {_current("metric", "accuracy", _SCORE)} AS accuracy,
           {_current("metric", "macro avg_f1-score", _SCORE)} AS macro_f1
    FROM tracking_runs LEFT JOIN ({CURRENT_ENTRIES}) USING (run_id) GROUP BY ALL"""

BEST_RUNS = f"""
    SELECT experiment_id, run_id, metric_value AS accuracy,
           count(*) OVER (PARTITION BY experiment_id) AS num_candidates
    FROM tracking_runs JOIN ({CURRENT_ENTRIES}) USING (run_id)
    WHERE run_status = 'FINISHED' AND entry_kind = 'metric' AND entry_name = 'accuracy'
          AND NOT isnan(metric_value)
    QUALIFY row_number() OVER (PARTITION BY experiment_id
                               ORDER BY metric_value DESC, started_at, run_id) = 1"""

REGISTER_MODELS = """
    WITH requested AS (
        SELECT *, if(json_valid(model_info), model_info, '{}') AS info FROM model_registrations),
    versions AS (
        SELECT registration_id, model_name,
               row_number() OVER (PARTITION BY model_name ORDER BY requested_at, registration_id)::INT
                   AS model_version,
               'runs:/' || (info ->> 'run_id') || '/' || (info ->> 'model_path') AS model_uri,
               coalesce(model_alias, 'staging') AS model_alias
        FROM requested
        WHERE json_type(info, '$.run_id') = 'VARCHAR' AND json_type(info, '$.model_path') = 'VARCHAR'
              AND (info ->> 'run_id') IN (SELECT run_id FROM tracking_runs))
    SELECT *, model_version = max(model_version) OVER (PARTITION BY model_name, model_alias) AS holds_alias
    FROM versions"""

RESOLVE_MODEL_ALIASES = f"""
    WITH listed AS ({REGISTER_MODELS})
    SELECT model_name, 'models:/' || model_name || '@' || model_alias AS model_ref, model_version, model_uri
    FROM listed WHERE holds_alias
    UNION ALL
    SELECT model_name, 'models:/' || model_name || '/latest',
           max(model_version), max_by(model_uri, model_version)
    FROM listed GROUP BY model_name"""
