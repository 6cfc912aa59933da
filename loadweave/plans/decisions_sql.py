"""DuckDB reference SQL for the threshold tuning job in ``decisions``."""

from loadweave.plans.evaluation_sql import (
    VALID_LOGITS,
    VALID_PROBABILITIES,
    build_metrics_sql,
)

_TEST_PREDICTIONS = "(SELECT *, ({})::INT AS y_pred FROM scores JOIN chosen USING (run_id, model) WHERE split = 'test')"

TUNE_DECISION_THRESHOLD = f"""
WITH scores AS (
    SELECT run_id, split, y_true, 'tree' AS model, y_proba AS score, 0.5 AS neutral FROM {VALID_PROBABILITIES}
    UNION ALL SELECT run_id, split, y_true, 'gcn', margin, 0 FROM {VALID_LOGITS} WHERE y_true IN (0, 1)
),
candidates AS (
    SELECT run_id, model, score AS threshold,
           2 * sum(y_true) OVER flagged / (count(*) OVER flagged + sum(y_true) OVER own) AS val_f1
    FROM scores WHERE split = 'val'
    WINDOW own AS (PARTITION BY run_id, model), flagged AS (PARTITION BY run_id, model ORDER BY score DESC)
),
chosen AS (
    FROM candidates WHERE val_f1 > 0
    QUALIFY row_number() OVER (PARTITION BY run_id, model ORDER BY val_f1 DESC, threshold DESC) = 1
)
SELECT run_id, model, threshold, val_f1, coalesce(tuned.tn, 0) AS tn, coalesce(tuned.fp, 0) AS fp,
       coalesce(tuned.fn, 0) AS fn, coalesce(tuned.tp, 0) AS tp, coalesce(tuned.f1, 0) AS test_f1,
       coalesce(plain.f1, 0) AS default_test_f1
FROM chosen
LEFT JOIN {build_metrics_sql(_TEST_PREDICTIONS.format("score >= threshold"), "run_id, model")} tuned USING (run_id, model)
LEFT JOIN {build_metrics_sql(_TEST_PREDICTIONS.format("score > neutral"), "run_id, model")} plain USING (run_id, model)"""
