"""DuckDB reference SQL for the ``evaluation`` jobs."""

from loadweave.plans.run_logs_sql import number, build_valid_docs_sql

VALID_PREDICTIONS = "(SELECT DISTINCT * FROM tree_predictions WHERE y_true IN (0, 1) AND y_pred IN (0, 1))"
VALID_PROBABILITIES = "(SELECT DISTINCT * FROM tree_predictions WHERE y_true IN (0, 1) AND y_proba BETWEEN 0 AND 1)"
VALID_LOGITS = """(
    SELECT DISTINCT *, (logit_congestion > logit_normal)::INT AS y_pred, logit_congestion - logit_normal AS margin
    FROM gcn_logits WHERE isfinite(logit_normal) AND isfinite(logit_congestion))"""


def build_metrics_sql(relation: str, keys: str) -> str:
    """Build a subquery for the confusion counts and derived metrics of ``relation``, grouped by ``keys``."""
    return f"""(
    SELECT *, (tn + tp) / (tn + fp + fn + tp) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
           coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(tn / nullif(tn + fp, 0), 0) AS specificity,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
           ((tp + fn) * f1 + (tn + fp) * coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0))
               / (tn + fp + fn + tp) AS weighted_f1
    FROM (SELECT {keys}, count(*) FILTER (y_true = 0 AND y_pred = 0) AS tn,
                 count(*) FILTER (y_true = 0 AND y_pred = 1) AS fp, count(*) FILTER (y_true = 1 AND y_pred = 0) AS fn,
                 count(*) FILTER (y_true = 1 AND y_pred = 1) AS tp FROM {relation} GROUP BY {keys}))"""


def _build_rank_auc_sql(relation: str, keys: str, score_col: str) -> str:
    return f"""(
    SELECT {keys}, count(*) FILTER (y_true = 1) AS n_pos, count(*) FILTER (y_true = 0) AS n_neg,
           (sum(mid_rank * y_true) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS roc_auc
    FROM (SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY {score_col})
                    + (count(*) OVER (PARTITION BY {keys}, {score_col}) - 1) / 2 AS mid_rank FROM {relation})
    GROUP BY {keys})"""


THRESHOLD_CTES = f"""
steps AS (
    SELECT run_id, split, y_proba AS threshold, count(*) FILTER (y_true = 1) AS pos, count(*) FILTER (y_true = 0) AS neg
    FROM {VALID_PROBABILITIES} GROUP BY ALL
),
thresholds AS (
    SELECT *, row_number() OVER downwards AS step_no, (sum(pos) OVER downwards)::BIGINT AS tp,
           (sum(neg) OVER downwards)::BIGINT AS fp, sum(pos) OVER in_split AS n_pos, sum(neg) OVER in_split AS n_neg,
           lead(pos) OVER downwards = pos AND lead(neg) OVER downwards = neg AS repeats
    FROM steps
    WINDOW in_split AS (PARTITION BY run_id, split), downwards AS (PARTITION BY run_id, split ORDER BY threshold DESC)
),
precision_recall AS (
    SELECT run_id, split, step_no AS point_no, threshold, tp / (tp + fp) AS precision, tp / n_pos AS recall
    FROM thresholds WHERE n_pos > 0
    UNION ALL SELECT DISTINCT run_id, split, 0, NULL, 1, 0 FROM thresholds WHERE n_pos > 0
)"""

CLASSIFICATION_METRICS = (
    f"SELECT * FROM {build_metrics_sql(VALID_PREDICTIONS, 'run_id, split')}"
)

AUC_SCORES = f"""
WITH {THRESHOLD_CTES},
trapezoids AS (
    SELECT run_id, split, (recall - lag(recall) OVER along) * (precision + lag(precision) OVER along) / 2 AS area
    FROM precision_recall WINDOW along AS (PARTITION BY run_id, split ORDER BY point_no)
)
SELECT * FROM {_build_rank_auc_sql(VALID_PROBABILITIES, "run_id, split", "y_proba")}
LEFT JOIN (SELECT run_id, split, sum(area) AS pr_auc FROM trapezoids GROUP BY ALL) USING (run_id, split)"""

ROC_CURVE = f"""
WITH {THRESHOLD_CTES}, usable AS (SELECT * FROM thresholds WHERE n_pos > 0 AND n_neg > 0)
SELECT run_id, split, row_number() OVER (PARTITION BY run_id, split ORDER BY step_no) AS point_no,
       threshold, fp, tp, fp / n_neg AS fpr, tp / n_pos AS tpr
FROM usable WHERE step_no = 1 OR repeats IS NOT TRUE
UNION ALL SELECT DISTINCT run_id, split, 0, NULL, 0, 0, 0, 0 FROM usable"""

PRECISION_RECALL_CURVE = f"WITH {THRESHOLD_CTES} SELECT * FROM precision_recall"

PROBABILITY_HISTOGRAM = f"""
WITH binned AS (SELECT *, least(floor(y_proba * 39), 38)::INT AS bin FROM {VALID_PROBABILITIES}),
classes AS (SELECT *, unnest([0, 1]) AS y_true FROM (SELECT DISTINCT run_id, split FROM binned))
SELECT run_id, split, y_true, bin, bin / 39 AS bin_start, (bin + 1) / 39 AS bin_end, count(sample_index) AS n
FROM (SELECT *, unnest(range(39))::INT AS bin FROM classes) LEFT JOIN binned USING (run_id, split, y_true, bin)
GROUP BY run_id, split, y_true, bin"""

PREDICTION_DIAGNOSTICS = """
SELECT run_id, split, count(*) AS n,
       coalesce(list(DISTINCT y_true ORDER BY y_true) FILTER (y_true IS NOT NULL), []) AS true_values,
       count(*) FILTER (y_true = 1) AS n_true_pos, count(*) FILTER (y_pred = 1) AS n_pred_pos,
       count(*) FILTER (usable IS NOT TRUE) AS n_unusable,
       coalesce(list(y_proba ORDER BY sample_index) FILTER (usable), [])[:10] AS first_probas,
       coalesce(list(y_true ORDER BY sample_index) FILTER (usable), [])[:10] AS first_labels
FROM (SELECT DISTINCT *, y_true IN (0, 1) AND y_pred IN (0, 1) AND y_proba BETWEEN 0 AND 1 AS usable
      FROM tree_predictions)
GROUP BY run_id, split"""

SOFTMAX_PREDICTIONS = f"""
SELECT run_id, split, sample_index, y_true, y_pred, 1 / (1 + exp(least(margin, 700))) AS prob_normal,
       1 / (1 + exp(least(-margin, 700))) AS prob_congestion
FROM {VALID_LOGITS}"""

WEIGHTED_CROSS_ENTROPY = f"""
WITH losses AS (
    SELECT *, greatest(margin * (1 - 2 * y_true), 0) + ln(1 + exp(-abs(margin))) AS loss,
           (row_number() OVER (PARTITION BY run_id, split ORDER BY sample_index) - 1) // 32 AS batch,
           count(*) FILTER (split = 'train' AND y_true = 0) OVER (PARTITION BY run_id) AS n_zero,
           count(*) FILTER (split = 'train' AND y_true = 1) OVER (PARTITION BY run_id) AS n_one
    FROM {VALID_LOGITS} WHERE y_true IN (0, 1)
),
weighted AS (
    SELECT *, CASE WHEN n_zero * n_one > 0 THEN (n_zero + n_one) / (2 * n_zero) ELSE 1 END AS weight_normal,
           CASE WHEN n_zero * n_one > 0 THEN (n_zero + n_one) / (2 * n_one) ELSE 1 END AS weight_congestion,
           CASE WHEN y_true = 1 THEN weight_congestion ELSE weight_normal END AS weight
    FROM losses
),
batches AS (
    SELECT run_id, split, batch, weight_normal, weight_congestion,
           count(*) AS n, sum(weight * loss) AS loss_sum, sum(weight) AS weight_sum
    FROM weighted GROUP BY ALL
)
SELECT run_id, split, sum(n)::BIGINT AS n, weight_normal, weight_congestion,
       sum(loss_sum) / sum(weight_sum) AS loss, avg(loss_sum / weight_sum) AS batch_loss
FROM batches GROUP BY run_id, split, weight_normal, weight_congestion"""

MODEL_COMPARISON = f"""
WITH tested AS (
    SELECT run_id, 'tree' AS model, y_true, y_pred, y_proba AS score
    FROM {VALID_PROBABILITIES} WHERE split = 'test' AND y_pred IN (0, 1)
    UNION ALL SELECT run_id, 'gcn', y_true, y_pred, margin FROM {VALID_LOGITS} WHERE split = 'test' AND y_true IN (0, 1)
),
scores AS (
    SELECT run_id, model, unnest(['accuracy', 'precision', 'recall', 'f1', 'roc_auc']) AS metric,
           unnest([accuracy, precision, recall, f1, roc_auc]) AS value
    FROM {build_metrics_sql("tested", "run_id, model")} JOIN {_build_rank_auc_sql("tested", "run_id, model", "score")} USING (run_id, model)
)
SELECT run_id, metric, tree.value AS tree_value, gcn.value AS gcn_value, gcn.value - tree.value AS gain,
       gain / nullif(tree.value, 0) AS relative_gain
FROM scores tree JOIN scores gcn USING (run_id, metric) WHERE tree.model = 'tree' AND gcn.model = 'gcn'"""

MODEL_DISAGREEMENT = f"""
WITH outcomes AS (
    SELECT run_id, split,
           CASE WHEN gcn.y_true IS NULL THEN 'tree_only' WHEN tree.y_true IS NULL THEN 'gcn_only'
                WHEN tree.y_true <> gcn.y_true THEN 'truth_differs'
                ELSE concat((tree.y_pred = tree.y_true)::INT, (gcn.y_pred = gcn.y_true)::INT) END AS outcome
    FROM {VALID_PREDICTIONS} tree FULL JOIN (SELECT * FROM {VALID_LOGITS} WHERE y_true IN (0, 1)) gcn
    USING (run_id, split, sample_index)
)
SELECT run_id, split, count(*) FILTER (outcome = 'tree_only') AS n_tree_only,
       count(*) FILTER (outcome = 'gcn_only') AS n_gcn_only,
       count(*) FILTER (outcome = 'truth_differs') AS n_truth_differs,
       count(*) FILTER (outcome = '11') AS both_right, count(*) FILTER (outcome = '10') AS only_tree_right,
       count(*) FILTER (outcome = '01') AS only_gcn_right, count(*) FILTER (outcome = '00') AS both_wrong
FROM outcomes GROUP BY run_id, split"""

_REPORT_METRIC_COLUMNS = ", ".join(
    f"CASE WHEN doc IS NULL THEN {name} ELSE {number('doc', f'test_metrics.{name}')} END AS {name}"
    for name in ("accuracy", "precision", "recall", "f1", "roc_auc")
)

TREE_EVALUATION_REPORT = f"""
WITH tested AS (SELECT * FROM {VALID_PROBABILITIES} WHERE split = 'test' AND y_pred IN (0, 1))
SELECT run_id, CASE WHEN doc IS NULL THEN 'computed' ELSE 'stored' END AS source, tn, fp, fn, tp, {_REPORT_METRIC_COLUMNS}
FROM {build_metrics_sql("tested", "run_id")} JOIN {_build_rank_auc_sql("tested", "run_id", "y_proba")} USING (run_id)
LEFT JOIN (SELECT * FROM {build_valid_docs_sql("tree_reports")} WHERE len(json_keys(doc, '$.test_metrics')) > 0) USING (run_id)"""
