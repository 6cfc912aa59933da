"""DuckDB reference queries for the ``run_logs`` jobs."""


def number(json_expr: str, path: str) -> str:
    """Build SQL that extracts the finite number at a JSON path, or null for any other value."""
    value = f"try_cast({json_expr} ->> '$.{path}' AS DOUBLE)"
    is_number = f"json_type({json_expr}, '$.{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"(CASE WHEN {is_number} AND isfinite({value}) THEN {value} END)"


def build_valid_docs_sql(table: str) -> str:
    """Build a subquery that selects the rows of a log table whose ``doc`` is a valid JSON object."""
    return f"""(
    SELECT * FROM (SELECT run_id, CASE WHEN json_valid(doc) THEN doc::JSON END AS doc FROM {table})
    WHERE json_type(doc) = 'OBJECT')"""


def _build_unnest_entries_sql(table: str, field: str) -> str:
    return f"""(
    SELECT run_id, unnest(entries) AS entry, generate_subscripts(entries, 1)::INT AS place
    FROM (SELECT run_id, doc -> '$.{field}[*]' AS entries FROM {build_valid_docs_sql(table)}))"""


_METRICS = ("loss", "accuracy", "precision", "recall", "f1")

CURVE_CTES = f"""
entries AS {_build_unnest_entries_sql("gcn_histories", "epochs")},
curves AS (
    SELECT run_id, place AS epoch,
           {number("entry", "train.loss")} AS train_loss, {number("entry", "val.loss")} AS val_loss,
           {number("entry", "train.f1")} AS train_f1, {number("entry", "val.f1")} AS val_f1
    FROM entries
)"""

LEARNING_CURVES = f"WITH {CURVE_CTES} SELECT * FROM curves"

_METRIC_ROWS = " UNION ALL ".join(
    f"SELECT run_id, {epoch} AS epoch, '{split}' AS split, '{metric}' AS metric, "
    f"{number(json_col, f'{split}.{metric}')} AS value FROM {source}"
    for split, epoch, json_col, source in [
        ("train", "place", "entry", "entries"),
        ("val", "place", "entry", "entries"),
        ("test", "0", "doc", "docs"),
    ]
    for metric in _METRICS
)

HISTORY_LONG = f"""
WITH {CURVE_CTES}, docs AS {build_valid_docs_sql("gcn_histories")} SELECT * FROM ({_METRIC_ROWS}) WHERE value IS NOT NULL"""

CHECKPOINT_EPOCHS = f"""
WITH {CURVE_CTES},
compared AS (
    SELECT run_id, epoch, val_f1, greatest(-1, max(val_f1) OVER earlier) AS best_before FROM curves
    WINDOW earlier AS (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, coalesce(epoch = max(epoch) FILTER (saved) OVER (PARTITION BY run_id), false) AS kept
FROM (SELECT *, coalesce(val_f1 > best_before, false) AS saved FROM compared)"""

OVERFITTING_MONITOR = f"""
WITH {CURVE_CTES}
SELECT run_id, first(epoch ORDER BY val_loss, epoch) AS best_epoch, min(val_loss) AS best_val_loss,
       max(epoch) AS last_epoch, arg_max(train_loss, epoch) AS last_train_loss,
       arg_max(val_loss, epoch) AS last_val_loss,
       last_val_loss > best_val_loss AND last_train_loss < first(train_loss ORDER BY val_loss, epoch) AS overfit
FROM curves WHERE train_loss IS NOT NULL AND val_loss IS NOT NULL GROUP BY run_id"""

TUNING_LEADERBOARD = f"""
WITH {CURVE_CTES},
runs AS (
    SELECT run_id, {number("doc", "config.hidden_channels")}::INT AS hidden_channels,
           {number("doc", "config.num_gcn_layers")}::INT AS num_gcn_layers,
           {number("doc", "config.dropout")} AS dropout, train_f1, val_f1,
           {number("doc", "test.recall")} AS test_recall, {number("doc", "test.f1")} AS test_f1
    FROM {build_valid_docs_sql("gcn_histories")}
    JOIN (SELECT * FROM curves QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id)) USING (run_id)
)
SELECT run_id, row_number() OVER (
           ORDER BY test_f1 DESC NULLS LAST, test_recall DESC NULLS LAST, train_f1 DESC NULLS LAST, run_id
       ) AS rank, * EXCLUDE (run_id)
FROM runs"""

BEST_TRIAL = f"""
WITH trials AS (SELECT *, {number("entry", "score")} AS score FROM {_build_unnest_entries_sql("tree_reports", "optimization_log")})
SELECT run_id, (count(*) OVER in_run)::INT AS n_trials, (count(score) OVER in_run)::INT AS n_scored,
       {number("entry", "trial")}::INT AS trial, score,
       {number("entry", "cv_f1")} AS cv_f1, {number("entry", "val_f1")} AS val_f1,
       {number("entry", "params.max_depth")}::INT AS max_depth,
       {number("entry", "params.learning_rate")} AS learning_rate,
       {number("entry", "params.subsample")} AS subsample,
       {number("entry", "params.colsample_bytree")} AS colsample_bytree,
       {number("entry", "params.min_child_weight")}::INT AS min_child_weight,
       {number("entry", "params.gamma")} AS gamma
FROM trials WINDOW in_run AS (PARTITION BY run_id)
QUALIFY score IS NOT NULL AND row_number() OVER (PARTITION BY run_id ORDER BY score DESC NULLS LAST, place) = 1"""
