"""DuckDB reference queries for the ``tabular`` jobs."""

SAMPLE_CTES = """
resolved AS (
    SELECT own.* EXCLUDE (label), coalesce(own.label, filed.label) AS label,
           CASE WHEN own.label IS NULL THEN 'file' ELSE 'own' END AS label_source
    FROM tabular_rows own LEFT JOIN label_rows filed USING (file_id, row_no)
),
samples AS (SELECT * FROM resolved WHERE label IN (0, 1) AND split IN ('train', 'val', 'test'))"""

TABULAR_TRAINING_ROWS = f"""
WITH {SAMPLE_CTES}
SELECT sample_id, split, label, label_source, list_value(*COLUMNS('^mt_[0-9]+$')) AS loads FROM samples"""


def _build_numeric_cast_sql(column: str) -> str:
    timestamp_expr = f"try_strptime({column}, '%Y-%m-%d %H:%M:%S')"
    return f"""
    CASE WHEN bool_and({column} IS NOT DISTINCT FROM strftime({timestamp_expr}, '%Y-%m-%d %H:%M:%S')) OVER ()
         THEN epoch({timestamp_expr})::BIGINT
         WHEN {column} IS NULL THEN -1
         ELSE dense_rank() OVER (ORDER BY {column} IS NULL, first_{column}) - 1 END AS {column}"""


COERCE_TEXT_FEATURES = f"""
SELECT sample_id, {_build_numeric_cast_sql("mt_tariff")}, {_build_numeric_cast_sql("mt_serviced")}
FROM (SELECT *, min(sample_id) OVER (PARTITION BY mt_tariff) AS first_mt_tariff,
             min(sample_id) OVER (PARTITION BY mt_serviced) AS first_mt_serviced FROM tabular_rows)"""

LABEL_QUALITY_GATES = f"""
WITH {SAMPLE_CTES},
counts AS (
    SELECT file_id, count(*) AS n_rows, count(*) FILTER (label IS NULL) AS n_null,
           count(*) FILTER (label NOT IN (0, 1)) AS n_other,
           count(*) FILTER (label = 0) AS n_zero, count(*) FILTER (label = 1) AS n_one
    FROM resolved GROUP BY file_id
)
SELECT file_id, 'missing_label' AS gate, n_null AS n FROM counts WHERE n_null > 0
UNION ALL SELECT file_id, 'not_binary', n_other FROM counts WHERE n_other > 0
UNION ALL SELECT file_id, 'single_class', n_zero + n_one FROM counts WHERE least(n_zero, n_one) = 0
UNION ALL SELECT file_id, 'small_minority', least(n_zero, n_one) FROM counts WHERE least(n_zero, n_one) IN (1, 2)
UNION ALL SELECT file_id, 'length_mismatch', n_filed - n_rows
FROM counts JOIN (SELECT file_id, count(*) AS n_filed FROM label_rows GROUP BY file_id) USING (file_id)
WHERE n_filed <> n_rows"""

STRATIFIED_FOLDS = f"""
WITH {SAMPLE_CTES},
train AS (
    SELECT sample_id, label, min(sample_id) OVER (PARTITION BY label) AS class_start,
           row_number() OVER (PARTITION BY label ORDER BY sample_id) AS place
    FROM samples WHERE split = 'train'
),
dealt AS (SELECT label, (row_number() OVER (ORDER BY class_start, sample_id) - 1) % 5 AS fold FROM train)
SELECT sample_id, label, fold::INT AS fold
FROM train JOIN (SELECT *, row_number() OVER (PARTITION BY label ORDER BY fold) AS place FROM dealt)
USING (label, place)"""

SPLIT_CLASS_BALANCE = f"""
WITH {SAMPLE_CTES},
counts AS (
    SELECT split, label, count(sample_id) AS n
    FROM (VALUES ('train', 0), ('train', 1), ('val', 0), ('val', 1), ('test', 0), ('test', 1)) cells(split, label)
    LEFT JOIN samples USING (split, label) GROUP BY split, label
)
SELECT split, label, n, coalesce(n / nullif(sum(n) OVER in_split, 0), 0) AS share,
       min(n) OVER in_split > 0 AS both_classes,
       CASE WHEN min(n) OVER in_split > 0 THEN sum(n) OVER in_split / (2 * n) ELSE 1 END AS class_weight
FROM counts WINDOW in_split AS (PARTITION BY split)"""
