"""DuckDB reference query for the samples of the two per-meter schemes in ``label_schemes``."""

from loadweave.plans.exports_sql import PARSED_CTES
from loadweave.plans.loads_sql import (
    PREVIOUS_DAY_WINDOW,
    SPLIT_AT_DATES,
    build_hourly_ctes,
)

PREPARE_BY_LABEL_SCHEME = f"""
WITH {PARSED_CTES}, meter_readings AS (FROM parsed), {build_hourly_ctes(SPLIT_AT_DATES)},
thresholds AS (
    SELECT 'per_node_quantile' AS scheme, meter_id, threshold_kw FROM own_thresholds
    UNION ALL SELECT 'global_from_node_max', meter_id, quantile_cont(max_kw, 0.95::DOUBLE) OVER () FROM calibrated
)
SELECT scheme, meter_id, hour_ts AS target_ts, split,
       list(scaled::FLOAT) OVER (PARTITION BY scheme, meter_id {PREVIOUS_DAY_WINDOW}) AS x, scaled::FLOAT AS y,
       load_kw, threshold_kw, (load_kw > threshold_kw)::INT AS label
FROM scaled_loads JOIN thresholds USING (meter_id) QUALIFY hour_index >= 24"""
