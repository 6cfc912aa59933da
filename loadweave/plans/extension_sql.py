"""DuckDB reference query for the ``extension`` backfill: a full recompute, fitted on the first delivery only."""

from loadweave.plans.exports_sql import PARSED_CTES
from loadweave.plans.loads_sql import HOURLY_CTES, PREVIOUS_DAY_WINDOW

_FIRST_DELIVERY = (
    "FROM parsed QUALIFY max(ts) OVER (PARTITION BY file_id) <= '2023-03-20 00:00'"
)


def _build_hourly_query(readings_sql: str, select_sql: str) -> str:
    return f"WITH meter_readings AS ({readings_sql}), {HOURLY_CTES} {select_sql}"


EXTEND_PREPARATION = f"""
WITH {PARSED_CTES},
scaler AS ({_build_hourly_query(_FIRST_DELIVERY, "SELECT meter_id, min_kw, divisor FROM calibrated")}),
threshold AS ({_build_hourly_query(_FIRST_DELIVERY, "SELECT max(threshold_kw) FROM network")}),
all_loads AS ({_build_hourly_query("FROM parsed", "SELECT hourly.*, load_total_kw FROM hourly JOIN totals USING (hour_ts)")})
SELECT meter_id, hour_ts AS target_ts, list(y) OVER (PARTITION BY meter_id {PREVIOUS_DAY_WINDOW}) AS x, y, load_total_kw,
       threshold_kw, (load_total_kw > threshold_kw)::INT AS label
FROM (SELECT *, ((load_kw - coalesce(min_kw, 0)) / coalesce(divisor, 1))::FLOAT AS y, (FROM threshold) AS threshold_kw
      FROM all_loads LEFT JOIN scaler USING (meter_id))
QUALIFY len(x) = 24"""
