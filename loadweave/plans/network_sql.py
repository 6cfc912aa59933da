"""DuckDB reference queries for the ``network`` jobs."""

from loadweave.plans.evaluation_sql import build_metrics_sql
from loadweave.plans.loads_sql import HOURLY_CTES

HOUR_COVERAGE_AUDIT = f"""
WITH {HOURLY_CTES},
habits AS (SELECT meter_id, quantile_disc(n_readings, 0.5) AS usual FROM hourly WHERE n_readings > 0 GROUP BY meter_id)
SELECT hour_ts, sum(n_readings)::BIGINT AS n_readings, count(*) FILTER (n_readings = 0) AS n_silent_meters,
       count(*) FILTER (n_readings >= 2 * usual) AS n_doubled_meters,
       CASE WHEN n_silent_meters > count(*) / 2 THEN 'skipped' WHEN n_doubled_meters > count(*) / 2 THEN 'doubled'
            ELSE 'normal' END AS status
FROM hourly JOIN habits USING (meter_id) GROUP BY hour_ts"""

CONGESTION_CONTRIBUTORS = f"""
WITH {HOURLY_CTES}
SELECT *, excess_kw / sum(excess_kw) OVER () AS excess_share
FROM (SELECT meter_id, avg(load_kw) FILTER (label = 0) AS normal_mean_kw,
             avg(load_kw) FILTER (label = 1) AS congested_mean_kw, congested_mean_kw - normal_mean_kw AS excess_kw
      FROM hourly JOIN network USING (hour_ts) GROUP BY meter_id)"""

PERSISTENCE_BASELINE = f"""
WITH {HOURLY_CTES},
forecasts AS (
    SELECT unnest([1, 24]) AS lag_hours, unnest(earlier) AS y_pred, label AS y_true, split
    FROM (SELECT *, [lag(label, 1) OVER in_time, lag(label, 24) OVER in_time] AS earlier
          FROM network WINDOW in_time AS (ORDER BY hour_ts))
    WHERE hour_index >= 24
)
SELECT * FROM {build_metrics_sql("forecasts", "lag_hours, split")}"""
