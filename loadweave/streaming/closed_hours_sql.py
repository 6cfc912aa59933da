"""DuckDB reference query for the ``closed_hours`` table, computed over all readings in one batch."""

from loadweave.plans.loads_sql import HOURLY_CTES

STREAM_CLOSED_HOURS = f"""
WITH {HOURLY_CTES},
in_time AS (
    SELECT meter_id, date_trunc('hour', ts) AS hour_ts, max(ts) AS latest,
           avg(CASE WHEN isfinite(kw) THEN kw ELSE 0 END) AS load_kw, count(*) AS n
    FROM meter_readings
    WHERE meter_id IS NOT NULL AND ts <= received_at AND received_at < date_trunc('hour', ts) + INTERVAL 9 HOUR
    GROUP BY 1, 2
),
closed AS (
    SELECT unnest(generate_series(min(hour_ts), max(latest) - INTERVAL 9 HOUR, INTERVAL 1 HOUR)) AS hour_ts FROM in_time
)
SELECT *, coalesce(load_total_kw > threshold_kw, false)::INT AS label
FROM (SELECT hour_ts, coalesce(sum(load_kw), 0) AS load_total_kw, count(meter_id) AS n_meters,
             coalesce(sum(n), 0)::BIGINT AS n_readings, (SELECT max(threshold_kw) FROM network) AS threshold_kw
      FROM closed LEFT JOIN in_time USING (hour_ts) GROUP BY hour_ts)"""
