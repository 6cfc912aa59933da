"""DuckDB reference query for the ``repair`` job."""

REPAIR_LOAD_HISTORY = """
WITH measured AS (
    SELECT meter_id, date_trunc('hour', ts) AS hour_ts, avg(kw) AS kw, count(*) AS n, bool_or(kw <> 0) AS active
    FROM archive_readings WHERE meter_id IS NOT NULL AND ts IS NOT NULL AND isfinite(kw) GROUP BY 1, 2
),
in_service AS (
    SELECT meter_id, unnest(generate_series(min(hour_ts), max(hour_ts), INTERVAL 1 HOUR)) AS hour_ts
    FROM measured WHERE active GROUP BY meter_id
),
between_readings AS (
    SELECT s.*, a.kw AS kw_before, b.kw AS kw_after, a.n,
           date_diff('hour', a.hour_ts, s.hour_ts) AS since, date_diff('hour', a.hour_ts, b.hour_ts) AS apart
    FROM in_service s ASOF JOIN measured a ON a.meter_id = s.meter_id AND s.hour_ts >= a.hour_ts
    ASOF JOIN measured b ON b.meter_id = s.meter_id AND s.hour_ts <= b.hour_ts
)
SELECT meter_id, hour_ts, kw_before + (kw_after - kw_before) * since / greatest(apart, 1) AS load_kw,
       if(apart = 0, n, 0) AS n_readings, greatest(apart - 1, 0) AS gap_hours
FROM between_readings"""
