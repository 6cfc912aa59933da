"""DuckDB reference queries for the streaming ``loads`` jobs' final tables, computed over all readings in one batch."""

from loadweave.plans.loads_sql import HOURLY_CTES

STREAM_HOURLY_LOADS = """
SELECT meter_id, date_trunc('hour', ts) AS hour_ts,
       avg(CASE WHEN isfinite(kw) THEN kw ELSE 0 END) AS load_kw, count(*) AS n_readings
FROM meter_readings WHERE meter_id IS NOT NULL AND received_at <= ts + INTERVAL 24 HOUR GROUP BY 1, 2"""

STREAM_CONGESTION_ALERTS = f"""
WITH {HOURLY_CTES}
SELECT hour_ts, load_total_kw, threshold_kw, count(*) FILTER (n_readings > 0) AS n_meters
FROM network JOIN hourly USING (hour_ts) WHERE label = 1 GROUP BY hour_ts, load_total_kw, threshold_kw"""

STREAM_METER_ALERTS = f"""
WITH {HOURLY_CTES}
SELECT meter_id, hour_ts, load_kw, threshold_kw, n_readings FROM own_labels WHERE label = 1 AND n_readings > 0"""
