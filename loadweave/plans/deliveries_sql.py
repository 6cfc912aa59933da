"""DuckDB reference SQL for the final tables of the ``deliveries`` jobs, computed over all readings at once."""

from loadweave.plans.loads_sql import HOURLY_CTES

HOURLY_LATE_MERGE = f"""
WITH {HOURLY_CTES},
arrivals AS (
    SELECT meter_id, date_trunc('hour', ts) AS hour_ts,
           max(CASE WHEN received_at < TIMESTAMP '2023-03-20' THEN 1
                    WHEN received_at < TIMESTAMP '2023-03-27' THEN 2 ELSE 3 END) AS last_delivery
    FROM meter_readings GROUP BY 1, 2
)
SELECT meter_id, hour_ts, load_kw, n_readings, last_delivery FROM hourly LEFT JOIN arrivals USING (meter_id, hour_ts)"""

LATEST_READING_UPSERT = """
SELECT meter_id, ts, kw, received_at, min(received_at) OVER (PARTITION BY meter_id, ts) AS first_received_at
FROM (SELECT * REPLACE (CASE WHEN isfinite(kw) THEN kw END AS kw) FROM meter_readings)
WHERE meter_id IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY meter_id, ts ORDER BY received_at DESC, kw DESC NULLS LAST) = 1"""
