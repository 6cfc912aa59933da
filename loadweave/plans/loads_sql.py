"""DuckDB reference queries for the ``loads`` jobs."""

SPLIT_BY_SHARES = """
CASE WHEN hour_index < floor(n * 0.7::DOUBLE) THEN 'train'
     WHEN hour_index < floor(n * 0.7::DOUBLE) + floor(n * 0.15::DOUBLE) THEN 'val' ELSE 'test' END"""
SPLIT_AT_DATES = """
CASE WHEN hour_ts <= TIMESTAMP '2023-03-19 23:00:00' THEN 'train'
     WHEN hour_ts <= TIMESTAMP '2023-03-26 23:00:00' THEN 'val' ELSE 'test' END"""


def build_hourly_ctes(split_expr: str) -> str:
    """Build the shared CTEs for a split expression: dense hourly grid, network labels, thresholds and scaling."""
    return f"""
placed AS (
    SELECT meter_id, date_trunc('hour', ts) AS hour_ts, CASE WHEN isfinite(kw) THEN kw ELSE 0 END AS kw
    FROM meter_readings WHERE meter_id IS NOT NULL AND ts IS NOT NULL
),
ticks AS (
    SELECT unnest(generate_series(min(hour_ts), max(hour_ts), INTERVAL 1 HOUR)) AS hour_ts FROM placed
),
calendar AS (
    SELECT hour_ts, hour_index, {split_expr} AS split
    FROM (SELECT hour_ts, row_number() OVER (ORDER BY hour_ts) - 1 AS hour_index, count(*) OVER () AS n FROM ticks)
),
hourly AS (
    SELECT meter_id, hour_ts, hour_index, split, coalesce(mean_kw, 0) AS load_kw, coalesce(n, 0) AS n_readings
    FROM (SELECT meter_id, unnest((SELECT list(hour_ts) FROM ticks)) AS hour_ts
          FROM (SELECT DISTINCT meter_id FROM placed))
    JOIN calendar USING (hour_ts)
    LEFT JOIN (SELECT meter_id, hour_ts, count(*) AS n,
                      CASE WHEN min(kw) = max(kw) THEN min(kw) ELSE avg(kw) END AS mean_kw
               FROM placed GROUP BY meter_id, hour_ts) USING (meter_id, hour_ts)
),
totals AS (SELECT hour_ts, hour_index, split, sum(load_kw) AS load_total_kw FROM hourly GROUP BY ALL),
network AS (
    SELECT *, coalesce(load_total_kw > threshold_kw, false)::INT AS label
    FROM (SELECT *, (SELECT quantile_cont(load_total_kw, 0.95::DOUBLE) FROM totals WHERE split = 'train')
                    AS threshold_kw FROM totals)
),
calibrated AS (
    SELECT meter_id, min(load_kw) AS min_kw, max(load_kw) AS max_kw,
           CASE WHEN min(load_kw) = max(load_kw) THEN 1 ELSE max(load_kw) - min(load_kw) END AS divisor,
           list(load_kw ORDER BY load_kw) AS rising, 0.95::DOUBLE * (count(*) - 1) AS place
    FROM hourly WHERE split = 'train' GROUP BY meter_id
),
own_thresholds AS (
    SELECT meter_id, low + (high - low) * (place - floor(place)) AS threshold_kw
    FROM (SELECT *, rising[floor(place)::INT + 1] AS low, rising[ceil(place)::INT + 1] AS high FROM calibrated)
),
own_labels AS (
    SELECT *, coalesce(load_kw > threshold_kw, false)::INT AS label
    FROM hourly LEFT JOIN own_thresholds USING (meter_id)
),
scaled_loads AS (
    SELECT hourly.*, min_kw, max_kw, divisor, (load_kw - min_kw) / divisor AS scaled
    FROM hourly JOIN calibrated USING (meter_id)
)"""


HOURLY_CTES = build_hourly_ctes(SPLIT_BY_SHARES)
PREVIOUS_DAY_WINDOW = "ORDER BY hour_ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING"

MISSING_VALUE_PROFILE = """
SELECT meter_id, count(*) AS n_rows, count(*) - count(ts) AS n_no_time,
       count(*) FILTER (kw IS NULL OR NOT isfinite(kw)) AS n_missing_kw,
       count(*) FILTER (received_at > ts + INTERVAL 24 HOUR) AS n_late,
       count(ts) - count(DISTINCT ts) AS n_repeats,
       (SELECT coalesce(date_diff('hour', date_trunc('hour', min(ts)), date_trunc('hour', max(ts))) + 1, 0)
        FROM meter_readings WHERE meter_id IS NOT NULL) - count(DISTINCT date_trunc('hour', ts)) AS n_empty_hours
FROM meter_readings WHERE meter_id IS NOT NULL GROUP BY meter_id"""

RESAMPLE_HOURLY = (
    f"WITH {HOURLY_CTES} SELECT meter_id, hour_ts, load_kw, n_readings FROM hourly"
)

METER_ACTIVATION = f"""
WITH {HOURLY_CTES},
spans AS (
    SELECT meter_id, min(hour_ts) FILTER (load_kw <> 0) AS first_active_ts,
           max(hour_ts) FILTER (load_kw <> 0) AS last_active_ts
    FROM hourly GROUP BY meter_id
)
SELECT meter_id, first_active_ts, last_active_ts,
       count(*) FILTER (first_active_ts IS NULL OR hour_ts < first_active_ts) AS n_leading_hours,
       avg(load_kw) FILTER (hour_ts BETWEEN first_active_ts AND last_active_ts) AS active_mean_kw,
       count(*) FILTER (split = 'train' AND load_kw <> 0) = 0 AS idle_in_calibration
FROM hourly JOIN spans USING (meter_id) GROUP BY meter_id, first_active_ts, last_active_ts"""

CONGESTION_THRESHOLD = f"""
WITH {HOURLY_CTES}
SELECT max(threshold_kw) AS threshold_kw, count(*) AS n_hours, count(*) FILTER (split = 'train') AS n_calibration,
       min(hour_ts) FILTER (split = 'train') AS calibration_start,
       max(hour_ts) FILTER (split = 'train') AS calibration_end,
       count(*) FILTER (label = 1) AS n_congested,
       count(*) FILTER (label = 1 AND split = 'train') AS n_congested_calibration,
       min(load_total_kw) AS min_total_kw, max(load_total_kw) AS max_total_kw
FROM network"""

CONGESTION_LABELS = f"WITH {HOURLY_CTES} SELECT hour_ts, load_total_kw, threshold_kw, label FROM network"

METER_QUANTILE_LABELS = f"WITH {HOURLY_CTES} SELECT meter_id, hour_ts, load_kw, threshold_kw, label FROM own_labels"

PEAK_QUANTILE_LABELS = f"""
WITH {HOURLY_CTES}
SELECT meter_id, hour_ts, load_kw, threshold_kw, coalesce(load_kw > threshold_kw, false)::INT AS label
FROM (SELECT *, (SELECT quantile_cont(max_kw, 0.95::DOUBLE) FROM calibrated) AS threshold_kw FROM hourly)"""

MINMAX_FIT = f"""
WITH {HOURLY_CTES}
SELECT meter_id, min_kw, max_kw, divisor, min(scaled) AS scaled_min, max(scaled) AS scaled_max,
       count(*) FILTER (load_kw < min_kw OR load_kw > max_kw) AS n_outside
FROM scaled_loads GROUP BY meter_id, min_kw, max_kw, divisor"""

MINMAX_SCALE = f"""
WITH {HOURLY_CTES}
SELECT meter_id, hour_ts, scaled, load_total_kw, label, split FROM scaled_loads JOIN network USING (hour_ts, split)"""

WINDOW_CTES = f"""
windows AS (
    SELECT meter_id, hour_ts AS target_ts, list(scaled::FLOAT) OVER (PARTITION BY meter_id {PREVIOUS_DAY_WINDOW}) AS x,
           scaled::FLOAT AS y, label, split
    FROM scaled_loads JOIN network USING (hour_ts, hour_index, split) QUALIFY hour_index >= 24
)"""

SLIDING_WINDOWS = f"WITH {HOURLY_CTES}, {WINDOW_CTES} SELECT * FROM windows"

LAG_FEATURES = f"""
WITH {HOURLY_CTES}
SELECT meter_id, hour_ts AS target_ts, x[24] AS lag_1, x[23] AS lag_2, x[1] AS lag_24, list_avg(x) AS mean_24,
       list_stddev_samp(x) AS std_24, list_min(x) AS min_24, list_max(x) AS max_24, label
FROM (SELECT *, list(load_kw) OVER (PARTITION BY meter_id {PREVIOUS_DAY_WINDOW}) AS x FROM own_labels)
WHERE hour_index >= 24"""

SPLIT_CHRONOLOGICAL = (
    f"WITH {HOURLY_CTES} SELECT hour_ts, hour_index, split, label FROM network"
)

SPLIT_BY_DATES = f"""
WITH {HOURLY_CTES}
SELECT {SPLIT_AT_DATES} AS split,
       meter_id, count(*) AS n_hours, min(hour_ts) AS first_hour, max(hour_ts) AS last_hour,
       avg(load_kw) AS mean_kw, max(load_kw) AS max_kw
FROM hourly GROUP BY 1, 2"""

HOURLY_WIDE_EXPORT = f"""
WITH {HOURLY_CTES}
SELECT hour_ts, count(*) AS n_meters, list(load_kw ORDER BY meter_id) AS loads, sum(load_kw) AS load_total_kw
FROM hourly GROUP BY hour_ts"""

FLAT_WINDOW_EXPORT = f"""
WITH {HOURLY_CTES},
blocks AS (SELECT meter_id, (row_number() OVER (ORDER BY meter_id) - 1) // 32 AS block_no FROM calibrated),
cells AS (
    SELECT block_no, hour_ts, hour_index, split, count(*) AS n_meters,
           string_agg(if(scaled < 0, '-', '') || abs(scaled)::VARCHAR::DECIMAL(38, 6), ',' ORDER BY meter_id) AS cells
    FROM scaled_loads JOIN blocks USING (meter_id) GROUP BY block_no, hour_ts, hour_index, split
)
SELECT hour_ts AS target_ts, block_no, split, (n_meters * 24)::INT AS n_values,
       string_agg(cells, ',') OVER (PARTITION BY block_no {PREVIOUS_DAY_WINDOW}) AS line
FROM cells QUALIFY hour_index >= 24"""
