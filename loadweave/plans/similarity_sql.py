"""Brute-force DuckDB reference queries for the ``similarity`` jobs."""

from loadweave.plans.loads_sql import HOURLY_CTES
from loadweave.plans.topology_sql import COMPONENTS, DEGREES

PAIR_CTES = f"""{HOURLY_CTES},
nodes AS (SELECT meter_id AS node FROM calibrated WHERE min_kw < max_kw),
profiles AS (SELECT meter_id, hour_ts, load_kw FROM hourly JOIN nodes ON node = meter_id WHERE split = 'train'),
pairs AS (
    SELECT a.meter_id AS src, b.meter_id AS dst, corr(a.load_kw, b.load_kw) AS r
    FROM profiles a JOIN profiles b ON a.hour_ts = b.hour_ts AND a.meter_id < b.meter_id GROUP BY ALL
),
edges AS (SELECT * FROM pairs WHERE r::FLOAT >= 0.85::DOUBLE::FLOAT)"""

METER_VARIANCE_SCREEN = f"""
WITH {HOURLY_CTES}
SELECT meter_id, avg(load_kw) FILTER (split = 'train') AS mean_kw,
       stddev_samp(load_kw) FILTER (split = 'train') AS std_kw,
       count(DISTINCT load_kw) FILTER (split = 'train') > 1 AS kept
FROM hourly GROUP BY meter_id"""

PAIR_CORRELATION = (
    f"WITH {PAIR_CTES} SELECT src AS meter_a, dst AS meter_b, r FROM pairs"
)

SIMILARITY_EDGES = f"WITH {PAIR_CTES} SELECT * FROM edges"

NEAREST_METERS = f"""
WITH {PAIR_CTES},
ranked AS (
    SELECT src, row_number() OVER (PARTITION BY src ORDER BY r::FLOAT DESC, dst)::INT AS rank, dst, r
    FROM (FROM edges UNION ALL SELECT dst, src, r FROM edges) QUALIFY rank <= 5
)
SELECT own.src AS meter_id, own.rank, own.dst AS neighbour_id, own.r, back.rank IS NOT NULL AS mutual
FROM ranked own LEFT JOIN ranked back ON back.src = own.dst AND back.dst = own.src"""

CORRELATION_SUMMARY = f"""
WITH {PAIR_CTES}
SELECT (SELECT count(*) FROM nodes) AS n_meters, (SELECT count(*) FROM pairs) AS n_pairs,
       min(r) AS min_r, max(r) AS max_r, avg(r) AS mean_r
FROM (SELECT r FROM pairs UNION ALL SELECT r FROM pairs UNION ALL SELECT 0 FROM nodes)"""

CORRELATION_QUANTILES = f"""
WITH {PAIR_CTES}
SELECT unnest([25, 50, 75, 85, 90]) AS percent, n_pairs, unnest(quantiles) AS r
FROM (SELECT count(*) AS n_pairs, quantile_cont(r, [0.25, 0.5, 0.75, 0.85, 0.9]) AS quantiles FROM pairs)"""

CORRELATION_THRESHOLD_SWEEP = f"""
WITH {PAIR_CTES},
levels AS (SELECT unnest(range(50, 91, 5))::INT AS threshold_percent),
ends AS (SELECT unnest([src, dst]) AS node, r FROM pairs)
SELECT threshold_percent, (SELECT count(*) FROM nodes) AS n_nodes, count(node) // 2 AS n_edges,
       coalesce(count(node) / nullif((SELECT count(*) FROM ends), 0), 0) AS density,
       (SELECT count(*) FROM nodes) - count(DISTINCT node) AS n_isolated
FROM levels LEFT JOIN ends ON r::FLOAT >= (threshold_percent / 100)::FLOAT GROUP BY threshold_percent"""

BUILD_SIMILARITY_GRAPH = f"""
WITH RECURSIVE {PAIR_CTES}, {DEGREES}, {COMPONENTS}
SELECT node AS meter_id, row_number() OVER (ORDER BY node) - 1 AS node_index, degree, component, component_size
FROM degrees JOIN members USING (node)"""

WEIGHTED_GRAPH_PROPAGATION = f"""
WITH {PAIR_CTES},
matrix AS (SELECT * FROM edges UNION ALL SELECT dst, src, r FROM edges UNION ALL SELECT node, node, 1 FROM nodes),
strengths AS (SELECT dst AS node, sum(r) AS strength FROM matrix GROUP BY dst)
SELECT dst AS meter_id, hour_ts, receiver.strength,
       sum(scaled * r / sqrt(receiver.strength * sender.strength)) AS smoothed
FROM matrix JOIN strengths receiver ON receiver.node = dst JOIN strengths sender ON sender.node = src
JOIN scaled_loads ON scaled_loads.meter_id = src GROUP BY dst, hour_ts, receiver.strength"""

GRAPH_REFRESH_MERGE = f"""
WITH {PAIR_CTES},
kept AS (SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM meter_links WHERE src <> dst)
SELECT src, dst,
       CASE WHEN kept.src IS NULL THEN 'inserted' WHEN r IS NOT NULL THEN 'confirmed'
            WHEN src IN (FROM nodes) AND dst IN (FROM nodes) THEN 'deleted' ELSE 'untouched' END AS action, r
FROM kept FULL JOIN edges USING (src, dst)"""
