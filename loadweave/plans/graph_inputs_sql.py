"""DuckDB reference queries for the ``graph_inputs`` jobs."""

from loadweave.plans.loads_sql import HOURLY_CTES, PREVIOUS_DAY_WINDOW, WINDOW_CTES
from loadweave.plans.topology_sql import DEGREES

POSITION_CTES = r"""
listed AS (
    SELECT regexp_replace(line, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS meter_id, min(line_no) AS line_no
    FROM node_list_lines GROUP BY 1 HAVING meter_id <> ''
),
measured AS (
    SELECT meter_id, row_number() OVER (ORDER BY meter_id) - 1 AS column_index
    FROM (SELECT DISTINCT meter_id FROM meter_readings WHERE meter_id IS NOT NULL AND ts IS NOT NULL)
),
positions AS (
    SELECT meter_id, row_number() OVER (ORDER BY line_no) - 1 AS list_index, column_index,
           CASE WHEN column_index IS NOT NULL THEN count(column_index) OVER (ORDER BY line_no) - 1 END AS node_index
    FROM listed LEFT JOIN measured USING (meter_id)
)"""

MODEL_GRAPH_CTES = f"""{POSITION_CTES},
nodes AS (SELECT meter_id AS node FROM positions WHERE node_index IS NOT NULL),
edges AS (
    SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
    FROM meter_links WHERE src <> dst AND src IN (FROM nodes) AND dst IN (FROM nodes)
), {DEGREES}"""

_HOP_CTE_TEMPLATE = """
hop_{number} AS (
    SELECT dst AS meter_id, hour_ts, sum(weight * value) AS value
    FROM normalised JOIN hop_{previous} ON meter_id = src GROUP BY dst, hour_ts
)"""

HOP_CTES = f"""{HOURLY_CTES}, {MODEL_GRAPH_CTES},
hop_0 AS (SELECT meter_id, hour_ts, scaled AS value FROM scaled_loads),
{",".join(_HOP_CTE_TEMPLATE.format(number=hop, previous=hop - 1) for hop in (1, 2, 3))}"""

NODE_LIST_POSITIONS = f"WITH {POSITION_CTES} SELECT * FROM positions"

DIRECTED_EDGE_INDEX = f"""
WITH {MODEL_GRAPH_CTES}
SELECT sender.node_index AS src_index, receiver.node_index AS dst_index, src, dst
FROM arcs JOIN positions sender ON sender.meter_id = src JOIN positions receiver ON receiver.meter_id = dst"""

PREPARE_GRAPH_SAMPLES = f"""
WITH {HOURLY_CTES}, {WINDOW_CTES}, {MODEL_GRAPH_CTES}
SELECT target_ts, node_index, meter_id, x, degree, label, split
FROM windows JOIN positions USING (meter_id) JOIN degrees ON node = meter_id"""

PROPAGATE_LOADS = f"""
WITH {HOP_CTES}
SELECT meter_id, hour_ts, hop_1.value AS hop_1, hop_2.value AS hop_2, hop_3.value AS hop_3
FROM hop_1 JOIN hop_2 USING (meter_id, hour_ts) JOIN hop_3 USING (meter_id, hour_ts)"""

GRAPH_READOUT = f"""
WITH {HOP_CTES}
SELECT hour_ts AS target_ts, list(mean) OVER ({PREVIOUS_DAY_WINDOW}) AS pooled, n_nodes, label, split
FROM (SELECT hour_ts, avg(value) AS mean, count(*) AS n_nodes FROM hop_3 GROUP BY hour_ts)
JOIN network USING (hour_ts) QUALIFY hour_index >= 24"""
