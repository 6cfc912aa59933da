"""DuckDB reference queries for the ``topology`` jobs."""

STORED_GRAPH = """
nodes AS (SELECT DISTINCT node FROM (SELECT unnest([src, dst]) AS node FROM meter_links) WHERE node IS NOT NULL),
edges AS (SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM meter_links WHERE src <> dst)"""

DEGREES = """
arcs AS (SELECT src, dst FROM edges UNION ALL SELECT dst, src FROM edges),
degrees AS (SELECT node, count(dst) AS degree FROM nodes LEFT JOIN arcs ON src = node GROUP BY node),
normalised AS (
    SELECT src, dst, 1 / sqrt((sender.degree + 1) * (receiver.degree + 1)) AS weight
    FROM (FROM arcs UNION ALL SELECT node, node FROM nodes)
    JOIN degrees sender ON sender.node = src JOIN degrees receiver ON receiver.node = dst
)"""

# Seed the recursion with local minima only: a component's smallest id is smaller than all its neighbours.
COMPONENTS = """
reached(node, origin) AS (
    SELECT node, node FROM nodes WHERE node NOT IN (SELECT dst FROM edges)
    UNION SELECT dst, origin FROM reached JOIN arcs ON src = node WHERE origin < dst
),
members AS (
    SELECT *, count(*) OVER (PARTITION BY component) AS component_size
    FROM (SELECT node, min(origin) AS component FROM reached GROUP BY node)
)"""

GRAPH_INFO = f"""
WITH {STORED_GRAPH}, {DEGREES}
SELECT count(*) AS n_nodes, (SELECT count(*) FROM edges) AS n_edges,
       coalesce((SELECT count(*) FROM edges) / nullif(count(*) * (count(*) - 1) / 2, 0), 0) AS density,
       count(*) FILTER (degree = 0) AS n_isolated,
       min(degree) AS min_degree, avg(degree) AS mean_degree, max(degree) AS max_degree
FROM degrees"""

NODE_DEGREES = f"WITH {STORED_GRAPH}, {DEGREES} SELECT node AS meter_id, degree, degree = 0 AS isolated FROM degrees"

DEGREE_HISTOGRAM = f"""
WITH {STORED_GRAPH}, {DEGREES},
spans AS (SELECT degree, min(degree) OVER () AS lo, max(degree) OVER () AS hi FROM degrees),
placed AS (SELECT CASE WHEN lo = hi THEN 15 ELSE least(30 * (degree - lo) // (hi - lo), 29) END AS bin FROM spans),
bins AS (
    SELECT unnest(range(30))::INT AS bin, lo - (lo = hi)::INT / 2 AS start, greatest(hi - lo, 1) AS width
    FROM (SELECT DISTINCT lo, hi FROM spans)
)
SELECT bin, start + bin * width / 30 AS bin_start, start + (bin + 1) * width / 30 AS bin_end,
       count(placed.bin) AS n_nodes
FROM bins LEFT JOIN placed USING (bin) GROUP BY bin, start, width"""

CONNECTED_COMPONENTS = f"""
WITH RECURSIVE {STORED_GRAPH}, {DEGREES}, {COMPONENTS}
SELECT node AS meter_id, component, component_size FROM members"""

LARGEST_COMPONENT_SUBGRAPH = f"""
WITH RECURSIVE {STORED_GRAPH}, {DEGREES}, {COMPONENTS}
SELECT src, dst, low.degree AS src_degree, high.degree AS dst_degree, component_size
FROM edges JOIN members ON members.node = src JOIN degrees low ON low.node = src JOIN degrees high ON high.node = dst
WHERE component = (SELECT first(component ORDER BY component_size DESC, component) FROM members)"""

NORMALIZED_ADJACENCY = f"WITH {STORED_GRAPH}, {DEGREES} SELECT * FROM normalised"
