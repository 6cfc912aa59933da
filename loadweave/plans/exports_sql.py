"""DuckDB reference SQL for the ``exports`` jobs."""

PARSED_CTES = r"""
split_lines AS (
    SELECT file_id, line_no, coalesce(trim(line, e' \t\r'), '') = '' AS blank,
           [regexp_replace(trim(field, e' \t\r'), '(?s)^"(.*)"$', '\1') FOR field IN string_split(line, ';')] AS fields
    FROM load_export_lines
),
timed_lines AS (
    SELECT split_lines.*, header,
           CASE WHEN strftime(try_strptime(fields[1], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = fields[1]
                THEN try_strptime(fields[1], '%Y-%m-%d %H:%M:%S') END AS ts
    FROM split_lines
    LEFT JOIN (SELECT file_id, fields AS header FROM split_lines WHERE line_no = 0 AND NOT blank) USING (file_id)
),
classified_lines AS (
    SELECT *, CASE WHEN blank THEN 'blank' WHEN line_no = 0 THEN 'header' WHEN header IS NULL THEN 'no_header'
                   WHEN len(fields) > len(header) THEN 'too_wide' WHEN ts IS NULL THEN 'bad_time'
                   ELSE 'good' END AS status
    FROM timed_lines
),
parsed AS (
    SELECT file_id, line_no, (place - 1)::INT AS column_no, header[place] AS meter_id, ts, fields[place] AS cell,
           CASE WHEN regexp_full_match(cell, '-?[0-9]+(,[0-9]+)?') THEN replace(cell, ',', '.')::DOUBLE END AS kw
    FROM (SELECT *, unnest(generate_series(2, len(header))) AS place FROM classified_lines WHERE status = 'good')
    WHERE header[place] <> ''
)"""

PARSE_LOAD_EXPORTS = f"WITH {PARSED_CTES} SELECT file_id, line_no, column_no, meter_id, ts, kw FROM parsed"

EXPORT_FILE_AUDIT = f"""
WITH {PARSED_CTES},
cells AS (
    SELECT file_id, count(*) FILTER (coalesce(cell, '') = '') AS n_empty,
           count(*) FILTER (cell <> '' AND kw IS NULL) AS n_junk
    FROM parsed GROUP BY file_id
)
SELECT file_id, max(len([name FOR name IN header[2:] IF name <> ''])) AS n_meters,
       count(*) FILTER (status = 'blank') AS n_blank, count(*) FILTER (status = 'no_header') AS n_no_header,
       count(*) FILTER (status = 'too_wide') AS n_too_wide, count(*) FILTER (status = 'bad_time') AS n_bad_time,
       count(*) FILTER (status = 'good') AS n_good,
       coalesce(max(n_empty), 0) AS n_empty_cells, coalesce(max(n_junk), 0) AS n_junk_cells,
       n_good - count(DISTINCT ts) FILTER (status = 'good') AS n_repeated_times,
       min(ts) FILTER (status = 'good') AS first_ts, max(ts) FILTER (status = 'good') AS last_ts
FROM classified_lines LEFT JOIN cells USING (file_id) GROUP BY file_id"""

ADJACENCY_TO_EDGES = r"""
WITH matrix_rows AS (
    SELECT matrix_id, row_no, [trim(cell, e' \t\r') FOR cell IN string_split(line, ',')] AS cells,
           count(*) OVER (PARTITION BY matrix_id) AS n_nodes
    FROM adjacency_lines
),
sound AS (
    SELECT matrix_id FROM matrix_rows GROUP BY matrix_id
    HAVING bool_and(coalesce(row_no BETWEEN 0 AND n_nodes - 1 AND len(cells) = n_nodes
                             AND list_bool_and([regexp_full_match(cell, '[0-9]+') FOR cell IN cells]), false))
)
SELECT matrix_id, row_no AS src, dst, n_nodes
FROM (SELECT matrix_id, row_no, n_nodes, unnest(cells) AS cell, unnest(range(n_nodes)) AS dst
      FROM matrix_rows JOIN sound USING (matrix_id))
WHERE regexp_matches(cell, '[1-9]')"""
