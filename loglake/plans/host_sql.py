"""Reference SQL (DuckDB dialect) for the host syslog layers."""

HOST_CTE = r"""
WITH ranked AS (
  SELECT source_file, line_no, value,
         row_number() OVER (PARTITION BY source_file, line_no ORDER BY landed_at) AS rn
  FROM host_log_lines
), lines AS (SELECT source_file, line_no, value FROM ranked WHERE rn = 1
), tok AS (
  SELECT *, regexp_replace(value, '^\s+|\s+$', '', 'g') AS line FROM lines
), tok2 AS (
  SELECT *, CASE WHEN line = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(line, '\s+') END AS toks FROM tok
), flagged AS (SELECT *, len(toks) >= 6 AS parsed FROM tok2
), parsed AS (
  SELECT source_file, line_no, toks[1] || ' ' || toks[2] AS timestamp, toks[3] AS hostname, toks[4] AS process,
         regexp_replace(toks[5], ':+$', '') AS pid, array_to_string(toks[6:], ' ') AS message
  FROM flagged WHERE parsed
), gold AS (
  SELECT *, split_part(timestamp, ' ', 1) AS d, split_part(timestamp, ' ', 2) AS t FROM parsed
)
"""

PARSE_HOST_LINES = HOST_CTE + "SELECT source_file, line_no, timestamp, hostname, process, pid, message FROM parsed"

REFORMAT_ISO_DATETIME = HOST_CTE + """
SELECT source_file, line_no, timestamp,
       split(d, '-')[3] || '-' || split(d, '-')[2] || '-' || split(d, '-')[1] || ' : ' || t AS datetime
FROM gold
"""

HOST_LOG_LAYERS = HOST_CTE + """
SELECT source_file, line_no, timestamp, hostname, process, pid, message,
       split(d, '-')[3] || '-' || split(d, '-')[2] || '-' || split(d, '-')[1] || ' : ' || t AS datetime
FROM gold
"""

PARSE_RATE = HOST_CTE + """
SELECT count(*) AS lines_in, count(*) FILTER (WHERE parsed) AS parsed, count(*) FILTER (WHERE NOT parsed) AS failed,
       100.0 * count(*) FILTER (WHERE parsed) / NULLIF(count(*), 0) AS success_pct
FROM flagged
"""

NULL_PROFILE = HOST_CTE + """
SELECT column_name, null_count, rows FROM (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE source_file IS NULL) AS source_file,
         count(*) FILTER (WHERE line_no IS NULL) AS line_no,
         count(*) FILTER (WHERE timestamp IS NULL) AS timestamp,
         count(*) FILTER (WHERE hostname IS NULL) AS hostname,
         count(*) FILTER (WHERE process IS NULL) AS process,
         count(*) FILTER (WHERE pid IS NULL) AS pid,
         count(*) FILTER (WHERE message IS NULL) AS message
  FROM parsed
) UNPIVOT (null_count FOR column_name IN (source_file, line_no, timestamp, hostname, process, pid, message))
"""

LAYER_SUMMARY = HOST_CTE + """
SELECT 'bronze' AS layer, (SELECT count(*) FROM host_log_lines) AS rows_in, (SELECT count(*) FROM lines) AS rows_out, 'parquet' AS format
UNION ALL SELECT 'silver', (SELECT count(*) FROM lines), (SELECT count(*) FROM parsed), 'json'
UNION ALL SELECT 'gold', (SELECT count(*) FROM parsed), (SELECT count(*) FROM parsed), 'csv'
"""
