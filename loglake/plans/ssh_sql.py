"""Reference SQL (DuckDB dialect) stating what the SSH queries return.

Each constant reads the landed table ``ssh_log_lines`` as a view and is an
independent statement of the result, used by the tests to check the Spark
plans.  Regexes are RE2, whose ``\\d \\w \\s \\b`` are ASCII like Java's.
"""

# One row per line (first landing), parsed, classified, masked and checked.
SSH_SILVER_CTE = r"""
WITH ranked AS (
  SELECT source_file, line_no, value, landed_at,
         row_number() OVER (PARTITION BY source_file, line_no ORDER BY landed_at) AS rn
  FROM ssh_log_lines
), stripped AS (
  SELECT source_file, line_no, landed_at,
         regexp_replace(value, '^\s+|\s+$', '', 'g') AS line
  FROM ranked WHERE rn = 1
), tokens AS (
  SELECT *, CASE WHEN line = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(line, '\s+') END AS toks
  FROM stripped
), parsed AS (
  SELECT source_file, line_no, landed_at,
         toks[1] AS Date, toks[2] AS Day0, toks[3] AS Time, toks[4] AS Component,
         NULLIF(regexp_extract(line, 'sshd\[(\d+)\]', 1), '') AS Pid,
         NULLIF(regexp_extract(line, '(?s)sshd\[\d+\]:\s*(.*)$', 1), '') AS Content
  FROM tokens
), classified AS (
  SELECT *,
    CASE
      WHEN contains(Content, 'reverse mapping checking') THEN 'E27'
      WHEN contains(Content, 'Invalid user') THEN 'E13'
      WHEN contains(Content, 'input_userauth_request: invalid user') THEN 'E12'
      WHEN contains(Content, 'check pass; user unknown') THEN 'E21'
      WHEN contains(Content, 'authentication failure') THEN 'E19'
      WHEN contains(Content, 'Failed password for invalid user') THEN 'E10'
      WHEN contains(Content, 'Connection closed by') THEN 'E2'
      WHEN contains(Content, 'Received disconnect') THEN 'E24'
      WHEN contains(Content, 'Failed password for') THEN 'E9'
      WHEN contains(Content, 'Accepted password for') THEN 'E18'
      WHEN contains(Content, 'pam_unix(sshd:session): session opened') THEN 'E7'
      WHEN contains(Content, 'pam_unix(sshd:session): session closed') THEN 'E8'
      ELSE 'E0' END AS EventId,
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
      Content,
      '\b\d{1,3}(?:\.\d{1,3}){3}\b', '<*>', 'g'),
      '\bport\s+\d+\b', 'port <*>', 'g'),
      '\buser\s+\w+', 'user <*>', 'g'),
      '\buid=\d+', 'uid=<*>', 'g'),
      '\beuid=\d+', 'euid=<*>', 'g'),
      'for\s+[\w.-]+\s+\[', 'for <*> [', 'g'),
      'from\s+<\*>:\s+\d+:', 'from <*>: <*>:', 'g') AS EventTemplate
  FROM parsed
), silver AS (
  SELECT *,
    CASE WHEN Date IS NOT NULL AND Date <> '' AND Day0 IS NOT NULL AND Day0 <> ''
              AND Time IS NOT NULL AND Time <> '' AND Content IS NOT NULL AND Content <> ''
         THEN 'PASS' ELSE 'FAIL' END AS quality_completeness,
    CASE WHEN coalesce(regexp_full_match(Time, '[0-9]{2}:[0-9]{2}:[0-9]{2}'), false) THEN 'PASS' ELSE 'FAIL' END AS quality_time_format,
    CASE WHEN coalesce(regexp_full_match(Pid, '[0-9]+'), false) THEN 'PASS' ELSE 'FAIL' END AS quality_pid_valid,
    CASE WHEN coalesce(Date IN ('Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'), false)
         THEN 'PASS' ELSE 'FAIL' END AS quality_month_valid,
    CASE WHEN length(Day0) = 1 THEN lpad(Day0, 2, '0') ELSE Day0 END AS Day
  FROM classified
), checked AS (
  SELECT *,
    CASE WHEN quality_completeness = 'PASS' AND quality_time_format = 'PASS'
              AND quality_pid_valid = 'PASS' AND quality_month_valid = 'PASS'
         THEN 'PASS' ELSE 'FAIL' END AS overall_quality
  FROM silver
), gold AS (
  SELECT *, Day || '-' || Date || '-2024 : ' || Time AS datetime,
    CASE WHEN regexp_full_match(Day, '[0-9]{2}') THEN
      TRY_CAST('2024-' || lpad(CAST(list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], Date) AS VARCHAR), 2, '0')
               || '-' || Day || ' ' || Time AS TIMESTAMP) END AS event_time,
    NULLIF(regexp_extract(Content, '\b\d{1,3}(\.\d{1,3}){3}\b', 0), '') AS source_ip
  FROM checked WHERE overall_quality = 'PASS'
)
"""

PARSE_SSHD_LINES = SSH_SILVER_CTE + """
SELECT source_file, line_no, Date, Day0 AS Day, Time, Component, Pid, Content FROM parsed
"""

CLASSIFY_SSH_EVENTS = SSH_SILVER_CTE + "SELECT source_file, line_no, Content, EventId FROM classified"

MASK_EVENT_TEMPLATES = SSH_SILVER_CTE + "SELECT source_file, line_no, Content, EventTemplate FROM classified"

SSH_QUALITY_FLAGS = SSH_SILVER_CTE + """
SELECT source_file, line_no, Day, quality_completeness, quality_time_format, quality_pid_valid,
       quality_month_valid, overall_quality FROM checked
"""

QUALITY_SUMMARY = SSH_SILVER_CTE + """
SELECT count(*) AS total_records,
       count(*) FILTER (WHERE overall_quality = 'PASS') AS passed_records,
       count(*) FILTER (WHERE overall_quality <> 'PASS') AS failed_records,
       100.0 * count(*) FILTER (WHERE overall_quality = 'PASS') / NULLIF(count(*), 0) AS passed_pct,
       100.0 * count(*) FILTER (WHERE overall_quality <> 'PASS') / NULLIF(count(*), 0) AS failed_pct
FROM checked
"""

GOLD_DATETIME = SSH_SILVER_CTE + "SELECT source_file, line_no, datetime FROM gold"

EVENT_DISTRIBUTION = SSH_SILVER_CTE + """
SELECT EventId, count(*) AS count FROM gold GROUP BY EventId ORDER BY count DESC, EventId LIMIT 10
"""

COMPONENT_DISTRIBUTION = SSH_SILVER_CTE + "SELECT Component, count(*) AS count FROM gold GROUP BY Component"

TEMPLATE_CATALOG = SSH_SILVER_CTE + """
SELECT EventId, EventTemplate, count(*) AS lines, count(DISTINCT source_file) AS files,
       arg_min(Content, (source_file, line_no)) AS example_content
FROM gold GROUP BY EventId, EventTemplate
"""

SSH_GOLD_LOAD = SSH_SILVER_CTE + """
SELECT line_no AS LineId, source_file, datetime, Component, Pid, EventId, EventTemplate, Content FROM gold
"""

SSH_BRONZE_LOAD = """
SELECT line_no AS LineId, value AS raw_log, TIMESTAMPTZ '2024-12-20 00:00:00+00' AS ingestion_timestamp, source_file
FROM (SELECT *, row_number() OVER (PARTITION BY source_file, line_no ORDER BY landed_at) AS rn FROM ssh_log_lines)
WHERE rn = 1
"""

SSH_SILVER_LOAD = SSH_SILVER_CTE + """
SELECT line_no AS LineId, source_file, Date, Day, Time, Component, Pid, Content, EventId, EventTemplate,
       overall_quality, TIMESTAMPTZ '2024-12-20 00:00:00+00' AS ingestion_timestamp
FROM checked
"""

WRITE_VERIFICATION = """
SELECT 'bronze' AS layer, count(*) AS rows_written, count(*) AS rows_read, true AS ok
FROM (SELECT DISTINCT source_file, line_no FROM ssh_log_lines)
"""

INCREMENT_SUMMARY = """
SELECT source_file, count(DISTINCT line_no) AS lines, count(*) AS rows_landed,
       count(DISTINCT landed_at) AS deliveries, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM ssh_log_lines GROUP BY source_file
"""

INGESTION_LAG = SSH_SILVER_CTE + """
, per_file AS (
  SELECT c.source_file, count(*) AS lines, min(c.landed_at) AS first_landed_at,
         max(g.event_time) AS last_event_time
  FROM checked c LEFT JOIN gold g ON c.source_file = g.source_file AND c.line_no = g.line_no
  GROUP BY c.source_file
)
SELECT source_file, lines, first_landed_at, last_event_time::TIMESTAMPTZ AS last_event_time,
       CAST(trunc((epoch_us(first_landed_at) - epoch_us(last_event_time::TIMESTAMPTZ)) / 1000000) AS BIGINT) AS lag_seconds
FROM per_file
"""

UNION_INCREMENTS = "SELECT source_file, line_no, value, landed_at FROM ssh_log_lines"

SSH_LAYERED_RUN = SSH_GOLD_LOAD

SINGLE_CSV_EXPORT = SSH_GOLD_LOAD + " ORDER BY source_file, LineId"

SSH_FILE_LINEAGE = SSH_SILVER_CTE + """
, landed AS (SELECT source_file, count(*) AS n FROM ssh_log_lines GROUP BY ALL)
SELECT source_file, n AS rows_landed, n - count(*) AS repeats_dropped, count(*) AS bronze_rows,
       count(*) FILTER (WHERE overall_quality = 'FAIL') AS rejected_rows,
       count(*) FILTER (WHERE quality_completeness = 'FAIL') AS failed_completeness,
       count(*) FILTER (WHERE quality_time_format = 'FAIL') AS failed_time_format,
       count(*) FILTER (WHERE quality_pid_valid = 'FAIL') AS failed_pid,
       count(*) FILTER (WHERE quality_month_valid = 'FAIL') AS failed_month,
       count(*) FILTER (WHERE overall_quality = 'PASS') AS gold_rows
FROM checked JOIN landed USING (source_file) GROUP BY source_file, n
"""

GOLD_FIRST_LAST_LINES = SSH_SILVER_CTE + """
, placed AS (
  SELECT *, row_number() OVER (ORDER BY source_file, line_no) AS up, count(*) OVER () AS n FROM gold
), parts AS (
  SELECT 'first' AS part, up AS position, * FROM placed WHERE up <= 5
  UNION ALL SELECT 'last', up - greatest(n - 5, 0), * FROM placed WHERE up > n - 5
)
SELECT part, position::INTEGER AS position, line_no AS LineId, source_file, datetime, Component, Pid, EventId, EventTemplate, Content
FROM parts
"""

TEXT_DELIVERIES_TO_BRONZE = r"""
WITH texts AS (
  SELECT source_file, landed_at,
         regexp_split_to_array(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS parts
  FROM auth_text_files WHERE content <> ''
), lines AS (
  SELECT source_file, landed_at, unnest(parts) AS raw_log, unnest(range(1, len(parts) + 1)) AS LineId FROM texts
)
SELECT source_file, LineId, raw_log, TIMESTAMPTZ '2024-12-20 00:00:00+00' AS ingestion_timestamp
FROM lines QUALIFY row_number() OVER (PARTITION BY source_file, LineId ORDER BY landed_at) = 1
"""
