"""Reference SQL (DuckDB dialect) for the tagged SSH event layers."""

TAGGED_CTE = r"""
WITH ranked AS (
  SELECT source_file, line_no, value, landed_at,
         row_number() OVER (PARTITION BY source_file, line_no ORDER BY landed_at) AS rn
  FROM tagged_log_lines
), lines AS (SELECT source_file, line_no, value FROM ranked WHERE rn = 1
), tok AS (
  SELECT *, regexp_replace(value, '^\s+|\s+$', '', 'g') AS line FROM lines
), tok2 AS (
  SELECT *, CASE WHEN line = '' OR line IS NULL THEN []::VARCHAR[] ELSE regexp_split_to_array(line, '\s+') END AS toks
  FROM tok
), parsed AS (
  SELECT source_file, line_no, toks[1] AS Date, toks[2] AS Time,
         CASE WHEN regexp_matches(toks[3], '^([^\[]*)\[(.*)\]$') THEN regexp_extract(toks[3], '^([^\[]*)\[(.*)\]$', 1) ELSE toks[3] END AS Component,
         CASE WHEN regexp_matches(toks[3], '^([^\[]*)\[(.*)\]$') THEN regexp_extract(toks[3], '^([^\[]*)\[(.*)\]$', 2) END AS Pid,
         toks[4] AS EventId, toks[5] AS EventTemplate, array_to_string(toks[6:], ' ') AS Content
  FROM tok2 WHERE len(toks) >= 6
), cal AS (
  SELECT *,
    CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(Date AS DATE) END AS d,
    CASE WHEN regexp_full_match(Time, '[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(Time AS TIME) END AS t
  FROM parsed
), silver AS (
  SELECT *, CAST(day(d) AS INTEGER) AS Day, CAST(month(d) AS INTEGER) AS Month, CAST(year(d) AS INTEGER) AS Year,
         CAST(hour(t) AS INTEGER) AS Hour, CAST(minute(t) AS INTEGER) AS Minute, CAST(second(t) AS INTEGER) AS Second,
         CAST(dayofweek(d) + 1 AS INTEGER) AS DayOfWeek
  FROM cal
), gold AS (
  SELECT *,
    CASE WHEN d IS NOT NULL THEN strftime(d, '%d-%m-%Y') || ' : ' || Time END AS datetime,
    CASE WHEN contains(EventTemplate, 'Failed') THEN 'Security_Alert'
         WHEN contains(EventTemplate, 'Accepted') THEN 'Authentication_Success'
         WHEN contains(EventTemplate, 'Disconnected') THEN 'Session_End'
         ELSE 'Other' END AS event_category
  FROM silver
), scored AS (
  SELECT *, CAST(CASE event_category WHEN 'Security_Alert' THEN 8 WHEN 'Authentication_Success' THEN 2
                     WHEN 'Session_End' THEN 1 ELSE 3 END AS INTEGER) AS risk_score
  FROM gold
)
"""

PARSE_TAGGED_LINES = TAGGED_CTE + """
SELECT source_file, line_no, Date, Time, Component, Pid, EventId, EventTemplate, Content FROM parsed
"""

CALENDAR_PARTS = TAGGED_CTE + """
SELECT source_file, line_no, Day, Month, Year, Hour, Minute, Second, DayOfWeek FROM silver
"""

CLOUD_SILVER_LOAD = TAGGED_CTE + """
SELECT line_no AS LineId, source_file AS SourceFile, Date, Time, Component, Pid, EventId, EventTemplate, Content,
       TIMESTAMPTZ '2024-12-20 00:00:00+00' AS ProcessingTimestamp, Day, Month, Year, Hour, Minute, Second
FROM silver
"""

SECURITY_CATEGORY_RISK = TAGGED_CTE + """
SELECT source_file, line_no, EventTemplate, event_category, risk_score FROM scored
"""

CLOUD_GOLD_LOAD = TAGGED_CTE + """
SELECT line_no AS LineId, source_file AS SourceFile, datetime, Component, Pid, EventId, EventTemplate, Content,
       event_category, risk_score, DATE '2024-12-20' AS processing_date,
       TIMESTAMPTZ '2024-12-20 00:00:00+00' AS processing_timestamp
FROM scored
"""

RISK_REPORT = TAGGED_CTE + """
SELECT event_category, count(*) AS event_count, avg(risk_score) AS avg_risk_score, max(risk_score) AS max_risk_score
FROM scored GROUP BY event_category ORDER BY event_count DESC, event_category
"""

GOLD_QUALITY_CHECK = TAGGED_CTE + """
SELECT 'total_records' AS metric, count(*) AS value, CAST(NULL AS BOOLEAN) AS warn FROM scored
UNION ALL SELECT 'null_datetime', count(*) FILTER (WHERE datetime IS NULL), count(*) FILTER (WHERE datetime IS NULL) > 0 FROM scored
UNION ALL SELECT 'null_category', count(*) FILTER (WHERE event_category IS NULL),
                 count(*) FILTER (WHERE event_category IS NULL) > 0.1 * count(*) FROM scored
"""

SILVER_NULL_RATES = TAGGED_CTE + """
, rates AS (
  SELECT 'Date' AS column_name, count(*) FILTER (WHERE Date IS NULL) AS null_count, count(*) AS n, 0.05 AS threshold FROM silver
  UNION ALL SELECT 'Time', count(*) FILTER (WHERE Time IS NULL), count(*), 0.05 FROM silver
  UNION ALL SELECT 'Component', count(*) FILTER (WHERE Component IS NULL), count(*), 0.10 FROM silver
), warned AS (
  SELECT column_name, null_count, CAST(null_count AS DOUBLE) / NULLIF(n, 0) AS null_rate, threshold,
         CAST(null_count AS DOUBLE) / NULLIF(n, 0) > threshold AS warn
  FROM rates
)
SELECT *, CAST(sum(CAST(warn AS INTEGER)) OVER () AS INTEGER) AS issues FROM warned
"""

BRONZE_QUALITY_GATE = """
WITH lines AS (
  SELECT value FROM (SELECT *, row_number() OVER (PARTITION BY source_file, line_no ORDER BY landed_at) AS rn
                     FROM tagged_log_lines) WHERE rn = 1
), m AS (
  SELECT count(*)::DOUBLE AS total, count(*) FILTER (WHERE value IS NULL)::DOUBLE AS nul,
         count(*) FILTER (WHERE value = '')::DOUBLE AS emp FROM lines
)
SELECT 'bronze' AS layer, metric, value, TIMESTAMPTZ '2024-12-20 00:00:00+00' AS run_ts FROM (
  SELECT 'total_records' AS metric, total AS value FROM m
  UNION ALL SELECT 'null_records', nul FROM m
  UNION ALL SELECT 'empty_records', emp FROM m
  UNION ALL SELECT 'quality_score', 100.0 * (total - nul) / NULLIF(total, 0) FROM m)
"""

CLOUD_BRONZE_LOAD = """
SELECT line_no AS line_id, value AS raw_content, TIMESTAMPTZ '2024-12-20 00:00:00+00' AS processing_timestamp, source_file
FROM (SELECT *, row_number() OVER (PARTITION BY source_file, line_no ORDER BY landed_at) AS rn FROM tagged_log_lines)
WHERE rn = 1
"""
