"""Reference SQL (DuckDB dialect) for the SSH security reports."""

from loglake.plans.ssh_sql import SSH_SILVER_CTE

# Gold rows with a real event time and a source address.
SECURITY_CTE = SSH_SILVER_CTE + """
, sec AS (
  SELECT *, EventId IN ('E9', 'E10') AS is_failed
  FROM gold WHERE event_time IS NOT NULL AND source_ip IS NOT NULL
)
"""

SUSPICIOUS_SOURCES = SECURITY_CTE + """
, per_ip AS (
  SELECT source_ip,
         count(*) FILTER (WHERE is_failed) AS failures,
         count(DISTINCT Component) FILTER (WHERE is_failed) AS hosts,
         count(*) FILTER (WHERE EventId IN ('E10', 'E12', 'E13')) AS invalid_user_lines,
         min(event_time) FILTER (WHERE is_failed) AS first_seen,
         max(event_time) FILTER (WHERE is_failed) AS last_seen
  FROM sec GROUP BY source_ip
)
SELECT CAST(row_number() OVER (ORDER BY failures DESC, source_ip) AS INTEGER) AS rank,
       source_ip, failures, hosts, invalid_user_lines, first_seen, last_seen
FROM per_ip WHERE failures > 0
ORDER BY failures DESC, source_ip LIMIT 20
"""

ACCEPTED_LOGIN_AUDIT = SECURITY_CTE + """
SELECT regexp_extract(Content, '^Accepted (password|publickey) for ([^ ]*)', 2) AS "user",
       Component, CAST(event_time AS DATE) AS day,
       regexp_extract(Content, '^Accepted (password|publickey) for ([^ ]*)', 1) AS method,
       count(*) AS logins, count(DISTINCT source_ip) AS sources,
       min(event_time) AS first_login, max(event_time) AS last_login
FROM sec WHERE regexp_matches(Content, '^Accepted (password|publickey) for ')
GROUP BY ALL
"""

SOURCE_ACTIVITY_SESSIONS = SECURITY_CTE + """
, ordered AS (
  SELECT *, lag(event_time) OVER (PARTITION BY source_ip ORDER BY event_time) AS prev FROM sec
), flagged AS (
  SELECT *, CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
  FROM ordered
), numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY source_ip ORDER BY event_time
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM flagged
)
SELECT source_ip, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS lines, count(*) FILTER (WHERE is_failed) AS failures, count(DISTINCT Component) AS hosts
FROM numbered GROUP BY source_ip, sid
"""

# Exact distinct counts; the Spark query returns an estimate within its stated error.
APPROX_DISTINCT_SOURCES_EXACT = SECURITY_CTE + """
SELECT Component, CAST(event_time AS DATE) AS day, count(*) AS lines, count(DISTINCT source_ip) AS sources
FROM sec GROUP BY ALL
"""

BRUTE_FORCE_CAMPAIGNS = SECURITY_CTE + """
, f AS (SELECT * FROM sec WHERE is_failed)
, ordered AS (SELECT *, lag(event_time) OVER (PARTITION BY source_ip ORDER BY event_time) AS prev FROM f)
, numbered AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY source_ip ORDER BY event_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM ordered)
SELECT source_ip, min(event_time) AS campaign_start, max(event_time) AS campaign_end,
       count(*) AS failures, count(DISTINCT Component) AS hosts
FROM numbered GROUP BY source_ip, sid HAVING count(*) >= 10
"""

BREAKIN_CANDIDATES = SECURITY_CTE + """
, logins AS (
  SELECT *, regexp_matches(Content, '^Accepted (password|publickey) for ') AS accepted FROM sec
  WHERE is_failed OR regexp_matches(Content, '^Accepted (password|publickey) for ')
), numbered AS (
  SELECT *, coalesce(sum(accepted::INTEGER) OVER (PARTITION BY source_ip ORDER BY event_time, source_file, line_no
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run
  FROM logins
), runs AS (
  SELECT source_ip, run, count(*) AS failures, count(DISTINCT Component) AS hosts, min(event_time) AS first_failure
  FROM numbered WHERE is_failed GROUP BY ALL HAVING count(*) >= 5
)
SELECT source_file, line_no AS LineId, event_time, source_ip, Component,
       regexp_extract(Content, '^Accepted (password|publickey) for ([^ ]*)', 2) AS "user",
       regexp_extract(Content, '^Accepted (password|publickey) for ([^ ]*)', 1) AS method, failures, hosts, first_failure
FROM numbered JOIN runs USING (source_ip, run) WHERE accepted
"""
