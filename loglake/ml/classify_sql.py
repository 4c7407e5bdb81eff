"""Reference SQL (DuckDB dialect) for the deterministic parts of the risk classifier."""

from loglake.plans.cloud_sql import TAGGED_CTE

RISK_FEATURES = TAGGED_CTE + """
, f AS (
  SELECT source_file AS SourceFile, line_no AS LineId,
         coalesce(CAST(hour(t) AS INTEGER), 12) AS hour_of_day,
         CAST(contains(EventTemplate || ' ' || Content, 'Failed') AS INTEGER) AS has_failed_login,
         CAST(contains(EventTemplate || ' ' || Content, 'Invalid user') AS INTEGER) AS has_invalid_user,
         CAST(contains(EventTemplate || ' ' || Content, 'Connection refused') AS INTEGER) AS has_connection_refused,
         risk_score, CAST(risk_score >= 7 AS INTEGER) AS label
  FROM scored)
SELECT * FROM f
"""

HASH_SPLIT = TAGGED_CTE + """
SELECT source_file AS SourceFile, line_no AS LineId,
       CASE WHEN ('0x' || substr(md5('42:' || source_file || ':' || CAST(line_no AS VARCHAR)), 1, 8))::UBIGINT
                 < 0.8 * 4294967296 THEN 'train' ELSE 'test' END AS split
FROM scored
"""
