"""Reference SQL (DuckDB dialect) for the web event queries."""

CLEANSE_EVENTS = """
SELECT user_id, session_id, coalesce(lower(trim(event_type)), 'unknown') AS event_type, event_time,
       coalesce(duration_seconds, 0.0) AS duration_seconds, coalesce(value, 0.0) AS value, high_value,
       coalesce(lower(trim(device_type)), 'unknown') AS device_type, user_agent, ip_address
FROM web_events
"""

KEEP_VALID_EVENTS = """
SELECT * FROM web_events WHERE user_id IS NOT NULL AND user_id <> 'NULL' AND event_time IS NOT NULL
"""

ENRICH_EVENTS = """
WITH c AS (""" + CLEANSE_EVENTS + """)
SELECT *, '2024-12-20' AS processing_date,
       CASE WHEN event_type IN ('purchase', 'checkout') THEN 'transaction'
            WHEN event_type IN ('page_view', 'click') THEN 'engagement'
            WHEN event_type IN ('login', 'logout') THEN 'authentication' ELSE 'other' END AS event_category,
       CAST(hour(event_time) AS INTEGER) AS hour_of_day,
       CAST(coalesce(device_type = 'mobile', false) AS INTEGER) AS is_mobile
FROM c WHERE user_id IS NOT NULL AND user_id <> 'NULL' AND event_time IS NOT NULL
"""

WEB_EVENT_ETL = ENRICH_EVENTS

VALIDATE_SCHEMA = """
SELECT NULL::VARCHAR AS column_name, NULL::VARCHAR AS kind, NULL::VARCHAR AS expected_type, NULL::VARCHAR AS actual_type
WHERE false
"""

LOAD_HISTORY = """
WITH v AS (SELECT count(*) AS n FROM web_events
           WHERE user_id IS NOT NULL AND user_id <> 'NULL' AND event_time IS NOT NULL)
SELECT 1 AS load_no, '2024-12-20' AS processing_date, n AS rows, n AS table_rows FROM v
UNION ALL SELECT 2, '2024-12-21', n, n FROM v
ORDER BY load_no
"""

PURCHASE_FUNNEL = """
WITH e AS (""" + ENRICH_EVENTS + """), t1 AS (
  SELECT session_id, min(event_time) AS t1 FROM e WHERE event_type = 'page_view' GROUP BY session_id
), t2 AS (
  SELECT session_id, t1, min(event_time) AS t2 FROM t1 LEFT JOIN (SELECT * FROM e WHERE event_type = 'add_to_cart') USING (session_id)
  WHERE event_time >= t1 GROUP BY ALL
), t3 AS (
  SELECT session_id, min(event_time) AS t3 FROM t2 JOIN (SELECT * FROM e WHERE event_type = 'checkout') USING (session_id)
  WHERE event_time >= t2 GROUP BY ALL
), t4 AS (
  SELECT session_id, min(event_time) AS t4 FROM t3 JOIN (SELECT * FROM e WHERE event_type = 'purchase') USING (session_id)
  WHERE event_time >= t3 GROUP BY ALL
), days AS (
  SELECT CAST(t1.t1 AS DATE) AS day, count(*) AS n1, count(t2) AS n2, count(t3) AS n3, count(t4) AS n4
  FROM t1 LEFT JOIN t2 USING (session_id) LEFT JOIN t3 USING (session_id) LEFT JOIN t4 USING (session_id) GROUP BY day
)
SELECT day, 1::INTEGER AS step, 'page_view' AS event_type, n1 AS sessions, n1 / n1 AS share FROM days
UNION ALL SELECT day, 2, 'add_to_cart', n2, n2 / n1 FROM days
UNION ALL SELECT day, 3, 'checkout', n3, n3 / n1 FROM days
UNION ALL SELECT day, 4, 'purchase', n4, n4 / n1 FROM days
"""

MASKED_WEB_EVENTS = """
SELECT sha256('secret-1:' || user_id) AS user_id, sha256('secret-1:' || session_id) AS session_id,
       event_type, event_time, duration_seconds, value, high_value, device_type, user_agent,
       sha256('secret-1:' || ip_address) AS ip_address, processing_date, event_category, hour_of_day, is_mobile
FROM (""" + ENRICH_EVENTS + """)
"""
