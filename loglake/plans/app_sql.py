"""Reference SQL (DuckDB dialect) for the application log queries."""

APP_CTE = r"""
WITH ranked AS (
  SELECT source_file, line_no, value, landed_at,
         row_number() OVER (PARTITION BY source_file, line_no ORDER BY landed_at) AS rn
  FROM app_log_lines
), lines AS (SELECT source_file, line_no, value, landed_at, string_split(value, ' | ') AS f FROM ranked WHERE rn = 1
), fields AS (
  SELECT source_file, line_no, landed_at,
         trim(f[1]) AS f1, trim(f[2]) AS f2, trim(f[3]) AS f3, trim(f[4]) AS f4, trim(f[5]) AS f5,
         trim(f[6]) AS f6, trim(f[7]) AS f7, trim(f[8]) AS f8, replace(trim(f[9]), 'ms', '') AS f9,
         replace(trim(f[10]), 's', '') AS f10, replace(trim(f[11]), '$', '') AS f11, trim(f[12]) AS f12,
         trim(f[13]) AS f13, trim(f[14]) AS f14, trim(f[15]) AS f15, trim(f[16]) AS f16
  FROM lines
), parsed AS (
  SELECT source_file, line_no, landed_at,
    CASE WHEN regexp_full_match(f1, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
         THEN TRY_CAST(f1 AS TIMESTAMP) END::TIMESTAMPTZ AS event_timestamp,
    f2 AS log_level, f3 AS user_id, f4 AS session_id, f5 AS event_type, f6 AS http_method, f7 AS endpoint,
    CASE WHEN regexp_full_match(f8, '-?[0-9]+') THEN TRY_CAST(f8 AS INTEGER) END AS status_code,
    CASE WHEN regexp_full_match(f9, '-?[0-9]+') THEN TRY_CAST(f9 AS INTEGER) END AS response_time_ms,
    CASE WHEN regexp_full_match(f10, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f10 AS DOUBLE) END AS duration_seconds,
    CASE WHEN regexp_full_match(f11, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f11 AS DOUBLE) END AS transaction_value,
    CASE WHEN regexp_full_match(f12, '-?[0-9]+') THEN TRY_CAST(f12 AS INTEGER) END AS is_high_value,
    f13 AS device, f14 AS browser, f15 AS os, f16 AS ip_address
  FROM fields
), bronze AS (
  SELECT *, CAST(event_timestamp AS DATE) AS partition_date FROM parsed
)
"""

PARSE_APP_LINES = APP_CTE + """
SELECT source_file, line_no, event_timestamp, log_level, user_id, session_id, event_type, http_method, endpoint,
       status_code, response_time_ms, duration_seconds, transaction_value, is_high_value, device, browser, os, ip_address
FROM parsed
"""

APP_LOG_BRONZE_LOAD = APP_CTE + """
SELECT source_file, line_no, event_timestamp, log_level, user_id, session_id, event_type, http_method, endpoint,
       status_code, response_time_ms, duration_seconds, transaction_value, is_high_value, device, browser, os, ip_address,
       TIMESTAMPTZ '2024-12-20 00:00:00+00' AS ingestion_timestamp, partition_date
FROM bronze
"""

APP_LOG_STATS = APP_CTE + """
SELECT count(*) AS total_records,
       count(*) FILTER (WHERE user_id = 'NULL') AS null_users,
       100.0 * count(*) FILTER (WHERE user_id = 'NULL') / NULLIF(count(*), 0) AS null_user_pct,
       count(*) FILTER (WHERE is_high_value = 1) AS high_value_records,
       100.0 * count(*) FILTER (WHERE is_high_value = 1) / NULLIF(count(*), 0) AS high_value_pct,
       count(DISTINCT partition_date) AS distinct_dates,
       min(event_timestamp) AS first_event, max(event_timestamp) AS last_event
FROM bronze
"""

DATE_PARTITION_COUNTS = APP_CTE + "SELECT partition_date, count(*) AS rows FROM bronze GROUP BY partition_date"

DATE_PARTITIONED_WRITE = DATE_PARTITION_COUNTS

VALUE_DISTRIBUTION = APP_CTE + """
, long AS (
  SELECT 'event_type' AS field, event_type AS value FROM bronze
  UNION ALL SELECT 'log_level', log_level FROM bronze
  UNION ALL SELECT 'status_code', CAST(status_code AS VARCHAR) FROM bronze
)
SELECT field, value, count(*) AS count, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY field) AS pct
FROM long GROUP BY field, value
"""

FLAG_HIGH_VALUE = APP_CTE + """
SELECT source_file, line_no, event_type, transaction_value,
       CAST(coalesce(event_type IN ('purchase', 'checkout') AND transaction_value > 100, false) AS INTEGER) AS high_value_flag,
       CAST(coalesce(event_type IN ('purchase', 'checkout') AND transaction_value > 100, false) AS INTEGER) = is_high_value AS matches_source
FROM parsed
"""

RESPONSE_TIME_OUTLIERS = APP_CTE + """
, b AS (SELECT avg(response_time_ms) - 3 * stddev_pop(response_time_ms) AS lo,
               avg(response_time_ms) + 3 * stddev_pop(response_time_ms) AS hi
        FROM parsed WHERE response_time_ms IS NOT NULL)
SELECT source_file, line_no, response_time_ms, lo AS lower_bound, hi AS upper_bound
FROM parsed, b WHERE response_time_ms < lo OR response_time_ms > hi
"""

# Interquartile fences (the query's method='iqr').
RESPONSE_TIME_OUTLIERS_IQR = APP_CTE + """
, q AS (SELECT quantile_cont(response_time_ms, 0.25) AS q1, quantile_cont(response_time_ms, 0.75) AS q3
        FROM parsed WHERE response_time_ms IS NOT NULL)
SELECT source_file, line_no, response_time_ms, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
FROM parsed, q WHERE response_time_ms < q1 - 1.5 * (q3 - q1) OR response_time_ms > q3 + 1.5 * (q3 - q1)
"""

USER_DATA_ERASURE = APP_CTE + """
SELECT partition_date, count(*) AS rows_before,
       count(*) FILTER (WHERE user_id = 'user_10000001') AS rows_erased,
       count(*) FILTER (WHERE user_id IS DISTINCT FROM 'user_10000001') AS rows_after
FROM bronze GROUP BY partition_date
"""

APP_EVENT_SILVER_LOAD = APP_CTE + """
SELECT source_file, line_no, event_timestamp, log_level, user_id, session_id,
       coalesce(lower(trim(event_type)), 'unknown') AS event_type, http_method, endpoint, status_code, response_time_ms,
       coalesce(duration_seconds, 0.0) AS duration_seconds, coalesce(transaction_value, 0.0) AS transaction_value,
       is_high_value, coalesce(lower(trim(device)), 'unknown') AS device, browser, os, ip_address,
       CASE WHEN lower(trim(event_type)) IN ('purchase', 'checkout') THEN 'transaction'
            WHEN lower(trim(event_type)) IN ('page_view', 'click') THEN 'engagement'
            WHEN lower(trim(event_type)) IN ('login', 'logout') THEN 'authentication' ELSE 'other' END AS event_category,
       CAST(hour(event_timestamp) AS INTEGER) AS hour_of_day,
       CAST(coalesce(lower(trim(device)) = 'mobile', false) AS INTEGER) AS is_mobile, partition_date
FROM bronze WHERE event_timestamp IS NOT NULL AND user_id IS NOT NULL AND user_id <> 'NULL'
"""
