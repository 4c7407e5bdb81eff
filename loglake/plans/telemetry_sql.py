"""Reference SQL (DuckDB dialect) for the telemetry queries."""

SAMPLES_CTE = "WITH s AS (SELECT DISTINCT * FROM metric_samples)\n"

METRIC_COUNTERS = SAMPLES_CTE + """
, c AS (
  SELECT metric,
    CASE metric WHEN 'pipeline_executions_total' THEN labels.pipeline_name WHEN 'records_processed_total' THEN labels.layer
                WHEN 'ml_predictions_total' THEN labels.model_name ELSE labels.pipeline_name END AS label_1,
    CASE metric WHEN 'pipeline_executions_total' THEN labels.status WHEN 'records_processed_total' THEN labels.status
                WHEN 'ml_predictions_total' THEN labels.prediction_type ELSE labels.error_type END AS label_2,
    value
  FROM s WHERE metric IN ('pipeline_executions_total', 'records_processed_total', 'ml_predictions_total', 'pipeline_errors_total')
)
SELECT metric, label_1, label_2, coalesce(sum(value), 0.0) AS total, count(*) AS samples FROM c GROUP BY ALL
"""

DURATION_HISTOGRAM = SAMPLES_CTE + """
, d AS (SELECT labels.pipeline_name AS pipeline_name, value FROM s WHERE metric = 'pipeline_duration_seconds' AND value IS NOT NULL)
, b AS (SELECT unnest([0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, 'infinity'::DOUBLE]) AS le)
, p AS (SELECT pipeline_name, sum(value) AS sum_seconds, count(*) AS observations FROM d GROUP BY ALL)
SELECT p.pipeline_name, b.le,
       (SELECT count(*) FROM d WHERE d.pipeline_name IS NOT DISTINCT FROM p.pipeline_name AND d.value <= b.le) AS bucket_count,
       p.sum_seconds, p.observations
FROM p, b
"""

ACTIVE_JOBS_STATUS = SAMPLES_CTE + """
SELECT ts, value, CASE WHEN value <= 0 THEN 'red' WHEN value < 2 THEN 'yellow' ELSE 'green' END AS status
FROM s WHERE metric = 'active_pipelines' AND value IS NOT NULL
ORDER BY ts DESC, sample_id DESC LIMIT 1
"""

DASHBOARD_TOTALS = SAMPLES_CTE + """
, t AS (
  SELECT sum(value) FILTER (WHERE metric = 'pipeline_executions_total') AS e,
         sum(value) FILTER (WHERE metric = 'records_processed_total') AS r,
         sum(value) FILTER (WHERE metric = 'ml_predictions_total') AS p,
         coalesce(sum(value) FILTER (WHERE metric = 'ml_predictions_total' AND labels.prediction_type = 'anomaly'), 0) AS a
  FROM s)
SELECT 'total_executions' AS name, e AS value FROM t
UNION ALL SELECT 'total_records', r FROM t
UNION ALL SELECT 'total_predictions', p FROM t
UNION ALL SELECT 'anomaly_share', CASE WHEN p <> 0 THEN a / p END FROM t
"""

METRIC_SERIES = SAMPLES_CTE + """
, l AS (SELECT labels.layer AS layer, metric, ts, value FROM s WHERE labels.layer IS NOT NULL)
, layers AS (SELECT DISTINCT layer FROM l)
, buckets AS (SELECT TIMESTAMPTZ '2024-12-19 23:00:00+00' + i * INTERVAL 1 MINUTE AS bucket_start FROM range(60) t(i))
SELECT layers.layer, bucket_start,
  coalesce((SELECT sum(value) FROM l WHERE l.layer = layers.layer AND metric = 'records_processed_total'
            AND ts < bucket_start + INTERVAL 1 MINUTE), 0.0) AS records_total,
  coalesce((SELECT sum(value) FROM l WHERE l.layer = layers.layer AND metric = 'pipeline_duration_seconds'
            AND ts < bucket_start + INTERVAL 1 MINUTE), 0.0) AS duration_total
FROM layers, buckets
"""

ORPHAN_MODEL_METRICS = SAMPLES_CTE + """
SELECT labels.model_name AS model_name, count(*) AS samples, coalesce(sum(value), 0.0) AS predictions
FROM s WHERE metric = 'ml_predictions_total' AND labels.model_name IS NOT NULL
  AND labels.model_name NOT IN (SELECT model_name FROM model_runs WHERE model_name IS NOT NULL)
GROUP BY ALL
"""

RUN_LINES_CTE = r"""
WITH lines AS (SELECT DISTINCT source_file, line_no, regexp_replace(value, '^\s+|\s+$', '', 'g') AS line FROM run_log_lines)
, tok AS (
  SELECT *,
    CASE WHEN contains(line, 'records loaded: ') THEN regexp_extract(line, 'records loaded: ([^ ]*)', 1) END AS loaded,
    coalesce(CASE WHEN contains(line, 'records processed: ') THEN regexp_extract(line, 'records processed: ([^ ]*)', 1) END,
             CASE WHEN regexp_matches(line, 'Successfully saved [^ ]* records') THEN regexp_extract(line, 'Successfully saved ([^ ]*) records', 1) END) AS processed,
    CASE WHEN contains(lower(line), 'anomalies detected: ') THEN regexp_extract(lower(line), 'anomalies detected: ([^ ]*)', 1) END AS anom
  FROM lines)
, cls AS (
  SELECT source_file, line_no,
    CASE WHEN contains(line, '[BRONZE]') AND loaded IS NOT NULL THEN 'bronze'
         WHEN contains(line, '[SILVER]') AND processed IS NOT NULL THEN 'silver'
         WHEN contains(line, '[GOLD]') AND processed IS NOT NULL THEN 'gold'
         WHEN anom IS NOT NULL THEN 'anomalies'
         WHEN contains(line, '[ERROR]') THEN 'error' END AS cls,
    CASE WHEN contains(line, '[BRONZE]') AND loaded IS NOT NULL THEN CASE WHEN regexp_full_match(loaded, '[0-9]+') THEN TRY_CAST(loaded AS BIGINT) END
         WHEN (contains(line, '[SILVER]') OR contains(line, '[GOLD]')) AND processed IS NOT NULL THEN CASE WHEN regexp_full_match(processed, '[0-9]+') THEN TRY_CAST(processed AS BIGINT) END
         WHEN anom IS NOT NULL THEN CASE WHEN regexp_full_match(anom, '[0-9][0-9,]*') THEN TRY_CAST(replace(anom, ',', '') AS BIGINT) END END AS n
  FROM tok)
, runs AS (
  SELECT source_file,
    coalesce(arg_max(n, line_no) FILTER (WHERE cls = 'bronze' AND n IS NOT NULL), 0) AS bronze_records,
    coalesce(arg_max(n, line_no) FILTER (WHERE cls = 'silver' AND n IS NOT NULL), 0) AS silver_records,
    coalesce(arg_max(n, line_no) FILTER (WHERE cls = 'gold' AND n IS NOT NULL), 0) AS gold_records,
    coalesce(arg_max(n, line_no) FILTER (WHERE cls = 'anomalies' AND n IS NOT NULL), 0) AS anomalies,
    count(*) FILTER (WHERE cls = 'error') AS error_lines
  FROM cls GROUP BY source_file)
"""

MINE_RUN_LOGS = RUN_LINES_CTE + "SELECT * FROM runs"

RUN_LOG_METRICS_EXPORT = RUN_LINES_CTE + """
, inc AS (
  SELECT 'records_processed_total' AS metric, 'bronze' AS label_1, 'success' AS label_2, bronze_records::DOUBLE AS value FROM runs WHERE bronze_records > 0
  UNION ALL SELECT 'records_processed_total', 'silver', 'success', silver_records FROM runs WHERE silver_records > 0
  UNION ALL SELECT 'records_processed_total', 'gold', 'success', gold_records FROM runs WHERE gold_records > 0
  UNION ALL SELECT 'ml_predictions_total', 'anomaly_detection', 'anomaly', anomalies FROM runs WHERE anomalies > 0
  UNION ALL SELECT 'pipeline_errors_total', 'pipeline', 'processing_error', 1 FROM runs WHERE error_lines > 0)
SELECT metric, label_1, label_2, sum(value) AS value, count(*) AS runs FROM inc GROUP BY ALL
"""
