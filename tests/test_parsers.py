"""Application, tagged, host and run-log line parsing on hand-written lines (made up for the tests)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loglake.operators import app
from loglake.plans import telemetry

APP_LINE = ("2024-11-21 14:23:45.123 | INFO | user_1 | sess_9 | purchase | POST | /checkout/confirm | 200 | "
            "234ms | 5.6s | $199.99 | 1 | mobile | Chrome | iOS | 192.0.2.10")


def _app(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    return app.flag_high_value(app.parse_app_log(df)).collect()


def test_app_line_types(spark):
    (r,) = _app(spark, [APP_LINE])
    assert r.event_timestamp.strftime("%Y-%m-%d %H:%M:%S.%f") == "2024-11-21 14:23:45.123000"
    assert (r.status_code, r.response_time_ms, r.duration_seconds, r.transaction_value) == (200, 234, 5.6, 199.99)
    assert (r.is_high_value, r.high_value_flag, r.ip_address) == (1, 1, "192.0.2.10")


@pytest.mark.parametrize("line", [
    "2024-11-21 14:23:45.123 | INFO | NULL",
    "2024-11-21 14:23:45.123|INFO|user_1|s|click|GET|/x|200|1ms|1s|$1|0|m|b|o|ip",
    "21/11/2024 14:23:45 | INFO | u | s | click | GET | /x | 200 | N/A | - | $1,234.00 | 0 | m | b | o | ip",
    "",
    APP_LINE.replace("$199.99", "USD 12.50") + " | trace=abc",
])
def test_malformed_app_lines_keep_their_row(spark, line):
    (r,) = _app(spark, [line])
    assert r.high_value_flag in (0, 1)


def test_malformed_app_values_are_null(spark):
    line = "21/11/2024 14:23:45 | INFO | NULL | s | click | GET | /x | 200 | N/A | - | $1,234.00 | x | m | b | o | ip"
    (r,) = _app(spark, [line])
    assert r.event_timestamp is None and r.response_time_ms is None and r.duration_seconds is None
    assert r.transaction_value is None and r.is_high_value is None and r.user_id == "NULL"


def test_exactly_one_hundred_is_not_high_value(spark):
    (r,) = _app(spark, [APP_LINE.replace("$199.99", "$100.00")])
    assert r.high_value_flag == 0


def test_run_log_mining(spark):
    lines = [
        "2024-12-01 10:00:00,001 INFO [BRONZE] Total records loaded: 2000",
        "2024-12-01 10:00:01,001 INFO [BRONZE] Total records loaded: 2100",
        "2024-12-01 10:00:02,001 INFO [SILVER] Bronze records loaded: 9999",
        "2024-12-01 10:00:03,001 INFO [SILVER] Total records processed: 1900",
        "2024-12-01 10:00:04,001 INFO [SILVER] records processed: n/a",
        "2024-12-01 10:00:05,001 INFO [GOLD] Successfully saved 1800 records to Gold layer",
        "2024-12-01 10:00:06,001 INFO ANOMALIES DETECTED: 1,234",
        "2024-12-01 10:00:07,001 ERROR [ERROR] Gold layer failed",
        "2024-12-01 10:00:08,001 ERROR [ERROR] again",
    ]
    df = spark.createDataFrame([("run-1", i + 1, v) for i, v in enumerate(lines)],
                               "source_file string, line_no long, value string")
    r = telemetry.mine_runs_of(df).first()
    assert (r.bronze_records, r.silver_records, r.gold_records, r.anomalies, r.error_lines) == (
        2100, 1900, 1800, 1234, 2)
    inc = telemetry.run_increments_of(telemetry.mine_runs_of(df)).orderBy("metric", "label_1").collect()
    assert [(x.metric, x.label_1, x.value) for x in inc] == [
        ("ml_predictions_total", "anomaly_detection", 1234.0),
        ("pipeline_errors_total", "pipeline", 1.0),
        ("records_processed_total", "bronze", 2100.0),
        ("records_processed_total", "gold", 1800.0),
        ("records_processed_total", "silver", 1900.0),
    ]
    assert df.select(F.count(F.lit(1))).first()[0] == len(lines)
