"""Layered SSH runs: one layer at a time, all layers, and stopping at a failing layer."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from loglake.plans import ssh

# Made-up auth-log lines; the second file holds a line delivered twice.
ROWS = [
    ("a.log", 1, "Dec 10 06:55:46 h1 sshd[1]: Failed password for root from 192.0.2.1 port 22 ssh2", datetime(2024, 12, 11)),
    ("a.log", 2, "junk", datetime(2024, 12, 11)),
    ("b.log", 1, "Dec  1 06:55:46 h2 sshd[2]: Accepted password for ops from 192.0.2.2 port 22 ssh2", datetime(2024, 12, 2)),
    ("b.log", 1, "Dec  1 06:55:46 h2 sshd[2]: Accepted password for ops from 192.0.2.2 port 22 ssh2", datetime(2024, 12, 3)),
]


def _lines(spark):
    return spark.createDataFrame(ROWS, "source_file string, line_no long, value string, landed_at timestamp")


def test_all_layers(spark, tmp_path):
    gold, status = ssh.run_layers(spark, _lines(spark), str(tmp_path / "run"))
    assert [s[:2] for s in status] == [("bronze", "ok"), ("silver", "ok"), ("gold", "ok")]
    rows = {(r.source_file, r.LineId): r for r in gold.collect()}
    assert set(rows) == {("a.log", 1), ("b.log", 1)}
    assert rows[("b.log", 1)].datetime == "01-Dec-2024 : 06:55:46"
    assert rows[("a.log", 1)].EventId == "E9"


def test_one_layer_at_a_time(spark, tmp_path):
    out = str(tmp_path / "run")
    bronze, _ = ssh.run_layers(spark, _lines(spark), out, layer="bronze")
    assert bronze.count() == 3
    silver, _ = ssh.run_layers(spark, _lines(spark), out, layer="silver")
    assert sorted(r.overall_quality for r in silver.collect()) == ["FAIL", "PASS", "PASS"]


def test_failing_layer_stops_the_run(spark, tmp_path):
    with pytest.raises(ssh.LayerFailed) as err:
        ssh.run_layers(spark, _lines(spark), str(tmp_path / "empty"), layer="silver")
    assert err.value.layer == "silver"
    assert err.value.status[-1][1] == "failed"


def test_unknown_layer(spark, tmp_path):
    with pytest.raises(ValueError):
        ssh.run_layers(spark, _lines(spark), str(tmp_path / "x"), layer="platinum")


def test_missing_input_raises(spark, tmp_path):
    from pyspark.errors import AnalysisException

    with pytest.raises(AnalysisException):
        ssh.ssh_bronze_load(spark, str(tmp_path / "nowhere"))


def test_bronze_append_adds_only_new_lines(spark, tmp_path):
    path, lines = str(tmp_path / "bronze"), _lines(spark)
    size = ssh.load_bronze(spark, lines, path).count()
    assert ssh.load_bronze(spark, lines, path, mode="append").count() == size
    more = lines.limit(1).withColumn("source_file", F.lit("another"))
    assert ssh.load_bronze(spark, more, path, mode="append").count() == size + 1


def test_run_time_keeps_its_microseconds_in_text(spark, tmp_path):
    run_ts = datetime(2024, 12, 20, 1, 2, 3, 123456, tzinfo=timezone.utc)
    ssh.load_bronze(spark, _lines(spark), str(tmp_path / "bronze"), run_ts)
    silver, _ = ssh.load_silver(spark, str(tmp_path / "bronze"), str(tmp_path / "silver"), run_ts)
    assert silver.agg(F.min(F.unix_micros("ingestion_timestamp") % 1_000_000)).first()[0] == 123456
