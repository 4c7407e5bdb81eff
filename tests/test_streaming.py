"""Streaming jobs over a landing folder: restarts, re-deliveries and late files."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from loglake.sources.tables import LINE_SCHEMA
from loglake.streaming import ssh_stream

# Made-up auth-log lines from documentation address ranges.
FAIL = "Dec {d:2d} 10:0{m}:00 web-1 sshd[9]: Failed password for root from 203.0.113.7 port 22 ssh2"
OK = "Dec {d:2d} 10:05:00 web-2 sshd[9]: Accepted password for deploy from 198.51.100.2 port 22 ssh2"


def _land(spark, folder, rows):
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(folder)


def _utc(*a):
    return datetime(*a, tzinfo=timezone.utc)


def test_restart_redelivery_and_late_file(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    day1 = [("f1", i + 1, FAIL.format(d=1, m=i), _utc(2024, 12, 2)) for i in range(6)]
    day1.append(("f1", 7, OK.format(d=1), _utc(2024, 12, 2)))
    day1.append(("f1", 8, "junk", _utc(2024, 12, 2)))
    _land(spark, f"{landing}/d1", day1)
    ssh_stream.ingest_ssh(spark, f"{landing}/*", out, ckpt)
    ssh_stream.track_failed_windows(spark, f"{landing}/*", out + "_w", ckpt + "_w", threshold=5)

    # Second run after a stop: f1 is delivered again and a late file arrives.
    again = [(f, n, v, _utc(2024, 12, 4)) for f, n, v, _ in day1]
    late = [("f0", i + 1, FAIL.format(d=1, m=i + 3), _utc(2024, 12, 4)) for i in range(3)]
    _land(spark, f"{landing}/d2", again + late)
    ssh_stream.ingest_ssh(spark, f"{landing}/*", out, ckpt)
    ssh_stream.track_failed_windows(spark, f"{landing}/*", out + "_w", ckpt + "_w", threshold=5)

    gold = ssh_stream.read_layer(spark, out, "gold")
    assert gold.count() == 10
    assert gold.select("source_file", "LineId").distinct().count() == 10
    assert ssh_stream.read_layer(spark, out, "bronze").count() == 11

    windows = ssh_stream.current_windows(spark, out + "_w").collect()
    assert [(w.source_ip, w.failures, w.hosts) for w in windows] == [("203.0.113.7", 9, 1)]
    alerts = ssh_stream.current_alerts(spark, out + "_w", 5).collect()
    assert len(alerts) == 1 and alerts[0].failures == 9 and alerts[0].users == 1
    raised = spark.read.parquet(out + "_w/alerts_raised")
    assert raised.select("source_ip", "window_start").count() == 1
    assert raised.filter(F.col("source_ip") == "203.0.113.7").count() == 1


def test_second_delivery_weeks_later_and_a_stamp_from_the_future(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    first = [("f1", i + 1, FAIL.format(d=1, m=i), _utc(2024, 12, 1)) for i in range(2)]
    future = [("f2", 1, FAIL.format(d=31, m=0), _utc(2024, 12, 23))]
    late = [("f3", 1, FAIL.format(d=2, m=0), _utc(2024, 12, 24))]
    for k, rows in enumerate((first, future, late + [(*r[:3], _utc(2024, 12, 24)) for r in first])):
        _land(spark, f"{landing}/d{k}", rows)
        ssh_stream.ingest_ssh(spark, f"{landing}/*", out, out + "_c")
        ssh_stream.track_failed_windows(spark, f"{landing}/*", out + "_w", out + "_wc")
    assert ssh_stream.read_layer(spark, out, "gold").count() == 4
    assert ssh_stream.read_layer(spark, out, "model_input").count() == 4
    summary = spark.read.json(f"{out}/summary").collect()
    assert sorted((r["source_file"], r["rows"]) for r in summary) == [("f1", 2), ("f2", 1), ("f3", 1)]
    windows = ssh_stream.current_windows(spark, out + "_w").collect()
    assert sorted((w.window_start.day, w.failures) for w in windows) == [(1, 2), (2, 1), (31, 1)]


def test_replayed_batch_writes_the_same_rows(spark, tmp_path):
    rows = [("f1", i + 1, FAIL.format(d=1, m=i), _utc(2024, 12, 1)) for i in range(3)]
    batch = spark.createDataFrame(rows, LINE_SCHEMA)
    out = str(tmp_path / "out")
    assert [ssh_stream.new_lines(batch, k, out).count() for k in (0, 0, 1, 1)] == [3, 3, 0, 0]


def test_failed_logins_are_parsed_once(spark, tmp_path):
    rows = [("f1", 1, FAIL.format(d=1, m=1), _utc(2024, 12, 2)), ("f1", 2, OK.format(d=1), _utc(2024, 12, 2)),
            ("f1", 3, FAIL.format(d=1, m=2).replace("Dec  1", "Nov 31"), _utc(2024, 12, 2)), ("f1", 4, "junk", _utc(2024, 12, 2))]
    _land(spark, str(tmp_path / "lines"), rows)
    lines = spark.read.schema(LINE_SCHEMA).parquet(str(tmp_path / "lines"))
    assert [r.value is None for r in ssh_stream.login_texts(lines).orderBy("line_no").collect()] == [False, True, False, True]
    counts = ssh_stream.attempt_counts(ssh_stream.login_fields(lines))
    # A filter on a parsed column would read the time of every line once more.
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("gettimestamp") == 1
    assert [(r.source_ip, r.failures, r.first_seen.minute) for r in counts.collect()] == [("203.0.113.7", 1, 1)]


def test_columns_made_from_new_lines_are_stored_with_them(spark, tmp_path):
    batch = spark.createDataFrame([("f1", 1, "a", _utc(2024, 12, 1)), ("f1", 2, "bb", _utc(2024, 12, 1))], LINE_SCHEMA)
    parsed = batch.select("source_file", "line_no", "landed_at", F.length("value").alias("size"))
    fresh = ssh_stream.new_lines(parsed, 0, str(tmp_path / "out")).filter("size > 1")
    assert "length(" not in fresh._jdf.queryExecution().optimizedPlan().toString()
    assert [(r.line_no, r["size"]) for r in fresh.collect()] == [(2, 2)]
