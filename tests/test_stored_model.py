"""Scoring and monitoring by a model that an earlier run stored."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from loglake.ml import anomaly, registry
from loglake.operators import sshd
from loglake.plans.ssh import gold_frame, silver_frame
from loglake.sources.tables import LINE_SCHEMA
from loglake.streaming import anomaly_stream

# Made-up auth-log lines from documentation address ranges.
TEXTS = [
    "Failed password for root from 203.0.113.7 port 22 ssh2",
    "Accepted password for ops from 198.51.100.2 port 22 ssh2",
    "Connection closed by 198.51.100.2 [preauth]",
    "Received disconnect from 203.0.113.7: 11: Bye",
]


def landed(day, hour=0):
    return datetime(2024, 12, day, hour, tzinfo=timezone.utc)


def line(k, day, host="web-1", text=None):
    return f"Dec {day:2d} {k % 24:02d}:{k % 60:02d}:00 {host} sshd[{k}]: {text or TEXTS[k % 9 % 4]}"


def gold_of(spark, rows):
    gold = sshd.event_time(gold_frame(silver_frame(spark.createDataFrame(rows, LINE_SCHEMA))))
    return gold.withColumnRenamed("line_no", "LineId")


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    """A model trained on 60 lines that landed on 2 December, and its run table."""
    out = str(tmp_path_factory.mktemp("model"))
    rows = [("f1", k + 1, line(k, 1), landed(2)) for k in range(60)]
    anomaly.train_ssh_model(spark, gold_of(spark, rows), out, f"{out}/runs")
    return rows, f"{out}/runs"


NEW = ([("f2", k + 1, line(k, 3), landed(4)) for k in range(20)]
       + [("f3", 1, line(5, 4, host="never-seen"), landed(5)), ("f3", 2, "Dec 31 25:61:00 web-1 sshd[1]: Accepted password for x", landed(5)),
          ("f3", 3, "junk", landed(5)), ("f3", 4, line(1, 4, text="error: unheard of"), landed(5))])


def expected(spark, runs, rows):
    model = anomaly.SshAnomalyRun.load(spark, registry.latest_model_path(spark, runs, anomaly.SSH_MODEL))
    return sorted((r.source_file, r.LineId, r.EventId, r.raw_score, r.anomaly_score, r.is_anomaly)
                  for r in model.scored(gold_of(spark, rows)).collect())


def land(spark, folder, rows):
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(folder)


@pytest.mark.parametrize("order", ["as landed", "second delivery first"])
def test_stream_scores_each_new_line_once(spark, tmp_path, trained, order):
    seen, runs = trained
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    # The second delivery of f2 has other text in its first line; that of f1 repeats lines the model knows.
    again = [(*r[:3], landed(8)) for r in seen[:5] + NEW] + [("f2", 1, line(0, 3, host="other"), landed(9))]
    parts = [seen + NEW, again]
    for k, rows in enumerate(parts if order == "as landed" else parts[::-1]):
        land(spark, f"{landing}/d{k}", rows)
        anomaly_stream.score_landed(spark, f"{landing}/*", runs, out, f"{out}-ckpt", since=landed(3))
        if k == 0:
            # A newer model on record doesn't change a running stream.
            registry.record_run(spark, runs, anomaly.SSH_MODEL, {}, {}, "/nowhere", [], status="FAILED")
    got = sorted(tuple(r)[:6] for r in anomaly_stream.current_scores(spark, out).select(*anomaly_stream.SCORE_COLUMNS).collect())
    assert got == expected(spark, runs, NEW)
    assert len(got) == 23 and [r[3] for r in got].count(None) == 1
    if order == "as landed":
        assert spark.read.parquet(f"{out}/scores").count() == 23


def test_restart_keeps_the_model(spark, tmp_path, trained):
    _, runs = trained
    out = str(tmp_path / "out")
    first = anomaly_stream.pinned_model(spark, runs, out)
    copy = str(tmp_path / "runs")
    spark.read.parquet(runs).write.parquet(copy)
    registry.record_run(spark, copy, anomaly.SSH_MODEL, {}, {}, "/newer", [])
    assert registry.latest_model_path(spark, copy, anomaly.SSH_MODEL) == "/newer"
    assert anomaly_stream.pinned_model(spark, copy, out) == first


def test_monitoring_by_day(spark, tmp_path, trained):
    _, runs = trained
    path, gold = str(tmp_path / "monitoring"), gold_of(spark, NEW)
    days = {r.landed_day: r for r in anomaly.monitor_stored_model(spark, gold, runs, path).collect()}
    want = expected(spark, runs, NEW)
    for day, name, scored in ((date(2024, 12, 4), "f2", 20), (date(2024, 12, 5), "f3", 2)):
        flagged = sum(r[5] for r in want if r[0] == name and r[5] is not None)
        row = days[day]
        assert (row.rows_new, row.rows_scored, row.anomalies) == (20 if name == "f2" else 3, scored, flagged)
        assert row.anomaly_rate == flagged / scored and row.run_id == registry.latest_run(spark, runs, anomaly.SSH_MODEL)["run_id"]
    # One day alone gives the same figures and leaves the other's record as it is.
    alone = anomaly.monitor_stored_model(spark, gold.filter(F.col("source_file") == "f3"), runs, path).collect()
    assert [(r.landed_day, r.anomalies) for r in alone] == [(date(2024, 12, 5), days[date(2024, 12, 5)].anomalies)]
    assert spark.read.parquet(path).count() == 2


def test_no_stored_model(spark, tmp_path):
    runs, gold = str(tmp_path / "runs"), gold_of(spark, NEW)
    with pytest.raises(registry.NoStoredModel):
        anomaly.monitor_stored_model(spark, gold, runs, str(tmp_path / "m"))
    registry.record_run(spark, runs, anomaly.SSH_MODEL, {}, None, None, [], status="RUNNING")
    with pytest.raises(registry.NoStoredModel):
        anomaly_stream.score_landed(spark, str(tmp_path), runs, str(tmp_path / "o"), str(tmp_path / "c"))


def test_model_without_gold_rows(spark, tmp_path):
    out = str(tmp_path / "empty")
    run = anomaly.fit_ssh_model(spark, gold_of(spark, [("f", 1, "junk", landed(1))]), out)
    assert run.predictions.count() == 0
    again = anomaly.SshAnomalyRun.load(spark, f"{out}/model")
    assert {r.is_anomaly for r in again.scored(gold_of(spark, NEW)).collect()} == {None}
