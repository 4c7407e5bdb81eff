"""Reports over anomaly predictions, the jobs that make them, and the classifiers."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loglake.ml import anomaly, classify, features, registry
from loglake.plans import  ssh

# (LineId, EventId, hour, anomaly_score, is_anomaly); the last line has no time, so it isn't scored.
SCORED = [(1, "E1", 3, -0.2, 1), (2, "E1", 3, -0.1, 1), (3, "E2", 3, -0.3, 1), (4, "E2", 9, -0.1, 1), (5, "E3", 7, -0.4, 1),
          (6, "E1", 7, 0.0, 0), (7, "E4", 8, 0.2, 0), (8, "E4", 8, 0.1, 0), (9, "E1", None, None, None)]


@pytest.fixture(scope="module")
def predictions(spark):
    rows = spark.createDataFrame(SCORED, "LineId long, EventId string, hour int, anomaly_score double, is_anomaly int")
    flags = {c: F.lit(0) for c in ("is_failed_login", "is_invalid_user", "is_break_in_attempt")}
    return rows.withColumns({"source_file": F.lit("f"), "datetime": F.lit("2024-12-10 06:55:46"), "EventTemplate": F.lit("t"),
                             "raw_score": F.col("anomaly_score") - 0.5} | flags)


def test_summary(predictions):
    row = anomaly.anomaly_summary_of(predictions).first()
    assert tuple(row)[:4] == (9, 8, 5, 3)
    assert row.anomaly_rate_pct == 62.5 and row.mean_anomaly_score == pytest.approx(-0.22)
    empty = anomaly.anomaly_summary_of(predictions.limit(0)).first()
    assert tuple(empty) == (0, 0, 0, 0, None, None)


def test_shares_by_event(predictions):
    assert [tuple(r) for r in anomaly.anomalies_by_event_of(predictions, 2).collect()] == [("E1", 2, 40.0), ("E2", 2, 40.0)]
    assert [r.EventId for r in anomaly.anomalies_by_event_of(predictions).collect()] == ["E1", "E2", "E3"]


def test_peak_hours(spark, predictions):
    assert sorted(map(tuple, anomaly.anomalies_by_hour_of(predictions).collect())) == [(3, 3, 1), (7, 1, 2), (9, 1, 3)]
    four = predictions.unionByName(predictions.filter("LineId = 1").withColumn("hour", F.lit(23)))
    assert {r.hour: r.peak_rank for r in anomaly.anomalies_by_hour_of(four).collect()} == {3: 1, 7: 2, 9: 3, 23: None}


def test_ranking(predictions):
    assert [r.LineId for r in anomaly.ranked_of(predictions).collect()] == [5, 3, 1, 2, 4, 6, 8, 7, 9]
    assert [r.LineId for r in anomaly.top_anomalies_of(predictions, 4).collect()] == [5, 3, 1, 2]


def test_report_text(spark, predictions, tmp_path):
    anomaly.write_report(spark, predictions, str(tmp_path / "report"))
    lines = [r.value for r in spark.read.text(str(tmp_path / "report")).collect()]
    assert {"total records: 9", "scored: 8", "anomalies: 5 (62.50%)", "  E1: 2 (40.00%)", "  03:00 3", "  f:5 E3 -0.400000"} <= set(lines)


def test_message_features(spark):
    rows = [("2024-12-10 06:55:46", "b", "sshd", "abc"), ("2024-12-15 23:00:00", "a", "cron", "é"), (None, None, None, None)]
    gold = spark.createDataFrame(rows, "timestamp string, hostname string, process string, message string")
    got = features.message_features(gold).select("hour", "day_of_week", "hostname_category", "process_category", "message_length")
    assert sorted(map(tuple, got.collect())) == [(0, 0, 0, 0, 0), (6, 1, 1, 1, 3), (23, 6, 0, 0, 1)]


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_ssh_job(spark, small, tmp_path):
    out = str(tmp_path)
    pred = anomaly.run_ssh_job(spark, small, out).predictions.cache()
    keys = ssh.gold_rows(spark, small).select("source_file", "LineId")
    assert pred.count() == keys.count() and keys.join(pred, ["source_file", "LineId"], "left_anti").isEmpty()
    scored = [r for r in pred.collect() if r.anomaly_score is not None]
    flagged = [r for r in scored if r.is_anomaly == 1]
    # At most a tenth lies strictly below the offset; ties can make it fewer.
    assert 0 < len(flagged) <= 0.1 * len(scored) + 1
    assert all((r.anomaly_score < 0) == (r.is_anomaly == 1) for r in scored)
    assert spark.read.parquet(f"{out}/detected").count() == len(flagged) and spark.read.parquet(f"{out}/ranked").count() == pred.count()
    run = registry.latest_run(spark, f"{out}/runs", anomaly.SSH_MODEL)
    assert run["model_path"] == f"{out}/model"


def test_stored_ssh_model_scores_alike(spark, small):
    row = anomaly.model_round_trip(spark, small).first()
    assert row.rows == ssh.gold_rows(spark, small).count() > 0 and row.mismatches == 0


def test_risk_classifier(spark, small, tmp_path):
    pred = classify.train_risk_classifier(spark, small, str(tmp_path)).collect()
    split = classify.hash_split(spark, small).filter("split = 'test'")
    assert Counter((r.SourceFile, r.LineId) for r in pred) == Counter(map(tuple, split.select("SourceFile", "LineId").collect()))
    assert all(r.prediction == (r.probability > 0.5) for r in pred)
    # The label is a threshold on one of the features, so a working fit separates the classes.
    ones, zeros = ([r.probability for r in pred if r.label == k] for k in (1, 0))
    assert ones and zeros and min(ones) > max(zeros)
    run = spark.read.parquet(f"{tmp_path}/runs").first()
    assert run is not None


def test_high_value_classifier(spark, small):
    got = {r.metric: r.value for r in classify.high_value_classifier_training(spark, small).collect()}
    labelled = classify.high_value_rows(spark, small)
    assert got["test_rows"] == labelled.filter("split = 'test'").count() > 0
    assert got["auc"] > 0.9 and all(0 <= got[m] <= 1 for m in ("auc", "precision", "recall", "f1"))


def test_tuning_picks_the_best_mean(spark, small):
    rows = classify.classifier_tuning(spark, small).collect()
    for model in ("risk_logreg", "high_value_logreg"):
        tried = [r for r in rows if r.model == model]
        assert {(r.reg_param, r.max_iter) for r in tried} == {(a, b) for a in (0.01, 0.1) for b in (50, 100)}
        assert [r.avg_auc for r in tried if r.best] == [max(r.avg_auc for r in tried)]
