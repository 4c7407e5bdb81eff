"""Telemetry aggregates on hand-written observations (made up for the tests)."""

from __future__ import annotations

from datetime import datetime

from loglake.plans import telemetry

SCHEMA = ("sample_id long, ts timestamp, metric string, labels struct<pipeline_name:string, status:string, "
          "layer:string, model_name:string, prediction_type:string, error_type:string>, value double")


def _labels(pipeline=None, status=None, layer=None, model=None, kind=None, error=None):
    return (pipeline, status, layer, model, kind, error)


def test_histogram_bounds_and_resent_samples(spark):
    t = datetime(2024, 12, 1, 10, 0, 0)
    rows = [
        (1, t, "pipeline_duration_seconds", _labels("ssh"), 2.5),
        (1, t, "pipeline_duration_seconds", _labels("ssh"), 2.5),
        (2, t, "pipeline_duration_seconds", _labels("ssh"), 0.004),
        (3, t, "pipeline_duration_seconds", _labels("ssh"), 11.0),
        (4, t, "pipeline_duration_seconds", None, 1.0),
        (5, t, "pipeline_duration_seconds", _labels("ssh"), None),
    ]
    obs = spark.createDataFrame(rows, SCHEMA).distinct()
    hist = {(r.pipeline_name, r.le): r for r in telemetry.histogram_of(obs).collect()}
    assert hist[("ssh", 2.5)].bucket_count == 2
    assert hist[("ssh", 1.0)].bucket_count == 1
    assert hist[("ssh", float("inf"))].bucket_count == 3 == hist[("ssh", 2.5)].observations
    assert hist[("ssh", 0.005)].sum_seconds == 2.5 + 0.004 + 11.0
    assert hist[(None, 1.0)].bucket_count == 1
    assert len(hist) == 2 * len(telemetry.DURATION_BUCKETS)


def test_counters_keep_null_labels_as_a_group(spark):
    t = datetime(2024, 12, 1, 10, 0, 0)
    rows = [
        (1, t, "records_processed_total", _labels(layer="bronze", status="success"), 10.0),
        (2, t, "records_processed_total", _labels(layer="bronze", status="success"), None),
        (3, t, "records_processed_total", None, 5.0),
        (4, t, "active_pipelines", _labels(), 3.0),
    ]
    got = {(r.metric, r.label_1, r.label_2): (r.total, r.samples)
           for r in telemetry.counters_of(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        ("records_processed_total", "bronze", "success"): (10.0, 2),
        ("records_processed_total", None, None): (5.0, 1),
    }
