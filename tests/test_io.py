"""Sinks and sources: CSV fidelity, single-file export, write verification, event extraction."""

from __future__ import annotations

import os

import pytest

from loglake.operators import events
from loglake.plans import web
from loglake.sources import sinks
from loglake.sources.tables import WEB_EVENT_SCHEMA

ROWS = [("", 1), (None, 2), (" x ", 3), ('a,"b"', 4), ("ü 中", 5), ('""', 6), ("line\nbreak", 7), ("tab\tend\t", 8),
        ("\\N", 9), ("\\\\N", 10), ("N", 11), ("\\", 12)]


def test_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame(ROWS, "s string, i int")
    path = str(tmp_path / "t.csv")
    assert sinks.write_csv(df, path) == len(ROWS)
    back = sinks.read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == ROWS


def test_single_file_export_is_one_ordered_file(spark, tmp_path):
    df = spark.createDataFrame(ROWS, "s string, i int").repartition(4)
    path = str(tmp_path / "one.csv")
    assert sinks.export_single_csv(spark, df, path, ["i"]) == len(ROWS)
    assert os.path.isfile(path)
    assert [tuple(r) for r in sinks.read_csv(spark, path, df.schema).collect()] == ROWS


def test_single_file_export_is_sorted_written_and_read_by_many_tasks(spark, tmp_path, monkeypatch):
    df = spark.range(40_000).selectExpr("(id * 7919) % 40000 as i", "concat('text, ', id, repeat('x', 200)) as s")
    path = str(tmp_path / "one.csv")
    parts, join_files = [], sinks.join_files
    monkeypatch.setattr(sinks, "join_files", lambda session, found, to: (parts.extend(found), join_files(session, found, to)))
    # Spark would put so few rows into one partition.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert sinks.export_single_csv(spark, df, path, ["i"]) == 40_000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rows = [size for _, size in parts[1:]]
    assert len(rows) > 1 and max(rows) < 0.7 * sum(rows)
    back = sinks.read_csv(spark, path, df.schema)
    assert back.rdd.getNumPartitions() > 1
    assert [r.i for r in back.collect()] == list(range(40_000))
    assert back.exceptAll(df).isEmpty()
    with open(path, encoding="utf-8") as lines:
        assert next(lines) == "i,s\n"


def test_storage_that_cannot_join_files_gets_a_copy(spark, tmp_path):
    conf = spark._jsc.hadoopConfiguration()
    conf.set("fs.viewfs.mounttable.exports.link./out", f"file://{tmp_path}")
    df = spark.createDataFrame(ROWS, "s string, i int").repartition(4)
    path = "viewfs://exports/out/one.csv"
    assert sinks.export_single_csv(spark, df, path, ["i"]) == len(ROWS)
    assert [tuple(r) for r in sinks.read_csv(spark, path, df.schema).collect()] == ROWS


def test_verify_count_detects_mismatch(spark, tmp_path):
    df = spark.createDataFrame([(1,), (2,)], "i int")
    path = str(tmp_path / "p")
    n = sinks.write_table(df, path)
    assert sinks.verify_count(spark, path, "parquet", n) == 2
    with pytest.raises(sinks.WriteCountMismatch):
        sinks.verify_count(spark, path, "parquet", 3)


def test_schema_differences(spark):
    df = spark.createDataFrame([("u", "s", 1)], "USER_ID string, session_id string, extra int")
    diffs = events.schema_differences(df.schema, WEB_EVENT_SCHEMA, strict=True)
    kinds = {(c.lower(), k) for c, k, _, _ in diffs}
    assert ("event_type", "missing") in kinds and ("extra", "extra") in kinds
    assert ("user_id", "missing") not in kinds
    with pytest.raises(events.SchemaMismatch):
        events.validate_schema(spark, df)


def test_strict_type_check(spark):
    fields = [f"{f.name} string" for f in WEB_EVENT_SCHEMA.fields]
    df = spark.createDataFrame([], ", ".join(fields))
    assert events.validate_schema(spark, df).count() == 0
    with pytest.raises(events.SchemaMismatch):
        events.validate_schema(spark, df, strict=True)


def test_extract_by_extension(spark, tmp_path):
    # A made-up two-row event export; in JSON Lines a key that is NULL in every
    # record is absent, so each column has a value in at least one row.
    from datetime import datetime

    rows = [("u-1", "s-1", " Click ", datetime(2024, 12, 1, 10, 0, 0, 123456), None, 5.0, "1", "DESKTOP ", "ua",
             "192.0.2.1"),
            ("NULL", "s-2", "purchase", None, 1.0, None, "0", None, None, "192.0.2.2")]
    df = spark.createDataFrame(rows, WEB_EVENT_SCHEMA)
    for ext, fmt in ((".jsonl.gz", "json"), (".csv", "csv")):
        path = str(tmp_path / f"events{ext}")
        w = df.write.option("compression", "gzip" if ext.endswith(".gz") else "none")
        if fmt == "json":
            w.json(path)
        else:
            w.options(**sinks.CSV_OPTIONS).csv(path)
        got, diffs = web.extract_events(spark, path)
        assert diffs.count() == 0 or fmt == "json"
        cleansed = events.cleanse(got).orderBy("session_id").collect()
        assert [r.event_type for r in cleansed] == ["click", "purchase"]
        assert [r.device_type for r in cleansed] == ["desktop", "unknown"]
    with pytest.raises(web.UnsupportedFormat):
        web.extract_events(spark, str(tmp_path / "events.parquet"))
