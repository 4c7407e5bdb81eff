"""Erasure, silver events, the purchase funnel and pseudonyms, on hand-worked rows."""

from __future__ import annotations

import hashlib
import os
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from loglake.plans import app, erasure, web
from loglake.sources import sinks
from loglake.sources.tables import LINE_SCHEMA, WEB_EVENT_SCHEMA

D1, D2, D3 = (date(2024, 12, d) for d in (1, 2, 3))
# Made-up users: "a" and "b" ask to be erased, "A" is someone else.
ROWS = [("a", 1, D1), ("A", 2, D1), (None, 3, D1), ("a", 4, D2), ("a", 5, D2), ("c", 6, D3), ("b", 7, None), ("c", 8, None), (None, 9, None)]


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "table")
    df = spark.createDataFrame(ROWS, "user_id string, n long, partition_date date")
    df.repartition(1).write.partitionBy("partition_date").parquet(path)
    return path, df.schema


def left(spark, table):
    return sorted(r.n for r in spark.read.schema(table[1]).parquet(table[0]).collect())


def files(path, day):
    folder = os.path.join(path, f"partition_date={day}")
    return {f: os.stat(os.path.join(folder, f)).st_mtime_ns for f in os.listdir(folder)}


def test_only_listed_users_go_and_other_dates_stay(spark, table):
    untouched = files(table[0], D3)
    got = {r[0]: tuple(r)[1:] for r in erasure.erase_users(spark, *table, ["a", "b", "a", "nobody", None]).collect()}
    assert got == {D1: (3, 1, 2), D2: (2, 2, 0), D3: (1, 0, 1), None: (3, 1, 2)}
    assert left(spark, table) == [2, 3, 6, 8, 9]
    assert files(table[0], D3) == untouched
    again = erasure.erase_users(spark, *table, ["a", "b"]).collect()
    assert sum(r.rows_erased for r in again) == 0 and left(spark, table) == [2, 3, 6, 8, 9]
    assert sum(r.rows_erased for r in erasure.erase_users(spark, *table, []).collect()) == 0
    # Nothing of anyone is left beside the table.
    assert spark.read.schema("user_id string").parquet(table[0] + ".erasing/rows").count() == 0


@pytest.mark.parametrize("lost", [[], [D1], [D1, D2]])
def test_a_job_that_died_midway_is_finished_by_the_next(spark, table, lost):
    erasure.plan_erasure(spark, *table, ["a"])
    # The job died while dates were being replaced: their old rows are gone, the new ones not there.
    for day in lost:
        spark.createDataFrame([], "user_id string, n long").write.mode("overwrite").parquet(f"{table[0]}/partition_date={day}")
    erasure.erase_users(spark, *table, ["b"])
    assert left(spark, table) == [2, 3, 6, 8, 9]


def test_silver_events_and_rejected_lines(spark, tmp_path):
    line = "{t} | INFO | {u} | s1 | {e} | GET | /x | 200 | 5ms | - | $1.50 | 0 | {d} | b | os | 192.0.2.1"
    good = "2024-12-01 23:10:00.000"
    texts = [line.format(t=good, u="u1", e=" PURCHASE", d="Mobile"), line.format(t=good, u="", e="click", d="tv"), line.format(t=good, u="NULL", e="click", d="tv"),
             line.format(t="01/12/2024 10:00", u="u1", e="click", d="tv"), "broken", good + " | INFO | u2"]
    rows = [("f", k + 1, t, datetime(2024, 12, 2)) for k, t in enumerate(texts)] + [("f", 1, texts[0], datetime(2024, 12, 3))]
    found, rejected, report = app.load_silver(spark, spark.createDataFrame(rows, LINE_SCHEMA), str(tmp_path / "silver"))
    got = {r.line_no: r for r in found.collect()}
    assert sorted(got) == [1, 2, 6]
    first, short = got[1], got[6]
    assert (first.event_type, first.event_category, first.device, first.is_mobile, first.hour_of_day, first.duration_seconds, first.transaction_value,
            first.partition_date) == ("purchase", "transaction", "mobile", 1, 23, 0.0, 1.5, D1)
    assert (short.event_type, short.event_category, short.device, short.is_mobile) == ("unknown", "other", "unknown", 0)
    assert {(r.line_no, r.reason, r.value) for r in rejected.collect()} == {
        (3, "no user", texts[2]), (4, "no event time", texts[3]), (5, "no event time, no user", "broken")}
    assert {(r.kind, r.reason): r.lines for r in report.collect()} == {
        ("events", None): 3, ("rejected", "no user"): 1, ("rejected", "no event time"): 1, ("rejected", "no event time, no user"): 1}


def test_funnel_steps_in_order(spark):
    start = datetime(2024, 12, 1, 23, 50, tzinfo=timezone.utc)
    v, c, o, p = web.FUNNEL_STEPS
    sessions = {"all": [v, c, o, p], "next day": [v, None, c] + [None] * 9 + [o, p], "same time": [(v, c, o, p)], "cart first": [c, v, o, p],
                "no checkout": [v, c, p, p], "again": [o, v, p, c, v, o], "never": [c, o, p]}
    rows = [(s, t, start + timedelta(minutes=k)) for s, marks in sessions.items() for k, m in enumerate(marks)
            for t in (m if isinstance(m, tuple) else (m,)) if t] * 2
    late = [("later", v, start + timedelta(hours=1))]
    got = sorted(tuple(r) for r in web.funnel_of(spark.createDataFrame(rows + late, "session_id string, event_type string, event_time timestamp")).collect())
    assert got == [(D1, 1, v, 6, 1.0), (D1, 2, c, 5, 5 / 6), (D1, 3, o, 4, 4 / 6), (D1, 4, p, 3, 0.5),
                   (D2, 1, v, 1, 1.0), (D2, 2, c, 0, 0.0), (D2, 3, o, 0, 0.0), (D2, 4, p, 0, 0.0)]


def test_pseudonyms(spark, tmp_path):
    # A made-up secret.
    secret = "made-up-secret"
    df = spark.createDataFrame([("u-1", "u-1", None, 1), ("", "ü ", "u-1", 2)], "user_id string, session_id string, ip_address string, n int")
    masked = web.pseudonymized(df, secret)
    digest = {t: hashlib.sha256(f"{secret}:{t}".encode()).hexdigest() for t in ("u-1", "", "ü ")} | {None: None}
    assert [tuple(r) for r in masked.orderBy("n").collect()] == [
        (digest["u-1"], digest["u-1"], None, 1), (digest[""], digest["ü "], digest["u-1"], 2)]
    assert masked.columns == df.columns
    assert secret not in masked._jdf.queryExecution().toString()
    masked.write.parquet(str(tmp_path / "t"))
    assert all(secret.encode() not in open(os.path.join(tmp_path, "t", f), "rb").read() for f in os.listdir(tmp_path / "t"))


@pytest.mark.parametrize("ext", ["json", "csv"])
def test_etl_of_no_events_and_of_columns_without_values(spark, tmp_path, ext):
    event = (None, "s", None, datetime(2024, 12, 1), None, None, None, None, None, "192.0.2.1")
    for name, rows in (("none", []), ("nulls", [event])):
        path = str(tmp_path / f"{name}.{ext}")
        writer = spark.createDataFrame(rows, WEB_EVENT_SCHEMA).write.option("timestampFormat", sinks.TEXT_TIMESTAMP_FORMAT)
        writer.option("ignoreNullFields", "false").json(path) if ext == "json" else writer.options(**sinks.CSV_OPTIONS).csv(path)
        assert web.run_etl(spark, path, str(tmp_path / f"out-{name}")).count() == 0
        assert web.extract_events(spark, path)[0].count() == len(rows)
    # A column that no record has is missing.
    spark.createDataFrame([("s",)], "session_id string").select("session_id", F.lit(1).alias("value")).write.json(str(tmp_path / "few.json"))
    with pytest.raises(web.events.SchemaMismatch):
        web.extract_events(spark, str(tmp_path / "few.json"))
