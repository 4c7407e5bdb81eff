"""Reading log times: only real ones, whatever the session's time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from loglake.functions import times as tm


def test_syslog_and_iso_stamps(spark):
    rows = [("Dec", "9", "06:55:46"), ("Feb", "29", "00:00:00"), ("Nov", "31", "10:00:00"), ("dec", "09", "10:00:00"),
            ("Dec", "09", "24:00:00"), ("Dec", "09", "10:00:60"), ("Dec", "9x", "10:00:00"), (None, "09", "10:00:00"), ("Dec", None, "10:00:00")]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, m string, d string, t string")
    stamp = tm.syslog_instant(F.col("m"), F.col("d"), F.col("t"), 2024)
    assert {r.i: r.s for r in df.select("i", F.unix_seconds(stamp).alias("s")).collect() if r.s is not None} == {
        0: datetime(2024, 12, 9, 6, 55, 46, tzinfo=timezone.utc).timestamp(), 1: datetime(2024, 2, 29, tzinfo=timezone.utc).timestamp()}

    texts = ["2024-12-01 23:59:59.999", "2024-02-30 00:00:00.000", "2024-12-01 10:00:00", "1969-12-31 23:00:00.001", "0000-01-01 00:00:00.000"]
    iso = tm.iso_instant(F.col("x"), with_millis=True)
    got = spark.createDataFrame([(t,) for t in texts], "x string").select(F.unix_micros(iso).alias("us"), tm.utc_date(iso).cast("string").alias("day"))
    assert [tuple(r) for r in got.collect()] == [
        (1733097599999000, "2024-12-01"), (None, None), (None, None), (-3599999000, str(date(1969, 12, 31))), (-62167219200000000, "0000-01-01")]


def test_an_iso_stamp_names_its_text_only_twice(spark):
    plan = spark.createDataFrame([("x",)], "text string").select(tm.iso_instant(F.col("text"), with_millis=True))
    # Every further mention repeats whatever the text is made of, such as splitting the line.
    assert plan._jdf.queryExecution().analyzed().toString().split("\n")[0].count("text#") == 2
