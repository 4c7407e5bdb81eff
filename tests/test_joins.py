"""Dictionaries are broadcast by the bytes they take, not by their rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from loglake.operators.joins import broadcast_if_small, lookup, size_of


def hinted(df) -> bool:
    return "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()


def test_long_values_count(spark):
    short = spark.range(100).select(F.col("id").cast("string").alias("k"))
    long = short.withColumn("text", F.repeat(F.lit("é"), 1000))
    assert size_of(short) < 10_000 < 200_000 < size_of(long)
    assert hinted(broadcast_if_small(short, 10_000)) and not hinted(broadcast_if_small(long, 10_000))
    assert size_of(short.limit(0)) == 0


def test_lookup_is_the_same_either_way(spark):
    rows = spark.createDataFrame([("a",), ("b",), (None,), ("a",)], "k string")
    table = spark.createDataFrame([("a", 1), ("c", 2)], "k string, n int")
    for limit in (0, 1 << 20):
        assert sorted(lookup(rows, table, "k", limit=limit).collect(), key=str) == [("a", 1), ("a", 1), ("b", None), (None, None)]
