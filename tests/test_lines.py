"""Reading raw text files: dense per-file line numbers over many splits, plain and gzip."""

from __future__ import annotations

import gzip

from loglake.sources.lines import distinct_lines, first_landed, read_text_files


def test_line_numbers_are_dense_per_file(spark, tmp_path):
    # Made-up log lines; the first file is split into many small blocks.
    folder = tmp_path / "landing"
    folder.mkdir()
    big = [f"line {i} of the big file" for i in range(1, 5001)]
    (folder / "big.log").write_text("\n".join(big) + "\n")
    with gzip.open(folder / "small.log.gz", "wt") as fh:
        fh.write("first\n\nthird  \n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_text_files(spark, str(folder)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in rows:
        by_file.setdefault(r.source_file.rsplit("/", 1)[-1], {})[r.line_no] = r.value
    assert sorted(by_file["big.log"]) == list(range(1, 5001))
    assert all(by_file["big.log"][i] == big[i - 1] for i in range(1, 5001))
    assert by_file["small.log.gz"] == {1: "first", 2: "", 3: "third  "}


def test_distinct_lines_keeps_first_landing(spark):
    from datetime import datetime

    rows = [("f", 1, "a", datetime(2024, 12, 2)), ("f", 1, "a", datetime(2024, 12, 1)), ("f", 2, "b", datetime(2024, 12, 1)),
            ("f", 2, "b", datetime(2024, 12, 1))]
    df = spark.createDataFrame(rows, "source_file string, line_no long, value string, landed_at timestamp")
    out = sorted((r.line_no, r.landed_at.day) for r in distinct_lines(df).collect())
    assert out == [(1, 1), (2, 1)]


def test_in_line_order(spark):
    from loglake.sources.lines import in_line_order

    df = spark.createDataFrame([("b", 2), ("a", 3), ("a", 1), ("b", 1)], "source_file string, LineId long").repartition(3)
    assert [tuple(r) for r in in_line_order(df).collect()] == [("a", 1), ("a", 3), ("b", 1), ("b", 2)]
    assert [tuple(r) for r in in_line_order(df, 2).collect()] == [("a", 1), ("a", 3)]
    assert [tuple(r) for r in in_line_order(df, 2, from_end=True).collect()] == [("b", 1), ("b", 2)]


def test_only_shuffled_copies_are_sorted(spark):
    rows = [("f", 1, "b", "2024-12-02 00:00:00"), ("f", 1, "a", "2024-12-01 00:00:00"), ("f", 2, "c", None), (None, 1, "d", None), (None, 1, "d", None)]
    df = spark.createDataFrame(rows, "source_file string, line_no long, value string, landed_at string")
    once = first_landed(df)
    plan = once._jdf.queryExecution().executedPlan().toString()
    # A sort below the shuffle would hold a whole input split in memory.
    assert plan.count("Sort [") == 1 and "WindowGroupLimit" not in plan
    assert sorted(r.value for r in once.collect()) == ["a", "c", "d"]
