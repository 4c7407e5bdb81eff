"""Collapsing repeated deliveries of landed lines.

Collectors re-deliver whole files and sometimes land a line twice.  A line is
identified by ``(source_file, line_no)``; the copy that landed first wins.

The collapse is a hash shuffle on the line key, which is never skewed (each
key holds a handful of copies).  Row-wise parsing commutes with it, so callers
may parse first and collapse afterwards: the shuffle then carries only the
derived columns they keep, not the raw text.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglake.operators.joins import broadcast_if_small
from loglake.workspace import checkpointed

LINE_KEY = ("source_file", "line_no")


def first_landed(df: DataFrame, key=LINE_KEY, order: str = "landed_at") -> DataFrame:
    """One row per ``key``: the copy with the least ``order`` (ties are identical copies).

    The first copy is the one with no other before it.  For a rank, Spark would
    also sort every input split whole before the shuffle, which takes memory
    with the size of a split and drops next to nothing.
    """
    w = Window.partitionBy(*key).orderBy(F.col(order).asc_nulls_last())
    return df.withColumn("_later", F.lag(F.lit(True), 1, False).over(w)).filter("not _later").drop("_later")


def distinct_lines(df: DataFrame) -> DataFrame:
    """``source_file, line_no, value, landed_at`` once per line, first landing kept."""
    return first_landed(df.select("source_file", "line_no", "value", "landed_at"))


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Plain or gzip text files as landed lines: ``source_file, line_no, value, landed_at``.

    ``line_no`` is the 1-based position of the line in its file, dense even
    when a file is read in several splits; ``landed_at`` is the file's
    modification time.  A file is named by its path, or, in a folder called
    ``source_file=NAME``, by that name.
    """
    raw, name = spark.read.text(path), F.col("_metadata.file_path")
    if "source_file" in raw.columns:
        raw, name = spark.read.schema("value string, source_file string").text(path), F.col("source_file")
    raw = raw.select(
        "value",
        name.alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.monotonically_increasing_id().alias("_id"),
    )
    # The ids depend on the scan's partitioning, so the numbered scan is
    # materialised once before the split offsets are joined back.
    raw = checkpointed(raw)
    return number_lines(raw)


def number_lines(raw: DataFrame) -> DataFrame:
    """Dense per-file line numbers from ``_block`` (split start) and a per-partition ``_id``.

    Within a split the ids are consecutive; a split's first line number is the
    row count of the file's earlier splits plus one.  Only one row per split
    is aggregated and windowed, never the lines themselves.
    """
    splits = raw.groupBy("source_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first")
    )
    before = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = raw.join(broadcast_if_small(splits), ["source_file", "_block"])
    line_no = F.col("_offset") + F.col("_id") - F.col("_first") + 1
    return numbered.select("source_file", line_no.cast("long").alias("line_no"), "value", "landed_at")


def in_line_order(df: DataFrame, n: int | None = None, from_end: bool = False,
                  key=("source_file", "LineId")) -> DataFrame:
    """Rows in file and line order; with ``n``, only the first (or last) ``n`` lines.

    The full ordering is a distributed range sort; a first/last ``n`` is a
    top-k that keeps at most ``n`` rows per partition.
    """
    cols = [F.col(c).desc() if from_end else F.col(c).asc() for c in key]
    ordered = df.orderBy(*cols)
    if n is None:
        return ordered
    picked = ordered.limit(n)
    return picked.orderBy(*key) if from_end else picked


def lines_of_texts(files: DataFrame) -> DataFrame:
    """The lines of whole text files (``source_file, content, landed_at``) as landed lines.

    LF, CR LF and CR end a line and nothing else does; the last line needs no
    end, and an empty file has no lines.
    """
    ends = r"\r\n|\r|\n"
    lines = F.split(F.regexp_replace("content", rf"({ends})\z", ""), ends)
    rows = files.filter(F.col("content") != "").select("source_file", "landed_at", F.posexplode(lines).alias("at", "value"))
    return rows.select("source_file", (F.col("at") + 1).cast("long").alias("line_no"), "value", "landed_at")


def first_and_last(df: DataFrame, n: int, key=("source_file", "LineId")) -> DataFrame:
    """The first and the last ``n`` rows by ``key``: ``part`` ("first" or "last"), ``position`` (from 1) and the columns.

    One pass: every task keeps ``n`` rows for each end, and only these are
    ordered together.  Text orders by its UTF-8 bytes.
    """
    order, columns = [(k, "ascending") for k in key], df.columns

    def ends(batches):
        first = last = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            first = (pa.concat_tables([first, rows]) if first else rows).sort_by(order).slice(0, n)
            last = (pa.concat_tables([last, rows]) if last else rows).sort_by(order)
            last = last.slice(max(0, len(last) - n))
        for part, rows in (("first", first), ("last", last)):
            if rows:
                yield from rows.combine_chunks().add_column(0, "part", pa.array([part] * len(rows), pa.string())).to_batches()

    kept = df.mapInArrow(ends, "part string, " + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema))
    up = F.row_number().over(Window.partitionBy("part").orderBy(*key))
    down = F.row_number().over(Window.partitionBy("part").orderBy(*(F.desc(k) for k in key)))
    ranked = kept.withColumn("up", up).withColumn("down", down)
    ranked = ranked.filter(F.when(F.col("part") == "first", F.col("up")).otherwise(F.col("down")) <= n)
    size = F.count(F.lit(1)).over(Window.partitionBy("part"))
    position = F.when(F.col("part") == "first", F.col("up")).otherwise(size - F.col("down") + 1)
    return ranked.select("part", position.cast("int").alias("position"), *columns)
