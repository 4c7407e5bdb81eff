"""Writing layers and reading them back.

Every writer counts the rows it writes with an ``Observation`` (no extra pass
over the input) and can re-read the stored table to check that count, so a
layer is only handed on once storage agrees with what was written.
"""

from __future__ import annotations

import shutil
from datetime import datetime
from itertools import accumulate

from pyspark.errors import UnsupportedOperationException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options under which text round-trips exactly: quotes doubled, no
# trimming, an empty string written as "" and NULL as the marker \N.  A text
# of backslashes before an N gets one more of them when it is written.
CSV_NULL = "\\N"
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": CSV_NULL,
    "encoding": "UTF-8",
}
# Timestamps in text keep their microseconds.
TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class WriteCountMismatch(RuntimeError):
    """The stored table does not hold the rows that were written."""


def counted(df: DataFrame, name: str):
    """``df`` with a row counter attached; read ``obs.get['rows']`` after an action."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    partition_by=None,
    compression: str | None = None,
    dynamic_partitions: bool = False,
    options: dict | None = None,
) -> int:
    """Write ``df`` and return the number of rows written."""
    observed, obs = counted(df, f"write:{path}")
    writer = observed.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if compression:
        writer = writer.option("compression", compression)
    if dynamic_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if fmt in ("json", "csv"):
        writer = writer.option("timestampFormat", TEXT_TIMESTAMP_FORMAT)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(path)
    return int(obs.get.get("rows", 0))


def read_back(spark: SparkSession, path: str, fmt: str, schema: T.StructType | None = None,
              options: dict | None = None) -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path)


def verify_count(spark: SparkSession, path: str, fmt: str, written: int,
                 schema: T.StructType | None = None, options: dict | None = None) -> int:
    """Count the stored rows at ``path``; raise when they differ from ``written``."""
    stored = read_back(spark, path, fmt, schema, options).count()
    if stored != written:
        raise WriteCountMismatch(f"{path}: wrote {written} rows, storage holds {stored}")
    return stored


def _marker_texts(df: DataFrame, change) -> DataFrame:
    """``df`` with ``change`` applied to texts that could be taken for the NULL marker."""
    return df.select(*(F.when(F.col(f"`{f.name}`").rlike(r"^\\+N\z"), change(F.col(f"`{f.name}`"))).otherwise(F.col(f"`{f.name}`")).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`") for f in df.schema.fields))


def csv_texts(df: DataFrame) -> DataFrame:
    """``df`` as it is written to CSV: no text equals the NULL marker."""
    return _marker_texts(df, lambda text: F.concat(F.lit("\\"), text))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", compression: str | None = None) -> int:
    return write_table(csv_texts(df), path, "csv", mode, compression=compression, options=CSV_OPTIONS)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of CSV files written with these options, in file order.

    A text with a line break in it opens its quotes on one line and closes them
    on another.  Files without such texts are read in many splits; others can
    only be read from their start, one task for each file.
    """
    lines = spark.read.text(path, lineSep="\n")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    broken = not lines.filter(quotes % 2 == 1).isEmpty()
    lines_are_rows = {"multiLine": "true"} if broken else {"lineSep": "\n"}
    found = read_back(spark, path, "csv", schema, {**CSV_OPTIONS, **lines_are_rows, "mode": "FAILFAST"})
    return _marker_texts(found, lambda text: F.substring(text, 2, 1 << 30))


def export_single_csv(spark: SparkSession, df: DataFrame, path: str, order_by) -> int:
    """Write ``df`` as exactly one CSV file at ``path``, ordered by ``order_by``.

    Many tasks sort and write a range of the rows each; the header and these
    parts are then joined into the one file.
    """
    staging = path.rstrip("/") + ".parts"
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    dest = jvm.org.apache.hadoop.fs.Path(path)
    fs = dest.getFileSystem(conf)
    if fs.exists(dest):
        raise FileExistsError(path)
    texts = csv_texts(df)
    options = {**CSV_OPTIONS, "timestampFormat": TEXT_TIMESTAMP_FORMAT}
    spark.createDataFrame([], texts.schema).coalesce(1).write.options(**options).csv(f"{staging}/header")
    observed, obs = counted(texts.orderBy(*order_by), f"export:{path}")
    observed.write.options(**{**options, "header": "false"}).csv(f"{staging}/rows")
    parts = []
    for folder in ("header", "rows"):
        found = fs.listStatus(jvm.org.apache.hadoop.fs.Path(f"{staging}/{folder}"))
        parts += sorted(((s.getPath().toString(), s.getLen()) for s in found if s.getPath().getName().startswith("part-") and s.getLen()))
    join_files(spark, parts, path)
    fs.delete(jvm.org.apache.hadoop.fs.Path(staging), True)
    return int(obs.get.get("rows", 0))


def join_files(spark: SparkSession, parts: list[tuple[str, int]], path: str) -> None:
    """One new file at ``path`` with the bytes of ``parts`` (path, length) one after another.

    In a shared folder every part is copied to its place by a task of its own.
    Other storage joins the parts itself, as HDFS does without moving a byte;
    where it can't, they are copied in turn.
    """
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    dest = jvm.org.apache.hadoop.fs.Path(path)
    fs = dest.getFileSystem(conf)
    if fs.getUri().getScheme() == "file":
        target, ends = dest.toUri().getPath(), list(accumulate(size for _, size in parts))
        open(target, "xb").close()

        def put(part) -> None:
            with open(part.source, "rb") as source, open(target, "r+b") as out:
                out.seek(part.start)
                shutil.copyfileobj(source, out, 1 << 20)

        places = [(jvm.org.apache.hadoop.fs.Path(p).toUri().getPath(), end - size) for (p, size), end in zip(parts, ends)]
        spark.createDataFrame(places, "source string, start long").repartition(len(places)).foreach(put)
        return
    sources = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(parts) - 1)
    first, *others = (jvm.org.apache.hadoop.fs.Path(p) for p, _ in parts)
    for k, other in enumerate(others):
        sources[k] = other
    try:
        if others:
            fs.concat(first, sources)
    except UnsupportedOperationException:
        out = fs.create(dest, False)
        for part in (first, *others):
            source = fs.open(part)
            jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, out, conf, False)
            source.close()
        out.close()
        return
    if not fs.rename(first, dest):
        raise RuntimeError(f"could not move {first} to {path}")


def stamp(run_ts: datetime | None) -> Column:
    """The run time as a column: the given instant, or the current time."""
    return F.current_timestamp() if run_ts is None else F.lit(run_ts).cast("timestamp")
