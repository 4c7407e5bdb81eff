"""Structured Streaming over landed SSH lines.

Files land in a directory over time (days late, some twice).  Each job reads
the directory as a file stream with a checkpoint, so a restart resumes at the
first unprocessed file.  Every micro-batch leaves out lines that earlier batches
stored, however long ago, and writes into its own ``batch_id=N`` folder, so a
replayed batch overwrites its rows instead of appending them twice.  No result
depends on how late a line or a second delivery is.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.functions import times as tm
from loglake.operators import sshd
from loglake.plans.defaults import LOG_YEAR
from loglake.sources.lines import first_landed
from loglake.sources.sinks import write_table
from loglake.sources.tables import LINE_SCHEMA, stored_rows

WINDOW = "10 minutes"
KEY = ["source_file", "line_no"]
KEY_SCHEMA = "source_file string, line_no bigint, landed_at timestamp, batch_id int, bucket int"
# Parts that stored keys are split into, by a hash of the file name.
BUCKETS = 64


def landed_lines(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder (Parquet files of landed lines) as a stream."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def earlier_batches(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """What batches before ``batch_id`` stored at ``path``; empty before the first write."""
    return stored_rows(spark, path, schema).filter(F.col("batch_id") < batch_id)


def new_lines(batch: DataFrame, batch_id: int, out_dir: str, earliest: bool = False) -> DataFrame:
    """The batch's lines that no earlier batch had, each once, stored under ``lines``.

    With ``earliest``, a line also comes again when it landed before all copies
    that earlier batches had.  Keys are stored apart, by a hash of the file
    name, and a batch reads only the parts that its own files fall in.  A batch
    may come with columns made from its lines, which are stored with them:
    filters on stored columns don't work them out a second time.
    """
    spark = batch.sparkSession
    bucket = F.pmod(F.xxhash64("source_file"), F.lit(BUCKETS)).cast("int")
    parts = [r[0] for r in batch.select(bucket).distinct().collect()]
    known = earlier_batches(spark, f"{out_dir}/keys", KEY_SCHEMA, batch_id).filter(F.col("bucket").isin(parts)).alias("known")
    fresh = first_landed(batch).alias("fresh")
    same = [F.col(f"fresh.{k}") == F.col(f"known.{k}") for k in KEY]
    if earliest:
        same.append(F.col("known.landed_at") <= F.col("fresh.landed_at"))
    path = f"{out_dir}/lines/batch_id={batch_id}"
    write_table(fresh.join(known, same, "left_anti"), path)
    stored = spark.read.schema(batch.schema).parquet(path)
    keys = stored.select(*KEY, "landed_at", bucket.alias("bucket")).hint("rebalance", "bucket")
    write_table(keys, f"{out_dir}/keys/batch_id={batch_id}", partition_by=["bucket"])
    return stored


def run_available(query_writer, checkpoint: str) -> None:
    """Process what has landed since the checkpoint, then stop."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


# --------------------------------------------------------------------------- incremental layers

def ingest_ssh(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str, year: int = LOG_YEAR,
               max_files_per_trigger: int | None = 1) -> None:
    """Process newly landed files into bronze, silver, gold, model input and a batch summary."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = new_lines(batch, batch_id, out_dir)
        bronze = fresh.select(F.col("line_no").alias("LineId"), F.col("value").alias("raw_log"), "landed_at", "source_file")
        refined = sshd.refine(fresh).withColumnRenamed("line_no", "LineId").select(*sshd.SILVER_COLUMNS[:-1])

        def store(name: str, df: DataFrame) -> int:
            return write_table(df, f"{out_dir}/{name}/batch_id={batch_id}")

        rows = {"bronze": store("bronze", bronze), "silver": store("silver", refined)}
        # Gold and model input come from the stored silver rows, so a line is parsed once.
        silver = batch.sparkSession.read.schema(refined.schema).parquet(f"{out_dir}/silver/batch_id={batch_id}")
        gold = sshd.display_datetime(silver.filter(F.col("overall_quality") == "PASS"), year)
        rows["gold"] = store("gold", gold.select(*sshd.GOLD_COLUMNS))
        store("model_input", gold.select("source_file", "LineId", "datetime", F.col("Component").alias("hostname"),
                                         F.lit("sshd").alias("process"), F.col("Content").alias("message")))
        summary = fresh.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(batch_id).alias("batch_id"), "source_file", "rows",
            F.lit(rows["gold"]).alias("gold_rows_in_batch"),
            F.lit(rows["silver"]).alias("silver_rows_in_batch"),
            F.lit(datetime.now(timezone.utc)).alias("processed_at"),
        )
        write_table(summary, f"{out_dir}/summary/batch_id={batch_id}", "json")

    run_available(landed_lines(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(each_batch), checkpoint)


def read_layer(spark: SparkSession, out_dir: str, layer: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/{layer}").drop("batch_id")


# --------------------------------------------------------------------------- failed logins per window

def login_texts(lines: DataFrame) -> DataFrame:
    """``lines`` with NULL for every text that can't be a failed login, so that only the others are kept and parsed."""
    text, marks = F.col("value"), [mark for mark, event in sshd.EVENT_RULES if event in sshd.FAILED_LOGIN_EVENTS]
    return lines.withColumn("value", F.when(reduce(or_, (text.contains(mark) for mark in marks)), text))


def login_fields(lines: DataFrame, year: int = LOG_YEAR) -> DataFrame:
    """Time, source address, host and tried user name of each line, and whether it is a failed login of a real time.

    Nothing is filtered here: Spark would work out the parsed columns once for the filter and again for the rows.
    """
    rows = sshd.security_fields(sshd.event_time(sshd.refine(lines), year))
    user = F.when(
        F.col("EventId") == "E10", F.regexp_extract("Content", r"invalid user ([^ ]*)", 1)
    ).otherwise(F.regexp_extract("Content", r"for ([^ ]*)", 1))
    failed = (F.col("overall_quality") == "PASS") & F.col("event_time").isNotNull() & F.col("source_ip").isNotNull() & F.col("is_failed")
    return rows.select(*KEY, "event_time", "source_ip", "Component", user.alias("user"),
                       F.coalesce(failed, F.lit(False)).alias("failed"))


def attempt_counts(rows: DataFrame, window: str = WINDOW) -> DataFrame:
    """Per (window, source address, host, tried user): failed logins, first and last time.

    Windows are summed from these rows when read, so hosts and users are
    counted exactly over all batches, and one busy address is spread over as
    many keys as it has (host, user) pairs.
    """
    failed = F.col("failed")
    # A window leaves out rows without a time by a filter; these rows have no failed login and leave below.
    time = F.coalesce("event_time", F.timestamp_seconds(F.lit(0)))
    counts = rows.groupBy(F.window(time, window).alias("w"), "source_ip", "Component", "user").agg(
        F.count_if(failed).alias("failures"),
        F.min(F.when(failed, F.col("event_time"))).alias("first_seen"),
        F.max(F.when(failed, F.col("event_time"))).alias("last_seen"),
    )
    return counts.filter(F.col("failures") > 0).select(
        "source_ip", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "Component", "user", "failures", "first_seen", "last_seen",
    )


WINDOW_KEY = ["source_ip", "window_start"]
ATTEMPT_SCHEMA = ("source_ip string, window_start timestamp, window_end timestamp, Component string, user string, "
                  "failures bigint, first_seen timestamp, last_seen timestamp, batch_id int, day date")
ALERT_SCHEMA = "source_ip string, window_start timestamp, raised_at timestamp, batch_id int"


def _windows_of(attempts: DataFrame) -> DataFrame:
    return attempts.groupBy("source_ip", "window_start", "window_end").agg(
        F.sum("failures").alias("failures"),
        F.count_distinct("Component").alias("hosts"),
        F.count_distinct("user").alias("users"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def track_failed_windows(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                         threshold: int | None = None, max_files_per_trigger: int | None = 1) -> None:
    """Add each batch's failed-login attempts to a table of counts; optionally raise alerts.

    A window's value is the sum of its rows over all batches.  With
    ``threshold``, windows whose sum reaches it are appended once to
    ``alerts_raised``.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        texts = new_lines(login_texts(batch), batch_id, out_dir).filter(F.col("value").isNotNull())
        counts = attempt_counts(login_fields(texts))
        path = f"{out_dir}/attempts"
        write_table(counts.withColumn("day", F.to_date(tm.utc_wall(F.col("window_start")))), f"{path}/batch_id={batch_id}",
                    partition_by=["day"])
        if threshold is None:
            return
        session = batch.sparkSession
        stored = earlier_batches(session, path, ATTEMPT_SCHEMA, batch_id + 1)
        touched = stored.filter(F.col("batch_id") == batch_id).select(*WINDOW_KEY, "day").distinct()
        current = _windows_of(stored.join(touched, [*WINDOW_KEY, "day"], "left_semi"))
        raised = earlier_batches(session, f"{out_dir}/alerts_raised", ALERT_SCHEMA, batch_id)
        hot = current.filter(F.col("failures") >= threshold).select(*WINDOW_KEY).join(raised, WINDOW_KEY, "left_anti")
        write_table(hot.withColumn("raised_at", F.lit(datetime.now(timezone.utc))), f"{out_dir}/alerts_raised/batch_id={batch_id}")

    run_available(landed_lines(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(each_batch), checkpoint)


def current_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every window's failures, distinct hosts and users, first and last time over all batches."""
    return _windows_of(spark.read.schema(ATTEMPT_SCHEMA).parquet(f"{out_dir}/attempts"))


def current_alerts(spark: SparkSession, out_dir: str, threshold: int) -> DataFrame:
    """Raised alerts with their windows' current counts."""
    raised = spark.read.parquet(f"{out_dir}/alerts_raised").select(*WINDOW_KEY).distinct()
    windows = current_windows(spark, out_dir).filter(F.col("failures") >= threshold)
    return windows.join(raised, WINDOW_KEY)
