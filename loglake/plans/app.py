"""Web application log: typed bronze partitioned by event date, and its reports.

Partitioned writes go through a ``rebalance`` on the partition column, so AQE
splits large dates over many writers instead of one task per date, and
re-written dates replace only themselves (dynamic partition overwrite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake.functions import stats
from loglake.functions import times as tm
from loglake.operators import app, events
from loglake.plans.defaults import RUN_TS
from loglake.sources import sinks
from loglake.sources.lines import first_landed
from loglake.sources.tables import read_lines
from loglake.workspace import run_dir

TABLE = "app_log_lines"

TYPED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("event_timestamp", T.TimestampType()),
    ]
    + [T.StructField(c, T.StringType()) for c in app.FIELDS[1:7]]
    + [
        T.StructField("status_code", T.IntegerType()),
        T.StructField("response_time_ms", T.IntegerType()),
        T.StructField("duration_seconds", T.DoubleType()),
        T.StructField("transaction_value", T.DoubleType()),
        T.StructField("is_high_value", T.IntegerType()),
    ]
    + [T.StructField(c, T.StringType()) for c in app.FIELDS[12:]]
)
BRONZE_SCHEMA = T.StructType(
    TYPED_SCHEMA.fields
    + [T.StructField("ingestion_timestamp", T.TimestampType()), T.StructField("partition_date", T.DateType())]
)


def parsed_lines(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per distinct line (keeps ``landed_at``)."""
    return first_landed(app.parse_app_log(read_lines(spark, root, TABLE)))


def parse_app_lines(spark: SparkSession, root: str) -> DataFrame:
    """Application lines parsed into 16 typed fields, malformed lines kept."""
    return parsed_lines(spark, root).select(*TYPED_SCHEMA.fieldNames())


def bronze_frame(parsed: DataFrame, run_ts=RUN_TS) -> DataFrame:
    return app.partition_date(parsed).withColumn("ingestion_timestamp", sinks.stamp(run_ts)).select(
        *BRONZE_SCHEMA.fieldNames()
    )


def write_by_date(df: DataFrame, path: str, replace_present_dates: bool = False) -> int:
    """Parquet partitioned by ``partition_date``; optionally replace only the dates present."""
    balanced = df.hint("rebalance", "partition_date")
    return sinks.write_table(
        balanced, path, "parquet", "overwrite", partition_by=["partition_date"],
        dynamic_partitions=replace_present_dates,
    )


def read_by_date(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BRONZE_SCHEMA).parquet(path)


def stats_of(bronze: DataFrame) -> DataFrame:
    """Rows, 'NULL' users, high-value rows, distinct dates, first and last event."""
    agg = bronze.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("user_id") == "NULL").alias("null_users"),
        F.count_if(F.col("is_high_value") == 1).alias("high_value_records"),
        F.count_distinct("partition_date").alias("distinct_dates"),
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
    )
    return agg.select(
        "total_records", "null_users",
        F.try_divide(100.0 * F.col("null_users"), F.col("total_records")).alias("null_user_pct"),
        "high_value_records",
        F.try_divide(100.0 * F.col("high_value_records"), F.col("total_records")).alias("high_value_pct"),
        "distinct_dates", "first_event", "last_event",
    )


def load_bronze(spark: SparkSession, lines: DataFrame, path: str, run_ts=RUN_TS):
    """Typed bronze by event date; verify the stored count; returns (bronze, stats)."""
    written = write_by_date(bronze_frame(first_landed(app.parse_app_log(lines)).drop("landed_at"), run_ts), path)
    sinks.verify_count(spark, path, "parquet", written, BRONZE_SCHEMA)
    bronze = read_by_date(spark, path)
    return bronze, stats_of(bronze)


def app_log_bronze_load(spark: SparkSession, root: str) -> DataFrame:
    """Typed application bronze, partitioned by event date; returns the stored table."""
    bronze, _ = load_bronze(spark, read_lines(spark, root, TABLE), run_dir(spark, "app-bronze") + "/bronze")
    return bronze


def app_log_stats(spark: SparkSession, root: str) -> DataFrame:
    """Summary of the application bronze table."""
    return stats_of(bronze_frame(parsed_lines(spark, root)))


def partition_counts_of(bronze: DataFrame) -> DataFrame:
    return bronze.groupBy("partition_date").agg(F.count(F.lit(1)).alias("rows"))


def date_partition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Application bronze rows per event-date partition."""
    return partition_counts_of(bronze_frame(parsed_lines(spark, root)))


def date_partitioned_write(spark: SparkSession, root: str, first_cutoff: str = "2024-12-05 00:00") -> DataFrame:
    """Write the early landings by date, then all rows replacing only present dates; count stored partitions."""
    path = run_dir(spark, "app-by-date") + "/bronze"
    parsed = parsed_lines(spark, root)
    early = parsed.filter(F.col("landed_at") < tm.utc_literal(first_cutoff))
    write_by_date(bronze_frame(early), path)
    write_by_date(bronze_frame(parsed), path, replace_present_dates=True)
    return partition_counts_of(read_by_date(spark, path))


def value_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows and share by event type, log level and status code."""
    bronze = parsed_lines(spark, root).select(
        "event_type", "log_level", F.col("status_code").cast("string").alias("status_code")
    )
    long = bronze.unpivot([], ["event_type", "log_level", "status_code"], "field", "value")
    counts = long.groupBy("field", "value").agg(F.count(F.lit(1)).alias("count"))
    # The window runs over the aggregated (field, value) rows, not the log rows.
    total = F.sum("count").over(Window.partitionBy("field"))
    return counts.withColumn("pct", 100.0 * F.col("count") / total)


def flag_high_value(spark: SparkSession, root: str, threshold: float = app.HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Recomputed high-value flag beside the flag the source wrote."""
    flagged = app.flag_high_value(parsed_lines(spark, root), threshold)
    return flagged.select(
        "source_file", "line_no", "event_type", "transaction_value", "high_value_flag",
        (F.col("high_value_flag") == F.col("is_high_value")).alias("matches_source"),
    )


def outlier_bounds(df: DataFrame, col: str, method: str = "zscore", k: float | None = None):
    """(lower, upper) fences of ``col`` by z-score (population sd) or interquartile range."""
    if method == "zscore":
        k = 3.0 if k is None else k
        row = df.agg(F.avg(col).alias("m"), F.stddev_pop(col).alias("s")).first()
        if row["m"] is None:
            return None, None
        return row["m"] - k * row["s"], row["m"] + k * row["s"]
    if method == "iqr":
        k = 1.5 if k is None else k
        q1, q3 = stats.exact_quantiles(df, col, [0.25, 0.75])
        if q1 is None:
            return None, None
        return q1 - k * (q3 - q1), q3 + k * (q3 - q1)
    raise ValueError(f"unknown method {method!r}")


def response_time_outliers(spark: SparkSession, root: str, method: str = "zscore", k: float | None = None) -> DataFrame:
    """Requests whose response time lies strictly outside the fences."""
    rows = parsed_lines(spark, root).select("source_file", "line_no", "response_time_ms").filter(
        F.col("response_time_ms").isNotNull()
    )
    lo, hi = outlier_bounds(rows, "response_time_ms", method, k)
    if lo is None:
        return rows.filter(F.lit(False)).withColumns({"lower_bound": F.lit(None).cast("double"), "upper_bound": F.lit(None).cast("double")})
    out = rows.filter((F.col("response_time_ms") < lo) | (F.col("response_time_ms") > hi))
    return out.withColumns({"lower_bound": F.lit(float(lo)), "upper_bound": F.lit(float(hi))})


def approx_response_percentiles(spark: SparkSession, root: str, accuracy: int = 1000) -> DataFrame:
    """Median, 95th and 99th percentile response time per endpoint path (rank error below 1%)."""
    rows = parsed_lines(spark, root).filter(F.col("response_time_ms").isNotNull())
    rows = rows.withColumn("endpoint_path", F.substring_index("endpoint", "?", 1))
    agg = rows.groupBy("endpoint_path").agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("response_time_ms", [0.5, 0.95, 0.99], accuracy).alias("q"),
    )
    return agg.select("endpoint_path", "requests", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                      F.col("q")[2].alias("p99"))


# --------------------------------------------------------------------------- silver events and rejected lines

SILVER_SCHEMA = T.StructType(
    [*TYPED_SCHEMA.fields, T.StructField("event_category", T.StringType()), T.StructField("hour_of_day", T.IntegerType()),
     T.StructField("is_mobile", T.IntegerType()), T.StructField("partition_date", T.DateType())]
)
STORED_EVENT_SCHEMA = T.StructType(
    [*SILVER_SCHEMA.fields, *(T.StructField(c, T.StringType()) for c in ("reason", "value", "kind"))]
)


def silver_frame(parsed: DataFrame) -> DataFrame:
    """Cleansed and categorized events; ``reason`` says why a line can't be one, and is NULL for the others."""
    def text(c):
        return F.coalesce(F.lower(F.trim(c)), F.lit(events.UNKNOWN))

    no_user = F.col("user_id").isNull() | (F.col("user_id") == "NULL")
    reasons = F.concat_ws(", ", F.when(F.col("event_timestamp").isNull(), "no event time"), F.when(no_user, "no user"))
    df = app.partition_date(parsed).withColumns({
        "reason": F.nullif(reasons, F.lit("")), "event_type": text("event_type"), "device": text("device"),
        "duration_seconds": F.coalesce("duration_seconds", F.lit(0.0)), "transaction_value": F.coalesce("transaction_value", F.lit(0.0)),
    })
    return df.withColumns({"event_category": events.category("event_type"), "hour_of_day": tm.utc_hour(F.col("event_timestamp")),
                           "is_mobile": (F.col("device") == "mobile").cast("int")})


def load_silver(spark: SparkSession, lines: DataFrame, path: str):
    """Application lines as events and rejected lines; returns (events, rejected, counts by reason).

    One parse and one write feed both tables: each is a folder of its own under
    ``path``, the events partitioned by date.  Rejected lines keep their text.
    """
    accepted = F.col("reason").isNull()
    rows = silver_frame(first_landed(app.parse_app_log(lines))).withColumns({
        "kind": F.when(accepted, "events").otherwise("rejected"), "value": F.when(~accepted, F.col("value")),
        "partition_date": F.when(accepted, F.col("partition_date"))})
    rows = rows.select(*STORED_EVENT_SCHEMA.names).hint("rebalance", "kind", "partition_date")
    written = sinks.write_table(rows, path, partition_by=["kind", "partition_date"])
    sinks.verify_count(spark, path, "parquet", written, STORED_EVENT_SCHEMA)
    stored = spark.read.schema(STORED_EVENT_SCHEMA).parquet(path)
    report = stored.groupBy("kind", "reason").agg(F.count(F.lit(1)).alias("lines"))
    sinks.write_table(report, path.rstrip("/") + ".counts", "json")
    return (stored.filter("kind = 'events'").select(*SILVER_SCHEMA.names),
            stored.filter("kind = 'rejected'").select("source_file", "line_no", "reason", "value"), report)


def app_event_silver_load(spark: SparkSession, root: str) -> DataFrame:
    """The stored silver events of the application log; lines without a real user or time are kept apart."""
    found, _, _ = load_silver(spark, read_lines(spark, root, TABLE), run_dir(spark, "app-silver") + "/silver")
    return found
