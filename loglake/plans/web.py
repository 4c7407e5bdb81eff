"""Web event ETL: extract, validate, cleanse, keep valid rows, enrich, load with history.

Extraction reads CSV or JSON Lines (optionally gzip) by extension with the
declared schema; the schema check runs before anything is written.  The load
replaces a table partitioned by processing date and appends one audit row per
load to a history table.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake.functions import times as tm
from loglake.operators import events
from loglake.plans.defaults import RUN_DATE
from loglake.sources import sinks
from loglake.sources.tables import WEB_EVENT_SCHEMA, read_table, stored_rows
from loglake.workspace import checkpointed, run_dir

TABLE = "web_events"
ENRICHED_COLUMNS = WEB_EVENT_SCHEMA.fieldNames() + ["processing_date", "event_category", "hour_of_day", "is_mobile"]
ENRICHED_SCHEMA = T.StructType(
    WEB_EVENT_SCHEMA.fields
    + [
        T.StructField("processing_date", T.StringType()),
        T.StructField("event_category", T.StringType()),
        T.StructField("hour_of_day", T.IntegerType()),
        T.StructField("is_mobile", T.IntegerType()),
    ]
)
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("load_no", T.IntegerType()),
        T.StructField("processing_date", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("table_rows", T.LongType()),
        T.StructField("output_path", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


class UnsupportedFormat(ValueError):
    """The input is neither CSV nor JSON Lines."""


def input_format(path: str) -> str:
    name = path.rstrip("/").lower()
    if name.endswith(".gz"):
        name = name[:-3]
    if name.endswith(".csv"):
        return "csv"
    if name.endswith((".json", ".jsonl", ".ndjson")):
        return "json"
    raise UnsupportedFormat(f"{path}: only CSV or JSON Lines (optionally .gz) are read")


def _present_columns(spark: SparkSession, path: str, fmt: str) -> T.StructType:
    """The columns of the records at ``path``; none when there are no records."""
    if fmt == "csv":
        names = spark.read.option("header", "true").option("inferSchema", "false").csv(path).columns
    else:
        keys = (
            spark.read.text(path)
            .select(F.explode(F.json_object_keys("value")).alias("k"))
            .distinct()
            .collect()
        )
        names = sorted(r["k"] for r in keys)
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def extract_events(spark: SparkSession, path: str, schema: T.StructType = WEB_EVENT_SCHEMA):
    """Read events by extension with the declared schema; returns (events, schema differences).

    Present columns are the CSV header, or for JSON Lines the keys seen in any
    record (one distributed pass; a key that no record has is missing, one that
    is null in all of them is not).  Input without records lacks nothing.
    """
    fmt = input_format(path)
    present = _present_columns(spark, path, fmt)
    diffs = events.validate_schema(spark, spark.createDataFrame([], present if present.fields else schema), schema)
    if fmt == "csv":
        raw = spark.read.options(**sinks.CSV_OPTIONS, timestampFormat=sinks.TEXT_TIMESTAMP_FORMAT).csv(path)
        lookup = {c.lower(): c for c in raw.columns}
        df = raw.select(
            *[F.col(f"`{lookup[f.name.lower()]}`").try_cast(f.dataType).alias(f.name) for f in schema.fields]
        )
    else:
        df = spark.read.schema(schema).option("timestampFormat", sinks.TEXT_TIMESTAMP_FORMAT).json(path)
    return df, diffs


def transform(df: DataFrame, run_date=RUN_DATE) -> DataFrame:
    """Cleanse, keep valid rows, enrich."""
    return events.enrich(events.keep_valid(events.cleanse(df)), run_date).select(*ENRICHED_COLUMNS)


def load_with_history(spark: SparkSession, enriched: DataFrame, path: str, history_path: str, run_date=RUN_DATE):
    """Replace the table (partitioned by ``processing_date``) and append an audit row."""
    rows = sinks.write_table(enriched, path, "parquet", "overwrite", partition_by=["processing_date"])
    table_rows = spark.read.schema(ENRICHED_SCHEMA).parquet(path).count()
    previous = stored_rows(spark, history_path, HISTORY_SCHEMA).count()
    processing_date = run_date.strftime("%Y-%m-%d")
    audit = spark.createDataFrame(
        [(previous + 1, processing_date, rows, table_rows, path, datetime.now(timezone.utc))], HISTORY_SCHEMA
    )
    sinks.write_table(audit, history_path, "parquet", "append")
    return rows, table_rows


def run_etl(spark: SparkSession, input_path: str, out_dir: str, run_date=RUN_DATE) -> DataFrame:
    """The whole web event pipeline from a CSV/JSON export; returns the loaded table."""
    df, _ = extract_events(spark, input_path)
    load_with_history(spark, transform(df, run_date), f"{out_dir}/events", f"{out_dir}/load_history", run_date)
    return spark.read.schema(ENRICHED_SCHEMA).parquet(f"{out_dir}/events").select(*ENRICHED_COLUMNS)


# --------------------------------------------------------------------------- queries over the stored table

def web_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TABLE)


def validate_schema(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Differences between the stored web events and the declared schema."""
    return events.validate_schema(spark, web_events(spark, root), WEB_EVENT_SCHEMA, strict)


def cleanse_events(spark: SparkSession, root: str) -> DataFrame:
    """Web events with standardised text and filled missing numbers."""
    return events.cleanse(web_events(spark, root)).select(*WEB_EVENT_SCHEMA.fieldNames())


def keep_valid_events(spark: SparkSession, root: str) -> DataFrame:
    """Web events with a real user and an event time."""
    return events.keep_valid(web_events(spark, root)).select(*WEB_EVENT_SCHEMA.fieldNames())


def enrich_events(spark: SparkSession, root: str, run_date=RUN_DATE) -> DataFrame:
    """Cleansed, valid web events with processing date, category, hour and mobile flag."""
    return transform(web_events(spark, root), run_date)


def load_history(spark: SparkSession, root: str) -> DataFrame:
    """Two loads (run dates 2024-12-20 and 2024-12-21) and their audit history."""
    out = run_dir(spark, "web-load")
    for day in ("2024-12-20", "2024-12-21"):
        run_date = datetime.strptime(day, "%Y-%m-%d").date()
        enriched = transform(web_events(spark, root), run_date)
        load_with_history(spark, enriched, f"{out}/events", f"{out}/load_history", run_date)
    history = spark.read.schema(HISTORY_SCHEMA).parquet(f"{out}/load_history")
    return history.select("load_no", "processing_date", "rows", "table_rows").orderBy("load_no")


# --------------------------------------------------------------------------- reports and extracts for analysts

FUNNEL_STEPS = ["page_view", "add_to_cart", "checkout", "purchase"]


def funnel_of(rows: DataFrame, steps=FUNNEL_STEPS) -> DataFrame:
    """Per day and step: sessions that got there, each step at or after the one before, and their share of the day's sessions.

    A session's day is that of its first event of the first step.  Each step is
    a join with the sessions that reached the one before and a minimum for each session,
    so a session with very many events is never ordered or held in one place.
    """
    rows = checkpointed(rows.filter(F.col("event_type").isin(steps)).select("session_id", "event_type", "event_time"))
    reached = []
    for step in steps:
        found = rows.filter(F.col("event_type") == step)
        if reached:
            found = found.join(reached[-1], "session_id").filter(F.col("event_time") >= F.col("reached"))
            found = found.groupBy("session_id", "day").agg(F.min("event_time").alias("reached"))
        else:
            found = found.groupBy("session_id").agg(F.min("event_time").alias("reached")).withColumn("day", tm.utc_date(F.col("reached")))
        reached.append(checkpointed(found.select("session_id", "day", "reached")))
    marks = None
    for k, found in enumerate(reached):
        part = found.select("day", F.lit(k).alias("at"))
        marks = part if marks is None else marks.unionByName(part)
    days = marks.groupBy("day").agg(*(F.count_if(F.col("at") == k).alias(f"n{k}") for k in range(len(steps))))
    rows = F.array(*(F.struct(F.lit(k + 1).alias("step"), F.lit(step).alias("event_type"), F.col(f"n{k}").alias("sessions"),
                              (F.col(f"n{k}") / F.col("n0")).alias("share")) for k, step in enumerate(steps)))
    return days.select("day", F.inline(rows))


def purchase_funnel(spark: SparkSession, root: str) -> DataFrame:
    """How many web sessions of each day went from viewing a page to the cart, the checkout and the purchase."""
    return funnel_of(transform(web_events(spark, root)))


PERSONAL_COLUMNS = ["user_id", "session_id", "ip_address"]


def pseudonymized(rows: DataFrame, secret: str, columns=PERSONAL_COLUMNS) -> DataFrame:
    """``rows`` with every value of ``columns`` replaced by the SHA-256 of the secret, ":" and the value; NULL stays.

    Equal values get equal pseudonyms in all columns and runs with one secret.
    The secret is data of a one-row table, not a part of the query, as queries are
    written to event logs.
    """
    key = rows.sparkSession.createDataFrame([(secret,)], "_secret string")
    masked = {c: F.sha2(F.concat(F.col("_secret"), F.lit(":"), F.col(c)), 256) for c in columns}
    return rows.crossJoin(F.broadcast(key)).withColumns(masked).drop("_secret")


def masked_web_events(spark: SparkSession, root: str, secret: str = "secret-1") -> DataFrame:
    """Cleansed web events for analysts, stored with pseudonyms for users, sessions and addresses."""
    path = run_dir(spark, "web-masked") + "/events"
    rows = pseudonymized(transform(web_events(spark, root)), secret)
    written = sinks.write_table(rows, path, partition_by=["processing_date"])
    sinks.verify_count(spark, path, "parquet", written, ENRICHED_SCHEMA)
    return spark.read.schema(ENRICHED_SCHEMA).parquet(path).select(*ENRICHED_COLUMNS)
