"""Tagged SSH event layers: gated bronze, parsed silver with calendar parts, risk-scored gold.

Quality gates are single aggregation passes; the bronze gate runs on the
persisted distinct lines so the gate and the write share one shuffle.
Warnings are returned as report rows and never stop a job; only the bronze
NULL-rate gate raises.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake.operators import tagged
from loglake.plans.defaults import RUN_DATE, RUN_TS
from loglake.sources import sinks
from loglake.sources.lines import first_landed
from loglake.sources.tables import read_lines
from loglake.workspace import checkpointed, run_dir

TABLE = "tagged_log_lines"
log = logging.getLogger(__name__)

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("raw_content", T.StringType()),
        T.StructField("processing_timestamp", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)
SILVER_COLUMNS = [
    "LineId", "SourceFile", "Date", "Time", "Component", "Pid", "EventId", "EventTemplate", "Content",
    "ProcessingTimestamp", "Day", "Month", "Year", "Hour", "Minute", "Second",
]
SILVER_SCHEMA = T.StructType(
    [T.StructField("LineId", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in SILVER_COLUMNS[1:9]]
    + [T.StructField("ProcessingTimestamp", T.TimestampType())]
    + [T.StructField(c, T.IntegerType()) for c in SILVER_COLUMNS[10:]]
)
GOLD_COLUMNS = [
    "LineId", "SourceFile", "datetime", "Component", "Pid", "EventId", "EventTemplate", "Content",
    "event_category", "risk_score", "processing_date", "processing_timestamp",
]
GOLD_SCHEMA = T.StructType(
    [T.StructField("LineId", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in GOLD_COLUMNS[1:9]]
    + [
        T.StructField("risk_score", T.IntegerType()),
        T.StructField("processing_date", T.DateType()),
        T.StructField("processing_timestamp", T.TimestampType()),
    ]
)
NULL_RATE_THRESHOLDS = {"Date": 0.05, "Time": 0.05, "Component": 0.10}
BRONZE_NULL_LIMIT = 0.10
CATEGORY_NULL_LIMIT = 0.10


class QualityGateFailed(RuntimeError):
    """A load stopped because its input failed a quality gate."""


# --------------------------------------------------------------------------- bronze

def bronze_quality_of(lines: DataFrame, run_ts=RUN_TS) -> DataFrame:
    """Report rows ``bronze, metric, value, run_ts`` for NULL and empty raw lines."""
    agg = lines.agg(
        F.count(F.lit(1)).cast("double").alias("total_records"),
        F.count_if(F.col("value").isNull()).cast("double").alias("null_records"),
        F.count_if(F.col("value") == "").cast("double").alias("empty_records"),
    ).withColumn(
        "quality_score",
        F.try_divide(100.0 * (F.col("total_records") - F.col("null_records")), F.col("total_records")),
    )
    metrics = ["total_records", "null_records", "empty_records", "quality_score"]
    long = agg.unpivot([], metrics, "metric", "value")
    return long.select(F.lit("bronze").alias("layer"), "metric", "value", sinks.stamp(run_ts).alias("run_ts"))


def check_bronze_gate(report: DataFrame) -> dict:
    """Raise when NULL lines exceed 10% of all lines; return the metrics otherwise."""
    metrics = {r["metric"]: r["value"] for r in report.collect()}
    if metrics["null_records"] > BRONZE_NULL_LIMIT * metrics["total_records"]:
        raise QualityGateFailed(
            f"bronze: {metrics['null_records']:.0f} of {metrics['total_records']:.0f} lines are NULL"
        )
    return metrics


def bronze_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """NULL and empty raw lines of tagged bronze; raises above 10% NULL."""
    report = bronze_quality_of(first_landed(read_lines(spark, root, TABLE)))
    check_bronze_gate(report)
    return report


def load_bronze(spark: SparkSession, lines: DataFrame, out_dir: str, run_ts=RUN_TS) -> DataFrame:
    """Gate, then land distinct tagged lines as snappy Parquet plus a quality report."""
    # The gate needs no texts, so the pass before the write shuffles keys and a character a line.
    report = checkpointed(bronze_quality_of(first_landed(lines.withColumn("value", F.left("value", F.lit(1)))), run_ts))
    check_bronze_gate(report)
    bronze = first_landed(lines).select(
        F.col("line_no").alias("line_id"),
        F.col("value").alias("raw_content"),
        sinks.stamp(run_ts).alias("processing_timestamp"),
        "source_file",
    )
    written = sinks.write_table(bronze, f"{out_dir}/bronze", "parquet", compression="snappy")
    sinks.write_table(report, f"{out_dir}/bronze_quality", "parquet")
    sinks.verify_count(spark, f"{out_dir}/bronze", "parquet", written, BRONZE_SCHEMA)
    return spark.read.schema(BRONZE_SCHEMA).parquet(f"{out_dir}/bronze")


def cloud_bronze_load(spark: SparkSession, root: str) -> DataFrame:
    """Gated bronze landing of the tagged lines; returns the stored table."""
    return load_bronze(spark, read_lines(spark, root, TABLE), run_dir(spark, "tagged-bronze"))


# --------------------------------------------------------------------------- silver

def parsed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tagged lines parsed (short lines dropped), keyed by ``source_file, line_no``."""
    return first_landed(tagged.parse_tagged(read_lines(spark, root, TABLE)))


def parse_tagged_lines(spark: SparkSession, root: str) -> DataFrame:
    """Tagged lines split into date, time, component, pid, event id, template word and message."""
    return parsed_lines(spark, root).select(
        "source_file", "line_no", "Date", "Time", "Component", "Pid", "EventId", "EventTemplate", "Content"
    )


def calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts of each parsed tagged line's date and time."""
    return tagged.calendar_parts(parsed_lines(spark, root)).select(
        "source_file", "line_no", "Day", "Month", "Year", "Hour", "Minute", "Second", "DayOfWeek"
    )


def silver_from(parsed: DataFrame, run_ts=RUN_TS) -> DataFrame:
    return tagged.calendar_parts(parsed).select(
        F.col("line_no").alias("LineId"),
        F.col("source_file").alias("SourceFile"),
        "Date", "Time", "Component", "Pid", "EventId", "EventTemplate", "Content",
        sinks.stamp(run_ts).alias("ProcessingTimestamp"),
        "Day", "Month", "Year", "Hour", "Minute", "Second",
    )


def null_rates_of(silver: DataFrame) -> DataFrame:
    """NULL count and rate of Date, Time and Component against their thresholds."""
    total = F.count(F.lit(1))
    aggs = [total.alias("_total")] + [
        F.count_if(F.col(c).isNull()).alias(c) for c in NULL_RATE_THRESHOLDS
    ]
    wide = silver.agg(*aggs)
    long = wide.unpivot(["_total"], list(NULL_RATE_THRESHOLDS), "column_name", "null_count")
    thresholds = F.create_map(*[x for c, t in NULL_RATE_THRESHOLDS.items() for x in (F.lit(c), F.lit(t))])
    rated = long.select(
        "column_name",
        F.col("null_count").cast("long").alias("null_count"),
        F.try_divide(F.col("null_count").cast("double"), F.col("_total")).alias("null_rate"),
        thresholds[F.col("column_name")].alias("threshold"),
    ).withColumn("warn", F.col("null_rate") > F.col("threshold"))
    return rated.withColumn("issues", F.sum(F.col("warn").cast("int")).over(_whole()).cast("int"))


def _whole():
    from pyspark.sql import Window

    # Three report rows only: the window spans the tiny report, not the data.
    return Window.partitionBy(F.lit(0))


def load_silver(spark: SparkSession, bronze_path: str, path: str, run_ts=RUN_TS):
    """Bronze Parquet -> silver gzip JSON Lines; returns (silver, null-rate report)."""
    bronze = spark.read.schema(BRONZE_SCHEMA).parquet(bronze_path)
    parsed = tagged.parse_tagged(bronze, value="raw_content").withColumnRenamed("line_id", "line_no")
    written = sinks.write_table(silver_from(parsed, run_ts), path, "json", compression="gzip")
    sinks.verify_count(spark, path, "json", written, SILVER_SCHEMA)
    silver = spark.read.schema(SILVER_SCHEMA).json(path)
    rates = null_rates_of(silver)
    sinks.write_table(rates, path.rstrip("/") + ".null_rates", "parquet")
    for row in rates.filter(F.col("warn")).collect():  # at most one row per checked column
        log.warning("silver %s: %.2f%% NULL, above %.0f%%", row["column_name"], 100 * row["null_rate"],
                    100 * row["threshold"])
    return silver, rates


def cloud_silver_load(spark: SparkSession, root: str) -> DataFrame:
    """Tagged bronze -> silver (gzip JSON Lines); returns the stored silver table."""
    out = run_dir(spark, "tagged-silver")
    load_bronze(spark, read_lines(spark, root, TABLE), out)
    silver, _ = load_silver(spark, f"{out}/bronze", f"{out}/silver")
    return silver


def silver_null_rates(spark: SparkSession, root: str) -> DataFrame:
    """NULL rates of Date, Time and Component in tagged silver with warnings."""
    return null_rates_of(silver_from(parsed_lines(spark, root)))


# --------------------------------------------------------------------------- gold

def security_category_risk(spark: SparkSession, root: str) -> DataFrame:
    """Security category and risk score of each parsed tagged line."""
    return tagged.security_category(parsed_lines(spark, root)).select(
        "source_file", "line_no", "EventTemplate", "event_category", "risk_score"
    )


def gold_from(silver: DataFrame, run_date=RUN_DATE, run_ts=RUN_TS) -> DataFrame:
    gold = tagged.security_category(tagged.display_date(silver))
    return gold.select(
        "LineId", "SourceFile", "datetime", "Component", "Pid", "EventId", "EventTemplate", "Content",
        "event_category", "risk_score",
        F.lit(run_date).cast("date").alias("processing_date"),
        sinks.stamp(run_ts).alias("processing_timestamp"),
    )


def risk_report_of(gold: DataFrame) -> DataFrame:
    return gold.groupBy("event_category").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.avg("risk_score").alias("avg_risk_score"),
        F.max("risk_score").alias("max_risk_score"),
    ).orderBy(F.col("event_count").desc(), F.col("event_category"))


def gold_quality_of(gold: DataFrame) -> DataFrame:
    """``metric, value, warn`` for NULL datetimes and missing categories."""
    agg = gold.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("datetime").isNull()).alias("null_datetime"),
        F.count_if(F.col("event_category").isNull()).alias("null_category"),
    )
    def row(name, value, warn):
        return F.struct(F.lit(name).alias("metric"), F.col(value).alias("value"),
                        warn.cast("boolean").alias("warn"))

    return agg.select(
        F.inline(
            F.array(
                row("total_records", "total_records", F.lit(None)),
                row("null_datetime", "null_datetime", F.col("null_datetime") > 0),
                row("null_category", "null_category",
                    F.col("null_category") > F.lit(CATEGORY_NULL_LIMIT) * F.col("total_records")),
            )
        )
    )


def load_gold(spark: SparkSession, silver_path: str, out_dir: str, run_date=RUN_DATE, run_ts=RUN_TS):
    """Silver -> gold CSV plus risk and quality reports; returns (gold, risk report, quality report)."""
    silver = spark.read.schema(SILVER_SCHEMA).json(silver_path)
    written = sinks.write_csv(gold_from(silver, run_date, run_ts), f"{out_dir}/gold")
    sinks.verify_count(spark, f"{out_dir}/gold", "csv", written, GOLD_SCHEMA, sinks.CSV_OPTIONS)
    gold = sinks.read_csv(spark, f"{out_dir}/gold", GOLD_SCHEMA)
    risk = risk_report_of(gold)
    quality = gold_quality_of(gold)
    sinks.write_table(risk, f"{out_dir}/risk_report", "parquet")
    sinks.write_table(quality, f"{out_dir}/gold_quality", "parquet")
    return gold, risk, quality


def run_all(spark: SparkSession, root: str, job: str):
    out = run_dir(spark, job)
    load_bronze(spark, read_lines(spark, root, TABLE), out)
    load_silver(spark, f"{out}/bronze", f"{out}/silver")
    return load_gold(spark, f"{out}/silver", out)


def gold_rows(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows computed directly from the landed lines (no intermediate writes)."""
    return gold_from(silver_from(parsed_lines(spark, root)))


def cloud_gold_load(spark: SparkSession, root: str) -> DataFrame:
    """Tagged bronze -> silver -> gold CSV with reports; returns the stored gold table."""
    gold, _, _ = run_all(spark, root, "tagged-gold")
    return gold


def gold_quality_check(spark: SparkSession, root: str) -> DataFrame:
    """NULL datetimes and missing categories in tagged gold."""
    return gold_quality_of(gold_rows(spark, root))


def risk_report(spark: SparkSession, root: str) -> DataFrame:
    """Tagged gold events per category with average and maximum risk."""
    return risk_report_of(gold_rows(spark, root))
