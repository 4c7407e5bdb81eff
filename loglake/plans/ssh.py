"""SSH auth-log layers: bronze (raw lines), silver (parsed, checked), gold (curated).

The lazy chain is one plan: scan -> parse/classify/mask/check (one codegen
stage) -> collapse re-deliveries (one hash shuffle on the line key) -> filter.
Parsing happens before the collapse so the shuffle carries parsed columns
only.  Reports are small aggregates with partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake.functions import times as tm
from loglake.operators import sshd
from loglake.plans.defaults import LOG_YEAR, RUN_TS
from loglake.sources import sinks
from loglake.sources.lines import LINE_KEY, first_and_last, first_landed, lines_of_texts, read_text_files
from loglake.sources.tables import LINE_SCHEMA, read_lines, read_table, stored_rows
from loglake.workspace import run_dir

TABLE = "ssh_log_lines"

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("LineId", T.LongType()),
        T.StructField("raw_log", T.StringType()),
        T.StructField("ingestion_timestamp", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)
SILVER_SCHEMA = T.StructType(
    [T.StructField("LineId", T.LongType()), T.StructField("source_file", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in
       ["Date", "Day", "Time", "Component", "Pid", "Content", "EventId", "EventTemplate", "overall_quality"]]
    + [T.StructField("ingestion_timestamp", T.TimestampType())]
)
GOLD_SCHEMA = T.StructType(
    [T.StructField("LineId", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in
       ["source_file", "datetime", "Component", "Pid", "EventId", "EventTemplate", "Content"]]
)


# --------------------------------------------------------------------------- frames

def silver_frame(lines: DataFrame) -> DataFrame:
    """Every distinct line parsed, classified, masked and checked (keeps ``landed_at``)."""
    return first_landed(sshd.refine(lines))


def gold_frame(silver: DataFrame, year: int = LOG_YEAR) -> DataFrame:
    """Quality-passed silver rows with the display datetime."""
    return sshd.display_datetime(silver.filter(F.col("overall_quality") == "PASS"), year)


def gold_rows(spark: SparkSession, root: str, year: int = LOG_YEAR) -> DataFrame:
    """Gold columns plus ``landed_at`` and ``event_time``, straight from the landed lines."""
    gold = sshd.event_time(gold_frame(silver_frame(read_lines(spark, root, TABLE)), year), year)
    return gold.withColumnRenamed("line_no", "LineId").select(*sshd.GOLD_COLUMNS, "landed_at", "event_time")


def security_rows(spark: SparkSession, root: str, year: int = LOG_YEAR) -> DataFrame:
    """Gold rows with a real ``event_time`` and a ``source_ip``, for security reports."""
    gold = gold_frame(silver_frame(read_lines(spark, root, TABLE)), year)
    rows = sshd.security_fields(sshd.event_time(gold, year))
    return rows.filter(F.col("event_time").isNotNull() & F.col("source_ip").isNotNull())


# --------------------------------------------------------------------------- operator queries

def parse_sshd_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines split into date, day, time, host, pid and message; every line kept."""
    parsed = first_landed(sshd.parse_sshd(read_lines(spark, root, TABLE)))
    return parsed.select("source_file", "line_no", "Date", "Day", "Time", "Component", "Pid", "Content")


def classify_ssh_events(spark: SparkSession, root: str) -> DataFrame:
    """Event id of every parsed line by the ordered substring rules."""
    df = first_landed(sshd.classify_events(sshd.parse_sshd(read_lines(spark, root, TABLE))))
    return df.select("source_file", "line_no", "Content", "EventId")


def mask_event_templates(spark: SparkSession, root: str) -> DataFrame:
    """Event template of every parsed line by the ordered masks."""
    df = first_landed(sshd.mask_templates(sshd.parse_sshd(read_lines(spark, root, TABLE))))
    return df.select("source_file", "line_no", "Content", "EventTemplate")


def ssh_quality_flags(spark: SparkSession, root: str) -> DataFrame:
    """The four quality verdicts and the overall verdict of every parsed line."""
    df = first_landed(sshd.quality_checks(sshd.parse_sshd(read_lines(spark, root, TABLE))))
    return df.select(
        "source_file", "line_no", "Day", "quality_completeness", "quality_time_format",
        "quality_pid_valid", "quality_month_valid", "overall_quality",
    )


def quality_summary_of(silver: DataFrame) -> DataFrame:
    total = F.count(F.lit(1))
    passed = F.count_if(F.col("overall_quality") == "PASS")
    return silver.agg(total.alias("total_records"), passed.alias("passed_records")).select(
        "total_records",
        "passed_records",
        (F.col("total_records") - F.col("passed_records")).alias("failed_records"),
        F.try_divide(100.0 * F.col("passed_records"), F.col("total_records")).alias("passed_pct"),
        F.try_divide(100.0 * (F.col("total_records") - F.col("passed_records")), F.col("total_records")).alias("failed_pct"),
    )


def quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lines passing and failing the silver checks, with percentages."""
    lines = sshd.quality_checks(sshd.parse_sshd(read_lines(spark, root, TABLE)))
    return quality_summary_of(first_landed(lines.select("source_file", "line_no", "landed_at", "overall_quality")))


def gold_datetime(spark: SparkSession, root: str, year: int = LOG_YEAR) -> DataFrame:
    """Display datetime of every quality-passed line."""
    checked = first_landed(sshd.quality_checks(sshd.parse_sshd(read_lines(spark, root, TABLE))))
    gold = sshd.display_datetime(checked.filter(F.col("overall_quality") == "PASS"), year)
    return gold.select("source_file", "line_no", "datetime")


def event_distribution_of(gold: DataFrame, k: int = 10) -> DataFrame:
    counts = gold.groupBy("EventId").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.col("count").desc(), F.col("EventId").asc()).limit(k)


def event_distribution(spark: SparkSession, root: str) -> DataFrame:
    """The ten commonest event ids among quality-passed lines."""
    lines = sshd.classify_events(sshd.quality_checks(sshd.parse_sshd(read_lines(spark, root, TABLE))))
    gold = first_landed(lines.select("source_file", "line_no", "landed_at", "overall_quality", "EventId"))
    return event_distribution_of(gold.filter(F.col("overall_quality") == "PASS"))


def component_distribution_of(gold: DataFrame) -> DataFrame:
    return gold.groupBy("Component").agg(F.count(F.lit(1)).alias("count"))


def component_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Quality-passed lines per host."""
    lines = sshd.quality_checks(sshd.parse_sshd(read_lines(spark, root, TABLE)))
    gold = first_landed(lines.select("source_file", "line_no", "landed_at", "overall_quality", "Component"))
    return component_distribution_of(gold.filter(F.col("overall_quality") == "PASS"))


def template_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Distinct templates per event id with line and file counts and an example message."""
    gold = gold_rows(spark, root)
    first = F.min(F.struct("source_file", "LineId", "Content"))
    return gold.groupBy("EventId", "EventTemplate").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("source_file").alias("files"),
        first["Content"].alias("example_content"),
    )


# --------------------------------------------------------------------------- layer jobs

def load_bronze(spark: SparkSession, lines: DataFrame, path: str, run_ts=RUN_TS, mode: str = "overwrite") -> DataFrame:
    """Land distinct raw lines as bronze Parquet, verify the stored count, return the table.

    ``append`` adds only lines that the table doesn't hold yet, so a load can be
    repeated; a table that doesn't exist yet holds none.
    """
    bronze, before = distinct_bronze(lines, run_ts), 0
    if mode == "append":
        stored = stored_rows(spark, path, BRONZE_SCHEMA)
        before = stored.count()
        bronze = bronze.join(stored.select("source_file", "LineId"), ["source_file", "LineId"], "left_anti").select(*BRONZE_SCHEMA.names)
    written = sinks.write_table(bronze, path, "parquet", mode, compression="snappy")
    sinks.verify_count(spark, path, "parquet", before + written, BRONZE_SCHEMA)
    return spark.read.schema(BRONZE_SCHEMA).parquet(path)


def load_bronze_from_text(spark: SparkSession, text_path: str, path: str, run_ts=RUN_TS,
                          mode: str = "overwrite") -> DataFrame:
    """Land raw auth-log text files (plain or gzip) as bronze, numbering lines per file."""
    return load_bronze(spark, read_text_files(spark, text_path), path, run_ts, mode)


def distinct_bronze(lines: DataFrame, run_ts=RUN_TS) -> DataFrame:
    return first_landed(lines).select(
        F.col("line_no").alias("LineId"),
        F.col("value").alias("raw_log"),
        sinks.stamp(run_ts).alias("ingestion_timestamp"),
        "source_file",
    )


def silver_from_bronze(bronze: DataFrame, run_ts=RUN_TS) -> DataFrame:
    """Silver columns of bronze rows (bronze already holds one row per line)."""
    return sshd.refine(bronze, value="raw_log").withColumn(
        "ingestion_timestamp", sinks.stamp(run_ts)
    ).select(*sshd.SILVER_COLUMNS)


def load_silver(spark: SparkSession, bronze_path: str, path: str, run_ts=RUN_TS):
    """Bronze Parquet -> silver JSON Lines; returns (silver table, quality report)."""
    bronze = spark.read.schema(BRONZE_SCHEMA).parquet(bronze_path)
    written = sinks.write_table(silver_from_bronze(bronze, run_ts), path, "json")
    sinks.verify_count(spark, path, "json", written, SILVER_SCHEMA)
    silver = spark.read.schema(SILVER_SCHEMA).json(path)
    report = quality_summary_of(silver)
    sinks.write_table(report, path.rstrip("/") + ".quality", "json")
    return silver, report


def gold_from_silver(silver: DataFrame, year: int = LOG_YEAR) -> DataFrame:
    return sshd.display_datetime(silver.filter(F.col("overall_quality") == "PASS"), year).select(*sshd.GOLD_COLUMNS)


def load_gold(spark: SparkSession, silver_path: str, path: str, year: int = LOG_YEAR):
    """Silver JSON -> gold Parquet; returns (gold, top events, rows per host).

    The same rows are also exported as one ordered CSV file beside it, which no other step reads.
    """
    silver = spark.read.schema(SILVER_SCHEMA).json(silver_path)
    written = sinks.write_table(gold_from_silver(silver, year), path)
    sinks.verify_count(spark, path, "parquet", written, GOLD_SCHEMA)
    stored = spark.read.schema(GOLD_SCHEMA).parquet(path).select(*sshd.GOLD_COLUMNS)
    sinks.export_single_csv(spark, stored, path.rstrip("/") + ".csv", ["source_file", "LineId"])
    events, hosts = event_distribution_of(stored), component_distribution_of(stored)
    sinks.write_table(events, path.rstrip("/") + ".events", "json")
    sinks.write_table(hosts, path.rstrip("/") + ".hosts", "json")
    return stored, events, hosts


LAYERS = ("bronze", "silver", "gold")


def run_layers(spark: SparkSession, lines: DataFrame, out_dir: str, layer: str = "all",
               run_ts=RUN_TS, year: int = LOG_YEAR):
    """Run bronze, silver and gold in order (or one layer); stop at the first failure.

    Returns ``(result, status)`` where ``status`` lists ``(layer, 'ok'|'failed', detail)``.
    The result is the last layer produced.  A failing layer is reported and
    re-raised, so no later layer runs on bad input.
    """
    if layer not in LAYERS + ("all",):
        raise ValueError(f"unknown layer {layer!r}")
    todo = LAYERS if layer == "all" else (layer,)
    paths = {"bronze": f"{out_dir}/bronze", "silver": f"{out_dir}/silver", "gold": f"{out_dir}/gold"}
    status, result = [], None
    for name in todo:
        try:
            if name == "bronze":
                result = load_bronze(spark, lines, paths["bronze"], run_ts)
            elif name == "silver":
                result, _ = load_silver(spark, paths["bronze"], paths["silver"], run_ts)
            else:
                result, _, _ = load_gold(spark, paths["silver"], paths["gold"], year)
            status.append((name, "ok", paths[name]))
        except Exception as exc:
            status.append((name, "failed", str(exc)))
            raise LayerFailed(name, status) from exc
    return result, status


class LayerFailed(RuntimeError):
    def __init__(self, layer, status):
        super().__init__(f"layer {layer} failed")
        self.layer = layer
        self.status = status


def ssh_bronze_load(spark: SparkSession, root: str) -> DataFrame:
    """Land the SSH lines as bronze Parquet and return the stored table."""
    return load_bronze(spark, read_lines(spark, root, TABLE), run_dir(spark, "ssh-bronze") + "/bronze")


def ssh_silver_load(spark: SparkSession, root: str) -> DataFrame:
    """Bronze -> silver JSON Lines; returns the stored silver table."""
    out = run_dir(spark, "ssh-silver")
    load_bronze(spark, read_lines(spark, root, TABLE), f"{out}/bronze")
    silver, _ = load_silver(spark, f"{out}/bronze", f"{out}/silver")
    return silver


def ssh_gold_load(spark: SparkSession, root: str) -> DataFrame:
    """Bronze -> silver -> gold; returns the stored gold table."""
    result, _ = run_layers(spark, read_lines(spark, root, TABLE), run_dir(spark, "ssh-gold"))
    return result


def ssh_layered_run(spark: SparkSession, root: str, layer: str = "all") -> DataFrame:
    """The layered SSH run; with ``all`` returns the gold table."""
    result, _ = run_layers(spark, read_lines(spark, root, TABLE), run_dir(spark, "ssh-layers"), layer)
    return result


def single_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Gold exported as one ordered CSV file, read back with the same schema."""
    path = run_dir(spark, "ssh-export") + "/gold.csv"
    gold = gold_rows(spark, root).select(*GOLD_SCHEMA.fieldNames())
    sinks.export_single_csv(spark, gold, path, ["source_file", "LineId"])
    return sinks.read_csv(spark, path, GOLD_SCHEMA).select(*sshd.GOLD_COLUMNS)


def write_verification(spark: SparkSession, root: str) -> DataFrame:
    """Write bronze to a fresh folder, count it back from storage, compare."""
    path = run_dir(spark, "ssh-verify") + "/bronze"
    written = sinks.write_table(distinct_bronze(read_lines(spark, root, TABLE)), path, "parquet")
    read = spark.read.schema(BRONZE_SCHEMA).parquet(path).count()
    return spark.createDataFrame(
        [("bronze", written, read, written == read)],
        "layer string, rows_written bigint, rows_read bigint, ok boolean",
    )


# --------------------------------------------------------------------------- landing reports

def increment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: distinct lines, rows landed, deliveries, first and last arrival."""
    lines = read_lines(spark, root, TABLE)
    return lines.groupBy("source_file").agg(
        F.count_distinct("line_no").alias("lines"),
        F.count(F.lit(1)).alias("rows_landed"),
        F.count_distinct("landed_at").alias("deliveries"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )


def ingestion_lag(spark: SparkSession, root: str, year: int = LOG_YEAR) -> DataFrame:
    """Per file: how long after its last logged event it first landed."""
    checked = sshd.event_time(sshd.quality_checks(sshd.parse_sshd(read_lines(spark, root, TABLE))), year)
    ev = F.when(F.col("overall_quality") == "PASS", F.col("event_time"))
    per_line = first_landed(checked.select("source_file", "line_no", "landed_at", ev.alias("event_time")))
    agg = per_line.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("event_time").alias("last_event_time"),
    )
    lag = (F.unix_micros("first_landed_at") - F.unix_micros("last_event_time")) / F.lit(1_000_000)
    return agg.withColumn("lag_seconds", F.when(F.col("last_event_time").isNotNull(), lag.cast("long")))


def union_batches(base: DataFrame | None, *increments: DataFrame) -> DataFrame:
    """A base load and its increments as one table, by column name, duplicates kept."""
    frames = [f for f in (base, *increments) if f is not None]
    if not frames:
        raise ValueError("nothing to union")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def union_increments(spark: SparkSession, root: str, cutoff: str = "2024-12-01 00:00:00") -> DataFrame:
    """Base rows landed before ``cutoff`` plus every later landing, duplicates kept."""
    lines = read_lines(spark, root, TABLE)
    cut = tm.utc_literal(cutoff)
    base = lines.filter(F.col("landed_at") < cut)
    later = lines.filter(F.col("landed_at") >= cut)
    return union_batches(base, later).select(*LINE_SCHEMA.fieldNames())


def file_lineage_of(lines: DataFrame) -> DataFrame:
    """Per delivered file: lines landed, dropped as repeats, rejected (by check) and arrived in gold.

    A line's four verdicts are bits beside its landing time in one number, so
    the least number is the copy that landed first, and both sums are hash
    aggregates that start before their shuffle.
    """
    checks = {"completeness": "quality_completeness", "time_format": "quality_time_format", "pid": "quality_pid_valid",
              "month": "quality_month_valid"}
    checked = sshd.quality_checks(sshd.parse_sshd(lines))
    failed = sum((F.when(F.col(c) == "FAIL", 1 << k).otherwise(0) for k, c in enumerate(checks.values())), F.lit(0))
    copies = checked.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.unix_micros("landed_at") * 16 + failed).alias("first"))
    copies = copies.withColumn("failed", F.pmod("first", F.lit(16)).cast("int"))
    rejected = F.count_if(F.col("failed") > 0)
    return copies.groupBy("source_file").agg(
        F.sum("copies").alias("rows_landed"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeats_dropped"),
        F.count(F.lit(1)).alias("bronze_rows"),
        rejected.alias("rejected_rows"),
        *(F.count_if(F.getbit("failed", F.lit(k)) == 1).alias(f"failed_{name}") for k, name in enumerate(checks)),
        F.count_if(F.col("failed") == 0).alias("gold_rows"),
    )


def ssh_file_lineage(spark: SparkSession, root: str) -> DataFrame:
    """What became of the lines of every delivered SSH file, layer by layer."""
    return file_lineage_of(read_lines(spark, root, TABLE))


def gold_first_last_lines(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first and last ``n`` gold lines in file order, for a quick look at a load."""
    return first_and_last(gold_rows(spark, root).select(*sshd.GOLD_COLUMNS), n)


def text_deliveries_to_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Whole text files, as delivered, loaded into bronze by line; a file that has grown adds its new lines only."""
    files = read_table(spark, root, "auth_text_files")
    bronze = load_bronze(spark, lines_of_texts(files), run_dir(spark, "ssh-texts") + "/bronze")
    return bronze.select("source_file", "LineId", "raw_log", "ingestion_timestamp")
