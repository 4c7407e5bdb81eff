"""Pipeline telemetry as queries over observation tables.

Counters, the duration histogram, the gauge and the dashboard series are
aggregations of ``metric_samples`` (one row per observation); pipeline run
logs are mined into per-run counts with the same counter shape.  A resent
sample repeats its whole row, so samples are collapsed with ``distinct``
(a hash aggregate on the full row) before anything is summed.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglake.functions import times as tm
from loglake.plans.defaults import RUN_TS
from loglake.sources import sinks
from loglake.sources.lines import first_landed
from loglake.sources.tables import read_lines, read_table
from loglake.workspace import run_dir

SAMPLES = "metric_samples"
RUN_LOGS = "run_log_lines"
MODEL_RUNS = "model_runs"

# Label pair of each counter metric.
COUNTER_LABELS = {
    "pipeline_executions_total": ("pipeline_name", "status"),
    "records_processed_total": ("layer", "status"),
    "ml_predictions_total": ("model_name", "prediction_type"),
    "pipeline_errors_total": ("pipeline_name", "error_type"),
}
# Upper bounds (seconds) of the pipeline duration histogram buckets.
DURATION_BUCKETS = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, float("inf")]
GAUGE = "active_pipelines"
DURATION = "pipeline_duration_seconds"


def samples(spark: SparkSession, root: str) -> DataFrame:
    """Observations with resent copies collapsed."""
    return read_table(spark, root, SAMPLES).distinct()


def _label(field: str) -> Column:
    return F.col("labels").getField(field)


# --------------------------------------------------------------------------- counters and gauges

def counters_of(obs: DataFrame) -> DataFrame:
    l1, l2 = None, None
    for metric, (a, b) in COUNTER_LABELS.items():
        cond = F.col("metric") == metric
        l1 = F.when(cond, _label(a)) if l1 is None else l1.when(cond, _label(a))
        l2 = F.when(cond, _label(b)) if l2 is None else l2.when(cond, _label(b))
    rows = obs.filter(F.col("metric").isin(list(COUNTER_LABELS))).select(
        "metric", l1.alias("label_1"), l2.alias("label_2"), "value"
    )
    return rows.groupBy("metric", "label_1", "label_2").agg(
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("total"), F.count(F.lit(1)).alias("samples")
    )


def metric_counters(spark: SparkSession, root: str) -> DataFrame:
    """Counter totals by metric and label pair."""
    return counters_of(samples(spark, root))


def histogram_of(obs: DataFrame, buckets=DURATION_BUCKETS) -> DataFrame:
    """Cumulative bucket counts, sum and count of durations per pipeline (one pass)."""
    d = obs.filter((F.col("metric") == DURATION) & F.col("value").isNotNull()).select(
        _label("pipeline_name").alias("pipeline_name"), "value"
    )
    aggs = [F.count_if(F.col("value") <= F.lit(le)).alias(f"b{i}") for i, le in enumerate(buckets)]
    wide = d.groupBy("pipeline_name").agg(
        *aggs, F.sum("value").alias("sum_seconds"), F.count(F.lit(1)).alias("observations")
    )
    pairs = F.array(*[F.struct(F.lit(le).alias("le"), F.col(f"b{i}").alias("bucket_count"))
                      for i, le in enumerate(buckets)])
    return wide.select("pipeline_name", F.inline(pairs), "sum_seconds", "observations")


def duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative pipeline-duration histogram per pipeline."""
    return histogram_of(samples(spark, root))


def active_jobs_status(spark: SparkSession, root: str) -> DataFrame:
    """Latest active-pipelines gauge with its red/yellow/green status."""
    g = samples(spark, root).filter((F.col("metric") == GAUGE) & F.col("value").isNotNull())
    latest = g.agg(
        F.max_by(F.struct("ts", "value"), F.struct("ts", "sample_id")).alias("s"), F.count(F.lit(1)).alias("n")
    ).filter("n > 0")
    value = F.col("s.value")
    status = F.when(value <= 0, "red").when(value < 2, "yellow").otherwise("green")
    return latest.select(F.col("s.ts").alias("ts"), value.alias("value"), status.alias("status"))


def dashboard_totals(spark: SparkSession, root: str) -> DataFrame:
    """Grand totals of executions, records and predictions, and the anomaly share."""
    obs = samples(spark, root)

    def total(metric: str, extra: Column | None = None) -> Column:
        cond = F.col("metric") == metric
        if extra is not None:
            cond = cond & extra
        return F.sum(F.when(cond, F.col("value")))

    agg = obs.agg(
        total("pipeline_executions_total").alias("total_executions"),
        total("records_processed_total").alias("total_records"),
        total("ml_predictions_total").alias("total_predictions"),
        total("ml_predictions_total", _label("prediction_type") == "anomaly").alias("anomalies"),
    )
    share = F.when(F.col("total_predictions") != 0, F.coalesce(F.col("anomalies"), F.lit(0.0)) / F.col("total_predictions"))
    wide = agg.withColumn("anomaly_share", share)
    names = ["total_executions", "total_records", "total_predictions", "anomaly_share"]
    return wide.unpivot([], names, "name", "value")


def metric_series(spark: SparkSession, root: str, end: str = "2024-12-20 00:00",
                  range_minutes: int = 60, step_minutes: int = 1) -> DataFrame:
    """Cumulative records and duration per layer at each step of ``[end - range, end)``."""
    obs = samples(spark, root)
    end_dt = tm.utc_datetime(end)
    start_dt = end_dt - timedelta(minutes=range_minutes)
    n_buckets = range_minutes // step_minutes
    step_us = step_minutes * 60_000_000
    start, end_c = F.lit(start_dt).cast("timestamp"), F.lit(end_dt).cast("timestamp")

    layered = obs.select(_label("layer").alias("layer"), "metric", "ts", "value").filter(F.col("layer").isNotNull())
    layers = layered.select("layer").distinct()
    rec = F.when(F.col("metric") == "records_processed_total", F.col("value"))
    dur = F.when(F.col("metric") == DURATION, F.col("value"))
    before = layered.filter(F.col("ts") < start).groupBy("layer").agg(
        F.sum(rec).alias("rec0"), F.sum(dur).alias("dur0")
    )
    bucket = F.floor((F.unix_micros("ts") - F.unix_micros(start)) / F.lit(step_us)).cast("int")
    inside = (
        layered.filter((F.col("ts") >= start) & (F.col("ts") < end_c))
        .groupBy("layer", bucket.alias("i"))
        .agg(F.sum(rec).alias("rec"), F.sum(dur).alias("dur"))
    )
    grid = layers.select("layer", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1))).alias("i"))
    # One row per (layer, bucket): the running sums span a layer's buckets only.
    w = Window.partitionBy("layer").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    series = (
        grid.join(inside, ["layer", "i"], "left")
        .join(before, "layer", "left")
        .select(
            "layer",
            F.timestamp_micros(F.unix_micros(start) + F.col("i").cast("long") * F.lit(step_us)).alias("bucket_start"),
            (F.coalesce(F.col("rec0"), F.lit(0.0)) + F.sum(F.coalesce(F.col("rec"), F.lit(0.0))).over(w)).alias("records_total"),
            (F.coalesce(F.col("dur0"), F.lit(0.0)) + F.sum(F.coalesce(F.col("dur"), F.lit(0.0))).over(w)).alias("duration_total"),
        )
    )
    return series


def orphan_model_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Prediction telemetry naming a model that has no run in the registry."""
    preds = samples(spark, root).filter(
        (F.col("metric") == "ml_predictions_total") & _label("model_name").isNotNull()
    ).select(_label("model_name").alias("model_name"), "value")
    known = read_table(spark, root, MODEL_RUNS).select("model_name").distinct()
    orphans = preds.join(known, "model_name", "left_anti")
    return orphans.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("samples"), F.coalesce(F.sum("value"), F.lit(0.0)).alias("predictions")
    )


# --------------------------------------------------------------------------- run logs

def _token_after(line: Column, phrase_regex: str) -> Column:
    """Text after ``phrase_regex`` up to the next space or the end of the line; NULL when absent."""
    return F.when(line.rlike(phrase_regex), F.regexp_extract(line, phrase_regex + "([^ ]*)", 1))


def _count(token: Column, commas: bool = False) -> Column:
    pattern = r"^[0-9][0-9,]*$" if commas else r"^[0-9]+$"
    digits = F.regexp_replace(token, ",", "") if commas else token
    return F.when(token.rlike(pattern), digits.try_cast("long"))


def classify_run_lines(df: DataFrame, value: str = "value") -> DataFrame:
    """``cls`` (bronze, silver, gold, anomalies, error or NULL) and its readable count ``n``."""
    line = F.regexp_replace(F.col(value), r"^\s+|\s+$", "")
    loaded = _token_after(line, "records loaded: ")
    processed = F.coalesce(
        _token_after(line, "records processed: "),
        F.when(line.rlike(r"Successfully saved [^ ]* records"),
               F.regexp_extract(line, r"Successfully saved ([^ ]*) records", 1)),
    )
    anomalies = _token_after(F.lower(line), "anomalies detected: ")
    is_bronze = line.contains("[BRONZE]") & loaded.isNotNull()
    is_silver = line.contains("[SILVER]") & processed.isNotNull()
    is_gold = line.contains("[GOLD]") & processed.isNotNull()
    cls = (
        F.when(is_bronze, "bronze").when(is_silver, "silver").when(is_gold, "gold")
        .when(anomalies.isNotNull(), "anomalies").when(line.contains("[ERROR]"), "error")
    )
    n = (
        F.when(is_bronze, _count(loaded))
        .when(is_silver | is_gold, _count(processed))
        .when(anomalies.isNotNull(), _count(anomalies, commas=True))
    )
    return df.withColumn("cls", cls).withColumn("n", n)


def mine_runs_of(lines: DataFrame) -> DataFrame:
    c = classify_run_lines(lines)

    def last(cls: str) -> Column:
        hit = (F.col("cls") == cls) & F.col("n").isNotNull()
        return F.coalesce(F.max_by(F.when(hit, F.col("n")), F.when(hit, F.col("line_no"))), F.lit(0)).alias(
            f"{cls}_records" if cls != "anomalies" else "anomalies"
        )

    return c.groupBy("source_file").agg(
        last("bronze"), last("silver"), last("gold"), last("anomalies"),
        F.count_if(F.col("cls") == "error").alias("error_lines"),
    )


def run_lines(spark: SparkSession, root: str) -> DataFrame:
    return first_landed(read_lines(spark, root, RUN_LOGS))


def mine_run_logs(spark: SparkSession, root: str) -> DataFrame:
    """Per run log: last bronze, silver and gold counts, anomaly count and error lines."""
    return mine_runs_of(run_lines(spark, root))


def run_increments_of(runs: DataFrame) -> DataFrame:
    """Counter increments (metric, label_1, label_2, value) each run contributes."""
    def inc(metric: str, l1: str, l2: str, value: Column, when: Column) -> Column:
        return F.when(when, F.struct(F.lit(metric).alias("metric"), F.lit(l1).alias("label_1"),
                                     F.lit(l2).alias("label_2"), value.cast("double").alias("value")))

    items = F.array(
        inc("records_processed_total", "bronze", "success", F.col("bronze_records"), F.col("bronze_records") > 0),
        inc("records_processed_total", "silver", "success", F.col("silver_records"), F.col("silver_records") > 0),
        inc("records_processed_total", "gold", "success", F.col("gold_records"), F.col("gold_records") > 0),
        inc("ml_predictions_total", "anomaly_detection", "anomaly", F.col("anomalies"), F.col("anomalies") > 0),
        inc("pipeline_errors_total", "pipeline", "processing_error", F.lit(1), F.col("error_lines") > 0),
    )
    return runs.select("source_file", F.explode(F.filter(items, lambda x: x.isNotNull())).alias("i")).select(
        "source_file", "i.*"
    )


def export_run_metrics(spark: SparkSession, lines: DataFrame, path: str, run_ts=RUN_TS) -> DataFrame:
    """Append each run's counter increments to an observation table; returns the totals."""
    inc = run_increments_of(mine_runs_of(lines)).withColumn("ts", sinks.stamp(run_ts))
    sinks.write_table(inc, path, "parquet", "append")
    stored = spark.read.parquet(path)
    return stored.groupBy("metric", "label_1", "label_2").agg(
        F.sum("value").alias("value"), F.count(F.lit(1)).alias("runs")
    )


def run_log_metrics_export(spark: SparkSession, root: str) -> DataFrame:
    """Run-log results turned into counter totals, stored as observations."""
    return export_run_metrics(spark, run_lines(spark, root), run_dir(spark, "run-metrics") + "/observations")
