"""Anomaly detection jobs: SSH gold events and host syslog messages.

Flow of the SSH job: gold rows -> fitted feature dictionaries -> feature
matrix written once (cutting the parse/collapse lineage) -> forest grown on a
bounded sample -> raw scores written -> offset from an exact distributed
quantile -> predictions, model, reports and a registry entry.  Every later
pass reads the compact written tables, never the raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglake.functions import times as tm
from loglake.ml import features as feat
from loglake.ml import registry
from loglake.ml.forest import IsolationForest, IsolationForestModel
from loglake.plans import host as host_plan
from loglake.plans import ssh as ssh_plan
from loglake.plans.defaults import LOG_YEAR, SEED
from loglake.workspace import checkpointed, run_dir

KEY = ["source_file", "LineId"]
PREDICTION_COLUMNS = [
    "LineId", "source_file", "datetime", "EventId", "EventTemplate", "is_anomaly", "anomaly_score", "raw_score",
    "is_failed_login", "is_invalid_user", "is_break_in_attempt",
]
# Gold columns that features and predictions are made of.
MODEL_INPUT = ["LineId", "source_file", "datetime", "Component", "EventId", "EventTemplate", "event_time"]
# Gold columns that features alone are made of.
FEATURE_INPUT = [*KEY, "Component", "EventId", "event_time"]
SSH_MODEL = "ssh_isolation_forest"
HOST_MODEL = "host_isolation_forest"


class SshAnomalyRun:
    """One fitted SSH anomaly model and the tables it wrote under ``out``."""

    def __init__(self, spark: SparkSession, out: str, features: feat.SshFeatureModel, forest: IsolationForestModel):
        self.spark, self.out, self.features, self.forest = spark, out, features, forest

    @property
    def predictions(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.out}/predictions")

    def save(self, path: str) -> None:
        self.features.save(f"{path}/features")
        self.forest.save(self.spark, f"{path}/forest")

    @classmethod
    def load(cls, spark: SparkSession, path: str, out: str | None = None) -> "SshAnomalyRun":
        return cls(spark, out or path, feat.SshFeatureModel.load(spark, f"{path}/features"),
                   IsolationForestModel.load(spark, f"{path}/forest"))

    def scored(self, gold: DataFrame, year: int = LOG_YEAR) -> DataFrame:
        """``gold`` rows with features, scores and flag by this model's dictionaries, trees and offset."""
        return self.forest.flag(self.forest.score_raw(self.features.transform(gold, year)))

    def score(self, gold: DataFrame, out_path: str, year: int = LOG_YEAR) -> DataFrame:
        """Predictions for ``gold`` rows, written to ``out_path``."""
        self.scored(gold, year).select(*PREDICTION_COLUMNS, "is_auth_failure", "hour", "prediction").write.mode("overwrite").parquet(out_path)
        return self.spark.read.parquet(out_path)


def fit_ssh_model(spark: SparkSession, gold: DataFrame, out: str, contamination: float = 0.1,
                  seed: int = SEED, year: int = LOG_YEAR) -> SshAnomalyRun:
    """Fit dictionaries and forest on ``gold``; write the matrix, raw scores and predictions under ``out``."""
    gold.select(*MODEL_INPUT).write.mode("overwrite").parquet(f"{out}/gold")
    gold = spark.read.parquet(f"{out}/gold")
    fmodel = feat.SshFeatureModel.fit(gold)
    fmodel.codes.write.mode("overwrite").parquet(f"{out}/model/features/codes")
    fmodel.frequencies.write.mode("overwrite").parquet(f"{out}/model/features/frequencies")
    fmodel = feat.SshFeatureModel.load(spark, f"{out}/model/features")
    matrix_cols = [*PREDICTION_COLUMNS[:5], *feat.SSH_FEATURES, "is_auth_failure"]
    fmodel.transform(gold, year).select(*dict.fromkeys(matrix_cols)).write.mode("overwrite").parquet(f"{out}/matrix")
    matrix = spark.read.parquet(f"{out}/matrix")

    forest = IsolationForest(feat.SSH_FEATURES, contamination=contamination, seed=seed).fit(matrix, KEY)
    forest.score_raw(matrix).write.mode("overwrite").parquet(f"{out}/raw")
    raw = spark.read.parquet(f"{out}/raw")
    forest.with_offset(raw.filter(F.col("raw_score").isNotNull()))
    forest.flag(raw).select(*PREDICTION_COLUMNS, "is_auth_failure", "hour", "prediction").write.mode(
        "overwrite"
    ).parquet(f"{out}/predictions")
    forest.save(spark, f"{out}/model/forest")
    return SshAnomalyRun(spark, out, fmodel, forest)


# --------------------------------------------------------------------------- reports over predictions

def anomaly_summary_of(pred: DataFrame) -> DataFrame:
    agg = pred.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count("anomaly_score").alias("scored"),
        F.count_if(F.col("is_anomaly") == 1).alias("anomalies"),
        F.avg(F.when(F.col("is_anomaly") == 1, F.col("anomaly_score"))).alias("mean_anomaly_score"),
    )
    return agg.select(
        "total_records", "scored", "anomalies", (F.col("scored") - F.col("anomalies")).alias("normal"),
        F.try_divide(100.0 * F.col("anomalies"), F.col("scored")).alias("anomaly_rate_pct"),
        "mean_anomaly_score",
    )


def anomalies_by_event_of(pred: DataFrame, k: int = 5) -> DataFrame:
    flagged = pred.filter(F.col("is_anomaly") == 1)
    counts = flagged.groupBy("EventId").agg(F.count(F.lit(1)).alias("anomalies"))
    # The share's denominator is summed over the per-event counts (a handful of rows).
    total = F.sum("anomalies").over(Window.partitionBy(F.lit(1)))
    shared = counts.withColumn("share_pct", 100.0 * F.col("anomalies") / total)
    return shared.orderBy(F.col("anomalies").desc(), F.col("EventId")).limit(k)


def anomalies_by_hour_of(pred: DataFrame) -> DataFrame:
    counts = pred.filter(F.col("is_anomaly") == 1).groupBy("hour").agg(F.count(F.lit(1)).alias("anomalies"))
    # At most 24 rows: one per hour of day.
    rank = F.row_number().over(Window.orderBy(F.col("anomalies").desc(), F.col("hour")))
    return counts.withColumn("peak_rank", F.when(rank <= 3, rank).cast("int")).select(
        F.col("hour").cast("int").alias("hour"), "anomalies", "peak_rank"
    )


def ranked_of(pred: DataFrame) -> DataFrame:
    return pred.select(*PREDICTION_COLUMNS).orderBy(
        F.col("anomaly_score").asc_nulls_last(), F.col("source_file"), F.col("LineId")
    )


def top_anomalies_of(pred: DataFrame, k: int = 5) -> DataFrame:
    return ranked_of(pred.filter(F.col("is_anomaly") == 1)).limit(k)


def write_report(spark: SparkSession, pred: DataFrame, path: str):
    """A text report: totals and rate, top event ids, peak hours, top anomalies; returns the totals row."""
    s = anomaly_summary_of(pred).first()
    lines = [
        "SSH anomaly detection report",
        f"total records: {s['total_records']}",
        f"scored: {s['scored']}",
        f"anomalies: {s['anomalies']} ({(s['anomaly_rate_pct'] or 0):.2f}%)",
        f"mean anomaly score: {s['mean_anomaly_score']}",
        "top event ids:",
    ]
    lines += [f"  {r['EventId']}: {r['anomalies']} ({r['share_pct']:.2f}%)" for r in anomalies_by_event_of(pred).collect()]
    lines.append("peak hours:")
    peaks = anomalies_by_hour_of(pred).filter(F.col("peak_rank").isNotNull()).orderBy("peak_rank").collect()
    lines += [f"  {r['hour']:02d}:00 {r['anomalies']}" for r in peaks]
    lines.append("top anomalies:")
    lines += [
        f"  {r['source_file']}:{r['LineId']} {r['EventId']} {r['anomaly_score']:.6f}"
        for r in top_anomalies_of(pred).collect()
    ]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.mode("overwrite").text(path)
    return s


def run_ssh_job(spark: SparkSession, root: str, out: str | None = None, contamination: float = 0.1) -> SshAnomalyRun:
    """The SSH anomaly job: fit, score, save model, predictions, report and registry entry."""
    out = out or run_dir(spark, "ssh-anomaly")
    gold = ssh_plan.gold_rows(spark, root)
    run = fit_ssh_model(spark, gold, out, contamination)
    pred = run.predictions
    ranked_of(pred).write.mode("overwrite").parquet(f"{out}/ranked")
    ranked_of(pred.filter(F.col("is_anomaly") == 1)).write.mode("overwrite").parquet(f"{out}/detected")
    s = write_report(spark, pred, f"{out}/report")
    registry.record_run(
        spark, f"{out}/runs", SSH_MODEL,
        {"n_estimators": run.forest.n_trees, "contamination": contamination, "random_state": run.forest.seed},
        {"anomaly_rate": None if s["anomaly_rate_pct"] is None else s["anomaly_rate_pct"] / 100.0},
        f"{out}/model", feat.SSH_FEATURES,
    )
    return run


def fitted_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predictions for the landed lines by a model fitted on them, without rankings, report and registry entry."""
    return fit_ssh_model(spark, ssh_plan.gold_rows(spark, root), run_dir(spark, "ssh-anomaly")).predictions


# --------------------------------------------------------------------------- registered queries

def ssh_anomaly_detection(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of the SSH anomaly job, one row per gold line."""
    return run_ssh_job(spark, root).predictions.select(*PREDICTION_COLUMNS)


def isolation_forest_scores(spark: SparkSession, root: str) -> DataFrame:
    """Raw score, offset score, flag and prediction of each gold line."""
    return fitted_predictions(spark, root).select(
        "source_file", "LineId", "raw_score", "anomaly_score", "is_anomaly", "prediction"
    )


def anomaly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Totals, anomaly rate and mean anomaly score of the SSH anomaly job."""
    return anomaly_summary_of(fitted_predictions(spark, root))


def anomalies_by_event(spark: SparkSession, root: str) -> DataFrame:
    """The five event ids with most flagged lines and their share of all flagged lines."""
    return anomalies_by_event_of(fitted_predictions(spark, root))


def anomalies_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Flagged lines per hour of day, with the three peak hours ranked by count."""
    return anomalies_by_hour_of(fitted_predictions(spark, root))


def top_anomalies(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` flagged lines with the lowest anomaly score."""
    return top_anomalies_of(fitted_predictions(spark, root), k)


def ranked_predictions(spark: SparkSession, root: str) -> DataFrame:
    """All predictions, most anomalous first (unscored lines last)."""
    return ranked_of(fitted_predictions(spark, root))


def detected_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Flagged lines only, most anomalous first."""
    return ranked_of(fitted_predictions(spark, root).filter(F.col("is_anomaly") == 1))


def materialized_gold(spark: SparkSession, root: str, job: str, columns) -> DataFrame:
    """``columns`` of the SSH gold rows written once to a run folder and read back (later passes skip the parse)."""
    path = run_dir(spark, job) + "/gold"
    ssh_plan.gold_rows(spark, root).select(*columns).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ssh_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The nine anomaly features of each gold line (dictionaries fitted on all gold rows)."""
    gold = materialized_gold(spark, root, "ssh-features", FEATURE_INPUT)
    return feat.SshFeatureModel.fit(gold).transform(gold).select(*KEY, *feat.SSH_FEATURES)


def event_rarity(spark: SparkSession, root: str) -> DataFrame:
    """Each gold line's event frequency and its inverse."""
    return feat.event_rarity_of(materialized_gold(spark, root, "ssh-rarity", (*KEY, "EventId"))).select(
        "source_file", "LineId", "EventId", "event_frequency", "event_rarity"
    )


def label_codes(spark: SparkSession, root: str) -> DataFrame:
    """0-based codes of gold event ids and hosts."""
    return feat.label_codes_of(ssh_plan.gold_rows(spark, root), ["EventId", "Component"])


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """SSH features scaled to zero mean and unit population variance (rows with a real time)."""
    out = run_dir(spark, "ssh-standardize")
    gold = materialized_gold(spark, root, "ssh-standardize-gold", FEATURE_INPUT)
    m = feat.SshFeatureModel.fit(gold).transform(gold).filter(F.col("hour").isNotNull())
    m.select(*KEY, *feat.SSH_FEATURES).write.mode("overwrite").parquet(out)
    return feat.standardize(spark.read.parquet(out), feat.SSH_FEATURES, keep=KEY)


def model_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Fit, save, reload in a fresh reader and rescore; count mismatching rows."""
    out = run_dir(spark, "ssh-roundtrip")
    gold = ssh_plan.gold_rows(spark, root)
    run = fit_ssh_model(spark, gold, out)
    run.save(f"{out}/saved")
    again = SshAnomalyRun.load(spark, f"{out}/saved", out)
    rescored = again.score(gold, f"{out}/rescored")
    a = run.predictions.select(*KEY, "raw_score", "anomaly_score", "is_anomaly")
    b = rescored.select(*KEY, *[F.col(c).alias(f"b_{c}") for c in ["raw_score", "anomaly_score", "is_anomaly"]])
    both = a.join(b, KEY, "full")
    differ = F.lit(False)
    for c in ["raw_score", "anomaly_score", "is_anomaly"]:
        differ = differ | ~F.col(c).eqNullSafe(F.col(f"b_{c}"))
    return both.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(differ).alias("mismatches")
    ).withColumn("features", F.lit(",".join(again.forest.features)))


def train_ssh_model(spark: SparkSession, gold: DataFrame, out: str, runs_path: str, contamination: float = 0.1) -> int:
    """Fit a model on ``gold``, store it under ``out`` and record the run; returns its id."""
    run = fit_ssh_model(spark, gold, out, contamination)
    rate = run.predictions.agg(F.avg("is_anomaly")).first()[0]
    params = {"n_estimators": run.forest.n_trees, "contamination": contamination, "random_state": run.forest.seed}
    return registry.record_run(spark, runs_path, SSH_MODEL, params, {"anomaly_rate": rate}, f"{out}/model", feat.SSH_FEATURES)


def model_monitoring(spark: SparkSession, root: str, cutoff: str = "2024-12-10 00:00") -> DataFrame:
    """Train on lines landed before ``cutoff``, load the latest model from the registry, score the rest."""
    days = stored_model_monitoring(spark, root, cutoff)
    total = days.agg(F.coalesce(F.sum("rows_scored"), F.lit(0)).alias("rows_scored"), F.coalesce(F.sum("anomalies"), F.lit(0)).alias("anomalies"))
    return total.withColumn("anomaly_rate", F.try_divide(F.col("anomalies").cast("double"), F.col("rows_scored")))


def monitor_stored_model(spark: SparkSession, gold: DataFrame, runs_path: str, path: str) -> DataFrame:
    """Score new gold rows (with ``landed_at``) by the latest stored model and record each landing day's anomaly rate.

    Nothing is trained: without a finished run this raises.  The table at
    ``path`` has one row for each run and day; a day that is scored again
    replaces its row and no other.  Returns the rows of this call.
    """
    run = registry.latest_run(spark, runs_path, SSH_MODEL)
    model = SshAnomalyRun.load(spark, run["model_path"])
    days = model.scored(gold).groupBy(tm.utc_date(F.col("landed_at")).alias("landed_day")).agg(
        F.count(F.lit(1)).alias("rows_new"), F.count("anomaly_score").alias("rows_scored"),
        F.count_if(F.col("anomaly_score") < 0).alias("anomalies"))
    days = checkpointed(days.withColumns({
        "anomaly_rate": F.try_divide(F.col("anomalies").cast("double"), F.col("rows_scored")), "run_id": F.lit(run["run_id"])}))
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id", "landed_day").parquet(path)
    return days


def stored_model_monitoring(spark: SparkSession, root: str, cutoff: str = "2024-12-10 00:00") -> DataFrame:
    """Anomaly rate for each day on which lines landed since ``cutoff``, by a model trained and stored on those before."""
    out = run_dir(spark, "ssh-monitor")
    ssh_plan.gold_rows(spark, root).select(*MODEL_INPUT, "landed_at").write.parquet(f"{out}/lines")
    gold, cut = spark.read.parquet(f"{out}/lines"), tm.utc_literal(cutoff)
    train_ssh_model(spark, gold.filter(F.col("landed_at") < cut), out, f"{out}/runs")
    days = monitor_stored_model(spark, gold.filter(F.col("landed_at") >= cut), f"{out}/runs", f"{out}/monitoring")
    return days.select("landed_day", "rows_new", "rows_scored", "anomalies", "anomaly_rate")


# --------------------------------------------------------------------------- host messages

def message_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Five message features of each host gold row."""
    gold = host_plan.gold_rows(spark, root)
    return feat.message_features(gold).select("source_file", "line_no", *feat.MESSAGE_FEATURES)


def host_anomaly_detection(spark: SparkSession, root: str, contamination: float = 0.1) -> DataFrame:
    """Isolation forest over host message features; one scored row per host gold row."""
    out = run_dir(spark, "host-anomaly")
    gold = host_plan.gold_rows(spark, root)
    codes = feat.label_codes_of(gold, ["hostname", "process"])
    codes.write.mode("overwrite").parquet(f"{out}/model/codes")
    codes = spark.read.parquet(f"{out}/model/codes")
    cols = ["source_file", "line_no", "datetime", "hostname", "process", "message", *feat.MESSAGE_FEATURES]
    feat.message_features(gold, codes).select(*dict.fromkeys(cols)).write.mode("overwrite").parquet(f"{out}/matrix")
    matrix = spark.read.parquet(f"{out}/matrix")
    forest = IsolationForest(feat.MESSAGE_FEATURES, contamination=contamination, seed=SEED).fit(
        matrix, ["source_file", "line_no"]
    )
    forest.score_raw(matrix).write.mode("overwrite").parquet(f"{out}/raw")
    raw = spark.read.parquet(f"{out}/raw")
    forest.with_offset(raw)
    forest.save(spark, f"{out}/model/forest")
    pred = forest.flag(raw).select(
        "source_file", "line_no", "datetime", "hostname", "process", "message", "raw_score", "anomaly_score",
        "is_anomaly",
    )
    pred.write.mode("overwrite").parquet(f"{out}/predictions")
    pred = spark.read.parquet(f"{out}/predictions")
    summary = pred.agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("is_anomaly") == 1).alias("anomalies"),
        F.avg(F.when(F.col("is_anomaly") == 1, F.col("anomaly_score"))).alias("mean_anomaly_score"),
    )
    summary.write.mode("overwrite").json(f"{out}/summary")
    pred.orderBy("anomaly_score", "source_file", "line_no").limit(10).write.mode("overwrite").json(f"{out}/lowest")
    s = summary.first()
    registry.record_run(
        spark, f"{out}/runs", HOST_MODEL, {"n_estimators": 100, "contamination": contamination, "random_state": SEED},
        {"anomaly_rate": None if not s["total"] else s["anomalies"] / s["total"]}, f"{out}/model",
        feat.MESSAGE_FEATURES,
    )
    return pred
