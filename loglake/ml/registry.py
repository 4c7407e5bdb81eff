"""Training-run registry: an append-only table of runs, parameters, metrics and model paths."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake.sources.tables import stored_rows

RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField(
            "params",
            T.StructType(
                [
                    T.StructField("n_estimators", T.IntegerType()),
                    T.StructField("contamination", T.DoubleType()),
                    T.StructField("max_iter", T.IntegerType()),
                    T.StructField("reg_param", T.DoubleType()),
                    T.StructField("random_state", T.IntegerType()),
                ]
            ),
        ),
        T.StructField(
            "metrics",
            T.StructType(
                [T.StructField(m, T.DoubleType()) for m in ["auc", "precision", "recall", "f1", "anomaly_rate"]]
            ),
        ),
        T.StructField("model_path", T.StringType()),
        T.StructField("features", T.ArrayType(T.StringType())),
    ]
)
PARAM_FIELDS = ["n_estimators", "contamination", "max_iter", "reg_param", "random_state"]
METRIC_FIELDS = ["auc", "precision", "recall", "f1", "anomaly_rate"]


def record_run(spark: SparkSession, runs_path: str, model_name: str, params: dict, metrics: dict,
               model_path: str | None, features, status: str = "FINISHED", started_at: datetime | None = None) -> int:
    """Append one run to the registry table; returns its run id."""
    started_at = started_at or datetime.now(timezone.utc)
    run_id = uuid.uuid4().int >> 65  # a random positive 63-bit id
    row = (
        run_id, model_name, started_at, status,
        tuple(params.get(k) for k in PARAM_FIELDS),
        None if metrics is None else tuple(None if metrics.get(k) is None else float(metrics[k]) for k in METRIC_FIELDS),
        model_path, list(features),
    )
    spark.createDataFrame([row], RUN_SCHEMA).write.mode("append").parquet(runs_path)
    return run_id


def read_runs(spark: SparkSession, runs_path: str) -> DataFrame:
    return spark.read.schema(RUN_SCHEMA).parquet(runs_path)


def latest_finished_of(runs: DataFrame) -> DataFrame:
    """Per model name, the finished run with the greatest start time (ties: greater run id)."""
    finished = runs.filter(F.col("status") == "FINISHED")
    latest = finished.groupBy("model_name").agg(
        F.max_by(F.struct(*[c for c in runs.columns if c != "model_name"]), F.struct("started_at", "run_id")).alias("r")
    )
    return latest.select("model_name", "r.*")


class NoStoredModel(LookupError):
    """No finished run of the model is on record."""


def latest_run(spark: SparkSession, runs_path: str, model_name: str) -> Row:
    """The finished run of a model that started last; raises :class:`NoStoredModel` when there is none."""
    row = latest_finished_of(stored_rows(spark, runs_path, RUN_SCHEMA).filter(F.col("model_name") == model_name)).first()
    if row is None:
        raise NoStoredModel(f"no finished run of {model_name} in {runs_path}")
    return row


def latest_model_path(spark: SparkSession, runs_path: str, model_name: str) -> str:
    return latest_run(spark, runs_path, model_name)["model_path"]


def latest_training_runs_of(runs: DataFrame) -> DataFrame:
    latest = latest_finished_of(runs)
    return latest.select(
        "model_name", "run_id", "started_at", "model_path",
        F.col("params.contamination").alias("contamination"),
        F.col("params.reg_param").alias("reg_param"),
        F.col("metrics.auc").alias("auc"),
        F.col("metrics.anomaly_rate").alias("anomaly_rate"),
    )


def latest_training_runs(spark: SparkSession, root: str) -> DataFrame:
    """Latest finished run of each model in the landed registry, with parameters and metrics."""
    runs = spark.read.parquet(f"{root.rstrip('/')}/model_runs.parquet")
    return latest_training_runs_of(runs)


LATEST_TRAINING_RUNS_SQL = """
SELECT model_name, run_id, started_at, model_path, params.contamination AS contamination,
       params.reg_param AS reg_param, metrics.auc AS auc, metrics.anomaly_rate AS anomaly_rate
FROM model_runs WHERE status = 'FINISHED'
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY started_at DESC, run_id DESC) = 1
"""
