"""Scores SSH lines by a stored anomaly model as they land.

The stream takes the latest finished model when it first starts and keeps it
for good, restarts included: a line's score depends on the line and the model
alone.  A newer model scores in a stream of its own, with its own folders.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.ml import registry
from loglake.ml.anomaly import SSH_MODEL, SshAnomalyRun
from loglake.operators import sshd
from loglake.plans.defaults import LOG_YEAR
from loglake.sources.sinks import write_table
from loglake.sources.tables import stored_rows
from loglake.streaming.ssh_stream import KEY, KEY_SCHEMA, landed_lines, new_lines, run_available

PINNED_SCHEMA = "run_id bigint, model_path string"
# What scores are made of; lines are parsed once and stored as these columns.
PARSED_COLUMNS = ["Component", "EventId", "overall_quality", "event_time"]
SCORE_COLUMNS = ["source_file", "LineId", "EventId", "raw_score", "anomaly_score", "is_anomaly", "landed_at"]


def pinned_model(spark: SparkSession, runs_path: str, out_dir: str) -> str:
    """The model of the stream at ``out_dir``: at its first start the latest finished one, which is then written down.

    Raises :class:`registry.NoStoredModel` when there is none.
    """
    path = f"{out_dir}/model"
    pinned = stored_rows(spark, path, PINNED_SCHEMA).first()
    if pinned is None:
        pinned = registry.latest_run(spark, runs_path, SSH_MODEL)
        spark.createDataFrame([(pinned["run_id"], pinned["model_path"])], PINNED_SCHEMA).write.mode("overwrite").parquet(path)
    return pinned["model_path"]


def score_landed(spark: SparkSession, landing_dir: str, runs_path: str, out_dir: str, checkpoint: str,
                 since: datetime | None = None, year: int = LOG_YEAR, max_files_per_trigger: int | None = 1) -> None:
    """Append the scores of newly landed gold lines, a folder for each batch; nothing is trained.

    Lines that landed before ``since`` (those the model was trained on, say) are
    remembered but not scored, so a second delivery of them is not new either.
    """
    model_path, loaded = pinned_model(spark, runs_path, out_dir), []

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if not loaded:
            loaded.append(SshAnomalyRun.load(batch.sparkSession, model_path))
        parsed = sshd.event_time(sshd.refine(batch), year).select(*KEY, "landed_at", *PARSED_COLUMNS)
        fresh = new_lines(parsed, batch_id, out_dir, earliest=True)
        if since is not None:
            fresh = fresh.filter(F.col("landed_at") >= F.lit(since))
        gold = fresh.filter(F.col("overall_quality") == "PASS").withColumnRenamed("line_no", "LineId")
        write_table(loaded[0].scored(gold, year).select(*SCORE_COLUMNS), f"{out_dir}/scores/batch_id={batch_id}")

    run_available(landed_lines(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(each_batch), checkpoint)


def current_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """All scores so far, one for each line.

    When a later delivery of a line arrived before an earlier one, the one that
    landed first counts, as everywhere.
    """
    keys = spark.read.schema(KEY_SCHEMA).parquet(f"{out_dir}/keys")
    first = keys.groupBy(F.col(KEY[0]), F.col(KEY[1]).alias("LineId")).agg(F.min("landed_at").alias("landed_at"))
    return spark.read.parquet(f"{out_dir}/scores").drop("batch_id").join(first, ["source_file", "LineId", "landed_at"], "left_semi")
