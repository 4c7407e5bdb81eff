"""Erases users' events from a table that is partitioned by date.

Only dates that hold such events are rewritten.  Their other rows are first
stored beside the table, and the plan that names the dates is written last:
from then on the erasure can be finished from what is stored, whatever happens.
The next erasure of the table does so before anything else, so a job that dies
midway loses no rows.  Afterwards the stored rows are overwritten by nothing.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake.plans import app
from loglake.sources.tables import read_lines, stored_rows
from loglake.workspace import checkpointed, run_dir

DATE = "partition_date"
PLAN_SCHEMA = f"{DATE} date, rows_before bigint, rows_erased bigint, rows_after bigint"


class ErasureIncomplete(RuntimeError):
    """The stored table still holds erased users, or has lost other rows."""


def _listed(spark: SparkSession, rows: DataFrame, user_ids) -> DataFrame:
    """``rows`` with ``_listed``: whether their user is to be erased."""
    ids = spark.createDataFrame([(u,) for u in sorted({u for u in user_ids if u is not None})], "_user string")
    return rows.join(ids, rows["user_id"] == ids["_user"], "left").withColumn("_listed", F.col("_user").isNotNull()).drop("_user")


def _counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(DATE).agg(F.count(F.lit(1)).alias("rows_before"), F.count_if("_listed").alias("rows_erased"))


def _on_dates(column: Column, dates: list) -> Column:
    """Whether a date is among ``dates``, which may hold None."""
    return F.when(column.isNull(), None in dates).otherwise(column.isin([d for d in dates if d is not None]))


def _partition(day: date | None) -> str:
    """The folder of a date, as Spark names it."""
    return f"{DATE}=" + ("__HIVE_DEFAULT_PARTITION__" if day is None else str(day))


def finish(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Put the stored rows of an erasure that was planned but not finished into the table; otherwise do nothing."""
    pending = f"{path.rstrip('/')}.erasing"
    plan = stored_rows(spark, f"{pending}/plan", PLAN_SCHEMA).collect()
    if not plan:
        return
    kept = spark.read.schema(schema).parquet(f"{pending}/rows")
    if any(r["rows_after"] for r in plan):
        kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DATE).parquet(path)
    # A date without any row left isn't in the stored rows; its folder gets a file without rows.
    nothing = kept.drop(DATE).limit(0)
    for row in plan:
        if not row["rows_after"]:
            nothing.write.mode("overwrite").parquet(f"{path}/{_partition(row[DATE])}")
    spark.createDataFrame([], PLAN_SCHEMA).write.mode("overwrite").parquet(f"{pending}/plan")
    nothing.write.mode("overwrite").parquet(f"{pending}/rows")


def plan_erasure(spark: SparkSession, path: str, schema: T.StructType, user_ids) -> DataFrame:
    """Store what stays of the dates to rewrite, then the plan; returns (date, rows before, rows to erase) of all dates."""
    table, pending = spark.read.schema(schema).parquet(path), f"{path.rstrip('/')}.erasing"
    counts = checkpointed(_counts(_listed(spark, table.select(DATE, "user_id"), user_ids)))
    touched = counts.filter("rows_erased > 0").withColumn("rows_after", F.col("rows_before") - F.col("rows_erased"))
    days = [r[0] for r in touched.select(DATE).collect()]
    if days:
        rows = _listed(spark, table.filter(_on_dates(F.col(DATE), days)), user_ids).filter(~F.col("_listed")).drop("_listed")
        rows.hint("rebalance", DATE).write.mode("overwrite").partitionBy(DATE).parquet(f"{pending}/rows")
        touched.write.mode("overwrite").parquet(f"{pending}/plan")
    return counts


def erase_users(spark: SparkSession, path: str, schema: T.StructType, user_ids) -> DataFrame:
    """Delete all rows whose ``user_id`` is exactly one of ``user_ids``; returns counts for each date, read back from the table.

    Rows without a user stay.  Dates without such rows are not touched.  Raises
    :class:`ErasureIncomplete` when the table read back isn't as planned.
    """
    finish(spark, path, schema)
    before = plan_erasure(spark, path, schema, user_ids)
    finish(spark, path, schema)
    after = _counts(_listed(spark, spark.read.schema(schema).parquet(path).select(DATE, "user_id"), user_ids))
    after = after.select(F.col(DATE).alias("_date"), F.col("rows_before").alias("rows_after"), F.col("rows_erased").alias("_left"))
    report = checkpointed(before.join(after, before[DATE].eqNullSafe(after["_date"]), "left").select(
        DATE, "rows_before", "rows_erased", F.coalesce("rows_after", F.lit(0)).alias("rows_after"), F.coalesce("_left", F.lit(0)).alias("_left")))
    wrong = report.filter("_left > 0 or rows_before != rows_erased + rows_after")
    if not wrong.isEmpty():
        raise ErasureIncomplete(f"{path}: {wrong.count()} dates aren't as planned")
    return report.drop("_left")


def user_data_erasure(spark: SparkSession, root: str, user_ids=("user_10000001",)) -> DataFrame:
    """Erase users from the application bronze table; one row for each date with its rows before, erased and after."""
    path = run_dir(spark, "app-erasure") + "/bronze"
    app.load_bronze(spark, read_lines(spark, root, app.TABLE), path)
    return erase_users(spark, path, app.BRONZE_SCHEMA, user_ids)
