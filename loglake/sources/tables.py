"""Reading the landing tables and layer tables with declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Landed text lines: one row per line of a delivered file.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

# Typed web events as the event extract reads them.
WEB_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("duration_seconds", T.DoubleType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("high_value", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("ip_address", T.StringType()),
    ]
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landing table, ``{root}/{name}.parquet``; a missing table raises."""
    return spark.read.parquet(table_path(root, name))


def stored_rows(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table at ``path``, empty if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_lines(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landed-lines table with its declared schema (no inference), spread over the cluster."""
    return spread(spark, spark.read.schema(LINE_SCHEMA).parquet(table_path(root, name)))


def spread(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Spread input arriving in fewer splits than task slots before CPU-heavy parsing.

    An unsplittable file (one Parquet row group, one gzip text file) is one
    scan task, and every regex of the parse would run in it.  When the scan has
    fewer partitions than the cluster has slots, the raw rows are dealt out
    round-robin first; a large input with many splits is left as it is.
    """
    slots = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
