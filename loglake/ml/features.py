"""Feature matrices for the anomaly models.

Fitted parts (label codes, event frequencies) are small dictionaries learned
from the training rows with one aggregation; applying them is a left join on
a checked-size broadcast.  Unseen or NULL values get code -1 and rarity 1.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglake.functions import times as tm
from loglake.operators import sshd
from loglake.operators.joins import lookup

SSH_FEATURES = [
    "event_encoded", "hour", "day_of_week", "is_failed_login", "is_invalid_user", "is_break_in_attempt",
    "is_auth_failure", "event_rarity", "component_encoded",
]
MESSAGE_FEATURES = ["hour", "day_of_week", "hostname_category", "process_category", "message_length"]


def label_codes_of(df: DataFrame, fields) -> DataFrame:
    """``field, value, code``: 0-based rank of each distinct non-NULL value, in code-point order."""
    long = None
    for f in fields:
        part = df.select(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")).filter(
            F.col("value").isNotNull()
        ).distinct()
        long = part if long is None else long.unionByName(part)
    # Ranks run over the distinct values of each field, not over the rows.
    w = Window.partitionBy("field").orderBy("value")
    return long.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def apply_codes(df: DataFrame, codes: DataFrame, field: str, out: str, missing: int = -1) -> DataFrame:
    table = codes.filter(F.col("field") == field).select(F.col("value").alias(f"_{out}_v"), F.col("code").alias(out))
    joined = lookup(df, table, df[field] == table[f"_{out}_v"])
    return joined.drop(f"_{out}_v").withColumn(out, F.coalesce(F.col(out), F.lit(missing)))


@dataclass
class SshFeatureModel:
    """Dictionaries learned from training rows: event and host codes, event frequencies."""

    codes: DataFrame  # field, value, code
    frequencies: DataFrame  # EventId, event_frequency
    features: tuple = tuple(SSH_FEATURES)

    @classmethod
    def fit(cls, gold: DataFrame) -> "SshFeatureModel":
        pairs = gold.groupBy("EventId", "Component").agg(F.count(F.lit(1)).alias("n"))
        codes = label_codes_of(pairs, ["EventId", "Component"])
        freq = pairs.filter(F.col("EventId").isNotNull()).groupBy("EventId").agg(
            F.sum("n").cast("long").alias("event_frequency")
        )
        return cls(codes, freq)

    def transform(self, gold: DataFrame, year: int = 2024) -> DataFrame:
        ts = sshd.event_time(gold, year) if "event_time" not in gold.columns else gold
        df = sshd.security_flags(ts).withColumns(
            {"hour": tm.utc_hour(F.col("event_time")), "day_of_week": tm.utc_weekday_monday0(F.col("event_time"))}
        )
        df = apply_codes(df, self.codes, "EventId", "event_encoded")
        df = apply_codes(df, self.codes, "Component", "component_encoded")
        freq = self.frequencies.select(F.col("EventId").alias("_ev"), "event_frequency")
        df = lookup(df, freq, df["EventId"] == freq["_ev"]).drop("_ev")
        return df.withColumn(
            "event_rarity", F.coalesce(1.0 / F.col("event_frequency").cast("double"), F.lit(1.0))
        ).drop("event_frequency")

    def save(self, path: str) -> None:
        self.codes.write.mode("overwrite").parquet(f"{path}/codes")
        self.frequencies.write.mode("overwrite").parquet(f"{path}/frequencies")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SshFeatureModel":
        return cls(spark.read.parquet(f"{path}/codes"), spark.read.parquet(f"{path}/frequencies"))


def event_rarity_of(gold: DataFrame) -> DataFrame:
    """Each row's event frequency (gold rows of its EventId) and its inverse."""
    counts = gold.groupBy("EventId").agg(F.count(F.lit(1)).alias("event_frequency"))
    out = lookup(gold, counts, "EventId")
    return out.withColumn("event_rarity", 1.0 / F.col("event_frequency").cast("double"))


def message_features(gold: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """Host-log matrix: hour, weekday (Monday 0), host and process codes, message length; NULL -> 0."""
    if codes is None:
        codes = label_codes_of(gold, ["hostname", "process"])
    ts = tm.iso_instant(F.col("timestamp"))
    df = gold.withColumns(
        {
            "hour": F.coalesce(tm.utc_hour(ts), F.lit(0)),
            "day_of_week": F.coalesce(tm.utc_weekday_monday0(ts), F.lit(0)),
            "message_length": F.coalesce(F.char_length("message"), F.lit(0)).cast("int"),
        }
    )
    df = apply_codes(df, codes, "hostname", "hostname_category", missing=0)
    df = apply_codes(df, codes, "process", "process_category", missing=0)
    return df


def standardize(df: DataFrame, columns, keep=()) -> DataFrame:
    """(x - mean) / population sd per column, over ``df``; a constant column becomes 0."""
    stats = df.agg(
        *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(columns)],
    ).first()
    out = []
    for i, c in enumerate(columns):
        m, s = stats[f"m_{i}"], stats[f"s_{i}"]
        if m is None or not s:
            out.append(F.lit(0.0).alias(c))
        else:
            out.append(((F.col(c).cast("double") - F.lit(m)) / F.lit(s)).alias(c))
    return df.select(*keep, *out)
