"""Typed web events: schema check, cleansing, validity and enrichment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake.functions import times as tm
from loglake.sources.tables import WEB_EVENT_SCHEMA

# Event types of each category; anything else is 'other'.
EVENT_CATEGORIES = [
    (["purchase", "checkout"], "transaction"),
    (["page_view", "click"], "engagement"),
    (["login", "logout"], "authentication"),
]
OTHER_CATEGORY = "other"
UNKNOWN = "unknown"


class SchemaMismatch(ValueError):
    """The input lacks declared columns (or, when strict, has other types)."""


def schema_differences(actual: T.StructType, expected: T.StructType = WEB_EVENT_SCHEMA, strict: bool = False):
    """``(column, kind, expected_type, actual_type)`` for every difference; names ignore case."""
    have = {f.name.lower(): f for f in actual.fields}
    want = {f.name.lower(): f for f in expected.fields}
    diffs = []
    for key, f in want.items():
        if key not in have:
            diffs.append((f.name, "missing", f.dataType.simpleString(), None))
        elif strict and have[key].dataType != f.dataType:
            diffs.append((f.name, "type", f.dataType.simpleString(), have[key].dataType.simpleString()))
    for key, f in have.items():
        if key not in want:
            diffs.append((f.name, "extra", None, f.dataType.simpleString()))
    return diffs


def validate_schema(spark: SparkSession, df: DataFrame, expected: T.StructType = WEB_EVENT_SCHEMA,
                    strict: bool = False) -> DataFrame:
    """The differences as rows; raises when a column is missing (or mistyped, when strict)."""
    diffs = schema_differences(df.schema, expected, strict)
    fatal = [d for d in diffs if d[1] == "missing" or (strict and d[1] == "type")]
    if fatal:
        raise SchemaMismatch(f"schema differs from the declared one: {fatal}")
    return spark.createDataFrame(diffs, "column_name string, kind string, expected_type string, actual_type string")


def category(event_type: str) -> Column:
    """The category of an event type."""
    found = None
    for types, name in EVENT_CATEGORIES:
        cond = F.col(event_type).isin(types)
        found = F.when(cond, F.lit(name)) if found is None else found.when(cond, F.lit(name))
    return found.otherwise(F.lit(OTHER_CATEGORY))


def cleanse(df: DataFrame) -> DataFrame:
    """Trim and lower-case event and device types (NULL -> 'unknown'); NULL numbers -> 0.0."""
    def text(c):
        return F.coalesce(F.lower(F.trim(F.col(c))), F.lit(UNKNOWN))

    return df.withColumns(
        {
            "event_type": text("event_type"),
            "device_type": text("device_type"),
            "duration_seconds": F.coalesce(F.col("duration_seconds"), F.lit(0.0)),
            "value": F.coalesce(F.col("value"), F.lit(0.0)),
        }
    )


def keep_valid(df: DataFrame) -> DataFrame:
    """Rows with a real user (not NULL, not the text 'NULL') and an event time."""
    user = F.col("user_id")
    return df.filter(user.isNotNull() & (user != "NULL") & F.col("event_time").isNotNull())


def enrich(df: DataFrame, run_date) -> DataFrame:
    """``processing_date, event_category, hour_of_day, is_mobile``."""
    return df.withColumns(
        {
            "processing_date": F.date_format(F.lit(run_date).cast("date"), "yyyy-MM-dd"),
            "event_category": category("event_type"),
            "hour_of_day": tm.utc_hour(F.col("event_time")),
            "is_mobile": (F.coalesce(F.col("device_type") == "mobile", F.lit(False))).cast("int"),
        }
    )
