"""Pipe-delimited web application log lines.

``yyyy-MM-dd HH:mm:ss.SSS | LEVEL | user | session | event_type | method |
endpoint | status | {n}ms | {x}s | ${v} | high_value | device | browser | os | ip``

Malformed lines keep their row: missing fields are NULL and numbers that do
not read cleanly become NULL (``try_cast`` after a shape check, so ANSI mode
never raises).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglake.functions import times as tm

SEPARATOR = r" \| "
FIELDS = [
    "event_timestamp", "log_level", "user_id", "session_id", "event_type", "http_method", "endpoint",
    "status_code", "response_time_ms", "duration_seconds", "transaction_value", "is_high_value",
    "device", "browser", "os", "ip_address",
]
# Event types that count as high-value when above the threshold.
HIGH_VALUE_TYPES = ["purchase", "checkout"]
HIGH_VALUE_THRESHOLD = 100.0

_INT = r"^-?[0-9]+$"
_DOUBLE = r"^-?[0-9]+(\.[0-9]+)?$"


def _int(col: Column) -> Column:
    return F.when(col.rlike(_INT), col.try_cast("int"))


def _double(col: Column) -> Column:
    return F.when(col.rlike(_DOUBLE), col.try_cast("double"))


def parse_app_log(df: DataFrame, value: str = "value") -> DataFrame:
    """The 16 typed fields of each line (extra fields ignored); a line is split once."""
    df = df.withColumn("_parts", F.split(F.col(value), SEPARATOR))

    def field(i: int) -> Column:
        return F.trim(F.get("_parts", i - 1))

    typed = {
        "event_timestamp": tm.iso_instant(field(1), with_millis=True),
        "log_level": field(2),
        "user_id": field(3),
        "session_id": field(4),
        "event_type": field(5),
        "http_method": field(6),
        "endpoint": field(7),
        "status_code": _int(field(8)),
        "response_time_ms": _int(F.replace(field(9), F.lit("ms"), F.lit(""))),
        "duration_seconds": _double(F.replace(field(10), F.lit("s"), F.lit(""))),
        "transaction_value": _double(F.replace(field(11), F.lit("$"), F.lit(""))),
        "is_high_value": _int(field(12)),
        "device": field(13),
        "browser": field(14),
        "os": field(15),
        "ip_address": field(16),
    }
    return df.withColumns(typed).drop("_parts")


def flag_high_value(df: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD,
                    event_type: str = "event_type", value: str = "transaction_value") -> DataFrame:
    """``high_value_flag``: a purchase or checkout strictly above ``threshold``."""
    hit = F.col(event_type).isin(HIGH_VALUE_TYPES) & (F.col(value) > F.lit(threshold))
    return df.withColumn("high_value_flag", F.coalesce(hit, F.lit(False)).cast("int"))


def partition_date(df: DataFrame, ts: str = "event_timestamp") -> DataFrame:
    """``partition_date``: the UTC date of the event time."""
    return df.withColumn("partition_date", tm.utc_date(F.col(ts)))
