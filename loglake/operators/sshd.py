"""OpenSSH auth-log operators: parse, classify, mask, check and curate.

Each function takes and returns a DataFrame and adds columns with Spark
built-ins only, so a chain of them compiles into one codegen stage and works
unchanged on a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglake.functions import text as tx
from loglake.functions import times as tm

# Event rules: case-sensitive substrings of the message, tested in this order;
# the first match names the event, anything else is E0.
EVENT_RULES = [
    ("reverse mapping checking", "E27"),
    ("Invalid user", "E13"),
    ("input_userauth_request: invalid user", "E12"),
    ("check pass; user unknown", "E21"),
    ("authentication failure", "E19"),
    ("Failed password for invalid user", "E10"),
    ("Connection closed by", "E2"),
    ("Received disconnect", "E24"),
    ("Failed password for", "E9"),
    ("Accepted password for", "E18"),
    ("pam_unix(sshd:session): session opened", "E7"),
    ("pam_unix(sshd:session): session closed", "E8"),
]
DEFAULT_EVENT = "E0"

# Template masks: (regex, replacement), applied in order, each to every match.
TEMPLATE_MASKS = [
    (r"(?<!\w)\d{1,3}(?:\.\d{1,3}){3}(?!\w)", "<*>"),
    (r"(?<!\w)port\s+\d+(?!\w)", "port <*>"),
    (r"(?<!\w)user\s+\w+", "user <*>"),
    (r"(?<!\w)uid=\d+", "uid=<*>"),
    (r"(?<!\w)euid=\d+", "euid=<*>"),
    (r"for\s+[\w.-]+\s+\[", "for <*> ["),
    (r"from\s+<\*>:\s+\d+:", "from <*>: <*>:"),
]

# Event ids behind each security flag of the anomaly features.
FAILED_LOGIN_EVENTS = ["E9", "E10"]
INVALID_USER_EVENTS = ["E12", "E13"]
BREAK_IN_EVENTS = ["E27"]
AUTH_FAILURE_EVENTS = ["E19", "E21"]

IPV4_PATTERN = r"(?<!\w)\d{1,3}(\.\d{1,3}){3}(?!\w)"

SILVER_COLUMNS = [
    "LineId", "source_file", "Date", "Day", "Time", "Component", "Pid", "Content",
    "EventId", "EventTemplate", "overall_quality", "ingestion_timestamp",
]
GOLD_COLUMNS = [
    "LineId", "source_file", "datetime", "Component", "Pid", "EventId", "EventTemplate", "Content",
]


def parse_sshd(df: DataFrame, value: str = "value") -> DataFrame:
    """Split ``Mon D HH:MM:SS host sshd[pid]: message`` into its fields; keeps every row.

    ``Date, Day, Time, Component`` are tokens 1-4 of the stripped line;
    ``Pid`` is the digits of the first ``sshd[digits]``; ``Content`` is the
    rest after the first ``sshd[digits]:`` and its white space.  Anything
    absent is NULL, never an error.
    """
    # Columns of their own, so that a line is stripped and split once, not for every field.
    df = df.withColumn("_line", tx.strip_ws(F.col(value)))
    df = df.withColumn("_tokens", F.when(F.col("_line") != "", F.split("_line", r"\s+", 5)))
    return df.withColumns(
        {
            "Date": tx.token(F.col("_tokens"), 0),
            "Day": tx.token(F.col("_tokens"), 1),
            "Time": tx.token(F.col("_tokens"), 2),
            "Component": tx.token(F.col("_tokens"), 3),
            "Pid": tx.extract_or_null(F.col("_line"), r"sshd\[(\d+)\]", 1),
            "Content": tx.extract_or_null(F.col("_line"), r"(?s)sshd\[\d+\]:\s*(.*)$", 1),
        }
    ).drop("_line", "_tokens")


def classify_events(df: DataFrame, rules=EVENT_RULES, content: str = "Content") -> DataFrame:
    """``EventId`` from the first matching substring rule, else ``E0``."""
    return df.withColumn("EventId", tx.first_substring_rule(F.col(content), rules, DEFAULT_EVENT))


def mask_templates(df: DataFrame, masks=TEMPLATE_MASKS, content: str = "Content") -> DataFrame:
    """``EventTemplate``: the message with addresses, ports, users and ids masked."""
    return df.withColumn("EventTemplate", tx.apply_masks(F.col(content), masks))


def _verdict(ok: Column) -> Column:
    return F.when(F.coalesce(ok, F.lit(False)), F.lit("PASS")).otherwise(F.lit("FAIL"))


def quality_checks(df: DataFrame) -> DataFrame:
    """The four silver checks, ``overall_quality``, then the two-digit ``Day``."""

    def filled(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c) != "")

    complete = filled("Date") & filled("Day") & filled("Time") & filled("Content")
    time_ok = F.col("Time").rlike(r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    pid_ok = F.col("Pid").rlike(r"^[0-9]+\z")
    month_ok = F.col("Date").isin(tm.MONTHS)
    out = df.withColumns(
        {
            "quality_completeness": _verdict(complete),
            "quality_time_format": _verdict(time_ok),
            "quality_pid_valid": _verdict(pid_ok),
            "quality_month_valid": _verdict(month_ok),
        }
    )
    overall = F.when(
        (F.col("quality_completeness") == "PASS")
        & (F.col("quality_time_format") == "PASS")
        & (F.col("quality_pid_valid") == "PASS")
        & (F.col("quality_month_valid") == "PASS"),
        F.lit("PASS"),
    ).otherwise(F.lit("FAIL"))
    return out.withColumn("overall_quality", overall).withColumn(
        "Day", F.when(F.length("Day") == 1, F.lpad("Day", 2, "0")).otherwise(F.col("Day"))
    )


def refine(df: DataFrame, value: str = "value") -> DataFrame:
    """Parse, classify, mask and check raw lines (every row kept)."""
    return df.transform(parse_sshd, value=value).transform(classify_events).transform(
        mask_templates
    ).transform(quality_checks)


def display_datetime(df: DataFrame, year: int = 2024) -> DataFrame:
    """Gold ``datetime``: ``Day-Date-year : Time`` built as text, e.g. ``10-Dec-2024 : 06:55:46``."""
    return df.withColumn(
        "datetime",
        F.concat(F.col("Day"), F.lit("-"), F.col("Date"), F.lit(f"-{year} : "), F.col("Time")),
    )


def event_time(df: DataFrame, year: int = 2024) -> DataFrame:
    """``event_time``: the syslog stamp as a UTC instant of ``year``; NULL when not real."""
    return df.withColumn("event_time", tm.syslog_instant(F.col("Date"), F.col("Day"), F.col("Time"), year))


def security_fields(df: DataFrame) -> DataFrame:
    """``source_ip`` (first IPv4 in the message) and ``is_failed`` (E9/E10)."""
    return df.withColumns(
        {
            "source_ip": tx.first_match(F.col("Content"), IPV4_PATTERN),
            "is_failed": F.col("EventId").isin(FAILED_LOGIN_EVENTS),
        }
    )


def security_flags(df: DataFrame) -> DataFrame:
    """0/1 flags of the anomaly features, from ``EventId``."""

    def flag(ids):
        return F.coalesce(F.col("EventId").isin(ids), F.lit(False)).cast("int")

    return df.withColumns(
        {
            "is_failed_login": flag(FAILED_LOGIN_EVENTS),
            "is_invalid_user": flag(INVALID_USER_EVENTS),
            "is_break_in_attempt": flag(BREAK_IN_EVENTS),
            "is_auth_failure": flag(AUTH_FAILURE_EVENTS),
        }
    )
