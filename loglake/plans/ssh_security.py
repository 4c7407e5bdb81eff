"""Security reports over gold SSH events: who fails to log in, from where, and when.

All reports work on :func:`loglake.plans.ssh.security_rows` (gold rows with a
real event time and a source address).  A single address may produce a large
share of all lines (a brute-force source), so no report orders or collects all
rows of one address in one task: counts use partial aggregation, and
sessionisation splits each address's timeline into fixed chunks that are
stitched back together from per-chunk summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglake.functions import times as tm
from loglake.functions.ordering import passed_before
from loglake.plans.ssh import security_rows
from loglake.workspace import checkpointed

INVALID_USER_LINE_EVENTS = ["E10", "E12", "E13"]
# Method and user of a successful login.
ACCEPTED_LOGIN = r"^Accepted (password|publickey) for ([^ ]*)"


def suspicious_sources_of(rows: DataFrame, k: int = 20) -> DataFrame:
    failed = F.col("is_failed")
    per_ip = rows.groupBy("source_ip").agg(
        F.count_if(failed).alias("failures"),
        F.count_distinct(F.when(failed, F.col("Component"))).alias("hosts"),
        F.count_if(F.col("EventId").isin(INVALID_USER_LINE_EVENTS)).alias("invalid_user_lines"),
        F.min(F.when(failed, F.col("event_time"))).alias("first_seen"),
        F.max(F.when(failed, F.col("event_time"))).alias("last_seen"),
    ).filter(F.col("failures") > 0)
    top = per_ip.orderBy(F.col("failures").desc(), F.col("source_ip").asc()).limit(k)
    # The ranking window sees only the k rows kept by the top-k above.
    rank = F.row_number().over(Window.orderBy(F.col("failures").desc(), F.col("source_ip").asc()))
    return top.select(rank.cast("int").alias("rank"), "source_ip", "failures", "hosts",
                      "invalid_user_lines", "first_seen", "last_seen")


def suspicious_sources(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` addresses with most failed logins, with hosts, invalid-user lines and time span."""
    return suspicious_sources_of(security_rows(spark, root), k)


def accepted_login_audit_of(rows: DataFrame) -> DataFrame:
    accepted = rows.filter(F.col("Content").rlike(ACCEPTED_LOGIN)).withColumns(
        {
            "method": F.regexp_extract("Content", ACCEPTED_LOGIN, 1),
            "user": F.regexp_extract("Content", ACCEPTED_LOGIN, 2),
            "day": tm.utc_date(F.col("event_time")),
        }
    )
    return accepted.groupBy("user", "Component", "day", "method").agg(
        F.count(F.lit(1)).alias("logins"),
        F.count_distinct("source_ip").alias("sources"),
        F.min("event_time").alias("first_login"),
        F.max("event_time").alias("last_login"),
    )


def accepted_login_audit(spark: SparkSession, root: str) -> DataFrame:
    """Successful logins per user, host, day and method with distinct sources."""
    return accepted_login_audit_of(security_rows(spark, root))


def approx_distinct_sources(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """Lines and an HyperLogLog++ estimate of distinct sources per host and day."""
    rows = security_rows(spark, root).withColumn("day", tm.utc_date(F.col("event_time")))
    return rows.groupBy("Component", "day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("source_ip", rsd).alias("approx_sources"),
    )


def sessions_of(rows: DataFrame, gap_seconds: int = 1800, key: str = "source_ip", ts: str = "event_time") -> DataFrame:
    """Gap-based sessions per ``key``: a new session starts after more than ``gap`` of silence.

    Each key's timeline is cut into chunks one gap long.  Two lines of the same
    chunk are less than a gap apart, so a chunk never holds a session break:
    chunks are plain aggregates (partial aggregation absorbs any hot key).  A
    chunk continues the session of the previous non-empty chunk when the
    silence between them is at most ``gap``; that stitch orders one summary
    row per (key, chunk), bounded by the time span, never by the row count.
    """
    gap_us = gap_seconds * 1_000_000
    t_us = F.unix_micros(F.col(ts))
    base = rows.select(
        F.col(key).alias("k"), t_us.alias("t_us"), F.floor(t_us / F.lit(gap_us)).alias("chunk"),
        "Component", "is_failed",
    )
    # One row per (key, chunk, host); every later step reads this aggregate,
    # written once to the checkpoint folder.
    per_host = base.groupBy("k", "chunk", "Component").agg(
        F.min("t_us").alias("first_t"),
        F.max("t_us").alias("last_t"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("is_failed")).alias("failures"),
    )
    per_host = checkpointed(per_host)
    chunks = per_host.groupBy("k", "chunk").agg(
        F.min("first_t").alias("first_t"),
        F.max("last_t").alias("last_t"),
        F.sum("lines").alias("lines"),
        F.sum("failures").alias("failures"),
    )
    w = Window.partitionBy("k").orderBy("chunk")
    prev_last = F.lag("last_t").over(w)
    starts = prev_last.isNull() | ((F.col("first_t") - prev_last) > gap_us)
    opened = chunks.withColumn("_start", F.when(starts, F.col("first_t")))
    mapped = opened.withColumn(
        "session_us", F.last("_start", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    sessions = mapped.groupBy("k", "session_us").agg(
        F.max("last_t").alias("end_us"),
        F.sum("lines").alias("lines"),
        F.sum("failures").alias("failures"),
    )
    hosts = (
        per_host.select("k", "chunk", "Component")
        .join(mapped.select("k", "chunk", "session_us"), ["k", "chunk"])
        .groupBy("k", "session_us")
        .agg(F.count_distinct("Component").alias("hosts"))
    )
    out = sessions.join(hosts, ["k", "session_us"], "left")
    return out.select(
        F.col("k").alias(key),
        F.timestamp_micros("session_us").alias("session_start"),
        F.timestamp_micros(F.col("end_us") + F.lit(gap_us)).alias("session_end"),
        F.col("lines").cast("long").alias("lines"),
        F.col("failures").cast("long").alias("failures"),
        F.coalesce(F.col("hosts"), F.lit(0)).cast("long").alias("hosts"),
    )


def source_activity_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Each source address's activity cut into sessions at 30 minutes of silence."""
    return sessions_of(security_rows(spark, root), gap_seconds=gap_minutes * 60)


def brute_force_campaigns(spark: SparkSession, root: str, gap_minutes: int = 30, min_failures: int = 10) -> DataFrame:
    """Failed-login campaigns: per source address, runs of failed logins with no silence above ``gap``.

    Sessions are built over failed logins only and kept when they hold at
    least ``min_failures`` attempts.
    """
    failed = security_rows(spark, root).filter(F.col("is_failed"))
    sessions = sessions_of(failed, gap_seconds=gap_minutes * 60)
    last = F.col("session_end") - F.make_dt_interval(mins=F.lit(gap_minutes))
    return sessions.filter(F.col("failures") >= min_failures).select(
        "source_ip", F.col("session_start").alias("campaign_start"), last.alias("campaign_end"), "failures", "hosts",
    )


def breakins_of(rows: DataFrame, min_failures: int = 5) -> DataFrame:
    """Accepted logins that ended a run of at least ``min_failures`` failed ones from the same address.

    A run is cut by the address's successful logins alone, however long it
    takes.  Failed logins are counted for each run and host first, so a busy
    address sends few rows on.
    """
    accepted = F.col("Content").rlike(ACCEPTED_LOGIN)
    logins = rows.filter(F.col("is_failed") | accepted).select(
        "source_file", F.col("line_no").alias("LineId"), "event_time", "source_ip", "Component", "is_failed",
        F.when(accepted, F.regexp_extract("Content", ACCEPTED_LOGIN, 2)).alias("user"),
        F.when(accepted, F.regexp_extract("Content", ACCEPTED_LOGIN, 1)).alias("method"))
    logins = passed_before(logins, "source_ip", ["event_time", "source_file", "LineId"], F.col("method").isNotNull(), "run")
    hosts = logins.filter("is_failed").groupBy("source_ip", "run", "Component").agg(
        F.count(F.lit(1)).alias("failures"), F.min("event_time").alias("first_failure"))
    runs = hosts.groupBy("source_ip", "run").agg(
        F.sum("failures").alias("failures"), F.count("Component").alias("hosts"), F.min("first_failure").alias("first_failure"))
    successes = logins.filter(F.col("method").isNotNull())
    return successes.join(runs.filter(F.col("failures") >= min_failures), ["source_ip", "run"]).select(
        "source_file", "LineId", "event_time", "source_ip", "Component", "user", "method", "failures", "hosts", "first_failure")


def breakin_candidates(spark: SparkSession, root: str, min_failures: int = 5) -> DataFrame:
    """Successful logins right after a run of failed ones from the same address: attacks that may have worked."""
    return breakins_of(security_rows(spark, root), min_failures)
