"""Time expressions that do not depend on the session time zone.

Log times are wall-clock UTC.  Spark renders ``hour()``/``to_date()`` in the
session zone, so these helpers first convert an instant to its UTC wall time
(``TIMESTAMP_NTZ``); parsing builds instants with an explicit ``'UTC'`` zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations as written in syslog lines, January first.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def utc_wall(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as ``TIMESTAMP_NTZ``."""
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def utc_hour(ts: Column) -> Column:
    return F.hour(utc_wall(ts))


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86_400).cast("int"))


def utc_weekday_monday0(ts: Column) -> Column:
    """Day of week with Monday = 0 .. Sunday = 6."""
    return F.weekday(utc_wall(ts))


def utc_dayofweek_sunday1(ts: Column) -> Column:
    """Day of week with Sunday = 1 .. Saturday = 7."""
    return F.dayofweek(utc_wall(ts))


def parse_hms(time_text: Column):
    """(hour, minute, second) ints of an exact ``HH:mm:ss`` text, else NULLs."""
    ok = F.coalesce(time_text.rlike(r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\z"), F.lit(False))
    h = F.when(ok, F.substring(time_text, 1, 2).try_cast("int"))
    m = F.when(ok, F.substring(time_text, 4, 2).try_cast("int"))
    s = F.when(ok, F.substring(time_text, 7, 2).try_cast("int"))
    real = ok & h.between(0, 23) & m.between(0, 59) & s.between(0, 59)
    return (F.when(real, h), F.when(real, m), F.when(real, s))


def parse_ymd(date_text: Column):
    """(year, month, day) ints of an exact, real ``yyyy-MM-dd`` text, else NULLs."""
    ok = F.coalesce(date_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.lit(False))
    y = F.substring(date_text, 1, 4).try_cast("int")
    mo = F.substring(date_text, 6, 2).try_cast("int")
    d = F.substring(date_text, 9, 2).try_cast("int")
    real = ok & real_date(y, mo, d).isNotNull()
    return (F.when(real, y), F.when(real, mo), F.when(real, d))


def real_date(year: Column, month: Column, day: Column) -> Column:
    """The date of the given parts, NULL when they name no real day."""
    zero = F.lit(0)
    return F.to_date(F.try_make_timestamp_ntz(year, month, day, zero, zero, zero))


def syslog_instant(month_name: Column, day_text: Column, time_text: Column, year: int) -> Column:
    """UTC instant of a syslog ``Mon DD HH:mm:ss`` stamp in ``year``; NULL when not real.

    The month must be an exact (case-sensitive) abbreviation, the day exactly
    two digits after padding and the time exactly ``HH:mm:ss``; impossible
    dates and times ('Nov 31', '99:99:99', second 60) give NULL.  The stamp is
    read with one strict pattern and an explicit UTC offset.
    """
    day = F.when(F.length(day_text) == 1, F.lpad(day_text, 2, "0")).otherwise(day_text)
    stamp = F.concat_ws(" ", F.lit(str(year)), month_name, day, time_text, F.lit("+0000"))
    parsed = F.try_to_timestamp(stamp, F.lit("yyyy MMM dd HH:mm:ss Z"))
    return F.when(month_name.isin(MONTHS), parsed)


def iso_instant(text: Column, with_millis: bool = False) -> Column:
    """UTC instant of ``yyyy-MM-dd HH:mm:ss`` (optionally ``.SSS``); NULL otherwise."""
    if with_millis:
        pattern = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"
    else:
        pattern = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
    # The cast reads only real dates and times; named parts would each repeat the work on ``text``.
    return F.when(text.rlike(pattern), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def utc_datetime(text: str) -> datetime:
    """``yyyy-MM-dd HH:mm[:ss]`` text as an aware UTC ``datetime``."""
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
    return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)


def utc_literal(text: str) -> Column:
    """A UTC instant literal from ``yyyy-MM-dd HH:mm[:ss]`` text."""
    return F.lit(utc_datetime(text)).cast("timestamp")
