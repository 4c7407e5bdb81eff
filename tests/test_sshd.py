"""SSH line parsing, event rules, masks and quality checks on hand-written lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loglake.functions import times
from loglake.operators import sshd

# The log lines below are made up for the tests; addresses are documentation ranges.


def _refined(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    return {r["i"]: r for r in sshd.display_datetime(sshd.refine(df)).collect()}


def test_worked_example(spark):
    row = _refined(spark, ["Dec 10 06:55:46 LabSZ sshd[24200]: Invalid user webmaster from 173.234.31.186"])[0]
    assert (row.Date, row.Day, row.Time, row.Component, row.Pid) == ("Dec", "10", "06:55:46", "LabSZ", "24200")
    assert row.Content == "Invalid user webmaster from 173.234.31.186"
    assert row.EventId == "E13"
    assert row.EventTemplate == "Invalid user <*> from <*>"
    assert row.overall_quality == "PASS"
    assert row.datetime == "10-Dec-2024 : 06:55:46"


MESSAGES = [
    ("reverse mapping checking getaddrinfo for h1.example.net [10.0.0.1] failed", "E27",
     "reverse mapping checking getaddrinfo for <*> [<*>] failed"),
    ("Invalid user web-1 from 10.0.0.1", "E13", "Invalid user <*>-1 from <*>"),
    ("input_userauth_request: invalid user u1 [preauth]", "E12", "input_userauth_request: invalid user <*> [preauth]"),
    ("check pass; user unknown", "E21", "check pass; user <*>"),
    ("authentication failure; uid=0 euid=0 rhost=10.0.0.1 user=root", "E19",
     "authentication failure; uid=<*> euid=<*> rhost=<*> user=root"),
    ("Failed password for invalid user u1 from 10.0.0.1 port 4022 ssh2", "E10",
     "Failed password for invalid user <*> from <*> port <*> ssh2"),
    ("Connection closed by 10.0.0.1 [preauth]", "E2", "Connection closed by <*> [preauth]"),
    ("Received disconnect from 10.0.0.1: 11: Bye Bye", "E24", "Received disconnect from <*>: <*>: Bye Bye"),
    ("Failed password for root from 10.0.0.1 port 4022 ssh2", "E9", "Failed password for root from <*> port <*> ssh2"),
    ("Accepted password for deploy from 10.0.0.1 port 4022 ssh2", "E18",
     "Accepted password for deploy from <*> port <*> ssh2"),
    ("pam_unix(sshd:session): session opened for user u1 by (uid=0)", "E7",
     "pam_unix(sshd:session): session opened for user <*> by (uid=<*>)"),
    ("pam_unix(sshd:session): session closed for user u1", "E8", "pam_unix(sshd:session): session closed for user <*>"),
    ("Disconnected from 10.0.0.1 port 4022", "E0", "Disconnected from <*> port <*>"),
    ("Received disconnect from 10.0.0.1: 2: Too many authentication failures", "E19",
     "Received disconnect from <*>: <*>: Too many authentication failures"),
    ("Invalid user  from 10.0.0.1", "E13", "Invalid user <*> <*>"),
]


@pytest.mark.parametrize("message,event,template", MESSAGES)
def test_rules_and_masks(spark, message, event, template):
    row = _refined(spark, [f"Dec 10 06:55:46 h sshd[1]: {message}"])[0]
    assert row.EventId == event
    assert row.EventTemplate == template


AWKWARD = [
    ("Dec  1 06:55:46 h sshd[1]: x", "PASS", "01"),
    ("dec 10 06:55:46 h sshd[1]: x", "FAIL", "10"),
    ("Dec 10 6:55:46 h sshd[1]: x", "FAIL", "10"),
    ("Dec 10 06:55:46 h cron[1]: x", "FAIL", "10"),
    ("Dec 10 06:55:46 h sshd[1]:", "FAIL", "10"),
    ("Dec 10 06:55:46 h sshd[1]: ", "FAIL", "10"),
    ("Feb 30 99:99:99 h sshd[1]: x", "PASS", "30"),
    ("junk", "FAIL", None),
    ("", "FAIL", None),
    (None, "FAIL", None),
    ("   \t  ", "FAIL", None),
    ("Nov  5 10:00:00 host-é sshd[7]: Invalid user Админ from 192.0.2.1", "PASS", "05"),
]


@pytest.mark.parametrize("line,verdict,day", AWKWARD)
def test_awkward_lines_never_raise(spark, line, verdict, day):
    row = _refined(spark, [line])[0]
    assert row.overall_quality == verdict
    assert row.Day == day


def test_other_daemon_has_no_pid_or_content(spark):
    row = _refined(spark, ["Dec 10 06:55:46 h cron[1]: x"])[0]
    assert row.Pid is None and row.Content is None and row.EventId == "E0"


def test_impossible_date_has_no_event_time(spark):
    df = spark.createDataFrame([("Feb", "30", "99:99:99"), ("Nov", "31", "10:00:00"), ("Dec", "01", "23:59:60"),
                                ("Dec", "01", "23:59:59")], "Date string, Day string, Time string")
    times = [r.event_time for r in sshd.event_time(df).collect()]
    assert times[:3] == [None, None, None]
    assert times[3] is not None


def test_security_fields(spark):
    df = spark.createDataFrame([("Failed password for root from 203.0.113.77 port 22 ssh2", "E9"),
                                ("no address here", "E0")], "Content string, EventId string")
    rows = sshd.security_fields(df).collect()
    assert rows[0].source_ip == "203.0.113.77" and rows[0].is_failed
    assert rows[1].source_ip is None and not rows[1].is_failed


def test_parse_is_partition_independent(spark):
    lines = [f"Dec {d:2d} 0{d % 10}:00:00 h{d} sshd[{d}]: Failed password for root from 10.0.0.{d} port 1 ssh2"
             for d in range(1, 29)]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    one = sorted(map(tuple, sshd.refine(df.coalesce(1)).collect()))
    many = sorted(map(tuple, sshd.refine(df.repartition(7)).collect()))
    assert one == many
    assert df.select(F.count(F.lit(1))).first()[0] == 28


def test_word_edges_and_time_ends_are_exact(spark):
    row = spark.createDataFrame([("é10.0.0.1 port 22", "10:00:00\u0085")], "Content string, Time string")
    row = sshd.mask_templates(row).withColumns({c: F.lit("x") for c in ("Date", "Day", "Pid")})
    out = sshd.quality_checks(row).first()
    assert out["EventTemplate"] == "é<*> port <*>"
    assert out["quality_time_format"] == "FAIL"


def test_utc_hour_across_a_clock_change(spark):
    stamps = spark.createDataFrame([("2024-11-03T05:30:00Z",), ("2024-11-03T06:30:00Z",)], "t string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        hours = [r[0] for r in stamps.select(times.utc_hour(F.col("t").cast("timestamp"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert hours == [5, 6]
