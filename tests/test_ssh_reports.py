"""Break-ins, file lineage, first and last lines and text files, on hand-worked rows."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from loglake.functions.ordering import passed_before
from loglake.plans import ssh, ssh_security
from loglake.sources.lines import first_and_last, lines_of_texts
from loglake.sources.tables import LINE_SCHEMA

# Made-up logins from documentation address ranges: F fails, A is accepted.
LOGIN = {"F": "Failed password for {user} from {ip} port 22 ssh2", "A": "Accepted publickey for {user} from {ip} port 22 ssh2"}


def utc(*a):
    return datetime(*a, tzinfo=timezone.utc)


def logins(spark, marks, ip="203.0.113.7"):
    rows = [(f"f{k % 2}", k, datetime(2024, 12, 1, 0, 0, k // 2, tzinfo=timezone.utc), ip, f"h{k % 3}", m == "F", LOGIN[m].format(user=f"u{k}", ip=ip))
            for k, m in enumerate(marks)]
    return spark.createDataFrame(rows, "source_file string, line_no long, event_time timestamp, source_ip string, Component string, is_failed boolean, Content string")


def test_breakins_take_only_failures_since_the_last_success(spark):
    rows = logins(spark, "FFFFFAFFAFFFFFFAA").unionByName(logins(spark, "FFFF", "198.51.100.2")).repartition(5)
    got = sorted(tuple(r) for r in ssh_security.breakins_of(rows, 5).collect())
    start = datetime(2024, 12, 1)
    assert [(r[1], r[4], r[5], r[6], r[7], r[8], r[9].replace(tzinfo=None) - start) for r in got] == [
        (5, "h2", "u5", "publickey", 5, 3, start - start),
        (15, "h0", "u15", "publickey", 6, 3, datetime(2024, 12, 1, 0, 0, 4) - start),
    ]
    assert len(ssh_security.breakins_of(rows, 2).collect()) == 3


def test_marks_passed_before_over_many_parts(spark):
    rows = [("busy" if k % 10 else "calm", k, k % 7 == 0) for k in range(3000)]
    df = spark.createDataFrame(rows, "key string, at long, marked boolean").repartition(6)
    got = {(r["key"], r["at"]): r["n"] for r in passed_before(df, "key", ["at"], F.col("marked"), "n").collect()}
    seen = {"busy": 0, "calm": 0}
    for key, at, marked in rows:
        assert got[key, at] == seen[key]
        seen[key] += marked


def test_file_lineage(spark):
    good = "Dec 10 06:55:46 h1 sshd[1]: Connection closed by 192.0.2.1"
    rows = [("a", 1, good, utc(2024, 12, 11)), ("a", 1, "changed later", utc(2024, 12, 12)), ("a", 2, "", utc(2024, 12, 11)),
            ("a", 3, good.replace("Dec", "dec"), utc(2024, 12, 11)), ("a", 3, good.replace("Dec", "dec"), utc(2024, 12, 11)), ("b", 9, "junk", utc(2024, 12, 11))]
    got = {r[0]: tuple(r)[1:] for r in ssh.file_lineage_of(spark.createDataFrame(rows, LINE_SCHEMA)).collect()}
    assert got == {"a": (5, 2, 3, 2, 1, 1, 1, 2, 1), "b": (1, 0, 1, 1, 1, 1, 1, 1, 0)}


@pytest.mark.parametrize("n", [0, 2, 4, 9])
def test_first_and_last(spark, n):
    keys = [("b", 2), ("a", 10), ("é", 1), ("a", 9), ("Z", 1)]
    want = sorted(keys, key=lambda k: (k[0].encode(), k[1]))
    df = spark.createDataFrame([(*k, None) for k in keys], "source_file string, LineId long, note string").repartition(3)
    got = sorted(tuple(r)[:4] for r in first_and_last(df, n).collect())
    size = min(n, 5)
    assert got == [("first", k + 1, *want[k]) for k in range(size)] + [("last", k + 1, *want[5 - size + k]) for k in range(size)]


def test_lines_of_texts(spark):
    texts = {"a": "a\r\n\r\nb", "b": "", "c": "\n", "d": "x\ry\n\n", "e": "form\ffeed\vtab same\x85line\r\n", "f": None}
    files = spark.createDataFrame([(k, v, utc(2024, 12, 1)) for k, v in texts.items()], "source_file string, content string, landed_at timestamp")
    got = sorted(tuple(r)[:3] for r in lines_of_texts(files).collect())
    assert got == [("a", 1, "a"), ("a", 2, ""), ("a", 3, "b"), ("c", 1, ""), ("d", 1, "x"), ("d", 2, "y"), ("d", 3, ""),
                   ("e", 1, "form\ffeed\vtab same\x85line")]


def test_first_append_creates_the_table_and_a_repeat_adds_nothing(spark, tmp_path):
    folder = tmp_path / "files" / "source_file=007"
    folder.mkdir(parents=True)
    (folder / "part.txt").write_text("one\n\nthree")
    path = str(tmp_path / "bronze")
    for _ in range(2):
        bronze = ssh.load_bronze_from_text(spark, str(tmp_path / "files"), path, mode="append")
        assert sorted((r.source_file, r.LineId, r.raw_log) for r in bronze.collect()) == [("007", 1, "one"), ("007", 2, ""), ("007", 3, "three")]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        ssh.load_bronze_from_text(spark, str(tmp_path / "nowhere"), path)
