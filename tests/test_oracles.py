"""Library queries against their reference SQL, over the sf0.01 tables and the odd tables."""

from __future__ import annotations

import math
import os

import pytest

from compare import assert_same, duck
from loglake.plans import (
    app, app_sql, ssh, ssh_security, ssh_security_sql,
    
)
ORDERED = {"event_distribution", "single_csv_export", "risk_report", "load_history"}


def test_iqr_fences(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    df = app.response_time_outliers(spark, root, method="iqr")
    assert_same(df, duck(root), app_sql.RESPONSE_TIME_OUTLIERS_IQR)


def test_sessions_for_several_gaps(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    rows = ssh.security_rows(spark, root)
    for minutes in (1, 30, 240):
        df = ssh_security.sessions_of(rows, gap_seconds=minutes * 60)
        sql = ssh_security_sql.SOURCE_ACTIVITY_SESSIONS.replace("INTERVAL 30 MINUTE", f"INTERVAL {minutes} MINUTE")
        assert_same(df, duck(root), sql)


def test_approximate_distinct_sources_within_error(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    got = {(r.Component, r.day): (r.lines, r.approx_sources)
           for r in ssh_security.approx_distinct_sources(spark, root).collect()}
    exact = {(r[0], r[1]): (r[2], r[3])
             for r in duck(root).execute(ssh_security_sql.APPROX_DISTINCT_SOURCES_EXACT).fetchall()}
    assert got.keys() == exact.keys()
    within = sum(abs(got[k][1] - exact[k][1]) <= 0.1 * exact[k][1] for k in exact)
    assert all(got[k][0] == exact[k][0] for k in exact)
    assert within >= 0.95 * len(exact)


def test_approximate_percentiles_within_rank_error(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    con = duck(root)
    values = {}
    for path, ms in con.execute(app_sql.APP_CTE + """
            SELECT CASE WHEN position('?' IN endpoint) > 0 THEN substr(endpoint, 1, position('?' IN endpoint) - 1)
                        ELSE endpoint END, response_time_ms FROM parsed WHERE response_time_ms IS NOT NULL""").fetchall():
        values.setdefault(path, []).append(ms)
    for r in app.approx_response_percentiles(spark, root).collect():
        xs = sorted(values[r.endpoint_path])
        assert r.requests == len(xs)
        for p, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = max(1, math.ceil(p * len(xs)))
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(xs))
