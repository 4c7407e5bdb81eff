"""Physical plans: no Python in the ETL path, pruned scans, broadcasts only where checked."""

from __future__ import annotations

import os

from loglake.plans import app, ssh, ssh_security


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ssh_etl_runs_without_python(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    for df in (ssh.gold_rows(spark, root), ssh.event_distribution(spark, root),
               ssh_security.suspicious_sources(spark, root), app.parse_app_lines(spark, root)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    plan = _plan(ssh.increment_summary(spark, root))
    assert "ReadSchema: struct<source_file:string,line_no:bigint,landed_at:timestamp>" in plan


def test_partition_pruning_on_date_table(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    root = os.path.join(data_root, "sf0.01")
    path = str(tmp_path / "bronze")
    bronze, _ = app.load_bronze(spark, ssh.read_lines(spark, root, app.TABLE), path)
    one_day = app.read_by_date(spark, path).filter(F.col("partition_date") == F.lit("2024-12-01").cast("date"))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(partition_date" in plan
    assert one_day.count() == bronze.filter(F.col("partition_date") == F.lit("2024-12-01").cast("date")).count()


def test_collapse_is_one_shuffle_on_the_line_key(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    plan = _plan(ssh.gold_rows(spark, root))
    assert plan.count("Exchange hashpartitioning(source_file") == 1
    assert "SinglePartition" not in plan


def test_sessions_order_no_lines_per_address(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    rows = ssh.security_rows(spark, root)
    plan = _plan(ssh_security.sessions_of(rows))
    # The windows read the checkpointed per-chunk aggregate, never the scanned lines.
    assert "Window" in plan and "FileScan" not in plan
    assert "SinglePartition" not in plan
