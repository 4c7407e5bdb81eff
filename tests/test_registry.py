"""Training-run registry: appending runs and finding the latest finished one (runs made up for the test)."""

from __future__ import annotations

from datetime import datetime, timezone

from loglake.ml import registry


def test_latest_finished_run_per_model(spark, tmp_path):
    path = str(tmp_path / "runs")
    t = datetime(2024, 12, 1, tzinfo=timezone.utc)
    a = registry.record_run(spark, path, "forest", {"contamination": 0.1}, {"anomaly_rate": 0.09}, "/m/a", ["x"],
                            started_at=t)
    b = registry.record_run(spark, path, "forest", {"contamination": 0.05}, {"anomaly_rate": 0.05}, "/m/b", ["x"],
                            started_at=t.replace(hour=1))
    registry.record_run(spark, path, "forest", {}, None, None, ["x"], status="RUNNING",
                        started_at=t.replace(hour=2))
    registry.record_run(spark, path, "logreg", {"reg_param": 0.01}, {"auc": 0.9}, "/m/c", ["y"], status="FAILED",
                        started_at=t)
    rows = {r.model_name: r for r in registry.latest_training_runs_of(registry.read_runs(spark, path)).collect()}
    assert set(rows) == {"forest"}
    assert rows["forest"].run_id == b and rows["forest"].model_path == "/m/b"
    assert rows["forest"].contamination == 0.05 and rows["forest"].anomaly_rate == 0.05
    assert registry.latest_model_path(spark, path, "forest") == "/m/b"
    assert a != b
