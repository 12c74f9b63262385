"""Physical-plan properties: no Python in the row path, shuffles only where keys demand them."""

import os

import pytest
from sensorlake.operators import layers as L
from sensorlake.plans import dashboards as D
from sensorlake.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data(data_root):
    return os.path.join(data_root, "sf0.001")


def test_layers_shuffle_once_for_windows(spark, data):
    records = read_table(spark, data, "enriched_events")
    silver = L.silver_clean(L.bronze_events(records))
    assert "Exchange" not in physical(silver)
    gold = L.device_window_features(silver)
    plan = physical(gold)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Expand" in plan and plan.count("HashAggregate") == 2
    assert not any(node in plan for node in PYTHON_NODES)


def test_dashboard_scans_are_pruned_and_top_k_avoids_a_sort(spark, data):
    predictions = read_table(spark, data, "device_anomalies")
    plan = physical(D.top_risky_devices(predictions))
    assert "TakeOrderedAndProject" in plan and "PushedFilters: [IsNotNull(window_end), GreaterThanOrEqual(window_end" in plan
    assert "scored_at" not in plan.split("ReadSchema:")[1].split("\n")[0]
    plan = physical(D.anomaly_rate_hourly(predictions))
    assert "ReadSchema: struct<window_end:timestamp,is_anomaly:int>" in plan


def test_command_line_finds_batch_and_streaming_jobs():
    from sensorlake.__main__ import find_job

    assert find_job("device_metrics").__name__ == "device_metrics_job"
    assert find_job("refresh_layers").__name__ == "refresh_layers_job"
    with pytest.raises(SystemExit):
        find_job("no_such_job")
