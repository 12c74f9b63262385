"""Repair of the gold table after late readings."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import layers as L
from sensorlake.plans import jobs
from sensorlake.sources.tables import new_workspace, read_table
from sensorlake.streaming import jobs as stream_jobs
from sensorlake.streaming import late_data as LD

READING = "device_id string, event_time_ts timestamp, temperature double, vibration double, pressure double, risk_score double, arrival_ts timestamp"
START = dt.datetime(2026, 2, 1, 23, 50)


def near(row):
    return tuple(round(v, 7) if isinstance(v, float) else v for v in row)


def made_up_readings(spark):
    """(event minute, arrival minute, temperature); the reading of minute 2 comes after its windows are finished."""
    readings = [(0, 0, 20.0), (1, 0, 22.0), (40, 10, 20.0), (2, 20, 60.0), (30, 20, 99.0), (41, 20, 21.0), (90, 30, 20.0)]
    rows = [("a", START + dt.timedelta(minutes=e), t, 1.0, 1.0, 0.1, START + dt.timedelta(minutes=a)) for e, a, t in readings]
    return spark.createDataFrame(rows, READING)


def test_repaired_windows_equal_those_of_all_readings(spark):
    root, readings = new_workspace(spark, "test-repair"), made_up_readings(spark)
    LD.write_gold(LD.refreshed_gold(readings), f"{root}/gold")
    before = LD.read_gold(spark, f"{root}/gold").collect()
    repaired = LD.repair_late_windows(spark, f"{root}/gold", readings).collect()
    # The late reading was missing in four windows that had others, and was the only one of a fifth.
    assert sorted((int((r.window_end - START).total_seconds() // 60), r.action) for r in repaired) == [
        *((m, "replaced") for m in (3, 4, 5, 6)), (7, "inserted")]
    assert [r.temp_avg_5m for r in before if r.window_end == START + dt.timedelta(minutes=5)] == [21.0]
    complete = L.device_window_features(readings).filter(F.col("window_end") <= START + dt.timedelta(minutes=80)).collect()
    after = LD.read_gold(spark, f"{root}/gold").collect()
    assert sorted(map(repr, map(near, after))) == sorted(map(repr, map(near, complete))) and len(after) == len(before) + 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repair_of_the_stored_records(spark, data_root, folder):
    data, root = os.path.join(data_root, folder), new_workspace(spark, "test-repair")
    repaired = {(r.device_id, r.window_start): near(r[:-1]) for r in stream_jobs.repair_late_windows_job(spark, data, root=root).collect()}
    late = stream_jobs.stream_late_data_job(spark, data).collect()
    assert {(r.device_id, r.window_start) for r in late} == set(repaired) and len(late) == len(repaired)
    newest = spark.read.parquet(f"{root}/readings").agg(F.max("event_time_ts")).first()[0]
    complete = jobs.device_metrics_job(spark, data).filter(F.col("window_end") <= newest - dt.timedelta(minutes=10)).collect()
    gold = LD.read_gold(spark, f"{root}/gold").collect()
    assert sorted(map(repr, map(near, gold))) == sorted(map(repr, map(near, complete)))
    stored = {r.device_id + str(r.window_start): near(r) for r in complete}
    assert all(repr(stored[key[0] + str(key[1])]) == repr(row) for key, row in repaired.items())

    again = stream_jobs.repair_late_windows_job(spark, data, root=root)
    assert {r.action for r in again.select("action").distinct().collect()} <= {"replaced"}
    assert sorted(map(repr, LD.read_gold(spark, f"{root}/gold").collect())) == sorted(map(repr, gold))


def test_repair_leaves_repeated_records_out(spark, data_root):
    data, root = os.path.join(data_root, "sf0.001"), new_workspace(spark, "test-repeats")
    records = read_table(spark, data, "enriched_events")
    firsts = {}
    for row in sorted(records.select("record_id", "record_value").collect()):
        firsts.setdefault(bytes(row.record_value), row.record_id)
    kept = records.filter(F.col("record_id").isin(list(firsts.values())))
    expected = sorted(repr(near(r)) for r in L.device_window_features(L.silver_clean(L.bronze_events(kept))).collect())
    repaired = stream_jobs.repair_repeated_readings_job(spark, data, root=root).collect()
    gold = sorted(map(repr, LD.read_gold(spark, f"{root}/gold").collect()))
    assert repaired and all(r.repeats > 0 for r in repaired)
    assert sorted(repr(near(r)) for r in LD.read_gold(spark, f"{root}/gold").collect()) == expected
    stream_jobs.repair_repeated_readings_job(spark, data, root=root)
    assert sorted(map(repr, LD.read_gold(spark, f"{root}/gold").collect())) == gold
