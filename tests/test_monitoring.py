"""Incidents, device status and feature drift against brute force on rows made up for the tests."""

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from sensorlake.operators.layers import bronze_events, silver_clean
from sensorlake.plans import jobs
from sensorlake.plans import monitoring as W
from sensorlake.sources.tables import PREDICTIONS_SCHEMA, read_table

START = dt.datetime(2026, 2, 1, 23, 0)


def prediction(device, start, minutes=5, anomaly=1, score=0.5, risk=0.8):
    begin = START + dt.timedelta(minutes=start)
    return (device, begin, begin + dt.timedelta(minutes=minutes), 1.0, 1.0, 1.0, 1.0, risk, anomaly, score, START)


def plain_incidents(rows):
    """Merge every two groups with windows that overlap or touch until none do."""
    groups = [[row] for row in rows if row[8] == 1]
    merged = True
    while merged:
        merged = False
        for one in groups:
            for two in groups:
                if one is not two and any(a[0] == b[0] and a[1] <= b[2] and b[1] <= a[2] for a in one for b in two):
                    one += two
                    groups.remove(two)
                    merged = True
                    break
            if merged:
                break

    def rank(value):
        return (math.isnan(value), 0 if math.isnan(value) else value)

    found = []
    for group in groups:
        peak = min(group, key=lambda r: (not math.isnan(r[9]), 0 if math.isnan(r[9]) else -r[9], r[1]))
        found.append((group[0][0], min(r[1] for r in group), max(r[2] for r in group), len(group), peak[9], peak[1], max((r[7] for r in group), key=rank)))
    return sorted(found, key=repr)


def test_incidents_equal_brute_force(spark):
    rng = random.Random(3)
    rows = [prediction(rng.choice("ab"), rng.randrange(0, 4000, 3), rng.choice([3, 5, 5, 5, 40, 2000 if k == 7 else 5]), int(rng.random() < 0.8),
                       rng.choice([0.2, 0.5, 0.9, float("nan")]), rng.choice([0.1, 0.9])) for k in range(160)]
    found = W.anomaly_incidents(spark.createDataFrame(rows, PREDICTIONS_SCHEMA)).collect()
    assert sorted(repr(tuple(row)) for row in found) == [repr(row) for row in plain_incidents(rows)]


def test_touching_windows_join_across_midnight_and_gaps_split(spark):
    rows = [prediction("a", 50), prediction("a", 55), prediction("a", 60), prediction("a", 65, minutes=3000), prediction("a", 3066),
            prediction("a", 3072), prediction("a ", 50), prediction("b", 50), prediction("b", 54, anomaly=0), prediction("b", 56), prediction("b", 56)]
    found = W.anomaly_incidents(spark.createDataFrame(rows, PREDICTIONS_SCHEMA)).orderBy("device_id", "started_at").collect()
    assert [(r.device_id, r.window_count) for r in found] == [("a", 4), ("a", 1), ("a", 1), ("a ", 1), ("b", 1), ("b", 2)]
    assert found[0].peak_window_start == found[0].started_at


READING = "record_id long, device_id string, event_time_ts timestamp, temperature double, vibration double, pressure double, risk_score double"


def test_status_takes_the_last_reading_and_window(spark):
    def reading(record, device, minute, temperature):
        return record, device, START + dt.timedelta(minutes=minute), temperature, 0.0, 1.0, None

    readings = [reading(1, "a", 3, 10.0), reading(9, "a", 5, 20.0), reading(8, "a", 5, 30.0), reading(99, "a", 1, 40.0), reading(5, "a", 500, 50.0),
                reading(2, "silent", -90, 1.0), reading(3, "A", 2, 7.0), reading(4, "ahead", 500, 1.0)]
    scores = [prediction("a", 0, 5, 0, 0.3), prediction("a", 1, 4, 1, 0.7), prediction("a", 300, 5, 1, 0.9), prediction("gone", 0)]
    found = W.fleet_status(spark.createDataFrame(readings, READING), spark.createDataFrame(scores, PREDICTIONS_SCHEMA), START + dt.timedelta(minutes=100))
    rows = {row.device_id: row for row in found.collect()}
    assert set(rows) == {"a", "A", "silent"}
    assert (rows["a"].temperature, rows["a"].anomaly_score, rows["a"].is_anomaly) == (20.0, 0.7, 1)
    assert rows["A"].last_window_end is None and rows["silent"].last_seen == START - dt.timedelta(minutes=90)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "ObjectHashAggregate" not in plan


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_status_of_the_stored_fleet(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    last, scored = {}, {}
    for row in silver_clean(bronze_events(read_table(spark, data, "enriched_events"))).where("event_time_ts <= current_timestamp()").collect():
        last[row.device_id] = max(last.get(row.device_id, ()), (row.event_time_ts, row.record_id, str(row.temperature), str(row.risk_score)))
    for row in read_table(spark, data, "device_anomalies").where(F.col("window_end") <= F.current_timestamp()).collect():
        scored[row.device_id] = max(scored.get(row.device_id, (dt.datetime.min,) * 2), (row.window_end, row.window_start, row.anomaly_score))
    found = jobs.fleet_status_job(spark, data).collect()
    assert len(found) == len(last)
    for row in found:
        want = last[row.device_id]
        assert (row.last_seen, str(row.temperature), str(row.risk_score)) == (want[0], *want[2:])
        assert (row.last_window_end, row.anomaly_score) == ((scored[row.device_id][0], scored[row.device_id][2]) if row.device_id in scored else (None, None))


def gold(minutes_and_values):
    return [("a", v, 1.0, 2.0, 3.0, 0.1, START, START + dt.timedelta(minutes=m)) for m, v in minutes_and_values]


GOLD = "device_id string, temp_avg_5m double, temp_std_5m double, vib_avg_5m double, pressure_avg_5m double, risk_max_5m double, window_start timestamp, window_end timestamp"


def test_drift_is_the_largest_gap_between_the_shares(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(-8 * 1440 - 50, 30), round(rng.gauss(0, 3), 1)) for _ in range(900)] + [(5, float("nan")), (5, None)]
    rows = [(m, v + 2 if v is not None and m >= -1440 else v) for m, v in rows]
    old = [v for m, v in rows if -8 * 1440 <= m < -1440]
    new = [v for m, v in rows if m >= -1440 and v is not None and not math.isnan(v)]
    want = max(abs(sum(o <= x for o in old) / len(old) - sum(n <= x for n in new) / len(new)) for x in old + new)
    for factor in (1, 1000):
        scaled = gold([(m, None if v is None else v * factor) for m, v in rows])
        found = {row.feature: row for row in W.feature_drift(spark.createDataFrame(scaled, GOLD), START).collect()}
        row = found["temp_avg_5m"]
        assert (row.baseline_rows, row.recent_rows) == (len(old), len(new)) and row.distance == pytest.approx(want)
        assert row.recent_mean == pytest.approx(factor * sum(new) / len(new)) and found["vib_avg_5m"].distance == 0


def test_drift_without_one_side_or_any_rows(spark):
    only_new = W.feature_drift(spark.createDataFrame(gold([(0, 1.0)]), GOLD), START).collect()
    assert {(r.baseline_rows, r.recent_rows, r.baseline_mean, r.distance) for r in only_new} == {(0, 1, None, None)}
    assert {(r.baseline_rows, r.recent_mean, r.distance) for r in W.feature_drift(spark.createDataFrame([], GOLD), START).collect()} == {(0, None, None)}


def test_incident_causes_equal_brute_force(spark):
    rng = random.Random(4)
    nan = float("nan")
    spans = [(d, START + dt.timedelta(minutes=a), START + dt.timedelta(minutes=b)) for d in "ab" for a, b in [(0, 5), (58, 66), (120, 400), (500, 505)]]
    spans.append(("silent", START, START + dt.timedelta(minutes=5)))
    readings = [(k, rng.choice(["a", "b", "c", "a "]), START + dt.timedelta(minutes=rng.randrange(-5, 420)), rng.choice([20.0, 80.0, 100.0, 120.0]),
                 rng.choice([0.0, 5.0, 9.0, nan]), rng.choice([None, 0.1, 0.9, 0.9, nan])) for k in range(600)]
    readings += [(900, "a", spans[3][1], 100.0, 5.0, 0.5), (901, "a", spans[3][2], 120.0, 0.0, 1.0)]  # equal terms at the start; the end is outside
    found = W.incident_causes(
        spark.createDataFrame(spans, "device_id string, started_at timestamp, ended_at timestamp"),
        spark.createDataFrame(readings, "record_id long, device_id string, event_time_ts timestamp, temperature double, vibration double, risk_score double"))

    def rank(reading):
        risk = reading[5]
        return (0, 0) if risk is None else (2, 0) if math.isnan(risk) else (1, risk)

    expected = []
    for device, start, end in spans:
        own = [r for r in readings if r[1] == device and start <= r[2] < end]
        row = (None,) * 6
        if own:
            top = max(map(rank, own))
            peak = min((r for r in own if rank(r) == top), key=lambda r: (r[2], r[0]))
            heat, shaking = max(0, peak[3] - 80) / 40, peak[4] / 10
            cause = "vibration" if math.isnan(shaking) or shaking > heat else "temperature" if heat > shaking else None
            row = (peak[0], peak[2], *peak[3:], cause)
        expected.append((device, start, end, len(own), *row))
    assert sorted(repr(tuple(r)) for r in found.collect()) == sorted(map(repr, expected))


def test_incident_causes_keep_every_incident(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = jobs.incident_causes_job(spark, folder)
    assert found.count() == jobs.anomaly_incidents_job(spark, folder).count()
    assert found.where("reading_count > 0 and peak_record_id is null").count() == 0
