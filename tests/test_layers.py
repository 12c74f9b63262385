"""Bronze parsing, silver checks and gold window features."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import layers as L

REC_SCHEMA = "record_id bigint, record_value binary"


def records(spark, values):
    return spark.createDataFrame(
        [(i, v if isinstance(v, bytes) else v.encode()) for i, v in enumerate(values)], REC_SCHEMA
    )


def enriched(device="d", event_time="2024-01-01T00:00:10Z", t=20.0, v=1.0, p=100.0, risk=0.1):
    return json.dumps({"device_id": device, "event_time": event_time, "temperature": t,
                       "vibration": v, "pressure": p, "risk_score": risk, "ingest_source": "eks-iot-processor"})


def test_bronze_parse_rules(spark):
    rows = L.bronze_events(records(spark, [
        enriched(),
        '{"device_id": "d", "event_time": "2024-01-01 00:00:10", "temperature": "25.5", "vibration": NaN}',
        'x{"device_id": "d"}',
        '{"device_id": "d", "event_time": "12:00:00"',
        '{"device_id": "d ", "event_time": "12:00:00"}',
        '{"device_id": "d", "event_time": "2024-01-01T05:30:00+05:30"}',
        '{"device_id": "d", "event_time": "t"}',
        '{"device_id": "d", "event_time": "2024-01-01"}',
        '{"device_id": 5, "event_time": ["2024-01-01T00:00:00Z"], "ingest_source": true, "temperature": 1}',
    ])).orderBy("record_id").collect()
    assert rows[0].event_time_ts == dt.datetime(2024, 1, 1, 0, 0, 10)
    assert rows[1].temperature is None and str(rows[1].vibration) == "nan"
    assert rows[1].event_time_ts == dt.datetime(2024, 1, 1, 0, 0, 10)
    assert all(getattr(rows[2], c) is None for c, _ in L.ENRICHED_FIELDS)
    assert all(getattr(rows[3], c) is None for c, _ in L.ENRICHED_FIELDS)
    assert rows[4].device_id == "d " and rows[4].event_time_ts is None
    assert rows[5].event_time_ts == dt.datetime(2024, 1, 1, 0, 0)
    assert rows[6].event_time_ts is None and rows[7].event_time_ts is None
    assert (rows[8].device_id, rows[8].event_time, rows[8].ingest_source, rows[8].temperature) == (None, None, None, 1.0)
    assert len({r.ingest_ts for r in rows}) == 1
    assert tuple(L.bronze_events(records(spark, [enriched()])).columns) == L.BRONZE_COLUMNS


def test_silver_ranges(spark):
    cases = [(-50.0, 0.0, 0.0, True), (200.0, 1.0, 1.0, True), (-50.01, 1.0, 1.0, False),
             (200.01, 1.0, 1.0, False), (float("nan"), 1.0, 1.0, False), (20.0, -0.1, 1.0, False),
             (20.0, 1.0, -1.0, False), (None, 1.0, 1.0, False), (20.0, float("nan"), 1.0, True),
             (20.0, 1.0, float("nan"), True)]
    df = spark.createDataFrame(
        [(i, "d", dt.datetime(2024, 1, 1), t, v, p) for i, (t, v, p, _) in enumerate(cases)]
        + [(100, None, dt.datetime(2024, 1, 1), 1.0, 1.0, 1.0), (101, "d", None, 1.0, 1.0, 1.0)],
        "record_id bigint, device_id string, event_time_ts timestamp, temperature double, vibration double, pressure double",
    )
    kept = {r.record_id for r in L.silver_clean(df).collect()}
    assert kept == {i for i, c in enumerate(cases) if c[3]}


def readings(spark):
    rows = [("d", dt.datetime(2024, 1, 1, 0, 0, 10), 20.0, 1.0, 100.0),
            ("d", dt.datetime(2024, 1, 1, 0, 0, 50), 30.0, 3.0, 102.0),
            ("d", dt.datetime(2024, 1, 1, 0, 2, 0), 100.0, 4.0, 104.0)]
    df = spark.createDataFrame(rows, "device_id string, event_time_ts timestamp, temperature double, vibration double, pressure double")
    from sensorlake.functions.measures import risk_score

    return df.withColumn("risk_score", risk_score(F.col("temperature"), F.col("vibration")))


def test_sliding_windows_worked_example(spark):
    gold = {r.window_end.minute: r for r in L.device_window_features(readings(spark)).collect()}
    assert sorted(gold) == [1, 2, 3, 4, 5, 6, 7]
    for m in (1, 2):
        assert gold[m].temp_avg_5m == pytest.approx(25) and gold[m].temp_std_5m == pytest.approx(7.071068)
        assert gold[m].vib_avg_5m == pytest.approx(2) and gold[m].risk_max_5m == pytest.approx(0.3)
    for m in (3, 4, 5):
        assert gold[m].temp_avg_5m == pytest.approx(50) and gold[m].temp_std_5m == pytest.approx(43.588989)
        assert gold[m].vib_avg_5m == pytest.approx(2.666667) and gold[m].risk_max_5m == pytest.approx(0.9)
    for m in (6, 7):
        assert gold[m].temp_std_5m is None and gold[m].pressure_avg_5m == pytest.approx(104)
    assert all(r.window_end - r.window_start == dt.timedelta(minutes=5) for r in gold.values())


def test_tumbling_windows_count_each_reading_once(spark):
    df = readings(spark)
    tumbling = L.device_window_features(df, slide=None).withColumn(
        "n", F.lit(1)).collect()
    assert len(tumbling) == 1 and tumbling[0].window_start == dt.datetime(2024, 1, 1)
    assert tumbling[0].temp_avg_5m == pytest.approx(50)


def _iso_utc(text):
    """Plain-Python reading of an ISO-8601 date-time, UTC when no offset."""
    import re

    if not isinstance(text, str):
        return None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?", text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        value = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int(((frac or ".0")[1:] + "000000")[:6]))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        value -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return value


def _plain_bronze(raw):
    try:
        obj = json.loads(bytes(raw).decode("utf-8"))
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for k in ("device_id", "event_time", "ingest_source"):
        v = obj.get(k)
        out[k] = v if isinstance(v, str) else None
    for k in ("temperature", "vibration", "pressure", "risk_score"):
        v = obj.get(k)
        out[k] = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    out["event_time_ts"] = _iso_utc(out["event_time"])
    return out


def _same(a, b):
    import math

    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_bronze_matches_plain_json_on_stored_records(spark, data_root, table_set):
    import os

    from sensorlake.sources.tables import read_table

    records = read_table(spark, os.path.join(data_root, table_set), "enriched_events")
    raw = {r.record_id: r.record_value for r in records.select("record_id", "record_value").collect()}
    columns = ("device_id", "event_time", "temperature", "vibration", "pressure", "risk_score", "ingest_source", "event_time_ts")
    for row in L.bronze_events(records).collect():
        expected = _plain_bronze(raw[row.record_id])
        if expected is None:
            assert all(getattr(row, c) is None for c in columns[:7])
        else:
            assert all(_same(getattr(row, c), expected[c]) for c in columns), row.record_id


def test_gold_matches_brute_force_windows(spark, data_root):
    import math
    import os
    import statistics
    from collections import defaultdict

    from sensorlake.sources.tables import read_table

    silver = L.silver_clean(L.bronze_events(read_table(spark, os.path.join(data_root, "sf0.001"), "enriched_events")))
    groups = defaultdict(list)
    for r in silver.collect():
        minute = r.event_time_ts.replace(second=0, microsecond=0)
        for k in range(5):
            groups[(r.device_id, minute - dt.timedelta(minutes=k))].append(r)
    gold = {(r.device_id, r.window_start): r for r in L.device_window_features(silver).collect()}
    assert set(gold) == set(groups)

    def mean(xs):
        return math.nan if any(math.isnan(x) for x in xs) else math.fsum(xs) / len(xs)

    for key, rs in groups.items():
        g = gold[key]
        temps = [r.temperature for r in rs]
        assert g.temp_avg_5m == pytest.approx(mean(temps), rel=1e-9, nan_ok=True)
        assert g.vib_avg_5m == pytest.approx(mean([r.vibration for r in rs]), rel=1e-9, nan_ok=True)
        assert g.pressure_avg_5m == pytest.approx(mean([r.pressure for r in rs]), rel=1e-9, nan_ok=True)
        if len(rs) == 1:
            assert g.temp_std_5m is None
        else:
            assert g.temp_std_5m == pytest.approx(statistics.stdev(temps), rel=1e-9, nan_ok=True)
        risks = [r.risk_score for r in rs if r.risk_score is not None]
        expected_risk = math.nan if any(math.isnan(x) for x in risks) else (max(risks) if risks else None)
        if expected_risk is None:
            assert g.risk_max_5m is None
        else:
            assert g.risk_max_5m == pytest.approx(expected_risk, nan_ok=True)
        assert g.window_end - g.window_start == dt.timedelta(minutes=5)


def test_silver_failure_order_and_daily_counts(spark):
    day = dt.datetime(2024, 1, 1, 8)
    rows = [
        (1, None, None, 500.0, -1.0, -1.0),
        (2, "d", None, 500.0, -1.0, -1.0),
        (3, "d", day, 500.0, -1.0, -1.0),
        (4, "d", day, 20.0, None, -1.0),
        (5, "d", day, 20.0, 1.0, -1.0),
        (6, "d", day, 20.0, 1.0, 1.0),
        (7, "d", day, float("nan"), 1.0, 1.0),
    ]
    df = spark.createDataFrame(
        [(i, d, t, te, v, p, day) for i, d, t, te, v, p in rows],
        "record_id bigint, device_id string, event_time_ts timestamp, temperature double, "
        "vibration double, pressure double, broker_ts timestamp",
    )
    reasons = {r.record_id: r.f for r in df.select("record_id", L.silver_failure().alias("f")).collect()}
    assert reasons == {1: "missing_device_id", 2: "bad_event_time", 3: "temperature_out_of_range",
                       4: "bad_vibration", 5: "bad_pressure", 6: None, 7: "temperature_out_of_range"}
    daily = L.silver_rejects_daily(df).collect()
    assert sum(r.dropped for r in daily) == df.count() - L.silver_clean(df).count()
    assert all(r.records == 7 for r in daily)
    assert [r.failed_check for r in daily] == sorted(r.failed_check for r in daily)
    assert {r.failed_check for r in daily} <= set(L.SILVER_CHECKS)


def test_silver_rejects_daily_on_stored_records(spark, data_root):
    import os

    from sensorlake.plans.jobs import silver_rejects_daily_job
    from sensorlake.sources.tables import read_table

    data = os.path.join(data_root, "sf0.01")
    daily = silver_rejects_daily_job(spark, data)
    bronze = L.bronze_events(read_table(spark, data, "enriched_events"))
    dropped = daily.agg(F.sum("dropped")).first()[0]
    assert dropped == bronze.count() - L.silver_clean(bronze).count()


def test_tumbling_windows_match_brute_force(spark, data_root):
    import os
    from collections import defaultdict

    from sensorlake.sources.tables import read_table

    silver = L.silver_clean(L.bronze_events(read_table(spark, os.path.join(data_root, "sf0.001"), "enriched_events")))
    groups = defaultdict(list)
    rows = silver.collect()
    for r in rows:
        t = r.event_time_ts
        start = t.replace(minute=t.minute - t.minute % 5, second=0, microsecond=0)
        groups[(r.device_id, start)].append(r.temperature)
    gold = {(r.device_id, r.window_start): r for r in L.device_window_features(silver, slide=None).collect()}
    assert set(gold) == set(groups)
    assert sum(len(v) for v in groups.values()) == len(rows)
    for key, temps in groups.items():
        assert gold[key].temp_avg_5m == pytest.approx(sum(temps) / len(temps), rel=1e-9, nan_ok=True)
        assert gold[key].window_end - gold[key].window_start == dt.timedelta(minutes=5)
