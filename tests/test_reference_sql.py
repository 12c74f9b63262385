"""Queries on the stored tables against their reference SQL run in DuckDB."""

import datetime as dt
import math
import os

import duckdb
import pytest
from sensorlake.plans import dashboards

TABLES = ("sensor_messages", "window_features", "device_anomalies", "model_runs")


def normalize(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def rows_of(records):
    return sorted((tuple(normalize(v) for v in r) for r in records), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def data(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


AS_OF = "2026-02-21 12:00:00"

DATED_CASES = [
    ("anomaly_rate_hourly", dashboards.anomaly_rate_hourly, dashboards.ANOMALY_RATE_HOURLY_SQL),
    ("top_risky_devices", dashboards.top_risky_devices, dashboards.TOP_RISKY_DEVICES_SQL),
    ("recent_anomalies", dashboards.recent_anomalies, dashboards.RECENT_ANOMALIES_SQL),
    ("temp_vs_anomaly", dashboards.temp_vs_anomaly, dashboards.TEMP_VS_ANOMALY_SQL),
]


@pytest.mark.parametrize("name,query,sql", DATED_CASES, ids=[c[0] for c in DATED_CASES])
def test_dashboards_inside_the_data_match_reference_sql(spark, data, name, query, sql):
    from sensorlake.sources.tables import read_table

    folder, con = data
    got = query(read_table(spark, folder, "device_anomalies"), as_of=AS_OF)
    expected = con.execute(sql.replace("now()", f"TIMESTAMPTZ '{AS_OF}+00'")).fetchall()
    actual = [tuple(r) for r in got.collect()]
    if name in ("top_risky_devices", "recent_anomalies"):
        # order is part of the result here
        assert [tuple(normalize(v) for v in r) for r in actual] == [tuple(normalize(v) for v in r) for r in expected]
    assert rows_of(actual) == rows_of(expected)


@pytest.mark.parametrize("name,query,sql", DATED_CASES[1:3], ids=[c[0] for c in DATED_CASES[1:3]])
def test_dashboard_limits_bite_at_larger_scale(spark, data_root, name, query, sql):
    from sensorlake.sources.tables import read_table

    folder = os.path.join(data_root, "sf0.1")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW device_anomalies AS SELECT * FROM read_parquet('{folder}/device_anomalies.parquet')")
    full = sql.replace("now()", f"TIMESTAMPTZ '{AS_OF}+00'")
    unlimited = full.rsplit("LIMIT", 1)[0]
    expected = con.execute(full).fetchall()
    assert len(con.execute(unlimited).fetchall()) > len(expected)
    got = [tuple(normalize(v) for v in r) for r in query(read_table(spark, folder, "device_anomalies"), as_of=AS_OF).collect()]
    assert got == [tuple(normalize(v) for v in r) for r in expected]
