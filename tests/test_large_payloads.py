"""Extreme payloads, made up for the tests, must not disturb the records beside them."""

import json

from sensorlake.operators import layers

GOOD = '{"device_id": "d", "ts": "2026-02-01T10:00:00Z", "temperature": 20}'
HUGE = [
    '{"device_id": "d", "ts": "t", "temperature": "' + "1" * 1_000_000 + 'x"}',
    "[" + ",".join(["{}"] * 200_000) + "]",
    '{"device_id": "d", "ts": "t", "extra": [' + ",".join(["[]"] * 50_000) + "]}",
    "{" + ",".join(f'"k{i}": []' for i in range(50_000)) + "}",
]


def test_bronze_survives_huge_records(spark):
    good = '{"device_id": "d", "event_time": "2026-02-01T10:00:00Z", "temperature": 20.5}'
    newline = json.dumps({"device_id": "n", "event_time": "2026-02-01T10:00:00Z\n"})
    nested = '{"device_id": "r", "temperature": {"a": 1, "a": 2}}'
    rows = [(k, bytearray(text, "utf-8")) for k, text in enumerate([good, newline, nested, *HUGE])]
    found = {r.record_id: r for r in layers.bronze_events(spark.createDataFrame(rows, "record_id long, record_value binary"), keep=["record_id"]).collect()}
    assert len(found) == len(rows)
    assert found[0].temperature == 20.5 and found[0].event_time_ts is not None
    assert found[1].device_id == "n" and found[1].event_time_ts is None
    assert found[2].device_id == "r" and found[2].temperature is None
