"""Randomised enriched records against a plain-Python statement of the bronze rules."""

import json
import random

from sensorlake.operators import layers as L

from test_layers import _plain_bronze, _same, records

TIMES = ["2026-02-01T10:00:00Z", "2026-02-01 10:00:00", "2026-02-01T10:00:00.123456+05:30",
         "2026-02-01T10:00:00-08:00", "2026-02-30T10:00:00Z", "2026-02-01T10:00Z", "2026-02-01", "12:00:00",
         "t", "", "2026-02-01T10:00:00.5Z", "2026-13-01T00:00:00Z", " 2026-02-01T10:00:00Z"]


def random_field(rng, name):
    choice = rng.randrange(8)
    if choice == 0:
        return None
    if choice == 1:
        return rng.choice(TIMES) if name == "event_time" else rng.choice(["d", "d ", "", "ü", "eks-iot-processor"])
    if choice == 2:
        return rng.uniform(-100, 300)
    if choice == 3:
        return str(round(rng.uniform(0, 100), 2))
    if choice == 4:
        return rng.choice([True, False, 0, 7, float("nan")])
    if choice == 5:
        return [1, "x"]
    if choice == 6:
        return {"a": 1}
    return rng.choice(TIMES)


def random_record(rng):
    names = [n for n, _ in L.ENRICHED_FIELDS]
    pairs = [(n, random_field(rng, n)) for n in names if rng.random() < 0.9]
    if rng.random() < 0.1 and pairs:
        pairs.append((rng.choice(pairs)[0], random_field(rng, "x")))
    rng.shuffle(pairs)
    body = "{" + ", ".join(json.dumps(k) + ": " + json.dumps(v) for k, v in pairs) + "}"
    m = rng.randrange(10)
    if m == 0:
        body = body[: rng.randrange(len(body) + 1)]
    elif m == 1:
        body = rng.choice(["x", "#", " "]) + body
    elif m == 2:
        body += rng.choice([" x", "}", " {}", "\n"])
    elif m == 3:
        body = "[" + body + "]"
    return body.encode("utf-8")


def test_random_records_match_plain_python(spark):
    # Made-up records; many are deliberately broken.
    rng = random.Random(55000)
    raws = [random_record(rng) for _ in range(1500)]
    rows = L.bronze_events(records(spark, raws)).orderBy("record_id").collect()
    columns = ("device_id", "event_time", "temperature", "vibration", "pressure", "risk_score", "ingest_source", "event_time_ts")
    bad = []
    for raw, row in zip(raws, rows):
        expected = _plain_bronze(raw)
        if expected is None:
            if any(getattr(row, c) is not None for c in columns[:7]):
                bad.append((raw, row))
        elif not all(_same(getattr(row, c), expected[c]) for c in columns):
            bad.append((raw, row, expected))
    assert not bad, bad[:3]
