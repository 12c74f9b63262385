"""Metrics, upsert into the predictions table, dashboards and training data."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import metrics as M
from sensorlake.operators import upsert as U
from sensorlake.plans import dashboards as D
from sensorlake.sources.tables import PREDICTIONS_SCHEMA, SCORED_BATCH_SCHEMA, new_workspace

T0 = dt.datetime(2026, 2, 1, 0, 0)


def prediction(device, minute, score, anomaly, risk=0.5, scored_at=T0, temp=50.0):
    start = T0 + dt.timedelta(minutes=minute)
    return (device, start, start + dt.timedelta(minutes=5), temp, 1.0, 2.0, 100.0, risk, anomaly, score, scored_at)


def test_confusion_and_rates(spark):
    rows = ([prediction("a", i, 0.9, 1, risk=0.9) for i in range(2)] + [prediction("b", 0, 0.9, 1, risk=0.1)]
            + [prediction("c", i, 0.1, 0, risk=0.1) for i in range(4)] + [prediction("d", 0, 0.1, 0, risk=0.9)])
    df = spark.createDataFrame(rows, PREDICTIONS_SCHEMA)
    c = M.confusion_matrix(df).first()
    assert (c.tp, c.fp, c.tn, c.fn) == (2, 1, 4, 1)
    r = M.classification_metrics(df).first()
    assert r.accuracy == 0.75 and r.precision == pytest.approx(2 / 3) and r.recall == pytest.approx(2 / 3)
    none_predicted = spark.createDataFrame([prediction("x", 0, 0.1, 0, risk=0.9)], PREDICTIONS_SCHEMA)
    assert M.classification_metrics(none_predicted).first().precision == 0.0


def brute_auc(pairs):
    pos = [s for s, l in pairs if l == 1]
    neg = [s for s, l in pairs if l == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_exact_auc_with_ties_matches_pairwise_count(spark):
    rng = random.Random(7)
    pairs = [(round(rng.random(), 1), int(rng.random() < 0.4)) for _ in range(400)]
    df = spark.createDataFrame(pairs, "score double, label int")
    for buckets in (1, 3, 16):
        got = M.exact_roc_auc(df, F.col("label"), F.col("score"), range_buckets=buckets).first()
        assert got.auc == pytest.approx(brute_auc(pairs), abs=1e-12)
        assert got.positives + got.negatives == 400
    one_class = spark.createDataFrame([(0.5, 1)], "score double, label int")
    assert M.exact_roc_auc(one_class, F.col("label"), F.col("score")).first().auc is None


def test_binned_auc_close_to_exact(spark):
    rng = random.Random(3)
    rows = [prediction(f"d{i}", 0, round(rng.random(), 3), 0, risk=rng.random()) for i in range(3000)]
    df = spark.createDataFrame(rows, PREDICTIONS_SCHEMA)
    exact = M.roc_auc(df).first()
    binned = M.roc_auc_binned(df).first()
    assert abs(exact.auc - binned.auc) <= 0.005
    assert (exact.positives, exact.negatives) == (binned.positives, binned.negatives)


def scored(rows):
    return [r[:-1] for r in rows]


def test_upsert_replaces_inserts_and_keeps(spark):
    table = f"{new_workspace(spark, 'test-upsert')}/predictions"
    old = dt.datetime(2026, 1, 1)
    target = spark.createDataFrame(scored([prediction("A", 0, 0.1, 0), prediction("B", 0, 0.2, 0)]), SCORED_BATCH_SCHEMA)
    U.create_predictions_table(spark, table, target, run_at=old)
    source = spark.createDataFrame(
        scored([prediction("B", 0, 0.9, 1), prediction("C", 0, 0.3, 0), prediction("C", 0, 0.3, 0)]), SCORED_BATCH_SCHEMA)
    run_at = dt.datetime(2026, 2, 2)
    merged = {r.device_id: r for r in U.upsert_predictions(spark, table, source, run_at=run_at).collect()}
    assert {k: r.anomaly_score for k, r in merged.items()} == {"A": 0.1, "B": 0.9, "C": 0.3}
    assert merged["A"].scored_at == old and merged["B"].scored_at == run_at and merged["C"].scored_at == run_at
    again = {r.device_id: r.anomaly_score for r in U.upsert_predictions(spark, table, source, run_at=run_at).collect()}
    assert again == {"A": 0.1, "B": 0.9, "C": 0.3}
    with pytest.raises(FileExistsError):
        U.create_predictions_table(spark, table, source)


def test_conflicting_batch_fails_and_leaves_table(spark):
    table = f"{new_workspace(spark, 'test-conflict')}/predictions"
    U.create_predictions_table(spark, table, spark.createDataFrame(scored([prediction("A", 0, 0.1, 0)]), SCORED_BATCH_SCHEMA))
    bad = spark.createDataFrame(scored([prediction("A", 0, 0.5, 0), prediction("A", 0, 0.6, 1)]), SCORED_BATCH_SCHEMA)
    with pytest.raises(U.ConflictingKeysError):
        U.upsert_predictions(spark, table, bad)
    assert [r.anomaly_score for r in U.read_predictions(spark, table).collect()] == [0.1]
    fresh = f"{new_workspace(spark, 'test-conflict')}/predictions"
    with pytest.raises(U.ConflictingKeysError):
        U.create_predictions_table(spark, fresh, bad)


def test_dashboard_cutoffs_and_ties(spark):
    as_of = dt.datetime(2026, 2, 10)
    rows = []
    # window_end exactly at the cutoff, one a day older, one in the future
    cutoff_start = as_of - dt.timedelta(days=1) - dt.timedelta(minutes=5)
    rows.append(("at-cutoff", cutoff_start, cutoff_start + dt.timedelta(minutes=5), 50.0, 1.0, 2.0, 100.0, 0.9, 1, 0.8, as_of))
    rows.append(("too-old", cutoff_start - dt.timedelta(minutes=1), cutoff_start + dt.timedelta(minutes=4), 50.0, 1.0, 2.0, 100.0, 0.9, 1, 0.8, as_of))
    future = dt.datetime(2031, 1, 1)
    rows.append(("future", future, future + dt.timedelta(minutes=5), 50.0, 1.0, 2.0, 100.0, 0.9, 1, 0.7, as_of))
    rows.append(("quiet", as_of, as_of + dt.timedelta(minutes=5), 50.0, 1.0, 2.0, 100.0, 0.1, 0, 0.1, as_of))
    for i in range(60):
        s = as_of - dt.timedelta(hours=2)
        rows.append((f"tie-{i:02d}", s, s + dt.timedelta(minutes=5), 50.0, 1.0, 2.0, 100.0, 0.9, 1, 0.5, as_of))
    df = spark.createDataFrame(rows, PREDICTIONS_SCHEMA)
    top = [r.device_id for r in D.top_risky_devices(df, as_of).collect()]
    assert top[:3] == ["at-cutoff", "future", "tie-00"] and len(top) == 50 and "quiet" not in top
    assert "too-old" not in top and top[-1] == "tie-47"
    recent = D.recent_anomalies(df, as_of, limit=5).collect()
    assert recent[0].device_id == "future" and [r.device_id for r in recent[1:]] == ["tie-00", "tie-01", "tie-02", "tie-03"]
    hourly = D.anomaly_rate_hourly(df, as_of).collect()
    assert sum(r.total_windows for r in hourly) == 64
    assert D.temp_vs_anomaly(df, as_of).count() == 64


def gold_row(device, minute, risk, std=1.0):
    start = T0 + dt.timedelta(minutes=minute)
    return (device, 50.0, std, 2.0, 100.0, risk, start, start + dt.timedelta(minutes=5))


GOLD = "device_id string, temp_avg_5m double, temp_std_5m double, vib_avg_5m double, pressure_avg_5m double, risk_max_5m double, window_start timestamp, window_end timestamp"


def test_upsert_laws_on_stored_tables(spark, data_root):
    import os

    from sensorlake.plans.jobs import upsert_predictions_job
    from sensorlake.sources.tables import read_table

    data = os.path.join(data_root, "sf0.01")
    target = read_table(spark, data, "device_anomalies")
    source = read_table(spark, data, "score_updates")
    key = ["device_id", "window_start", "window_end"]
    new_keys = source.select(*key).distinct().join(target.select(*key), key, "left_anti").count()
    run_at = dt.datetime(2026, 3, 1)
    merged = upsert_predictions_job(spark, data, run_at=run_at).cache()
    assert merged.count() == target.count() + new_keys
    assert merged.groupBy(*key).count().filter("count > 1").count() == 0
    untouched = target.join(source.select(*key).distinct(), key, "left_anti")
    assert untouched.exceptAll(merged).count() == 0
    assert merged.filter(F.col("scored_at") == F.lit(run_at)).count() == source.select(*key).distinct().count()
