"""End-to-end runs: batch raw-to-gold, its streaming chain, and the layered refresh."""

import datetime as dt
import os

from pyspark.sql import functions as F
from sensorlake.operators import layers as L
from sensorlake.plans import jobs
from sensorlake.sources.tables import read_table
from sensorlake.streaming import jobs as stream_jobs

GOLD_KEY = ["device_id", "window_start"]


def assert_same_rows(a, b):
    assert a.count() == b.count()
    rounded = [F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in a.dtypes]
    assert a.select(*rounded).exceptAll(b.select(*rounded)).count() == 0


def test_refresh_layers_is_device_metrics_up_to_the_watermark(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    silver = L.silver_clean(L.bronze_events(read_table(spark, data, "enriched_events")))
    horizon = silver.agg(F.max("event_time_ts")).first()[0] - dt.timedelta(minutes=10)
    expected = jobs.device_metrics_job(spark, data).filter(F.col("window_end") <= F.lit(horizon))
    assert_same_rows(stream_jobs.refresh_layers_job(spark, data), expected)


def test_published_views_match_dashboard_queries(spark, data_root):
    from sensorlake.plans import dashboards as D

    data = os.path.join(data_root, "sf0.01")
    published = jobs.publish_views_job(spark, data).collect()
    assert {r.view_name for r in published} == {f"gold.{v}" for v in D.DASHBOARD_VIEWS}
    predictions = read_table(spark, data, "device_anomalies")
    for name, query in D.DASHBOARD_VIEWS.items():
        view = spark.table(f"gold.{name}")
        frame = query(predictions)
        assert view.columns == frame.columns
        assert sorted(map(tuple, view.collect())) == sorted(map(tuple, frame.collect()))
    for db in D.LAYER_DATABASES:
        assert spark.catalog.databaseExists(db)


def test_results_do_not_depend_on_session_time_zone_or_ansi(spark, data_root):
    data = os.path.join(data_root, "sf0.001")

    def snapshot():
        def rows(df):
            return sorted(
                repr(tuple(v.timestamp() if isinstance(v, dt.datetime) else v for v in r)) for r in df.collect()
            )

        return (
            rows(jobs.device_metrics_job(spark, data)),
            rows(jobs.reject_summary_hourly_job(spark, data)),
            rows(jobs.silver_rejects_daily_job(spark, data)),
            rows(jobs.anomaly_rate_hourly_job(spark, data, as_of="2026-02-21 12:00:00Z")),
        )

    baseline = snapshot()
    saved = {k: spark.conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")}
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        assert snapshot() == baseline
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
