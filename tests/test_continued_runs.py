"""Streams that stop and go on: named layer tables, and the live service."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import layers as L
from sensorlake.plans import jobs
from sensorlake.sources.tables import new_workspace, read_table
from sensorlake.streaming import jobs as stream_jobs
from sensorlake.streaming import live
from sensorlake.streaming import named_tables as N


def test_three_refreshes_of_the_named_tables(spark, data_root):
    data, root = os.path.join(data_root, "sf0.001"), new_workspace(spark, "test-named")
    found = {(r.refresh, r.table_name): (r.rows_added, r.total_rows) for r in stream_jobs.continued_refresh_job(spark, data, root=root).collect()}
    assert len(found) == 9
    records = read_table(spark, data, "enriched_events")
    half = [r[0] for r in records.select("record_id").orderBy("record_id").collect()][: records.count() // 2]
    silver = jobs.silver_clean_job(spark, data)
    first = silver.filter(F.col("record_id") <= half[-1])
    assert [found[k, N.BRONZE_TABLE] for k in (1, 2)] == [(len(half), len(half)), (records.count() - len(half), records.count())]
    assert [found[k, N.SILVER_TABLE] for k in (1, 2)] == [(first.count(), first.count()), (silver.count() - first.count(), silver.count())]
    newest = first.agg(F.max("event_time_ts")).first()[0] - dt.timedelta(minutes=10)
    windows = L.device_window_features(first).filter(F.col("window_end") <= newest).count()
    assert found[1, N.GOLD_TABLE] == (windows, windows)
    assert all(found[3, name] == (0, found[2, name][1]) for name in N.LAYER_TABLES)
    assert spark.sql(f"SELECT count(*), count(DISTINCT device_id, window_start) FROM {N.GOLD_TABLE}").first()[:] == (found[3, N.GOLD_TABLE][1],) * 2

    # Other tables may take over the names for a while; the first ones go on where they were.
    N.name_layer_tables(spark, new_workspace(spark, "test-named"))
    assert set(N.table_sizes(spark).values()) == {0}
    N.refresh_named_tables(spark, f"{root}/landing/*/*.parquet", root)
    assert N.table_sizes(spark) == {name: found[3, name][1] for name in N.LAYER_TABLES}


def test_resume_equals_silver_over_all_records(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    resumed = stream_jobs.stream_resume_job(spark, data)
    silver = L.silver_clean(L.bronze_events(read_table(spark, data, "enriched_events")))
    assert resumed.count() == silver.count()
    assert resumed.groupBy("record_id").count().filter(F.col("count") > 1).count() == 0
    assert resumed.drop("ingest_ts").exceptAll(silver.drop("ingest_ts")).count() == 0


def expected_silver(spark, data):
    enriched = L.bronze_events(jobs.encode_enriched_job(spark, data), value="value", keep=("message_id",))
    return sorted(map(repr, (tuple(r) for r in L.silver_clean(enriched).drop("ingest_ts").collect())))
