"""Repair of the gold table after redeliveries, which count a re-sent record more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.config import DEFAULTS, GOLD_COLUMNS
from sensorlake.operators import layers as L
from sensorlake.streaming.late_data import MEASURES, merge_recomputed


def mark_repeats(readings: DataFrame) -> DataFrame:
    """``readings`` with ``repeated``: whether one with a lower ``record_id`` has the same ``digest``.

    Only digests and ids are grouped, and of these only what occurs twice is joined back.
    """
    first = readings.groupBy("digest").agg(F.min("record_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return readings.join(first, "digest", "left").withColumn("repeated", F.coalesce(F.col("record_id") > F.col("first"), F.lit(False))).drop("first")


def repair_repeated_readings(spark: SparkSession, gold_path: str, readings: DataFrame) -> DataFrame:
    """Recompute every window that holds a repeated reading without repeats, and merge it into the gold table.

    ``readings`` are silver rows with the ``digest`` of their record's bytes.
    Returns the recomputed windows and how many readings each left out. Rows
    that are right already are not written, so a second repair changes nothing.
    """
    marked = mark_repeats(readings)
    # Aggregates pass over nulls, so one pass both counts the repeats and leaves them out.
    counted = [F.when(~F.col("repeated"), F.col(c)).alias(c) for c in ("temperature", "vibration", "pressure", "risk_score")]
    w = F.window("event_time_ts", DEFAULTS.window_duration, DEFAULTS.window_slide).alias("w")
    windows = marked.select("device_id", "repeated", w, *counted).groupBy("device_id", "w").agg(*L.window_measures(), F.count_if("repeated").alias("repeats"))
    fresh = windows.where("repeats > 0").select("device_id", *MEASURES, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "repeats")
    return merge_recomputed(spark, gold_path, fresh).select(*GOLD_COLUMNS, "repeats")
