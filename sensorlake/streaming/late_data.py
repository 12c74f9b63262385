"""Late readings: what the gold stream drops, and the repair of the gold table after it.

The gold stream finishes a window once its watermark has passed the window's
end. Readings that arrive later are dropped from that window. The stored
readings still have them, so each such window can be computed again from its
full history and merged into the gold table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.config import DEFAULTS, GOLD_COLUMNS
from sensorlake.operators import layers as L
from sensorlake.operators import upsert as U
from sensorlake.sources.tables import new_workspace

# Largest number of micro-batches whose watermarks are broadcast to the readings.
MAX_BROADCAST_BATCHES = 1_000_000
GOLD_KEY = ("device_id", "window_start")
MEASURES = tuple(c for c in GOLD_COLUMNS if c not in ("device_id", "window_start", "window_end"))


def placed_readings(
    readings: DataFrame,
    arrival: str = "arrival_ts",
    trigger_interval: str = "10 minutes",
    watermark: str = DEFAULTS.watermark_delay,
    window_duration: str = DEFAULTS.window_duration,
    slide: str = DEFAULTS.window_slide,
) -> DataFrame:
    """Each reading once for each of its windows ``w``, with ``late`` telling if the gold stream drops it there.

    Refreshes run at every ``trigger_interval`` of arrival time. Before one, the
    watermark is the largest event time of all earlier ones minus
    ``watermark``; a reading is late for its windows that end by then.
    ``readings`` are read twice, so give a stored table. The watermarks form a
    small table, one row for each refresh, that is joined back.
    """
    batched = readings.withColumn("refresh", F.window(arrival, trigger_interval)["start"])
    earlier = Window.orderBy("refresh").rowsBetween(Window.unboundedPreceding, -1)
    newest = batched.groupBy("refresh").agg(F.max("event_time_ts").alias("newest"))
    marks = newest.select("refresh", (F.max("newest").over(earlier) - F.expr(f"INTERVAL {watermark}")).alias("watermark"))
    # One row for each interval of arrival time: the size follows the time span, not the data.
    if marks.count() <= MAX_BROADCAST_BATCHES:
        marks = F.broadcast(marks)
    placed = batched.join(marks, "refresh").withColumn("w", F.window("event_time_ts", window_duration, slide))
    return placed.withColumn("late", F.coalesce(F.col("w.end") <= F.col("watermark"), F.lit(False))).drop("refresh", "watermark")


def _bounds() -> tuple[Column, Column]:
    return F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")


def late_readings(readings: DataFrame, arrival: str = "arrival_ts", trigger_interval: str = "10 minutes", **settings) -> DataFrame:
    """Per device and window, how many readings the gold stream drops as late (see ``placed_readings``)."""
    late = placed_readings(readings, arrival, trigger_interval, **settings).filter("late")
    return late.groupBy("device_id", "w").agg(F.count(F.lit(1)).alias("late_readings")).select("device_id", *_bounds(), "late_readings")


def refreshed_gold(readings: DataFrame, arrival: str = "arrival_ts", trigger_interval: str = "10 minutes",
                   watermark: str = DEFAULTS.watermark_delay) -> DataFrame:
    """The gold rows that scheduled refreshes leave behind, without what they dropped as late."""
    placed = placed_readings(readings, arrival, trigger_interval, watermark)
    newest = readings.agg((F.max("event_time_ts") - F.expr(f"INTERVAL {watermark}")).alias("newest"))
    finished = placed.filter("not late").join(F.broadcast(newest), F.col("w.end") <= F.col("newest"))
    return finished.groupBy("device_id", "w").agg(*L.window_measures()).select("device_id", *MEASURES, *_bounds())


def write_gold(gold: DataFrame, path: str) -> None:
    """First write of a gold table that can be repaired: partitioned by the UTC date of ``window_end``."""
    U.clustered(gold.withColumn(U.PARTITION_COLUMN, U.window_date())).write.partitionBy(U.PARTITION_COLUMN).parquet(path)


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    """A gold table without its partition column."""
    return spark.read.parquet(path).select(*GOLD_COLUMNS)


def _differs(one: Column, two: Column) -> Column:
    """Whether two measures differ by more than the order of a sum can explain."""
    close = ~F.isnan(one) & ~F.isnan(two) & (F.abs(one - two) <= 1e-9 * F.greatest(F.abs(one), F.abs(two)))
    return ~(one.eqNullSafe(two) | F.coalesce(close, F.lit(False)))


def merge_recomputed(spark: SparkSession, gold_path: str, fresh: DataFrame) -> DataFrame:
    """Merge the windows of ``fresh`` that differ from the gold table into it.

    Returns all of them, stored, with ``action``: 'replaced' or 'inserted'.
    """
    staging = new_workspace(spark, "gold-repair")
    held = read_gold(spark, gold_path).select(*GOLD_KEY, F.struct(*MEASURES).alias("held"))
    changed = F.col("held").isNull()
    for name in MEASURES:
        changed = changed | _differs(F.col(name), F.col(f"held.{name}"))
    action = F.when(F.col("held").isNull(), "inserted").otherwise("replaced").alias("action")
    compared = fresh.join(held, list(GOLD_KEY), "left").select(*fresh.columns, action, changed.alias("changed"), U.window_date().alias(U.PARTITION_COLUMN))
    compared.write.parquet(f"{staging}/recomputed")
    recomputed = spark.read.parquet(f"{staging}/recomputed")
    U.merge_rows(spark, gold_path, recomputed.filter("changed").select(*GOLD_COLUMNS, U.PARTITION_COLUMN), GOLD_KEY, staging)
    return recomputed


def repair_late_windows(spark: SparkSession, gold_path: str, readings: DataFrame, arrival: str = "arrival_ts",
                        trigger_interval: str = "10 minutes") -> DataFrame:
    """Recompute every window that missed late readings and merge it into the gold table.

    Returns the recomputed windows. ``action`` is 'replaced' where the table had
    the window before, and 'inserted' where all its readings were late. Only dates
    with a changed window are rewritten, so a second repair leaves the table as it is.
    """
    windows = placed_readings(readings, arrival, trigger_interval).groupBy("device_id", "w").agg(*L.window_measures(), F.count_if("late").alias("late"))
    fresh = windows.filter("late > 0").select("device_id", *MEASURES, *_bounds())
    return merge_recomputed(spark, gold_path, fresh).select(*GOLD_COLUMNS, "action")
