"""Watching the fleet and its model: incidents, current device status and feature drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.config import DEFAULTS, FEATURE_COLUMNS
from sensorlake.plans.dashboards import as_of_column
from sensorlake.plans.training import complete_features


def _utc_day(ts: str) -> Column:
    return F.floor(F.unix_seconds(ts) / 86400).alias("day")


def anomaly_incidents(predictions: DataFrame) -> DataFrame:
    """Each device's anomalous windows joined into incidents.

    Windows that overlap or touch, directly or through others, are one
    incident: one row with its start and end, its windows, the largest score,
    the (earliest) window that has it, and the largest risk. NaN counts as the
    largest value.

    An incident starts where no earlier window of the device reaches. How far
    earlier windows reach is a running maximum of their ends, taken within each
    device and UTC day. What days hand on to later ones is worked out from one row
    for each of them, so no task sees all windows of a busy device.
    """
    anomalous = predictions.filter(F.col("is_anomaly") == 1).select(
        "device_id", _utc_day("window_start"), "window_start", "window_end", "anomaly_score", "risk_max_5m")
    device_day = ["device_id", "day"]
    earlier_days = Window.partitionBy("device_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*device_day).orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(*device_day).orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)

    days = anomalous.groupBy(*device_day).agg(F.max("window_end").alias("day_end"))
    days = days.select(*device_day, F.max("day_end").over(earlier_days).alias("day_reach"))
    reach = F.greatest("day_reach", F.max("window_end").over(earlier))  # null where nothing is earlier
    opening = F.when(F.coalesce(F.col("window_start") > F.col("reach"), F.lit(True)), F.col("window_start"))
    # Null at the start of a day: the incident began on an earlier one.
    started = anomalous.join(days, device_day).withColumn("reach", reach).withColumn("started_at", F.max(opening).over(so_far))
    peak = F.struct(F.col("anomaly_score").alias("score"), (-F.unix_micros("window_start")).alias("start"))
    parts = started.groupBy(*device_day, "started_at").agg(
        F.max("window_end").alias("ended_at"), F.count(F.lit(1)).alias("window_count"), F.max(peak).alias("peak"), F.max("risk_max_5m").alias("max_risk"))

    last_opened = parts.groupBy(*device_day).agg(F.max("started_at").alias("opened"))
    last_opened = last_opened.select(*device_day, F.max("opened").over(earlier_days).alias("carried"))
    parts = parts.join(last_opened, device_day).withColumn("started_at", F.coalesce("started_at", "carried"))
    incidents = parts.groupBy("device_id", "started_at").agg(
        F.max("ended_at").alias("ended_at"), F.sum("window_count").alias("window_count"), F.max("peak").alias("peak"), F.max("max_risk").alias("max_risk"))
    return incidents.select(
        "device_id", "started_at", "ended_at", "window_count", F.col("peak.score").alias("peak_score"),
        F.timestamp_micros(-F.col("peak.start")).alias("peak_window_start"), "max_risk")


def _utc_hour(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / 3_600_000_000)


def incident_causes(incidents: DataFrame, readings: DataFrame) -> DataFrame:
    """Each incident with its worst reading, and whether heat or vibration drove the risk there.

    ``incidents`` come from ``anomaly_incidents``, ``readings`` are silver rows;
    an incident's readings lie from its start to before its end. The worst one
    has the highest risk score (NaN highest, null lowest), then the earliest
    time, then the lowest ``record_id``. ``cause`` names the larger term of the
    risk score and is null if both are equal. Incidents without readings stay.

    Both sides meet by device and hour, so a busy device's readings are spread
    over many tasks and compared with the few incidents of their hour only.
    """
    last = F.greatest("started_at", F.timestamp_micros(F.unix_micros("ended_at") - 1))
    hours = F.explode(F.sequence(_utc_hour(F.col("started_at")), _utc_hour(last))).alias("hour")
    incidents = incidents.select("device_id", "started_at", "ended_at", hours)
    values = readings.select(
        F.col("device_id").alias("device"), _utc_hour(F.col("event_time_ts")).alias("at_hour"), F.col("event_time_ts").alias("at"),
        F.struct("risk_score", (-F.unix_micros("event_time_ts")).alias("earliness"), (-F.col("record_id")).alias("order"), "temperature", "vibration").alias("reading"))
    inside = (F.col("device_id") == F.col("device")) & (F.col("hour") == F.col("at_hour")) & (F.col("at") >= F.col("started_at")) & (F.col("at") < F.col("ended_at"))
    found = incidents.join(values, inside, "left").groupBy("device_id", "started_at", "ended_at").agg(
        F.count("reading").alias("reading_count"), F.max("reading").alias("peak"))
    heat = F.greatest(F.lit(0.0), F.col("peak.temperature") - DEFAULTS.risk_temperature_threshold) / DEFAULTS.risk_temperature_scale
    shaking = F.col("peak.vibration") / DEFAULTS.risk_vibration_scale
    return found.select(
        "device_id", "started_at", "ended_at", "reading_count", (-F.col("peak.order")).alias("peak_record_id"),
        F.timestamp_micros(-F.col("peak.earliness")).alias("peak_at"), F.col("peak.temperature").alias("peak_temperature"),
        F.col("peak.vibration").alias("peak_vibration"), F.col("peak.risk_score").alias("peak_risk"),
        F.when((shaking > heat) | F.isnan(shaking), "vibration").when(heat > shaking, "temperature").alias("cause"))


def _latest(major: str, minor: Column) -> Column:
    """Orders rows by a timestamp, then by ``minor``, as one number, which aggregates keep without sorting."""
    return F.unix_micros(major).cast("decimal(19,0)") * F.lit(str(10**19)).cast("decimal(20,0)") + minor.cast("decimal(19,0)")


def fleet_status(readings: DataFrame, predictions: DataFrame, as_of=None) -> DataFrame:
    """Each device's last valid reading beside its latest anomaly score.

    ``readings`` are silver rows. Those after ``as_of`` (default: now), as from
    wrong clocks, are ignored, and so are predictions for windows that end
    later. Of readings at the same time the highest ``record_id`` counts; of
    windows with the same end, the latest start. Devices without a
    prediction have nulls there; devices without a reading are absent.
    """
    now = as_of_column(as_of)
    values = ["temperature", "vibration", "pressure", "risk_score"]
    seen = readings.filter(F.col("event_time_ts") <= now).withColumn("latest", _latest("event_time_ts", F.col("record_id")))
    seen = seen.groupBy("device_id").agg(F.max("event_time_ts").alias("last_seen"), *(F.max_by(v, "latest").alias(v) for v in values))
    scored = predictions.filter(F.col("window_end") <= now).withColumn("latest", _latest("window_end", F.unix_micros("window_start")))
    scored = scored.groupBy("device_id").agg(F.max("window_end").alias("last_window_end"), *(F.max_by(v, "latest").alias(v) for v in ("anomaly_score", "is_anomaly")))
    return seen.join(scored, "device_id", "left")


def feature_drift(gold: DataFrame, as_of, recent_days: int = 1, baseline_days: int = 7) -> DataFrame:
    """The model's features in the latest day against the week before.

    Recent windows end at ``as_of`` less ``recent_days`` or later, baseline ones
    in the ``baseline_days`` before that; only complete windows count. One row
    for each feature has both sides' rows and means, and ``distance``: the
    largest difference, over all values x, between their shares of rows with
    at most x. An empty side has no mean and no distance.

    Rows are first reduced to one for each distinct value. These are
    range-partitioned, each range finds its largest differences by running
    counts, and one row for each range gives the rest.
    """
    border = as_of_column(as_of) - F.make_dt_interval(F.lit(recent_days))
    first = border - F.make_dt_interval(F.lit(baseline_days))
    windows = gold.filter((F.col("window_end") >= first) & complete_features())
    recent = F.col("window_end") >= border
    features = F.inline(F.array(*(F.struct(F.lit(name).alias("feature"), F.col(name).alias("value")) for name in FEATURE_COLUMNS)))
    values = windows.select(recent.alias("recent"), features)

    base, new = ~F.col("recent"), F.col("recent")
    totals = values.groupBy("feature").agg(
        F.count_if(base).alias("baseline_rows"), F.count_if(new).alias("recent_rows"),
        F.avg(F.when(base, F.col("value"))).alias("baseline_mean"), F.avg(F.when(new, F.col("value"))).alias("recent_mean"))
    names = gold.sparkSession.createDataFrame([(name,) for name in FEATURE_COLUMNS], "feature string")
    totals = names.join(F.broadcast(totals), "feature", "left").fillna(0, ["baseline_rows", "recent_rows"])

    counts = values.groupBy("feature", "value").agg(F.count_if(base).alias("base"), F.count_if(new).alias("new"))
    ranged = counts.repartitionByRange("feature", "value").withColumn("range", F.spark_partition_id())
    ranged = ranged.join(F.broadcast(totals.select("feature", "baseline_rows", "recent_rows")), "feature")
    within = Window.partitionBy("feature", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)

    def gap(base: Column, new: Column) -> Column:
        """Difference of the shares that two counts make, as a whole number over baseline_rows * recent_rows."""
        return (base * F.col("recent_rows").cast("decimal(19,0)") - new * F.col("baseline_rows").cast("decimal(19,0)")).cast("decimal(38,0)")

    running = ranged.withColumn("gap", gap(F.sum("base").over(within), F.sum("new").over(within)))
    ranges = running.groupBy("feature", "range").agg(
        F.min("gap").alias("least"), F.max("gap").alias("most"), F.sum(gap(F.col("base"), F.col("new"))).cast("decimal(38,0)").alias("whole"))
    # One row for each range and feature from here on.
    before = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("before", F.coalesce(F.sum("whole").over(before), F.lit(0)))
    largest = F.max(F.greatest(F.abs(F.col("before") + F.col("least")), F.abs(F.col("before") + F.col("most"))))
    widest = ranges.groupBy("feature").agg(largest.cast("double").alias("widest"))
    both = F.col("baseline_rows").cast("double") * F.col("recent_rows")
    return totals.join(F.broadcast(widest), "feature", "left").select(
        "feature", "baseline_rows", "recent_rows", "baseline_mean", "recent_mean", F.when(both > 0, F.col("widest") / both).alias("distance"))


# Reference SQL (DuckDB).
ANOMALY_INCIDENTS_SQL = """
WITH reached AS (
    SELECT *, max(window_end) OVER (PARTITION BY device_id ORDER BY window_start, window_end
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM device_anomalies WHERE is_anomaly = 1
), numbered AS (
    SELECT *, count(*) FILTER (WHERE reach IS NULL OR window_start > reach)
              OVER (PARTITION BY device_id ORDER BY window_start, window_end ROWS UNBOUNDED PRECEDING) AS incident
    FROM reached
)
SELECT device_id, min(window_start) AS started_at, max(window_end) AS ended_at, count(*) AS window_count,
       max(anomaly_score) AS peak_score,
       first(window_start ORDER BY anomaly_score DESC, window_start) AS peak_window_start,
       max(risk_max_5m) AS max_risk
FROM numbered
GROUP BY device_id, incident
"""

FEATURE_DRIFT_SQL = """
WITH bounds AS (
    SELECT max(window_end) FILTER (WHERE window_end <= now()) - INTERVAL 24 HOUR AS border FROM window_features
), complete AS (
    SELECT w.*, window_end >= border AS recent
    FROM window_features AS w, bounds
    WHERE window_end >= border - INTERVAL 168 HOUR
      AND NOT EXISTS (SELECT 1 FROM (VALUES (temp_avg_5m), (temp_std_5m), (vib_avg_5m), (pressure_avg_5m), (risk_max_5m)) AS v(x)
                      WHERE x IS NULL OR CAST(x AS VARCHAR) = 'nan')
), long AS (
    UNPIVOT (SELECT recent, temp_avg_5m, temp_std_5m, vib_avg_5m, pressure_avg_5m FROM complete)
    ON temp_avg_5m, temp_std_5m, vib_avg_5m, pressure_avg_5m INTO NAME feature VALUE x
), shares AS (
    SELECT feature, x,
           sum(count(*) FILTER (WHERE NOT recent)) OVER up / sum(count(*) FILTER (WHERE NOT recent)) OVER (PARTITION BY feature) AS base,
           sum(count(*) FILTER (WHERE recent)) OVER up / sum(count(*) FILTER (WHERE recent)) OVER (PARTITION BY feature) AS new
    FROM long GROUP BY feature, x
    WINDOW up AS (PARTITION BY feature ORDER BY x)
)
SELECT feature, count(*) FILTER (WHERE NOT recent) AS baseline_rows, count(*) FILTER (WHERE recent) AS recent_rows,
       avg(x) FILTER (WHERE NOT recent) AS baseline_mean, avg(x) FILTER (WHERE recent) AS recent_mean,
       (SELECT max(abs(base - new)) FROM shares WHERE shares.feature = long.feature) AS distance
FROM long GROUP BY feature
"""
