"""Dashboard queries over the predictions table, and their publication as views.

Each query reads the predictions table with a trailing time filter
``window_end >= as_of - N days`` and no upper bound, so rows stamped in the
future count. ``as_of`` is one value per query: the current time unless given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.config import DEFAULTS


def as_of_column(as_of: dt.datetime | str | None) -> Column:
    """``as_of`` as a timestamp literal, or the query's current time."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, str):
        return F.lit(as_of).cast("timestamp")
    return F.lit(as_of)


def trailing_days(df: DataFrame, days: int, as_of=None, column: str = "window_end") -> DataFrame:
    """Rows with ``column >= as_of - days``; a row exactly at the cutoff stays."""
    cutoff = as_of_column(as_of) - F.make_dt_interval(F.lit(days))
    return df.filter(F.col(column) >= cutoff)


def utc_hour(ts: Column) -> Column:
    """Truncate to the UTC hour whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def anomaly_rate_hourly(predictions: DataFrame, as_of=None, days: int = DEFAULTS.hourly_days) -> DataFrame:
    """Per hour of ``window_end``: scored windows, anomalous windows, their share."""
    return (
        trailing_days(predictions.select("window_end", "is_anomaly"), days, as_of)
        .groupBy(utc_hour(F.col("window_end")).alias("hour_ts"))
        .agg(
            F.count(F.lit(1)).alias("total_windows"),
            F.count_if(F.col("is_anomaly") == 1).alias("anomaly_count"),
        )
        .withColumn("anomaly_rate", F.col("anomaly_count") / F.col("total_windows"))
        .orderBy("hour_ts")
    )


def top_risky_devices(
    predictions: DataFrame,
    as_of=None,
    days: int = DEFAULTS.recent_days,
    limit: int = DEFAULTS.top_devices,
) -> DataFrame:
    """The ``limit`` devices with anomalies in the window, highest mean score first.

    Summaries cover every row of a device, not only its anomalous ones. Ties
    on the mean score (rounded to 9 places) go to the smaller device id. The
    per-device aggregate is combined map-side; the top-k needs no full sort.
    """
    summary = (
        trailing_days(predictions, days, as_of)
        .groupBy("device_id")
        .agg(
            F.count(F.lit(1)).alias("window_count"),
            F.count_if(F.col("is_anomaly") == 1).alias("anomaly_windows"),
            F.avg("anomaly_score").alias("avg_anomaly_score"),
            F.max("anomaly_score").alias("max_anomaly_score"),
            F.avg("temp_avg_5m").alias("avg_temp"),
            F.avg("vib_avg_5m").alias("avg_vibration"),
            F.max("risk_max_5m").alias("max_risk_score"),
        )
        .filter(F.col("anomaly_windows") > 0)
    )
    return summary.orderBy(
        F.round("avg_anomaly_score", 9).desc(), F.col("device_id").asc()
    ).limit(limit)


def recent_anomalies(
    predictions: DataFrame,
    as_of=None,
    days: int = DEFAULTS.recent_days,
    limit: int = DEFAULTS.recent_rows,
) -> DataFrame:
    """The latest ``limit`` anomalous windows, newest first, ties by device then start."""
    return (
        trailing_days(predictions.filter(F.col("is_anomaly") == 1), days, as_of)
        .select(
            "device_id",
            "window_start",
            "window_end",
            "temp_avg_5m",
            "temp_std_5m",
            "vib_avg_5m",
            "pressure_avg_5m",
            "risk_max_5m",
            "anomaly_score",
            "is_anomaly",
            "scored_at",
        )
        .orderBy(F.col("window_end").desc(), F.col("device_id").asc(), F.col("window_start").asc())
        .limit(limit)
    )


def temp_vs_anomaly(predictions: DataFrame, as_of=None, days: int = DEFAULTS.hourly_days) -> DataFrame:
    """Every scored window of the period with features, score and prediction."""
    return trailing_days(predictions, days, as_of).select(
        "device_id",
        F.col("window_end").alias("ts"),
        "temp_avg_5m",
        "vib_avg_5m",
        "pressure_avg_5m",
        "risk_max_5m",
        "anomaly_score",
        "is_anomaly",
    )


DASHBOARD_VIEWS = {
    "vw_iot_anomaly_rate_hourly": anomaly_rate_hourly,
    "vw_iot_top_risky_devices_24h": top_risky_devices,
    "vw_iot_recent_anomalies_24h": recent_anomalies,
    "vw_iot_temp_vs_anomaly": temp_vs_anomaly,
}

LAYER_DATABASES = ("bronze", "silver", "gold")


def publish_views(spark: SparkSession, predictions_path: str, warehouse: str) -> DataFrame:
    """Create the bronze, silver and gold databases and publish the dashboard
    queries as views over the predictions table stored at ``predictions_path``.

    The views read the table on every query and evaluate ``current_timestamp()``
    then, so they always show the latest scores. Returns one row per view.
    """
    for db in LAYER_DATABASES:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{warehouse}/{db}.db'")
    source = f"parquet.`{predictions_path}`"
    published = []
    for name in DASHBOARD_VIEWS:
        view_sql = _view_sql(name, source)
        spark.sql(f"CREATE OR REPLACE VIEW gold.{name} AS {view_sql}")
        published.append((f"gold.{name}", view_sql))
    return spark.createDataFrame(published, "view_name string, definition string")


def _view_sql(name: str, source: str) -> str:
    hour = "timestamp_seconds(floor(unix_seconds(window_end) / 3600) * 3600)"
    day = "current_timestamp() - INTERVAL 1 DAY"
    week = "current_timestamp() - INTERVAL 7 DAYS"
    if name == "vw_iot_anomaly_rate_hourly":
        return (
            f"SELECT {hour} AS hour_ts, count(*) AS total_windows, "
            "count_if(is_anomaly = 1) AS anomaly_count, "
            "count_if(is_anomaly = 1) / count(*) AS anomaly_rate "
            f"FROM {source} WHERE window_end >= {week} GROUP BY 1 ORDER BY hour_ts"
        )
    if name == "vw_iot_top_risky_devices_24h":
        return (
            "SELECT device_id, count(*) AS window_count, "
            "count_if(is_anomaly = 1) AS anomaly_windows, "
            "avg(anomaly_score) AS avg_anomaly_score, max(anomaly_score) AS max_anomaly_score, "
            "avg(temp_avg_5m) AS avg_temp, avg(vib_avg_5m) AS avg_vibration, "
            "max(risk_max_5m) AS max_risk_score "
            f"FROM {source} WHERE window_end >= {day} GROUP BY device_id "
            "HAVING anomaly_windows > 0 "
            "ORDER BY round(avg_anomaly_score, 9) DESC, device_id ASC LIMIT 50"
        )
    if name == "vw_iot_recent_anomalies_24h":
        return (
            "SELECT device_id, window_start, window_end, temp_avg_5m, temp_std_5m, vib_avg_5m, "
            "pressure_avg_5m, risk_max_5m, anomaly_score, is_anomaly, scored_at "
            f"FROM {source} WHERE is_anomaly = 1 AND window_end >= {day} "
            "ORDER BY window_end DESC, device_id ASC, window_start ASC LIMIT 500"
        )
    return (
        "SELECT device_id, window_end AS ts, temp_avg_5m, vib_avg_5m, pressure_avg_5m, "
        f"risk_max_5m, anomaly_score, is_anomaly FROM {source} WHERE window_end >= {week}"
    )


# Reference SQL (DuckDB) of the four dashboard queries at the current time.
ANOMALY_RATE_HOURLY_SQL = """
SELECT to_timestamp(floor(epoch(window_end) / 3600) * 3600) AS hour_ts,
       count(*) AS total_windows,
       count(*) FILTER (WHERE is_anomaly = 1) AS anomaly_count,
       CAST(count(*) FILTER (WHERE is_anomaly = 1) AS DOUBLE) / count(*) AS anomaly_rate
FROM device_anomalies
WHERE window_end >= now() - INTERVAL 168 HOUR
GROUP BY 1
ORDER BY hour_ts
"""

TOP_RISKY_DEVICES_SQL = """
SELECT device_id,
       count(*) AS window_count,
       count(*) FILTER (WHERE is_anomaly = 1) AS anomaly_windows,
       avg(anomaly_score) AS avg_anomaly_score,
       max(anomaly_score) AS max_anomaly_score,
       avg(temp_avg_5m) AS avg_temp,
       avg(vib_avg_5m) AS avg_vibration,
       max(risk_max_5m) AS max_risk_score
FROM device_anomalies
WHERE window_end >= now() - INTERVAL 24 HOUR
GROUP BY device_id
HAVING count(*) FILTER (WHERE is_anomaly = 1) > 0
ORDER BY round(avg(anomaly_score), 9) DESC, device_id ASC
LIMIT 50
"""

RECENT_ANOMALIES_SQL = """
SELECT device_id, window_start, window_end, temp_avg_5m, temp_std_5m, vib_avg_5m,
       pressure_avg_5m, risk_max_5m, anomaly_score, is_anomaly, scored_at
FROM device_anomalies
WHERE is_anomaly = 1 AND window_end >= now() - INTERVAL 24 HOUR
ORDER BY window_end DESC, device_id ASC, window_start ASC
LIMIT 500
"""

TEMP_VS_ANOMALY_SQL = """
SELECT device_id, window_end AS ts, temp_avg_5m, vib_avg_5m, pressure_avg_5m,
       risk_max_5m, anomaly_score, is_anomaly
FROM device_anomalies
WHERE window_end >= now() - INTERVAL 168 HOUR
"""
