"""The bronze, silver and gold layers as named tables, refreshed by streams.

Each table is readable in SQL by its name; its files and the streams'
checkpoints lie in a folder that the caller names. A refresh takes up what is
new since the last one in that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.config import DEFAULTS
from sensorlake.operators import layers as L
from sensorlake.sources.tables import ENRICHED_EVENTS_SCHEMA
from sensorlake.streaming import pipeline as P

BRONZE_TABLE = "bronze.sensor_events"
SILVER_TABLE = "silver.sensor_clean"
GOLD_TABLE = "gold.device_metrics"
LAYER_TABLES = {BRONZE_TABLE: P.BRONZE_SCHEMA, SILVER_TABLE: P.BRONZE_SCHEMA, GOLD_TABLE: P.GOLD_SCHEMA}


def name_layer_tables(spark: SparkSession, root: str) -> None:
    """Let the three names stand for the tables under ``root``.

    Missing databases and tables are created. A name that stood for another
    folder's table is moved here; that folder keeps its files.
    """
    for name, schema in LAYER_TABLES.items():
        location = f"{root.rstrip('/')}/tables/{name}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet LOCATION '{location}'")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)


def _append_to(stream: DataFrame, table: str, root: str) -> None:
    """Append what is new to a named table, and wait for it."""
    writer = stream.writeStream.outputMode("append").option("checkpointLocation", f"{root.rstrip('/')}/checkpoints/{table}")
    P.drain(writer.trigger(availableNow=True).toTable(table))


def refresh_named_tables(spark: SparkSession, records_path: str, root: str, watermark: str = DEFAULTS.watermark_delay) -> None:
    """One refresh: new records into bronze, new bronze rows into silver, finished windows of new silver rows into gold.

    ``records_path`` is a folder or file pattern of enriched records.
    """
    name_layer_tables(spark, root)
    _append_to(L.bronze_events(P.file_source(spark, records_path, ENRICHED_EVENTS_SCHEMA)), BRONZE_TABLE, root)
    _append_to(L.silver_clean(spark.readStream.table(BRONZE_TABLE)), SILVER_TABLE, root)
    readings = spark.readStream.table(SILVER_TABLE).withWatermark("event_time_ts", watermark)
    _append_to(L.device_window_features(readings), GOLD_TABLE, root)


def table_sizes(spark: SparkSession) -> dict[str, int]:
    """Rows of each named table, from file statistics."""
    for name in LAYER_TABLES:
        spark.catalog.refreshTable(name)
    return {name: spark.table(name).count() for name in LAYER_TABLES}
