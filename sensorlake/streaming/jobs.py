"""Streaming jobs over the input tables: each runs its stages and returns the result table.

Input tables are read as file streams. Each job drains the available input
with awaited available-now stages and returns the table the last stage
produced. Tables and checkpoints go to ``root``; a later call with the same
``root`` continues from them and handles only new input. Without it a call
starts from empty tables in a fresh folder of the shared workspace.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.config import DEFAULTS
from sensorlake.operators import layers as L
from sensorlake.operators import upsert as U
from sensorlake.plans import models as MD
from sensorlake.sources.tables import make_folder, new_workspace, path_exists, read_table, spread_for_cpu, stream_path, write_once
from sensorlake.streaming import late_data as LD
from sensorlake.streaming import live
from sensorlake.streaming import named_tables as N
from sensorlake.streaming import pipeline as P
from sensorlake.streaming import redelivery


def _paths(spark: SparkSession, job: str, root: str | None = None) -> P.LayerPaths:
    return P.LayerPaths(root or new_workspace(spark, job))


def stream_enrich_job(spark: SparkSession, data_dir: str, starting: str = "earliest", root: str | None = None) -> DataFrame:
    """Enrich the raw message stream; returns the enriched records decoded."""
    paths = _paths(spark, "stream-enrich", root)
    P.drain(
        P.run_enrich_stream(
            spark,
            stream_path(data_dir, "sensor_messages"),
            paths.enriched,
            paths.quarantine,
            paths.checkpoint("enrich"),
            starting,
        )
    )
    return decoded_enriched(spark, paths.enriched)


def decoded_enriched(spark: SparkSession, enriched_path: str) -> DataFrame:
    """The enriched output read back as typed records keyed by message id."""
    records = P.read_layer(spark, enriched_path, P.ENRICHED_OUTPUT_SCHEMA)
    fields = ", ".join(f"{n} {t}" for n, t in L.ENRICHED_FIELDS)
    parsed = records.select(
        F.col("record_id").alias("message_id"), F.from_json(F.col("value").cast("string"), fields).alias("r")
    )
    return parsed.select("message_id", *[F.col(f"r.{n}").alias(n) for n, _ in L.ENRICHED_FIELDS])


def stream_bronze_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream ``enriched_events`` into a bronze table; returns the table."""
    paths = _paths(spark, "stream-bronze", root)
    P.drain(P.run_bronze_stream(spark, stream_path(data_dir, "enriched_events"), paths.bronze, paths.checkpoint("bronze")))
    return P.read_layer(spark, paths.bronze, P.BRONZE_SCHEMA)


def stream_silver_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream bronze, then silver from it; returns the silver table."""
    paths = _paths(spark, "stream-silver", root)
    P.drain(P.run_bronze_stream(spark, stream_path(data_dir, "enriched_events"), paths.bronze, paths.checkpoint("bronze")))
    P.drain(P.run_silver_stream(spark, paths.bronze, paths.silver, paths.checkpoint("silver")))
    return P.read_layer(spark, paths.silver, P.BRONZE_SCHEMA)


def stream_device_metrics_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream bronze, silver and watermarked gold; returns the gold table."""
    paths = _paths(spark, "stream-gold", root)
    P.refresh_layers(spark, stream_path(data_dir, "enriched_events"), paths)
    return P.read_layer(spark, paths.gold, P.GOLD_SCHEMA)


def refresh_layers_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One scheduled refresh: bronze, silver, gold in order."""
    paths = _paths(spark, "refresh-layers", root)
    P.refresh_layers(spark, stream_path(data_dir, "enriched_events"), paths)
    return P.read_layer(spark, paths.gold, P.GOLD_SCHEMA)


def _arrivals(spark: SparkSession, data_dir: str, landing: str, split: int | None = None) -> Iterator[None]:
    """Let the enriched records arrive in ``landing`` in two parts by ``record_id``: one at each step.

    The first part has the records below ``split``, by default the lower half.
    """
    records = read_table(spark, data_dir, "enriched_events")
    if split is None:
        split = _id_above(records, records.count() // 2)
    records.filter(F.col("record_id") < split).write.parquet(f"{landing}/part-1")
    yield
    records.filter(F.col("record_id") >= split).write.parquet(f"{landing}/part-2")
    yield


def _id_above(records: DataFrame, count: int, column: str = "record_id") -> int:
    """The bound that has ``count`` records below it, for unique ids.

    Each pass counts the records of a thousand equal ranges and goes on in the one that holds the bound.
    """
    low, high = records.agg(F.min(column), F.max(column) + 1).first()
    while low is not None and high - low > 1:
        width = (high - low + 999) // 1000
        inside = records.filter((F.col(column) >= low) & (F.col(column) < high))
        ranges = inside.groupBy(F.floor((F.col(column) - low) / width).alias("range")).count()
        for number, held in sorted(map(tuple, ranges.collect())):
            if held > count:
                low, high = low + number * width, min(high, low + (number + 1) * width)
                break
            count -= held
        else:
            return high
    return low or 0


def continued_refresh_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Three refreshes of the named layer tables, and the rows that each one added.

    Half of the records are there at the first refresh, the rest at the second;
    the third finds nothing new. Tables and checkpoints go to ``root``.
    """
    root = root or new_workspace(spark, "continued-refresh")
    arrivals = _arrivals(spark, data_dir, f"{root}/landing")
    N.name_layer_tables(spark, root)
    before, rows = N.table_sizes(spark), []
    for refresh in (1, 2, 3):
        next(arrivals, None)
        N.refresh_named_tables(spark, f"{root}/landing/*/*.parquet", root)
        after = N.table_sizes(spark)
        rows += [(refresh, name, after[name] - before[name], after[name]) for name in after]
        before = after
    return spark.createDataFrame(rows, "refresh int, table_name string, rows_added bigint, total_rows bigint")


def stream_resume_job(spark: SparkSession, data_dir: str, split: int | None = None) -> DataFrame:
    """Bronze, silver and gold streams stopped after the first part of the records and resumed for the rest.

    Returns the silver table. A further run without new input must append
    nothing, and no gold window may appear twice; either failure raises.
    """
    paths = _paths(spark, "stream-resume")
    landing = f"{paths.root}/landing"
    for _ in _arrivals(spark, data_dir, landing, split):
        P.refresh_layers(spark, f"{landing}/*/*.parquet", paths)
    layers = ((paths.bronze, P.BRONZE_SCHEMA), (paths.silver, P.BRONZE_SCHEMA), (paths.gold, P.GOLD_SCHEMA))
    before = [P.read_layer(spark, path, schema).count() for path, schema in layers]
    P.refresh_layers(spark, f"{landing}/*/*.parquet", paths)
    after = [P.read_layer(spark, path, schema).count() for path, schema in layers]
    if after != before:
        raise RuntimeError(f"a run without new input appended rows: {before} -> {after}")
    gold = P.read_layer(spark, paths.gold, P.GOLD_SCHEMA)
    if not gold.groupBy("device_id", "window_start").count().filter("count > 1").isEmpty():
        raise RuntimeError("a gold window was emitted twice")
    return P.read_layer(spark, paths.silver, P.BRONZE_SCHEMA)


def live_ingest_job(spark: SparkSession, data_dir: str, interval: str = "2 seconds", portions: int = 3, root: str | None = None) -> DataFrame:
    """The silver table of a live service that raw messages reach while it runs.

    The first half of the messages, by ``message_id``, arrives in ``portions``
    during the first run; the rest before the second, which goes on from the
    checkpoints under ``root``.
    """
    root = root or new_workspace(spark, "live-ingest")
    messages = read_table(spark, data_dir, "sensor_messages")
    landing, half = f"{root}/landing", messages.count() // 2
    make_folder(spark, landing)
    bounds = [_id_above(messages, half * k // portions, "message_id") for k in range(1, portions + 1)]
    arrived = F.lit(False)
    with live.LiveIngest(spark, f"{landing}/*/*.parquet", root, interval):
        for k, bound in enumerate(bounds):
            write_once(messages.filter((F.col("message_id") < bound) & ~arrived), f"{landing}/part-{k}")
            arrived = F.col("message_id") < bound
    write_once(messages.filter(~arrived), f"{landing}/part-{portions}")
    with live.LiveIngest(spark, f"{landing}/*/*.parquet", root, interval) as service:
        pass
    return P.read_layer(spark, service.paths.silver, P.BRONZE_SCHEMA).withColumnRenamed("record_id", "message_id")


def _arrived_readings(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Silver readings with their arrival at the broker, parsed once and stored in ``folder``."""
    records = spread_for_cpu(read_table(spark, data_dir, "enriched_events"))
    silver = L.silver_clean(L.bronze_events(records, keep=("record_id", "broker_ts")))
    write_once(silver.select("device_id", "event_time_ts", "temperature", "vibration", "pressure", "risk_score", "broker_ts"), f"{folder}/readings")
    return spark.read.parquet(f"{folder}/readings")


def stream_late_data_job(spark: SparkSession, data_dir: str, trigger_interval: str = "10 minutes") -> DataFrame:
    """Per window, silver readings the gold stream drops as late when records
    arrive in broker-time refreshes of ``trigger_interval``."""
    readings = _arrived_readings(spark, data_dir, new_workspace(spark, "late-data"))
    return LD.late_readings(readings, "broker_ts", trigger_interval)


def repair_late_windows_job(spark: SparkSession, data_dir: str, trigger_interval: str = "10 minutes", root: str | None = None) -> DataFrame:
    """Repair the gold table that refreshes every ``trigger_interval`` left without late readings.

    The table is ``gold`` under ``root``, where a later call finds it; it is
    first written as those refreshes leave it.
    """
    folder = root or new_workspace(spark, "late-windows")
    readings = _arrived_readings(spark, data_dir, folder)
    if not path_exists(spark, f"{folder}/gold"):
        LD.write_gold(LD.refreshed_gold(readings, "broker_ts", trigger_interval), f"{folder}/gold")
    return LD.repair_late_windows(spark, f"{folder}/gold", readings, "broker_ts", trigger_interval)


def repair_repeated_readings_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Repair the gold table in which re-sent records count each time.

    The table is ``gold`` under ``root``, where a later call finds it; it is
    first written from all readings.
    """
    folder = root or new_workspace(spark, "repeated-readings")
    records = spread_for_cpu(read_table(spark, data_dir, "enriched_events")).withColumn("digest", F.sha2("record_value", 256))
    silver = L.silver_clean(L.bronze_events(records, keep=("record_id", "digest")))
    write_once(silver.select("record_id", "digest", "device_id", "event_time_ts", "temperature", "vibration", "pressure", "risk_score"), f"{folder}/readings")
    readings = spark.read.parquet(f"{folder}/readings")
    if not path_exists(spark, f"{folder}/gold"):
        LD.write_gold(L.device_window_features(readings), f"{folder}/gold")
    return redelivery.repair_repeated_readings(spark, f"{folder}/gold", readings)


def stream_raw_to_gold_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Chained streams: enrich, bronze, silver and watermarked gold, each checkpointed."""
    paths = _paths(spark, "stream-raw-to-gold", root)
    P.drain(
        P.run_enrich_stream(
            spark,
            stream_path(data_dir, "sensor_messages"),
            paths.enriched,
            paths.quarantine,
            paths.checkpoint("enrich"),
        )
    )
    P.refresh_layers(
        spark,
        P.enriched_files(paths.enriched),
        paths,
        value="value",
        schema=P.ENRICHED_OUTPUT_SCHEMA,
    )
    return P.read_layer(spark, paths.gold, P.GOLD_SCHEMA)


def refresh_all_job(spark: SparkSession, data_dir: str, env: str = DEFAULTS.env, root: str | None = None) -> DataFrame:
    """The scheduled refresh: layers, then training, champion scoring of all
    gold and the predictions upsert. Returns the predictions table."""
    paths = _paths(spark, "refresh-all", root)
    P.refresh_layers(spark, stream_path(data_dir, "enriched_events"), paths)
    gold = P.read_layer(spark, paths.gold, P.GOLD_SCHEMA)
    registry = MD.ModelRegistry(spark, paths.registry, seed_runs=read_table(spark, data_dir, "model_runs"))
    MD.train_anomaly_model(spark, gold, registry, env=env)
    model, _ = registry.load_champion(DEFAULTS.model_name)
    stamp = U.run_time(spark)
    scored = MD.score_windows(model, gold, stamp)
    return U.upsert_predictions(spark, paths.predictions, scored, stamp)
