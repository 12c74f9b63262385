"""Table access: the given Parquet tables and the pipeline's own tables.

Input tables are read by name from a directory holding ``<name>.parquet``.
Tables the pipeline writes (bronze, silver, gold, predictions, the run
history, streaming checkpoints, saved models) live under a workspace folder
taken from the session's ``spark.checkpoint.dir``, the shared folder a
cluster names for lineage cuts and checkpoints.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Explicit schemas of the input tables, so no job infers anything from data.
SENSOR_MESSAGES_SCHEMA = (
    "message_id bigint, received_at timestamp, topic string, payload binary, qos int"
)
ENRICHED_EVENTS_SCHEMA = (
    "record_id bigint, topic_partition int, partition_offset bigint, "
    "broker_ts timestamp, record_value binary"
)
GOLD_SCHEMA = (
    "device_id string, temp_avg_5m double, temp_std_5m double, vib_avg_5m double, "
    "pressure_avg_5m double, risk_max_5m double, window_start timestamp, window_end timestamp"
)
PREDICTIONS_SCHEMA = (
    "device_id string, window_start timestamp, window_end timestamp, temp_avg_5m double, "
    "temp_std_5m double, vib_avg_5m double, pressure_avg_5m double, risk_max_5m double, "
    "is_anomaly int, anomaly_score double, scored_at timestamp"
)
SCORED_BATCH_SCHEMA = (
    "device_id string, window_start timestamp, window_end timestamp, temp_avg_5m double, "
    "temp_std_5m double, vib_avg_5m double, pressure_avg_5m double, risk_max_5m double, "
    "is_anomaly int, anomaly_score double"
)
MODEL_RUNS_SCHEMA = (
    "run_id bigint, model_name string, model_version int, started_at timestamp, env string, "
    "status string, label_threshold double, train_window_days int, num_trees int, "
    "max_depth int, auc double, accuracy double, precision_pos double, recall_pos double, "
    "label_pos bigint, label_neg bigint, model_path string"
)

TABLE_SCHEMAS = {
    "sensor_messages": SENSOR_MESSAGES_SCHEMA,
    "enriched_events": ENRICHED_EVENTS_SCHEMA,
    "window_features": GOLD_SCHEMA,
    "device_anomalies": PREDICTIONS_SCHEMA,
    "score_updates": SCORED_BATCH_SCHEMA,
    "model_runs": MODEL_RUNS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Path of input table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """Path of input table ``name`` for a file stream source.

    A glob that matches the table whether it is stored as one Parquet file
    or as a folder of files; a stream source needs a pattern or a folder.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def workspace_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required. A single-machine session
    (``local`` master) without it gets a fresh folder of its own, which is
    also registered as the checkpoint folder for ``DataFrame.checkpoint``.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        import tempfile

        root = tempfile.mkdtemp(prefix="sensorlake-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared workspace."""
    return f"{workspace_root(spark)}/sensorlake/{job}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, unless it is there, so that a stream can wait for files in it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> bool:
    """Move a folder within its file system."""
    jvm = spark.sparkContext._jvm
    source_path, target_path = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(target)
    return bool(source_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(source_path, target_path))


def write_once(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write ``df`` to ``path`` unless an earlier attempt already committed it.

    The rows are written to a folder beside ``path``, hidden from readers, and
    renamed into place as a whole. ``path`` thus exists only when complete; a
    replayed micro-batch or a repeated job skips it, and nothing is ever deleted.
    """
    if path_exists(df.sparkSession, path):
        return
    parent, _, name = path.rpartition("/")
    staged = f"{parent}/_staged-{uuid.uuid4().hex}/{name}"
    df.write.partitionBy(*partition_by).parquet(staged)
    make_folder(df.sparkSession, parent)
    if not rename(df.sparkSession, staged, path):
        raise OSError(f"could not move {staged} to {path}")


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it has fewer partitions.

    Parsing and validating payloads is CPU-bound per row. A large input
    already arrives in many more splits than there are cores and is returned
    unchanged; a table stored as a few large row groups would otherwise be
    parsed by only a few tasks. Streaming inputs are returned unchanged.
    """
    if df.isStreaming:
        return df
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the input layout.
        return df
    if partitions >= cores:
        return df
    return df.repartition(cores)
