"""Runnable jobs: each reads the input tables from a directory and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword settings with the
pipeline's defaults. Jobs that write tables (bronze, silver, gold,
predictions, the run history, saved models) write under a fresh folder of
the shared workspace named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.config import DEFAULTS
from sensorlake.operators import enrich as E
from sensorlake.operators import layers as L
from sensorlake.operators import metrics as M
from sensorlake.operators import upsert as U
from sensorlake.plans import dashboards as D
from sensorlake.plans import models as MD
from sensorlake.plans import monitoring as W
from sensorlake.plans import training as T
from sensorlake.sources.tables import new_workspace, path_exists, read_table, spread_for_cpu, write_once


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_for_cpu(read_table(spark, data_dir, "sensor_messages"))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_for_cpu(read_table(spark, data_dir, "enriched_events"))


# ---------------------------------------------------------------- ingest


def route_topics_job(spark: SparkSession, data_dir: str, topic_filter: str = DEFAULTS.topic_filter) -> DataFrame:
    """Messages of ``sensor_messages`` matching ``topic_filter``, keyed by topic."""
    return E.route_topics(read_table(spark, data_dir, "sensor_messages"), topic_filter)


def enrich_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted, enriched records of the routed messages."""
    return E.enrich_messages(_messages(spark, data_dir))


def rejected_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed messages that enrichment refuses, with their first reason."""
    return E.rejected_messages(_messages(spark, data_dir))


def encode_enriched_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted records as the JSON bodies of the enriched stream."""
    return E.encode_enriched(E.enrich_messages(_messages(spark, data_dir)))


def risk_score_job(
    spark: SparkSession,
    data_dir: str,
    threshold: float = DEFAULTS.risk_temperature_threshold,
    temperature_scale: float = DEFAULTS.risk_temperature_scale,
    vibration_scale: float = DEFAULTS.risk_vibration_scale,
) -> DataFrame:
    """Risk score of each accepted message under the given constants."""
    return E.risk_scores(_messages(spark, data_dir), threshold, temperature_scale, vibration_scale)


def reject_summary_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly count and share of refused messages per reason."""
    return E.reject_summary_hourly(_messages(spark, data_dir))


# ---------------------------------------------------------------- layers


def bronze_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse enriched records into bronze and append them to a bronze table."""
    bronze = L.bronze_events(_records(spark, data_dir))
    path = f"{new_workspace(spark, 'bronze')}/bronze"
    bronze.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def silver_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows passing the silver checks, appended to a silver table."""
    silver = L.silver_clean(L.bronze_events(_records(spark, data_dir)))
    path = f"{new_workspace(spark, 'silver')}/silver"
    silver.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def silver_rejects_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count and share of enriched records the silver checks drop, by check."""
    bronze = L.bronze_events(_records(spark, data_dir), keep=("record_id", "broker_ts"))
    return L.silver_rejects_daily(bronze)


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.silver_clean(L.bronze_events(_records(spark, data_dir)))


def device_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding 5-minute window features per device from the enriched records."""
    return L.device_window_features(_silver(spark, data_dir))


def device_metrics_tumbling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-overlapping 5-minute window features per device."""
    return L.device_window_features(_silver(spark, data_dir), slide=None)


def raw_to_gold_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Raw messages to gold in one batch run, writing every layer under ``root``.

    Messages are classified once and written as one table partitioned by
    outcome: the quarantine (refused messages with their reason) and the
    enriched records (JSON values) are its two partitions, read back with
    ``quarantine_from_outcomes`` and ``enriched_from_outcomes``. Bronze,
    silver and gold are then derived from the enriched partition and
    written in turn. A run with the ``root`` of one that failed goes on after
    the last layer that was finished.
    """
    root = root or new_workspace(spark, "raw-to-gold")
    classified = E.classify_messages(E.routed_messages(_messages(spark, data_dir)))
    write_once(E.split_outcomes(classified), f"{root}/outcomes", "outcome")
    records = E.enriched_from_outcomes(spark.read.parquet(f"{root}/outcomes"))
    write_once(L.bronze_events(records, value="value"), f"{root}/bronze")
    write_once(L.silver_clean(spark.read.parquet(f"{root}/bronze")), f"{root}/silver")
    write_once(L.device_window_features(spark.read.parquet(f"{root}/silver")), f"{root}/gold")
    return spark.read.parquet(f"{root}/gold")


def rebuild_from_raw_job(spark: SparkSession, data_dir: str, root: str | None = None, env: str = DEFAULTS.env) -> DataFrame:
    """All layers, the anomaly model and the predictions table, built anew from the raw message history.

    Everything is written under ``root``: the layers of ``raw_to_gold_job``, the
    model as version 1 and champion of a new registry with its run report, and
    the predictions table with the scores of all complete windows. A run with the
    ``root`` of one that failed repeats only what was not finished.
    """
    root = root or new_workspace(spark, "rebuild")
    gold = raw_to_gold_job(spark, data_dir, root)
    registry = MD.ModelRegistry(spark, f"{root}/registry")
    if not registry.has_model(DEFAULTS.model_name):
        MD.train_anomaly_model(spark, gold, registry, env=env)
    model, _ = registry.load_champion(DEFAULTS.model_name)
    table = f"{root}/device_anomalies"
    if not path_exists(spark, table):
        stamp = U.run_time(spark)
        scored = U.prepare_batch(MD.score_windows(model, gold, stamp), stamp).withColumn(U.PARTITION_COLUMN, U.window_date())
        write_once(U.clustered(scored), table, U.PARTITION_COLUMN)
    return U.read_predictions(spark, table)


# ---------------------------------------------------------------- dashboards


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "device_anomalies")


def anomaly_rate_hourly_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Scored and anomalous windows per hour of the last seven days."""
    return D.anomaly_rate_hourly(_predictions(spark, data_dir), as_of)


def top_risky_devices_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The 50 devices with anomalies in the last day, highest mean score first."""
    return D.top_risky_devices(_predictions(spark, data_dir), as_of)


def recent_anomalies_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The latest 500 anomalous windows of the last day."""
    return D.recent_anomalies(_predictions(spark, data_dir), as_of)


def temp_vs_anomaly_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every scored window of the last seven days with features and score."""
    return D.temp_vs_anomaly(_predictions(spark, data_dir), as_of)


def publish_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard views over the predictions table of ``data_dir``."""
    warehouse = new_workspace(spark, "warehouse")
    return D.publish_views(spark, f"{data_dir.rstrip('/')}/device_anomalies.parquet", warehouse)


# ---------------------------------------------------------------- monitoring


def anomaly_incidents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping and touching anomalous windows of each device as incidents."""
    return W.anomaly_incidents(_predictions(spark, data_dir))


def incident_causes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The worst sensor reading of each incident and what drove its risk."""
    return W.incident_causes(W.anomaly_incidents(_predictions(spark, data_dir)), _silver(spark, data_dir))


def fleet_status_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Each device's last valid reading and latest anomaly score at ``as_of``."""
    return W.fleet_status(_silver(spark, data_dir), _predictions(spark, data_dir), as_of)


def feature_drift_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The model's features in the latest day against the week before.

    ``as_of`` defaults to the freshest window end that is not in the future.
    """
    gold = _gold(spark, data_dir)
    return W.feature_drift(gold, as_of if as_of is not None else MD.anchor_time(gold))


# ---------------------------------------------------------------- metrics


def roc_auc_job(spark: SparkSession, data_dir: str, threshold: float = DEFAULTS.label_threshold) -> DataFrame:
    """Exact ROC AUC of the stored predictions."""
    return M.roc_auc(_predictions(spark, data_dir), threshold)


def roc_auc_binned_job(spark: SparkSession, data_dir: str, threshold: float = DEFAULTS.label_threshold) -> DataFrame:
    """ROC AUC from at most 1,000 score thresholds, as MLlib computes it."""
    return M.roc_auc_binned(_predictions(spark, data_dir), threshold)


def confusion_matrix_job(spark: SparkSession, data_dir: str, threshold: float = DEFAULTS.label_threshold) -> DataFrame:
    """Confusion counts of the stored predictions."""
    return M.confusion_matrix(_predictions(spark, data_dir), threshold)


def classification_metrics_job(spark: SparkSession, data_dir: str, threshold: float = DEFAULTS.label_threshold) -> DataFrame:
    """Accuracy, precision and recall of the stored predictions."""
    return M.classification_metrics(_predictions(spark, data_dir), threshold)


def evaluation_report_job(
    spark: SparkSession,
    data_dir: str,
    threshold: float = DEFAULTS.label_threshold,
    env: str = DEFAULTS.env,
    history_path: str | None = None,
) -> DataFrame:
    """The report row, also appended to the run history of reports.

    ``history_path`` names a persistent history table; without it the row
    goes to a history table of this run in the workspace. Returns this
    run's row.
    """
    report = M.evaluation_report(_predictions(spark, data_dir), threshold, env)
    path = history_path or f"{new_workspace(spark, 'evaluation')}/evaluation_runs"
    run_id = uuid.uuid4().hex
    report.withColumns({"run_id": F.lit(run_id), "evaluated_at": F.current_timestamp()}).write.mode(
        "append"
    ).parquet(path)
    return spark.read.parquet(path).filter(F.col("run_id") == run_id).drop("run_id", "evaluated_at")


# ---------------------------------------------------------------- predictions table


def _predictions_copy(spark: SparkSession, data_dir: str, root: str) -> str:
    """Path of a predictions table under ``root`` that starts as ``device_anomalies``."""
    table = f"{root}/device_anomalies"
    rows = _predictions(spark, data_dir).withColumn(U.PARTITION_COLUMN, U.window_date())
    U.clustered(rows).write.partitionBy(U.PARTITION_COLUMN).parquet(table)
    return table


def upsert_predictions_job(spark: SparkSession, data_dir: str, run_at=None) -> DataFrame:
    """Merge ``score_updates`` into a copy of ``device_anomalies``."""
    table = _predictions_copy(spark, data_dir, new_workspace(spark, "predictions"))
    return U.upsert_predictions(spark, table, read_table(spark, data_dir, "score_updates"), run_at)


def create_predictions_table_job(spark: SparkSession, data_dir: str, run_at=None) -> DataFrame:
    """First write of a predictions table from ``score_updates``."""
    table = f"{new_workspace(spark, 'predictions')}/device_anomalies"
    return U.create_predictions_table(spark, table, read_table(spark, data_dir, "score_updates"), run_at)


# ---------------------------------------------------------------- training data


def _gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "window_features")


def training_set_job(spark: SparkSession, data_dir: str, as_of=None, days: int = DEFAULTS.train_window_days,
                     threshold: float = DEFAULTS.label_threshold) -> DataFrame:
    """Recent complete gold windows with their risk-threshold label."""
    return T.training_set(_gold(spark, data_dir), as_of, days, threshold)


def label_distribution_job(spark: SparkSession, data_dir: str, as_of=None, days: int = DEFAULTS.train_window_days,
                           threshold: float = DEFAULTS.label_threshold) -> DataFrame:
    """Training rows per label."""
    return T.label_distribution(T.training_set(_gold(spark, data_dir), as_of, days, threshold))


def class_weights_job(spark: SparkSession, data_dir: str, as_of=None, days: int = DEFAULTS.train_window_days,
                      threshold: float = DEFAULTS.label_threshold) -> DataFrame:
    """Per-label class weights; fails when a class is missing."""
    return T.class_weight_table(T.training_set(_gold(spark, data_dir), as_of, days, threshold))


def feature_vectors_job(spark: SparkSession, data_dir: str, as_of=None, days: int = DEFAULTS.train_window_days,
                        threshold: float = DEFAULTS.label_threshold) -> DataFrame:
    """The model's input vector of each training row."""
    return T.feature_vectors(T.training_set(_gold(spark, data_dir), as_of, days, threshold))


def train_test_split_job(spark: SparkSession, data_dir: str, as_of=None, seed: int = DEFAULTS.split_seed,
                         days: int = DEFAULTS.train_window_days, threshold: float = DEFAULTS.label_threshold) -> DataFrame:
    """Each training row tagged 'train' or 'test'."""
    split = T.train_test_split(T.training_set(_gold(spark, data_dir), as_of, days, threshold), seed)
    return split.select("device_id", "window_start", "window_end", "label", "split")


# ---------------------------------------------------------------- model


def _registry(spark: SparkSession, data_dir: str, root: str | None = None) -> MD.ModelRegistry:
    """The model registry: ``root`` when given (a persistent deployment), else a
    fresh one for this run. Either way the versions of ``model_runs`` count."""
    return MD.ModelRegistry(
        spark, root or new_workspace(spark, "registry"), seed_runs=read_table(spark, data_dir, "model_runs")
    )


def model_selection_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Grid search over the train side; the training window ends at the freshest gold data."""
    gold = _gold(spark, data_dir)
    rows, _ = MD.prepared_training(gold, as_of if as_of is not None else MD.anchor_time(gold))
    _, selection = MD.model_selection(rows.filter(F.col("split") == "train"))
    return spark.createDataFrame(selection, MD.MODEL_SELECTION_SCHEMA)


def train_anomaly_model_job(
    spark: SparkSession, data_dir: str, as_of=None, env: str = DEFAULTS.env, registry_root: str | None = None,
    days: int = DEFAULTS.train_window_days, threshold: float = DEFAULTS.label_threshold, model_name: str = DEFAULTS.model_name,
) -> DataFrame:
    """One training run on gold; returns its report row."""
    run = MD.train_anomaly_model(
        spark, _gold(spark, data_dir), _registry(spark, data_dir, registry_root), as_of=as_of,
        days=days, threshold=threshold, env=env, model_name=model_name,
    )
    return spark.createDataFrame([run["report"]], MD.TRAINING_REPORT_SCHEMA)


def model_signature_sample_job(spark: SparkSession, data_dir: str, as_of=None, registry_root: str | None = None) -> DataFrame:
    """Up to 500 training inputs with the champion's predictions, as stored with the model.

    The champion is the one under ``registry_root``; without one, a model is trained on gold first.
    """
    registry = _registry(spark, data_dir, registry_root)
    if not registry.has_model(DEFAULTS.model_name):
        MD.train_anomaly_model(spark, _gold(spark, data_dir), registry, as_of=as_of)
    return spark.read.parquet(MD.signature_path(registry.champion(DEFAULTS.model_name).first()["model_path"]))


def champion_model_job(spark: SparkSession, data_dir: str, model_name: str | None = None) -> DataFrame:
    """The highest registered version of each model name in ``model_runs``."""
    return MD.champion_versions(read_table(spark, data_dir, "model_runs"), model_name)


def score_anomalies_job(
    spark: SparkSession, data_dir: str, as_of=None, since=None, registry_root: str | None = None, table: str | None = None
) -> DataFrame:
    """Score gold with the champion and upsert the scores.

    The champion is the one stored under ``registry_root``; without one, a
    model is trained on gold first. The scores are merged into the predictions
    table ``table``, of which only the dates scored are read and rewritten.
    Without ``table``, a copy of ``device_anomalies`` in the workspace takes them.

    Returns the scored rows.
    """
    gold = _gold(spark, data_dir)
    registry = _registry(spark, data_dir, registry_root)
    if not registry.has_model(DEFAULTS.model_name):
        MD.train_anomaly_model(spark, gold, registry, as_of=as_of)
    model, _ = registry.load_champion(DEFAULTS.model_name)
    stamp = U.run_time(spark)
    to_score = gold if since is None else gold.filter(F.col("window_end") >= D.as_of_column(since))
    root = new_workspace(spark, "scoring")
    write_once(MD.score_windows(model, to_score, stamp), f"{root}/scored")
    scored = spark.read.parquet(f"{root}/scored")
    if table is None:
        table = _predictions_copy(spark, data_dir, root)
    U.upsert_predictions(spark, table, scored, stamp)
    return scored


def score_since_job(spark: SparkSession, data_dir: str, since=None, registry_root: str | None = None, table: str | None = None) -> DataFrame:
    """Incremental scoring of gold windows ending at or after ``since``, merged as in ``score_anomalies_job``.

    Without ``since`` the bound is the start of the freshest day of gold data.
    """
    if since is None:
        since = MD.anchor_time(_gold(spark, data_dir)).replace(hour=0, minute=0, second=0, microsecond=0)
    return score_anomalies_job(spark, data_dir, since=since, registry_root=registry_root, table=table)
