"""The anomaly model: training run, registry, champion and scoring on the sf0.01 tables."""

import os

import pytest
from pyspark.sql import functions as F

from sensorlake.operators.metrics import exact_roc_auc, risk_label
from sensorlake.plans import models as MD
from sensorlake.sources.tables import new_workspace, read_table


@pytest.fixture(scope="module")
def trained(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    gold = read_table(spark, data, "window_features")
    runs = read_table(spark, data, "model_runs")
    registry = MD.ModelRegistry(spark, new_workspace(spark, "test-registry"), seed_runs=runs)
    # A one-setting grid keeps the test quick; the library default is the full grid.
    run = MD.train_anomaly_model(spark, gold, registry, num_trees_grid=(20,), max_depth_grid=(5,))
    return gold, runs, registry, run


def test_run_registers_next_version(trained):
    gold, runs, registry, run = trained
    top = runs.filter(F.col("model_name") == MD.DEFAULTS.model_name).agg(F.max("model_version")).first()[0]
    assert run["report"]["model_version"] == top + 1
    champion = registry.champion(MD.DEFAULTS.model_name).first()
    assert champion.model_version == top + 1 and champion.model_path == run["model_path"]
    assert run["report"]["auc"] >= 0.9 and run["report"]["accuracy"] >= 0.85


def test_champion_scores_meet_quality_floor(spark, trained):
    gold, _, registry, _ = trained
    model, _ = registry.load_champion(MD.DEFAULTS.model_name)
    scored = MD.score_windows(model, gold).cache()
    assert scored.count() == gold.filter(MD._complete_inputs()).count()
    bad = scored.filter(
        (F.col("anomaly_score") < 0) | (F.col("anomaly_score") > 1)
        | ((F.col("anomaly_score") > 0.5) != (F.col("is_anomaly") == 1))
    )
    assert bad.count() == 0
    quality = exact_roc_auc(scored, risk_label(), F.col("anomaly_score"), F.col("is_anomaly")).first()
    assert quality.auc >= 0.9
    assert (quality.tp + quality.tn) / scored.count() >= 0.85
    per_features = scored.groupBy("temp_avg_5m", "temp_std_5m", "vib_avg_5m", "pressure_avg_5m").agg(
        F.countDistinct("anomaly_score").alias("n"))
    assert per_features.filter("n > 1").count() == 0
    assert scored.select(F.countDistinct("scored_at")).first()[0] == 1


def test_signature_sample_rows_come_from_training(spark, trained):
    _, _, _, run = trained
    sample = spark.read.parquet(run["signature_path"])
    assert 0 < sample.count() <= 500
    assert set(sample.columns) == {"temp_avg_5m", "temp_std_5m", "vib_avg_5m", "pressure_avg_5m", "prediction"}
    assert sample.filter(~F.col("prediction").isin(0.0, 1.0)).count() == 0


def test_missing_name_has_no_champion(spark, trained):
    _, runs, _, _ = trained
    with pytest.raises(MD.NoChampionError):
        MD.champion_versions(runs, "no.such.model")


def test_scoring_since_a_bound_leaves_older_predictions(spark, trained, data_root):
    import datetime as dt

    from sensorlake.operators import upsert as U

    gold, _, registry, _ = trained
    model, _ = registry.load_champion(MD.DEFAULTS.model_name)
    since = dt.datetime(2026, 2, 20)
    run_at = dt.datetime(2026, 3, 1)
    scored = MD.score_windows(model, gold.filter(F.col("window_end") >= F.lit(since)), run_at)
    target = read_table(spark, os.path.join(data_root, "sf0.01"), "device_anomalies")
    table = f"{new_workspace(spark, 'test-since')}/device_anomalies"
    U.clustered(target.withColumn(U.PARTITION_COLUMN, U.window_date())).write.partitionBy(U.PARTITION_COLUMN).parquet(table)
    merged = U.upsert_predictions(spark, table, scored, run_at)
    older = target.filter(F.col("window_end") < F.lit(since))
    assert older.exceptAll(merged).count() == 0
    assert merged.filter(F.col("window_end") < F.lit(since)).count() == older.count()
    assert merged.filter(F.col("scored_at") == F.lit(run_at)).count() == scored.distinct().count()


def test_scoring_merges_into_the_named_table(spark, trained, data_root, monkeypatch):
    from sensorlake.operators import upsert as U
    from sensorlake.plans import jobs

    _, _, registry, _ = trained
    data, folder = os.path.join(data_root, "sf0.01"), new_workspace(spark, "test-named-table")
    table = jobs._predictions_copy(spark, data, folder)
    before = {row.window_date: row.files for row in _files_by_date(spark, table)}
    monkeypatch.setattr(jobs, "_predictions_copy", lambda *_: pytest.fail("a named table is not copied"))
    scored = jobs.score_since_job(spark, data, "2026-02-20 00:00:00", registry.root, table)
    after = {row.window_date: row.files for row in _files_by_date(spark, table)}
    touched = {row[0] for row in scored.select(U.window_date()).distinct().collect()}
    assert {date for date in after if after[date] != before.get(date)} == touched
    keys = ["device_id", "window_start", "window_end", "anomaly_score"]
    assert scored.select(keys).subtract(U.read_predictions(spark, table).select(keys)).isEmpty()


def _files_by_date(spark, table):
    files = spark.read.parquet(table).select("window_date", F.col("_metadata.file_name").alias("file"))
    return files.groupBy("window_date").agg(F.sort_array(F.collect_set("file")).alias("files")).collect()


def test_signature_sample_is_read_from_the_champion(spark, trained, data_root, monkeypatch):
    from sensorlake.plans import jobs

    _, _, registry, run = trained
    monkeypatch.setattr(MD, "train_anomaly_model", lambda *args, **kwargs: pytest.fail("a stored champion needs no training"))
    sample = jobs.model_signature_sample_job(spark, os.path.join(data_root, "sf0.01"), registry_root=registry.root)
    assert sorted(sample.collect()) == sorted(spark.read.parquet(run["signature_path"]).collect())


def test_grid_search_compares_four_settings(spark, data_root):
    from sensorlake.plans import jobs

    found = jobs.model_selection_job(spark, os.path.join(data_root, "sf0.001")).collect()
    settings = [(50, 5), (50, 10), (100, 5), (100, 10)]
    assert [(r.num_trees, r.max_depth) for r in found] == settings
    best = max(r.mean_auc for r in found)
    assert 0.9 <= best <= 1 and [r.chosen for r in found].index(True) == [r.mean_auc for r in found].index(best)
    assert sum(r.chosen for r in found) == 1


def test_grid_search_takes_the_first_of_equal_settings(spark):
    """Made-up rows that any forest separates."""
    rows = [(*[float(k % 2)] * 4, k % 2, 1.0) for k in range(80)]
    train = spark.createDataFrame(rows, "temp_avg_5m double, temp_std_5m double, vib_avg_5m double, pressure_avg_5m double, label int, class_weight double")
    _, found = MD.model_selection(train, num_trees_grid=(3, 5), max_depth_grid=(2, 3))
    assert {r[2] for r in found} == {1.0} and [r[3] for r in found] == [True, False, False, False]


def test_rebuild_goes_on_after_a_failed_stage(spark, data_root, monkeypatch):
    from sensorlake.plans import jobs

    data, root = os.path.join(data_root, "sf0.01"), new_workspace(spark, "test-rebuild")
    train = MD.train_anomaly_model

    def fail(*_, **__):
        raise RuntimeError("made up for the test")

    monkeypatch.setattr(MD, "train_anomaly_model", fail)
    with pytest.raises(RuntimeError):
        jobs.rebuild_from_raw_job(spark, data, root)
    gold = spark.read.parquet(f"{root}/gold").inputFiles()
    # One setting keeps the test quick.
    monkeypatch.setattr(MD, "train_anomaly_model", lambda *args, **kwargs: train(*args, **kwargs, num_trees_grid=(20,), max_depth_grid=(5,)))
    scored = jobs.rebuild_from_raw_job(spark, data, root).cache()
    assert spark.read.parquet(f"{root}/gold").inputFiles() == gold
    complete = jobs.raw_to_gold_job(spark, data, root).filter(MD._complete_inputs())
    columns = complete.columns
    assert scored.select(columns).exceptAll(complete).isEmpty() and complete.exceptAll(scored.select(columns)).isEmpty()
    quality = exact_roc_auc(scored, risk_label(), F.col("anomaly_score"), F.col("is_anomaly")).first()
    assert quality.auc >= 0.9 and (quality.tp + quality.tn) / scored.count() >= 0.85
    runs = MD.ModelRegistry(spark, f"{root}/registry").runs().collect()
    assert [(r.model_version, r.status) for r in runs] == [(1, "REGISTERED")]
    assert scored.select("scored_at").distinct().count() == 1
    monkeypatch.setattr(MD, "train_anomaly_model", fail)
    assert jobs.rebuild_from_raw_job(spark, data, root).exceptAll(scored).isEmpty()


def test_scoring_job_uses_the_stored_champion(spark, trained, data_root, monkeypatch):
    from sensorlake.plans import jobs

    gold, _, registry, _ = trained
    monkeypatch.setattr(MD, "train_anomaly_model", lambda *args, **kwargs: pytest.fail("a stored champion needs no training"))
    since = MD.anchor_time(gold).replace(hour=0, minute=0, second=0, microsecond=0)
    scored = jobs.score_since_job(spark, os.path.join(data_root, "sf0.01"), registry_root=registry.root)
    expected = gold.filter(MD._complete_inputs() & (F.col("window_end") >= F.lit(since)))
    assert scored.count() == expected.count() > 0
    keys = ["device_id", "window_start", "window_end"]
    assert scored.select(keys).exceptAll(expected.select(keys)).isEmpty()


def test_training_rows_of_one_file_are_spread_over_all_cores(spark):
    minute = "make_interval(0, 0, 0, 0, 0, cast(id % 500 as int))"
    gold = spark.range(0, 4000, 1, 1).selectExpr(
        "concat('d', id div 500) device_id", "id + 0.5D temp_avg_5m", "1D temp_std_5m", "2D vib_avg_5m", "3D pressure_avg_5m",
        "double(id % 2) risk_max_5m", f"timestamp'2026-02-01' + {minute} window_start", f"timestamp'2026-02-01 00:05:00' + {minute} window_end")
    rows, _ = MD.prepared_training(gold, as_of="2026-02-02 00:00:00")
    shares = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    cores = spark.sparkContext.defaultParallelism
    assert len(shares) == cores and sum(shares) == 4000 and max(shares) < 1.5 * 4000 / cores
