"""The anomaly model: grid search, training run, registry, champion and scoring.

The model is a Spark ML ``PipelineModel`` of a ``VectorAssembler`` over the
four window features and a class-weighted ``RandomForestClassifier``, so
feature assembly and forest are saved, versioned and loaded as one unit.
Versions are recorded in a run-history table (the registry) next to the
saved models; the champion of a model name is its highest registered
version.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.config import DEFAULTS, FEATURE_COLUMNS, GOLD_COLUMNS, PREDICTION_COLUMNS, PREDICTION_KEY
from sensorlake.operators.metrics import exact_roc_auc
from sensorlake.plans.dashboards import as_of_column
from sensorlake.plans.training import (
    class_weight_table,
    train_test_split,
    training_set,
    with_class_weights,
)
from sensorlake.sources.tables import MODEL_RUNS_SCHEMA, path_exists, workspace_root

#: Most training rows in one partition, about; the forest keeps a count per row and tree in memory.
PARTITION_ROWS = 500_000


class NoChampionError(RuntimeError):
    """A model name has no registered version."""


def forest_pipeline(num_trees: int = 50, max_depth: int = 5, seed: int = DEFAULTS.forest_seed) -> Pipeline:
    """Feature assembly and class-weighted forest as one pipeline."""
    assembler = VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features", handleInvalid="error")
    forest = RandomForestClassifier(
        labelCol="label",
        featuresCol="features",
        weightCol="class_weight",
        numTrees=num_trees,
        maxDepth=max_depth,
        seed=seed,
    )
    return Pipeline(stages=[assembler, forest])


def anchor_time(gold: DataFrame):
    """The freshest window end not in the future, or the current time.

    Training jobs anchor their trailing window here so that a gold table
    whose newest data is older than the training window still trains on its
    last days; far-future windows from wrong device clocks do not move it.
    """
    row = gold.agg(F.max(F.when(F.col("window_end") <= F.current_timestamp(), F.col("window_end")))).first()
    return row[0] if row[0] is not None else gold.sparkSession.range(1).select(F.current_timestamp()).first()[0]


def spread_evenly(training: DataFrame) -> DataFrame:
    """The training rows in equal shares for all cores, in a random order that depends on the rows alone.

    Gold files are few or sorted by time, so the recent rows would otherwise
    lie in a few partitions and every pass of the forest would wait for those.
    """
    cores = training.sparkSession.sparkContext.defaultParallelism
    shares = cores * (training.count() // (cores * PARTITION_ROWS) + 1)
    return training.repartition(shares, *PREDICTION_KEY).sortWithinPartitions(F.xxhash64(*GOLD_COLUMNS))


def prepared_training(gold: DataFrame, as_of=None, days=DEFAULTS.train_window_days, threshold=DEFAULTS.label_threshold,
                      seed=DEFAULTS.split_seed):
    """Training rows with weights and the 80/20 split, persisted for reuse.

    Returns (rows with ``split``, class weight table). The training rows are
    checkpointed into the shared checkpoint folder before anything reads
    them; weight and split are per-row expressions over that copy.
    """
    workspace_root(gold.sparkSession)
    training = spread_evenly(training_set(gold, as_of, days, threshold))
    # Cut lineage once: the label counts, the weights and the dozen fits of
    # the grid search all read the checkpointed rows, not the gold filter.
    training = training.checkpoint(eager=True)
    weights = class_weight_table(training)
    split = train_test_split(with_class_weights(training, weights), seed)
    return split, weights


def model_selection(
    train: DataFrame,
    num_trees_grid=DEFAULTS.num_trees_grid,
    max_depth_grid=DEFAULTS.max_depth_grid,
    folds: int = DEFAULTS.cv_folds,
    parallelism: int = DEFAULTS.cv_parallelism,
    seed: int = DEFAULTS.forest_seed,
):
    """Cross-validated grid search by ROC AUC. Returns (cv model, result rows)."""
    pipeline = forest_pipeline(seed=seed)
    forest = pipeline.getStages()[1]
    grid = (
        ParamGridBuilder()
        .addGrid(forest.numTrees, list(num_trees_grid))
        .addGrid(forest.maxDepth, list(max_depth_grid))
        .build()
    )
    evaluator = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC")
    cv = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=grid,
        evaluator=evaluator,
        numFolds=folds,
        parallelism=parallelism,
        seed=seed,
    )
    cv_model = cv.fit(train)
    metrics = list(cv_model.avgMetrics)
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    rows = [
        (int(pm[forest.numTrees]), int(pm[forest.maxDepth]), float(metrics[i]), i == best)
        for i, pm in enumerate(grid)
    ]
    rows.sort(key=lambda r: (r[0], r[1]))
    return cv_model, rows


MODEL_SELECTION_SCHEMA = "num_trees int, max_depth int, mean_auc double, chosen boolean"


def score_windows(model: PipelineModel, gold: DataFrame, scored_at=None) -> DataFrame:
    """Score every gold row with complete features; others are skipped.

    ``anomaly_score`` is P(class 1) and ``is_anomaly`` the predicted class.
    The model is a small broadcast object; scoring is a narrow projection.
    """
    complete = gold.filter(_complete_inputs())
    scored = model.transform(complete)
    return scored.select(
        "device_id",
        "window_start",
        "window_end",
        "temp_avg_5m",
        "temp_std_5m",
        "vib_avg_5m",
        "pressure_avg_5m",
        "risk_max_5m",
        F.col("prediction").cast("int").alias("is_anomaly"),
        vector_to_array("probability")[1].alias("anomaly_score"),
        as_of_column(scored_at).alias("scored_at"),
    ).select(*PREDICTION_COLUMNS)


def _complete_inputs():
    cond = F.lit(True)
    for c in FEATURE_COLUMNS:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return cond


def signature_path(model_path: str) -> str:
    """Where a saved model's example inputs and predictions are."""
    return f"{model_path}_signature"


class ModelRegistry:
    """Saved model versions and the run history, under one folder.

    ``seed_runs`` is an existing run history (for example one exported from
    an earlier deployment); its versions count when numbering new ones.
    """

    def __init__(self, spark: SparkSession, root: str, seed_runs: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.runs_path = f"{self.root}/model_runs"
        self.seed_runs = seed_runs

    def runs(self) -> DataFrame:
        frames = []
        if self.seed_runs is not None:
            frames.append(self.seed_runs.select(*[f.name for f in _runs_schema(self.spark).fields]))
        if path_exists(self.spark, self.runs_path):
            frames.append(self.spark.read.schema(MODEL_RUNS_SCHEMA).parquet(self.runs_path))
        if not frames:
            return self.spark.createDataFrame([], MODEL_RUNS_SCHEMA)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def has_model(self, model_name: str) -> bool:
        """True if this folder itself holds a registered version, not only the seed history."""
        own = ModelRegistry(self.spark, self.root).runs()
        return not own.filter((F.col("model_name") == model_name) & F.col("model_version").isNotNull()).isEmpty()

    def next_version(self, model_name: str) -> int:
        top = self.runs().filter(F.col("model_name") == model_name).agg(F.max("model_version")).first()[0]
        return 1 if top is None else int(top) + 1

    def model_path(self, model_name: str, version: int) -> str:
        return f"{self.root}/models/{model_name}/v{version}"

    def record_run(self, row: dict) -> None:
        df = self.spark.createDataFrame([row], MODEL_RUNS_SCHEMA)
        df.coalesce(1).write.mode("append").parquet(self.runs_path)

    def champion(self, model_name: str | None = None) -> DataFrame:
        return champion_versions(self.runs(), model_name)

    def load_champion(self, model_name: str) -> tuple[PipelineModel, int]:
        row = self.champion(model_name).first()
        if row is None:
            raise NoChampionError(f"model {model_name!r} has no registered version")
        return PipelineModel.load(row["model_path"]), int(row["model_version"])


def _runs_schema(spark: SparkSession):
    return spark.createDataFrame([], MODEL_RUNS_SCHEMA).schema


def champion_versions(runs: DataFrame, model_name: str | None = None) -> DataFrame:
    """Per model name, the run with the numerically highest registered version.

    Runs without a version (failed runs) are ignored. A given name with no
    version raises :class:`NoChampionError`.
    """
    registered = runs.filter(F.col("model_version").isNotNull())
    if model_name is not None:
        registered = registered.filter(F.col("model_name") == model_name)
    by_version = Window.partitionBy("model_name").orderBy(F.col("model_version").desc(), F.col("run_id").desc())
    best = (
        registered.withColumn("_rank", F.row_number().over(by_version))
        .filter(F.col("_rank") == 1)
        .select("model_name", "model_version", "run_id", "model_path", "started_at")
    )
    if model_name is not None and best.limit(1).count() == 0:
        raise NoChampionError(f"model {model_name!r} has no registered version")
    return best


def train_anomaly_model(
    spark: SparkSession,
    gold: DataFrame,
    registry: ModelRegistry,
    as_of=None,
    days: int = DEFAULTS.train_window_days,
    threshold: float = DEFAULTS.label_threshold,
    env: str = DEFAULTS.env,
    model_name: str = DEFAULTS.model_name,
    num_trees_grid=DEFAULTS.num_trees_grid,
    max_depth_grid=DEFAULTS.max_depth_grid,
) -> dict:
    """One training run: label, weight, split, tune, refit, evaluate, save, register.

    Returns the run report with the chosen settings, the selection table and
    the saved model's path. A missing label class raises before anything is
    saved.
    """
    if as_of is None:
        as_of = anchor_time(gold)
    started = dt.datetime.now(dt.timezone.utc)
    rows, weights = prepared_training(gold, as_of, days, threshold)
    train = rows.filter(F.col("split") == "train")
    test = rows.filter(F.col("split") == "test")
    cv_model, selection = model_selection(train, num_trees_grid, max_depth_grid)
    chosen = next(r for r in selection if r[3])
    # The validator refits the chosen setting on the whole train side (same
    # data, settings and seed), so its best model is the run's model.
    model = cv_model.bestModel
    forest = model.stages[-1]
    if (forest.getNumTrees, forest.getOrDefault("maxDepth")) != (chosen[0], chosen[1]):
        raise RuntimeError(f"best model settings differ from the chosen row {chosen}")

    predicted = model.transform(test).select(
        "label",
        vector_to_array("probability")[1].alias("p1"),
        F.col("prediction").cast("int").alias("prediction"),
    )
    quality = exact_roc_auc(predicted, F.col("label"), F.col("p1"), F.col("prediction")).first()
    tp, fp, tn, fn = (int(quality[c]) for c in ("tp", "fp", "tn", "fn"))
    accuracy = (tp + tn) / (tp + fp + tn + fn) if (tp + fp + tn + fn) else 0.0
    precision = tp / (tp + fp) if (tp + fp) else 0.0
    recall = tp / (tp + fn) if (tp + fn) else 0.0
    counts = {r["label"]: int(r["rows"]) for r in weights.collect()}

    version = registry.next_version(model_name)
    path = registry.model_path(model_name, version)
    model.write().save(path)
    sample = signature_sample(model, rows)
    sample.write.mode("errorifexists").parquet(signature_path(path))
    save_signature_schema(model, rows, f"{path}_schema")
    report = {
        "model_version": version,
        "auc": float(quality["auc"]) if quality["auc"] is not None else None,
        "accuracy": float(accuracy),
        "precision": float(precision),
        "recall": float(recall),
        "label_0_count": counts.get(0, 0),
        "label_1_count": counts.get(1, 0),
        "num_trees": chosen[0],
        "max_depth": chosen[1],
        "label_threshold": float(threshold),
        "train_window_days": int(days),
        "env": env,
    }
    registry.record_run(
        {
            "run_id": uuid.uuid4().int >> 65,
            "model_name": model_name,
            "model_version": version,
            "started_at": started,
            "env": env,
            "status": "REGISTERED",
            "label_threshold": float(threshold),
            "train_window_days": int(days),
            "num_trees": chosen[0],
            "max_depth": chosen[1],
            "auc": report["auc"],
            "accuracy": report["accuracy"],
            "precision_pos": report["precision"],
            "recall_pos": report["recall"],
            "label_pos": report["label_1_count"],
            "label_neg": report["label_0_count"],
            "model_path": path,
        }
    )
    return {"report": report, "selection": selection, "model_path": path, "model": model,
            "signature_path": signature_path(path), "as_of": as_of}


TRAINING_REPORT_SCHEMA = (
    "model_version int, auc double, accuracy double, precision double, recall double, "
    "label_0_count bigint, label_1_count bigint, num_trees int, max_depth int, "
    "label_threshold double, train_window_days int, env string"
)


def signature_sample(model: PipelineModel, training_rows: DataFrame, rows: int = DEFAULTS.signature_rows) -> DataFrame:
    """Up to ``rows`` training inputs with the model's predicted class.

    This is the model's input and output example. ``limit`` here is the
    feature: a bounded sample, taken without a sort.
    """
    sample = training_rows.select(*FEATURE_COLUMNS).limit(rows)
    return model.transform(sample).select(*FEATURE_COLUMNS, F.col("prediction").cast("double"))


def save_signature_schema(model: PipelineModel, training_rows: DataFrame, path: str) -> None:
    """Record the model's input and output schema (as JSON) next to the model."""
    inputs = training_rows.select(*FEATURE_COLUMNS).schema
    outputs = model.transform(training_rows.select(*FEATURE_COLUMNS).limit(0)).select(
        "prediction", "probability"
    ).schema
    spark = training_rows.sparkSession
    spark.createDataFrame(
        [(inputs.json(), outputs.json())], "input_schema string, output_schema string"
    ).coalesce(1).write.mode("errorifexists").json(path)


# Reference SQL (DuckDB) of the champion version per model name.
CHAMPION_MODEL_SQL = """
SELECT model_name, model_version, run_id, model_path, started_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY model_version DESC, run_id DESC) AS rk
  FROM model_runs WHERE model_version IS NOT NULL)
WHERE rk = 1
"""
