"""Classification quality of stored predictions against the risk-threshold label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.config import DEFAULTS


def risk_label(threshold: float = DEFAULTS.label_threshold, risk: str = "risk_max_5m") -> Column:
    """1 when the window's peak risk exceeds ``threshold`` strictly, else 0."""
    return F.coalesce((F.col(risk) > F.lit(float(threshold))).cast("int"), F.lit(0))


def confusion_counts(df: DataFrame, label: Column, prediction: Column) -> DataFrame:
    """One row of tp, fp, tn, fn, computed in a single aggregate."""
    return df.select(label.alias("_l"), prediction.alias("_p")).agg(
        F.count_if((F.col("_l") == 1) & (F.col("_p") == 1)).alias("tp"),
        F.count_if((F.col("_l") == 0) & (F.col("_p") == 1)).alias("fp"),
        F.count_if((F.col("_l") == 0) & (F.col("_p") == 0)).alias("tn"),
        F.count_if((F.col("_l") == 1) & (F.col("_p") == 0)).alias("fn"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def rates_from_counts(counts: DataFrame) -> DataFrame:
    """Accuracy, precision and recall; 0.0 when a denominator is 0."""
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return counts.select(
        _ratio(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
    )


def confusion_matrix(predictions: DataFrame, threshold: float = DEFAULTS.label_threshold) -> DataFrame:
    """tp, fp, tn, fn of ``is_anomaly`` against the label ``risk_max_5m > threshold``."""
    return confusion_counts(predictions, risk_label(threshold), F.col("is_anomaly"))


def classification_metrics(predictions: DataFrame, threshold: float = DEFAULTS.label_threshold) -> DataFrame:
    """Accuracy, precision and recall of the stored predictions."""
    return rates_from_counts(confusion_matrix(predictions, threshold))


def exact_roc_auc(
    df: DataFrame,
    label: Column,
    score: Column,
    prediction: Column | None = None,
    range_buckets: int | None = None,
) -> DataFrame:
    """Exact ROC AUC with ties counted one half, plus the label counts.

    AUC = sum over distinct scores s of pos(s) * (neg(< s) + neg(s) / 2),
    divided by positives * negatives. One pass, no self-join:

    1. rows reduce to one row per distinct score (map-side combined);
    2. distinct scores are range-partitioned into ``range_buckets``
       contiguous buckets, and a window within each bucket gives the
       negatives below each score inside its bucket;
    3. one aggregate per bucket sums the within-bucket wins and the bucket's
       positives and negatives, leaving one row per bucket;
    4. over those few rows, each bucket's positives win against every
       negative of the lower buckets.

    No step gathers all scores in one task. With ``prediction`` the
    confusion counts tp, fp, tn and fn ride along in the same aggregates.
    """
    spark = df.sparkSession
    buckets = range_buckets or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    pred = prediction if prediction is not None else F.lit(0)
    lab, prd = F.col("label"), F.col("prediction")
    confusion = {
        "tp": (lab == 1) & (prd == 1),
        "fp": (lab == 0) & (prd == 1),
        "tn": (lab == 0) & (prd == 0),
        "fn": (lab == 1) & (prd == 0),
    }
    per_score = (
        df.select(label.alias("label"), score.alias("score"), pred.alias("prediction"))
        .groupBy("score")
        .agg(
            F.count_if(lab == 1).alias("pos"),
            F.count_if(lab == 0).alias("neg"),
            *[F.count_if(cond).alias(name) for name, cond in confusion.items()],
        )
    )
    ranged = per_score.repartitionByRange(buckets, "score").withColumn("bucket", F.spark_partition_id())
    below_in_bucket = Window.partitionBy("bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("neg_below", F.coalesce(F.sum("neg").over(below_in_bucket), F.lit(0)))
    per_bucket = local.groupBy("bucket").agg(
        F.sum(F.col("pos").cast("double") * (F.col("neg_below").cast("double") + F.col("neg") / 2.0)).alias("wins"),
        F.sum("pos").alias("pos"),
        F.sum("neg").alias("neg"),
        *[F.sum(c).alias(c) for c in confusion],
    )
    # One row per bucket: this window runs over ``buckets`` rows only.
    lower = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    across = per_bucket.withColumn("neg_lower", F.coalesce(F.sum("neg").over(lower), F.lit(0)))
    totals = across.agg(
        F.sum(F.col("wins") + F.col("pos").cast("double") * F.col("neg_lower").cast("double")).alias("wins"),
        F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("negatives"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in confusion],
    )
    positives, negatives = F.col("positives"), F.col("negatives")
    return totals.select(
        F.when(
            (positives > 0) & (negatives > 0),
            F.col("wins") / (positives.cast("double") * negatives.cast("double")),
        ).alias("auc"),
        "positives",
        "negatives",
        *([c for c in confusion] if prediction is not None else []),
    )


def roc_auc(predictions: DataFrame, threshold: float = DEFAULTS.label_threshold) -> DataFrame:
    """Exact ROC AUC of ``anomaly_score`` against the risk-threshold label."""
    return exact_roc_auc(predictions, risk_label(threshold), F.col("anomaly_score"))


def roc_auc_binned(
    predictions: DataFrame, threshold: float = DEFAULTS.label_threshold, num_bins: int = 1000
) -> DataFrame:
    """ROC AUC as MLlib's binary evaluator computes it, from at most ``num_bins`` thresholds.

    The evaluator sorts and bins scores on the executors; only the final
    scalar reaches the driver.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    spark = predictions.sparkSession
    labelled = predictions.select(
        risk_label(threshold).cast("double").alias("label"),
        F.col("anomaly_score").cast("double").alias("score"),
    )
    counts = labelled.agg(
        F.count_if(F.col("label") == 1.0).alias("positives"),
        F.count_if(F.col("label") == 0.0).alias("negatives"),
    ).first()
    auc = None
    if counts["positives"] and counts["negatives"]:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="score", labelCol="label", metricName="areaUnderROC", numBins=num_bins
        )
        auc = float(evaluator.evaluate(labelled))
    return spark.createDataFrame(
        [(auc, int(counts["positives"] or 0), int(counts["negatives"] or 0))],
        "auc double, positives bigint, negatives bigint",
    )


def evaluation_report(
    predictions: DataFrame,
    threshold: float = DEFAULTS.label_threshold,
    env: str = DEFAULTS.env,
) -> DataFrame:
    """One row: AUC, accuracy, precision, recall and label counts, settings echoed.

    AUC and the confusion counts come out of one pass over the predictions.
    """
    summary = exact_roc_auc(
        predictions, risk_label(threshold), F.col("anomaly_score"), F.col("is_anomaly")
    )
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return summary.select(
        "auc",
        _ratio(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        F.col("negatives").alias("label_0_count"),
        F.col("positives").alias("label_1_count"),
        F.lit(float(threshold)).alias("label_threshold"),
        F.lit(env).alias("env"),
    )


# Reference SQL (DuckDB) of the metrics over the stored predictions, threshold 0.7.
CONFUSION_MATRIX_SQL = """
SELECT count(*) FILTER (WHERE risk_max_5m > 0.7 AND is_anomaly = 1) AS tp,
       count(*) FILTER (WHERE NOT (risk_max_5m > 0.7) AND is_anomaly = 1) AS fp,
       count(*) FILTER (WHERE NOT (risk_max_5m > 0.7) AND is_anomaly = 0) AS tn,
       count(*) FILTER (WHERE risk_max_5m > 0.7 AND is_anomaly = 0) AS fn
FROM device_anomalies
"""

CLASSIFICATION_METRICS_SQL = """
WITH c AS (
  SELECT CAST(count(*) FILTER (WHERE risk_max_5m > 0.7 AND is_anomaly = 1) AS DOUBLE) AS tp,
         CAST(count(*) FILTER (WHERE NOT (risk_max_5m > 0.7) AND is_anomaly = 1) AS DOUBLE) AS fp,
         CAST(count(*) FILTER (WHERE NOT (risk_max_5m > 0.7) AND is_anomaly = 0) AS DOUBLE) AS tn,
         CAST(count(*) FILTER (WHERE risk_max_5m > 0.7 AND is_anomaly = 0) AS DOUBLE) AS fn
  FROM device_anomalies)
SELECT CASE WHEN tp + fp + tn + fn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + tn + fn) END AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
FROM c
"""

ROC_AUC_SQL = """
WITH labelled AS (
  SELECT CASE WHEN risk_max_5m > 0.7 THEN 1 ELSE 0 END AS label, anomaly_score AS score
  FROM device_anomalies),
per_score AS (
  SELECT score,
         CAST(count(*) FILTER (WHERE label = 1) AS DOUBLE) AS pos,
         CAST(count(*) FILTER (WHERE label = 0) AS DOUBLE) AS neg
  FROM labelled GROUP BY score),
ranked AS (
  SELECT pos, neg,
         coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM per_score)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc,
       CAST(coalesce(sum(pos), 0) AS BIGINT) AS positives,
       CAST(coalesce(sum(neg), 0) AS BIGINT) AS negatives
FROM ranked
"""
