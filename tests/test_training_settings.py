from pyspark.sql import functions as F

from sensorlake.plans import jobs


def test_training_jobs_follow_days_and_threshold(spark, data_root):
    data = f"{data_root}/sf0.001"
    rows = jobs.training_set_job(spark, data, days=0, threshold=0.3)
    positive = rows.where(F.col("risk_max_5m") > 0.3).count()
    found = {r[0]: r[1] for r in jobs.label_distribution_job(spark, data, days=0, threshold=0.3).collect()}
    assert found == {0: rows.count() - positive, 1: positive} and positive
    assert jobs.class_weights_job(spark, data, days=0, threshold=0.3).count() == 2
    assert jobs.feature_vectors_job(spark, data, days=0, threshold=0.3).count() == rows.count()
    assert jobs.train_test_split_job(spark, data, days=0, threshold=0.3).where("label = 1").count() == positive
