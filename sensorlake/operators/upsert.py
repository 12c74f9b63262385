"""The predictions table: first write and keyed upsert of scored batches.

The table is Parquet, partitioned by the UTC date of ``window_end``. A merge
rewrites only the dates its batch touches: the affected target rows are
read, matched keys are dropped with an anti join, the batch is added, the
result is staged in the workspace and then swapped in with a dynamic
partition overwrite. Untouched dates are never read or rewritten, so a
ten-minute batch costs the same on a table of any age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.config import PREDICTION_COLUMNS, PREDICTION_KEY
from sensorlake.plans.dashboards import as_of_column
from sensorlake.sources.tables import new_workspace, path_exists

PARTITION_COLUMN = "window_date"


class ConflictingKeysError(ValueError):
    """A scored batch holds two different rows for one prediction key."""


def clustered(df: DataFrame) -> DataFrame:
    """Range-partition rows by (date, device, window) before a partitioned write.

    Each task then holds a contiguous slice of dates and devices and writes
    about one file, instead of one file per date it happens to see; ranges
    are balanced by sampling, so a date holding a large share of rows is
    split over several tasks.
    """
    return df.repartitionByRange(F.col(PARTITION_COLUMN), F.col("device_id"), F.col("window_start"))


def window_date(column: str = "window_end"):
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(column)) / 86400).cast("int"))


def run_time(spark: SparkSession):
    """The current time, fixed once per run so every step stamps the same value."""
    return spark.range(1).select(F.current_timestamp().alias("now")).first()["now"]


def prepare_batch(scored: DataFrame, run_at=None) -> DataFrame:
    """Distinct rows of a scored batch, stamped with ``scored_at = run_at``."""
    columns = [c for c in PREDICTION_COLUMNS if c != "scored_at"]
    return (
        scored.select(*columns)
        .distinct()
        .withColumn("scored_at", as_of_column(run_at))
        .select(*PREDICTION_COLUMNS)
    )


def assert_unique_keys(batch: DataFrame) -> None:
    """Raise when a key still has two different rows after de-duplication.

    The check is a distributed aggregate; only a yes/no reaches the driver.
    """
    dupes = batch.groupBy(*PREDICTION_KEY).count().filter(F.col("count") > 1)
    if dupes.limit(1).count() > 0:
        example = dupes.first()
        raise ConflictingKeysError(
            "scored batch has conflicting rows for key "
            f"({example['device_id']!r}, {example['window_start']}, {example['window_end']})"
        )


def read_predictions(spark: SparkSession, table_path: str) -> DataFrame:
    """The predictions table without its partition column."""
    return spark.read.parquet(table_path).select(*PREDICTION_COLUMNS)


def _stage_batch(spark: SparkSession, scored: DataFrame, run_at, staging: str) -> DataFrame:
    """Write the de-duplicated, stamped batch once and check its keys on the copy.

    The scored input (often a model applied to gold) is computed a single
    time; the conflict check and the merge both read the staged files.
    """
    batch = prepare_batch(scored, run_at).withColumn(PARTITION_COLUMN, window_date())
    batch.write.mode("errorifexists").parquet(f"{staging}/batch")
    staged = spark.read.parquet(f"{staging}/batch")
    assert_unique_keys(staged)
    return staged


def create_predictions_table(spark: SparkSession, table_path: str, scored: DataFrame, run_at=None) -> DataFrame:
    """First write: the de-duplicated batch becomes the table.

    Fails, creating nothing, when the table exists or a key has two rows.
    """
    if path_exists(spark, table_path):
        raise FileExistsError(f"predictions table already exists: {table_path}")
    stamp = run_at if run_at is not None else run_time(spark)
    staged = _stage_batch(spark, scored, stamp, new_workspace(spark, "predictions-create"))
    clustered(staged).write.mode("errorifexists").partitionBy(PARTITION_COLUMN).parquet(table_path)
    return read_predictions(spark, table_path)


# Most dates a merge lists as a literal partition filter. A date is a day of
# calendar, so this bounds the list by time span, not by data volume.
MAX_LISTED_DATES = 20000


def _affected_partitions(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Target rows in the date partitions the batch touches.

    The touched dates are few (one per calendar day in the batch), so they
    are collected, size-checked, and applied as a partition filter that
    prunes untouched partitions at planning time. Past the bound the same
    restriction is a semi join.
    """
    touched = batch.select(PARTITION_COLUMN).distinct()
    dates = [r[0] for r in touched.limit(MAX_LISTED_DATES + 1).collect()]
    if len(dates) <= MAX_LISTED_DATES:
        return target.filter(F.col(PARTITION_COLUMN).isin(dates))
    return target.join(touched, PARTITION_COLUMN, "left_semi")


def merge_rows(spark: SparkSession, table_path: str, batch: DataFrame, key: tuple, staging: str) -> None:
    """Put the rows of a stored ``batch`` into a table partitioned by date, in place of those with the same ``key``.

    Only the dates of the batch are read and rewritten; the merged rows are
    written under ``staging`` first.
    """
    affected = _affected_partitions(spark.read.parquet(table_path), batch)
    merged = affected.join(batch.select(*key), list(key), "left_anti").unionByName(batch)
    clustered(merged).write.mode("errorifexists").partitionBy(PARTITION_COLUMN).parquet(f"{staging}/merged")
    (
        spark.read.schema(merged.schema).parquet(f"{staging}/merged")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_COLUMN)
        .parquet(table_path)
    )


def upsert_predictions(spark: SparkSession, table_path: str, scored: DataFrame, run_at=None) -> DataFrame:
    """Merge a scored batch into the predictions table by (device, window).

    Matching rows are replaced whole by the batch row stamped with
    ``run_at``; new keys are inserted; every other row is kept as it was.
    Without a table this is the first write. A batch with conflicting rows
    for one key fails before the table is touched.
    """
    if not path_exists(spark, table_path):
        return create_predictions_table(spark, table_path, scored, run_at)
    stamp = run_at if run_at is not None else run_time(spark)
    staging = new_workspace(spark, "predictions-merge")
    batch = _stage_batch(spark, scored, stamp, staging)
    merge_rows(spark, table_path, batch, PREDICTION_KEY, staging)
    return read_predictions(spark, table_path)
