"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.sources.tables import new_workspace


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` once to the shared workspace and read it back.

    Later steps then neither repeat its work nor depend on the executors that
    did it.
    """
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark a stored table for a broadcast join if it has few rows; else a join shuffles it."""
    return F.broadcast(df) if df.count() <= max_rows else df


def sized(df: DataFrame, rows_per_task: int) -> DataFrame:
    """A stored table in as many partitions as its rows need; few rows then join without a shuffle."""
    return df.coalesce(df.count() // rows_per_task + 1)


def unused_name(df: DataFrame) -> str:
    """A name for a temporary column that none of ``df`` has, in any case."""
    return "_" * (max((len(name) for name in df.columns), default=0) + 1)
