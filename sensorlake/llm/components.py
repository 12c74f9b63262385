"""Connected components of a link table, computed on Spark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.tables import stored


#: Links that one task handles, about.
TASK_LINKS = 250_000


def _both_ways(first: str, second: str, third: str) -> Column:
    """Explode to (first, third) and (second, third)."""
    return F.inline(F.array(F.struct(F.col(first).alias("a"), F.col(third).alias("b")), F.struct(F.col(second).alias("a"), F.col(third).alias("b"))))


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every linked node.

    ``links`` has two id columns, in either direction, repeats allowed. Each
    round hangs every node's larger neighbours, then its smaller ones, on its
    smallest neighbour, until all links are (node, smallest node). A node's
    neighbours are only ever reduced to their minimum, never gathered, and a
    round is written to the shared workspace before the next. The number of
    tasks follows the number of links.
    """
    first, second = links.columns
    edges = stored(links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).where("a > b"), "components")
    before = None
    while True:
        # A sum of hashes in decimals cannot overflow.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before or now[0] == 0:
            ends = F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("component")), F.struct(F.col("b").alias("id"), F.col("b").alias("component")))
            return edges.select(F.inline(ends)).distinct()
        before = now
        edges = edges.coalesce(now[0] // TASK_LINKS + 1)
        both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(_both_ways("a", "b", "m"))
        edges = stored(smaller.where("a > b").distinct(), "components")
