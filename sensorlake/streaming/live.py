"""Enrichment, bronze and silver as streams that run side by side until they are told to stop."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorlake.config import DEFAULTS
from sensorlake.sources.tables import make_folder
from sensorlake.streaming import pipeline as P


class LiveIngest:
    """The three streams over a growing folder of raw messages.

    Each takes up new input every ``interval``, so an arriving message is in
    silver within a few intervals. Tables and checkpoints lie under ``root``;
    a later start with the same folder goes on where the last one stopped.
    Use it in a ``with`` block, or call ``stop``.
    """

    def __init__(self, spark: SparkSession, messages_path: str, root: str, interval: str = "10 seconds",
                 topic_filter: str = DEFAULTS.topic_filter):
        self.paths = paths = P.LayerPaths(root)
        for folder in (paths.enriched, paths.bronze, paths.silver):
            make_folder(spark, folder)
        self.queries: list[StreamingQuery] = [
            P.run_enrich_stream(spark, messages_path, paths.enriched, paths.quarantine, paths.checkpoint("enrich"),
                                topic_filter=topic_filter, interval=interval),
            P.run_bronze_stream(spark, P.enriched_files(paths.enriched), paths.bronze, paths.checkpoint("bronze"), "value",
                                P.ENRICHED_OUTPUT_SCHEMA, interval=interval),
            P.run_silver_stream(spark, paths.bronze, paths.silver, paths.checkpoint("silver"), interval=interval),
        ]

    def stop(self) -> None:
        """Finish what has arrived, stage by stage, and stop. A stage that failed raises its error, after all have stopped."""
        try:
            for query in self.queries:
                query.processAllAvailable()
                query.stop()
        finally:
            for query in self.queries:
                query.stop()

    def __enter__(self) -> LiveIngest:
        return self

    def __exit__(self, failure, *_) -> None:
        if failure is None:
            self.stop()
        else:
            for query in self.queries:
                query.stop()
