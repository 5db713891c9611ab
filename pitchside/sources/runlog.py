"""Stage markers that let a multi-step job resume after a stop.

A stage is marked finished only after its tables were published, so a rerun of the same run key
skips finished stages and redoes at most the one that was interrupted; every stage replaces
its tables, so redoing it cannot duplicate rows. Runs share their tables: the marker keeps which
versions the stage published, and a rerun makes them current again if another run came between.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from pitchside.sources import sinks


class StageLog:
    def __init__(self, spark: SparkSession, warehouse: str, run_key: str):
        self.spark, self.warehouse = spark, warehouse
        self.base = f"{warehouse}/_runs/{run_key}"

    def done(self, stage: str) -> bool:
        return sinks.path_exists(self.spark, f"{self.base}/{stage}.done")

    def mark(self, stage: str, tables=()) -> None:
        """Record that ``stage`` is finished and which versions of ``tables`` are its own."""
        versions = sinks.current_versions(self.spark, self.warehouse, tables)
        sinks.write_text(self.spark, self.base, f"{stage}.done", json.dumps(versions))

    def run(self, stage: str, tables, work) -> None:
        """Do ``work``, which publishes ``tables``, unless this run has done it before; its tables are
        current afterwards either way."""
        if self.done(stage):
            sinks.restore(self.spark, self.warehouse, json.loads(sinks.read_text(self.spark, f"{self.base}/{stage}.done") or "{}"))
        else:
            work()
            self.mark(stage, tables)
