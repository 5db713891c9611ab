"""Spark session settings the jobs are written for."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target size of a shuffle partition after AQE coalescing and skew splitting.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    # Checkpoint files of numbered rows are removed once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Bytes one shuffle partition should hold before AQE coalesces neighbours.
PARTITION_BYTES = 128 * 1024 * 1024


def shuffle_partitions(input_bytes: int, cores: int) -> int:
    """Shuffle partitions for an input of ``input_bytes`` on ``cores`` executor cores: enough
    for partitions of about 128 MB, and at least three waves of tasks. AQE coalesces the
    small ones at run time, so the number errs on the high side."""
    return max(3 * cores, math.ceil(input_bytes / PARTITION_BYTES))


def get_session(master: str | None = None, app: str = "pitchside", **conf) -> SparkSession:
    """Build or reuse a session with the settings above; ``conf`` overrides them."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULTS, **conf}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
