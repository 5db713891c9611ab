"""Reading the corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def remainder(doc_id: str, n: int) -> Column:
    """crc32 of an id written as text, modulo ``n``: the split of rows into learning and
    held-out parts. A null id gives null."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % n
