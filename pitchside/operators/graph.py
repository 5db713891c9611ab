"""Connected components as DataFrame joins and aggregates.

Each round points every node and its neighbours at the smallest of them, once over larger and
once over smaller neighbours (the large-star and small-star steps of Kiveris et al., 2014).
Paths shrink by a factor each round, so a chain of a thousand nodes needs about ten. The loop ends
when every node is linked with the smallest node of its component and with nothing else. Minima are combined on the map side, so a node
linked to a large share of the graph costs one partial aggregate per task; the links are
checkpointed each round to keep the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.join(low, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(low, "a").where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(low.withColumnRenamed("low", "b"))


def _finished(links: DataFrame) -> bool:
    """True if each node either leads to one other or is led to, never both."""
    def ends(name: str, up: int):
        return F.struct(F.col(name).alias("node"), F.lit(up).alias("up"))

    both = links.select(F.explode(F.array(ends("a", 1), ends("b", 0))).alias("end"))
    roles = both.groupBy("end.node").agg(F.sum("end.up").alias("up"), F.min("end.up").alias("least"))
    return roles.where("up > 1 or (up = 1 and least = 0)").isEmpty()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node of ``edges``, where component is the smallest node
    that can be reached. Edges with a null end are ignored; an edge from a node to itself makes
    it a component."""
    known = edges.select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b")).where(
        F.col(src).isNotNull() & F.col(dst).isNotNull()
    ).distinct().checkpoint()
    links = known.where("a != b")
    while not _finished(links):
        links = _small_star(_large_star(links)).distinct().checkpoint()
    # Each link now leads from a node to its component; a component is also its own node.
    own = links.select("b", "b").toDF("a", "b").unionByName(known.where("a = b"))
    return links.unionByName(own).groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")
