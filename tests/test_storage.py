"""Stored tables survive stops; patches and components have no size limits."""

import pytest
from pyspark.sql import functions as F

from pitchside.operators.graph import connected_components
from pitchside.operators.overrides import apply_rules
from pitchside.plans import gameweeks
from pitchside.sources import sinks
from pitchside.sources.tables import SCHEMAS


def test_a_stop_leaves_the_old_table(spark, scratch, monkeypatch):
    sinks.publish(spark, spark.range(5), scratch, "t")
    sinks.stage(spark.range(9), scratch, "t")  # written, but never made the current version
    assert sinks.read_stored(spark, scratch, "t").count() == 5
    failing = spark.range(3).select(F.raise_error(F.lit("stop")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stop"):
        sinks.publish_many(spark, {"t": spark.range(7), "u": failing}, scratch)
    assert sinks.read_stored(spark, scratch, "t").count() == 5 and not sinks.table_exists(spark, scratch, "u")
    assert sinks.publish(spark, spark.range(7), scratch, "t").count() == 7


def test_partitions_are_replaced_one_by_one(spark, scratch):
    def put(rows):
        sinks.publish_partitions(spark, spark.createDataFrame(rows, "v string, p int"), scratch, "t", "p")
        return sorted(((r.v, r.p) for r in sinks.read_stored(spark, scratch, "t").collect()), key=str)

    assert put([("a", 1), ("b", 2), ("c", None)]) == [("a", 1), ("b", 2), ("c", None)]
    assert put([("d", 2), ("e", 3)]) == [("a", 1), ("c", None), ("d", 2), ("e", 3)]
    assert put([("f", None)]) == [("a", 1), ("d", 2), ("e", 3), ("f", None)]


def test_a_long_chain_is_one_component(spark):
    links = spark.range(1000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst")).unionByName(
        spark.createDataFrame([(5000, 5001), (6000, 6000), (None, 1)], "src long, dst long")
    )
    sizes = {r.component: r["count"] for r in connected_components(links).groupBy("component").count().collect()}
    assert sizes == {0: 1001, 5000: 2, 6000: 1}


def test_many_rules_apply_in_order(spark):
    rules = spark.range(20_000).select(
        F.col("id").alias("rule_no"), F.lit("name").alias("match_column"), F.concat(F.lit("n"), F.col("id") % 10_000).alias("match_value"),
        F.lit("code").alias("set_column"), F.col("id").alias("set_value"),
    )
    chain = [(30_000, "code", "10007", "code", -1), (30_001, "code", "-1", "code", -2), (5, "code", "-2", "code", 99), (1, "code", "50", "code", 51), (2, "code", "51", "code", 52)]
    rules = rules.unionByName(spark.createDataFrame(chain, rules.schema))
    rows = spark.createDataFrame([("n7", 1), ("n8", 1), ("other", 50), ("other", None), (None, 3)], "name string, code long")
    assert sorted(((r.name, r.code) for r in apply_rules(rows, rules, "code").collect()), key=str) == sorted(
        [("n7", -2), ("n8", 10_008), ("other", 52), ("other", None), (None, 3)], key=str
    )
    with pytest.raises(ValueError, match="unknown columns"):
        apply_rules(rows.drop("name"), rules, "code")


def test_lateness_ignores_changes_of_clocks(spark, scratch):
    row = {f.name: None for f in SCHEMAS["gameweeks"].fields} | {"id": 1, "code": 2, "fixture": "A-B"}
    times = spark.createDataFrame([row], SCHEMAS["gameweeks"]).withColumns(
        # Across the end of summer time in London: ten days less half an hour.
        {"kickoff_time": F.lit("2022-10-25 15:00:00").cast("timestamp_ntz"), "ingested_at": F.lit("2022-11-04 14:30:00").cast("timestamp_ntz")}
    )
    times.write.parquet(f"{scratch}/gameweeks.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/London")
        assert [r.delay_days for r in gameweeks.late_gameweek_rows(spark, scratch).collect()] == [9]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_delivery_rewrites_only_its_own_seasons(spark, scratch):
    def deliver(year, points):
        row = {f.name: None for f in SCHEMAS["gameweeks"].fields} | {"id": 1, "fixture": "A-B", "total_points": points}
        rows = spark.createDataFrame([row], SCHEMAS["gameweeks"]).withColumns(
            {c: F.lit(f"{year}-09-03 15:00:00").cast("timestamp_ntz") for c in ("kickoff_time", "ingested_at")})
        merged = gameweeks.merge_into_table(spark, rows, scratch)
        folders = {s: f for f, seasons in sinks.current_versions(spark, scratch, ["gameweeks_current"])["gameweeks_current"]["folders"] for s in seasons}
        return sorted(r.total_points for r in merged.collect()), folders

    first, second = deliver(2021, 3), deliver(2022, 5)
    assert second[0] == [3, 5] and second[1][2021] == first[1][2021]
