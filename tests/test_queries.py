"""End-to-end runs over the smallest tables and the odd copy (nulls, repeats, repeated keys)."""

import os

import pytest
from pyspark.sql import functions as F

from pitchside.plans import gameweeks, injuries, scoring, star


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.mark.parametrize("fn", [
    injuries.clean_injuries, injuries.dedupe_raw_injuries, injuries.upsert_injury_history,
    injuries.player_club_history, scoring.assign_player_codes, scoring.player_bios_risk,
    gameweeks.merge_gameweek_corrections, gameweeks.league_table, gameweeks.gameweek_schema_violations,
])
def test_runs_on_odd_rows(spark, odd, fn):
    assert fn(spark, odd).count() > 0


def test_clean_keeps_every_named_row(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/historical_injuries.parquet")
    named = raw.where((F.col("player") != "NA") & (F.trim("player") != "")).count()
    assert injuries.clean_injuries(spark, sf001).count() == named


def test_corrections_keep_latest_delivery(spark, sf001):
    g = spark.read.parquet(f"{sf001}/gameweeks.parquet")
    cur = gameweeks.merge_gameweek_corrections(spark, sf001)
    assert cur.count() == g.select("id", "fixture", "kickoff_time").distinct().count()
    latest = g.groupBy("id", "fixture", "kickoff_time").agg(F.max("ingested_at").alias("ingested_at"))
    assert cur.join(latest, ["id", "fixture", "ingested_at"], "left_anti").where("kickoff_time is not null").count() == 0


def test_star_keys_unique_and_history_ids_gap_free(spark, sf001):
    fact = star.fct_performance(spark, sf001)
    n = fact.count()
    assert fact.agg(F.min("performance_id"), F.max("performance_id"), F.count_distinct("performance_id")).first() == (1, n, n)
    h = scoring.injury_history(spark, sf001)
    m = h.count()
    assert h.agg(F.max("injury_id"), F.count_distinct("injury_id")).first() == (m, m)


def test_open_plus_closed_within_clean(spark, sf001):
    clean = injuries.clean_injuries(spark, sf001).where(F.col("season").isNotNull()).count()
    closed = injuries.closed_injuries_extract(spark, sf001).count()
    open_ = injuries.open_injuries_extract(spark, sf001).count()
    assert closed + open_ <= clean


def test_export_round_trip(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/historical_injuries.parquet")
    clubs = spark.read.parquet(f"{sf001}/club_names.parquet")
    counts = {r.extract: r.rows for r in injuries.export_csvs(spark, raw, clubs, scratch).collect()}
    bios = injuries.bios_extract(injuries.clean_frame(raw, clubs))
    from pitchside.sources.sinks import current_folder, read_csv
    back = read_csv(spark, current_folder(spark, scratch, "bios"), bios.schema)
    assert counts["bios"] == bios.count() == back.count()
    assert back.exceptAll(bios).count() == 0


def test_export_keeps_spaces_and_quotes_and_reruns(spark, scratch):
    import datetime as dt

    from pitchside.config import RAW_FIELDS
    from pitchside.sources.sinks import current_folder, read_csv
    from pitchside.sources.tables import SCHEMAS

    def row(i, injury, player="Ana de Silva", until="Jan 26, 2022"):
        vals = dict(zip(RAW_FIELDS, ["7", player, "Jun15,1995", "185", "Portugal", "1", "0", "Arsenal FC", "9",
                                     "21/22", injury, "Jan 5, 2022", until, "21 days", "4"]))
        return (i, *[vals[f] for f in RAW_FIELDS], dt.datetime(2023, 6, 30, 3, 15))

    # Made-up rows with awkward text: quotes, commas, outer spaces, a newline and an open injury.
    raw = spark.createDataFrame([
        row(1, 'Knee "ACL", left'), row(2, "  padded  "), row(3, "two\nlines"), row(4, "open one", until="-"),
        row(5, "", player="Bo  Two Spaces"),
    ], SCHEMAS["historical_injuries"])
    clubs = spark.createDataFrame([("Arsenal FC", "Arsenal")], "long_name string, short_name string")
    first = {r.extract: r.rows for r in injuries.export_csvs(spark, raw, clubs, scratch).collect()}
    again = {r.extract: r.rows for r in injuries.export_csvs(spark, raw, clubs, scratch).collect()}
    assert first == again == {"bios": 2, "closed": 4, "open": 1}
    clean = injuries.clean_frame(raw, clubs, keep_raw_until=True)
    for name, frame in (("closed", injuries.closed_extract(clean)), ("open", injuries.open_extract(clean))):
        back = read_csv(spark, current_folder(spark, scratch, name), frame.schema)
        assert back.exceptAll(frame).count() == 0 and frame.exceptAll(back).count() == 0


@pytest.mark.parametrize("fn", [scoring.player_bios_risk, scoring.injury_history, star.fct_performance])
def test_results_do_not_depend_on_partitioning(spark, sf001, fn):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = fn(spark, sf001).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = fn(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
