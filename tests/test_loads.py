"""Loads check all their tables before any is replaced."""

import pytest
from pyspark.sql import functions as F

from pitchside.plans import injuries, loads, scoring, star
from pitchside.sources import sinks
from pitchside.sources.tables import read_table


def test_a_repeated_injury_id_stops_the_load(spark, sf001, scratch, monkeypatch):
    clean, roster, rules = scoring._inputs(spark, sf001)
    counts = scoring.match_and_score_job(spark, clean, roster, rules, scratch).collect()
    tables = [r.table_name for r in counts]
    before = sinks.current_versions(spark, scratch, tables)
    history = scoring.history_frame
    monkeypatch.setattr(scoring, "history_frame", lambda matched: history(matched).withColumn("injury_id", F.lit(1).cast("long")))
    with pytest.raises(ValueError, match="injury_id"):
        scoring.match_and_score_job(spark, clean, roster, rules, scratch)
    assert sinks.current_versions(spark, scratch, tables) == before
    monkeypatch.undo()
    assert scoring.match_and_score_job(spark, clean, roster, rules, scratch).collect() == counts


def test_a_player_with_two_positions_is_loaded_and_reported(spark, sf001, scratch):
    feed = read_table(spark, sf001, "gameweeks")
    player = feed.where("code != 99").agg(F.min("id")).first()[0]
    feed = feed.withColumn("position", F.when((F.col("id") == player) & (F.col("round") % 2 == 0), "GKP").when(F.col("id") == player, "FWD").otherwise(F.col("position")))
    bios = scoring.player_bios_risk(spark, sf001)
    others = [read_table(spark, sf001, t) for t in ("fantasy_elements", "point_predictions", "calendar_days")]
    counts = {r.table_name: r.rows for r in star.load_star_job(spark, feed, bios, *others, scratch).collect()}
    assert counts["fct_performance"] + counts["fct_rejected"] == feed.count()
    assert sinks.read_stored(spark, scratch, "dim_players").where(F.col("player_id") == player).count() == 2
    reported = sinks.read_stored(spark, scratch, "star_key_violations").collect()
    assert ("dim_players", str(player), 2) in [tuple(r) for r in reported]


@pytest.mark.parametrize("fn,computed,table", [
    (loads.clean_injuries, injuries.clean_injuries, "store_clean_historical_injuries"),
    (loads.assign_player_codes, scoring.assign_player_codes, "stage_clean_historical_injuries"),
    (loads.injury_history, scoring.injury_history, "store_historical_injuries"),
    (loads.dim_fixtures, star.dim_fixtures, "dim_fixtures"),
    (loads.raw_injury_violations, injuries.raw_injury_violations, "historical_injuries_violations"),
])
def test_tables_hold_what_was_computed(spark, sf001, fn, computed, table):
    wanted, folder = computed(spark, sf001), sinks.warehouse_for(spark, sf001, "warehouse")
    for _ in range(2):
        found = fn(spark, sf001)
        assert found.columns == wanted.columns and found.dtypes == wanted.dtypes
    stored = sinks.read_stored(spark, folder, table)
    assert stored.count() == wanted.count() > 0 and stored.exceptAll(wanted).isEmpty()


def test_biographies_with_shared_codes_are_set_apart(spark, sf001):
    bios, folder = loads.player_bios_risk(spark, sf001), sinks.warehouse_for(spark, sf001, "warehouse")
    good, bad = (sinks.read_stored(spark, folder, t) for t in ("store_player_bios", "store_player_bios_quarantine"))
    assert good.select("code").distinct().count() == good.count() > 0 and good.where("code is null").isEmpty()
    assert good.unionByName(bad).exceptAll(bios).isEmpty() and good.count() + bad.count() == bios.count()


def test_extracts_are_written_with_a_header(spark, sf001):
    rows = loads.open_injuries_extract(spark, sf001)
    folder = sinks.current_folder(spark, sinks.warehouse_for(spark, sf001, "warehouse"), "open")
    assert spark.read.text(folder).first()[0].split(",") == rows.columns
    assert sinks.read_csv(spark, folder, rows.schema).exceptAll(rows).isEmpty()
