"""Streaming jobs and stored-table merges: order, replays and restarts must not change results."""

import datetime as dt
import os

from pyspark.sql import functions as F

from pitchside.plans import gameweeks, injuries
from pitchside.sources import sinks
from pitchside.sources.tables import SCHEMAS


def _split(spark, df, ts, folder, parts=3):
    lo, hi = df.agg(F.min(ts), F.max(ts)).first()
    span = (hi - lo).total_seconds() + 1
    for k in range(parts):
        a = lo + dt.timedelta(seconds=span * k / parts)
        b = lo + dt.timedelta(seconds=span * (k + 1) / parts)
        df.where((F.col(ts) >= a) & (F.col(ts) < b)).coalesce(1).write.mode("append").parquet(folder)


def test_gameweek_merge_is_order_free_and_idempotent(spark, sf001):
    g = spark.read.schema(SCHEMAS["gameweeks"]).parquet(f"{sf001}/gameweeks.parquet")
    late, early = g.where("ingested_at >= '2022-01-01'"), g.where("ingested_at < '2022-01-01'")
    once = gameweeks.corrected_frame(g)
    reversed_order = gameweeks.merge_deliveries(gameweeks.merge_deliveries(None, late), early)
    twice = gameweeks.merge_deliveries(reversed_order, late)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_history_merge_keeps_latest_and_never_deletes(spark, sf001):
    raw = spark.read.schema(SCHEMAS["historical_injuries"]).parquet(f"{sf001}/historical_injuries.parquet")
    runs = sorted(r[0] for r in raw.select(F.to_date("upload_time")).distinct().collect())
    stored = None
    for day in runs:
        stored = injuries.upsert_history(stored, raw.where(F.to_date("upload_time") == day))
        stored = stored.checkpoint()
    whole = injuries.upsert_history(None, raw)
    assert stored.exceptAll(whole).count() == 0 and whole.exceptAll(stored).count() == 0


def test_stored_tables_merge_run_by_run(spark, sf001, scratch):
    raw = spark.read.schema(SCHEMAS["historical_injuries"]).parquet(f"{sf001}/historical_injuries.parquet")
    g = spark.read.schema(SCHEMAS["gameweeks"]).parquet(f"{sf001}/gameweeks.parquet")
    days = sorted(r[0] for r in raw.select(F.to_date("upload_time")).distinct().collect())
    for day in days + days[:1]:  # the first run is applied again at the end
        batch = raw.where(F.to_date("upload_time") == day)
        hist = injuries.upsert_history_table(spark, batch, scratch)
        clubs = injuries.club_history_table(spark, batch, scratch)
    whole = injuries.upsert_history(None, raw)
    assert hist.exceptAll(whole).count() == 0 and whole.exceptAll(hist).count() == 0
    want = injuries.player_club_history(spark, sf001)
    assert clubs.exceptAll(want).count() == 0 and want.exceptAll(clubs).count() == 0
    for half in (g.where("ingested_at >= '2022-01-01'"), g.where("ingested_at < '2022-01-01'")):
        cur = gameweeks.merge_into_table(spark, half, scratch)
    want = gameweeks.corrected_frame(g)
    assert cur.exceptAll(want).count() == 0 and want.exceptAll(cur).count() == 0


def test_jobs_rerun_to_the_same_tables(spark, sf001, scratch):
    from pitchside.plans import scoring, star

    raw = spark.read.parquet(f"{sf001}/historical_injuries.parquet")
    clubs = spark.read.parquet(f"{sf001}/club_names.parquet")
    clean = injuries.clean_job(spark, raw, clubs, scratch)
    assert clean.count() == injuries.clean_frame(raw, clubs).count()
    roster = scoring.roster_frame(spark.read.parquet(f"{sf001}/gameweeks.parquet"))
    rules = spark.read.parquet(f"{sf001}/manual_overrides.parquet")
    first = sorted(scoring.match_and_score_job(spark, clean, roster, rules, scratch).collect())
    again = sorted(scoring.match_and_score_job(spark, clean, roster, rules, scratch).collect())
    assert first == again
    bios = sinks.read_stored(spark, scratch, "store_player_bios")
    assert bios.groupBy("code").count().where("count > 1").count() == 0
    args = [spark.read.parquet(f"{sf001}/{t}.parquet") for t in
            ("gameweeks", "fantasy_elements", "point_predictions", "calendar_days")]
    counts = {r.table_name: r.rows for r in star.load_star_job(spark, args[0], bios, *args[1:], scratch).collect()}
    assert counts["fct_performance"] + counts["fct_rejected"] == args[0].count()
    fact = sinks.read_stored(spark, scratch, "fct_performance")
    days = args[3].select("date_actual")
    assert fact.where("date_id is not null").join(days, fact.date_id == days.date_actual, "left_anti").count() == 0


def _feed_rows(spark, rows):
    """Gameweek rows with only the fields the weekly stream reads set; made up for the test."""
    names = SCHEMAS["gameweeks"].names
    full = []
    for r in rows:
        d = dict.fromkeys(names)
        d.update(r)
        full.append(tuple(d[n] for n in names))
    return spark.createDataFrame(full, SCHEMAS["gameweeks"])


def test_quarantine_tables(spark, sf001, scratch):
    flagged = injuries.quarantine_raw_injuries(spark, sf001, scratch)
    assert flagged.count() == injuries.raw_injury_violations(spark, sf001).count()
    clean = gameweeks.quarantine_gameweeks(spark, sf001, scratch)
    bad = sinks.read_stored(spark, scratch, "gameweeks_quarantine").select("id", "fixture", "ingested_at").distinct()
    assert clean.join(bad, ["id", "fixture", "ingested_at"]).count() == 0
