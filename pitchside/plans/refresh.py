"""Daily refresh: harvest, clean, match and score, then rebuild the star schema.

Each stage reads the tables the previous stage published and is marked finished once its own
tables are published, so a stopped run resumes at the first unfinished stage and a failed
stage never publishes.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from pitchside.plans import harvest, injuries, scoring, star
from pitchside.sources import sinks
from pitchside.sources.runlog import StageLog
from pitchside.sources.tables import read_table, table_path

RUN_TS = harvest.RUN_TS
AS_OF = _dt.date(2023, 6, 30)

INPUTS = (
    "web_pages", "club_names", "gameweeks", "manual_overrides", "fantasy_elements", "point_predictions", "calendar_days",
)

# Tables that each stage publishes, in order; those of the harvest have markers of their own.
STAGES = {
    "harvest": ("team_urls", "player_urls", "historical_injuries"),
    "clean": ("store_clean_historical_injuries",),
    "match_and_score": ("stage_clean_historical_injuries", "store_player_bios", "store_historical_injuries"),
    "star_schema": ("dim_players", "dim_teams", "dim_fixtures", "fct_performance"),
}


def daily_refresh_job(spark: SparkSession, root: str, warehouse: str, run_ts=RUN_TS, as_of=AS_OF) -> DataFrame:
    """Run the four stages for one run date into ``warehouse`` and return each written table's row count."""
    inputs = sinks.fingerprint(spark, *[table_path(root, t) for t in INPUTS])
    log = StageLog(spark, warehouse, harvest.run_key("daily", run_ts, inputs))

    def stage(name, work):
        log.run(name, STAGES[name], work)

    stage("harvest", lambda: harvest.harvest_job(
        spark, read_table(spark, root, "web_pages"), warehouse, run_ts, source=inputs))
    stage("clean", lambda: injuries.clean_job(
        spark, sinks.read_stored(spark, warehouse, "historical_injuries"),
        read_table(spark, root, "club_names"), warehouse, as_of))
    stage("match_and_score", lambda: scoring.match_and_score_job(
        spark, sinks.read_stored(spark, warehouse, "store_clean_historical_injuries"),
        scoring.roster_frame(read_table(spark, root, "gameweeks", list(scoring.ROSTER_COLUMNS))),
        read_table(spark, root, "manual_overrides"), warehouse))
    stage("star_schema", lambda: star.load_star_job(
        spark, read_table(spark, root, "gameweeks"),
        sinks.read_stored(spark, warehouse, "store_player_bios"),
        read_table(spark, root, "fantasy_elements"), read_table(spark, root, "point_predictions"),
        read_table(spark, root, "calendar_days"), warehouse))
    counts = [(t, sinks.read_stored(spark, warehouse, t).count()) for tables in STAGES.values() for t in tables]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def daily_refresh(spark: SparkSession, root: str, run_ts=RUN_TS, as_of=AS_OF) -> DataFrame:
    """Whole daily run for one date, in a warehouse folder that no other job writes."""
    return daily_refresh_job(spark, root, sinks.warehouse_for(spark, root, "daily_refresh"), run_ts, as_of)
