"""Jobs that load one warehouse table each and return its rows.

The functions of the other modules compute rows and leave the warehouse alone; these put them where the
next job, an export or a dashboard reads them. A table is replaced in one step after its rows were
written and checked, and keeps its columns and types when it is loaded again. All jobs over the same
input share one warehouse folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchside.operators.checks import key_violations
from pitchside.plans import gameweeks, harvest, injuries, scoring, star
from pitchside.sources import sinks
from pitchside.sources.tables import read_table


def _folder(spark: SparkSession, root: str) -> str:
    return sinks.warehouse_for(spark, root, "warehouse")


def _load(spark: SparkSession, root: str, name: str, df: DataFrame, key: str | None = None) -> DataFrame:
    load = sinks.Load(spark, _folder(spark, root))
    rows = load.stage(name, df)
    if key and not key_violations(rows, key).isEmpty():
        raise ValueError(f"{key} is not a key of {name}; the table was not replaced")
    return load.publish()[name]


def _export(spark: SparkSession, root: str, name: str, df: DataFrame) -> DataFrame:
    sinks.publish_csvs(spark, {name: df}, _folder(spark, root))
    return df


def clean_injuries(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw injury rows into store_clean_historical_injuries. The raw rows are kept in
    stg_historical_injuries and unreadable values in historical_injuries_quarantine."""
    raw, clubs = read_table(spark, root, "historical_injuries"), read_table(spark, root, "club_names")
    return injuries.clean_job(spark, raw, clubs, _folder(spark, root))


def injury_bios_extract(spark: SparkSession, root: str) -> DataFrame:
    """Player biographies, also written as the CSV folder ``bios``."""
    return _export(spark, root, "bios", injuries.injury_bios_extract(spark, root))


def closed_injuries_extract(spark: SparkSession, root: str) -> DataFrame:
    """Finished injuries, also written as the CSV folder ``closed``."""
    return _export(spark, root, "closed", injuries.closed_injuries_extract(spark, root))


def open_injuries_extract(spark: SparkSession, root: str) -> DataFrame:
    """Open injuries, also written as the CSV folder ``open``."""
    return _export(spark, root, "open", injuries.open_injuries_extract(spark, root))


def raw_injury_violations(spark: SparkSession, root: str) -> DataFrame:
    """Write raw injury rows that break the schema to historical_injuries_violations."""
    return _load(spark, root, "historical_injuries_violations", injuries.raw_injury_violations(spark, root))


def gameweek_schema_violations(spark: SparkSession, root: str) -> DataFrame:
    """Write feed rows that break the schema to gameweeks_violations."""
    return _load(spark, root, "gameweeks_violations", gameweeks.gameweek_schema_violations(spark, root))


def assign_player_codes(spark: SparkSession, root: str) -> DataFrame:
    """Match cleaned injuries to fantasy codes in stage_clean_historical_injuries."""
    return _load(spark, root, "stage_clean_historical_injuries", scoring.assign_player_codes(spark, root))


def player_bios_risk(spark: SparkSession, root: str) -> DataFrame:
    """Scored biographies: those whose code is unique are loaded to store_player_bios, the others to
    store_player_bios_quarantine. Returns both."""
    bios = scoring.player_bios_risk(spark, root).checkpoint()
    good, bad = scoring.unique_codes(bios)
    sinks.publish_many(spark, {"store_player_bios": good, "store_player_bios_quarantine": bad}, _folder(spark, root))
    return bios


def injury_history(spark: SparkSession, root: str) -> DataFrame:
    """Closed injuries of matched players in store_historical_injuries."""
    return _load(spark, root, "store_historical_injuries", scoring.injury_history(spark, root), "injury_id")


def performance_wide(spark: SparkSession, root: str) -> DataFrame:
    """Enriched feed rows in performance_wide, from which dimensions and facts can be loaded."""
    return _load(spark, root, "performance_wide", star.performance_wide(spark, root), "performance_id")


def dim_players(spark: SparkSession, root: str) -> DataFrame:
    """Load dim_players; a player under several positions or names has several rows."""
    return _load(spark, root, "dim_players", star.dim_players(spark, root))


def dim_teams(spark: SparkSession, root: str) -> DataFrame:
    """Load dim_teams."""
    return _load(spark, root, "dim_teams", star.dim_teams(spark, root), "team_id")


def dim_fixtures(spark: SparkSession, root: str) -> DataFrame:
    """Load dim_fixtures."""
    return _load(spark, root, "dim_fixtures", star.dim_fixtures(spark, root), "fixture_id")


def fct_performance(spark: SparkSession, root: str) -> DataFrame:
    """Load fct_performance, after the team and fixture dimensions whose keys it holds."""
    dim_teams(spark, root)
    dim_fixtures(spark, root)
    return _load(spark, root, "fct_performance", star.fct_performance(spark, root), "performance_id")


def harvest_team_links(spark: SparkSession, root: str) -> DataFrame:
    """Replace team_urls by the club links of the stored league pages."""
    return _load(spark, root, "team_urls", harvest.harvest_team_links(spark, root), "team_id")


def harvest_player_links(spark: SparkSession, root: str) -> DataFrame:
    """Replace player_urls by the player links of the harvested clubs' squad pages."""
    return _load(spark, root, "player_urls", harvest.harvest_player_links(spark, root), "player_url_id")


def scrape_injury_records(spark: SparkSession, root: str) -> DataFrame:
    """Replace historical_injuries by the injury tables of the stored player pages."""
    return _load(spark, root, "historical_injuries", harvest.scrape_injury_records(spark, root), "injury_id")
