"""Fantasy gameweek feed: corrected current rows and the season reports built on them.

The feed re-delivers rows with corrections and repeats some exactly; its identity is
(id, fixture, kickoff_time). The current table keeps the latest delivered version per identity
with a grouped ``max_by``, which aggregates partially on the map side, so the placeholder code
holding a tenth of the rows, or any hot identity, does not pile into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions.dates import season_of, season_start
from pitchside.functions.text import dash_count, full_name
from pitchside.operators.history import latest_per_key, merge_latest
from pitchside.operators.joins import small
from pitchside.sources import sinks
from pitchside.sources.tables import read_table

IDENTITY = ("id", "fixture", "kickoff_time")


def corrected_frame(gameweeks: DataFrame) -> DataFrame:
    """One row per identity: the delivery with the latest ingested_at."""
    return latest_per_key(gameweeks, IDENTITY, ["ingested_at"]).select(*gameweeks.columns)


def merge_deliveries(stored: DataFrame | None, delivery: DataFrame) -> DataFrame:
    """Upsert a delivery into the current table; older versions never replace newer ones."""
    return merge_latest(stored, delivery, IDENTITY, ["ingested_at"])


def touched_seasons(delivery: DataFrame) -> list:
    """Seasons (by starting year) a delivery has rows in; NULL stands for rows without kickoff.
    There is one for each partition that the merge rewrites."""
    rows = delivery.select(season_start("kickoff_time").alias("s")).distinct().collect()
    years = {r[0] for r in rows}
    return sorted(years - {None}) + ([None] if None in years else [])


def with_neighbours(seasons: list) -> list:
    """``seasons`` and those next to them, since a calendar week can straddle two seasons."""
    near = sorted({y + d for y in seasons if y is not None for d in (-1, 0, 1)})
    return near + ([None] if None in seasons else [])


def in_seasons(df: DataFrame, seasons: list) -> DataFrame:
    """Rows of the season-partitioned current table in ``seasons`` (pruned to those folders)."""
    known = [x for x in seasons if x is not None]
    cond = F.col("_season").isin(*known) if known else F.lit(False)
    if None in seasons:
        cond = cond | F.col("_season").isNull()
    return df.where(cond)


def merge_into_table(spark: SparkSession, delivery: DataFrame, warehouse: str, name: str = "gameweeks_current",
                     seasons: list | None = None) -> DataFrame:
    """Merge a delivery into the stored current table, partitioned by season: only the seasons
    the delivery touches are read and rewritten. Returns the whole current table."""
    seasons = touched_seasons(delivery) if seasons is None else seasons
    batch = delivery.withColumn("_season", season_start("kickoff_time"))
    stored = sinks.read_stored(spark, warehouse, name) if sinks.table_exists(spark, warehouse, name) else None
    stored = None if stored is None else in_seasons(stored, seasons)
    sinks.publish_partitions(spark, merge_latest(stored, batch, IDENTITY, ["ingested_at"]), warehouse, name, "_season")
    return sinks.read_stored(spark, warehouse, name).select(*delivery.columns)


def _gw(spark, root, columns=None):
    return read_table(spark, root, "gameweeks", columns)


def corrected(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The corrected current feed: latest delivered version of each player-fixture row. With
    ``columns``, only these, the identity and the delivery time are read and shuffled."""
    needed = list(dict.fromkeys((*IDENTITY, "ingested_at", *columns))) if columns else None
    return corrected_frame(_gw(spark, root, needed))


def with_season(df: DataFrame) -> DataFrame:
    """Adds the '2020/21'-style season of the kickoff."""
    return df.withColumn("season", season_of("kickoff_time"))


def merge_gameweek_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Current gameweek table: the latest delivered version of each player-fixture row."""
    return corrected(spark, root)


def late_gameweek_rows(spark: SparkSession, root: str, lateness_days: int = 7) -> DataFrame:
    """Deliveries that arrived more than ``lateness_days`` after kickoff."""
    g = _gw(spark, root, ["id", "code", "fixture", "kickoff_time", "ingested_at"])
    # An interval between the times as they are: through the session's time zone a change of
    # clocks would shift some rows by a day.
    delay = F.col("ingested_at") - F.col("kickoff_time")
    return g.where(delay > F.make_dt_interval(F.lit(lateness_days))).select(
        "id", "code", "fixture", "kickoff_time", "ingested_at", F.extract(F.lit("DAY"), delay).cast("int").alias("delay_days")
    )


def player_season_totals(spark: SparkSession, root: str) -> DataFrame:
    """Appearances and summed minutes, points, goals, assists, clean sheets, bonus and expected
    goals per player and season."""
    summed = ("minutes", "total_points", "goals_scored", "assists", "clean_sheets", "bonus")
    g = with_season(corrected(spark, root, *summed, "expected_goals"))
    return g.groupBy(F.col("id").alias("player_id"), "season").agg(
        F.count_if(F.col("minutes") > 0).alias("appearances"),
        *[F.sum(c).cast("bigint").alias(c) for c in summed],
        F.sum("expected_goals").alias("expected_goals"),
    )


def _played(spark, root, *columns):
    return with_season(corrected(spark, root, *columns).where(F.col("kickoff_time").isNotNull()))


def rolling_form(spark: SparkSession, root: str) -> DataFrame:
    """Mean points over the current and up to four previous fixtures per player."""
    g = _played(spark, root, "total_points")
    w = Window.partitionBy("id").orderBy("kickoff_time", "fixture").rowsBetween(-4, 0)
    return g.select(
        F.col("id").alias("player_id"), "fixture", "kickoff_time", "total_points",
        F.avg("total_points").over(w).alias("form_5"),
    )


def league_table(spark: SparkSession, root: str) -> DataFrame:
    """Final table per season from the results carried on the rows."""
    g = with_season(_gw(spark, root, ["team", "fixture", "kickoff_time", "was_home", "team_h_score",
                                       "team_a_score", "ingested_at"]).where(F.col("kickoff_time").isNotNull()))
    gf = F.when(F.col("was_home"), F.col("team_h_score")).otherwise(F.col("team_a_score"))
    ga = F.when(F.col("was_home"), F.col("team_a_score")).otherwise(F.col("team_h_score"))
    matches = g.groupBy("season", "team", "fixture", "kickoff_time").agg(
        F.max_by(F.struct(gf.alias("gf"), ga.alias("ga")), "ingested_at").alias("r")
    ).select("season", "team", F.col("r.gf").alias("gf"), F.col("r.ga").alias("ga"))
    table = matches.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("gf") > F.col("ga")).alias("won"),
        F.count_if(F.col("gf") == F.col("ga")).alias("drawn"),
        F.count_if(F.col("gf") < F.col("ga")).alias("lost"),
        F.sum("gf").cast("bigint").alias("goals_for"),
        F.sum("ga").cast("bigint").alias("goals_against"),
    ).withColumn("points", (F.col("won") * 3 + F.col("drawn")).cast("bigint"))
    w = Window.partitionBy("season").orderBy(
        F.desc("points"), F.desc(F.col("goals_for") - F.col("goals_against")), F.desc("goals_for"), F.asc("team")
    )
    return table.withColumn("position", F.row_number().over(w))


def round_top_scorers(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ``top`` highest-scoring players of every round, ties at the cut included."""
    g = _played(spark, root, "round", "total_points", "first_name", "second_name")
    per = g.groupBy("season", "round", F.col("id").alias("player_id")).agg(
        F.sum("total_points").cast("bigint").alias("points"),
        F.max_by(full_name("first_name", "second_name"), F.struct("ingested_at", "fixture")).alias("name"),
    )
    w = Window.partitionBy("season", "round").orderBy(F.desc("points"))
    return per.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= top).select(
        "season", "round", "player_id", "name", "points", "rank"
    )


def price_changes(spark: SparkSession, root: str) -> DataFrame:
    """First and last priced fixture per player and season."""
    g = _played(spark, root, "value").where(F.col("value").isNotNull())
    ko = F.unix_micros(F.col("kickoff_time").cast("timestamp"))
    price = F.col("value") / 10.0
    out = g.groupBy(F.col("id").alias("player_id"), "season").agg(
        F.max_by(price, F.struct((-ko).alias("k"), F.col("fixture"))).alias("price_start"),
        F.max_by(price, F.struct(ko.alias("k"), F.col("fixture"))).alias("price_end"),
        F.count(F.lit(1)).alias("fixtures"),
    )
    return out.select("player_id", "season", "price_start", "price_end",
                      (F.col("price_end") - F.col("price_start")).alias("change"), "fixtures")


def transfer_trends(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """The ``top`` most transferred-in players of each round of each season."""
    g = _played(spark, root, "round", "transfers_in")
    per = g.groupBy("season", "round", F.col("id").alias("player_id")).agg(
        F.sum("transfers_in").cast("bigint").alias("transfers_in")
    )
    w = Window.partitionBy("season", "round").orderBy(F.desc("transfers_in"), F.asc("player_id"))
    return per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).select(
        "season", "round", "rank", "player_id", "transfers_in"
    )


def expected_vs_actual(spark: SparkSession, root: str, min_minutes: int = 900) -> DataFrame:
    """Goals against expected goals per player and season, for players with ``min_minutes`` or more."""
    g = _played(spark, root, "minutes", "goals_scored", "expected_goals")
    per = g.groupBy(F.col("id").alias("player_id"), "season").agg(
        F.sum("minutes").cast("bigint").alias("minutes"),
        F.sum("goals_scored").cast("bigint").alias("goals"),
        F.sum("expected_goals").alias("xg"),
        F.count("expected_goals").alias("_n_xg"),
    )
    return per.where((F.col("minutes") >= min_minutes) & (F.col("_n_xg") > 0)).select(
        "player_id", "season", "minutes", "goals", "xg", (F.col("goals") - F.col("xg")).alias("diff")
    )


def value_for_money(spark: SparkSession, root: str) -> DataFrame:
    """Points per million of average price per player and season."""
    g = _played(spark, root, "total_points", "value")
    per = g.groupBy(F.col("id").alias("player_id"), "season").agg(
        F.sum("total_points").cast("bigint").alias("points"),
        F.avg(F.col("value") / 10.0).alias("avg_price"),
        F.count("value").alias("_n"),
    )
    return per.where(F.col("_n") > 0).select(
        "player_id", "season", "points", "avg_price",
        F.try_divide(F.col("points").cast("double"), F.col("avg_price")).alias("points_per_million"),
    )


def points_conceded_by_opponent(spark: SparkSession, root: str) -> DataFrame:
    """Appearances against each team and their mean points, per season and position: how much a
    team gives away, to judge how hard coming fixtures are."""
    g = _played(spark, root, "opponent_team", "position", "minutes", "total_points").where(F.col("minutes") > 0)
    return g.groupBy("season", "opponent_team", "position").agg(
        F.count(F.lit(1)).alias("appearances"), F.avg("total_points").alias("mean_points")
    )


def home_away_split(spark: SparkSession, root: str) -> DataFrame:
    """Games and mean points at home and away per player, over fixtures actually played."""
    g = corrected(spark, root, "minutes", "was_home", "total_points").where(F.col("minutes") > 0)
    home = F.col("was_home")
    return g.groupBy(F.col("id").alias("player_id")).agg(
        F.count_if(home).alias("home_games"),
        F.count_if(~home).alias("away_games"),
        F.avg(F.when(home, F.col("total_points"))).alias("home_avg"),
        F.avg(F.when(~home, F.col("total_points"))).alias("away_avg"),
    )


def fixture_split_violations(spark: SparkSession, root: str) -> DataFrame:
    """Fixture texts that do not hold exactly one '-'."""
    g = _gw(spark, root, ["fixture"])
    return g.where(dash_count("fixture") != 1).groupBy("fixture").agg(
        F.count(F.lit(1)).alias("rows")
    ).select("fixture", F.size(F.split("fixture", "-", -1)).alias("parts"), "rows")


def gameweek_violations_frame(g: DataFrame, clubs: DataFrame) -> DataFrame:
    """One row per feed row and consistency rule it breaks."""
    shorts = small(clubs.select(F.col("short_name").alias("_short")).distinct())
    g = g.join(shorts, g["team"] == shorts["_short"], "left")
    expected_fixture = F.when(
        F.col("was_home"), F.concat("team", F.lit("-"), "opponent_team")
    ).otherwise(F.concat("opponent_team", F.lit("-"), "team"))

    def flag(cond, rule):
        return F.when(F.coalesce(cond, F.lit(False)), F.lit(rule))

    rules = [
        flag(~F.col("round").between(1, 38), "round"),
        flag(~F.col("minutes").between(0, 120), "minutes"),
        flag(F.col("_short").isNull(), "team"),
        flag(~F.col("fixture").eqNullSafe(expected_fixture), "fixture"),
        flag(~F.col("transfers_balance").eqNullSafe(F.col("transfers_in") - F.col("transfers_out")), "balance"),
        flag(F.col("date").isNotNull() & F.col("kickoff_time").isNotNull()
             & (F.col("date") != F.to_date("kickoff_time")), "date"),
        flag(F.col("team_h_score").isNull() | F.col("team_a_score").isNull()
             | (F.col("team_h_score") < 0) | (F.col("team_a_score") < 0), "scores"),
    ]
    return g.select(
        "id", "fixture", "ingested_at", F.explode(F.filter(F.array(*rules), lambda r: r.isNotNull())).alias("rule")
    )


def gameweek_schema_violations(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows that break the schema or internal consistency, one row per rule broken."""
    return gameweek_violations_frame(_gw(spark, root), read_table(spark, root, "club_names"))


def quarantine_gameweeks(spark: SparkSession, root: str, warehouse: str) -> DataFrame:
    """Write flagged feed rows to quarantine and return the unflagged rows unchanged."""
    g = _gw(spark, root)
    flagged = gameweek_violations_frame(g, read_table(spark, root, "club_names"))
    sinks.publish(spark, flagged, warehouse, "gameweeks_quarantine")
    bad = sinks.read_stored(spark, warehouse, "gameweeks_quarantine").select("id", "fixture", "ingested_at").distinct()
    return g.join(bad, ["id", "fixture", "ingested_at"], "left_anti")


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of what the queries above return, over the input tables registered
# as views under their own names; the test suite runs them on DuckDB and compares.

MERGE_GAMEWEEK_CORRECTIONS_SQL = """
SELECT * FROM gameweeks
QUALIFY row_number() OVER (PARTITION BY id, fixture, kickoff_time ORDER BY ingested_at DESC) = 1
"""

_SEASON_SQL = ("CASE WHEN {t} IS NULL THEN NULL ELSE "
               "CAST(year({t}) - CASE WHEN month({t}) < 7 THEN 1 ELSE 0 END AS VARCHAR) || '/' || "
               "lpad(CAST((year({t}) - CASE WHEN month({t}) < 7 THEN 1 ELSE 0 END + 1) % 100 AS VARCHAR), 2, '0') END")
_CUR = f"(SELECT *, {_SEASON_SQL.format(t='kickoff_time')} AS season FROM ({MERGE_GAMEWEEK_CORRECTIONS_SQL}))"
_PLAYED = f"(SELECT * FROM {_CUR} WHERE kickoff_time IS NOT NULL)"

LATE_GAMEWEEK_ROWS_SQL = """
SELECT id, code, fixture, kickoff_time, ingested_at,
       CAST(floor((epoch_us(ingested_at) - epoch_us(kickoff_time)) / 86400000000.0) AS INTEGER) AS delay_days
FROM gameweeks
WHERE kickoff_time IS NOT NULL AND epoch_us(ingested_at) - epoch_us(kickoff_time) > 7 * 86400000000
"""

PLAYER_SEASON_TOTALS_SQL = f"""
SELECT id AS player_id, season, CAST(count(*) FILTER (WHERE minutes > 0) AS BIGINT) AS appearances,
       CAST(sum(minutes) AS BIGINT) AS minutes, CAST(sum(total_points) AS BIGINT) AS total_points,
       CAST(sum(goals_scored) AS BIGINT) AS goals_scored, CAST(sum(assists) AS BIGINT) AS assists,
       CAST(sum(clean_sheets) AS BIGINT) AS clean_sheets, CAST(sum(bonus) AS BIGINT) AS bonus,
       sum(expected_goals) AS expected_goals
FROM {_CUR} GROUP BY id, season
"""

ROLLING_FORM_SQL = f"""
SELECT id AS player_id, fixture, kickoff_time, total_points,
       avg(total_points) OVER (PARTITION BY id ORDER BY kickoff_time, fixture
                               ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS form_5
FROM {_PLAYED}
"""

LEAGUE_TABLE_SQL = f"""
WITH g AS (
  SELECT *, {_SEASON_SQL.format(t='kickoff_time')} AS season FROM gameweeks WHERE kickoff_time IS NOT NULL
), m AS (
  SELECT season, team, fixture, kickoff_time,
         CASE WHEN was_home THEN team_h_score ELSE team_a_score END AS gf,
         CASE WHEN was_home THEN team_a_score ELSE team_h_score END AS ga
  FROM g QUALIFY row_number() OVER (PARTITION BY season, team, fixture, kickoff_time ORDER BY ingested_at DESC) = 1
), t AS (
  SELECT season, team, CAST(count(*) AS BIGINT) AS played,
         CAST(count(*) FILTER (WHERE gf > ga) AS BIGINT) AS won,
         CAST(count(*) FILTER (WHERE gf = ga) AS BIGINT) AS drawn,
         CAST(count(*) FILTER (WHERE gf < ga) AS BIGINT) AS lost,
         CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against
  FROM m GROUP BY season, team
)
SELECT *, won * 3 + drawn AS points,
       CAST(row_number() OVER (PARTITION BY season ORDER BY won * 3 + drawn DESC,
                               goals_for - goals_against DESC, goals_for DESC, team) AS INTEGER) AS position
FROM t
"""

ROUND_TOP_SCORERS_SQL = f"""
WITH p AS (
  SELECT season, round, id AS player_id, CAST(sum(total_points) AS BIGINT) AS points,
         arg_max(first_name || ' ' || second_name, (ingested_at, fixture)) AS name
  FROM {_PLAYED} GROUP BY season, round, id
)
SELECT season, round, player_id, name, points, rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY season, round ORDER BY points DESC) AS INTEGER) AS rank FROM p
) WHERE rank <= 10
"""

PRICE_CHANGES_SQL = f"""
SELECT id AS player_id, season,
       arg_max(value / 10.0, (-epoch_us(kickoff_time), fixture)) AS price_start,
       arg_max(value / 10.0, (epoch_us(kickoff_time), fixture)) AS price_end,
       arg_max(value / 10.0, (epoch_us(kickoff_time), fixture))
         - arg_max(value / 10.0, (-epoch_us(kickoff_time), fixture)) AS change,
       CAST(count(*) AS BIGINT) AS fixtures
FROM {_PLAYED} WHERE value IS NOT NULL GROUP BY id, season
"""

TRANSFER_TRENDS_SQL = f"""
SELECT season, round, rank, player_id, transfers_in FROM (
  SELECT season, round, id AS player_id, CAST(sum(transfers_in) AS BIGINT) AS transfers_in,
         CAST(row_number() OVER (PARTITION BY season, round ORDER BY sum(transfers_in) DESC, id) AS INTEGER) AS rank
  FROM {_PLAYED} GROUP BY season, round, id
) WHERE rank <= 5
"""

EXPECTED_VS_ACTUAL_SQL = f"""
SELECT id AS player_id, season, CAST(sum(minutes) AS BIGINT) AS minutes,
       CAST(sum(goals_scored) AS BIGINT) AS goals, sum(expected_goals) AS xg,
       sum(goals_scored) - sum(expected_goals) AS diff
FROM {_PLAYED} GROUP BY id, season
HAVING sum(minutes) >= 900 AND count(expected_goals) > 0
"""

VALUE_FOR_MONEY_SQL = f"""
SELECT id AS player_id, season, CAST(sum(total_points) AS BIGINT) AS points,
       avg(value / 10.0) AS avg_price, sum(total_points) / avg(value / 10.0) AS points_per_million
FROM {_PLAYED} GROUP BY id, season HAVING count(value) > 0
"""

POINTS_CONCEDED_BY_OPPONENT_SQL = f"""
SELECT season, opponent_team, position, count(*) AS appearances, avg(total_points) AS mean_points
FROM {_PLAYED} WHERE minutes > 0 GROUP BY season, opponent_team, position
"""

HOME_AWAY_SPLIT_SQL = f"""
SELECT id AS player_id, CAST(count(*) FILTER (WHERE was_home) AS BIGINT) AS home_games,
       CAST(count(*) FILTER (WHERE NOT was_home) AS BIGINT) AS away_games,
       avg(total_points) FILTER (WHERE was_home) AS home_avg,
       avg(total_points) FILTER (WHERE NOT was_home) AS away_avg
FROM ({MERGE_GAMEWEEK_CORRECTIONS_SQL}) WHERE minutes > 0 GROUP BY id
"""

FIXTURE_SPLIT_VIOLATIONS_SQL = """
SELECT fixture, CAST(len(string_split(fixture, '-')) AS INTEGER) AS parts, CAST(count(*) AS BIGINT) AS rows
FROM gameweeks WHERE length(fixture) - length(replace(fixture, '-', '')) <> 1 GROUP BY fixture
"""

GAMEWEEK_SCHEMA_VIOLATIONS_SQL = """
SELECT id, fixture, ingested_at, rule FROM (
  SELECT g.*, unnest([
    CASE WHEN round NOT BETWEEN 1 AND 38 THEN 'round' END,
    CASE WHEN minutes NOT BETWEEN 0 AND 120 THEN 'minutes' END,
    CASE WHEN team NOT IN (SELECT short_name FROM club_names) OR team IS NULL THEN 'team' END,
    CASE WHEN fixture IS DISTINCT FROM (CASE WHEN was_home THEN team || '-' || opponent_team
                                             ELSE opponent_team || '-' || team END) THEN 'fixture' END,
    CASE WHEN transfers_balance IS DISTINCT FROM transfers_in - transfers_out THEN 'balance' END,
    CASE WHEN date IS NOT NULL AND kickoff_time IS NOT NULL AND date <> CAST(kickoff_time AS DATE) THEN 'date' END,
    CASE WHEN team_h_score IS NULL OR team_a_score IS NULL OR team_h_score < 0 OR team_a_score < 0 THEN 'scores' END
  ]) AS rule FROM gameweeks g
) WHERE rule IS NOT NULL
"""
