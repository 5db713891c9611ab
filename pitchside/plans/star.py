"""Star schema over the gameweek feed: one enriched wide frame feeds three dimensions and the
performance fact.

performance_id, team_id and fixture_id are gap-free and repeatable: they follow a total order
of the rows, not the scan order, so a rerun on the same input gives the same keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.config import MEASURES
from pitchside.functions.numbers import price
from pitchside.functions.text import full_name, split_fixture
from pitchside.operators.checks import key_violations, orphans
from pitchside.operators.ids import first_per_key, number_keys, row_ids, surrogate_key
from pitchside.operators.joins import small
from pitchside.plans import scoring
from pitchside.sources import sinks
from pitchside.sources.tables import read_table

BIO_FIELDS = ("age", "height", "nationality", "int_caps", "int_goals", "injury_risk")
WIDE_COLUMNS = (
    "performance_id", "date_id", "player_id", "name", "position", "team", "team_id", "fixture",
    "fixture_id", "home_team", "away_team", "round", "team_h_score", "team_a_score",
) + MEASURES + BIO_FIELDS + ("now_cost",)


def performance_order():
    """Total order of feed rows: kickoff (missing last), id, round, fixture, delivery."""
    return [F.col("kickoff_time").asc_nulls_last(), "id", "round", "fixture", "ingested_at"]


def first_rows(gameweeks: DataFrame, key: str, name: str, cols) -> DataFrame:
    """One row per value of ``key``, numbered 1..k by first appearance in the feed, with ``cols`` of its
    first row. Only these and the columns of the order are read, and no feed row is shuffled whole."""
    place = F.struct(F.col("kickoff_time").isNull(), *[F.col(c) for c in ("kickoff_time", "id", "round", "fixture", "ingested_at")])
    first = gameweeks.groupBy(key).agg(F.min(F.struct(place.alias("place"), *cols)).alias("_first"))
    numbered = number_keys(first.withColumn("_place", F.col("_first.place")), name, ["_place"])
    return numbered.select(name, key, "_first.*").drop("place")


def keyed_frame(gameweeks: DataFrame) -> DataFrame:
    """Every feed row with its surrogate keys: all that teams, fixtures and facts need."""
    unused = ("web_name", "opponent_team", "was_home")
    keyed = row_ids(gameweeks.drop(*unused), "performance_id", performance_order())
    # A few rows for each fixture stand for the whole feed when teams and fixtures are numbered.
    firsts = keyed.groupBy("team", "fixture").agg(F.min("performance_id").alias("_seen")).checkpoint()
    keyed = surrogate_key(keyed, "team", "team_id", "_seen", firsts)
    keyed = surrogate_key(keyed, "fixture", "fixture_id", "_seen", firsts)
    home, away = split_fixture("fixture")
    return keyed.select(
        "performance_id",
        F.col("date").alias("date_id"),
        F.col("id").alias("player_id"),
        "code",
        full_name("first_name", "second_name").alias("name"),
        "position", "team", "team_id", "fixture", "fixture_id",
        home.alias("home_team"), away.alias("away_team"),
        "round", "team_h_score", "team_a_score", *MEASURES,
    )


def wide_frame(gameweeks: DataFrame, bios: DataFrame, elements: DataFrame) -> DataFrame:
    """Every feed row with surrogate keys, biography, risk and current price."""
    keyed = keyed_frame(gameweeks)
    # Biography only where exactly one biography row carries the code.
    one_bio = (
        bios.groupBy("code")
        .agg(F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(c) for c in BIO_FIELDS])
        .where(F.col("_n") == 1)
        .drop("_n")
        .withColumnRenamed("code", "_bcode")
    )
    price = elements.select(F.col("code").alias("_ecode"), "now_cost")
    # Looked up for each player and code, then joined to the rows by both: the placeholder code stands
    # for many players, whose rows would otherwise meet in one task.
    players = gameweeks.select(F.col("id").alias("_pid"), F.col("code").alias("_pcode")).distinct()
    known = (
        players.join(one_bio, players["_pcode"] == one_bio["_bcode"], "left")
        .join(price, players["_pcode"] == price["_ecode"], "left")
        .where(F.col("_bcode").isNotNull() | F.col("_ecode").isNotNull())
    )
    same = keyed["player_id"].eqNullSafe(known["_pid"]) & (keyed["code"] == known["_pcode"])
    return keyed.join(known, same, "left").select(*WIDE_COLUMNS)


def players_frame(wide: DataFrame, predictions: DataFrame) -> DataFrame:
    """Player dimension: distinct player attributes with current value and predicted points."""
    dims = wide.select(
        "player_id",
        F.col("name").alias("player_name"),
        *[F.col(c).cast("double").alias(c) for c in ("age", "height")],
        "nationality",
        *[F.col(c).cast("double").alias(c) for c in ("int_caps", "int_goals", "injury_risk")],
        F.col("position").alias("player_position"),
        price("now_cost").alias("current_value"),
    ).distinct()
    pred = predictions.select(F.col("player_id").alias("_pid"), "predicted_points")
    return dims.join(pred, dims["player_id"] == pred["_pid"], "left").drop("_pid")


def teams_frame(wide: DataFrame) -> DataFrame:
    """Team dimension: each surrogate team id with its club name."""
    return wide.select("team_id", "team").distinct()


def fixtures_frame(wide: DataFrame) -> DataFrame:
    """Fixture dimension: teams, scores and round from the first row of each fixture id."""
    return first_per_key(
        wide, "fixture_id", "performance_id",
        ["home_team", "away_team", "team_h_score", "team_a_score", "round"],
    )


FACT_COLUMNS = ("performance_id", "date_id", "player_id", "team_id", "fixture_id")


def fact_frame(wide: DataFrame) -> DataFrame:
    """Performance fact: keys and the 28 measures, price as a decimal."""
    return wide.select(
        *FACT_COLUMNS,
        *[price(m).alias("value_at_time") if m == "value" else F.col(m) for m in MEASURES],
    )


# ---------------------------------------------------------------- queries over a table root


def _wide(spark: SparkSession, root: str) -> DataFrame:
    bios = scoring.player_bios_risk(spark, root)
    return wide_frame(read_table(spark, root, "gameweeks"), bios, read_table(spark, root, "fantasy_elements"))


def performance_wide(spark: SparkSession, root: str) -> DataFrame:
    """Every feed row with surrogate keys, biography, injury risk and current price."""
    return _wide(spark, root)


def dim_players(spark: SparkSession, root: str) -> DataFrame:
    """Player dimension."""
    return players_frame(_wide(spark, root), read_table(spark, root, "point_predictions"))


def dim_teams(spark: SparkSession, root: str) -> DataFrame:
    """Team dimension."""
    return first_rows(read_table(spark, root, "gameweeks"), "team", "team_id", [])


def dim_fixtures(spark: SparkSession, root: str) -> DataFrame:
    """Fixture dimension."""
    home, away = split_fixture("fixture")
    cols = [home.alias("home_team"), away.alias("away_team"), "team_h_score", "team_a_score", "round"]
    return first_rows(read_table(spark, root, "gameweeks"), "fixture", "fixture_id", cols).drop("fixture")


def fct_performance(spark: SparkSession, root: str) -> DataFrame:
    """Performance fact rows."""
    return fact_frame(keyed_frame(read_table(spark, root, "gameweeks")))


def _foreign_keys(calendar: DataFrame, players: DataFrame, teams: DataFrame, fixtures: DataFrame):
    return [
        ("date_id", calendar, "date_actual"),
        ("player_id", players, "player_id"),
        ("team_id", teams, "team_id"),
        ("fixture_id", fixtures, "fixture_id"),
    ]


def orphan_report(fact: DataFrame, fks) -> DataFrame:
    """One row per foreign key and distinct non-null value absent from its target."""
    parts = [
        orphans(fact, fk, dim, pk).select(
            F.lit(fk).alias("fk_name"), F.col(fk).cast("string").alias("fk_value"), "fact_rows"
        )
        for fk, dim, pk in fks
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def split_orphans(fact: DataFrame, fks) -> tuple[DataFrame, DataFrame]:
    """Fact rows whose non-null foreign keys all resolve, and the others. Every distinct key value is
    looked up once; the rows then only meet the values that failed."""
    flagged, lost = fact, F.lit(False)
    for i, (fk, dim, pk) in enumerate(fks):
        missing = orphans(fact, fk, dim, pk).select(F.col(fk).alias(f"_lost{i}")).checkpoint()
        if not missing.isEmpty():
            flagged = flagged.join(small(missing), flagged[fk] == missing[f"_lost{i}"], "left")
            lost = lost | F.col(f"_lost{i}").isNotNull()
    return flagged.where(~lost).select(*fact.columns), flagged.where(lost).select(*fact.columns)


def star_orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Fact foreign-key values with no row in their dimension or the calendar."""
    wide = _wide(spark, root)
    fks = _foreign_keys(
        read_table(spark, root, "calendar_days", ["date_actual"]),
        players_frame(wide, read_table(spark, root, "point_predictions")),
        teams_frame(wide), fixtures_frame(wide),
    )
    return orphan_report(fact_frame(wide), fks)


def key_report(tables) -> DataFrame:
    """Repeated or NULL primary keys of several tables, as (table_name, key_value, occurrences)."""
    parts = [
        key_violations(df, key).select(
            F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key_value"), "occurrences"
        )
        for name, df, key in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def star_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Repeated or NULL primary keys in the warehouse tables."""
    clean, roster, rules = scoring._inputs(spark, root)
    matched = scoring.assign_codes(clean, roster, rules)
    bios = scoring.risk_frame(scoring.rate_frame(scoring.career_frame(matched)), rules)
    history = scoring.history_frame(matched)
    wide = wide_frame(read_table(spark, root, "gameweeks"), bios, read_table(spark, root, "fantasy_elements"))
    return key_report([
        ("store_player_bios", bios, "code"),
        ("store_historical_injuries", history, "injury_id"),
        ("dim_players", players_frame(wide, read_table(spark, root, "point_predictions")), "player_id"),
        ("dim_teams", teams_frame(wide), "team_id"),
        ("dim_fixtures", fixtures_frame(wide), "fixture_id"),
        ("fct_performance", fact_frame(wide), "performance_id"),
    ])


# ---------------------------------------------------------------- job that writes


def load_star_job(spark: SparkSession, gameweeks: DataFrame, bios: DataFrame, elements: DataFrame,
                  predictions: DataFrame, calendar: DataFrame, warehouse: str) -> DataFrame:
    """Build the wide frame once, then dimensions and facts beside the current tables, which they
    replace after the checks. Players listed under several positions or names keep all their rows and
    are reported in star_key_violations; repeated team or fixture ids stop the load. Facts whose foreign
    keys do not all resolve are quarantined in fct_rejected."""
    wide_path = sinks.stage(wide_frame(gameweeks, bios, elements), warehouse, "performance_wide")
    wide = spark.read.parquet(wide_path)
    load = sinks.Load(spark, warehouse)
    players = load.stage("dim_players", players_frame(wide, predictions))
    teams = load.stage("dim_teams", teams_frame(wide))
    fixtures = load.stage("dim_fixtures", fixtures_frame(wide))
    dimensions = [("dim_players", players, "player_id"), ("dim_teams", teams, "team_id"), ("dim_fixtures", fixtures, "fixture_id")]
    violations = load.stage("star_key_violations", key_report(dimensions))
    if not violations.where("table_name != 'dim_players'").isEmpty():
        raise ValueError("team_id or fixture_id is not a key of its dimension; no table was replaced")
    accepted, rejected = split_orphans(
        fact_frame(wide), _foreign_keys(calendar.select("date_actual"), players, teams, fixtures))
    load.stage("fct_performance", accepted)
    load.stage("fct_rejected", rejected)
    tables = load.publish()
    sinks.remove_own(spark, wide_path)
    counted = ("dim_players", "dim_teams", "dim_fixtures", "fct_performance", "fct_rejected")
    return spark.createDataFrame([(n, tables[n].count()) for n in counted], "table_name string, rows bigint")


def load_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Whole star-schema load into the warehouse folder of this input; returns the row counts."""
    return load_star_job(
        spark,
        read_table(spark, root, "gameweeks"),
        scoring.player_bios_risk(spark, root),
        read_table(spark, root, "fantasy_elements"),
        read_table(spark, root, "point_predictions"),
        read_table(spark, root, "calendar_days"),
        sinks.warehouse_for(spark, root, "star_schema"),
    )


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of what the queries above return, over the input tables registered
# as views under their own names; the test suite runs them on DuckDB and compares.

_MEASURES_SQL = ", ".join(f"g.{m}" for m in MEASURES)

PERFORMANCE_WIDE_SQL = f"""
WITH g AS (
  SELECT *, row_number() OVER (ORDER BY kickoff_time NULLS LAST, id, round, fixture, ingested_at) AS performance_id
  FROM gameweeks
), teams AS (
  SELECT team, row_number() OVER (ORDER BY min(performance_id)) AS team_id FROM g GROUP BY team
), fixtures AS (
  SELECT fixture, row_number() OVER (ORDER BY min(performance_id)) AS fixture_id FROM g GROUP BY fixture
), bios AS (
  SELECT code, any_value(age) AS age, any_value(height) AS height, any_value(nationality) AS nationality,
         any_value(int_caps) AS int_caps, any_value(int_goals) AS int_goals, any_value(injury_risk) AS injury_risk
  FROM ({scoring.PLAYER_BIOS_RISK_SQL}) GROUP BY code HAVING count(*) = 1
)
SELECT g.performance_id, g.date AS date_id, g.id AS player_id, g.first_name || ' ' || g.second_name AS name,
       g.position, g.team, t.team_id, g.fixture, f.fixture_id,
       CASE WHEN length(g.fixture) - length(replace(g.fixture, '-', '')) = 1 THEN split_part(g.fixture, '-', 1) END AS home_team,
       CASE WHEN length(g.fixture) - length(replace(g.fixture, '-', '')) = 1 THEN split_part(g.fixture, '-', 2) END AS away_team,
       g.round, g.team_h_score, g.team_a_score, {_MEASURES_SQL},
       b.age, b.height, b.nationality, b.int_caps, b.int_goals, b.injury_risk, e.now_cost
FROM g LEFT JOIN teams t ON g.team IS NOT DISTINCT FROM t.team
       LEFT JOIN fixtures f ON g.fixture IS NOT DISTINCT FROM f.fixture
       LEFT JOIN bios b ON b.code = g.code
       LEFT JOIN fantasy_elements e ON e.code = g.code
"""

DIM_PLAYERS_SQL = f"""
WITH d AS (
  SELECT DISTINCT player_id, name AS player_name, CAST(age AS DOUBLE) AS age, CAST(height AS DOUBLE) AS height,
         nationality, CAST(int_caps AS DOUBLE) AS int_caps, CAST(int_goals AS DOUBLE) AS int_goals,
         CAST(injury_risk AS DOUBLE) AS injury_risk, position AS player_position, now_cost / 10.0 AS current_value
  FROM ({PERFORMANCE_WIDE_SQL})
)
SELECT d.*, p.predicted_points FROM d LEFT JOIN point_predictions p ON p.player_id = d.player_id
"""

DIM_TEAMS_SQL = f"SELECT DISTINCT team_id, team FROM ({PERFORMANCE_WIDE_SQL})"

DIM_FIXTURES_SQL = f"""
SELECT fixture_id, home_team, away_team, team_h_score, team_a_score, round FROM ({PERFORMANCE_WIDE_SQL})
QUALIFY row_number() OVER (PARTITION BY fixture_id ORDER BY performance_id) = 1
"""

FCT_PERFORMANCE_SQL = f"""
SELECT performance_id, date_id, player_id, team_id, fixture_id,
       {", ".join("value / 10.0 AS value_at_time" if m == "value" else m for m in MEASURES)}
FROM ({PERFORMANCE_WIDE_SQL})
"""

STAR_ORPHAN_KEYS_SQL = f"""
WITH f AS ({FCT_PERFORMANCE_SQL})
SELECT 'date_id' AS fk_name, strftime(date_id, '%Y-%m-%d') AS fk_value, count(*) AS fact_rows FROM f
WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_actual FROM calendar_days) GROUP BY date_id
UNION ALL
SELECT 'player_id', CAST(player_id AS VARCHAR), count(*) FROM f
WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM ({DIM_PLAYERS_SQL})) GROUP BY player_id
UNION ALL
SELECT 'team_id', CAST(team_id AS VARCHAR), count(*) FROM f
WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM ({DIM_TEAMS_SQL})) GROUP BY team_id
UNION ALL
SELECT 'fixture_id', CAST(fixture_id AS VARCHAR), count(*) FROM f
WHERE fixture_id IS NOT NULL AND fixture_id NOT IN (SELECT fixture_id FROM ({DIM_FIXTURES_SQL})) GROUP BY fixture_id
"""


def _key_violation_sql(name: str, sql: str, key: str) -> str:
    return (f"SELECT '{name}' AS table_name, CAST({key} AS VARCHAR) AS key_value, count(*) AS occurrences "
            f"FROM ({sql}) GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1")


STAR_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join([
    _key_violation_sql("store_player_bios", scoring.PLAYER_BIOS_RISK_SQL, "code"),
    _key_violation_sql("store_historical_injuries", scoring.INJURY_HISTORY_SQL, "injury_id"),
    _key_violation_sql("dim_players", DIM_PLAYERS_SQL, "player_id"),
    _key_violation_sql("dim_teams", DIM_TEAMS_SQL, "team_id"),
    _key_violation_sql("dim_fixtures", DIM_FIXTURES_SQL, "fixture_id"),
    _key_violation_sql("fct_performance", FCT_PERFORMANCE_SQL, "performance_id"),
])

LOAD_STAR_SCHEMA_SQL = f"""
WITH f AS ({FCT_PERFORMANCE_SQL}),
ok AS (SELECT f.*, (f.date_id IS NULL OR f.date_id IN (SELECT date_actual FROM calendar_days))
                   AND (f.player_id IS NULL OR f.player_id IN (SELECT player_id FROM ({DIM_PLAYERS_SQL})))
                   AND (f.team_id IS NULL OR f.team_id IN (SELECT team_id FROM ({DIM_TEAMS_SQL})))
                   AND (f.fixture_id IS NULL OR f.fixture_id IN (SELECT fixture_id FROM ({DIM_FIXTURES_SQL}))) AS good
       FROM f)
SELECT 'dim_players' AS table_name, count(*) AS rows FROM ({DIM_PLAYERS_SQL})
UNION ALL SELECT 'dim_teams', count(*) FROM ({DIM_TEAMS_SQL})
UNION ALL SELECT 'dim_fixtures', count(*) FROM ({DIM_FIXTURES_SQL})
UNION ALL SELECT 'fct_performance', count(*) FILTER (WHERE good) FROM ok
UNION ALL SELECT 'fct_rejected', count(*) FILTER (WHERE NOT good) FROM ok
"""
