"""Matching cleaned injuries to fantasy codes and scoring injury risk.

assign codes (three-pass name cascade + manual code patches)
  -> career games missed (one shuffle, partial aggregation)
  -> games per season since 18 and its average-rank percentile
  -> injury risk 0..10 (+ manual risk patches)         = store_player_bios
  -> closed injuries with gap-free ids                   = store_historical_injuries
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.config import BIO_COLUMNS, INJURY_COLUMNS
from pitchside.operators.checks import key_violations
from pitchside.operators.ids import row_ids
from pitchside.operators.match import Pass, cascade_match, cascade_tagged
from pitchside.operators.overrides import apply_rules
from pitchside.operators.rank import average_percentile
from pitchside.plans.injuries import CLEAN_INJURIES_SQL as _CLEAN
from pitchside.plans.injuries import clean_frame
from pitchside.sources import sinks
from pitchside.sources.tables import read_table

ROSTER_COLUMNS = ("first_name", "second_name", "web_name", "team", "code")

# Pass 1: full name and team; pass 2: family name as the short web name; pass 3: given name as
# the web name (one-word players). Names match NULL to NULL; a NULL team matches nothing.
PASSES = [
    Pass((("first_name", "first_name"), ("second_name", "second_name"), ("team", "team")),
         null_safe=("first_name", "second_name")),
    Pass((("second_name", "web_name"), ("team", "team")), null_safe=("second_name",)),
    Pass((("first_name", "web_name"), ("team", "team")), null_safe=("first_name",)),
]

MATCH_INPUT = ("raw_injury_id", "first_name", "second_name", "team") + BIO_COLUMNS[3:] + INJURY_COLUMNS
MATCHED_COLUMNS = MATCH_INPUT + ("code", "match_pass")
PLAYER_KEY = ("code", "first_name", "second_name", "team", "dob_day", "dob_mon", "dob_year",
              "dob", "age", "height", "nationality", "int_caps", "int_goals")


def roster_frame(gameweeks: DataFrame) -> DataFrame:
    """Distinct (first_name, second_name, web_name, team, code) rows of the feed."""
    return gameweeks.select(*ROSTER_COLUMNS).distinct()


def match_input(clean: DataFrame, extra=()) -> DataFrame:
    """Cleaned rows with the club named ``team``, in the matched column order."""
    return clean.withColumnRenamed("current_club", "team").select(*MATCH_INPUT, *extra)


def assign_codes(clean: DataFrame, roster: DataFrame, rules: DataFrame, extra=()) -> DataFrame:
    """Cleaned injury rows with the fantasy ``code`` of every roster row hit by the first
    hitting pass, then the ordered manual code patches. ``extra`` clean columns ride along."""
    matched = cascade_match(match_input(clean, extra), roster, PASSES, "code", "code")
    matched = apply_rules(matched, rules, "code")
    return matched.select(*MATCHED_COLUMNS, *extra)


def career_frame(matched: DataFrame) -> DataFrame:
    """Total games missed per matched player biography; a NULL second name groups as ''."""
    return (
        matched.withColumn("second_name", F.coalesce("second_name", F.lit("")))
        .groupBy(*PLAYER_KEY)
        .agg(F.sum(F.coalesce(F.col("games_missed").cast("bigint"), F.lit(0))).alias("games_missed"))
    )


def per_season_rate(games, age):
    """games / (age - 18), half to even; +Infinity at 18 with games, NULL at 18 without."""
    games, age = F.col(games), F.col(age)
    return (
        F.when(age.isNull(), F.lit(None).cast("double"))
        .when((age == 18) & (games > 0), F.lit(float("inf")))
        .when(age == 18, F.lit(None).cast("double"))
        .otherwise(F.bround(games.cast("double") / (age - 18).cast("double"), 0))
    )


def rate_frame(career: DataFrame) -> DataFrame:
    """Games missed per season since 18 and its average-rank percentile per player biography."""
    # Counted and then joined: without the checkpoint, both would match all injuries again.
    rated = career.withColumn("per_season", per_season_rate("games_missed", "age")).checkpoint()
    return average_percentile(rated, "per_season").select(*PLAYER_KEY, "per_season", "percentile")


def risk_frame(rates: DataFrame, rules: DataFrame, extra=()) -> DataFrame:
    """Injury risk 0..10 = percentile * 10, half to even, then the ordered risk patches.
    ``extra`` columns ride along in front."""
    bios = rates.withColumn(
        "injury_risk", F.bround(F.col("percentile") * 10.0, 0).cast("int")
    ).withColumnRenamed("team", "current_club")
    bios = apply_rules(bios, rules, "injury_risk")
    return bios.select(*extra, "code", "first_name", "second_name", "current_club", *BIO_COLUMNS[3:], "injury_risk")


def history_frame(matched: DataFrame) -> DataFrame:
    """Closed injuries of matched players with ids 1..N by (raw_injury_id, code)."""
    closed = matched.where(F.col("season").isNotNull() & F.col("date_until").isNotNull())
    cols = ["code"] + list(INJURY_COLUMNS)
    return row_ids(closed.select("raw_injury_id", *cols), "injury_id", ["raw_injury_id", "code"]).select(
        *cols, "injury_id"
    )


# ---------------------------------------------------------------- queries over a table root


def _inputs(spark: SparkSession, root: str, keep_raw_until: bool = False):
    clean = clean_frame(read_table(spark, root, "historical_injuries"), read_table(spark, root, "club_names"),
                        keep_raw_until=keep_raw_until)
    roster = roster_frame(read_table(spark, root, "gameweeks", list(ROSTER_COLUMNS)))
    rules = read_table(spark, root, "manual_overrides")
    return clean, roster, rules


def assign_player_codes(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned injury rows with the fantasy code of the first hitting cascade pass, after code patches."""
    clean, roster, rules = _inputs(spark, root)
    return assign_codes(clean, roster, rules)


def _tagged(spark, root):
    clean, roster, _ = _inputs(spark, root)
    return cascade_tagged(match_input(clean), roster, PASSES, "code")


def unmatched_injury_players(spark: SparkSession, root: str) -> DataFrame:
    """Injured players no pass of the cascade matched (patches do not rescue them)."""
    return _tagged(spark, root).where(F.col("match_pass") == 0).groupBy(
        "first_name", "second_name", "team"
    ).agg(F.count(F.lit(1)).alias("rows"), F.min("raw_injury_id").alias("first_raw_injury_id"))


def ambiguous_code_matches(spark: SparkSession, root: str) -> DataFrame:
    """Injury rows matched to two or more distinct codes after patches."""
    m = assign_player_codes(spark, root)
    return (
        m.groupBy("raw_injury_id")
        .agg(
            F.min("first_name").alias("first_name"),
            F.min("second_name").alias("second_name"),
            F.min("team").alias("team"),
            F.min("match_pass").alias("match_pass"),
            F.array_sort(F.collect_set("code")).alias("codes"),
        )
        .where(F.size("codes") >= 2)
    )


def match_pass_counts(spark: SparkSession, root: str) -> DataFrame:
    """Input rows first hit by each pass (0 = never) and the rows each pass produced."""
    counts = _tagged(spark, root).groupBy("match_pass").agg(
        F.count(F.lit(1)).alias("input_rows"), F.sum(F.size("_hits")).cast("bigint").alias("output_rows")
    )
    passes = spark.range(0, len(PASSES) + 1).select(F.col("id").cast("int").alias("match_pass"))
    return passes.join(counts, "match_pass", "left").select(
        "match_pass",
        F.coalesce("input_rows", F.lit(0)).cast("bigint").alias("input_rows"),
        F.coalesce("output_rows", F.lit(0)).cast("bigint").alias("output_rows"),
    )


def career_games_missed(spark: SparkSession, root: str) -> DataFrame:
    """Total games missed per matched player biography."""
    return career_frame(assign_player_codes(spark, root))


def injury_rate_percentile(spark: SparkSession, root: str) -> DataFrame:
    """Games missed per season since age 18 and its average-rank percentile per matched player."""
    return rate_frame(career_games_missed(spark, root))


def player_bios_risk(spark: SparkSession, root: str) -> DataFrame:
    """One biography per matched player with injury risk 0-10, after risk patches."""
    clean, roster, rules = _inputs(spark, root)
    return risk_frame(rate_frame(career_frame(assign_codes(clean, roster, rules))), rules)


def injury_history(spark: SparkSession, root: str) -> DataFrame:
    """Closed injuries of matched players with gap-free injury ids."""
    return history_frame(assign_player_codes(spark, root))


# ---------------------------------------------------------------- job that writes


def unique_codes(bios: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split biographies into (rows whose code occurs exactly once, rows to quarantine).
    Codes are counted with a grouped aggregate, so a code held by many rows stays cheap."""
    counts = bios.groupBy(F.col("code").alias("_code")).agg(F.count(F.lit(1)).alias("_n"))
    counted = bios.join(counts, bios["code"].eqNullSafe(counts["_code"]), "left").drop("_code")
    good = counted.where(F.col("code").isNotNull() & (F.col("_n") == 1)).drop("_n")
    bad = counted.where(F.col("code").isNull() | (F.col("_n") > 1)).drop("_n")
    return good, bad


def match_and_score_job(spark: SparkSession, clean: DataFrame, roster: DataFrame, rules: DataFrame, warehouse: str) -> DataFrame:
    """Match once into the staging table, then score biographies and build the closed-injury
    history from it; biographies with repeated codes go to quarantine. The tables are replaced
    together, once the history's ids are known to be a key."""
    load = sinks.Load(spark, warehouse)
    matched = load.stage("stage_clean_historical_injuries", assign_codes(clean, roster, rules))
    good, bad = unique_codes(risk_frame(rate_frame(career_frame(matched)), rules))
    load.stage("store_player_bios", good)
    load.stage("store_player_bios_quarantine", bad)
    history = load.stage("store_historical_injuries", history_frame(matched))
    if not key_violations(history, "injury_id").isEmpty():
        raise ValueError("injury_id is not a key of store_historical_injuries; no table was replaced")
    tables = load.publish()
    counted = ("stage_clean_historical_injuries", "store_player_bios", "store_historical_injuries")
    return spark.createDataFrame([(name, tables[name].count()) for name in counted], "table_name string, rows bigint")


def match_and_score(spark: SparkSession, root: str) -> DataFrame:
    """Whole match-and-score run into the warehouse folder of this input; returns the written row counts."""
    clean, roster, rules = _inputs(spark, root)
    return match_and_score_job(spark, clean, roster, rules, sinks.warehouse_for(spark, root, "match_and_score"))


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of what the queries above return, over the input tables registered
# as views under their own names; the test suite runs them on DuckDB and compares. Patches
# are written as "the last matching rule wins", which equals applying them in order as long
# as no rule matches on the column that rules of its kind set.

_TAGGED_SQL = f"""
WITH clean AS ({_CLEAN}),
inp AS (SELECT raw_injury_id, first_name, second_name, current_club AS team, dob_day, dob_mon, dob_year,
               dob, age, height, nationality, int_caps, int_goals, season, injury, date_from_day,
               date_from_mon, date_from_year, date_from, date_until_day, date_until_mon, date_until_year,
               date_until, days_injured, games_missed FROM clean),
roster AS (SELECT DISTINCT first_name, second_name, web_name, team, code FROM gameweeks),
p1 AS (SELECT i.raw_injury_id, r.code FROM inp i JOIN roster r
       ON i.first_name IS NOT DISTINCT FROM r.first_name AND i.second_name IS NOT DISTINCT FROM r.second_name
      AND i.team = r.team),
p2 AS (SELECT i.raw_injury_id, r.code FROM inp i JOIN roster r
       ON i.second_name IS NOT DISTINCT FROM r.web_name AND i.team = r.team
       WHERE i.raw_injury_id NOT IN (SELECT raw_injury_id FROM p1)),
p3 AS (SELECT i.raw_injury_id, r.code FROM inp i JOIN roster r
       ON i.first_name IS NOT DISTINCT FROM r.web_name AND i.team = r.team
       WHERE i.raw_injury_id NOT IN (SELECT raw_injury_id FROM p1)
         AND i.raw_injury_id NOT IN (SELECT raw_injury_id FROM p2)),
hits AS (SELECT *, 1 AS match_pass FROM p1 UNION ALL SELECT *, 2 FROM p2 UNION ALL SELECT *, 3 FROM p3)
"""


def _last_rule_sql(set_column: str, value: str, row: str) -> str:
    return (
        f"COALESCE((SELECT r.set_value FROM manual_overrides r WHERE r.set_column = '{set_column}' AND ("
        f"(r.match_column = 'first_name' AND r.match_value = {row}.first_name) OR "
        f"(r.match_column = 'second_name' AND r.match_value = {row}.second_name) OR "
        f"(r.match_column = 'code' AND r.match_value = CAST({row}.code AS VARCHAR))) "
        f"ORDER BY r.rule_no DESC LIMIT 1), {value})"
    )


ASSIGN_PLAYER_CODES_SQL = f"""
{_TAGGED_SQL}
SELECT {", ".join("m." + c for c in MATCH_INPUT)},
       CAST({_last_rule_sql("code", "m.code", "m")} AS BIGINT) AS code, CAST(m.match_pass AS INTEGER) AS match_pass
FROM (SELECT inp.*, hits.code, hits.match_pass FROM inp JOIN hits USING (raw_injury_id)) m
"""

UNMATCHED_INJURY_PLAYERS_SQL = f"""
{_TAGGED_SQL}
SELECT first_name, second_name, team, CAST(count(*) AS BIGINT) AS rows, min(raw_injury_id) AS first_raw_injury_id
FROM inp WHERE raw_injury_id NOT IN (SELECT raw_injury_id FROM hits)
GROUP BY first_name, second_name, team
"""

MATCH_PASS_COUNTS_SQL = f"""
{_TAGGED_SQL},
firsts AS (SELECT raw_injury_id, min(match_pass) AS match_pass, count(*) AS n FROM hits GROUP BY raw_injury_id),
per AS (SELECT COALESCE(f.match_pass, 0) AS match_pass, count(*) AS input_rows,
               COALESCE(sum(f.n), 0) AS output_rows
        FROM inp LEFT JOIN firsts f USING (raw_injury_id) GROUP BY ALL)
SELECT CAST(p.match_pass AS INTEGER) AS match_pass, CAST(COALESCE(per.input_rows, 0) AS BIGINT) AS input_rows,
       CAST(COALESCE(per.output_rows, 0) AS BIGINT) AS output_rows
FROM (SELECT unnest([0, 1, 2, 3]) AS match_pass) p LEFT JOIN per USING (match_pass)
"""

AMBIGUOUS_CODE_MATCHES_SQL = f"""
SELECT raw_injury_id, min(first_name) AS first_name, min(second_name) AS second_name, min(team) AS team,
       min(match_pass) AS match_pass, list_sort(list_distinct(list(code))) AS codes
FROM ({ASSIGN_PLAYER_CODES_SQL}) GROUP BY raw_injury_id HAVING count(DISTINCT code) >= 2
"""

CAREER_GAMES_MISSED_SQL = f"""
SELECT code, first_name, COALESCE(second_name, '') AS second_name, team, dob_day, dob_mon, dob_year, dob,
       age, height, nationality, int_caps, int_goals,
       CAST(sum(COALESCE(games_missed, 0)) AS BIGINT) AS games_missed
FROM ({ASSIGN_PLAYER_CODES_SQL}) GROUP BY ALL
"""

INJURY_RATE_PERCENTILE_SQL = f"""
WITH rated AS (
  SELECT *, CASE WHEN age IS NULL THEN NULL
                 WHEN age = 18 AND games_missed > 0 THEN CAST('Infinity' AS DOUBLE)
                 WHEN age = 18 THEN NULL
                 ELSE round_even(games_missed / (age - 18), 0) END AS per_season
  FROM ({CAREER_GAMES_MISSED_SQL})
)
SELECT {", ".join(PLAYER_KEY)}, per_season,
       CASE WHEN per_season IS NOT NULL THEN
         ((rank() OVER (ORDER BY per_season) - 1) + (count(*) OVER (PARTITION BY per_season) + 1) / 2.0)
         / count(per_season) OVER () END AS percentile
FROM rated
"""

PLAYER_BIOS_RISK_SQL = f"""
WITH r AS (SELECT *, CAST(round_even(percentile * 10.0, 0) AS INTEGER) AS risk FROM ({INJURY_RATE_PERCENTILE_SQL}))
SELECT code, first_name, second_name, team AS current_club, dob_day, dob_mon, dob_year, dob, age, height,
       nationality, int_caps, int_goals, CAST({_last_rule_sql("injury_risk", "r.risk", "r")} AS INTEGER) AS injury_risk
FROM r
"""

INJURY_HISTORY_SQL = f"""
SELECT code, season, injury, date_from_day, date_from_mon, date_from_year, date_from, date_until_day,
       date_until_mon, date_until_year, date_until, days_injured, games_missed,
       row_number() OVER (ORDER BY raw_injury_id, code) AS injury_id
FROM ({ASSIGN_PLAYER_CODES_SQL}) WHERE season IS NOT NULL AND date_until IS NOT NULL
"""

MATCH_AND_SCORE_SQL = f"""
SELECT 'stage_clean_historical_injuries' AS table_name, count(*) AS rows FROM ({ASSIGN_PLAYER_CODES_SQL})
UNION ALL
SELECT 'store_player_bios', count(*) FROM (
  SELECT code FROM ({PLAYER_BIOS_RISK_SQL}) WHERE code IS NOT NULL GROUP BY code HAVING count(*) = 1)
UNION ALL
SELECT 'store_historical_injuries', count(*) FROM ({INJURY_HISTORY_SQL})
"""
