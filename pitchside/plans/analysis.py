"""Injury analyses over the deduplicated history, the matched rows and the corrected feed.

Interval questions ("was the player injured on match day?") are answered with equi-joins:
each injury interval is expanded into its days, so a gameweek row meets exactly the
intervals that cover its date, and the placeholder code shared by many players does not
produce a product of all its rows with all its intervals.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions import dates as D
from pitchside.functions import text as X
from pitchside.functions.numbers import price
from pitchside.operators.ids import row_ids
from pitchside.operators.joins import lookup, small
from pitchside.plans import gameweeks as G
from pitchside.plans import injuries as I
from pitchside.plans import scoring as S
from pitchside.plans import star
from pitchside.sources import sinks
from pitchside.sources.tables import read_table

AS_OF = _dt.date(2023, 6, 30)


def _history(spark, root):
    return I.upsert_injury_history(spark, root)


def injuries_by_club_season(spark: SparkSession, root: str) -> DataFrame:
    """Injuries, injured players and days lost per club and season."""
    h = _history(spark, root).withColumn("season", D.full_season("season"))
    h = lookup(h, read_table(spark, root, "club_names"), "current_club", "long_name", "short_name", "club")
    h = h.where(F.col("club").isNotNull() & F.col("season").isNotNull() & ~F.col("injury").eqNullSafe("NA"))
    return h.groupBy("club", "season").agg(
        F.count(F.lit(1)).alias("injuries"),
        F.count_distinct("transfermarkt_id").alias("players"),
        F.sum(F.coalesce(X.days_count("days"), F.lit(0))).cast("bigint").alias("days"),
    )


def injury_type_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, players and day statistics per injury text over finished injuries."""
    h = _history(spark, root).withColumn("d", X.days_count("days"))
    h = h.where(~F.col("injury").eqNullSafe("NA") & D.parse_site_date("date_until").isNotNull() & F.col("d").isNotNull())
    return h.groupBy("injury").agg(
        F.count(F.lit(1)).alias("injuries"),
        F.count_distinct("transfermarkt_id").alias("players"),
        F.avg("d").alias("mean_days"),
        F.percentile("d", 0.5).alias("median_days"),
        F.max("d").alias("max_days"),
    )


def _starts(spark, root):
    h = _history(spark, root).withColumn("start", D.parse_site_date("date_from"))
    return h.where(~F.col("injury").eqNullSafe("NA") & F.col("start").isNotNull())


def reinjury_within_window(spark: SparkSession, root: str, window_days: int = 365) -> DataFrame:
    """Same player and injury text again 1..``window_days`` days after an earlier start."""
    d = _starts(spark, root).select("transfermarkt_id", "injury", "start").distinct()
    w = Window.partitionBy("transfermarkt_id", "injury").orderBy("start")
    prev = d.withColumn("previous_date_from", F.lag("start").over(w))
    gap = F.datediff("start", "previous_date_from")
    return prev.where(gap.between(1, window_days)).select(
        "transfermarkt_id", "injury", F.col("start").alias("date_from"), "previous_date_from",
        gap.alias("gap_days"),
    )


def injury_gaps_per_player(spark: SparkSession, root: str) -> DataFrame:
    """Per player with two or more distinct injury start dates: their number and the mean and
    largest gap in days between consecutive starts."""
    d = _starts(spark, root).select("transfermarkt_id", "start").distinct()
    w = Window.partitionBy("transfermarkt_id").orderBy("start")
    gaps = d.withColumn("gap", F.datediff("start", F.lag("start").over(w)))
    return gaps.groupBy("transfermarkt_id").agg(
        F.count(F.lit(1)).alias("injuries"),
        F.avg("gap").alias("mean_gap_days"),
        F.max("gap").alias("max_gap_days"),
    ).where(F.col("injuries") >= 2)


# ---------------------------------------------------------------- injuries meet match days


def _intervals(matched_with_raw: DataFrame, as_of=AS_OF) -> DataFrame:
    end = F.coalesce(
        F.col("date_until"), F.when(F.col("date_until_raw") == "-", F.lit(as_of))
    )
    return matched_with_raw.where(F.col("date_from").isNotNull()).select(
        "code", "injury", "date_from", end.alias("date_until")
    ).where(F.col("date_until").isNotNull())


def intervals_frame(matched_with_raw: DataFrame, as_of=AS_OF) -> DataFrame:
    """Distinct (code, injury, date_from, end) intervals; an open injury ends at ``as_of``."""
    return _intervals(matched_with_raw, as_of).distinct()


def covered_days(intervals: DataFrame) -> DataFrame:
    """One row per interval and day it covers."""
    return intervals.withColumn(
        "date", F.explode(F.sequence("date_from", F.greatest("date_from", "date_until")))
    ).where(F.col("date") <= F.col("date_until"))


def on_matchday_frame(rows: DataFrame, intervals: DataFrame) -> DataFrame:
    """Gameweek rows joined to the injury intervals covering their date, on (code, day).

    The placeholder code pairs all its rows with all its intervals of a day, so the pairs can
    outnumber the input by far. Repeated rows therefore go before the join, and only players listed
    under several codes for one match, whose injuries may coincide, have their pairs compared."""
    days = covered_days(intervals).withColumnRenamed("code", "_icode").withColumnRenamed("date", "_idate")
    r = rows.where(F.col("date").isNotNull() & F.col("code").isNotNull()).select(
        "id", "code", "team", "fixture", "date", "minutes"
    )
    match = ["id", "fixture", "date"]
    codes, copies = Window.partitionBy(*match), Window.partitionBy(*match, "code").orderBy("team", "minutes")
    r = r.withColumn("_several", F.min("code").over(codes) < F.max("code").over(codes))
    r = r.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") == 1)

    def covered(some: DataFrame) -> DataFrame:
        j = some.join(days, (some["code"] == days["_icode"]) & (some["date"] == days["_idate"]), "inner")
        return j.select(
            F.col("id").alias("player_id"), "code", "team", "fixture", "date", "injury", "date_from",
            "date_until", "minutes",
        )

    several = covered(r.where("_several")).dropDuplicates(
        ["player_id", "fixture", "date", "injury", "date_from", "date_until"]
    )
    return covered(r.where("NOT _several")).unionByName(several)


def _matched_with_raw(spark, root):
    clean, roster, rules = S._inputs(spark, root, keep_raw_until=True)
    return S.assign_codes(clean, roster, rules, extra=("date_until_raw",))


def injured_on_matchday(spark: SparkSession, root: str) -> DataFrame:
    """Corrected gameweek rows whose date an injury of the same code covers."""
    rows = G.corrected(spark, root, "code", "team", "date", "minutes")
    return on_matchday_frame(rows, intervals_frame(_matched_with_raw(spark, root)))


def injured_days(intervals: DataFrame, match_days: DataFrame) -> DataFrame:
    """The distinct (code, date) on which any injury runs, of the dates in ``match_days`` only: most
    days of an injury, and whole injuries of earlier years, have no match."""
    # Of the injuries that start on one day, the longest covers the others.
    longest = intervals.groupBy("code", "date_from").agg(F.max("date_until").alias("date_until"))
    return covered_days(longest).join(small(match_days), "date", "left_semi").select("code", "date").distinct()


def _injured_days(spark: SparkSession, root: str) -> DataFrame:
    match_days = read_table(spark, root, "gameweeks", ["date"]).distinct()
    return injured_days(_intervals(_matched_with_raw(spark, root)), match_days)


def squad_injury_burden(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct injured players per team and fixture."""
    rows = G.corrected(spark, root, "code", "team", "date")
    injured = rows.join(_injured_days(spark, root), ["code", "date"], "left_semi")
    return injured.groupBy("team", "fixture", "date").agg(F.count_distinct("id").alias("players_out"))


def availability_frame(rows: DataFrame, injured: DataFrame) -> DataFrame:
    """Fixtures per player and season of the dated ``rows``, and how many of them a day in ``injured``
    hits. A player listed under several codes for one match misses it under all of them."""
    marked = rows.join(injured.withColumn("_hit", F.lit(1)), ["code", "date"], "left")
    matches = marked.groupBy("id", "fixture", "date").agg(F.count(F.lit(1)).alias("_n"), F.max("_hit").alias("_hit"))
    per = matches.groupBy(F.col("id").alias("player_id"), D.season_of("date").alias("season")).agg(
        F.sum("_n").alias("fixtures"),
        F.sum(F.when(F.col("_hit") == 1, F.col("_n")).otherwise(0)).alias("injured"),
    )
    return per.withColumn("availability", 1.0 - F.col("injured") / F.col("fixtures"))


def player_availability_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of a player's fixtures per season that no injury covered."""
    rows = G.corrected(spark, root, "code", "date").where(F.col("date").isNotNull())
    return availability_frame(rows, _injured_days(spark, root))


def form_around_frame(history: DataFrame, rows: DataFrame, n: int = 5) -> DataFrame:
    """Mean points in the ``n`` fixtures before each injury and the ``n`` after the return.

    Rows are ordered per code by kickoff (a missing one counts as the end of the row's date), id
    and fixture. For rows whose date is the kickoff's date ("regular" rows) that order follows the
    date, so the rows before an injury are a prefix: they are numbered with the skew-safe grouped
    numbering, a running count over the code's distinct dates gives the prefix's length, and the
    ``n`` wanted rows are fetched as exact (code, number) keys with an equi-join. The few rows
    without a kickoff, or dated apart from it, are compared with each injury directly. The
    candidates of both kinds are then cut to the ``n`` nearest in row order.
    """
    injuries = history.select("code", "injury", "date_from", "date_until").distinct()
    key = ["code", "injury", "date_from", "date_until"]
    place = ["kickoff_time", "id", "fixture"]
    end_of_date = F.date_add("date", 1).cast("timestamp_ntz")
    r = rows.where(F.col("date").isNotNull()).select(
        "code", F.coalesce("kickoff_time", end_of_date).alias("kickoff_time"), "id", "fixture", "date", "total_points",
        (F.col("kickoff_time").isNotNull() & (F.to_date("kickoff_time") == F.col("date"))).alias("_regular"),
    )
    # One numbering serves both kinds: it restarts for the regular rows of each code.
    numbered = row_ids(r, "rn", place, group_by=["code", "_regular"])
    regular, irregular = numbered.where("_regular"), numbered.where("NOT _regular")

    per_day = regular.groupBy("code", "date").agg(F.count(F.lit(1)).alias("_cnt"))
    none_s, none_d = F.lit(None).cast("string"), F.lit(None).cast("date")
    # Start markers sort before the rows of their date, end markers after them.
    events = (
        per_day.select("code", "date", F.lit(1).alias("_ord"), "_cnt", none_s.alias("injury"),
                       none_d.alias("date_from"), none_d.alias("date_until"), none_s.alias("_kind"))
        .unionByName(injuries.select("code", F.col("date_from").alias("date"), F.lit(0).alias("_ord"),
                                     F.lit(0).cast("bigint").alias("_cnt"), "injury", "date_from", "date_until",
                                     F.lit("before").alias("_kind")))
        .unionByName(injuries.select("code", F.col("date_until").alias("date"), F.lit(2).alias("_ord"),
                                     F.lit(0).cast("bigint").alias("_cnt"), "injury", "date_from", "date_until",
                                     F.lit("after").alias("_kind")))
    )
    running = Window.partitionBy("code").orderBy("date", "_ord").rowsBetween(Window.unboundedPreceding, 0)
    counted = events.withColumn("_upto", F.sum("_cnt").over(running)).withColumn(
        "_total", F.sum("_cnt").over(Window.partitionBy("code"))
    )
    upto, total = F.col("_upto"), F.col("_total")
    wanted = counted.where(F.col("_kind").isNotNull()).select(
        *key, "_kind",
        F.explode(
            F.when(F.col("_kind") == "before",
                   F.when(upto >= 1, F.sequence(F.greatest(upto - (n - 1), F.lit(1)), upto)))
            .otherwise(F.when(upto < total, F.sequence(upto + 1, F.least(upto + n, total))))
        ).alias("_want"),
    )
    at = F.struct(*place).alias("_at")
    reg = regular.select(F.col("code").alias("_c"), "rn", at, "total_points")
    from_regular = wanted.join(reg, (wanted["code"] == reg["_c"]) & (wanted["_want"] == reg["rn"])).select(
        *key, "_kind", "_at", "total_points"
    )
    irr = irregular.select(F.col("code").alias("_c"), F.col("date").alias("_d"), at, "total_points")
    sides = injuries.withColumn("_kind", F.explode(F.array(F.lit("before"), F.lit("after"))))
    from_irregular = sides.join(
        irr,
        (sides["code"] == irr["_c"]) & F.when(
            sides["_kind"] == "before", irr["_d"] < sides["date_from"]
        ).otherwise(irr["_d"] > sides["date_until"]),
    ).select(*key, "_kind", "_at", "total_points")
    # Dealt by injury once, for both the cut and the means.
    candidates = from_regular.unionByName(from_irregular).repartition(*key)
    nearest = Window.partitionBy(*key, "_kind").orderBy(
        F.when(F.col("_kind") == "before", F.col("_at")).desc(), F.col("_at")
    )
    kept = candidates.withColumn("_k", F.row_number().over(nearest)).where(F.col("_k") <= n)
    agg = kept.groupBy(*key).agg(
        F.count(F.when(F.col("_kind") == "before", 1)).cast("int").alias("n_before"),
        F.avg(F.when(F.col("_kind") == "before", F.col("total_points"))).alias("pts_before"),
        F.count(F.when(F.col("_kind") == "after", 1)).cast("int").alias("n_after"),
        F.avg(F.when(F.col("_kind") == "after", F.col("total_points"))).alias("pts_after"),
    )
    return agg.select(*key, "n_before", "pts_before", "n_after", "pts_after")


def form_around_injuries(spark: SparkSession, root: str) -> DataFrame:
    """Mean points in the five fixtures before each closed injury and the five after the return."""
    history = S.injury_history(spark, root)
    return form_around_frame(history, G.corrected(spark, root, "code", "date", "total_points"))


# ---------------------------------------------------------------- player choice


def risk_adjusted_frame(players: DataFrame) -> DataFrame:
    """Predicted points discounted by injury risk, and per million of current price."""
    p = players.where(F.col("predicted_points").isNotNull() & (F.col("current_value") > 0))
    adjusted = F.col("predicted_points") * (1 - F.coalesce("injury_risk", F.lit(0.0)) / 10.0)
    return p.select(
        "player_id", "player_name", "player_position", "current_value", "predicted_points",
        "injury_risk", adjusted.alias("adjusted_points"),
        (adjusted / F.col("current_value")).alias("points_per_million"),
    )


def risk_adjusted_value(spark: SparkSession, root: str) -> DataFrame:
    """Risk-adjusted predicted points per million for every priced player with a prediction."""
    return risk_adjusted_frame(star.dim_players(spark, root))


def currently_injured_players(spark: SparkSession, root: str) -> DataFrame:
    """Codes with an injury that its latest scrape shows open ('-'): how many, and since when.
    An injury that a later scrape closed no longer counts."""
    still_open = _history(spark, root).where(F.col("date_until") == "-").dropna(subset=list(I.HISTORY_KEY)).select("injury_id")
    matched = S.assign_player_codes(spark, root).select("raw_injury_id", "code", "date_from")
    known = matched.join(still_open, F.col("raw_injury_id") == F.col("injury_id")).where(F.col("code").isNotNull())
    return known.groupBy("code").agg(
        F.count_distinct("injury_id").alias("open_injuries"), F.min("date_from").alias("injured_since")
    )


def best_available_by_position(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """The ``top`` best-value players per position that are not currently injured."""
    value = risk_adjusted_value(spark, root)
    injured = currently_injured_players(spark, root).select("code")
    ids = read_table(spark, root, "gameweeks", ["id", "code"]).distinct()
    injured_ids = ids.join(injured, "code").select(F.col("id").alias("_id")).distinct()
    fit = value.join(injured_ids, value["player_id"] == injured_ids["_id"], "left_anti")
    w = Window.partitionBy("player_position").orderBy(F.desc("points_per_million"), F.asc("player_id"))
    return fit.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).select(
        "player_position", "rank", "player_id", "player_name", "current_value", "adjusted_points",
        "points_per_million",
    )


def dashboard_frame(spark: SparkSession, root: str) -> DataFrame:
    """Each current fantasy player with price, form as of the latest match, predicted points,
    injury risk and present injury; what is unknown is null."""
    feed = G.corrected(spark, root, "code").where(F.col("kickoff_time").isNotNull())
    latest = feed.groupBy("code").agg(F.max(F.struct("kickoff_time", "id", "fixture")).alias("m")).select(
        "code", "m.kickoff_time", F.col("m.id").alias("player_id"), "m.fixture"
    )
    form = G.rolling_form(spark, root).select("player_id", "fixture", "kickoff_time", "form_5")
    form = latest.join(form, ["player_id", "fixture", "kickoff_time"], "left").select("code", "player_id", "form_5")
    # Biographies that share a code cannot be told apart.
    risk = S.player_bios_risk(spark, root).groupBy("code").agg(
        F.count(F.lit(1)).alias("_n"), F.first("injury_risk").alias("injury_risk")
    ).where(F.col("_n") == 1)
    injured = currently_injured_players(spark, root).select("code", "injured_since", F.lit(True).alias("injured"))
    predictions = read_table(spark, root, "point_predictions", ["player_id", "predicted_points"])
    players = read_table(spark, root, "fantasy_elements").withColumn("price", price("now_cost"))
    return (
        players.join(form, "code", "left").join(predictions, "player_id", "left")
        .join(risk, "code", "left").join(injured, "code", "left")
        .select(
            "code", "web_name", "team", F.col("element_type").alias("position"), "price", "player_id", "form_5",
            "predicted_points", "injury_risk", F.coalesce("injured", F.lit(False)).alias("injured"), "injured_since",
        )
    )


def player_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Replace the published dashboard table in one step and return it."""
    warehouse = sinks.warehouse_for(spark, root, "dashboard")
    return sinks.publish(spark, dashboard_frame(spark, root), warehouse, "player_dashboard")


def injury_rate_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Players, mean finite games missed per season and infinite rates per age band."""
    r = S.injury_rate_percentile(spark, root)
    age = F.col("age")
    band = (
        F.when(age.isNull(), "unknown").when(age < 21, "under 21").when(age <= 24, "21-24")
        .when(age <= 28, "25-28").when(age <= 32, "29-32").otherwise("33+")
    )
    finite = F.when(~F.col("per_season").isin(float("inf"), float("-inf")), F.col("per_season"))
    return r.groupBy(band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("players"),
        F.avg(finite).alias("mean_per_season"),
        F.count_if(F.col("per_season") == float("inf")).alias("infinite"),
    )


def position_injury_profile(spark: SparkSession, root: str) -> DataFrame:
    """Closed injuries, codes and mean days out per most frequent playing position."""
    history = S.injury_history(spark, root)
    g = read_table(spark, root, "gameweeks", ["code", "position"])
    counts = g.groupBy("code", "position").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("code").orderBy(F.desc("_n"), F.asc("position"))
    main = counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(
        F.col("code").alias("_c"), "position"
    )
    j = history.join(main, history["code"] == main["_c"], "left")
    return j.groupBy("position").agg(
        F.count(F.lit(1)).alias("injuries"),
        F.count_distinct("code").alias("codes"),
        F.avg("days_injured").alias("mean_days"),
    )


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of what the queries above return, over the input tables registered
# as views under their own names; the test suite runs them on DuckDB and compares.

_DAYS_SQL = "TRY_CAST(regexp_replace({x}, '[ days]+$', '') AS INTEGER)"

INJURIES_BY_CLUB_SEASON_SQL = f"""
WITH m AS (
  SELECT c.short_name AS club, CASE WHEN h.season IN ({I._SEASONS_SQL}) THEN '20' || h.season END AS season,
         h.transfermarkt_id, h.days, h.injury
  FROM ({I.UPSERT_INJURY_HISTORY_SQL}) h LEFT JOIN club_names c ON c.long_name = h.current_club
)
SELECT club, season, count(*) AS injuries, count(DISTINCT transfermarkt_id) AS players,
       CAST(sum(COALESCE({_DAYS_SQL.format(x="days")}, 0)) AS BIGINT) AS days
FROM m WHERE club IS NOT NULL AND season IS NOT NULL AND injury IS DISTINCT FROM 'NA' GROUP BY club, season
"""

INJURY_TYPE_SUMMARY_SQL = f"""
WITH h AS (SELECT *, {_DAYS_SQL.format(x="days")} AS d FROM ({I.UPSERT_INJURY_HISTORY_SQL}))
SELECT injury, count(*) AS injuries, count(DISTINCT transfermarkt_id) AS players, avg(d) AS mean_days,
       median(d) AS median_days, max(d) AS max_days
FROM h WHERE injury IS DISTINCT FROM 'NA' AND {I._site_date_sql("date_until")} IS NOT NULL AND d IS NOT NULL
GROUP BY injury
"""

_STARTS_SQL = f"""
(SELECT transfermarkt_id, injury, {I._site_date_sql("date_from")} AS start FROM ({I.UPSERT_INJURY_HISTORY_SQL})
 WHERE injury IS DISTINCT FROM 'NA' AND {I._site_date_sql("date_from")} IS NOT NULL)
"""

REINJURY_WITHIN_WINDOW_SQL = f"""
WITH d AS (SELECT DISTINCT transfermarkt_id, injury, start FROM {_STARTS_SQL}),
p AS (SELECT *, lag(start) OVER (PARTITION BY transfermarkt_id, injury ORDER BY start) AS previous_date_from FROM d)
SELECT transfermarkt_id, injury, start AS date_from, previous_date_from,
       CAST(datediff('day', previous_date_from, start) AS INTEGER) AS gap_days
FROM p WHERE datediff('day', previous_date_from, start) BETWEEN 1 AND 365
"""

INJURY_GAPS_PER_PLAYER_SQL = f"""
WITH d AS (SELECT DISTINCT transfermarkt_id, start FROM {_STARTS_SQL}),
g AS (SELECT *, datediff('day', lag(start) OVER (PARTITION BY transfermarkt_id ORDER BY start), start) AS gap FROM d)
SELECT transfermarkt_id, count(*) AS injuries, avg(gap) AS mean_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY transfermarkt_id HAVING count(*) >= 2
"""

INJURED_ON_MATCHDAY_SQL = f"""
WITH m AS (
  SELECT a.code, a.injury, a.date_from,
         COALESCE(a.date_until, CASE WHEN h.date_until = '-' THEN DATE '2023-06-30' END) AS date_until
  FROM ({S.ASSIGN_PLAYER_CODES_SQL}) a JOIN historical_injuries h ON h.injury_id = a.raw_injury_id
  WHERE a.date_from IS NOT NULL
), iv AS (SELECT DISTINCT * FROM m WHERE date_until IS NOT NULL),
r AS (SELECT * FROM ({G.MERGE_GAMEWEEK_CORRECTIONS_SQL}) WHERE date IS NOT NULL)
SELECT DISTINCT r.id AS player_id, r.code, r.team, r.fixture, r.date, iv.injury, iv.date_from, iv.date_until, r.minutes
FROM r JOIN iv ON r.code = iv.code AND r.date BETWEEN iv.date_from AND iv.date_until
"""

SQUAD_INJURY_BURDEN_SQL = f"""
SELECT team, fixture, date, count(DISTINCT player_id) AS players_out
FROM ({INJURED_ON_MATCHDAY_SQL}) GROUP BY team, fixture, date
"""

PLAYER_AVAILABILITY_RATE_SQL = f"""
WITH r AS (SELECT * FROM ({G.MERGE_GAMEWEEK_CORRECTIONS_SQL}) WHERE date IS NOT NULL),
hit AS (SELECT DISTINCT player_id, fixture, date FROM ({INJURED_ON_MATCHDAY_SQL}))
SELECT r.id AS player_id, {G._SEASON_SQL.format(t="r.date")} AS season, count(*) AS fixtures,
       count(hit.player_id) AS injured, 1.0 - count(hit.player_id) / count(*) AS availability
FROM r LEFT JOIN hit ON hit.player_id = r.id AND hit.fixture = r.fixture AND hit.date = r.date
GROUP BY ALL
"""

RISK_ADJUSTED_VALUE_SQL = f"""
SELECT player_id, player_name, player_position, current_value, predicted_points, injury_risk,
       predicted_points * (1 - COALESCE(injury_risk, 0.0) / 10.0) AS adjusted_points,
       predicted_points * (1 - COALESCE(injury_risk, 0.0) / 10.0) / current_value AS points_per_million
FROM ({star.DIM_PLAYERS_SQL}) WHERE predicted_points IS NOT NULL AND current_value > 0
"""

CURRENTLY_INJURED_PLAYERS_SQL = f"""
SELECT a.code, count(DISTINCT h.injury_id) AS open_injuries, min(a.date_from) AS injured_since
FROM ({I.UPSERT_INJURY_HISTORY_SQL}) h JOIN ({S.ASSIGN_PLAYER_CODES_SQL}) a ON a.raw_injury_id = h.injury_id
WHERE h.date_until = '-' AND a.code IS NOT NULL AND h.transfermarkt_id IS NOT NULL AND h.season IS NOT NULL
  AND h.injury IS NOT NULL AND h.date_from IS NOT NULL
GROUP BY a.code
"""

PLAYER_DASHBOARD_SQL = f"""
WITH latest AS (
  SELECT * FROM {G._PLAYED}
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY kickoff_time DESC, id DESC, fixture DESC) = 1
), bios AS (
  SELECT code, any_value(injury_risk) AS injury_risk FROM ({S.PLAYER_BIOS_RISK_SQL}) GROUP BY code HAVING count(*) = 1
)
SELECT e.code, e.web_name, e.team, e.element_type AS position, e.now_cost / 10.0 AS price, l.id AS player_id,
       f.form_5, p.predicted_points, b.injury_risk, i.code IS NOT NULL AS injured, i.injured_since
FROM fantasy_elements e LEFT JOIN latest l ON l.code = e.code
LEFT JOIN ({G.ROLLING_FORM_SQL}) f ON f.player_id = l.id AND f.fixture = l.fixture AND f.kickoff_time = l.kickoff_time
LEFT JOIN point_predictions p ON p.player_id = l.id
LEFT JOIN bios b ON b.code = e.code
LEFT JOIN ({CURRENTLY_INJURED_PLAYERS_SQL}) i ON i.code = e.code
"""

BEST_AVAILABLE_BY_POSITION_SQL = f"""
WITH injured AS (SELECT code FROM ({CURRENTLY_INJURED_PLAYERS_SQL})), ids AS (SELECT DISTINCT g.id FROM gameweeks g JOIN injured USING (code)),
fit AS (SELECT * FROM ({RISK_ADJUSTED_VALUE_SQL}) v WHERE v.player_id NOT IN (SELECT id FROM ids))
SELECT player_position, rank, player_id, player_name, current_value, adjusted_points, points_per_million FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY player_position ORDER BY points_per_million DESC, player_id) AS INTEGER) AS rank
  FROM fit
) WHERE rank <= 5
"""

INJURY_RATE_BY_AGE_BAND_SQL = f"""
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 21 THEN 'under 21' WHEN age <= 24 THEN '21-24'
            WHEN age <= 28 THEN '25-28' WHEN age <= 32 THEN '29-32' ELSE '33+' END AS age_band,
       count(*) AS players,
       avg(per_season) FILTER (WHERE NOT isinf(per_season)) AS mean_per_season,
       count(*) FILTER (WHERE per_season = CAST('Infinity' AS DOUBLE)) AS infinite
FROM ({S.INJURY_RATE_PERCENTILE_SQL}) GROUP BY 1
"""

POSITION_INJURY_PROFILE_SQL = f"""
WITH counts AS (SELECT code, position, count(*) AS n FROM gameweeks GROUP BY code, position),
main AS (SELECT code, position FROM counts QUALIFY row_number() OVER (PARTITION BY code ORDER BY n DESC, position) = 1)
SELECT m.position, count(*) AS injuries, count(DISTINCT h.code) AS codes, avg(h.days_injured) AS mean_days
FROM ({S.INJURY_HISTORY_SQL}) h LEFT JOIN main m ON m.code = h.code GROUP BY m.position
"""

FORM_AROUND_INJURIES_SQL = f"""
WITH inj AS (SELECT DISTINCT code, injury, date_from, date_until FROM ({S.INJURY_HISTORY_SQL})),
r AS (SELECT code, date, total_points,
             row_number() OVER (PARTITION BY code ORDER BY COALESCE(kickoff_time, date + INTERVAL 1 DAY), id, fixture) AS rn
      FROM ({G.MERGE_GAMEWEEK_CORRECTIONS_SQL}) WHERE date IS NOT NULL),
b AS (SELECT i.*, r.total_points,
             row_number() OVER (PARTITION BY i.code, i.injury, i.date_from, i.date_until ORDER BY r.rn DESC) AS k
      FROM inj i JOIN r ON r.code = i.code AND r.date < i.date_from),
a AS (SELECT i.*, r.total_points,
             row_number() OVER (PARTITION BY i.code, i.injury, i.date_from, i.date_until ORDER BY r.rn) AS k
      FROM inj i JOIN r ON r.code = i.code AND r.date > i.date_until),
bb AS (SELECT code, injury, date_from, date_until, count(*) AS n, avg(total_points) AS p FROM b WHERE k <= 5 GROUP BY ALL),
aa AS (SELECT code, injury, date_from, date_until, count(*) AS n, avg(total_points) AS p FROM a WHERE k <= 5 GROUP BY ALL)
SELECT i.code, i.injury, i.date_from, i.date_until,
       CAST(COALESCE(bb.n, 0) AS INTEGER) AS n_before, bb.p AS pts_before,
       CAST(COALESCE(aa.n, 0) AS INTEGER) AS n_after, aa.p AS pts_after
FROM inj i
LEFT JOIN bb ON bb.code = i.code AND bb.injury IS NOT DISTINCT FROM i.injury
            AND bb.date_from IS NOT DISTINCT FROM i.date_from AND bb.date_until IS NOT DISTINCT FROM i.date_until
LEFT JOIN aa ON aa.code = i.code AND aa.injury IS NOT DISTINCT FROM i.injury
            AND aa.date_from IS NOT DISTINCT FROM i.date_from AND aa.date_until IS NOT DISTINCT FROM i.date_until
WHERE bb.n IS NOT NULL OR aa.n IS NOT NULL
"""


def injury_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Injuries started per club and calendar month, from the current injury history: when in
    the season squads lose players. Club is the player's club at the latest scrape."""
    h = _history(spark, root).withColumn("start", D.parse_site_date("date_from"))
    h = lookup(h, read_table(spark, root, "club_names"), "current_club", "long_name", "short_name", "club")
    h = h.where(F.col("club").isNotNull() & F.col("start").isNotNull())
    return h.groupBy("club", F.month("start").alias("month")).agg(
        F.count(F.lit(1)).alias("injuries"),
        F.count_distinct("transfermarkt_id").alias("players"),
        F.sum(F.coalesce(X.days_count("days"), F.lit(0))).cast("bigint").alias("days"),
    )


INJURY_SEASONALITY_SQL = f"""
WITH h AS (
  SELECT c.short_name AS club, {I._site_date_sql("h.date_from")} AS start, h.transfermarkt_id, h.days
  FROM ({I.UPSERT_INJURY_HISTORY_SQL}) h LEFT JOIN club_names c ON c.long_name = h.current_club
)
SELECT club, CAST(month(start) AS INTEGER) AS month, count(*) AS injuries, count(DISTINCT transfermarkt_id) AS players,
       CAST(sum(COALESCE({_DAYS_SQL.format(x="days")}, 0)) AS BIGINT) AS days
FROM h WHERE club IS NOT NULL AND start IS NOT NULL GROUP BY club, month(start)
"""
