"""How long injuries keep players out: unbroken absences, return curves and expected returns.

All three work on the current injury history and count an open injury up to the day of the report,
so players who aren't back yet are not mistaken for quick returns.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions.dates import parse_site_date
from pitchside.plans import injuries as I

AS_OF = _dt.date(2023, 6, 30)
# Quotients of survival shares this little above one half still count as one half.
TOLERANCE = 1e-9


def dated_injuries(history: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """Injuries with a full key and readable dates, with their first day ``start``, their last day so far
    ``end`` and ``is_open``. Those that end before they start are left out."""
    is_open = F.coalesce(F.col("date_until") == "-", F.lit(False))
    dated = history.dropna(subset=list(I.HISTORY_KEY)).select(
        "*",
        parse_site_date("date_from").alias("start"),
        F.when(is_open, F.lit(as_of)).otherwise(parse_site_date("date_until")).alias("end"),
        is_open.alias("is_open"),
    )
    return dated.where(F.col("end") >= F.col("start"))


def spells_frame(injuries: DataFrame) -> DataFrame:
    """Absences from injuries that overlap or follow each other without a day between.

    Injuries that start on one day are merged first, so a window holds no more rows for a player than
    there are days."""
    days = injuries.groupBy("transfermarkt_id", "start").agg(
        F.max("end").alias("end"), F.count(F.lit(1)).alias("injuries"), F.max("is_open").alias("is_open")
    )
    player = Window.partitionBy("transfermarkt_id").orderBy("start")
    before = F.max("end").over(player.rowsBetween(Window.unboundedPreceding, -1))
    breaks = F.when(F.col("start") <= F.date_add(before, 1), 0).otherwise(1)
    spells = days.withColumn("_break", breaks).withColumn("_spell", F.sum("_break").over(player))
    merged = spells.groupBy("transfermarkt_id", "_spell").agg(
        F.min("start").alias("absent_from"), F.max("end").alias("absent_until"),
        F.sum("injuries").alias("injuries"), F.max("is_open").alias("is_open"),
    )
    return merged.select(
        "transfermarkt_id", "absent_from", "absent_until",
        (F.datediff("absent_until", "absent_from") + 1).alias("days"), "injuries", "is_open",
    )


def absence_spells(spark: SparkSession, root: str) -> DataFrame:
    """Each player's unbroken absences: no day out counts twice, however many injuries cover it."""
    return spells_frame(dated_injuries(I.upsert_injury_history(spark, root)))


def curve_frame(injuries: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per injury text: the share of players still out after each day on which
    one returned. Open injuries are at risk up to their length so far.

    Injuries are counted per text and length first, so a window holds no more rows than days."""
    lasted = injuries.groupBy("injury", F.datediff("end", "start").alias("day")).agg(
        F.count(F.lit(1)).alias("_all"), F.count(F.when(~F.col("is_open"), 1)).alias("returned")
    )
    kind = Window.partitionBy("injury")
    longer = kind.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = kind.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = lasted.withColumn("at_risk", F.sum("_all").over(longer)).where("returned > 0")
    still_out = F.product(1 - F.col("returned") / F.col("at_risk")).over(earlier)
    return at_risk.select("injury", "day", "at_risk", "returned", still_out.alias("still_out"))


def injury_return_curve(spark: SparkSession, root: str) -> DataFrame:
    """Share of players still out after each number of days, per injury text."""
    return curve_frame(dated_injuries(I.upsert_injury_history(spark, root)))


def _still_out(curve: Column, day: Column) -> Column:
    """Share still out after ``day``, from a curve sorted by day; 1 before its first day."""
    reached = F.filter(curve, lambda step: step["day"] <= day)
    return F.coalesce(F.try_element_at(reached, F.lit(-1))["still_out"], F.lit(1.0))


def returns_frame(injuries: DataFrame, horizon: int = 14) -> DataFrame:
    """Open injuries with the chance that the player is back within ``horizon`` days and the day by which
    half of those who were out as long are back.

    The curves are read once for each injury text and number of days out, not once for each injury."""
    waiting = injuries.where("is_open").withColumn("days_out", F.datediff("end", "start"))
    steps = curve_frame(injuries).groupBy("injury").agg(F.sort_array(F.collect_list(F.struct("day", "still_out"))).alias("_curve"))
    cases = waiting.select("injury", "days_out").distinct().join(steps, "injury", "left")
    curve, days_out = F.col("_curve"), F.col("days_out")
    cases = cases.withColumn("_now", _still_out(curve, days_out))
    half = F.filter(curve, lambda s: (s["day"] > days_out) & (s["still_out"] / F.col("_now") <= 0.5 + TOLERANCE))
    outlook = cases.select(
        "injury", "days_out",
        (1 - _still_out(curve, days_out + horizon) / F.col("_now")).alias("chance_back"),
        F.try_element_at(half, F.lit(1))["day"].alias("_half"),
    )
    return waiting.join(outlook, ["injury", "days_out"]).select(
        *I.HISTORY_KEY, "player", "current_club", "days_out", "chance_back",
        F.date_add("start", F.col("_half")).alias("expected_until"),
    )


def expected_returns(spark: SparkSession, root: str) -> DataFrame:
    """For every open injury, the chance of a return within two weeks and the likely date of return."""
    return returns_frame(dated_injuries(I.upsert_injury_history(spark, root)))


# What the queries return, over the input tables as views.
_DATED_SQL = f"""
SELECT * FROM (
  SELECT h.*, {I._site_date_sql("h.date_from")} AS start, h.date_until IS NOT DISTINCT FROM '-' AS is_open,
         CASE WHEN h.date_until = '-' THEN DATE '{AS_OF}' ELSE {I._site_date_sql("h.date_until")} END AS "end"
  FROM ({I.UPSERT_INJURY_HISTORY_SQL}) h
  WHERE h.transfermarkt_id IS NOT NULL AND h.season IS NOT NULL AND h.injury IS NOT NULL AND h.date_from IS NOT NULL
) WHERE "end" >= start
"""

# Counts covered days one by one: an absence is a run of days without a gap.
ABSENCE_SPELLS_SQL = f"""
WITH dated AS ({_DATED_SQL}), covered AS (
  SELECT DISTINCT transfermarkt_id, CAST(unnest(generate_series(start, "end", INTERVAL 1 DAY)) AS DATE) AS day FROM dated
), runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY transfermarkt_id ORDER BY day) AS INTEGER) AS run FROM covered
), spells AS (
  SELECT transfermarkt_id, min(day) AS absent_from, max(day) AS absent_until, CAST(count(*) AS INTEGER) AS days
  FROM runs GROUP BY transfermarkt_id, run
)
SELECT s.transfermarkt_id, absent_from, absent_until, any_value(s.days) AS days, count(*) AS injuries, bool_or(is_open) AS is_open
FROM spells s JOIN dated d ON d.transfermarkt_id = s.transfermarkt_id AND d.start BETWEEN absent_from AND absent_until
GROUP BY s.transfermarkt_id, absent_from, absent_until
"""

INJURY_RETURN_CURVE_SQL = f"""
WITH dated AS (SELECT injury, is_open, "end" - start AS lasted FROM ({_DATED_SQL})), days AS (
  SELECT injury, lasted AS day, count(*) AS returned FROM dated WHERE NOT is_open GROUP BY injury, lasted
), risk AS (
  SELECT d.injury, d.day, count(*) AS at_risk, any_value(d.returned) AS returned
  FROM days d JOIN dated x ON x.injury = d.injury AND x.lasted >= d.day GROUP BY d.injury, d.day
)
SELECT injury, CAST(day AS INTEGER) AS day, at_risk, returned,
       product(1 - returned / at_risk) OVER (PARTITION BY injury ORDER BY day) AS still_out
FROM risk
"""

EXPECTED_RETURNS_SQL = f"""
WITH curve AS ({INJURY_RETURN_CURVE_SQL}),
waiting AS (SELECT *, CAST("end" - start AS INTEGER) AS days_out FROM ({_DATED_SQL}) WHERE is_open),
shares AS (
  SELECT w.*,
    COALESCE((SELECT min(still_out) FROM curve c WHERE c.injury = w.injury AND c.day <= w.days_out), 1) AS now,
    COALESCE((SELECT min(still_out) FROM curve c WHERE c.injury = w.injury AND c.day <= w.days_out + 14), 1) AS later
  FROM waiting w
)
SELECT transfermarkt_id, season, injury, date_from, player, current_club, days_out, 1 - later / now AS chance_back,
  start + (SELECT min(day) FROM curve c WHERE c.injury = s.injury AND c.day > s.days_out AND c.still_out / s.now <= 0.5 + {TOLERANCE}) AS expected_until
FROM shares s
"""
