"""Replacements for injured fantasy players.

Players cost whole tenths of a million, so a position has few prices however many players it has. The
candidates are first reduced to the best of each price; only those are compared with the price limits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.operators.joins import small
from pitchside.plans import analysis, star
from pitchside.sources.tables import read_table

PICKS = 3


def affordable_best(injured: DataFrame, fit: DataFrame, picks: int = PICKS) -> DataFrame:
    """For each row of ``injured`` the ``picks`` rows of ``fit`` with the most adjusted points among those of
    the same position that cost no more; fewer or none where there are no more."""
    order = [F.desc("adjusted_points"), F.asc("replacement_value"), F.asc("replacement_id"), F.asc("replacement_name")]
    candidates = fit.select(
        "player_position", F.col("player_id").alias("replacement_id"), F.col("player_name").alias("replacement_name"),
        F.col("current_value").alias("replacement_value"), "adjusted_points",
    ).distinct()
    at_price = Window.partitionBy("player_position", "replacement_value").orderBy(*order)
    best = candidates.withColumn("rank", F.row_number().over(at_price)).where(F.col("rank") <= picks).drop("rank")

    limits = injured.select("player_position", "current_value").distinct()
    within = Window.partitionBy("player_position", "current_value").orderBy(*order)
    choices = limits.join(best, "player_position").where(F.col("replacement_value") <= F.col("current_value"))
    choices = choices.withColumn("rank", F.row_number().over(within)).where(F.col("rank") <= picks)
    found = injured.select("player_id", "player_name", "player_position", "current_value").distinct()
    return found.join(small(choices), ["player_position", "current_value"]).select(
        "player_id", "player_name", "player_position", "current_value", "rank", "replacement_id", "replacement_name",
        "replacement_value", "adjusted_points",
    )


def injury_replacements(spark: SparkSession, root: str, picks: int = PICKS) -> DataFrame:
    """For every injured fantasy player the best uninjured players of the same position and no higher price."""
    players = star.dim_players(spark, root).checkpoint()  # used for both sides, as are the ids
    codes = analysis.currently_injured_players(spark, root).select("code")
    ids = read_table(spark, root, "gameweeks", ["id", "code"]).distinct().join(codes, "code").select(F.col("id").alias("player_id")).distinct()
    ids = ids.checkpoint()
    injured = players.where(F.col("current_value").isNotNull()).join(ids, "player_id", "left_semi")
    return affordable_best(injured, analysis.risk_adjusted_frame(players).join(ids, "player_id", "left_anti"), picks)


# What injury_replacements returns, over the input tables as views.
INJURY_REPLACEMENTS_SQL = f"""
WITH injured AS (
  SELECT DISTINCT id FROM gameweeks WHERE code IN (SELECT code FROM ({analysis.CURRENTLY_INJURED_PLAYERS_SQL}))
), missing AS (
  SELECT DISTINCT player_id, player_name, player_position, current_value
  FROM ({star.DIM_PLAYERS_SQL}) WHERE current_value IS NOT NULL AND player_id IN (SELECT id FROM injured)
), fit AS (
  SELECT DISTINCT player_id, player_name, player_position, current_value, adjusted_points
  FROM ({analysis.RISK_ADJUSTED_VALUE_SQL}) WHERE player_id NOT IN (SELECT id FROM injured)
)
SELECT m.player_id, m.player_name, m.player_position, m.current_value,
       CAST(row_number() OVER (PARTITION BY m.player_id, m.player_name, m.player_position, m.current_value
            ORDER BY f.adjusted_points DESC, f.current_value, f.player_id, f.player_name) AS INTEGER) AS rank,
       f.player_id AS replacement_id, f.player_name AS replacement_name, f.current_value AS replacement_value, f.adjusted_points
FROM missing m JOIN fit f ON f.player_position = m.player_position AND f.current_value <= m.current_value
QUALIFY rank <= 3
"""
