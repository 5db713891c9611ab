"""What each scrape run changed in the known injuries.

Every run lands all injuries again. An injury's versions are compared in time, and only differences are
logged, so the log stays small and its last entry for an injury shows the injury's state. The log is kept
by date of upload. Logging starts over from a given date: the entries before it provide the state to
compare with, those from it on are replaced, so a repeated or interrupted run logs nothing twice.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.plans.injuries import HISTORY_KEY
from pitchside.sources import sinks
from pitchside.sources.tables import read_table

TABLE = "injury_changes"
STATE = ("date_until", "days", "games_missed")
COLUMNS = (*HISTORY_KEY, "upload_time", "change", "injury_id", *STATE, *[f"old_{c}" for c in STATE])


def versions(raw: DataFrame) -> DataFrame:
    """One row per injury and upload: that of the largest ``injury_id``."""
    known = raw
    for k in HISTORY_KEY:
        known = known.where(F.col(k) != "NA")
    latest = known.groupBy(*HISTORY_KEY, "upload_time").agg(F.max(F.struct("injury_id", *STATE)).alias("_v"))
    return latest.select(*HISTORY_KEY, "upload_time", "_v.*")


def changes(raw: DataFrame, logged: DataFrame | None = None) -> DataFrame:
    """Log entries for the uploads in ``raw``, which are later than all those in ``logged``."""
    seen = versions(raw).withColumn("_logged", F.lit(False))
    if logged is not None:
        last = logged.groupBy(*HISTORY_KEY).agg(F.max(F.struct("upload_time", "injury_id", *STATE)).alias("_v"))
        seen = seen.unionByName(last.select(*HISTORY_KEY, "_v.*", F.lit(True).alias("_logged")))
    injury = Window.partitionBy(*HISTORY_KEY).orderBy("upload_time")
    before = F.lag(F.struct(*STATE)).over(injury)
    compared = seen.withColumn("_old", before).select("*", *[F.col(f"_old.{c}").alias(f"old_{c}") for c in STATE])
    same = F.lit(True)
    for c in STATE:
        same = same & F.col(c).eqNullSafe(F.col(f"old_{c}"))
    was_open, is_open = (F.coalesce(F.col(c) == "-", F.lit(False)) for c in ("old_date_until", "date_until"))
    change = (
        F.when(F.col("_old").isNull(), "new").when(was_open & ~is_open, "closed").when(is_open & ~was_open, "reopened").when(~same, "revised")
    )
    return compared.withColumn("change", change).where(F.col("change").isNotNull() & ~F.col("_logged")).select(*COLUMNS)


def log_changes(spark: SparkSession, raw: DataFrame, warehouse: str, since: _dt.date | None = None) -> DataFrame:
    """Log the changes of all uploads from the date ``since`` on (all there are, unless given), replacing
    what was logged for those dates. Returns the whole log."""
    dates = sinks.stored_partitions(spark, warehouse, TABLE)
    logged, replaced = None, dates
    if since is not None:
        raw = raw.where(F.col("upload_time") >= F.lit(since).cast("timestamp_ntz"))
        replaced = [d for d in dates if d >= since.isoformat()]
        if dates:
            logged = sinks.read_stored(spark, warehouse, TABLE).where(F.col("upload_date") < F.lit(since))
    found = changes(raw, logged).withColumn("upload_date", F.to_date("upload_time"))
    sinks.publish_partitions(spark, found.hint("rebalance", F.col("upload_date")), warehouse, TABLE, "upload_date", replaced)
    return sinks.read_stored(spark, warehouse, TABLE).select(*COLUMNS)


def injury_change_feed(spark: SparkSession, root: str, since: _dt.date | None = None) -> DataFrame:
    """New, closed, reopened and revised injuries of every scrape run, from the log in the warehouse folder
    of this input. A daily run passes its date as ``since`` and reads only the rows landed from then on."""
    raw = read_table(spark, root, "historical_injuries", [*HISTORY_KEY, *STATE, "injury_id", "upload_time"])
    return log_changes(spark, raw, sinks.warehouse_for(spark, root, "changes"), since)


# What injury_change_feed returns, over the input tables as views.
INJURY_CHANGE_FEED_SQL = """
WITH versions AS (
  SELECT transfermarkt_id, season, injury, date_from, upload_time, injury_id, date_until, days, games_missed
  FROM historical_injuries
  WHERE transfermarkt_id <> 'NA' AND season <> 'NA' AND injury <> 'NA' AND date_from <> 'NA'
  QUALIFY row_number() OVER (PARTITION BY transfermarkt_id, season, injury, date_from, upload_time ORDER BY injury_id DESC) = 1
), compared AS (
  SELECT *, lag(date_until) OVER w AS old_date_until, lag(days) OVER w AS old_days,
         lag(games_missed) OVER w AS old_games_missed, row_number() OVER w AS n
  FROM versions WINDOW w AS (PARTITION BY transfermarkt_id, season, injury, date_from ORDER BY upload_time)
)
SELECT transfermarkt_id, season, injury, date_from, upload_time,
       CASE WHEN n = 1 THEN 'new'
            WHEN old_date_until = '-' AND date_until IS DISTINCT FROM '-' THEN 'closed'
            WHEN date_until = '-' AND old_date_until IS DISTINCT FROM '-' THEN 'reopened'
            ELSE 'revised' END AS change,
       injury_id, date_until, days, games_missed, old_date_until, old_days, old_games_missed
FROM compared
WHERE n = 1 OR date_until IS DISTINCT FROM old_date_until OR days IS DISTINCT FROM old_days
   OR games_missed IS DISTINCT FROM old_games_missed
"""
