"""Cleaning of the raw injury landing table and the reports built directly on it.

Cleaning is one fused projection plus one filter and a broadcast lookup of club names: no
shuffle, and it runs inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.config import BIO_COLUMNS, INJURY_COLUMNS, MAX_TEXT, RAW_FIELDS, season_labels
from pitchside.functions import dates as D
from pitchside.functions import text as X
from pitchside.operators.history import merge_latest, value_versions
from pitchside.operators.joins import lookup
from pitchside.sources import sinks
from pitchside.sources.tables import read_table

AS_OF = _dt.date(2023, 6, 30)

CLEAN_COLUMNS = ("raw_injury_id",) + BIO_COLUMNS + INJURY_COLUMNS


def _na(c: str):
    return X.null_if(c, "NA")


def clean_frame(raw: DataFrame, clubs: DataFrame, as_of=AS_OF, keep_raw_until: bool = False, extra=()) -> DataFrame:
    """Raw injury rows to the typed clean columns.

    Rows whose player is 'NA', NULL or blank are dropped; every other row gives one row.
    ``keep_raw_until`` also carries the raw ``date_until`` text as ``date_until_raw``, and
    ``extra`` names raw columns that ride along unchanged.
    """
    player = F.col("player")
    named = raw.where(player.isNotNull() & (player != "NA") & (X.strip(player) != ""))
    first, second = X.split_first(X.strip(player))
    dob = D.parse_dob(_na("dob"))
    d_from = D.parse_site_date(_na("date_from"))
    d_until = D.parse_site_date(_na("date_until"))

    def zero_if_missing(c):
        return F.when(_na(c).isNull(), F.lit(0)).otherwise(X.to_int(c))

    typed = named.select(
        F.col("injury_id").alias("raw_injury_id"),
        first.alias("first_name"),
        second.alias("second_name"),
        _na("current_club").alias("_club"),
        dob.alias("dob"),
        X.to_int(_na("height")).alias("height"),
        _na("nationality").alias("nationality"),
        zero_if_missing("int_caps").alias("int_caps"),
        zero_if_missing("int_goals").alias("int_goals"),
        D.full_season("season").alias("season"),
        _na("injury").alias("injury"),
        d_from.alias("date_from"),
        d_until.alias("date_until"),
        X.days_count(_na("days")).alias("days_injured"),
        X.games_count(_na("games_missed")).alias("games_missed"),
        F.col("date_until").alias("date_until_raw"),
        *extra,
    )
    typed = lookup(typed, clubs, "_club", "long_name", "short_name", "current_club")
    def parts(name):
        return [c.alias(n) for n, c in D.date_parts(name, F.col(name)).items()]

    names = list(CLEAN_COLUMNS) + (["date_until_raw"] if keep_raw_until else []) + list(extra)
    return typed.select(
        "raw_injury_id", "first_name", "second_name", "current_club",
        *parts("dob"), "dob",
        D.age_years("dob", as_of).alias("age"),
        "height", "nationality", "int_caps", "int_goals", "season", "injury",
        *parts("date_from"), "date_from",
        *parts("date_until"), "date_until",
        "days_injured", "games_missed", "date_until_raw", *extra,
    ).select(*names)


def bios_extract(clean: DataFrame) -> DataFrame:
    """Distinct biographies (NULLs equal to NULLs)."""
    return clean.select(*BIO_COLUMNS).distinct()


def closed_extract(clean: DataFrame) -> DataFrame:
    """Finished injuries with a known season, repeats kept."""
    return clean.where(F.col("season").isNotNull() & F.col("date_until").isNotNull()).select(
        "first_name", "second_name", "current_club", *INJURY_COLUMNS
    )


def open_extract(clean_with_raw: DataFrame) -> DataFrame:
    """Injuries whose raw end is '-' (still open when scraped), with a known season."""
    return clean_with_raw.where(
        F.col("season").isNotNull() & (F.col("date_until_raw") == "-")
    ).select(
        "first_name", "second_name", "current_club", "season", "injury", "date_from_day",
        "date_from_mon", "date_from_year", "date_from", "days_injured", "games_missed",
    )


# ---------------------------------------------------------------- queries over a table root


def _raw(spark, root, columns=None):
    return read_table(spark, root, "historical_injuries", columns)


def _clubs(spark, root):
    return read_table(spark, root, "club_names")


def clean_injuries(spark: SparkSession, root: str) -> DataFrame:
    """Every raw injury row, cleaned into typed columns."""
    return clean_frame(_raw(spark, root), _clubs(spark, root))


def injury_bios_extract(spark: SparkSession, root: str) -> DataFrame:
    """Distinct player biographies of the cleaned rows."""
    return bios_extract(clean_injuries(spark, root))


def closed_injuries_extract(spark: SparkSession, root: str) -> DataFrame:
    """Finished injuries with a known season, from the cleaned rows."""
    return closed_extract(clean_injuries(spark, root))


def open_injuries_extract(spark: SparkSession, root: str) -> DataFrame:
    """Injuries still open when scraped, with a known season, from the cleaned rows."""
    return open_extract(clean_frame(_raw(spark, root), _clubs(spark, root), keep_raw_until=True))


def club_name_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How each raw club text maps to a short club name."""
    raw = _raw(spark, root, ["current_club", "transfermarkt_id"])
    per_club = raw.groupBy(F.col("current_club").alias("raw_club")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(X.null_if("transfermarkt_id", "NA")).alias("players"),
    )
    mapped = lookup(per_club, _clubs(spark, root), "raw_club", "long_name", "short_name", "short_name")
    return mapped.select("raw_club", "short_name", "rows", "players")


def season_label_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How each raw season label maps to a full season."""
    raw = _raw(spark, root, ["season"])
    return raw.groupBy(F.col("season").alias("season_raw")).agg(
        F.count(F.lit(1)).alias("rows")
    ).select("season_raw", D.full_season("season_raw").alias("season"), "rows")


def dedupe_frame(raw: DataFrame) -> DataFrame:
    """One row per distinct raw content with copies, first id and first and last landing."""
    return raw.groupBy(*RAW_FIELDS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("injury_id").alias("first_injury_id"),
        F.min("upload_time").alias("first_upload"),
        F.max("upload_time").alias("last_upload"),
    )


def dedupe_raw_injuries(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct raw content, with copy counts and first and last landing."""
    return dedupe_frame(_raw(spark, root))


HISTORY_KEY = ("transfermarkt_id", "season", "injury", "date_from")
HISTORY_COLUMNS = HISTORY_KEY + (
    "date_until", "days", "games_missed", "player", "current_club", "injury_id", "upload_time",
)


def history_batch(raw: DataFrame) -> DataFrame:
    """Raw rows with no 'NA' in their injury key, in the columns of the injury history. NULL is a
    key value of its own: unlike 'NA', it doesn't say that there is no injury."""
    keyed = raw
    for k in HISTORY_KEY:
        keyed = keyed.where(~F.col(k).eqNullSafe("NA"))
    return keyed.select(*HISTORY_COLUMNS)


def upsert_history(stored: DataFrame | None, raw: DataFrame) -> DataFrame:
    """Merge scrape runs: each injury key keeps its latest version (upload_time, then
    injury_id)."""
    return merge_latest(stored, history_batch(raw), HISTORY_KEY, ["upload_time", "injury_id"])


def upsert_injury_history(spark: SparkSession, root: str) -> DataFrame:
    """Current injury history: each injury keyed by player, season, type and start keeps its
    latest scraped version."""
    return upsert_history(None, _raw(spark, root))


def upsert_history_table(spark: SparkSession, raw: DataFrame, warehouse: str, name: str = "injury_history_current") -> DataFrame:
    """Merge a batch of scrape runs into the stored history table (created when absent)."""
    stored = sinks.read_stored(spark, warehouse, name) if sinks.table_exists(spark, warehouse, name) else None
    return sinks.publish(spark, upsert_history(stored, raw), warehouse, name)


def player_club_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of each player's club across scrape runs."""
    raw = _raw(spark, root, ["transfermarkt_id", "current_club", "upload_time"])
    seen = raw.where((F.col("transfermarkt_id") != "NA") & (F.col("current_club") != "NA"))
    return value_versions(seen, "transfermarkt_id", "upload_time", "current_club").select(
        "transfermarkt_id", "current_club", "valid_from", "valid_to", "is_current"
    )


def club_history_table(spark: SparkSession, raw: DataFrame, warehouse: str, name: str = "player_club_history") -> DataFrame:
    """Maintain the stored club history: versions are recomputed from the stored change points
    plus the new runs, which closes the open version when the club changes."""
    seen = raw.where((F.col("transfermarkt_id") != "NA") & (F.col("current_club") != "NA")).select(
        "transfermarkt_id", "current_club", "upload_time"
    )
    if sinks.table_exists(spark, warehouse, name):
        stored = sinks.read_stored(spark, warehouse, name).select(
            "transfermarkt_id", "current_club", F.col("valid_from").alias("upload_time")
        )
        seen = stored.unionByName(seen)
    versions = value_versions(seen, "transfermarkt_id", "upload_time", "current_club").select(
        "transfermarkt_id", "current_club", "valid_from", "valid_to", "is_current"
    )
    return sinks.publish(spark, versions, warehouse, name)


# ---------------------------------------------------------------- validation of the landing table


def violations_frame(raw: DataFrame) -> DataFrame:
    """One row per raw row, rule and field it breaks."""

    def flag(cond, rule, field):
        return F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(field).alias("field"),
                                     F.col(field).alias("value")))

    def bad_date(c, extra=()):
        v = F.col(c)
        return (~v.isin("NA", *extra)) & D.parse_site_date(v).isNull()

    checks = [flag(F.length(f) > MAX_TEXT, "too_long", f) for f in RAW_FIELDS]
    checks += [
        flag(bad_date("date_from"), "bad_date", "date_from"),
        flag(bad_date("date_until", ("-",)), "bad_date", "date_until"),
        flag((F.col("dob") != "NA") & D.parse_dob("dob").isNull(), "bad_dob", "dob"),
        flag((F.col("days") != "NA") & X.days_count("days").isNull(), "bad_days", "days"),
        flag(~F.col("games_missed").isin("NA", "?", "-") & ~F.col("games_missed").rlike("^[0-9]+$"),
             "bad_games", "games_missed"),
        flag((F.col("player") == "NA") | (X.strip("player") == ""), "no_name", "player"),
    ]
    return raw.select(
        "injury_id", F.explode(F.filter(F.array(*checks), lambda s: s.isNotNull())).alias("v")
    ).select("injury_id", "v.rule", "v.field", "v.value")


def raw_injury_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the raw landing table that break its schema, by rule and field."""
    return violations_frame(_raw(spark, root))


def quarantine_raw_injuries(spark: SparkSession, root: str, warehouse: str) -> DataFrame:
    """Write the flagged raw rows to the quarantine table; the landing table is not touched."""
    return sinks.publish(spark, raw_injury_violations(spark, root), warehouse, "historical_injuries_quarantine")


# ---------------------------------------------------------------- jobs that write


def clean_job(spark: SparkSession, raw: DataFrame, clubs: DataFrame, warehouse: str, as_of=AS_OF) -> DataFrame:
    """Stage the raw columns, clean them, then replace store_clean_historical_injuries in one
    step; unreadable values are reported to a quarantine table beside it."""
    staged_raw = sinks.publish(spark, raw, warehouse, "stg_historical_injuries")
    clean = clean_frame(staged_raw, clubs, as_of)
    sinks.publish(spark, violations_frame(staged_raw), warehouse, "historical_injuries_quarantine")
    return sinks.publish(spark, clean, warehouse, "store_clean_historical_injuries")


EXTRACT_NAMES = ("bios", "closed", "open")


def export_csvs(spark: SparkSession, raw: DataFrame, clubs: DataFrame, out_dir: str, as_of=AS_OF) -> DataFrame:
    """Clean the raw rows and write the bios, closed and open extracts as CSV folders, which
    replace earlier ones once all three are complete. Returns each extract's row count."""
    clean = clean_frame(raw, clubs, as_of, keep_raw_until=True)
    frames = {
        "bios": bios_extract(clean),
        "closed": closed_extract(clean),
        "open": open_extract(clean),
    }
    folders = sinks.publish_csvs(spark, frames, out_dir)
    counts = [(k, sinks.read_csv(spark, folders[k], df.schema).count()) for k, df in frames.items()]
    return spark.createDataFrame(counts, "extract string, rows bigint")


def export_injury_csvs(spark: SparkSession, root: str) -> DataFrame:
    """Whole cleaning-and-export job into the session's warehouse folder."""
    out = sinks.warehouse_for(spark, root, "injury_csvs")
    return export_csvs(spark, _raw(spark, root), _clubs(spark, root), out)


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of what the queries above return, over the input tables registered
# as views under their own names; the test suite runs them on DuckDB and compares.

_WS_SQL = r"[\s\p{Z}\x0b\x1c-\x1f\x85]"
_STRIP_SQL = f"'^{_WS_SQL}+|{_WS_SQL}+$'"
_DATE_SQL = "'(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2}, [0-9]{4}'"
_SEASONS_SQL = ", ".join(f"'{short}'" for short, _ in season_labels())


def _site_date_sql(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, {_DATE_SQL}) THEN CAST(try_strptime({x}, '%b %d, %Y') AS DATE) END"


def _dob_sql(x: str) -> str:
    """'Jun15,1995' respaced to 'Jun 15, 1995' and read as a date."""
    return _site_date_sql(f"regexp_replace({x}, '^(.{{3}})(.*)(.{{4}})$', '\\1 \\2 \\3')")


CLEAN_INJURIES_SQL = f"""
WITH named AS (
  SELECT * FROM historical_injuries
  WHERE player IS NOT NULL AND player <> 'NA' AND regexp_replace(player, {_STRIP_SQL}, '', 'g') <> ''
), typed AS (
  SELECT injury_id AS raw_injury_id,
         regexp_replace(player, {_STRIP_SQL}, '', 'g') AS p,
         {_dob_sql("NULLIF(dob, 'NA')")} AS dob,
         TRY_CAST(NULLIF(height, 'NA') AS INTEGER) AS height,
         NULLIF(nationality, 'NA') AS nationality,
         CASE WHEN int_caps IS NULL OR int_caps = 'NA' THEN 0 ELSE TRY_CAST(int_caps AS INTEGER) END AS int_caps,
         CASE WHEN int_goals IS NULL OR int_goals = 'NA' THEN 0 ELSE TRY_CAST(int_goals AS INTEGER) END AS int_goals,
         CASE WHEN season IN ({_SEASONS_SQL}) THEN '20' || season END AS season,
         NULLIF(injury, 'NA') AS injury,
         {_site_date_sql("NULLIF(date_from, 'NA')")} AS date_from,
         {_site_date_sql("NULLIF(date_until, 'NA')")} AS date_until,
         TRY_CAST(regexp_replace(NULLIF(days, 'NA'), '[ days]+$', '') AS INTEGER) AS days_injured,
         CASE WHEN games_missed IN ('?', '-') THEN 0
              ELSE TRY_CAST(NULLIF(games_missed, 'NA') AS INTEGER) END AS games_missed,
         NULLIF(current_club, 'NA') AS club
  FROM named
)
SELECT raw_injury_id,
       split_part(p, ' ', 1) AS first_name,
       CASE WHEN strpos(p, ' ') > 0 THEN substr(p, strpos(p, ' ') + 1) END AS second_name,
       c.short_name AS current_club,
       CAST(day(dob) AS INTEGER) AS dob_day, CAST(month(dob) AS INTEGER) AS dob_mon,
       CAST(year(dob) AS INTEGER) AS dob_year, dob,
       CAST(round_even(datediff('day', dob, DATE '2023-06-30') / 365.2425, 0) AS INTEGER) AS age,
       height, nationality, int_caps, int_goals, season, injury,
       CAST(day(date_from) AS INTEGER) AS date_from_day, CAST(month(date_from) AS INTEGER) AS date_from_mon,
       CAST(year(date_from) AS INTEGER) AS date_from_year, date_from,
       CAST(day(date_until) AS INTEGER) AS date_until_day, CAST(month(date_until) AS INTEGER) AS date_until_mon,
       CAST(year(date_until) AS INTEGER) AS date_until_year, date_until,
       days_injured, games_missed
FROM typed LEFT JOIN club_names c ON c.long_name = typed.club
"""

CLUB_NAME_COVERAGE_SQL = """
SELECT h.current_club AS raw_club, c.short_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT NULLIF(h.transfermarkt_id, 'NA')) AS BIGINT) AS players
FROM historical_injuries h LEFT JOIN club_names c ON c.long_name = h.current_club
GROUP BY h.current_club, c.short_name
"""

SEASON_LABEL_COVERAGE_SQL = f"""
SELECT season AS season_raw, CASE WHEN season IN ({_SEASONS_SQL}) THEN '20' || season END AS season,
       CAST(count(*) AS BIGINT) AS rows
FROM historical_injuries GROUP BY season
"""

_RAW_LIST_SQL = ", ".join(RAW_FIELDS)

DEDUPE_RAW_INJURIES_SQL = f"""
SELECT {_RAW_LIST_SQL}, CAST(count(*) AS BIGINT) AS copies, min(injury_id) AS first_injury_id,
       min(upload_time) AS first_upload, max(upload_time) AS last_upload
FROM historical_injuries GROUP BY ALL
"""

UPSERT_INJURY_HISTORY_SQL = """
SELECT transfermarkt_id, season, injury, date_from, date_until, days, games_missed, player,
       current_club, injury_id, upload_time
FROM historical_injuries
WHERE transfermarkt_id IS DISTINCT FROM 'NA' AND season IS DISTINCT FROM 'NA'
  AND injury IS DISTINCT FROM 'NA' AND date_from IS DISTINCT FROM 'NA'
QUALIFY row_number() OVER (PARTITION BY transfermarkt_id, season, injury, date_from
                           ORDER BY upload_time DESC, injury_id DESC) = 1
"""

PLAYER_CLUB_HISTORY_SQL = """
WITH seen AS (
  SELECT DISTINCT transfermarkt_id, current_club, upload_time FROM historical_injuries
  WHERE transfermarkt_id <> 'NA' AND current_club <> 'NA'
), marked AS (
  SELECT *, lag(current_club) OVER (PARTITION BY transfermarkt_id ORDER BY upload_time, current_club) AS prev
  FROM seen
), starts AS (
  SELECT transfermarkt_id, current_club, upload_time AS valid_from FROM marked
  WHERE prev IS NULL OR prev <> current_club
)
SELECT transfermarkt_id, current_club, valid_from,
       lead(valid_from) OVER w AS valid_to,
       lead(valid_from) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY transfermarkt_id ORDER BY valid_from, current_club)
"""

INJURY_BIOS_EXTRACT_SQL = f"""
SELECT DISTINCT first_name, second_name, current_club, dob_day, dob_mon, dob_year, dob, age, height,
       nationality, int_caps, int_goals
FROM ({CLEAN_INJURIES_SQL})
"""

CLOSED_INJURIES_EXTRACT_SQL = f"""
SELECT first_name, second_name, current_club, season, injury, date_from_day, date_from_mon,
       date_from_year, date_from, date_until_day, date_until_mon, date_until_year, date_until,
       days_injured, games_missed
FROM ({CLEAN_INJURIES_SQL}) WHERE season IS NOT NULL AND date_until IS NOT NULL
"""

OPEN_INJURIES_EXTRACT_SQL = f"""
SELECT c.first_name, c.second_name, c.current_club, c.season, c.injury, c.date_from_day,
       c.date_from_mon, c.date_from_year, c.date_from, c.days_injured, c.games_missed
FROM ({CLEAN_INJURIES_SQL}) c JOIN historical_injuries h ON h.injury_id = c.raw_injury_id
WHERE c.season IS NOT NULL AND h.date_until = '-'
"""

RAW_INJURY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [f"SELECT injury_id, 'too_long' AS rule, '{f}' AS field, {f} AS value FROM historical_injuries "
     f"WHERE length({f}) > {MAX_TEXT}" for f in RAW_FIELDS]
    + [
        "SELECT injury_id, 'bad_date', 'date_from', date_from FROM historical_injuries "
        f"WHERE date_from <> 'NA' AND ({_site_date_sql('date_from')}) IS NULL",
        "SELECT injury_id, 'bad_date', 'date_until', date_until FROM historical_injuries "
        f"WHERE date_until NOT IN ('NA', '-') AND ({_site_date_sql('date_until')}) IS NULL",
        "SELECT injury_id, 'bad_dob', 'dob', dob FROM historical_injuries WHERE dob <> 'NA' AND "
        f"({_dob_sql('dob')}) IS NULL",
        "SELECT injury_id, 'bad_days', 'days', days FROM historical_injuries WHERE days <> 'NA' AND "
        "TRY_CAST(regexp_replace(days, '[ days]+$', '') AS INTEGER) IS NULL",
        "SELECT injury_id, 'bad_games', 'games_missed', games_missed FROM historical_injuries "
        "WHERE games_missed NOT IN ('NA', '?', '-') AND NOT regexp_full_match(games_missed, '[0-9]+')",
        "SELECT injury_id, 'no_name', 'player', player FROM historical_injuries "
        f"WHERE player = 'NA' OR regexp_replace(player, {_STRIP_SQL}, '', 'g') = ''",
    ]
)

EXPORT_INJURY_CSVS_SQL = f"""
SELECT 'bios' AS extract, count(*) AS rows FROM ({INJURY_BIOS_EXTRACT_SQL})
UNION ALL SELECT 'closed', count(*) FROM ({CLOSED_INJURIES_EXTRACT_SQL})
UNION ALL SELECT 'open', count(*) FROM ({OPEN_INJURIES_EXTRACT_SQL})
"""
