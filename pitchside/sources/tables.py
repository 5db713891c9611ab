"""Input tables: declared schemas, bound by column name, read as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pitchside.config import MEASURES, RAW_FIELDS

_S, _L, _I, _D, _B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
_TS, _DATE = T.TimestampNTZType(), T.DateType()

_DOUBLE_MEASURES = {
    "influence", "creativity", "threat", "ict_index", "expected_goals", "expected_assists",
    "expected_goal_involvements", "expected_goals_conceded", "selected",
}


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "historical_injuries": _struct(
        ("injury_id", _L), *[(f, _S) for f in RAW_FIELDS], ("upload_time", _TS)
    ),
    "web_pages": _struct(("url", _S), ("fetched_at", _TS), ("http_status", _I), ("html", _S)),
    "gameweeks": _struct(
        ("id", _L), ("code", _L), ("first_name", _S), ("second_name", _S), ("web_name", _S),
        ("position", _S), ("team", _S), ("fixture", _S), ("opponent_team", _S),
        ("was_home", _B), ("kickoff_time", _TS), ("date", _DATE), ("round", _I),
        ("team_h_score", _I), ("team_a_score", _I),
        *[(m, _D if m in _DOUBLE_MEASURES else _I) for m in MEASURES],
        ("ingested_at", _TS),
    ),
    "fantasy_elements": _struct(
        ("code", _L), ("web_name", _S), ("team", _S), ("element_type", _S), ("now_cost", _I)
    ),
    "point_predictions": _struct(
        ("player_id", _L), ("predicted_points", _D), ("predicted_at", _TS)
    ),
    "club_names": _struct(("long_name", _S), ("short_name", _S)),
    "manual_overrides": _struct(
        ("rule_no", _L), ("match_column", _S), ("match_value", _S), ("set_column", _S),
        ("set_value", _L),
    ),
    "calendar_days": _struct(
        ("date_actual", _DATE), ("day_name", _S), ("week_of_year", _I), ("season", _S)
    ),
}


def table_path(root: str, name: str) -> str:
    """Path of input table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    """Full scan of one input table with its declared schema; ``columns`` prunes the scan."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def gameweek_schema() -> T.StructType:
    """Declared schema of the gameweek feed."""
    return SCHEMAS["gameweeks"]


def read_jdbc(spark: SparkSession, url: str, table: str, name: str | None = None, properties: dict | None = None,
              partition_column: str | None = None, bounds: tuple[int, int] | None = None,
              partitions: int = 1) -> DataFrame:
    """Scan a database table over JDBC, bound to the declared schema of ``name`` when given.
    With ``partition_column`` and ``bounds`` the scan is split into ``partitions`` range reads."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column and bounds:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", bounds[0])
                  .option("upperBound", bounds[1]).option("numPartitions", partitions))
    df = reader.load()
    if name in SCHEMAS:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])
    return df
