"""Helpers to run reference SQL on DuckDB over the same Parquet tables and compare results."""

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("historical_injuries", "web_pages", "gameweeks", "fantasy_elements", "point_predictions",
          "club_names", "manual_overrides", "calendar_days")


def duck(root):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isinf(v) or math.isnan(v):
            return str(v)
        return float(f"{v:.9g}")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(values):
    return sorted((tuple(_norm(x) for x in r) for r in values), key=repr)


def compare(spark_df, con, sql):
    got_cols = spark_df.columns
    rel = con.sql(sql)
    want_cols = rel.columns
    assert got_cols == want_cols, (got_cols, want_cols)
    got = rows_of(spark_df.collect())
    want = rows_of(rel.fetchall())
    assert len(got) == len(want), (len(got), len(want))
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, diff[:3]
