"""Learned predictions: features and fitted statistics are DataFrame aggregates and the
regression models are Spark ML estimators, so training and scoring run distributed."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.dates import parse_site_date, season_start
from pitchside.plans import gameweeks as G
from pitchside.plans import injuries as I

# ---------------------------------------------------------------- injured next season


def _injury_features(starts: DataFrame, season: int) -> DataFrame:
    """Per player, from start dates before 1 July of ``season``: injuries in each of the three
    previous seasons, in total, and seasons since the last one."""
    before = starts.where(F.col("s") < season)
    return before.groupBy("transfermarkt_id").agg(
        F.count(F.when(F.col("s") == season - 1, 1)).alias("n1"),
        F.count(F.when(F.col("s") == season - 2, 1)).alias("n2"),
        F.count(F.when(F.col("s") == season - 3, 1)).alias("n3"),
        F.count(F.lit(1)).alias("n_all"),
        (F.lit(season) - F.max("s")).alias("since_last"),
        F.count_distinct("s").alias("seasons"),
    )


def _labels(starts: DataFrame, season: int) -> DataFrame:
    return starts.where(F.col("s") == season).select("transfermarkt_id").distinct().withColumn("label", F.lit(1.0))


def injury_next_season_frame(history: DataFrame, train_season: int = 2021, score_season: int = 2022) -> DataFrame:
    """Logistic regression of 'injured in a season' on the player's injury counts in the seasons
    before; trained on ``train_season`` and applied with the history up to ``score_season``."""
    h = history.where(F.col("transfermarkt_id") != "NA").withColumn("d", parse_site_date("date_from"))
    starts = h.where(F.col("d").isNotNull()).select("transfermarkt_id", season_start("d").alias("s"))
    players = starts.select("transfermarkt_id").distinct()
    cols = ["n1", "n2", "n3", "n_all", "since_last", "seasons"]

    def frame(season):
        f = players.join(_injury_features(starts, season), "transfermarkt_id", "left")
        return f.fillna(0, subset=cols[:4] + ["seasons"]).fillna(99, subset=["since_last"])

    train = frame(train_season).join(_labels(starts, train_season), "transfermarkt_id", "left").fillna(0.0, subset=["label"])
    assembler = VectorAssembler(inputCols=cols, outputCol="features")
    model = Pipeline(stages=[assembler, LogisticRegression(maxIter=50, regParam=0.01)]).fit(train)
    scored = model.transform(frame(score_season))
    return scored.select("transfermarkt_id", vector_to_array("probability")[1].alias("probability"))


def injury_next_season_model(spark: SparkSession, root: str) -> DataFrame:
    """Chance that each player is injured next season, from a logistic regression on the
    player's injury counts in recent seasons."""
    return injury_next_season_frame(I.upsert_injury_history(spark, root))


# ---------------------------------------------------------------- points in later fixtures


POINTS_COLUMNS = ("id", "fixture", "kickoff_time", "position", "opponent_team", "was_home", "round", "minutes", "total_points")


def points_next_round_frame(rows: DataFrame, cutoff: _dt.datetime = _dt.datetime(2023, 1, 1)) -> DataFrame:
    """Linear regression of points on earlier form, opponent, venue, round and position, trained on
    fixtures before ``cutoff`` and applied to every later fixture."""
    # Fitting reads the rows many times, so they are merged and kept once.
    r = rows.where(F.col("kickoff_time").isNotNull()).select(*POINTS_COLUMNS).checkpoint(eager=True)
    train = r.where(F.col("kickoff_time") < F.lit(cutoff))
    later = r.where(F.col("kickoff_time") >= F.lit(cutoff))
    player = train.groupBy("id").agg(
        F.avg("total_points").alias("p_mean"), F.count(F.lit(1)).alias("p_n"),
        F.avg("minutes").alias("p_minutes"),
        F.avg(F.when(F.col("kickoff_time") >= F.lit(cutoff - _dt.timedelta(days=120)), F.col("total_points"))).alias("p_recent"),
    )
    opp = train.groupBy("opponent_team").agg(F.avg("total_points").alias("opp_mean"))
    overall = train.agg(F.avg("total_points").alias("g_mean"))

    def features(df):
        f = df.join(player, "id", "left").join(opp, "opponent_team", "left").crossJoin(F.broadcast(overall))
        return f.select(
            "id", "fixture", "kickoff_time", "position", "total_points",
            F.coalesce("p_mean", "g_mean").alias("f_mean"),
            F.coalesce("p_recent", "p_mean", "g_mean").alias("f_recent"),
            F.coalesce("p_minutes", F.lit(0.0)).alias("f_minutes"),
            F.coalesce("p_n", F.lit(0)).cast("double").alias("f_n"),
            F.coalesce("opp_mean", "g_mean").alias("f_opp"),
            F.col("was_home").cast("double").alias("f_home"),
            F.col("round").cast("double").alias("f_round"),
        )

    pos = StringIndexer(inputCol="position", outputCol="pos_i", handleInvalid="keep")
    enc = OneHotEncoder(inputCols=["pos_i"], outputCols=["pos_v"])
    assembler = VectorAssembler(
        inputCols=["f_mean", "f_recent", "f_minutes", "f_n", "f_opp", "f_home", "f_round", "pos_v"],
        outputCol="features",
    )
    lr = LinearRegression(labelCol="total_points", regParam=0.1, elasticNetParam=0.0)
    model = Pipeline(stages=[pos, enc, assembler, lr]).fit(features(train))
    scored = model.transform(features(later))
    return scored.select(F.col("id").alias("player_id"), "fixture", "kickoff_time",
                         F.col("prediction").alias("predicted_points"))


def points_next_round_model(spark: SparkSession, root: str) -> DataFrame:
    """Points of every fixture from 2023 on, predicted from earlier fixtures only."""
    return points_next_round_frame(G.corrected(spark, root, *POINTS_COLUMNS))


# ---------------------------------------------------------------- injury duration


def injury_duration_frame(clean: DataFrame, cutoff: _dt.date = _dt.date(2020, 7, 1), min_rows: int = 5) -> DataFrame:
    """Days out predicted by the median duration of the same injury type among injuries that
    started before ``cutoff``: the median minimises absolute error within a type, and types
    seen fewer than ``min_rows`` times fall back to the median of all training injuries.
    Splitting types further by age band or history did not lower the error on held-out
    seasons, so the model keeps to the type."""
    c = clean.where(
        F.col("date_until").isNotNull() & F.col("date_from").isNotNull() & F.col("injury").isNotNull()
        & F.col("days_injured").isNotNull()
    )
    train = c.where(F.col("date_from") < F.lit(cutoff))
    test = c.where(F.col("date_from") >= F.lit(cutoff))
    per_type = train.groupBy("injury").agg(
        F.percentile_approx("days_injured", 0.5, 10000).cast("double").alias("t_median"),
        F.count(F.lit(1)).alias("t_n"),
    ).where(F.col("t_n") >= min_rows)
    overall = train.agg(F.percentile_approx("days_injured", 0.5, 10000).cast("double").alias("g_median"))
    scored = test.join(per_type, "injury", "left").crossJoin(F.broadcast(overall))
    return scored.select("raw_injury_id", F.coalesce("t_median", "g_median").alias("predicted_days"))


def injury_duration_model(spark: SparkSession, root: str) -> DataFrame:
    """Days out per injury from 2020/21 on, learned from earlier injuries."""
    return injury_duration_frame(I.clean_injuries(spark, root))
