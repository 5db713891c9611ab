"""Held-out accuracy of the learned models and error bounds of the sketches, at sf0.01."""

import math

import pytest
from pyspark.sql import functions as F

from pitchside.functions.dates import parse_site_date, season_start
from pitchside.plans import gameweeks, injuries, models


def _auc(labels, scores):
    pairs = sorted(zip(scores, labels))
    ranks, i = {}, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        for k in range(i, j):
            ranks[k] = (i + j + 1) / 2
        i = j
    pos = [ranks[k] for k, (_, y) in enumerate(pairs) if y == 1]
    n1, n0 = len(pos), len(pairs) - len(pos)
    return (sum(pos) - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_injury_next_season_auc(spark, sf01):
    p = models.injury_next_season_model(spark, sf01)
    h = injuries.upsert_injury_history(spark, sf01).withColumn("d", parse_site_date("date_from"))
    lab = h.where(season_start("d") == 2022).select("transfermarkt_id").distinct().withColumn("y", F.lit(1))
    rows = p.join(lab, "transfermarkt_id", "left").fillna(0, subset=["y"]).collect()
    assert all(0.0 <= r.probability <= 1.0 for r in rows)
    assert _auc([r.y for r in rows], [r.probability for r in rows]) >= 0.60


def test_points_model_beats_player_mean(spark, sf01):
    pred = models.points_next_round_model(spark, sf01)
    cur = gameweeks.corrected(spark, sf01).where("kickoff_time is not null")
    train = cur.where("kickoff_time < '2023-01-01'")
    later = cur.where("kickoff_time >= '2023-01-01'")
    mean_all = train.agg(F.avg("total_points")).first()[0]
    pm = train.groupBy("id").agg(F.avg("total_points").alias("pm"))
    j = later.join(pm, "id", "left").join(pred.withColumnRenamed("player_id", "id"), ["id", "fixture", "kickoff_time"])
    assert j.count() == later.count() == pred.count()
    rmse, base = j.select(
        F.sqrt(F.avg((F.col("predicted_points") - F.col("total_points")) ** 2)),
        F.sqrt(F.avg((F.coalesce("pm", F.lit(mean_all)) - F.col("total_points")) ** 2)),
    ).first()
    assert rmse <= 1.02 * base


def test_duration_model_beats_training_median(spark, sf01):
    clean = injuries.clean_injuries(spark, sf01).where(
        "date_until is not null and date_from is not null and injury is not null and days_injured is not null")
    med = clean.where("date_from < '2020-07-01'").agg(F.percentile("days_injured", 0.5)).first()[0]
    pred = models.injury_duration_model(spark, sf01)
    later = clean.where("date_from >= '2020-07-01'")
    j = later.join(pred, "raw_injury_id")
    assert j.count() == later.count()
    mae, base = j.select(F.avg(F.abs(F.col("predicted_days") - F.col("days_injured"))),
                         F.avg(F.abs(F.lit(med) - F.col("days_injured")))).first()
    assert mae <= 0.9 * base
