import datetime as dt

from pyspark.sql import functions as F

from pitchside.operators.rank import average_percentile
from pitchside.plans.scoring import PASSES, per_season_rate, risk_frame
from pitchside.operators.match import cascade_match

ROSTER = [("Ana", "de Silva", "Silva", "Arsenal", 1), ("Benjamin", "Stone", "Stone", "Arsenal", 2),
          ("Solo", "Lima", "Solo", "Arsenal", 3), ("Carl", "Reed", "Reed", "Arsenal", 4),
          ("Dara", "Reed", "Reed", "Arsenal", 5)]


def test_cascade_passes_and_multiplicity(spark):
    roster = spark.createDataFrame(ROSTER, "first_name string, second_name string, web_name string, team string, code bigint")
    rows = spark.createDataFrame([
        (1, "Ana", "de Silva", "Arsenal"), (2, "Ben", "Stone", "Arsenal"), (3, "Solo", None, "Arsenal"),
        (4, "Carl", "Reed", "Arsenal"), (5, "Cal", "Reed", "Arsenal"), (6, "Ana", "de Silva", "Spurs"),
        (7, "Ana", "de Silva", None),
    ], "raw_injury_id long, first_name string, second_name string, team string")
    got = sorted((r.raw_injury_id, r.code, r.match_pass) for r in cascade_match(rows, roster, PASSES, "code", "code").collect())
    assert got == [(1, 1, 1), (2, 2, 2), (3, 3, 3), (4, 4, 1), (5, 4, 2), (5, 5, 2)]


def test_average_percentile_matches_definition(spark):
    vals = [-2.0, -1.0, 0.0, 0.0, 2.0, 2.0, 4.0, float("inf"), None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "k int, v double")
    got = {r.k: r.percentile for r in average_percentile(df, "v").collect()}
    assert [got[i] for i in range(9)] == [0.125, 0.25, 0.4375, 0.4375, 0.6875, 0.6875, 0.875, 1.0, None]


def test_risk_golden_case(spark):
    # code, age, games missed: the eight ranked players and one unranked (age 18, no games).
    players = [(1, 17, 2), (2, 17, 1), (3, 17, 0), (4, 25, 0), (5, 28, 25), (6, 28, 20), (7, 20, 7), (8, 18, 3), (9, 18, 0)]
    df = spark.createDataFrame(players, "code bigint, age int, games_missed bigint")
    rated = average_percentile(df.withColumn("per_season", per_season_rate("games_missed", "age")), "per_season")
    cols = ["first_name", "second_name", "team", "dob_day", "dob_mon", "dob_year", "dob", "height",
            "nationality", "int_caps", "int_goals"]
    rated = rated.select("*", *[F.lit(None).cast("string").alias(c) for c in cols])
    rules = spark.createDataFrame([(1, "code", "9", "injury_risk", 0)],
                                  "rule_no long, match_column string, match_value string, set_column string, set_value long")
    got = {r.code: r.injury_risk for r in risk_frame(rated, rules).collect()}
    assert got == {1: 1, 2: 2, 3: 4, 4: 4, 5: 7, 6: 7, 7: 9, 8: 10, 9: 0}


def test_partitioned_prefix_counts_match_one_task(spark):
    from pitchside.operators.rank import prefix_counts, small_prefix_counts

    counts = spark.range(0, 2000).select((F.col("id") * 7 % 2000).cast("double").alias("v"),
                                         (F.col("id") % 5 + 1).alias("n"))
    a = prefix_counts(counts, "v", "n", partitions=7).select("v", "_below", "_all")
    b = small_prefix_counts(counts, "v", "n").select("v", "_below", "_all")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
