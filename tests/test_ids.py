import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pitchside.operators import ids
from pitchside.operators.ids import first_per_key, row_ids, surrogate_key


def test_row_ids_are_gap_free_and_follow_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 13).alias("g"))
    out = row_ids(df.repartition(7), "rid", ["k"]).collect()
    assert sorted(r.rid for r in out) == list(range(1, 5001))
    assert all(r.rid == r.k + 1 for r in out)


def test_grouped_row_ids_match_row_number(spark):
    df = spark.range(0, 3000).select((F.col("id") % 3).alias("g"), F.col("id").alias("k"))
    # A hot group: most rows share one key.
    df = df.withColumn("g", F.when(F.col("k") < 2500, F.lit(0)).otherwise(F.col("g")))
    got = row_ids(df, "rn", ["k"], partitions=6, group_by=["g"])
    want = got.withColumn("rn2", F.row_number().over(Window.partitionBy("g").orderBy("k")))
    assert want.where("rn != rn2").count() == 0


@pytest.mark.parametrize("small_keys", [ids.SMALL_KEYS, 1])
def test_star_keys_first_seen(spark, monkeypatch, small_keys):
    monkeypatch.setattr(ids, "SMALL_KEYS", small_keys)
    rows = spark.createDataFrame([(1, "Spurs", "Spurs-Leeds", 2), (2, "Arsenal", "Arsenal-Fulham", 1),
                                  (3, "Leeds", "Spurs-Leeds", 9)], "performance_id long, team string, fixture string, h int")
    keyed = surrogate_key(surrogate_key(rows, "team", "team_id", "performance_id"), "fixture", "fixture_id", "performance_id")
    got = sorted((r.performance_id, r.team_id, r.fixture_id) for r in keyed.collect())
    assert got == [(1, 1, 1), (2, 2, 2), (3, 3, 1)]
    first = {r.fixture_id: r.h for r in first_per_key(keyed, "fixture_id", "performance_id", ["h"]).collect()}
    assert first == {1: 2, 2: 1}


def test_shuffle_partitions_sizing():
    from pitchside.session import shuffle_partitions

    assert shuffle_partitions(0, 8) == 24
    assert shuffle_partitions(100 * 1024 ** 4, 8000) == 819200
