"""Physical plan checks: cleaning does not shuffle, Python runs only in page extraction and the
grouped rating folds, filters and column lists reach the Parquet scans."""

import re

import pytest
from pitchside.plans import analysis, gameweeks, injuries, models, scoring, star


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_has_no_shuffle_and_prunes_the_scan(spark, sf01):
    text = plan_text(injuries.clean_injuries(spark, sf01))
    assert "Exchange hashpartitioning" not in text and "Exchange rangepartitioning" not in text
    assert "PushedFilters: [IsNotNull(player), Not(EqualTo(player,NA))]" in text
    assert "shirt_number" not in text.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("fn", [
    injuries.clean_injuries, scoring.assign_player_codes, scoring.player_bios_risk,
    gameweeks.merge_gameweek_corrections, gameweeks.round_top_scorers, star.fct_performance,
    analysis.injured_on_matchday,
])
def test_no_python_in_relational_jobs(spark, sf01, fn):
    text = plan_text(fn(spark, sf01))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "FlatMapGroupsInPandas", "PythonMapInArrow"):
        assert node not in text


def test_top_k_limits_before_the_shuffle(spark, sf01):
    text = plan_text(gameweeks.round_top_scorers(spark, sf01))
    assert "WindowGroupLimit" in text


def test_form_reads_only_its_columns(spark, sf01):
    text = plan_text(gameweeks.rolling_form(spark, sf01))
    assert "total_points" in text and "web_name" not in text and "expected_goals" not in text


@pytest.mark.parametrize("fn", [star.dim_teams, star.dim_fixtures])
def test_small_dimensions_read_few_columns(spark, sf01, fn):
    text = plan_text(fn(spark, sf01))
    assert "ingested_at" in text and "total_points" not in text and "first_name" not in text


def test_team_keys_need_only_the_feed(spark, sf01, tmp_path):
    (tmp_path / "gameweeks.parquet").symlink_to(f"{sf01}/gameweeks.parquet")
    teams = spark.read.parquet(f"{sf01}/gameweeks.parquet").select("team").distinct().count()
    assert star.dim_teams(spark, str(tmp_path)).count() == teams


def test_matchday_pairs_are_not_shuffled(spark, sf01):
    text = plan_text(analysis.injured_on_matchday(spark, sf01))
    assert "Exchange" not in text.split("Join")[0]


def test_points_model_reads_the_feed_once(spark, sf01):
    assert "FileScan" not in plan_text(models.points_next_round_model(spark, sf01))


@pytest.mark.parametrize("fn", [analysis.squad_injury_burden, analysis.player_availability_rate])
def test_injured_days_are_cut_to_match_days_and_the_feed_merged_once(spark, sf01, fn):
    text = plan_text(fn(spark, sf01))
    assert text.count("max_by(") == 2  # the partial and the final step of one merge
    assert "LeftSemi" in text.split("Generate explode(sequence")[0]


def test_scores_match_the_injuries_once(spark, sf01):
    assert not [f for f in scoring.player_bios_risk(spark, sf01).inputFiles() if "historical_injuries" in f]


def test_rows_of_the_placeholder_code_do_not_meet_in_one_task(spark, sf01):
    feed = spark.read.parquet(f"{sf01}/gameweeks.parquet")
    bios = spark.createDataFrame([], "code long, age int, height int, nationality string, int_caps int, int_goals int, injury_risk int")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        text = plan_text(star.wide_frame(feed, bios, spark.read.parquet(f"{sf01}/fantasy_elements.parquet")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    dealt = re.findall(r"hashpartitioning\(.*", text)
    assert any("player_id#" in x and "code#" in x for x in dealt)


def test_only_facts_with_a_lost_key_are_rejected(spark):
    fact = spark.createDataFrame([(1, 1, 5), (2, 2, 5), (3, None, 6), (4, 1, None)], "n int, a int, b int")
    dims = [("a", spark.createDataFrame([(1,)], "k int"), "k"), ("b", spark.createDataFrame([(5,), (5,)], "k int"), "k")]
    kept, lost = star.split_orphans(fact, dims)
    assert sorted(r.n for r in kept.collect()) == [1, 4] and sorted(r.n for r in lost.collect()) == [2, 3]
    kept, lost = star.split_orphans(fact.where("n = 1"), dims)
    assert kept.count() == 1 and lost.count() == 0
