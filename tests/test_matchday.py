"""Injuries on match days, on rows made up for the tests."""

import datetime as dt

from pitchside.plans.analysis import availability_frame, form_around_frame, injured_days, on_matchday_frame


def test_each_match_and_injury_once(spark):
    day = dt.date(2022, 9, 3)
    rows = spark.createDataFrame(
        [(1, 7, "A", "A-B", day, 90), (1, 7, "A", "A-B", day, 90), (1, 8, "A", "A-B", day, 90),
         (2, 7, "A", "A-B", day, 10), (3, None, "A", "A-B", day, 10), (4, 7, "A", "A-B", None, 10)],
        "id long, code long, team string, fixture string, date date, minutes int",
    )
    intervals = spark.createDataFrame(
        [(7, "Knee", day, day), (8, "Knee", day, day), (8, "Flu", day, day), (7, "Cold", day, day - dt.timedelta(1))],
        "code long, injury string, date_from date, date_until date",
    )
    found = on_matchday_frame(rows, intervals).select("player_id", "injury").collect()
    assert sorted(map(tuple, found)) == [(1, "Flu"), (1, "Knee"), (2, "Knee")]


def test_form_takes_a_missing_kickoff_as_the_end_of_its_date(spark):
    first = dt.date(2022, 9, 1)
    days = [first + dt.timedelta(k) for k in range(6)]
    rows = spark.createDataFrame(
        [(7, None if k == 0 else dt.datetime.combine(d, dt.time(15)), 1, f"F{k}", d, 100 if k == 0 else k)
         for k, d in enumerate(days)],
        "code long, kickoff_time timestamp_ntz, id long, fixture string, date date, total_points int",
    )
    injury = [(7, "Knee", first + dt.timedelta(6), first + dt.timedelta(9)), (7, "Flu", days[1], days[1])]
    history = spark.createDataFrame(injury, "code long, injury string, date_from date, date_until date")
    found = {r.injury: (r.n_before, r.pts_before, r.n_after, r.pts_after) for r in form_around_frame(history, rows).collect()}
    assert found == {"Knee": (5, 3.0, 0, None), "Flu": (1, 100.0, 4, 3.5)}


def test_injured_days_are_match_days(spark):
    first = dt.date(2022, 9, 1)
    day = [first + dt.timedelta(k) for k in range(6)]
    intervals = spark.createDataFrame(
        [(7, "Knee", day[0], day[2]), (7, "Flu", day[0], day[4]), (7, "Cold", day[3], day[2]), (8, "Knee", day[5], day[5])],
        "code long, injury string, date_from date, date_until date",
    )
    matches = spark.createDataFrame([(day[1],), (day[4],), (day[5],), (None,)], "date date")
    found = injured_days(intervals, matches).collect()
    assert sorted((r.code, r.date) for r in found) == [(7, day[1]), (7, day[4]), (8, day[5])]


def test_availability_counts_every_code_of_a_missed_match(spark):
    day, next_day = dt.date(2022, 9, 3), dt.date(2022, 9, 4)
    rows = spark.createDataFrame(
        [(1, 7, "A-B", day), (1, 8, "A-B", day), (1, 7, "B-A", next_day), (2, None, "A-B", day)],
        "id long, code long, fixture string, date date",
    )
    injured = spark.createDataFrame([(8, day)], "code long, date date")
    found = {r.player_id: (r.season, r.fixtures, r.injured, r.availability) for r in availability_frame(rows, injured).collect()}
    assert found == {1: ("2022/23", 3, 2, 1.0 - 2 / 3), 2: ("2022/23", 1, 0, 1.0)}
