"""Absences, return curves and expected returns on hand-made injuries."""

import datetime as dt

import pytest

from pitchside.plans.absences import curve_frame, dated_injuries, returns_frame, spells_frame

COLUMNS = "transfermarkt_id string, season string, injury string, date_from string, date_until string, player string, current_club string"


def _injuries(spark, rows):
    """Made-up injuries: (player id, injury, from, until)."""
    full = [(p, "22/23", injury, start, until, f"Player {p}", "Club") for p, injury, start, until in rows]
    return dated_injuries(spark.createDataFrame(full, COLUMNS))


def test_overlapping_and_adjoining_injuries_make_one_absence(spark):
    found = spells_frame(_injuries(spark, [
        ("1", "knee", "Jan 1, 2023", "Jan 20, 2023"),
        ("1", "flu", "Jan 3, 2023", "Jan 5, 2023"),  # within the first
        ("1", "back", "Jan 21, 2023", "Jan 22, 2023"),  # the day after it
        ("1", "toe", "Jan 24, 2023", "Jan 24, 2023"),  # a day between
        ("1", "hip", "Jun 29, 2023", "-"),
        ("1", "arm", "Feb 9, 2023", "Feb 1, 2023"),  # ends before it starts
        ("2", "knee", "Jul 5, 2023", "-"),  # after the day of the report
        ("2", "knee", "Jan 1, 2023", "?"),
        ("2", None, "Jan 1, 2023", "Jan 2, 2023"),
    ]))
    day = lambda month, n: dt.date(2023, month, n)
    assert sorted(map(tuple, found.collect())) == [
        ("1", day(1, 1), day(1, 22), 22, 3, False),
        ("1", day(1, 24), day(1, 24), 1, 1, False),
        ("1", day(6, 29), day(6, 30), 2, 1, True),
    ]


def test_return_curve_counts_open_injuries_as_at_risk(spark):
    injuries = _injuries(spark, [
        ("1", "knee", "Jan 1, 2023", "Jan 11, 2023"),  # 10 days
        ("2", "knee", "Jan 2, 2023", "Jan 12, 2023"),  # 10 days
        ("3", "knee", "Jun 10, 2023", "-"),  # 20 days so far
        ("4", "knee", "Jan 1, 2023", "Jan 31, 2023"),  # 30 days
        ("5", "knee", "Jan 1, 2023", "Feb 10, 2023"),  # 40 days
        ("6", "rare", "Jun 20, 2023", "-"),
    ])
    curve = sorted(map(tuple, curve_frame(injuries).collect()))
    assert [row[:4] for row in curve] == [("knee", 10, 5, 2), ("knee", 30, 2, 1), ("knee", 40, 1, 1)]
    assert [row[4] for row in curve] == pytest.approx([0.6, 0.3, 0.0])
    found = {r.injury: r for r in returns_frame(injuries).collect()}
    assert (found["knee"].days_out, found["knee"].expected_until) == (20, dt.date(2023, 7, 10))
    assert found["knee"].chance_back == pytest.approx(0.5)
    assert (found["rare"].chance_back, found["rare"].expected_until) == (0.0, None)


def test_no_injuries(spark):
    none = _injuries(spark, [("1", "knee", "NA", "-")])
    assert [f(none).count() for f in (spells_frame, curve_frame, returns_frame)] == [0, 0, 0]
