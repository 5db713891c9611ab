"""The change log over several runs, and replacements for injured players, on made-up rows."""

import datetime as dt

from pitchside.plans.changes import STATE, log_changes
from pitchside.plans.injuries import HISTORY_KEY
from pitchside.plans.substitutes import affordable_best

DAY = dt.datetime(2023, 6, 21, 3, 15)


def _raw(spark, rows):
    """Rows (player, hours after the first run, injury_id, date_until, days, games_missed)."""
    names = [*HISTORY_KEY, "upload_time", "injury_id", *STATE]
    data = [(p, "22/23", "Knock", "Jan 5, 2023", DAY + dt.timedelta(hours=h), i, *state) for p, h, i, *state in rows]
    return spark.createDataFrame(data, ", ".join(f"{n} {'timestamp_ntz' if n == 'upload_time' else 'long' if n == 'injury_id' else 'string'}" for n in names))


ROWS = [
    ("1", 0, 1, "-", "3 days", None), ("1", 0, 2, "-", "4 days", None), ("1", 5, 3, "-", "4 days", None),
    ("1", 24, 4, "Jan 9, 2023", "4 days", "1"), ("1", 48, 5, "-", "9 days", "1"), ("1", 72, 6, "-", "9 days", "2"),
    ("1", 96, 7, None, "9 days", "2"), ("2", 24, 8, None, None, None), ("2", 72, 9, None, None, None), ("NA", 0, 10, "-", "1 day", "?"),
]
WANTED = [
    ("1", 0, "new", 2, None), ("1", 24, "closed", 4, "-"), ("1", 48, "reopened", 5, "Jan 9, 2023"),
    ("1", 72, "revised", 6, "-"), ("1", 96, "closed", 7, "-"), ("2", 24, "new", 8, None),
]


def _found(log):
    return sorted((r.transfermarkt_id, (r.upload_time - DAY).total_seconds() / 3600, r.change, r.injury_id, r.old_date_until) for r in log.collect())


def test_runs_one_by_one_or_at_once_log_the_same(spark, scratch):
    raw = _raw(spark, ROWS)
    assert _found(log_changes(spark, raw, f"{scratch}/once")) == WANTED
    for days in (0, 1, 1, 2, 3, 4, 2, 0):  # with repeated and restarted runs
        landed = raw if days in (2, 0) else raw.where(f"upload_time < timestamp_ntz'{DAY + dt.timedelta(days=days, hours=6)}'")
        log = log_changes(spark, landed, f"{scratch}/daily", (DAY + dt.timedelta(days=days)).date())
    assert _found(log) == WANTED


def test_replacements_cost_no_more_and_share_the_position(spark):
    names = "player_id long, player_name string, player_position string, current_value double"
    injured = spark.createDataFrame([(1, "a", "MID", 5.0), (2, "b", "MID", 4.0), (3, "c", "GKP", 9.0), (4, "d", None, 9.0), (1, "a", "MID", 5.0)], names)
    fit = [(i, f"p{i}", "MID" if i % 4 else "DEF", 3.5 + (i % 5) / 2, float(i % 7)) for i in range(10, 60)]
    found = affordable_best(injured, spark.createDataFrame([*fit, (99, "x", None, 1.0, 50.0), (13, "p13", "MID", 5.0, 6.0)], f"{names}, adjusted_points double"))
    wanted = []
    for player, name, price in ((1, "a", 5.0), (2, "b", 4.0)):
        able = sorted({(-pts, value, i, n) for i, n, pos, value, pts in [*fit, (13, "p13", "MID", 5.0, 6.0)] if pos == "MID" and value <= price})
        wanted += [(player, name, "MID", price, rank, i, n, value, -pts) for rank, (pts, value, i, n) in enumerate(able[:3], 1)]
    assert sorted(map(tuple, found.collect())) == wanted
