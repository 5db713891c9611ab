"""Date and season expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchside.config import DAYS_PER_YEAR, MONTHS, season_labels
from pitchside.functions.text import col

_MON_D_YYYY = r"^(%s) [0-9]{1,2}, [0-9]{4}$" % "|".join(MONTHS)


def parse_site_date(c) -> Column:
    """'Jan 5, 2022' to a DATE; NULL for '-', 'NA', impossible dates and any other text."""
    c = col(c)
    return F.when(c.rlike(_MON_D_YYYY), F.try_to_date(c, "MMM d, yyyy"))


def respace_dob(c) -> Column:
    """'Jun15,1995' to 'Jun 15, 1995'."""
    return F.regexp_replace(col(c), r"^(.{3})(.*)(.{4})$", "$1 $2 $3")


def parse_dob(c) -> Column:
    """Birth date written without spaces, 'Jun15,1995', to a DATE."""
    return parse_site_date(respace_dob(c))


def date_parts(name: str, d: Column) -> dict[str, Column]:
    """The ``{name}_day``, ``{name}_mon`` and ``{name}_year`` parts of a date, NULL with it."""
    return {
        f"{name}_day": F.dayofmonth(d),
        f"{name}_mon": F.month(d),
        f"{name}_year": F.year(d),
    }


def age_years(dob, as_of: _dt.date | str | Column) -> Column:
    """Age to the nearest year (half to even), not completed years."""
    days = F.datediff(as_of if isinstance(as_of, Column) else F.lit(_as_date(as_of)), col(dob))
    return F.bround(days / F.lit(DAYS_PER_YEAR), 0).cast("int")


def season_of(ts) -> Column:
    """Season label such as '2020/21' for a date or timestamp; before 1 July belongs to the
    season that started the year before. NULL stays NULL."""
    ts = col(ts)
    start = F.year(ts) - F.when(F.month(ts) < 7, 1).otherwise(0)
    return F.when(
        ts.isNotNull(),
        F.concat(start.cast("string"), F.lit("/"), F.lpad(((start + 1) % 100).cast("string"), 2, "0")),
    )


def season_start(d) -> Column:
    """First year of the season holding the date (July to June)."""
    d = col(d)
    return F.year(d) - F.when(F.month(d) < 7, 1).otherwise(0)


def full_season(c) -> Column:
    """Short label '09/10' to '2009/10' for the labels of the lookup; NULL otherwise."""
    c = col(c)
    known = [short for short, _ in season_labels()]
    return F.when(c.isin(*known), F.concat(F.lit("20"), c))


def week_start(ts) -> Column:
    """Monday 00:00 of the calendar week holding the timestamp."""
    return F.date_trunc("week", col(ts)).cast("timestamp_ntz")


def _as_date(v) -> _dt.date:
    if isinstance(v, _dt.date):
        return v
    return _dt.date.fromisoformat(str(v))
