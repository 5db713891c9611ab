"""Text expressions used while cleaning scraped values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the ASCII separator controls, which Python's str.strip also removes.
_WS = r"[\s\x1c-\x1f]"
_OUTER_WS = rf"(?U)^{_WS}+|{_WS}+$"
_ALL_WS = rf"(?U){_WS}+"


def col(c) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` only removes spaces)."""
    return F.regexp_replace(col(c), _OUTER_WS, "")


def remove_ws(c) -> Column:
    """Remove every white-space character."""
    return F.regexp_replace(col(c), _ALL_WS, "")


def null_if(c, *sentinels: str) -> Column:
    """Whole-cell sentinel text becomes NULL."""
    c = col(c)
    return F.when(~c.isin(*sentinels) | c.isNull(), c) if sentinels else c


def split_first(c) -> tuple[Column, Column]:
    """Split at the first space: (text before, text after or NULL if there is no space)."""
    parts = F.split(col(c), " ", 2)
    return F.get(parts, 0), F.get(parts, 1)


def full_name(first, second) -> Column:
    """First and second name joined by a space; NULL when either is NULL."""
    return F.concat(col(first), F.lit(" "), col(second))


def to_int(c) -> Column:
    """Text to INT, NULL when the text is not an integer."""
    return col(c).try_cast("int")


def days_count(c) -> Column:
    """'21 days' or '1 day' to 21 or 1: trailing spaces and the letters d, a, y, s are removed."""
    return to_int(F.regexp_replace(col(c), "[ days]+$", ""))


def games_count(c) -> Column:
    """Games missed: '?' and '-' mean 0, digits are read, anything else is NULL."""
    c = col(c)
    return F.when(c.isin("?", "-"), F.lit(0)).otherwise(to_int(c))


def dash_count(c) -> Column:
    """Number of '-' characters in the text."""
    c = col(c)
    return F.length(c) - F.length(F.replace(c, F.lit("-"), F.lit("")))


def split_fixture(c) -> tuple[Column, Column]:
    """'Home-Away' to (home, away); both NULL unless the text holds exactly one '-'."""
    c = col(c)
    ok = dash_count(c) == 1
    parts = F.split(c, "-")
    return F.when(ok, F.get(parts, 0)), F.when(ok, F.get(parts, 1))


def url_host(c) -> Column:
    """Scheme and host of an absolute URL: 'https://h/x/y' gives 'https://h'."""
    return F.regexp_extract(col(c), r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/]*)", 1)


def drop_path_segments(c, n: int) -> Column:
    """The URL path without its last ``n`` segments."""
    return F.regexp_replace(col(c), "(/[^/]*){1,%d}$" % n, "") if n > 0 else col(c)
