import datetime as dt

from pyspark.sql import types as T

from pitchside.config import RAW_FIELDS
from pitchside.plans.injuries import clean_frame, violations_frame

RAW_SCHEMA = T.StructType(
    [T.StructField("injury_id", T.LongType())]
    + [T.StructField(f, T.StringType()) for f in RAW_FIELDS]
    + [T.StructField("upload_time", T.TimestampNTZType())]
)
CLUBS = [("Leeds United", "Leeds"), ("Leeds United U21", "Leeds"), ("Arsenal FC", "Arsenal")]


def raw_row(i, **kw):
    base = dict(
        transfermarkt_id="7", player="Ana de Silva", dob="Jun15,1995", height="185",
        nationality="Portugal", int_caps="12", int_goals="3", current_club="Arsenal FC",
        shirt_number="9", season="21/22", injury="Knee Injury", date_from="Jan 5, 2022",
        date_until="Jan 26, 2022", days="21 days", games_missed="4",
    )
    base.update(kw)
    return (i, *[base[f] for f in RAW_FIELDS], dt.datetime(2023, 6, 30, 3, 15))


def clean(spark, rows, as_of=dt.date(2023, 1, 7)):
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    clubs = spark.createDataFrame(CLUBS, "long_name string, short_name string")
    return {r["raw_injury_id"]: r for r in clean_frame(raw, clubs, as_of, keep_raw_until=True).collect()}


def test_names_dates_and_sentinels(spark):
    out = clean(spark, [
        raw_row(1),
        raw_row(2, player="  Solo", dob="Jan20,2005", date_until="-", games_missed="?"),
        raw_row(3, player="NA"),
        raw_row(4, player="   "),
        raw_row(5, date_until="Feb 30, 2022", days="1 day", games_missed="-", int_caps="NA",
                current_club="Leeds United U21", season="09/10"),
        raw_row(6, days="NA", games_missed="NA", current_club="Other FC", season="01/02"),
        raw_row(7, season="23/24", player="Ka Nescalpar\n"),
    ])
    assert set(out) == {1, 2, 5, 6, 7}
    a = out[1]
    assert (a.first_name, a.second_name) == ("Ana", "de Silva")
    assert a.dob == dt.date(1995, 6, 15) and a.age == 28
    assert (a.dob_day, a.dob_mon, a.dob_year) == (15, 6, 1995)
    assert a.date_until == dt.date(2022, 1, 26) and a.days_injured == 21 and a.games_missed == 4
    assert a.current_club == "Arsenal" and a.season == "2021/22"
    b = out[2]
    assert (b.first_name, b.second_name) == ("Solo", None)
    assert b.age == 18 and b.date_until is None and b.date_until_day is None and b.games_missed == 0
    c = out[5]
    assert c.date_until is None and c.days_injured == 1 and c.games_missed == 0 and c.int_caps == 0
    assert c.current_club == "Leeds" and c.season == "2009/10"
    d = out[6]
    assert d.days_injured is None and d.games_missed is None and d.current_club is None and d.season is None
    assert out[7].season is None and out[7].second_name == "Nescalpar"


def test_violations_report_unreadable_values(spark):
    # Deliberately corrupted values, made up for the test.
    raw = spark.createDataFrame([
        raw_row(1, date_until="Feb 30, 2022", days="x days", games_missed="two"),
        raw_row(2, dob="Foo1,1990", player=" ", injury="y" * 300),
        raw_row(3),
    ], RAW_SCHEMA)
    got = {(r.injury_id, r.rule, r.field) for r in violations_frame(raw).collect()}
    assert got == {
        (1, "bad_date", "date_until"), (1, "bad_days", "days"), (1, "bad_games", "games_missed"),
        (2, "bad_dob", "dob"), (2, "no_name", "player"), (2, "too_long", "injury"),
    }


def test_number_helpers(spark):
    from pitchside.functions.numbers import integer_part, nan_to_null, price

    df = spark.createDataFrame([("487117.0", 55, float("nan")), ("x", None, 1.5)], "t string, v int, d double")
    got = nan_to_null(df.select(integer_part("t").alias("i"), price("v").alias("p"), "d")).collect()
    assert [tuple(r) for r in got] == [(487117, 5.5, None), (None, None, 1.5)]


def test_whole_numbers_keep_every_digit(spark):
    from pitchside.functions.numbers import integer_part

    texts = {
        "9007199254740993.0": 9007199254740993, "-9223372036854775808": -(2**63), "9223372036854775808": None, " 21 ": 21, "7.": 7,
        "4.87117e+05": 487117, "1.2345678901234567e+18": 1234567890123456700, "1.5e0": None, "2e30": None, "21.5": None, "1e-3": None,
        "": None, "NaN": None, "0x10": None, "1,000": None, None: None,
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", integer_part("t").alias("n"))
    assert {r.t: r.n for r in df.collect()} == texts


def test_conform_binds_by_name_and_casts(spark):
    import pytest
    from pyspark.sql import types as T

    from pitchside.sources.sinks import conform

    df = spark.createDataFrame([("487117.0", 2.5, "x")], "code string, risk double, extra string")
    schema = T.StructType([T.StructField("risk", T.IntegerType()), T.StructField("code", T.LongType())])
    assert [tuple(r) for r in conform(df, schema).collect()] == [(2, 487117)]
    with pytest.raises(ValueError):
        conform(df, T.StructType([T.StructField("absent", T.LongType())]))
    with pytest.raises(Exception, match="no number for extra: x"):
        conform(df, T.StructType([T.StructField("extra", T.LongType())])).collect()
