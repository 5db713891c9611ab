"""Past runs: each date's rows equal a run that sees only what was uploaded by then."""

import datetime as dt

from pyspark.sql import functions as F

from pitchside.operators.rank import average_percentile, percentile_within
from pitchside.plans import scoring
from pitchside.plans.injuries import clean_frame
from pitchside.sources.tables import read_table


def _tables(spark, root):
    roster = scoring.roster_frame(read_table(spark, root, "gameweeks", list(scoring.ROSTER_COLUMNS)))
    return [read_table(spark, root, t) for t in ("historical_injuries", "club_names")] + [roster, read_table(spark, root, "manual_overrides")]


def _run_on(raw, clubs, roster, rules, day):
    """The scoring job over the rows uploaded by ``day``."""
    known = raw.where(F.to_date("upload_time") <= F.lit(day))
    matched = scoring.assign_codes(clean_frame(known, clubs, day), roster, rules)
    return scoring.risk_frame(scoring.rate_frame(scoring.career_frame(matched)), rules).select(F.lit(day).alias("run_date"), "*")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_percentiles_count_within_their_group(spark):
    rows = spark.range(300).select((F.col("id") % 3).alias("g"), F.when(F.col("id") % 11 > 0, (F.col("id") * 7 % 19).cast("double")).alias("v"), "id")
    for g in range(3):
        mine = rows.where(F.col("g") == g)
        assert _rows(percentile_within(rows, "g", "v").where(F.col("g") == g)) == _rows(average_percentile(mine, "v"))
