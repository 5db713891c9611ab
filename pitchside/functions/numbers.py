"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.functions.text import col


def price(c) -> Column:
    """A price stored in integer tenths, as a decimal number: 55 gives 5.5, NULL stays NULL."""
    return col(c) / 10.0


def integer_part(c) -> Column:
    """Whole numbers written as text, such as '21', '487117.0' or '4.87117e+05', as BIGINT with every
    digit kept. Fractions, numbers out of range and other text give NULL."""
    text = F.trim(col(c))
    plain = F.regexp_replace(text, r"\.0*$", "").try_cast("bigint")
    # 17 digits at most, as floats are written: exact as a decimal.
    scaled = text.try_cast("decimal(38,18)")
    return F.when(text.rlike(r"^[+-]?[0-9]+(\.0*)?$"), plain).when(
        text.rlike(r"^[+-]?[0-9](\.[0-9]{1,16})?[eE][+]?[0-9]+$") & (scaled == F.floor(scaled)), scaled.try_cast("bigint")
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """NaN in any floating-point column becomes NULL, so it is stored and compared as missing."""
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    return df.select(*[
        F.when(~F.isnan(c), F.col(c)).alias(c) if c in floats else F.col(c) for c in df.columns
    ])
