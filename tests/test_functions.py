"""Edge cases of the column functions."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import functions as F

from starforge.functions import (
    date_parts,
    decode_arrival_mode,
    decode_visa,
    epoch_days_to_date,
    parse_latitude,
    parse_longitude,
    parse_mmddyyyy,
    percentage,
    placeholder_label,
    region_suffix,
    strip_quotes,
)


def one_column(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_epoch_days(spark):
    values = [20545.0, 20545.9, -0.5, 0.0, None, math.nan, 1e12, -1e12]
    got = [r[0] for r in one_column(spark, values, "double")
           .select(epoch_days_to_date("x")).collect()]
    assert got == [date(2016, 4, 1), date(2016, 4, 1), date(1959, 12, 31), None, None, None,
                   None, None]


def test_zero_kept_when_asked(spark):
    got = one_column(spark, [0.0], "double").select(epoch_days_to_date("x", False)).first()[0]
    assert got == date(1960, 1, 1)


def test_decoders(spark):
    df = one_column(spark, [1.0, 2.0, 3.0, 9.0, 1.5, None, 4.0], "double")
    modes = [r[0] for r in df.select(decode_arrival_mode("x")).collect()]
    visas = [r[0] for r in df.select(decode_visa("x")).collect()]
    assert modes == ["Air", "Sea", "Land", "Not reported", "Not reported", "Not reported",
                     "Not reported"]
    assert visas == ["Business", "Pleasure", "Student", "Other", "Other", "Other", "Other"]


def test_region_suffix(spark):
    df = one_column(spark, ["US-MO\t", "US-U-A", "US", "US-", " US-NY ", None], "string")
    got = [r[0] for r in df.select(region_suffix("x")).collect()]
    assert got == ["MO", "A", "US", "", "NY", None]


def test_coordinates(spark):
    df = one_column(spark, ["40.25, -74.5", "1,2,3", "1.5", "a,b", None], "string")
    got = [tuple(r) for r in df.select(parse_latitude("x"), parse_longitude("x")).collect()]
    assert got == [(40.25, -74.5), (1.0, 2.0), (1.5, None), (None, None), (None, None)]


def test_strip_quotes_and_placeholder(spark):
    df = one_column(spark, ["'AB '", "''AB''", "'O'K'", "'O''K'", None], "string")
    got = [r[0] for r in df.select(strip_quotes("x")).collect()]
    assert got == ["AB ", "AB", "O'K", "O''K", None]
    label = one_column(spark, [148], "int").select(placeholder_label("x")).first()[0]
    assert label == "Nonexistent 148"


def test_date_parts_iso_week_and_sunday_first(spark):
    df = spark.createDataFrame([(date(2016, 1, 3),)], "d date")
    assert tuple(df.select(*date_parts("d")).first()) == (2016, 1, 53, 3, 1)


def test_mmddyyyy(spark):
    df = one_column(spark, ["12312016", "02302016", "D/S", "1231201", None], "string")
    got = [r[0] for r in df.select(parse_mmddyyyy("x")).collect()]
    assert got == [date(2016, 12, 31), None, None, None, None]


def test_percentage_of_nothing_is_null(spark):
    df = spark.createDataFrame([(1, 0), (1, 4)], "a long, b long")
    got = [r[0] for r in df.select(percentage(F.col("a"), F.col("b"))).collect()]
    assert got == [None, 25.0]
