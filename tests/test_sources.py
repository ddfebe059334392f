"""Readers and sinks: delimited text with and without declared types, Parquet round trips,
partition replacement and validated renames."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starforge.operators.columns import drop_columns, rename_columns
from starforge.sources import (
    RAW_SCHEMAS,
    append_rows,
    read_delimited,
    read_parquet,
    replace_partitions,
    write_partitioned,
    write_table,
)


def test_delimited_text_declared_and_inferred(spark, sf001, tmp_path):
    countries = spark.read.parquet(f"{sf001}/country_codes.parquet")
    path = str(tmp_path / "countries_csv")
    countries.coalesce(1).write.option("header", True).option("sep", ";").csv(path)
    declared = read_delimited(spark, path, ";", RAW_SCHEMAS["country_codes"])
    assert sorted(declared.collect()) == sorted(countries.collect())
    inferred = read_delimited(spark, path, ";")
    assert dict(inferred.dtypes)["id"] == "int"
    assert inferred.count() == countries.count()


def test_codes_with_leading_zeros_stay_text(spark, tmp_path):
    path = tmp_path / "codes.csv"
    path.write_text("code,label\n060,first\n7,second\n")
    declared = read_delimited(spark, str(path), ",", "code string, label string")
    assert [r[0] for r in declared.orderBy("label").collect()] == ["060", "7"]


def test_parquet_sinks_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(2015, 1, "a"), (2015, 2, "b"), (2016, 1, "c")],
                               "y int, m int, v string")
    plain = str(tmp_path / "plain")
    write_table(df, plain)
    assert sorted(read_parquet(spark, plain).collect()) == sorted(df.collect())
    parts = str(tmp_path / "parts")
    write_partitioned(df, parts, ["y", "m"])
    back = read_parquet(spark, parts)
    assert back.columns == ["v", "y", "m"]
    replace_partitions(spark.createDataFrame([("z", 2015, 1)], "v string, y int, m int"), parts,
                       ["y", "m"])
    assert sorted(tuple(r) for r in read_parquet(spark, parts).collect()) == [
        ("b", 2015, 2), ("c", 2016, 1), ("z", 2015, 1)]
    append_rows(spark.createDataFrame([("w", 2017, 3)], "v string, y int, m int"), parts,
                ["y", "m"])
    assert read_parquet(spark, parts).count() == 4
    write_partitioned(df.where(F.col("y") == 2016), parts, ["y", "m"])
    assert read_parquet(spark, parts).count() == 1


def test_renames_and_drops_check_names(spark):
    df = spark.createDataFrame([(1, 2)], "`State Code` int, b int")
    assert rename_columns(df, {"State Code": "state_code"}).columns == ["state_code", "b"]
    with pytest.raises(ValueError):
        rename_columns(df, {"missing": "x"})
    with pytest.raises(ValueError):
        drop_columns(df, ["missing"])
    assert drop_columns(df, ["b"]).columns == ["State Code"]
