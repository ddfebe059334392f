"""Edge cases and properties of the quality, profile and dimensional operators."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starforge.functions import placeholder_label
from starforge.operators import profile, quality
from starforge.operators.dimensional import add_placeholder_members, rollup_at_grain
from starforge.plans.audits import code_presence_rate, duplicate_code_rate
from starforge.plans.warehouse import STATE_MEASURES, build_state_dim


def ints(spark, values, name="k"):
    return spark.createDataFrame([(v,) for v in values], f"{name} int")


def test_duplicate_keys_count_keys_not_rows(spark):
    df = ints(spark, [1, 1, 1, None, None, 2])
    got = {r[0]: r[1] for r in quality.duplicate_keys(df, ["k"]).collect()}
    assert got == {None: 2, 1: 3}
    assert quality.unique_check("u", df, ["k"]).first()["violations"] == 2


def test_anti_and_semi_joins_keep_left_rows(spark):
    left, right = ints(spark, [1, 2, 2, None]), ints(spark, [1, 1, None])
    anti = sorted(left.join(right, "k", "left_anti").collect(), key=lambda r: (r[0] is None, r[0]))
    semi = left.join(right, "k", "left_semi").collect()
    assert [r[0] for r in anti] == [2, 2, None]
    assert [r[0] for r in semi] == [1]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(0, 5)), max_size=12),
       st.lists(st.one_of(st.none(), st.integers(0, 5)), max_size=12))
def test_semi_and_anti_split_the_left_side(spark, left_values, right_values):
    left, right = ints(spark, left_values), ints(spark, right_values)
    semi = left.join(right, "k", "left_semi").count()
    anti = left.join(right, "k", "left_anti").count()
    assert semi + anti == len(left_values)


def test_missing_references_report_null_as_a_value(spark):
    fact = ints(spark, [1, 5, 5, None], "code")
    dim = ints(spark, [1, 2], "id")
    got = {r[0]: r[1] for r in quality.missing_references(fact, "code", dim, "id").collect()}
    assert got == {5: 2, None: 1}
    assert quality.reference_check("r", fact, "code", dim, "id").first()["violations"] == 1


def test_key_coverage_of_nothing_is_null(spark):
    empty = spark.createDataFrame([], "port string")
    targets = spark.createDataFrame([("A",)], "local_code string")
    row = quality.key_coverage(empty, "port", targets, "local_code").first()
    assert (row["matched"], row["total"], row["pct"]) == (0, 0, None)
    ports = spark.createDataFrame([("A",), ("B",), (None,)], "port string")
    row = quality.key_coverage(ports, "port", targets, "local_code").first()
    assert (row["matched"], row["total"]) == (1, 3)


def test_duplicate_rate_without_repeats_is_zero(spark):
    airports = spark.createDataFrame([("a", "X"), ("b", "Y"), ("c", None)], "id string, local_code string")
    row = duplicate_code_rate(airports).first()
    assert (row["repeated_codes"], row["rows"], row["total"], row["pct"]) == (0, 0, 2, 0.0)
    empty = spark.createDataFrame([], "id string, local_code string")
    row = duplicate_code_rate(empty).first()
    assert (row["rows"], row["total"], row["pct"]) == (0, 0, None)


def test_presence_counts_null_identity_parts(spark):
    airports = spark.createDataFrame(
        [("a", None, "S", "L1"), ("a", None, "S", "L2"), ("b", "C", None, None)],
        "id string, city string, state_code string, local_code string")
    row = code_presence_rate(airports).first()
    assert (row["with_code"], row["total"]) == (1, 3)


def test_completeness_counts_nan_and_empty_text_as_present(spark):
    df = spark.createDataFrame([(math.nan, ""), (None, None), (1.0, "x")], "a double, b string")
    got = {r[0]: (r[1], round(r[2], 4)) for r in profile.completeness(df).collect()}
    assert got == {"a": (1, 66.6667), "b": (1, 66.6667)}
    empty = spark.createDataFrame([], "a double")
    assert profile.completeness(empty).first()["present_pct"] is None


def test_null_counts_reject_unknown_columns(spark):
    df = spark.createDataFrame([(1,)], "a int")
    try:
        profile.null_counts(df, ["a", "missing"])
    except ValueError:
        pass
    else:
        raise AssertionError("an unknown column must be an error")


def test_droppable_columns(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, None, "x"), (3, 5, "x")],
                               "a int, b int, c string")
    got = {(r[0], r[1]): (round(r[2], 4), r[3]) for r in profile.droppable_columns(df).collect()}
    assert got == {("b", "mostly_null"): (0.3333, 1), ("b", "constant"): (0.3333, 1),
                   ("c", "constant"): (1.0, 1)}


def test_top_values_ties_and_nulls(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("a",), ("b",), (None,), ("c",)], "v string")
    got = [tuple(r) for r in profile.top_values(df, "v", 3).collect()]
    assert got == [(1, "a", 2, 7), (2, "b", 2, 7), (3, None, 2, 7)]


def test_city_counted_once_or_per_row(spark):
    # Made-up city for the test: 100 people repeated on three race rows.
    rows = [("C", "S", "SC", "r1", 100), ("C", "S", "SC", "r2", 100), ("C", "S", "SC", "r3", 100)]
    cities = spark.createDataFrame(rows, "city string, state string, state_code string, race string, "
                                         "total_population int")
    cities = cities.select("*", *[F.lit(None).cast("int").alias(c) for c in STATE_MEASURES
                                  if c != "total_population"])
    assert build_state_dim(cities).first()["pop_total"] == 100
    assert build_state_dim(cities, grain=None).first()["pop_total"] == 300
    assert build_state_dim(cities).first()["pop_male"] is None


def test_rollup_of_nothing_is_empty(spark):
    empty = spark.createDataFrame([], "g string, x int")
    assert rollup_at_grain(empty, ["g"], {"x": "x_sum"}).count() == 0


def test_placeholders_skip_null_and_are_idempotent(spark):
    dim = spark.createDataFrame([(1, "one")], "id int, name string")
    fact = ints(spark, [1, 148, 148, None], "code")
    once = add_placeholder_members(dim, "id", fact, "code", placeholder_label)
    assert sorted(tuple(r) for r in once.collect()) == [(1, "one"), (148, "Nonexistent 148")]
    twice = add_placeholder_members(once, "id", fact, "code", placeholder_label)
    assert sorted(twice.collect()) == sorted(once.collect())


def test_unpivot_and_derive(spark):
    from starforge.operators.columns import derive_columns

    df = spark.createDataFrame([("c1", 1.0, 2.0)], "city string, a double, b double")
    long = profile.unpivot_columns(df, ["a", "b"], "measure", "value")
    assert sorted(tuple(r) for r in long.collect()) == [("c1", "a", 1.0), ("c1", "b", 2.0)]
    derived = derive_columns(df, {"a": F.col("a") * 10, "c": F.lit(1)})
    assert derived.columns == ["city", "a", "b", "c"] and derived.first()["a"] == 10.0


def test_quarantine_rows_list_each_broken_rule(spark):
    from datetime import date

    from starforge.plans.stays import quarantine_rows

    rows = [(1, None, None, 30), (2, date(2016, 1, 5), date(2016, 1, 1), 130),
            (3, date(2016, 1, 5), date(2016, 1, 9), 40)]
    fact = spark.createDataFrame(rows, "i94_id int, arrive_date date, depart_date date, "
                                       "pers_age int")
    got = sorted(tuple(r) for r in quarantine_rows(fact).collect())
    assert got == [(1, "arrive_date_missing"), (2, "age_out_of_range"),
                   (2, "departs_before_arrival")]
