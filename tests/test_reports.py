"""Join discovery, delivery drift, survival of stays and port resolution on small made-up tables."""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal

from starforge.plans import airports, deliveries, discovery, stays
from starforge.sources import RAW_SCHEMAS


def test_overlaps_compare_numbers_by_value_and_text_exactly(spark):
    nan = float("nan")
    left = spark.createDataFrame([(101.0, "a", "101"), (0.5, "B", None), (nan, "a", "x"), (-0.0, " b", None)],
                                 "num double, name string, code string")
    right = spark.createDataFrame([(101, "a", 2.0), (0, "b", nan), (7, "a", None)], "id bigint, name string, share double")
    found = {tuple(r)[:4]: tuple(r)[4:] for r in discovery.column_overlaps({"l": left, "r": right}).collect()}
    assert found == {("l", "num", "r", "id"): (3, 2, 2 / 3), ("r", "id", "l", "num"): (3, 2, 2 / 3),
                     ("l", "name", "r", "name"): (3, 1, 1 / 3), ("r", "name", "l", "name"): (2, 1, 1 / 2)}


def test_overlaps_of_more_columns_than_one_mask_holds(spark):
    wide = spark.createDataFrame([tuple(range(70))], ", ".join(f"c{k} int" for k in range(70)))
    narrow = spark.createDataFrame([(69,), (3,)], "k int")
    found = {(r.left_column, r.right_column) for r in discovery.column_overlaps({"w": wide, "n": narrow}).collect()}
    assert found == {("c69", "k"), ("k", "c69"), ("c3", "k"), ("k", "c3")}


def test_join_discovery_plan_does_not_grow_with_pairs(spark, sf0001):
    """One shuffle finds the holders of every value, and no table is joined with another."""
    plan = discovery.discover_join_columns(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("hashpartitioning(value") == 1


def test_join_discovery_makes_keys_once_and_unpacks_columns_after_counting(spark):
    """The work for a value does not grow with the table's columns, and columns are listed for counts, not for values."""
    def plan(columns):
        one = spark.createDataFrame([(1.5,) * columns], ", ".join(f"c{k} double" for k in range(columns)))
        return discovery.column_overlaps({"l": one, "r": one})._jdf.queryExecution().optimizedPlan().toString()

    assert plan(3).count("FLOOR(") == plan(9).count("FLOOR(")
    assert not [line for line in plan(3).splitlines() if "Filter" in line and "array_compact" in line]


def test_overlaps_of_odd_values_and_all_number_types(spark):
    nan, inf, big = float("nan"), float("inf"), float(1 << 62)
    left = spark.createDataFrame(
        [(0.1, 0.1, "", Decimal("1.50"), Decimal(7), 7), (nan, nan, None, None, None, None), (-inf, big, "0", Decimal("0.50"), Decimal(10**30), 0),
         (-0.0, -0.0, "0.5", Decimal("1.00"), Decimal(7), 1 << 62)],
        "f float, d double, t string, m decimal(10,2), w decimal(38,0), i bigint")
    right = spark.createDataFrame([(0.1, "", 7), (big, "0.5", 0), (-inf, "n", None), (1.5, None, 0)], "d double, t string, i int")
    found = {(r.left_column, r.right_column): (r.left_values, r.shared)
             for r in discovery.column_overlaps({"l": left, "r": right}).collect() if r.left_table == "l"}
    assert found == {("f", "d"): (3, 2), ("f", "i"): (3, 1), ("d", "d"): (3, 2), ("d", "i"): (3, 1), ("t", "t"): (3, 2),
                     ("w", "i"): (2, 1), ("i", "i"): (3, 2)}
    empty = spark.createDataFrame([], right.schema)
    assert discovery.column_overlaps({"l": left, "r": empty}).isEmpty()


def test_survival_equals_a_plain_loop(spark):
    rng, start, end = random.Random(2), date(2016, 12, 1), date(2017, 1, 1)
    rows = [(start + timedelta(rng.randint(0, 40)) if rng.random() < 0.95 else None, rng.choice("xy")) for _ in range(400)]
    rows = [(a, None if a is None or rng.random() < 0.3 else a + timedelta(rng.randint(-2, 30)), v) for a, v in rows]
    want = {}
    for visa in "xy":
        seen = [((d - a).days, True) if d and d <= end else ((end - a).days, False)
                for a, d, v in rows if v == visa and a and a <= end and not (d and d < a)]
        left = 1.0
        for day in sorted({n for n, known in seen if known}):
            risk, gone = sum(n >= day for n, _ in seen), sum(known and n == day for n, known in seen)
            left *= 1 - gone / risk
            want[visa, day] = (risk, gone, round(left, 12))
    fact = spark.createDataFrame(rows, "arrive_date date, depart_date date, visa string")
    found = {(r.visa, r.day): (r.at_risk, r.ended, round(r.remaining, 12)) for r in stays.survival_curve(fact, end).collect()}
    assert found == want


def test_drift_of_three_deliveries(spark):
    """The second delivery in time order is the first one again; the third has nothing in common with it."""
    names = RAW_SCHEMAS["arrival_records"].names
    mixes = {(2015, 12): ["F", "F", "M", None], (2016, 1): ["M", "F", None, "F"], (2016, 3): ["X", "Y"]}
    given = [{"cicid": float(k + 100 * m), "i94yr": float(y), "i94mon": float(m), "gender": g}
             for (y, m), own in mixes.items() for k, g in enumerate(own)]
    rows = spark.createDataFrame([tuple(r.get(n) for n in names) for r in [*given, given[0]]], RAW_SCHEMAS["arrival_records"])
    found = {(r.year, r.month): tuple(r)[3:] for r in deliveries.delivery_drift(deliveries.value_counts(rows, ["gender"])).collect()}
    assert found == {(2015, 12): (25.0, 2, None), (2016, 1): (25.0, 0, 0.0), (2016, 3): (0.0, 2, 1.0)}


def test_ports_choose_by_evidence_then_type_then_id(spark):
    places = spark.createDataFrame([
        ("A1", "small_airport", "AAA"), ("A2", "large_airport", "AAA"), ("A3", "closed", "XXX"), ("A4", "heliport", None),
        ("B2", "medium_airport", "BBB"), ("B1", "medium_airport", "BBB"), ("C1", "closed", "CCC"), ("C2", None, "CCC"),
        ("D1", "large_airport", None)], "id string, type string, local_code string")
    matched = spark.createDataFrame([("AAA", "A1"), ("AAA", "A4"), ("DDD", "D1"), ("DDD", "A3"), ("ZZZ", "A3")], "code string, id string")
    traffic = spark.createDataFrame([("AAA", 5), ("BBB", 4), ("CCC", 3), ("DDD", 2), ("EEE", 1)], "arrive_port string, arrivals bigint")
    found = {r.arrive_port: tuple(r)[1:] for r in airports.resolve_ports(traffic, places, matched).collect()}
    assert found == {"AAA": (5, 3, "A1", "both"), "BBB": (4, 2, "B1", "code"), "CCC": (3, 2, "C2", "code"),
                     "DDD": (2, 2, "D1", "city"), "EEE": (1, 0, None, None)}
