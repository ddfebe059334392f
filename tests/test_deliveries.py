"""The profile that deliveries keep up to date, against exact counts of the same records."""

from __future__ import annotations

import math

import pytest

from starforge.operators.sketches import column_sketches, running_profile
from starforge.plans import deliveries, profiling
from starforge.session import new_run_folder
from starforge.sources import RawInputs

NAN = float("nan")


def check_median(values, found):
    """At least 49 % of the values are at most `found` and at most 51 % are below it; NaN is the largest."""
    rank = lambda x: math.inf if math.isnan(x) else x
    at_most, below = (sum(rank(v) <= rank(found) for v in values), sum(rank(v) < rank(found) for v in values))
    assert at_most >= 0.49 * len(values) and below <= 0.51 * len(values), found


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_profiles_after_each_delivery(spark, request, folder):
    folder = request.getfixturevalue(folder)
    arrivals = RawInputs(spark, folder).arrivals
    found = deliveries.profile_deliveries(spark, folder).collect()
    rows = sorted((r.asDict() for r in arrivals.collect()), key=lambda r: (r["i94yr"], r["i94mon"]))
    months = sorted({(int(r["i94yr"]), int(r["i94mon"])) for r in rows})
    assert len(found) == len(months) * len(arrivals.columns)
    numbers = {name for name, kind in arrivals.dtypes if kind != "string"}
    for r in found:
        if (r.year, r.month) not in (months[0], months[len(months) // 2], months[-1]):
            continue
        so_far = [x[r.column] for x in rows if (x["i94yr"], x["i94mon"]) <= (r.year, r.month)]
        values = [v for v in so_far if v is not None]
        assert (r.rows, r.nulls) == (len(so_far), len(so_far) - len(values))
        distinct = len({"nan" if v != v else v for v in values})
        assert abs(r.distinct_est - distinct) <= 0.05 * distinct
        if r.column in numbers and values:
            check_median(values, r.median_est)
        else:
            assert r.median_est is None
    last = {r.column: r.nulls for r in found if (r.year, r.month) == months[-1]}
    assert last == {r.column: r.nulls for r in profiling.profile_completeness(spark, folder).collect()}


def test_a_delivery_loaded_again_counts_once_and_reads_no_other(spark, sf0001):
    arrivals, store = RawInputs(spark, sf0001).arrivals.where("i94yr = 2015"), new_run_folder(spark, "profiles-test")
    deliveries.add_to_profile(arrivals.where("i94mon <= 3"), store)
    exact = lambda: sorted(r[:5] for r in deliveries.read_profile(spark, store).collect())
    first = exact()
    deliveries.add_to_profile(arrivals.where("i94mon = 2"), store)
    assert exact() == first


def test_missing_values_and_nan(spark):
    rows = [(1, None, None, 5), (2, NAN, "", 5), (3, 1.0, "a", None), (4, 2.0, "A", 7), (5, NAN, "a ", 7), (6, NAN, None, 7)]
    table = spark.createDataFrame(rows, "step int, x double, t string, n int")
    found = {(r.step, r.column): r for r in running_profile(column_sketches(table, "step"), ["step"]).collect()}
    assert found[1, "x"][2:] == (1, 1, 0.0, None) and found[1, "t"][2:] == (1, 1, 0.0, None)
    for step in range(2, 7):
        check_median([r[1] for r in rows[:step] if r[1] is not None], found[step, "x"].median_est)
        check_median([r[3] for r in rows[:step] if r[3] is not None], found[step, "n"].median_est)
    assert (found[6, "x"].distinct_est, found[6, "t"].distinct_est, found[6, "n"].nulls) == (3, 4, 1)
    assert running_profile(column_sketches(table.limit(0), "step"), ["step"]).count() == 0
