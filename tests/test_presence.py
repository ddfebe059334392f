"""Daily presence (a two-level prefix sum) against counting every day directly."""

from __future__ import annotations

from datetime import date, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starforge.plans.stays import daily_presence

BASE = date(2014, 12, 20)
stay = st.tuples(st.one_of(st.none(), st.integers(0, 40)),
                 st.one_of(st.none(), st.integers(-5, 60)))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(stay, min_size=1, max_size=15))
def test_presence_matches_day_by_day_counts(spark, stays):
    # Made-up stays for the test: arrival offsets from a day near a year end, and lengths.
    rows = []
    for a, length in stays:
        arrive = None if a is None else BASE + timedelta(days=a)
        depart = None if (arrive is None or length is None) else arrive + timedelta(days=length)
        rows.append((arrive, depart))
    fact = spark.createDataFrame(rows, "arrive_date date, depart_date date")
    got = {r["day"]: tuple(r)[1:] for r in daily_presence(fact).collect()}
    arrivals = [a for a, _ in rows if a is not None]
    if not arrivals:
        assert got == {}
        return
    day, expected = min(arrivals), {}
    while day <= max(arrivals):
        known = [(a, d) for a, d in rows if a is not None]
        expected[day] = (
            sum(a == day for a, _ in known),
            sum(d == day for _, d in known),
            sum(a <= day and d is not None and day < d for a, d in known),
            sum(a <= day and d is None for a, d in known),
        )
        day += timedelta(days=1)
    assert got == expected
