"""Approximate queries against exact answers computed by DuckDB from the same tables."""

from __future__ import annotations

import math

from sql_results import duck
from starforge.plans import approx, stays
from starforge.plans.warehouse import FACT_ARRIVALS_SQL


def exact(folder, sql):
    return duck(folder).sql(sql).fetchall()


def test_distinct_travelers_within_five_percent(spark, sf001):
    truth = {(y, m): n for y, m, n in exact(sf001, f"""
        SELECT arrive_year, arrive_month, count(DISTINCT admission_number)
        FROM ({FACT_ARRIVALS_SQL}) GROUP BY ALL""")}
    got = {(r[0], r[1]): r[2] for r in approx.distinct_travelers_approx(spark, sf001).collect()}
    assert set(got) == set(truth)
    for key, n in truth.items():
        assert abs(got[key] - n) <= 0.05 * n


def test_heavy_hitters_bounds(spark, sf001):
    truth = {(y, m, p): s for y, m, p, s in exact(sf001, f"""
        WITH f AS ({FACT_ARRIVALS_SQL}),
        c AS (SELECT arrive_year, arrive_month, arrive_port, count(*) AS n FROM f
              GROUP BY arrive_year, arrive_month, arrive_port)
        SELECT arrive_year, arrive_month, arrive_port,
               n / sum(n) OVER (PARTITION BY arrive_year, arrive_month) FROM c""")}
    got = {(r[0], r[1], r[2]): r[3] for r in approx.port_heavy_hitters_approx(spark, sf001).collect()}
    for key, share in truth.items():
        if share >= 0.01:
            assert key in got
        if share < 0.005:
            assert key not in got
    for key, est in got.items():
        assert abs(est - truth[key]) <= 0.0025


def test_stratified_sample(spark, sf001):
    rows = approx.arrivals_stratified_sample(spark, sf001, 0.05, 3).collect()
    again = approx.arrivals_stratified_sample(spark, sf001, 0.05, 3).collect()
    assert sorted(rows) == sorted(again)
    ids = [r[0] for r in rows]
    assert len(ids) == len(set(ids))
    months = exact(sf001, f"SELECT arrive_year, arrive_month, count(*) FROM ({FACT_ARRIVALS_SQL}) "
                          "GROUP BY ALL")
    per_month = {}
    for r in rows:
        per_month[(r[1], r[2])] = per_month.get((r[1], r[2]), 0) + 1
    f = 0.05
    for y, m, n in months:
        k = per_month.get((y, m), 0)
        assert abs(k - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    other = approx.arrivals_stratified_sample(spark, sf001, 0.05, 4).collect()
    assert sorted(other) != sorted(rows)


def test_stay_quantiles_rank_error(spark, sf001):
    stays_by_visa = {}
    for visa, s in exact(sf001, f"""
            SELECT visa, CAST(depart_date - arrive_date AS INTEGER) FROM ({FACT_ARRIVALS_SQL})
            WHERE arrive_date IS NOT NULL AND depart_date IS NOT NULL"""):
        stays_by_visa.setdefault(visa, []).append(s)
    got = stays.stay_length_quantiles_approx(spark, sf001).collect()
    assert {r[0] for r in got} == set(stays_by_visa)
    for r in got:
        values = stays_by_visa[r[0]]
        n = len(values)
        for q, v in zip((0.5, 0.9, 0.99), r[1:]):
            assert sum(x <= v for x in values) / n >= q - 0.01
            assert sum(x < v for x in values) / n <= q + 0.01
