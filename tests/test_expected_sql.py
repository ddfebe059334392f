"""Every query that has expected-result SQL beside it returns the same rows as DuckDB running
that SQL over the same raw tables, on the regular tables and on the odd ones
(nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import importlib

import pytest

from sql_results import assert_matches_sql

PLAN_MODULES = ["plans.warehouse", "plans.trends", "plans.audits", "plans.profiling",
                "plans.labels", "plans.airports", "plans.climate", "plans.stays", "plans.joins",
                "plans.dashboard", "plans.discovery", "plans.deliveries",
                "streaming.arrivals"]


def _pairs():
    out = []
    for name in PLAN_MODULES:
        try:
            mod = importlib.import_module(f"starforge.{name}")
        except ModuleNotFoundError:
            continue
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                query = getattr(mod, attr[:-4].lower(), None)
                if callable(query):
                    out.append(pytest.param(query, getattr(mod, attr), id=attr[:-4].lower()))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("query,sql", PAIRS)
def test_matches_expected_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", PAIRS)
def test_matches_expected_sql_on_odd_rows(spark, odd, query, sql):
    assert_matches_sql(query(spark, odd), odd, sql)
