"""The contract check and the schema listing against DuckDB readings of the same tables."""

from __future__ import annotations

from sql_results import duck
from starforge.plans import audits, profiling
from starforge.plans.warehouse import (
    DIM_AIRPORTS_SQL,
    DIM_COUNTRIES_SQL,
    DIM_DATE_SQL,
    DIM_STATE_RACE_COUNTS_SQL,
    DIM_STATES_SQL,
    FACT_ARRIVALS_SQL,
    Warehouse,
)


def scalar(folder, sql):
    return duck(folder).sql(sql).fetchall()[0][0]


def test_contract_report(spark, sf001):
    got = {r["check"]: (r["violations"], r["passed"])
           for r in audits.check_contract(spark, sf001).collect()}
    n_types = sum(len(cols) for cols in audits.TABLE_TYPES.values())
    assert sum(1 for c in got if c.startswith("type:")) == n_types
    assert all(v == (0, True) for c, v in got.items() if c.startswith("type:"))
    assert len(got) == n_types + 6 + 8 + 7
    refs = {
        "ref:i94data.arrive_to_state": f"""
            WITH f AS ({FACT_ARRIVALS_SQL}), s AS ({DIM_STATES_SQL})
            SELECT count(DISTINCT arrive_to_state) FROM f WHERE arrive_to_state IS NOT NULL
            AND arrive_to_state NOT IN (SELECT state_code FROM s WHERE state_code IS NOT NULL)""",
        "ref:airports.state_code": f"""
            WITH a AS ({DIM_AIRPORTS_SQL}), s AS ({DIM_STATES_SQL})
            SELECT count(DISTINCT state_code) FROM a WHERE state_code IS NOT NULL
            AND state_code NOT IN (SELECT state_code FROM s WHERE state_code IS NOT NULL)""",
        "ref:i94data.depart_date": f"""
            WITH f AS ({FACT_ARRIVALS_SQL}), d AS ({DIM_DATE_SQL})
            SELECT count(DISTINCT depart_date) FROM f WHERE depart_date IS NOT NULL
            AND depart_date NOT IN (SELECT date FROM d)""",
        "ref:state_race_counts.state_code": f"""
            WITH r AS ({DIM_STATE_RACE_COUNTS_SQL}), s AS ({DIM_STATES_SQL})
            SELECT count(DISTINCT state_code) FROM r WHERE state_code IS NOT NULL
            AND state_code NOT IN (SELECT state_code FROM s WHERE state_code IS NOT NULL)""",
        "ref:i94data.pers_country_resid": f"""
            WITH f AS ({FACT_ARRIVALS_SQL}), c AS ({DIM_COUNTRIES_SQL})
            SELECT count(DISTINCT pers_country_resid) FROM f WHERE pers_country_resid IS NOT NULL
            AND pers_country_resid NOT IN (SELECT id FROM c)""",
        "not_null:i94data.arrive_date": f"""
            SELECT count(*) FROM ({FACT_ARRIVALS_SQL}) WHERE arrive_date IS NULL""",
        "unique:states": f"""
            SELECT count(*) FROM (SELECT state_code FROM ({DIM_STATES_SQL})
            GROUP BY state_code HAVING count(*) > 1)""",
        "unique:airports": f"""
            SELECT count(*) FROM (SELECT id FROM ({DIM_AIRPORTS_SQL})
            GROUP BY id HAVING count(*) > 1)""",
    }
    for check, sql in refs.items():
        expected = scalar(sf001, sql)
        assert got[check] == (expected, expected == 0), check


def test_contract_sees_a_wrong_type(spark, sf0001):
    tables = dict(Warehouse(spark, sf0001).tables())
    tables["states"] = tables["states"].withColumn("pop_total", tables["states"]["pop_total"].cast("int"))
    got = {r["check"]: r["violations"] for r in audits.contract_checks(tables).collect()}
    assert got["type:states.pop_total"] == 1
    assert got["type:states.pop_male"] == 0


def test_schema_lists_stored_columns(spark, sf001):
    rows = profiling.profile_schema(spark, sf001).collect()
    arrivals = [(r["position"], r["column"], r["type"]) for r in rows
                if r["table"] == "arrival_records"]
    assert arrivals[:3] == [(1, "cicid", "double"), (2, "i94yr", "double"), (3, "i94mon", "double")]
    assert len(arrivals) == 28
    by_table = {(r["table"], r["column"]): r["type"] for r in rows}
    assert by_table[("country_codes", "id")] == "bigint"
    assert by_table[("city_demographics", "male_population")] == "int"
    assert by_table[("state_temperatures", "AverageTemperature")] == "double"
    assert {t for t, _ in by_table} == {"arrival_records", "country_codes", "label_files",
                                        "city_demographics", "airport_codes",
                                        "state_temperatures"}
