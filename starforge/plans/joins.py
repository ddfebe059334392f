"""Dimension attributes on fact rows, and the keyed lookups that make such joins safe.

Every lookup is reduced to one row per join key first, so a join can never
multiply fact rows. Spark broadcasts a lookup whose measured size is small;
otherwise the join shuffles and adaptive execution splits skewed keys (one port
or country may hold a large share of all rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions import percentage
from starforge.operators.dimensional import first_per_key
from starforge.plans.trends import state_by_code
from starforge.plans.warehouse import (
    DIM_AIRPORTS_SQL,
    DIM_COUNTRIES_SQL,
    DIM_STATE_RACE_COUNTS_SQL,
    DIM_STATES_SQL,
    FACT_ARRIVALS_SQL,
    Warehouse,
    build_race_counts,
    build_state_dim,
    shape_airports,
)
from starforge.sources import RawInputs

STAR_COLUMNS = ["i94_id", "arrive_date", "depart_date", "pers_country_birth",
                "pers_country_resid", "arrive_to_state", "arrive_by", "arrive_port"]


def airports_by_code(airports: DataFrame) -> DataFrame:
    """One airport per non-null local code: the smallest id, its attributes, and the row count."""
    return first_per_key(airports, "local_code", "id", ["name", "city", "state_code"],
                         count_as="airports").select(
        "local_code", "id", "name", "city", "state_code", "airports")


def attach_dimensions(fact: DataFrame, countries: DataFrame, states: DataFrame,
                      airports: DataFrame) -> DataFrame:
    """One output row per fact row with weekday, country, state and airport attributes.

    Weekday is a function of the date that the date dimension also applies, so it
    is computed in place rather than joined.
    """
    names = countries.select("id", "name")
    out = fact.select(
        *STAR_COLUMNS,
        F.dayofweek("arrive_date").alias("arrive_weekday"),
        F.dayofweek("depart_date").alias("depart_weekday"))
    out = out.join(names.withColumnsRenamed(
        {"id": "pers_country_birth", "name": "birth_country"}), "pers_country_birth", "left")
    out = out.join(names.withColumnsRenamed(
        {"id": "pers_country_resid", "name": "resid_country"}), "pers_country_resid", "left")
    out = out.join(state_by_code(states).withColumnsRenamed(
        {"state_code": "arrive_to_state", "state": "dest_state", "pop_total": "dest_pop_total"}),
        "arrive_to_state", "left")
    out = out.join(airports_by_code(airports).select(
        F.col("local_code").alias("arrive_port"), F.col("id").alias("_airport")), "arrive_port", "left")
    return out.select(
        "i94_id", "arrive_weekday", "depart_weekday", "birth_country", "resid_country",
        "dest_state", "dest_pop_total",
        F.when(F.col("arrive_by") == F.lit("Air"), F.col("_airport")).alias("airport_id"))


def race_shares(races: DataFrame, states: DataFrame) -> DataFrame:
    pops = states.select("state", "state_code", "pop_total")
    joined = races.join(pops, ["state", "state_code"], "left")
    return joined.select("state", "state_code", "race", "race_count", "pop_total",
                         percentage("race_count", "pop_total").alias("share_pct"))


# Queries over a folder of raw inputs -------------------------------------------------------

def star_join(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return attach_dimensions(wh.fact_of(*STAR_COLUMNS), wh.countries, wh.states, wh.airports)


def state_race_share(spark: SparkSession, folder: str) -> DataFrame:
    cities = RawInputs(spark, folder).cities
    return race_shares(build_race_counts(cities), build_state_dim(cities))


def airport_by_local_code(spark: SparkSession, folder: str) -> DataFrame:
    return airports_by_code(shape_airports(RawInputs(spark, folder).airports))


# Expected results as DuckDB SQL over the raw tables, used by the tests ------------------

AIRPORT_BY_LOCAL_CODE_SQL = f"""
WITH a AS ({DIM_AIRPORTS_SQL}),
m AS (SELECT local_code, min(id) AS id, count(*) AS airports FROM a
      WHERE local_code IS NOT NULL GROUP BY local_code)
SELECT m.local_code, m.id, a.name, a.city, a.state_code, m.airports
FROM m JOIN a ON a.id = m.id AND a.local_code = m.local_code
"""

STATE_RACE_SHARE_SQL = f"""
WITH r AS ({DIM_STATE_RACE_COUNTS_SQL}), s AS ({DIM_STATES_SQL})
SELECT r.state, r.state_code, r.race, r.race_count, s.pop_total,
       100 * r.race_count / nullif(s.pop_total, 0) AS share_pct
FROM r LEFT JOIN s ON r.state = s.state AND r.state_code = s.state_code
"""

STAR_JOIN_SQL = f"""
WITH fact AS ({FACT_ARRIVALS_SQL}), countries AS ({DIM_COUNTRIES_SQL}),
states AS ({DIM_STATES_SQL}), airports AS ({DIM_AIRPORTS_SQL}),
s AS (SELECT state_code, min(state) AS state FROM states GROUP BY state_code),
s2 AS (SELECT s.state_code, s.state, states.pop_total FROM s JOIN states
       ON s.state_code = states.state_code AND s.state = states.state),
ap AS (SELECT local_code, min(id) AS id FROM airports WHERE local_code IS NOT NULL
       GROUP BY local_code)
SELECT fact.i94_id,
       CAST(dayofweek(fact.arrive_date) + 1 AS INTEGER) AS arrive_weekday,
       CAST(dayofweek(fact.depart_date) + 1 AS INTEGER) AS depart_weekday,
       b.name AS birth_country, r.name AS resid_country,
       s2.state AS dest_state, s2.pop_total AS dest_pop_total,
       CASE WHEN fact.arrive_by = 'Air' THEN ap.id END AS airport_id
FROM fact
LEFT JOIN countries b ON b.id = fact.pers_country_birth
LEFT JOIN countries r ON r.id = fact.pers_country_resid
LEFT JOIN s2 ON s2.state_code = fact.arrive_to_state
LEFT JOIN ap ON ap.local_code = fact.arrive_port
"""
