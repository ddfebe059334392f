"""Profiles of the raw inputs and the fact: completeness, frequent values, bounds, schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators import profile
from starforge.plans.warehouse import (
    FACT_ARRIVALS_SQL,
    STAGE_CITIES_SQL,
    Warehouse,
    shape_cities,
)
from starforge.sources import RAW_SCHEMAS, RawInputs, read_parquet, table_path

# Columns whose null counts the arrival profile reports together.
ARRIVAL_NULL_COLUMNS = ["i94cit", "arrdate", "i94addr", "depdate", "gender", "airline"]
CITY_MEASURES = ["age_median", "pop_male", "pop_female", "pop_total", "pop_veteran",
                 "pop_foreign_born", "avg_household_size", "race_count"]
TOP_VALUES_COLUMN = "i94port"


def measures_long(cities: DataFrame) -> DataFrame:
    """One row per city row and measure, with the measure's value as a double."""
    typed = cities.select("city", "state", "race",
                          *[F.col(m).cast("double").alias(m) for m in CITY_MEASURES])
    return typed.unpivot(["city", "state", "race"], CITY_MEASURES, "measure", "value")


def profile_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return profile.completeness(RawInputs(spark, folder).arrivals)


def profile_top_values(spark: SparkSession, folder: str, column: str = TOP_VALUES_COLUMN,
                       k: int = 10) -> DataFrame:
    return profile.top_values(RawInputs(spark, folder).arrivals, column, k)


def profile_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.null_counts(RawInputs(spark, folder).arrivals, ARRIVAL_NULL_COLUMNS)


def profile_droppable_columns(spark: SparkSession, folder: str,
                              min_present: float = 0.5) -> DataFrame:
    return profile.droppable_columns(RawInputs(spark, folder).arrivals, min_present)


def profile_date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    fact = Warehouse(spark, folder).fact_of("arrive_date", "depart_date")
    return profile.date_bounds(fact, ["arrive_date", "depart_date"])


def profile_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Names and types as stored in each raw table's Parquet footer."""
    tables = {name: read_parquet(spark, table_path(folder, name)) for name in RAW_SCHEMAS}
    return spark.createDataFrame(profile.schema_rows(tables),
                                 "table string, position int, column string, type string")


def city_measures_long(spark: SparkSession, folder: str) -> DataFrame:
    return measures_long(shape_cities(RawInputs(spark, folder).cities))


# Expected results as DuckDB SQL over the raw tables, used by the tests ------------------

PROFILE_NULL_COUNTS_SQL = """
SELECT * FROM (
  SELECT 'i94cit' AS "column", count(*) FILTER (WHERE i94cit IS NULL) AS nulls FROM arrival_records
  UNION ALL SELECT 'arrdate', count(*) FILTER (WHERE arrdate IS NULL) FROM arrival_records
  UNION ALL SELECT 'i94addr', count(*) FILTER (WHERE i94addr IS NULL) FROM arrival_records
  UNION ALL SELECT 'depdate', count(*) FILTER (WHERE depdate IS NULL) FROM arrival_records
  UNION ALL SELECT 'gender', count(*) FILTER (WHERE gender IS NULL) FROM arrival_records
  UNION ALL SELECT 'airline', count(*) FILTER (WHERE airline IS NULL) FROM arrival_records)
"""

PROFILE_TOP_VALUES_SQL = """
WITH c AS (SELECT i94port AS value, count(*) AS count FROM arrival_records GROUP BY ALL),
r AS (SELECT CAST(row_number() OVER (ORDER BY count DESC, value ASC NULLS LAST) AS INTEGER)
             AS position, value, count FROM c)
SELECT position, value, count, (SELECT count(*) FROM arrival_records) AS total
FROM r WHERE position <= 10
"""

PROFILE_DATE_BOUNDS_SQL = f"""
WITH fact AS ({FACT_ARRIVALS_SQL})
SELECT 'arrive_date' AS "column", min(arrive_date) AS first, max(arrive_date) AS last,
       count(*) FILTER (WHERE arrive_date IS NULL) AS nulls FROM fact
UNION ALL
SELECT 'depart_date', min(depart_date), max(depart_date),
       count(*) FILTER (WHERE depart_date IS NULL) FROM fact
"""

CITY_MEASURES_LONG_SQL = f"""
WITH c AS ({STAGE_CITIES_SQL})
SELECT city, state, race, measure, value FROM (
  SELECT city, state, race, 'age_median' AS measure, CAST(age_median AS DOUBLE) AS value FROM c
  UNION ALL SELECT city, state, race, 'pop_male', pop_male FROM c
  UNION ALL SELECT city, state, race, 'pop_female', pop_female FROM c
  UNION ALL SELECT city, state, race, 'pop_total', pop_total FROM c
  UNION ALL SELECT city, state, race, 'pop_veteran', pop_veteran FROM c
  UNION ALL SELECT city, state, race, 'pop_foreign_born', pop_foreign_born FROM c
  UNION ALL SELECT city, state, race, 'avg_household_size', avg_household_size FROM c
  UNION ALL SELECT city, state, race, 'race_count', race_count FROM c)
"""

_ARRIVAL_COLUMNS = [f.name for f in RAW_SCHEMAS["arrival_records"].fields]

PROFILE_COMPLETENESS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count(*) FILTER (WHERE "{c}" IS NULL) AS nulls,
       100 * (count(*) - count(*) FILTER (WHERE "{c}" IS NULL)) / nullif(count(*), 0)
         AS present_pct FROM arrival_records""" for c in _ARRIVAL_COLUMNS)

PROFILE_DROPPABLE_COLUMNS_SQL = "WITH s AS (" + " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count("{c}") / count(*) AS present_share,
       count(DISTINCT "{c}") AS distinct_values FROM arrival_records""" for c in _ARRIVAL_COLUMNS
) + """)
SELECT "column", 'mostly_null' AS reason, present_share, distinct_values FROM s
WHERE present_share < 0.5
UNION ALL
SELECT "column", 'constant', present_share, distinct_values FROM s WHERE distinct_values <= 1
"""
