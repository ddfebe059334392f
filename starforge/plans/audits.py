"""Audits of the raw inputs and the built tables: keys, references, coverage, plausibility.

Each audit returns a small lazy DataFrame. Large inputs are reduced to
distinct keys or partial counts before any join, and Spark decides from their
sizes which of them to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions import day_span, epoch_days_to_date, percentage
from starforge.operators import quality
from starforge.operators.dimensional import with_scalars
from starforge.plans.warehouse import (
    DIM_AIRPORTS_SQL,
    FACT_ARRIVALS_SQL,
    STAGE_COUNTRIES_SQL,
    STAGE_TEMPERATURES_SQL,
    Warehouse,
    distinct_row_ids,
    shape_airports,
    shape_temperatures,
)
from starforge.session import staged
from starforge.sources import RAW_KEYS, RawInputs

# Departures after this day count as "in the future" unless a caller passes another
# day: the first day after the two delivered years.
DEFAULT_AS_OF = date(2017, 1, 1)
AIR_MODE = 1


def null_key_rows(tables: dict[str, DataFrame], keys: dict[str, Sequence[str]]) -> DataFrame:
    """Per table, the rows in which any natural-key column is null."""
    parts = []
    for name, df in tables.items():
        cols = keys[name]
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
        parts.append(df.agg(F.count_if(any_null).alias("null_rows")).select(
            F.lit(name).alias("table"), F.lit(",".join(cols)).alias("key_columns"), "null_rows"))
    return reduce(DataFrame.unionByName, parts)


def ordered_orphans(fact: DataFrame, fk: str, dim: DataFrame, pk: str) -> DataFrame:
    return (quality.missing_references(fact, fk, dim, pk, "rows")
            .orderBy(F.col("rows").desc(), F.col(fk).asc_nulls_last()))


def candidate_misses(ports: DataFrame, port_col: str, targets: DataFrame,
                     candidates: Sequence[str]) -> DataFrame:
    """For each candidate target column, how many distinct ports it fails to match."""
    distinct_ports = ports.select(F.col(port_col).alias("value")).where("value IS NOT NULL").distinct()
    values = (targets.unpivot([], list(candidates), "candidate", "value")
              .where("value IS NOT NULL").distinct())
    matched = (distinct_ports.join(values, "value")
               .groupBy("candidate").agg(F.count(F.lit(1)).alias("matched")))
    total = distinct_ports.agg(F.count(F.lit(1)).alias("ports"))
    names = total.select(F.explode(F.array(*[F.lit(c) for c in candidates])).alias("candidate"),
                         "ports")
    return (names.join(F.broadcast(matched), "candidate", "left")
            .select("candidate", "ports",
                    F.coalesce("matched", F.lit(0).cast("bigint")).alias("matched"))
            .withColumn("misses", F.col("ports") - F.col("matched")))


def unmatched_city_rate(airports: DataFrame, cities: DataFrame) -> DataFrame:
    pairs = (cities.select("city", "state_code").where("city IS NOT NULL AND state_code IS NOT NULL")
             .distinct().withColumn("_hit", F.lit(True)))
    joined = airports.join(pairs, ["city", "state_code"], "left")
    return joined.agg(
        F.count_if(F.col("local_code").isNotNull() & F.col("_hit").isNull()).alias("misses"),
        F.count(F.lit(1)).alias("total"),
    ).withColumn("pct", percentage("misses", "total"))


def duplicate_code_rate(airports: DataFrame, code: str = "local_code") -> DataFrame:
    per_code = (airports.where(F.col(code).isNotNull())
                .groupBy(code).agg(F.count(F.lit(1)).alias("n")))
    repeated = F.col("n") > 1
    return per_code.agg(
        F.count_if(repeated).alias("repeated_codes"),
        F.coalesce(F.sum(F.when(repeated, F.col("n")).otherwise(0)), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("total"),
    ).withColumn("pct", percentage("rows", "total"))


def duplicate_code_rows(airports: DataFrame, code: str = "local_code") -> DataFrame:
    repeated = quality.duplicate_keys(airports.where(F.col(code).isNotNull()), [code])
    return (airports.join(repeated.select(code), code, "left_semi")
            .select(*airports.columns).orderBy(code, "id"))


def code_presence_rate(airports: DataFrame, code: str = "local_code",
                       identity: Sequence[str] = ("id", "city", "state_code")) -> DataFrame:
    ident = F.struct(*[F.col(c) for c in identity])
    return airports.agg(
        F.count_distinct(F.when(F.col(code).isNotNull(), ident)).alias("with_code"),
        F.count(F.lit(1)).alias("total"),
    ).withColumn("pct", percentage("with_code", "total"))


def range_overlap(a: DataFrame, a_col: str, b: DataFrame, b_col: str,
                  names: tuple[str, str] = ("temp", "arrive")) -> DataFrame:
    """Bounds of two date columns, whether the ranges share a day and whether `a` covers `b`."""
    na, nb = names
    bounds_a = a.agg(F.min(a_col).alias(f"{na}_first"), F.max(a_col).alias(f"{na}_last"))
    bounds_b = b.agg(F.min(b_col).alias(f"{nb}_first"), F.max(b_col).alias(f"{nb}_last"))
    af, al, bf, bl = (F.col(f"{na}_first"), F.col(f"{na}_last"),
                      F.col(f"{nb}_first"), F.col(f"{nb}_last"))
    known = af.isNotNull() & al.isNotNull() & bf.isNotNull() & bl.isNotNull()
    return with_scalars(bounds_a, bounds_b).select(
        af, al, bf, bl,
        F.when(known, (af <= bl) & (bf <= al)).alias("overlaps"),
        F.when(known, (af <= bf) & (bl <= al)).alias("covers"))


# Declared column types of the six warehouse tables.
TABLE_TYPES: dict[str, list[tuple[str, str]]] = {
    "i94data": [
        ("i94_id", "int"), ("arrive_year", "int"), ("arrive_month", "int"),
        ("arrive_date", "date"), ("arrive_port", "string"), ("arrive_by", "string"),
        ("arrive_airline", "string"), ("arrive_flight", "string"), ("arrive_flag", "string"),
        ("arrive_to_state", "string"), ("depart_date", "date"), ("depart_flag", "string"),
        ("pers_country_birth", "int"), ("pers_country_resid", "int"), ("pers_age", "int"),
        ("pers_birth_year", "int"), ("pers_gender", "string"), ("visa", "string"),
        ("visa_issued", "string"), ("visa_type", "string"), ("allow_stay_until", "string"),
        ("match_flag", "string"), ("admission_number", "double"),
    ],
    "date": [("date", "date"), ("year", "int"), ("month", "int"), ("week", "int"),
             ("day", "int"), ("weekday", "int")],
    "countries": [("id", "int"), ("name", "string")],
    "states": [("state", "string"), ("state_code", "string"), ("pop_male", "bigint"),
               ("pop_female", "bigint"), ("pop_total", "bigint"), ("pop_veteran", "bigint"),
               ("pop_foreign_born", "bigint")],
    "state_race_counts": [("state", "string"), ("state_code", "string"), ("race", "string"),
                          ("race_count", "bigint")],
    "airports": [("id", "string"), ("type", "string"), ("name", "string"),
                 ("elevation_ft", "int"), ("city", "string"), ("gps_code", "string"),
                 ("local_code", "string"), ("state_code", "string"), ("lat", "float"),
                 ("long", "float")],
}
TABLE_KEYS: dict[str, list[str]] = {
    "i94data": ["i94_id"], "date": ["date"], "countries": ["id"], "states": ["state_code"],
    "state_race_counts": ["state_code", "race"], "airports": ["id"],
}
EXTRA_NOT_NULL: dict[str, list[str]] = {"i94data": ["arrive_date"]}
# (table, column, referenced table, referenced column)
TABLE_REFERENCES: list[tuple[str, str, str, str]] = [
    ("i94data", "arrive_date", "date", "date"),
    ("i94data", "depart_date", "date", "date"),
    ("i94data", "pers_country_birth", "countries", "id"),
    ("i94data", "pers_country_resid", "countries", "id"),
    ("i94data", "arrive_to_state", "states", "state_code"),
    ("airports", "state_code", "states", "state_code"),
    ("state_race_counts", "state_code", "states", "state_code"),
]


def distinct_values(df: DataFrame) -> DataFrame:
    """Distinct non-null values of every column of `df` as (column, value text), in one scan."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                for c in df.columns]))
    return df.select(pairs.alias("pair")).select("pair.*").where("value IS NOT NULL").distinct()


def contract_checks(tables: dict[str, DataFrame],
                    schemas: dict[str, DataFrame] | None = None,
                    fact_refs: DataFrame | None = None) -> DataFrame:
    """Types, keys, not-null columns and references of the six tables, one row per check.

    `schemas` may give the full tables for the type checks (their schemas only
    are read) while `tables` holds just the columns the data checks use;
    `fact_refs` may give the distinct values of the fact's referencing columns
    as rows (column, value), the value as text.
    """
    spark = next(iter(tables.values())).sparkSession
    typed = schemas or tables
    type_rows = []
    for table, columns in TABLE_TYPES.items():
        actual = {f.name: f.dataType.simpleString() for f in typed[table].schema.fields}
        for column, declared in columns:
            type_rows.append((f"type:{table}.{column}", 0 if actual.get(column) == declared else 1))
    checks = [spark.createDataFrame(type_rows, "check string, violations bigint")]
    for table, keys in TABLE_KEYS.items():
        checks.append(quality.unique_check(f"unique:{table}", tables[table], keys))
        for column in keys + EXTRA_NOT_NULL.get(table, []):
            checks.append(quality.not_null_check(f"not_null:{table}.{column}", tables[table],
                                                 [column]))
    for table, column, target, target_col in TABLE_REFERENCES:
        source = tables[table]
        if table == "i94data" and fact_refs is not None:
            kind = dict(TABLE_TYPES[table])[column]
            source = fact_refs.where(F.col("column") == column).select(F.col("value").cast(kind).alias(column))
        checks.append(quality.reference_check(f"ref:{table}.{column}", source, column,
                                              tables[target], target_col))
    return quality.report(checks)


# Queries over a folder of raw inputs -------------------------------------------------------

def check_unique_ids(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_keys(RawInputs(spark, folder).arrivals.select("cicid"), ["cicid"])


def check_not_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawInputs(spark, folder)
    return null_key_rows({name: raw.table(name) for name in RAW_KEYS}, RAW_KEYS)


def orphan_birth_countries(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return ordered_orphans(wh.fact_of("pers_country_birth"), "pers_country_birth",
                           wh.stage_countries, "id")


def orphan_residence_countries(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return ordered_orphans(wh.fact_of("pers_country_resid"), "pers_country_resid",
                           wh.stage_countries, "id")


def air_ports(wh: Warehouse) -> DataFrame:
    """arrive_port of air arrivals, copies included (distinct-only use)."""
    return wh.raw.arrivals.where(F.col("i94mode") == AIR_MODE).select(
        F.col("i94port").alias("arrive_port"))


def port_key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return quality.key_coverage(air_ports(wh), "arrive_port", wh.airports, "local_code")


def departures_after(wh: Warehouse, as_of: date) -> DataFrame:
    after = epoch_days_to_date("depdate") > F.lit(as_of)
    return wh.fact_of("i94_id", "arrive_date", "depart_date", where=after)


def future_departures(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return departures_after(Warehouse(spark, folder), as_of)


def departures_before_arrival(spark: SparkSession, folder: str) -> DataFrame:
    early: Column = epoch_days_to_date("depdate") < epoch_days_to_date("arrdate")
    fact = Warehouse(spark, folder).fact_of("i94_id", "arrive_date", "depart_date", where=early)
    return fact.withColumn("days_before", day_span("arrive_date", "depart_date"))


def join_key_candidates(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return candidate_misses(air_ports(wh), "arrive_port", wh.airports,
                            ["id", "gps_code", "local_code"])


def airport_city_unmatched_rate(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawInputs(spark, folder)
    return unmatched_city_rate(shape_airports(raw.airports), raw.cities)


def local_code_duplicate_rate(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_code_rate(shape_airports(RawInputs(spark, folder).airports))


def duplicate_local_code_rows(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_code_rows(shape_airports(RawInputs(spark, folder).airports))


def local_code_presence_rate(spark: SparkSession, folder: str) -> DataFrame:
    return code_presence_rate(shape_airports(RawInputs(spark, folder).airports))


def temperature_arrival_overlap(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    temps = shape_temperatures(wh.raw.temperatures)
    return range_overlap(temps, "date", wh.records_of("arrive_date"), "arrive_date")


def check_contract(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    full = wh.tables()
    data = dict(full)
    # Row checks of the fact use its id and arrival date; foreign-key checks count distinct
    # values, which need no deduplication.
    data["i94data"] = distinct_row_ids(wh.raw.arrivals, ["arrive_date"])
    columns = [column for table, column, _, _ in TABLE_REFERENCES if table == "i94data"]
    refs = staged(distinct_values(wh.records_of(*columns)), "references")
    return contract_checks(data, full, refs)


# Expected results as DuckDB SQL over the raw tables, used by the tests ------------------

CHECK_UNIQUE_IDS_SQL = """
SELECT cicid, count(*) AS copies FROM arrival_records GROUP BY cicid HAVING count(*) > 1
"""

CHECK_NOT_NULL_KEYS_SQL = """
SELECT 'arrival_records' AS "table", 'cicid' AS key_columns,
       count(*) FILTER (WHERE cicid IS NULL) AS null_rows FROM arrival_records
UNION ALL SELECT 'country_codes', 'id', count(*) FILTER (WHERE id IS NULL) FROM country_codes
UNION ALL SELECT 'city_demographics', 'city,state,race',
       count(*) FILTER (WHERE city IS NULL OR state IS NULL OR race IS NULL) FROM city_demographics
UNION ALL SELECT 'airport_codes', 'ident', count(*) FILTER (WHERE ident IS NULL) FROM airport_codes
UNION ALL SELECT 'state_temperatures', 'dt,State,Country',
       count(*) FILTER (WHERE dt IS NULL OR State IS NULL OR Country IS NULL)
FROM state_temperatures
"""

ORPHAN_BIRTH_COUNTRIES_SQL = f"""
WITH fact AS ({FACT_ARRIVALS_SQL}), stage AS ({STAGE_COUNTRIES_SQL})
SELECT pers_country_birth, count(*) AS rows FROM fact
WHERE NOT EXISTS (SELECT 1 FROM stage WHERE stage.id = fact.pers_country_birth)
GROUP BY pers_country_birth
"""

ORPHAN_RESIDENCE_COUNTRIES_SQL = f"""
WITH fact AS ({FACT_ARRIVALS_SQL}), stage AS ({STAGE_COUNTRIES_SQL})
SELECT pers_country_resid, count(*) AS rows FROM fact
WHERE NOT EXISTS (SELECT 1 FROM stage WHERE stage.id = fact.pers_country_resid)
GROUP BY pers_country_resid
"""

PORT_KEY_COVERAGE_SQL = f"""
WITH fact AS ({FACT_ARRIVALS_SQL}), airports AS ({DIM_AIRPORTS_SQL}),
p AS (SELECT DISTINCT arrive_port FROM fact WHERE arrive_by = 'Air')
SELECT count(*) FILTER (WHERE arrive_port IN (SELECT local_code FROM airports
                                              WHERE local_code IS NOT NULL)) AS matched,
       count(*) AS total,
       100 * count(*) FILTER (WHERE arrive_port IN (SELECT local_code FROM airports
                                                    WHERE local_code IS NOT NULL))
           / nullif(count(*), 0) AS pct
FROM p
"""

FUTURE_DEPARTURES_SQL = f"""
WITH fact AS ({FACT_ARRIVALS_SQL})
SELECT i94_id, arrive_date, depart_date FROM fact WHERE depart_date > DATE '2017-01-01'
"""

DEPARTURES_BEFORE_ARRIVAL_SQL = f"""
WITH fact AS ({FACT_ARRIVALS_SQL})
SELECT i94_id, arrive_date, depart_date, CAST(arrive_date - depart_date AS INTEGER) AS days_before
FROM fact WHERE depart_date < arrive_date
"""

JOIN_KEY_CANDIDATES_SQL = f"""
WITH fact AS ({FACT_ARRIVALS_SQL}), airports AS ({DIM_AIRPORTS_SQL}),
p AS (SELECT DISTINCT arrive_port FROM fact WHERE arrive_by = 'Air' AND arrive_port IS NOT NULL),
c AS (SELECT 'id' AS candidate, id AS value FROM airports
      UNION SELECT 'gps_code', gps_code FROM airports
      UNION SELECT 'local_code', local_code FROM airports),
names AS (SELECT unnest(['id', 'gps_code', 'local_code']) AS candidate)
SELECT names.candidate, (SELECT count(*) FROM p) AS ports,
       (SELECT count(*) FROM p WHERE arrive_port IN
          (SELECT value FROM c WHERE c.candidate = names.candidate AND value IS NOT NULL)) AS matched,
       (SELECT count(*) FROM p) - (SELECT count(*) FROM p WHERE arrive_port IN
          (SELECT value FROM c WHERE c.candidate = names.candidate AND value IS NOT NULL)) AS misses
FROM names
"""

AIRPORT_CITY_UNMATCHED_RATE_SQL = f"""
WITH airports AS ({DIM_AIRPORTS_SQL})
SELECT count(*) FILTER (WHERE local_code IS NOT NULL AND NOT EXISTS (
         SELECT 1 FROM city_demographics c
         WHERE c.city = airports.city AND c.state_code = airports.state_code)) AS misses,
       count(*) AS total,
       100 * count(*) FILTER (WHERE local_code IS NOT NULL AND NOT EXISTS (
         SELECT 1 FROM city_demographics c
         WHERE c.city = airports.city AND c.state_code = airports.state_code))
         / nullif(count(*), 0) AS pct
FROM airports
"""

LOCAL_CODE_DUPLICATE_RATE_SQL = f"""
WITH airports AS ({DIM_AIRPORTS_SQL}),
n AS (SELECT local_code, count(*) AS n FROM airports WHERE local_code IS NOT NULL GROUP BY ALL)
SELECT count(*) FILTER (WHERE n > 1) AS repeated_codes,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS rows,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS total,
       100 * coalesce(sum(n) FILTER (WHERE n > 1), 0) / nullif(sum(n), 0) AS pct
FROM n
"""

DUPLICATE_LOCAL_CODE_ROWS_SQL = f"""
WITH airports AS ({DIM_AIRPORTS_SQL})
SELECT * FROM airports WHERE local_code IN (
  SELECT local_code FROM airports WHERE local_code IS NOT NULL
  GROUP BY local_code HAVING count(*) > 1)
"""

LOCAL_CODE_PRESENCE_RATE_SQL = f"""
WITH airports AS ({DIM_AIRPORTS_SQL})
SELECT (SELECT count(*) FROM (SELECT DISTINCT id, city, state_code FROM airports
                              WHERE local_code IS NOT NULL)) AS with_code,
       count(*) AS total,
       100 * (SELECT count(*) FROM (SELECT DISTINCT id, city, state_code FROM airports
                                    WHERE local_code IS NOT NULL)) / nullif(count(*), 0) AS pct
FROM airports
"""

TEMPERATURE_ARRIVAL_OVERLAP_SQL = f"""
WITH t AS (SELECT min(date) AS temp_first, max(date) AS temp_last
           FROM ({STAGE_TEMPERATURES_SQL})),
a AS (SELECT min(arrive_date) AS arrive_first, max(arrive_date) AS arrive_last
      FROM ({FACT_ARRIVALS_SQL}))
SELECT temp_first, temp_last, arrive_first, arrive_last,
       temp_first <= arrive_last AND arrive_first <= temp_last AS overlaps,
       temp_first <= arrive_first AND arrive_last <= temp_last AS covers
FROM t, a
"""
