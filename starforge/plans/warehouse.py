"""The arrivals star schema: one fact table and five dimensions.

Builders take and return DataFrames; the functions named after tables take a
session and the folder of raw inputs. Nothing here acts on data except
`build_warehouse`, which checks every table before writing any of them.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions import (
    cast_date,
    cast_integer,
    decode_arrival_mode,
    decode_visa,
    epoch_days_to_date,
    parse_latitude,
    parse_longitude,
    placeholder_label,
    region_suffix,
    strip_quotes,
)
from starforge.operators import quality
from starforge.operators.columns import rename_columns
from starforge.operators.dimensional import (
    add_placeholder_members,
    date_dimension,
    rollup_at_grain,
)
from starforge.operators.id_sets import id_sets
from starforge.session import estimated_bytes, new_run_folder, staged
from starforge.sources import RawInputs, read_parquet, write_partitioned, write_table

log = logging.getLogger(__name__)

HOME_COUNTRY = "US"
HOME_COUNTRY_NAME = "United States"
FACT_PARTITIONS = ("arrive_year", "arrive_month")
MONTHS_PER_YEAR = 12
# Raw input that one task of a shuffle of all records should get: about a million records.
TASK_BYTES = 32 * 1024 * 1024
# Spark gives inputs of unknown size, such as rows made in a program, a size beyond any table's.
UNKNOWN_BYTES = 1 << 60
# Where a warehouse keeps the ids of each month as bitmaps, for later loads.
ID_SETS = "_ids"
DATE_PARTITIONS = ("year", "month")

# Output column of the fact, the raw column it comes from, and how it is decoded.
FACT_COLUMNS: list[tuple[str, str, Callable[[str], Column]]] = [
    ("i94_id", "cicid", cast_integer),
    ("arrive_year", "i94yr", cast_integer),
    ("arrive_month", "i94mon", cast_integer),
    ("arrive_date", "arrdate", epoch_days_to_date),
    ("arrive_port", "i94port", F.col),
    ("arrive_by", "i94mode", decode_arrival_mode),
    ("arrive_airline", "airline", F.col),
    ("arrive_flight", "fltno", F.col),
    ("arrive_flag", "entdepa", F.col),
    ("arrive_to_state", "i94addr", F.col),
    ("depart_date", "depdate", epoch_days_to_date),
    ("depart_flag", "entdepd", F.col),
    ("pers_country_birth", "i94cit", cast_integer),
    ("pers_country_resid", "i94res", cast_integer),
    ("pers_age", "i94bir", cast_integer),
    ("pers_birth_year", "biryear", cast_integer),
    ("pers_gender", "gender", F.col),
    ("visa", "i94visa", decode_visa),
    ("visa_issued", "visapost", F.col),
    ("visa_type", "visatype", F.col),
    ("allow_stay_until", "dtaddto", F.col),
    ("match_flag", "matflag", F.col),
    ("admission_number", "admnum", F.col),
]
FACT_NAMES = [name for name, _, _ in FACT_COLUMNS]
RECORD_KEY = "cicid"

# City measures as the demographics source names them, and their warehouse names.
CITY_COLUMNS = {
    "city": "city",
    "state": "state",
    "median_age": "age_median",
    "male_population": "pop_male",
    "female_population": "pop_female",
    "total_population": "pop_total",
    "number_of_veterans": "pop_veteran",
    "foreign_born": "pop_foreign_born",
    "average_household_size": "avg_household_size",
    "state_code": "state_code",
    "race": "race",
    "count": "race_count",
}
STATE_MEASURES = {
    "male_population": "pop_male",
    "female_population": "pop_female",
    "total_population": "pop_total",
    "number_of_veterans": "pop_veteran",
    "foreign_born": "pop_foreign_born",
}
CITY_GRAIN = ("city", "state", "state_code")


def _fact_spec(columns):
    if columns is None:
        return FACT_COLUMNS
    unknown = set(columns) - set(FACT_NAMES)
    if unknown:
        raise ValueError(f"not fact columns: {sorted(unknown)}")
    return [spec for spec in FACT_COLUMNS if spec[0] in columns]


def record_tasks(raw_arrivals: DataFrame) -> list[int]:
    """The number of partitions to pass to `repartition` for a shuffle of all records, if it needs one.

    Adaptive execution merges partitions whose number is not given until each core has one, so tasks would
    grow with the table. Only a table that one task can hold is left to it.
    """
    size = estimated_bytes(raw_arrivals)
    if not TASK_BYTES < size < UNKNOWN_BYTES:
        return []
    return [max(ceil(size / TASK_BYTES), raw_arrivals.sparkSession.sparkContext.defaultParallelism)]


def distinct_raw(raw_arrivals: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One raw row per record with the record id and `columns`: copies removed by one shuffle
    on the id (see shape_fact)."""
    cols = list(dict.fromkeys([RECORD_KEY, *columns]))
    return raw_arrivals.select(*cols).repartition(*record_tasks(raw_arrivals), F.col(RECORD_KEY)).distinct()


def distinct_row_ids(raw_arrivals: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """i94_id (and the fact `columns`) of every distinct raw row, narrow enough for key
    checks at any size.

    A row is represented by its id and a 96-bit fingerprint of all its
    columns (two independent hashes). The distinct then keeps one entry per
    distinct row, so two different rows that share an id both remain and
    the uniqueness check sees them, while the shuffle carries three numbers
    per row instead of the whole record. The rows stay partitioned by i94_id,
    so counting rows per id needs no second shuffle.
    """
    cols = [F.col(c) for c in raw_arrivals.columns]
    cols += [c.isNull() for c in cols]  # the hashes skip nulls, so values could change columns unseen
    spec = [s for s in _fact_spec(columns) if s[0] != "i94_id"] if columns else []
    sources = [src for _, src, _ in spec if src != RECORD_KEY]
    prints = raw_arrivals.select(cast_integer(RECORD_KEY).alias("i94_id"), F.col(RECORD_KEY), F.xxhash64(*cols).alias("_h64"),
                                 F.hash(*cols).alias("_h32"), *sources)
    unique = prints.repartition(*record_tasks(raw_arrivals), F.col("i94_id")).distinct()
    return unique.select("i94_id", *[fn(src).alias(name) for name, src, fn in spec])


def decoded_records(raw_arrivals: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Every raw row, copies included, decoded to fact columns.

    Answers that do not depend on how often a record repeats (distinct values,
    bounds, existence) read this and skip the deduplicating shuffle.
    """
    return raw_arrivals.select(*[fn(src).alias(name) for name, src, fn in _fact_spec(columns)])


def shape_fact(raw_arrivals: DataFrame, columns: Sequence[str] | None = None,
               clustered: bool = False) -> DataFrame:
    """Raw arrival records to fact rows, one per record; `columns` picks a subset.

    Rows that share a record id are identical deliveries, so a distinct over
    the id and the raw columns in use removes the copies. The rows are first
    hash-partitioned on the id, which already meets the distinct's
    distribution: the one shuffle carries just the columns in use, and the
    aggregation runs once after it instead of also map-side, where nearly
    unique keys would cost a hash table per task and reduce nothing. Decoding
    happens after the shuffle, on the narrow raw values.

    With `clustered`, the one shuffle hashes the file year, file month and one
    of a few buckets of the record id, more of them the larger the input is. Copies still meet in one task, so the
    distinct needs no second exchange, and each task holds a few slices of
    months: a partitioned write makes few files per month, not one per task.
    """
    spec = _fact_spec(columns)
    sources = list(dict.fromkeys([RECORD_KEY, *[src for _, src, _ in spec]]))
    tasks = record_tasks(raw_arrivals)
    narrow = raw_arrivals.select(*sources).repartition(*tasks, F.col(RECORD_KEY))
    if clustered:
        missing = [c for c in ("i94yr", "i94mon") if c not in sources]
        usual = int(raw_arrivals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        bucket = F.pmod(F.xxhash64(RECORD_KEY), F.lit(max(1, max(usual, *tasks, 0) // MONTHS_PER_YEAR)))
        narrow = raw_arrivals.select(*sources, *missing, bucket.alias("_bucket")).repartition(
            *tasks, "i94yr", "i94mon", "_bucket")
    unique = narrow.distinct()
    return unique.select(*[fn(src).alias(name) for name, src, fn in spec])


def build_date_dim(fact: DataFrame) -> DataFrame:
    return date_dimension(fact, ["arrive_date", "depart_date"])


def shape_countries(raw_countries: DataFrame) -> DataFrame:
    return raw_countries.select(F.col("id").try_cast("int").alias("id"),
                                strip_quotes("name").alias("name"))


def build_country_dim(stage: DataFrame, fact: DataFrame) -> DataFrame:
    """The country list plus a placeholder for each unknown, non-null birth code."""
    return add_placeholder_members(stage, "id", fact, "pers_country_birth", placeholder_label)


def build_state_dim(cities: DataFrame, grain: tuple[str, ...] | None = CITY_GRAIN) -> DataFrame:
    """Population totals per state; each city counts once by default (grain=None sums rows)."""
    return rollup_at_grain(cities, ["state", "state_code"], STATE_MEASURES, grain)


def build_race_counts(cities: DataFrame) -> DataFrame:
    return rollup_at_grain(cities, ["state", "state_code", "race"], {"count": "race_count"})


def shape_airports(raw_airports: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    return raw_airports.where(F.col("iso_country") == F.lit(country)).select(
        F.col("ident").alias("id"),
        "type",
        "name",
        "elevation_ft",
        F.col("municipality").alias("city"),
        "gps_code",
        "local_code",
        region_suffix("iso_region").alias("state_code"),
        parse_latitude("coordinates").alias("lat"),
        parse_longitude("coordinates").alias("long"),
    )


def shape_cities(cities: DataFrame) -> DataFrame:
    """City demographics under warehouse names, at city and race grain."""
    renamed = rename_columns(cities, {src: dst for src, dst in CITY_COLUMNS.items() if src != dst})
    return renamed.select(*CITY_COLUMNS.values())


def shape_temperatures(raw: DataFrame, country: str = HOME_COUNTRY_NAME) -> DataFrame:
    return raw.where(F.col("Country") == F.lit(country)).select(
        "dt",
        F.col("AverageTemperature").alias("temp_avg"),
        F.col("AverageTemperatureUncertainty").alias("temp_unc"),
        F.col("State").alias("state"),
        cast_date("dt").alias("date"),
    )


class Warehouse:
    """The six warehouse tables built lazily from one folder of raw inputs.

    The small dimensions are written once per Warehouse to the shared folder
    the first time they are used, so a job that joins a dimension in two roles
    scans the raw records for it only once, and the planner knows its size.
    """

    def __init__(self, spark: SparkSession, folder: str, arrivals_where: Column | None = None):
        self.raw = RawInputs(spark, folder)
        # The arrival records in scope: all of them, or those meeting a condition on raw columns.
        self.arrivals = (self.raw.arrivals if arrivals_where is None
                         else self.raw.arrivals.where(arrivals_where))
        self.fact = shape_fact(self.arrivals)
        self.stage_countries = shape_countries(self.raw.countries)
        self._small: dict[str, DataFrame] = {}

    def fact_of(self, *columns: str, where: Column | None = None) -> DataFrame:
        """Fact rows with only `columns`, optionally of raw records meeting `where`.

        The condition is on raw columns and runs before deduplication (copies
        are identical, so it selects whole records); it reaches the Parquet scan.
        """
        raw = self.arrivals if where is None else self.arrivals.where(where)
        return shape_fact(raw, columns)

    def records_of(self, *columns: str) -> DataFrame:
        """Decoded raw rows, copies included, with only `columns`."""
        return decoded_records(self.arrivals, columns)

    def _materialized(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._small:
            self._small[name] = staged(build(), f"dimension-{name}")
        return self._small[name]

    @property
    def date(self) -> DataFrame:
        # Distinct dates do not depend on repeated deliveries: no dedup shuffle needed.
        return self._materialized(
            "date", lambda: build_date_dim(self.records_of("arrive_date", "depart_date")))

    @property
    def countries(self) -> DataFrame:
        return self._materialized("countries", lambda: build_country_dim(
            self.stage_countries, self.country_codes))

    @property
    def country_codes(self) -> DataFrame:
        """Distinct pairs of residence and birth codes: one scan serves every check on them."""
        return self._materialized("country_codes", lambda: self.records_of(
            "pers_country_resid", "pers_country_birth").distinct())

    @property
    def states(self) -> DataFrame:
        return self._materialized("states", lambda: build_state_dim(self.raw.cities))

    @property
    def state_race_counts(self) -> DataFrame:
        return self._materialized("state_race_counts", lambda: build_race_counts(self.raw.cities))

    @property
    def airports(self) -> DataFrame:
        return shape_airports(self.raw.airports)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "i94data": self.fact,
            "date": self.date,
            "countries": self.countries,
            "states": self.states,
            "state_race_counts": self.state_race_counts,
            "airports": self.airports,
        }


def gate_checks(tables: dict[str, DataFrame], codes: DataFrame | None = None) -> list[DataFrame]:
    """The ten blocking checks: keys unique and non-null, country codes resolvable."""
    return arrival_checks(tables, codes) + state_checks(tables)


def state_checks(tables: dict[str, DataFrame]) -> list[DataFrame]:
    """The checks on tables that do not depend on arrivals."""
    states, races = tables["states"], tables["state_race_counts"]
    return [
        quality.unique_check("states_unique", states, ["state", "state_code"]),
        quality.not_null_check("states_not_null", states, ["state", "state_code"]),
        quality.unique_check("races_unique", races, ["state", "state_code", "race"]),
        quality.not_null_check("races_not_null", races, ["state", "state_code", "race"]),
    ]


def arrival_checks(tables: dict[str, DataFrame], codes: DataFrame | None = None) -> list[DataFrame]:
    """The checks on the fact and the tables that follow from it.

    `codes` may supply the fact's country codes from the raw records (copies
    included): the foreign-key checks count distinct values, which copies cannot change.
    """
    fact, date, countries = tables["i94data"], tables["date"], tables["countries"]
    code_rows = fact if codes is None else codes
    return [
        quality.unique_check("i94_unique", fact, ["i94_id"]),
        quality.not_null_check("i94_not_null", fact, ["i94_id"]),
        quality.unique_check("date_unique", date, ["date"]),
        quality.not_null_check("date_not_null", date, ["date"]),
        quality.reference_check("countries_resid", code_rows, "pers_country_resid", countries,
                                "id"),
        quality.reference_check("countries_birth", code_rows, "pers_country_birth", countries,
                                "id"),
    ]


def air_port_match(raw_arrivals: DataFrame, airports: DataFrame) -> DataFrame:
    """matched, total and pct of the ports of air arrivals found among airport local codes."""
    air = decoded_records(raw_arrivals.where(F.col("i94mode") == 1), ["arrive_port"])
    return quality.key_coverage(air, "arrive_port", airports, "local_code")


def write_warehouse(tables: dict[str, DataFrame], out_folder: str) -> dict[str, str]:
    """Write the six tables (dimensions first, the fact last); returns their paths."""
    out = out_folder.rstrip("/")
    paths = {name: f"{out}/{name}" for name in tables}
    for name in ("countries", "states", "state_race_counts", "airports"):
        write_table(tables[name], paths[name])
    # The date dimension is small (one row per day): one task, and so one file, per month.
    write_partitioned(tables["date"].repartition(*DATE_PARTITIONS), paths["date"],
                      DATE_PARTITIONS)
    write_partitioned(tables["i94data"], paths["i94data"], FACT_PARTITIONS)
    return paths


def build_warehouse_to(spark: SparkSession, raw_folder: str, out_folder: str,
                       arrivals_where: Column | None = None) -> DataFrame:
    """Build, gate and write the star schema; returns (table, rows) read back.

    Nothing as large as the fact is cached. The gate reads narrow inputs: the
    record ids after a one-column deduplication, and the raw country codes
    (copies cannot change distinct values). The small dimensions are
    materialized once in the shared checkpoint folder and serve both the gate
    and the writes. Only after every check passes is the fact computed in
    full, once, by the write itself. The share of air-arrival ports found among
    airport codes is logged and written to `_reports/air_port_match`; it never
    blocks. `arrivals_where` limits the build to the
    arrival records meeting a condition on raw columns (say, some delivery months).
    """
    wh = Warehouse(spark, raw_folder, arrivals_where)
    tables = {
        "i94data": shape_fact(wh.arrivals, clustered=True),
        "date": wh.date,
        "countries": wh.countries,
        "states": wh.states,
        "state_race_counts": wh.state_race_counts,
        "airports": wh.airports,
    }
    checks = gate_checks({**tables, "i94data": distinct_row_ids(wh.arrivals)}, wh.country_codes)
    quality.enforce(quality.report(checks))
    # Copies of a record have one id, so the sets need no deduplication.
    ids = id_sets(decoded_records(wh.arrivals, ["i94_id", *FACT_PARTITIONS]), "i94_id", *FACT_PARTITIONS)
    write_partitioned(ids, f"{out_folder.rstrip('/')}/{ID_SETS}", FACT_PARTITIONS)
    paths = write_warehouse(tables, out_folder)
    report = f"{out_folder.rstrip('/')}/_reports/air_port_match"
    write_table(air_port_match(wh.arrivals, wh.airports), report)
    match = read_parquet(spark, report).first()
    log.info("air-arrival ports among airport codes: %s of %s (%s %%)", match.matched, match.total, match.pct)
    counts = [read_parquet(spark, path).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table"), "rows")
              for name, path in paths.items()]
    return reduce(DataFrame.unionByName, counts)


# Queries over a folder of raw inputs -------------------------------------------------------

def _written(spark: SparkSession, df: DataFrame, name: str, partition_cols: Sequence[str] = (),
             checks: Sequence[DataFrame] = ()) -> DataFrame:
    """Check a table, write it to a new folder of the shared one and read it back."""
    if checks:
        quality.enforce(quality.report(checks))
    path = new_run_folder(spark, name)
    if partition_cols:
        write_partitioned(df, path, partition_cols)
    else:
        write_table(df, path)
    return read_parquet(spark, path, df.schema).select(*df.columns)


def _key_checks(name: str, df: DataFrame, keys: Sequence[str]) -> list[DataFrame]:
    return [quality.unique_check(f"{name}_unique", df, keys), quality.not_null_check(f"{name}_not_null", df, keys)]


def fact_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """The fact, written by file year and month."""
    fact = shape_fact(RawInputs(spark, folder).arrivals, clustered=True)
    return _written(spark, fact, "i94data", FACT_PARTITIONS)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The date dimension, checked and written by year and month."""
    dates = Warehouse(spark, folder).date
    return _written(spark, dates.repartition(*DATE_PARTITIONS), "date", DATE_PARTITIONS,
                    _key_checks("date", dates, ["date"]))


def stage_countries(spark: SparkSession, folder: str) -> DataFrame:
    return shape_countries(RawInputs(spark, folder).countries)


def dim_countries(spark: SparkSession, folder: str) -> DataFrame:
    """The country dimension, written once every country code of the fact has a row."""
    wh = Warehouse(spark, folder)
    checks = [quality.reference_check(name, wh.country_codes, code, wh.countries, "id")
              for name, code in (("countries_resid", "pers_country_resid"), ("countries_birth", "pers_country_birth"))]
    return _written(spark, wh.countries, "countries", checks=checks)


def dim_states(spark: SparkSession, folder: str) -> DataFrame:
    """The state dimension, checked and written."""
    states = Warehouse(spark, folder).states
    return _written(spark, states, "states", checks=_key_checks("states", states, ["state", "state_code"]))


def dim_states_row_sum(spark: SparkSession, folder: str) -> DataFrame:
    return build_state_dim(RawInputs(spark, folder).cities, grain=None)


def dim_state_race_counts(spark: SparkSession, folder: str) -> DataFrame:
    """People per state and race group, checked and written."""
    races = Warehouse(spark, folder).state_race_counts
    return _written(spark, races, "state_race_counts",
                    checks=_key_checks("races", races, ["state", "state_code", "race"]))


def dim_airports(spark: SparkSession, folder: str) -> DataFrame:
    """The airport dimension, written."""
    return _written(spark, shape_airports(RawInputs(spark, folder).airports), "airports")


def stage_cities(spark: SparkSession, folder: str) -> DataFrame:
    return shape_cities(RawInputs(spark, folder).cities)


def stage_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    return shape_temperatures(RawInputs(spark, folder).temperatures)


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The ten blocking checks as a report, without writing anything.

    The fact's row checks need one id per distinct row, so its deduplicating
    shuffle carries the id and a row fingerprint; the code checks read the raw
    codes without deduplication.
    """
    wh = Warehouse(spark, folder)
    tables = {**wh.tables(), "i94data": distinct_row_ids(wh.raw.arrivals)}
    return quality.report(gate_checks(tables, wh.country_codes))


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse from `folder` into a new folder under the shared work folder."""
    return build_warehouse_to(spark, folder, new_run_folder(spark, "warehouse"))


# Expected results as DuckDB SQL over the raw tables, used by the tests ------------------

# Day number to date with the same guards as epoch_days_to_date.
_DAY_SQL = ("CASE WHEN {c} IS NULL OR isnan({c}) OR {c} = 0 OR {c} < -715509 OR {c} >= 2936550 "
            "THEN NULL ELSE DATE '1960-01-01' + CAST(floor({c}) AS INTEGER) END")

FACT_ARRIVALS_SQL = f"""
SELECT TRY_CAST(trunc(cicid) AS INTEGER) AS i94_id,
       TRY_CAST(trunc(i94yr) AS INTEGER) AS arrive_year,
       TRY_CAST(trunc(i94mon) AS INTEGER) AS arrive_month,
       {_DAY_SQL.format(c='arrdate')} AS arrive_date,
       i94port AS arrive_port,
       CASE i94mode WHEN 1 THEN 'Air' WHEN 2 THEN 'Sea' WHEN 3 THEN 'Land'
            ELSE 'Not reported' END AS arrive_by,
       airline AS arrive_airline, fltno AS arrive_flight, entdepa AS arrive_flag,
       i94addr AS arrive_to_state,
       {_DAY_SQL.format(c='depdate')} AS depart_date,
       entdepd AS depart_flag,
       TRY_CAST(trunc(i94cit) AS INTEGER) AS pers_country_birth,
       TRY_CAST(trunc(i94res) AS INTEGER) AS pers_country_resid,
       TRY_CAST(trunc(i94bir) AS INTEGER) AS pers_age,
       TRY_CAST(trunc(biryear) AS INTEGER) AS pers_birth_year,
       gender AS pers_gender,
       CASE i94visa WHEN 1 THEN 'Business' WHEN 2 THEN 'Pleasure' WHEN 3 THEN 'Student'
            ELSE 'Other' END AS visa,
       visapost AS visa_issued, visatype AS visa_type, dtaddto AS allow_stay_until,
       matflag AS match_flag, admnum AS admission_number
FROM (SELECT DISTINCT * FROM arrival_records)
"""

STAGE_COUNTRIES_SQL = "SELECT CAST(id AS INTEGER) AS id, trim(name, '''') AS name FROM country_codes"

DIM_COUNTRIES_SQL = f"""
WITH stage AS ({STAGE_COUNTRIES_SQL}), fact AS ({FACT_ARRIVALS_SQL})
SELECT id, name FROM stage
UNION ALL
SELECT DISTINCT pers_country_birth, 'Nonexistent ' || CAST(pers_country_birth AS VARCHAR)
FROM fact
WHERE pers_country_birth IS NOT NULL
  AND pers_country_birth NOT IN (SELECT id FROM stage WHERE id IS NOT NULL)
"""

DIM_DATE_SQL = f"""
WITH fact AS ({FACT_ARRIVALS_SQL}),
d AS (SELECT arrive_date AS date FROM fact UNION SELECT depart_date FROM fact)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(weekofyear(date) AS INTEGER) AS week, CAST(day(date) AS INTEGER) AS day,
       CAST(dayofweek(date) + 1 AS INTEGER) AS weekday
FROM d WHERE date IS NOT NULL
"""

DIM_STATES_SQL = """
WITH city AS (
  SELECT city, state, state_code,
         max(male_population) AS m, max(female_population) AS f, max(total_population) AS t,
         max(number_of_veterans) AS v, max(foreign_born) AS b
  FROM city_demographics GROUP BY city, state, state_code)
SELECT state, state_code, CAST(sum(m) AS BIGINT) AS pop_male, CAST(sum(f) AS BIGINT) AS pop_female,
       CAST(sum(t) AS BIGINT) AS pop_total, CAST(sum(v) AS BIGINT) AS pop_veteran,
       CAST(sum(b) AS BIGINT) AS pop_foreign_born
FROM city GROUP BY state, state_code
"""

DIM_STATES_ROW_SUM_SQL = """
SELECT state, state_code, CAST(sum(male_population) AS BIGINT) AS pop_male,
       CAST(sum(female_population) AS BIGINT) AS pop_female,
       CAST(sum(total_population) AS BIGINT) AS pop_total,
       CAST(sum(number_of_veterans) AS BIGINT) AS pop_veteran,
       CAST(sum(foreign_born) AS BIGINT) AS pop_foreign_born
FROM city_demographics GROUP BY state, state_code
"""

DIM_STATE_RACE_COUNTS_SQL = """
SELECT state, state_code, race, CAST(sum(count) AS BIGINT) AS race_count
FROM city_demographics GROUP BY state, state_code, race
"""

DIM_AIRPORTS_SQL = """
SELECT ident AS id, type, name, elevation_ft, municipality AS city, gps_code, local_code,
       split_part(regexp_replace(iso_region, '^[ \\t]+|[ \\t]+$', '', 'g'), '-',
                  -1) AS state_code,
       TRY_CAST(trim(split_part(coordinates, ',', 1)) AS FLOAT) AS lat,
       TRY_CAST(trim(split_part(coordinates, ',', 2)) AS FLOAT) AS long
FROM airport_codes WHERE iso_country = 'US'
"""

STAGE_CITIES_SQL = """
SELECT city, state, median_age AS age_median, male_population AS pop_male,
       female_population AS pop_female, total_population AS pop_total,
       number_of_veterans AS pop_veteran, foreign_born AS pop_foreign_born,
       average_household_size AS avg_household_size, state_code, race, count AS race_count
FROM city_demographics
"""

STAGE_TEMPERATURES_SQL = """
SELECT dt, AverageTemperature AS temp_avg, AverageTemperatureUncertainty AS temp_unc,
       State AS state, TRY_CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) AS date
FROM state_temperatures WHERE Country = 'United States'
"""

QUALITY_GATE_SQL = f"""
WITH fact AS ({FACT_ARRIVALS_SQL}), date AS ({DIM_DATE_SQL}), countries AS ({DIM_COUNTRIES_SQL}),
states AS ({DIM_STATES_SQL}), races AS ({DIM_STATE_RACE_COUNTS_SQL}),
c AS (
  SELECT 'i94_unique' AS "check",
         (SELECT count(*) FROM (SELECT i94_id FROM fact GROUP BY i94_id HAVING count(*) > 1))
           AS violations
  UNION ALL SELECT 'i94_not_null', (SELECT count(*) FROM fact WHERE i94_id IS NULL)
  UNION ALL SELECT 'date_unique',
         (SELECT count(*) FROM (SELECT date FROM date GROUP BY date HAVING count(*) > 1))
  UNION ALL SELECT 'date_not_null', (SELECT count(*) FROM date WHERE date IS NULL)
  UNION ALL SELECT 'countries_resid',
         (SELECT count(DISTINCT pers_country_resid) FROM fact WHERE pers_country_resid IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM countries WHERE id = pers_country_resid))
  UNION ALL SELECT 'countries_birth',
         (SELECT count(DISTINCT pers_country_birth) FROM fact WHERE pers_country_birth IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM countries WHERE id = pers_country_birth))
  UNION ALL SELECT 'states_unique', (SELECT count(*) FROM (SELECT state, state_code FROM states
         GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'states_not_null',
         (SELECT count(*) FROM states WHERE state IS NULL OR state_code IS NULL)
  UNION ALL SELECT 'races_unique', (SELECT count(*) FROM (SELECT state, state_code, race FROM races
         GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'races_not_null',
         (SELECT count(*) FROM races WHERE state IS NULL OR state_code IS NULL OR race IS NULL))
SELECT "check", violations, violations = 0 AS passed FROM c
"""
