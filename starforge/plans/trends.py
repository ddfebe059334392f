"""Trend and traffic reports over the arrivals fact.

Every report aggregates the fact first and joins dimensions to the (small)
aggregate afterwards, so the fact is shuffled once, on its record id, and the
group-by shuffles carry only partially aggregated counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions import percentage, ratio
from starforge.operators.dimensional import first_per_key
from starforge.plans.warehouse import (
    DIM_COUNTRIES_SQL,
    DIM_STATES_SQL,
    FACT_ARRIVALS_SQL,
    Warehouse,
)



def arrivals_count():
    """count(*) named arrivals."""
    return F.count(F.lit(1)).alias("arrivals")

MONTH = ["arrive_year", "arrive_month"]
# File months every delivery covers: the 24 months from 2015-01 to 2016-12.
FIRST_FILE_MONTH = (2015, 1)
LAST_FILE_MONTH = (2016, 12)


def country_names(countries: DataFrame, key: str, name: str = "country") -> DataFrame:
    return countries.select(F.col("id").alias(key), F.col("name").alias(name))


def state_by_code(states: DataFrame) -> DataFrame:
    """One state row per state_code: the smallest state name when a code repeats."""
    return first_per_key(states, "state_code", "state", ["pop_total"])


def seasonal_trend(fact: DataFrame, countries: DataFrame) -> DataFrame:
    counts = fact.groupBy(*MONTH, "pers_country_resid", "visa").agg(arrivals_count())
    named = counts.join(country_names(countries, "pers_country_resid"), "pers_country_resid", "left")
    return named.select(*MONTH, "pers_country_resid", "country", "visa", "arrivals")


def regional_trend(fact: DataFrame, states: DataFrame) -> DataFrame:
    counts = fact.groupBy(F.col("arrive_to_state").alias("state_code")).agg(arrivals_count())
    joined = counts.join(state_by_code(states), "state_code", "left")
    return joined.select(
        "state_code", "state", "arrivals", "pop_total",
        F.try_divide(F.lit(1000.0) * F.col("arrivals"), F.col("pop_total").cast("double"))
        .alias("arrivals_per_1000"))


def demographic_trend(fact: DataFrame) -> DataFrame:
    band = (F.floor(F.col("pers_age") / F.lit(10)) * F.lit(10)).cast("int").alias("age_band")
    return (fact.groupBy(band, F.col("pers_gender").alias("gender"), "visa").agg(arrivals_count())
            .select("age_band", "gender", "visa", "arrivals"))


def rollup_counts(fact: DataFrame) -> DataFrame:
    """Arrivals per year-month-mode, year-month, year and overall in one aggregation."""
    grouped = fact.rollup(*MONTH, "arrive_by").agg(arrivals_count(), F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "year_month_mode")
             .when(F.col("_gid") == 1, "year_month")
             .when(F.col("_gid") == 3, "year")
             .otherwise("all"))
    return grouped.select(level.alias("level"), *MONTH, "arrive_by", "arrivals")


def monthly_shares(counts: DataFrame, group: str, rank_as: str) -> DataFrame:
    """Add share of the month and rank (1 + groups of the month with more arrivals).

    The windows run over per-group counts, a few hundred rows per month.
    """
    month = Window.partitionBy(*MONTH)
    by_count = month.orderBy(F.col("arrivals").desc())
    return counts.select(
        *MONTH, group, "arrivals",
        ratio(F.col("arrivals"), F.sum("arrivals").over(month)).alias("share"),
        F.rank().over(by_count).alias(rank_as))


def port_traffic(fact: DataFrame) -> DataFrame:
    counts = fact.groupBy(*MONTH, "arrive_port").agg(arrivals_count())
    return monthly_shares(counts, "arrive_port", "port_rank")


def top_ports(fact: DataFrame, k: int = 10) -> DataFrame:
    counts = fact.groupBy(*MONTH, "arrive_port").agg(arrivals_count())
    order = Window.partitionBy(*MONTH).orderBy(F.col("arrivals").desc(), F.col("arrive_port").asc())
    ranked = counts.withColumn("position", F.row_number().over(order))
    return ranked.where(F.col("position") <= k).select(
        *MONTH, "position", "arrive_port", "arrivals")


def airline_shares(air_fact: DataFrame) -> DataFrame:
    counts = air_fact.groupBy(*MONTH, "arrive_airline").agg(arrivals_count())
    return monthly_shares(counts, "arrive_airline", "airline_rank")


def yoy_growth(fact: DataFrame, base_year: int = 2015, next_year: int = 2016) -> DataFrame:
    year = F.col("arrive_year")
    counts = (fact.where(year.isin(base_year, next_year))
              .groupBy("pers_country_resid", "arrive_month")
              .agg(F.count_if(year == base_year).alias(f"arrivals_{base_year}"),
                   F.count_if(year == next_year).alias(f"arrivals_{next_year}")))
    a, b = F.col(f"arrivals_{base_year}"), F.col(f"arrivals_{next_year}")
    return counts.select("pers_country_resid", "arrive_month", a, b,
                         (b - a).alias("change"),
                         (ratio(b, a) - F.lit(1.0)).alias("growth"))


def month_spine(first: tuple[int, int], last: tuple[int, int]) -> list[tuple[int, int]]:
    months, (y, m) = [], first
    while (y, m) <= last:
        months.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months


def state_moving_average(fact: DataFrame, first: tuple[int, int] = FIRST_FILE_MONTH,
                         last: tuple[int, int] = LAST_FILE_MONTH, span: int = 3) -> DataFrame:
    """Monthly arrivals per state with zeros for empty months and a trailing mean.

    Empty months come from exploding a fixed list of months per distinct state
    (a generator, not a join); the counts join back null-safely.
    """
    counts = fact.groupBy("arrive_to_state", *MONTH).agg(arrivals_count())
    months = F.array(*[F.struct(F.lit(y).alias("arrive_year"), F.lit(m).alias("arrive_month"))
                       for y, m in month_spine(first, last)])
    spine = (counts.select("arrive_to_state").distinct()
             .select("arrive_to_state", F.inline(months)))
    c = counts.alias("c")
    joined = spine.alias("s").join(
        c,
        F.col("s.arrive_to_state").eqNullSafe(F.col("c.arrive_to_state"))
        & (F.col("s.arrive_year") == F.col("c.arrive_year"))
        & (F.col("s.arrive_month") == F.col("c.arrive_month")),
        "left")
    filled = joined.select(F.col("s.arrive_to_state").alias("arrive_to_state"),
                           F.col("s.arrive_year").alias("arrive_year"),
                           F.col("s.arrive_month").alias("arrive_month"),
                           F.coalesce(F.col("c.arrivals"), F.lit(0).cast("bigint"))
                           .alias("arrivals"))
    trailing = (Window.partitionBy("arrive_to_state").orderBy(*MONTH)
                .rowsBetween(-(span - 1), Window.currentRow))
    return filled.withColumn("moving_avg", F.avg("arrivals").over(trailing))


def birth_mismatch(fact: DataFrame, countries: DataFrame) -> DataFrame:
    resid, birth = F.col("pers_country_resid"), F.col("pers_country_birth")
    counts = (fact.where(resid.isNotNull()).groupBy("pers_country_resid")
              .agg(arrivals_count(),
                   F.count_if(birth.isNotNull() & (birth != resid)).alias("born_elsewhere"),
                   F.count_if(birth.isNull()).alias("unknown_birth")))
    named = counts.join(country_names(countries, "pers_country_resid"), "pers_country_resid", "left")
    return named.select("pers_country_resid", "country", "arrivals", "born_elsewhere",
                        "unknown_birth", percentage("born_elsewhere", "arrivals").alias("share_pct"))


def distinct_ports(fact: DataFrame) -> DataFrame:
    """Distinct ports per mode; a null port counts as one more value."""
    port = F.col("arrive_port")
    return fact.groupBy("arrive_by").agg(
        (F.count_distinct(port) + F.max(port.isNull().cast("int")).cast("bigint"))
        .alias("distinct_ports"))


def match_rates(fact: DataFrame) -> DataFrame:
    return fact.groupBy(*MONTH).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("match_flag") == F.lit("M")).alias("matched"),
        F.count_if(F.col("depart_date").isNotNull()).alias("departed"),
    ).withColumn("match_pct", percentage("matched", "records"))


def late_reports(fact: DataFrame) -> DataFrame:
    """Records whose arrival day falls before or after the month of their delivery file."""
    y, m, a = F.col("arrive_year"), F.col("arrive_month"), F.col("arrive_date")
    first = F.when(m.between(1, 12) & y.between(1, 9999), F.make_date(y, m, F.lit(1)))
    last = F.last_day(first)
    late = a < first
    return fact.groupBy(*MONTH).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(late).alias("late"),
        F.count_if(a > last).alias("ahead"),
        F.max(F.when(late, F.datediff(first, a))).alias("max_lag_days"),
    )


def class_mix(fact: DataFrame) -> DataFrame:
    """Arrivals per file month, visa category and class of admission, with the class's share
    of its category in that month."""
    counts = fact.groupBy(*MONTH, "visa", "visa_type").agg(arrivals_count())
    category = Window.partitionBy(*MONTH, "visa")
    return counts.select(*MONTH, "visa", "visa_type", "arrivals",
                         ratio(F.col("arrivals"), F.sum("arrivals").over(category)).alias("share"))


# Queries over a folder of raw inputs -------------------------------------------------------

def trend_seasonal(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    fact = wh.fact_of(*MONTH, "pers_country_resid", "visa")
    return seasonal_trend(fact, wh.countries)


def trend_regional(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return regional_trend(wh.fact_of("arrive_to_state"), wh.states)


def trend_demographic(spark: SparkSession, folder: str) -> DataFrame:
    return demographic_trend(Warehouse(spark, folder).fact_of("pers_age", "pers_gender", "visa"))


def arrivals_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return rollup_counts(Warehouse(spark, folder).fact_of(*MONTH, "arrive_by"))


def port_monthly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return port_traffic(Warehouse(spark, folder).fact_of(*MONTH, "arrive_port"))


def top_ports_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return top_ports(Warehouse(spark, folder).fact_of(*MONTH, "arrive_port"))


def airline_monthly_share(spark: SparkSession, folder: str) -> DataFrame:
    # Mode 1 is the raw code of 'Air'; filtering it before deduplication reaches the scan.
    air = Warehouse(spark, folder).fact_of(*MONTH, "arrive_airline", where=F.col("i94mode") == 1)
    return airline_shares(air)


def country_yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    # The two years as a range on the raw column, so the filter reaches the scan.
    in_years = (F.col("i94yr") >= 2015) & (F.col("i94yr") < 2017)
    fact = Warehouse(spark, folder).fact_of(*MONTH, "pers_country_resid", where=in_years)
    return yoy_growth(fact)


def state_arrivals_moving_avg(spark: SparkSession, folder: str) -> DataFrame:
    return state_moving_average(Warehouse(spark, folder).fact_of(*MONTH, "arrive_to_state"))


def birth_residence_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    fact = wh.fact_of("pers_country_resid", "pers_country_birth", where=F.col("i94res").isNotNull())
    return birth_mismatch(fact, wh.countries)


def distinct_port_count(spark: SparkSession, folder: str) -> DataFrame:
    # A distinct count does not depend on repeated deliveries: no dedup shuffle.
    return distinct_ports(Warehouse(spark, folder).records_of("arrive_by", "arrive_port"))


def match_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return match_rates(Warehouse(spark, folder).fact_of(*MONTH, "match_flag", "depart_date"))


def visa_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    return class_mix(Warehouse(spark, folder).fact_of(*MONTH, "visa", "visa_type"))


def late_reported_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return late_reports(Warehouse(spark, folder).fact_of(*MONTH, "arrive_date"))


# Expected results as DuckDB SQL over the raw tables, used by the tests ------------------

TREND_SEASONAL_SQL = f"""
WITH fact AS ({FACT_ARRIVALS_SQL}), countries AS ({DIM_COUNTRIES_SQL}),
c AS (SELECT arrive_year, arrive_month, pers_country_resid, visa, count(*) AS arrivals
      FROM fact GROUP BY ALL)
SELECT c.arrive_year, c.arrive_month, c.pers_country_resid, countries.name AS country, c.visa,
       c.arrivals
FROM c LEFT JOIN countries ON c.pers_country_resid = countries.id
"""

TREND_REGIONAL_SQL = f"""
WITH fact AS ({FACT_ARRIVALS_SQL}), states AS ({DIM_STATES_SQL}),
s AS (SELECT state_code, min(state) AS state FROM states GROUP BY state_code),
s2 AS (SELECT s.state_code, s.state, states.pop_total FROM s JOIN states
       ON s.state_code = states.state_code AND s.state = states.state),
c AS (SELECT arrive_to_state AS state_code, count(*) AS arrivals FROM fact GROUP BY ALL)
SELECT c.state_code, s2.state, c.arrivals, s2.pop_total,
       1000 * c.arrivals / nullif(s2.pop_total, 0) AS arrivals_per_1000
FROM c LEFT JOIN s2 ON c.state_code = s2.state_code
"""

TREND_DEMOGRAPHIC_SQL = f"""
WITH fact AS ({FACT_ARRIVALS_SQL})
SELECT CAST(10 * floor(pers_age / 10) AS INTEGER) AS age_band, pers_gender AS gender, visa,
       count(*) AS arrivals
FROM fact GROUP BY ALL
"""

ARRIVALS_ROLLUP_SQL = f"""
WITH fact AS ({FACT_ARRIVALS_SQL})
SELECT CASE grouping(arrive_year, arrive_month, arrive_by) WHEN 0 THEN 'year_month_mode'
            WHEN 1 THEN 'year_month' WHEN 3 THEN 'year' ELSE 'all' END AS level,
       arrive_year, arrive_month, arrive_by, count(*) AS arrivals
FROM fact GROUP BY ROLLUP (arrive_year, arrive_month, arrive_by)
"""

PORT_MONTHLY_TRAFFIC_SQL = f"""
WITH fact AS ({FACT_ARRIVALS_SQL}),
c AS (SELECT arrive_year, arrive_month, arrive_port, count(*) AS arrivals FROM fact GROUP BY ALL)
SELECT arrive_year, arrive_month, arrive_port, arrivals,
       arrivals / sum(arrivals) OVER (PARTITION BY arrive_year, arrive_month) AS share,
       CAST(rank() OVER (PARTITION BY arrive_year, arrive_month ORDER BY arrivals DESC)
            AS INTEGER) AS port_rank
FROM c
"""

TOP_PORTS_PER_MONTH_SQL = f"""
WITH fact AS ({FACT_ARRIVALS_SQL}),
c AS (SELECT arrive_year, arrive_month, arrive_port, count(*) AS arrivals FROM fact GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY arrive_year, arrive_month
                     ORDER BY arrivals DESC, arrive_port ASC) AS INTEGER) AS position FROM c)
SELECT arrive_year, arrive_month, position, arrive_port, arrivals FROM r WHERE position <= 10
"""

AIRLINE_MONTHLY_SHARE_SQL = f"""
WITH fact AS ({FACT_ARRIVALS_SQL}),
c AS (SELECT arrive_year, arrive_month, arrive_airline, count(*) AS arrivals
      FROM fact WHERE arrive_by = 'Air' GROUP BY ALL)
SELECT arrive_year, arrive_month, arrive_airline, arrivals,
       arrivals / sum(arrivals) OVER (PARTITION BY arrive_year, arrive_month) AS share,
       CAST(rank() OVER (PARTITION BY arrive_year, arrive_month ORDER BY arrivals DESC)
            AS INTEGER) AS airline_rank
FROM c
"""

COUNTRY_YOY_GROWTH_SQL = f"""
WITH fact AS ({FACT_ARRIVALS_SQL}),
c AS (SELECT pers_country_resid, arrive_month,
             count(*) FILTER (WHERE arrive_year = 2015) AS arrivals_2015,
             count(*) FILTER (WHERE arrive_year = 2016) AS arrivals_2016
      FROM fact WHERE arrive_year IN (2015, 2016) GROUP BY ALL)
SELECT pers_country_resid, arrive_month, arrivals_2015, arrivals_2016,
       arrivals_2016 - arrivals_2015 AS change,
       arrivals_2016 / nullif(arrivals_2015, 0) - 1 AS growth
FROM c
"""

STATE_ARRIVALS_MOVING_AVG_SQL = f"""
WITH fact AS ({FACT_ARRIVALS_SQL}),
c AS (SELECT arrive_to_state, arrive_year, arrive_month, count(*) AS arrivals
      FROM fact GROUP BY ALL),
months AS (SELECT CAST(2015 + (i // 12) AS INTEGER) AS arrive_year,
                  CAST(1 + i % 12 AS INTEGER) AS arrive_month FROM range(24) t(i)),
spine AS (SELECT s.arrive_to_state, m.arrive_year, m.arrive_month
          FROM (SELECT DISTINCT arrive_to_state FROM c) s, months m),
f AS (SELECT spine.*, coalesce(c.arrivals, 0) AS arrivals FROM spine LEFT JOIN c
      ON spine.arrive_to_state IS NOT DISTINCT FROM c.arrive_to_state
     AND spine.arrive_year = c.arrive_year AND spine.arrive_month = c.arrive_month)
SELECT arrive_to_state, arrive_year, arrive_month, arrivals,
       avg(arrivals) OVER (PARTITION BY arrive_to_state ORDER BY arrive_year, arrive_month
                           ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg
FROM f
"""

BIRTH_RESIDENCE_MISMATCH_SQL = f"""
WITH fact AS ({FACT_ARRIVALS_SQL}), countries AS ({DIM_COUNTRIES_SQL}),
c AS (SELECT pers_country_resid, count(*) AS arrivals,
             count(*) FILTER (WHERE pers_country_birth IS NOT NULL
                              AND pers_country_birth <> pers_country_resid) AS born_elsewhere,
             count(*) FILTER (WHERE pers_country_birth IS NULL) AS unknown_birth
      FROM fact WHERE pers_country_resid IS NOT NULL GROUP BY ALL)
SELECT c.pers_country_resid, countries.name AS country, arrivals, born_elsewhere, unknown_birth,
       100 * born_elsewhere / arrivals AS share_pct
FROM c LEFT JOIN countries ON c.pers_country_resid = countries.id
"""

DISTINCT_PORT_COUNT_SQL = f"""
WITH fact AS ({FACT_ARRIVALS_SQL})
SELECT arrive_by, count(DISTINCT arrive_port) + max(CASE WHEN arrive_port IS NULL THEN 1 ELSE 0 END)
       AS distinct_ports
FROM fact GROUP BY ALL
"""

MATCH_RATE_BY_MONTH_SQL = f"""
WITH fact AS ({FACT_ARRIVALS_SQL})
SELECT arrive_year, arrive_month, count(*) AS records,
       count(*) FILTER (WHERE match_flag = 'M') AS matched,
       count(*) FILTER (WHERE depart_date IS NOT NULL) AS departed,
       100 * count(*) FILTER (WHERE match_flag = 'M') / count(*) AS match_pct
FROM fact GROUP BY ALL
"""

LATE_REPORTED_ARRIVALS_SQL = f"""
WITH fact AS ({FACT_ARRIVALS_SQL}),
f AS (SELECT *, make_date(arrive_year, arrive_month, 1) AS first_day FROM fact)
SELECT arrive_year, arrive_month, count(*) AS records,
       count(*) FILTER (WHERE arrive_date < first_day) AS late,
       count(*) FILTER (WHERE arrive_date > last_day(first_day)) AS ahead,
       CAST(max(CASE WHEN arrive_date < first_day THEN first_day - arrive_date END) AS INTEGER)
         AS max_lag_days
FROM f GROUP BY ALL
"""

VISA_TYPE_MIX_SQL = f"""
WITH fact AS ({FACT_ARRIVALS_SQL}),
c AS (SELECT arrive_year, arrive_month, visa, visa_type, count(*) AS arrivals FROM fact GROUP BY ALL)
SELECT arrive_year, arrive_month, visa, visa_type, arrivals,
       arrivals / sum(arrivals) OVER (PARTITION BY arrive_year, arrive_month, visa) AS share
FROM c
"""
