"""Temperature series of the home-country states: monthly normals, anomalies and trends.

All statistics are grouped aggregations per state (and month); the trend is an
ordinary least-squares slope from population covariance and variance, which
Spark merges map-side like any other aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.plans.trends import state_by_code
from starforge.plans.warehouse import (
    DIM_STATES_SQL,
    FACT_ARRIVALS_SQL,
    STAGE_TEMPERATURES_SQL,
    Warehouse,
    shape_temperatures,
)
from starforge.sources import RawInputs

TOP_ANOMALIES = 5


def usable(temps: DataFrame) -> DataFrame:
    return temps.where(F.col("date").isNotNull() & F.col("temp_avg").isNotNull())


def climatology(temps: DataFrame) -> DataFrame:
    return (usable(temps).groupBy("state", F.month("date").alias("month"))
            .agg(F.avg("temp_avg").alias("mean_temp"), F.count(F.lit(1)).alias("years")))


def anomalies(temps: DataFrame, top: int = TOP_ANOMALIES) -> DataFrame:
    """Per state, the `top` months furthest from their calendar month's mean."""
    rows = usable(temps).withColumn("month", F.month("date"))
    normals = climatology(temps)
    joined = rows.join(normals, ["state", "month"]).withColumn(
        "anomaly", F.col("temp_avg") - F.col("mean_temp"))
    order = (Window.partitionBy("state")
             .orderBy(F.abs(F.col("anomaly")).desc(), F.col("date").asc()))
    ranked = joined.withColumn("position", F.row_number().over(order))
    return ranked.where(F.col("position") <= top).select(
        "state", "position", "date", "temp_avg", "anomaly")


def warming_trend(temps: DataFrame) -> DataFrame:
    """Least-squares slope of temperature on fractional year, per decade, per state."""
    x = (F.year("date") + (F.month("date") - 1) / 12.0).alias("x")
    rows = usable(temps).select("state", x, "temp_avg")
    out = rows.groupBy("state").agg(
        F.count(F.lit(1)).alias("points"),
        F.count_distinct("x").alias("_xs"),
        F.covar_pop("x", "temp_avg").alias("_cov"),
        F.var_pop("x").alias("_var"),
        F.avg("temp_avg").alias("mean_temp"))
    slope = F.when(F.col("_xs") >= 2, F.lit(10.0) * F.col("_cov") / F.col("_var"))
    return out.select("state", "points", slope.alias("slope_per_decade"), "mean_temp")


def arrivals_climate(fact: DataFrame, states: DataFrame, temps: DataFrame) -> DataFrame:
    """Arrivals per destination state and calendar month of arrival, beside the state's normal
    temperature for that month.

    Destination codes take their names from the state dimension, which spells
    them out as the temperature series does; case and outer spaces do not
    matter. Arrivals are counted first, so only one row per state and month
    meets the lookups.
    """
    counts = (fact.where(F.col("arrive_date").isNotNull())
              .groupBy("arrive_to_state", F.month("arrive_date").alias("month"))
              .agg(F.count(F.lit(1)).alias("arrivals")))
    names = state_by_code(states).select(F.col("state_code").alias("arrive_to_state"),
                                         F.col("state").alias("state_name"),
                                         F.upper(F.trim("state")).alias("_key"))
    normals = climatology(temps).select(F.upper(F.trim("state")).alias("_key"), "month",
                                        "mean_temp")
    named = counts.join(names, "arrive_to_state", "left")
    return (named.join(normals, ["_key", "month"], "left")
            .select("arrive_to_state", "state_name", "month", "arrivals", "mean_temp"))


# Queries over a folder of raw inputs -------------------------------------------------------

def state_temperature_climatology(spark: SparkSession, folder: str) -> DataFrame:
    return climatology(shape_temperatures(RawInputs(spark, folder).temperatures))


def temperature_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies(shape_temperatures(RawInputs(spark, folder).temperatures))


def state_temperature_trend(spark: SparkSession, folder: str) -> DataFrame:
    return warming_trend(shape_temperatures(RawInputs(spark, folder).temperatures))


def arrivals_with_climate(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return arrivals_climate(wh.fact_of("arrive_to_state", "arrive_date"),
                            wh.states, shape_temperatures(wh.raw.temperatures))


# Expected results as DuckDB SQL over the raw tables, used by the tests ------------------

_USABLE = f"SELECT * FROM ({STAGE_TEMPERATURES_SQL}) WHERE date IS NOT NULL AND temp_avg IS NOT NULL"

STATE_TEMPERATURE_CLIMATOLOGY_SQL = f"""
SELECT state, CAST(month(date) AS INTEGER) AS month, avg(temp_avg) AS mean_temp, count(*) AS years
FROM ({_USABLE}) GROUP BY ALL
"""

TEMPERATURE_ANOMALIES_SQL = f"""
WITH t AS ({_USABLE}),
c AS (SELECT state, month(date) AS month, avg(temp_avg) AS mean_temp FROM t GROUP BY ALL),
a AS (SELECT t.state, t.date, t.temp_avg, t.temp_avg - c.mean_temp AS anomaly
      FROM t JOIN c ON t.state = c.state AND month(t.date) = c.month),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY state ORDER BY abs(anomaly) DESC, date)
                     AS INTEGER) AS position FROM a)
SELECT state, position, date, temp_avg, anomaly FROM r WHERE position <= 5
"""

STATE_TEMPERATURE_TREND_SQL = f"""
WITH t AS (SELECT state, year(date) + (month(date) - 1) / 12 AS x, temp_avg FROM ({_USABLE}))
SELECT state, count(*) AS points,
       CASE WHEN count(DISTINCT x) >= 2 THEN 10 * regr_slope(temp_avg, x) END AS slope_per_decade,
       avg(temp_avg) AS mean_temp
FROM t GROUP BY state
"""

ARRIVALS_WITH_CLIMATE_SQL = f"""
WITH fact AS ({FACT_ARRIVALS_SQL}),
s AS (SELECT state_code AS code, min(state) AS label FROM ({DIM_STATES_SQL}) GROUP BY state_code),
n AS (SELECT upper(trim(state)) AS k, month(date) AS month, avg(temp_avg) AS mean_temp
      FROM ({_USABLE}) GROUP BY ALL),
c AS (SELECT arrive_to_state, CAST(month(arrive_date) AS INTEGER) AS month, count(*) AS arrivals
      FROM fact WHERE arrive_date IS NOT NULL GROUP BY ALL)
SELECT c.arrive_to_state, s.label AS state_name, c.month, c.arrivals, n.mean_temp
FROM c LEFT JOIN s ON c.arrive_to_state = s.code
LEFT JOIN n ON upper(trim(s.label)) = n.k AND c.month = n.month
"""
