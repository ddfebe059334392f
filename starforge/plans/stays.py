"""Lengths of stay, visitors present per day, overstays, daily anomalies and load validation.

Exact order statistics are computed from counts per distinct stay length
(whole days, so a few thousand values), never by gathering a group's rows.
Day-level series are built from per-day counts, bounded by the calendar.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions import cast_integer, day_span, epoch_days_to_date, parse_mmddyyyy
from starforge.operators.dimensional import with_scalars
from starforge.plans.warehouse import (
    FACT_ARRIVALS_SQL,
    FACT_PARTITIONS,
    Warehouse,
    shape_fact,
)
from starforge.session import new_run_folder
from starforge.sources import read_parquet, write_partitioned, write_table

DEFAULT_AS_OF = date(2017, 1, 1)
TRAILING_DAYS = 28
MIN_ANOMALY_ARRIVALS = 5
ANOMALY_SIGMAS = 3.0
MAX_AGE = 120
QUANTILES = (0.5, 0.9, 0.99)


def stay_lengths(fact: DataFrame) -> DataFrame:
    return (fact.where(F.col("arrive_date").isNotNull() & F.col("depart_date").isNotNull())
            .select("visa", day_span("depart_date", "arrive_date").alias("stay_days")))


def stay_statistics(fact: DataFrame) -> DataFrame:
    """records, min, max, mean and exact median of stay length per visa category.

    One aggregation to counts per (visa, stay length), then a running count
    per visa over those distinct lengths finds the median.
    """
    dist = (stay_lengths(fact).groupBy("visa", "stay_days")
            .agg(F.count(F.lit(1)).alias("n")))
    per_visa = Window.partitionBy("visa")
    running = per_visa.orderBy("stay_days").rowsBetween(Window.unboundedPreceding,
                                                        Window.currentRow)
    ranked = dist.select("visa", "stay_days", "n",
                         F.sum("n").over(running).alias("cum"),
                         F.sum("n").over(per_visa).alias("total"))
    return ranked.groupBy("visa").agg(
        F.sum("n").alias("records"),
        F.min("stay_days").alias("min_days"),
        F.max("stay_days").alias("max_days"),
        (F.sum(F.col("n") * F.col("stay_days")) / F.sum("n")).alias("mean_days"),
        F.min(F.when(F.col("cum") * 2 >= F.col("total"), F.col("stay_days"))).alias("median_days"))


def stay_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of stay length per visa (rank error about 1/accuracy)."""
    q = F.percentile_approx("stay_days", list(QUANTILES), accuracy)
    out = stay_lengths(fact).groupBy("visa").agg(q.alias("q"))
    return out.select("visa", *[F.col("q")[i].cast("int").alias(f"p{round(p * 100)}")
                                for i, p in enumerate(QUANTILES)])


def overstays(fact: DataFrame, as_of: date) -> DataFrame:
    allowed = parse_mmddyyyy("allow_stay_until")
    return (fact.where(F.col("depart_date").isNull() & (allowed < F.lit(as_of)))
            .select("i94_id", "arrive_date", allowed.alias("allowed_until"),
                    F.datediff(F.lit(as_of), allowed).alias("days_over")))


def survival_curve(fact: DataFrame, as_of: date) -> DataFrame:
    """Share of visitors still present `day` days after arrival, per visa category.

    A stay without a departure by `as_of` is open: it counts as present up to its last observed day and
    then leaves the number at risk (the product-limit estimate). Stays are counted per day first, so the
    running totals and products run over days, not over records. Departures before arrival are left out.
    """
    arrived, departed, end = F.col("arrive_date"), F.col("depart_date"), F.lit(as_of)
    known = F.coalesce(departed <= end, F.lit(False))
    per_day = (fact.where((arrived <= end) & F.coalesce(departed >= arrived, F.lit(True)))
               .groupBy("visa", day_span(F.when(known, departed).otherwise(end), "arrive_date").alias("day"))
               .agg(F.count(F.lit(1)).alias("observed"), F.count_if(known).alias("ended")))
    later = Window.partitionBy("visa").orderBy(F.desc("day"))
    at_risk = per_day.withColumn("at_risk", F.sum("observed").over(later)).where("ended > 0")
    earlier = Window.partitionBy("visa").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return at_risk.select("visa", "day", "at_risk", "ended",
                          F.product(1 - F.col("ended") / F.col("at_risk")).over(earlier).alias("remaining"))


def running_totals(per_day: DataFrame, day: str, columns: list[str]) -> DataFrame:
    """Add the running sum of each column, ordered by `day`, as a two-level prefix sum.

    Days are grouped by year. A year's running offset is the sum of all earlier
    years (one row per year, so that window is tiny), and the running sum
    within a year is a window partitioned by year. No window ever holds the
    whole series in one task.
    """
    with_year = per_day.withColumn("_year", F.year(day))
    totals = with_year.groupBy("_year").agg(*[F.sum(c).alias(f"_t_{c}") for c in columns])
    earlier = Window.orderBy("_year").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_year", *[F.coalesce(F.sum(f"_t_{c}").over(earlier), F.lit(0))
                                       .alias(f"_o_{c}") for c in columns])
    within = Window.partitionBy("_year").orderBy(day).rowsBetween(Window.unboundedPreceding,
                                                                   Window.currentRow)
    joined = with_year.join(F.broadcast(offsets), "_year")
    return joined.select(*per_day.columns, *[
        (F.col(f"_o_{c}") + F.sum(c).over(within)).alias(f"running_{c}") for c in columns])


def daily_presence(fact: DataFrame) -> DataFrame:
    """Arrivals, departures, visitors present and open stays for every day of the arrival span.

    Each record becomes at most two events (its arrival and its departure day);
    per-day sums of the events, on a spine of days, give the running totals.
    """
    a, d = F.col("arrive_date"), F.col("depart_date")
    recs = fact.where(a.isNotNull())
    stays = (d.isNotNull() & (d > a)).cast("int")
    events = recs.select(F.explode(F.array(
        F.struct(a.alias("day"), F.lit(1).alias("arrived"), F.lit(0).alias("departed"),
                 stays.alias("delta"), d.isNull().cast("int").alias("opened")),
        F.struct(d.alias("day"), F.lit(0).alias("arrived"), F.lit(1).alias("departed"),
                 (-stays).alias("delta"), F.lit(0).alias("opened")),
    )).alias("e")).select("e.*").where(F.col("day").isNotNull())
    per_day = events.groupBy("day").agg(*[F.sum(c).alias(c) for c in
                                          ("arrived", "departed", "delta", "opened")])
    bounds = recs.agg(F.min(a).alias("first"), F.max(a).alias("last"))
    spine = bounds.select(F.explode(F.sequence("first", "last")).alias("day"))
    filled = spine.join(per_day, "day", "left").na.fill(
        0, ["arrived", "departed", "delta", "opened"])
    summed = running_totals(filled, "day", ["delta", "opened"])
    return summed.select(
        "day",
        F.col("arrived").cast("bigint").alias("arrived"),
        F.col("departed").cast("bigint").alias("departed"),
        F.col("running_delta").cast("bigint").alias("present"),
        F.col("running_opened").cast("bigint").alias("open_stays"))


def port_anomalies(fact: DataFrame, window_days: int = TRAILING_DAYS,
                   min_arrivals: int = MIN_ANOMALY_ARRIVALS,
                   sigmas: float = ANOMALY_SIGMAS) -> DataFrame:
    """Days on which a port's arrivals exceed its trailing mean by `sigmas` deviations.

    Days without arrivals count as 0 in the trailing window; instead of
    materializing them, the window sums counts and squared counts over the
    days that have arrivals and divides by the full window length.
    """
    a = F.col("arrive_date")
    recs = fact.where(a.isNotNull())
    bounds = recs.agg(F.min(a).alias("_first"))
    counts = recs.groupBy("arrive_port", a.alias("day")).agg(F.count(F.lit(1)).alias("arrivals"))
    numbered = with_scalars(counts, bounds).withColumn("_dn", F.datediff("day", "_first"))
    trailing = Window.partitionBy("arrive_port").orderBy("_dn").rangeBetween(-window_days, -1)
    c = F.col("arrivals").cast("double")
    s1 = F.coalesce(F.sum(c).over(trailing), F.lit(0.0))
    s2 = F.coalesce(F.sum(c * c).over(trailing), F.lit(0.0))
    stats = numbered.select("arrive_port", "day", "arrivals", "_dn",
                            (s1 / window_days).alias("trailing_mean"),
                            (s2 / window_days).alias("_mean_sq"))
    sd = F.sqrt(F.greatest(F.col("_mean_sq") - F.col("trailing_mean") ** 2, F.lit(0.0)))
    return (stats.withColumn("trailing_sd", sd)
            .where((F.col("_dn") >= window_days) & (F.col("arrivals") >= min_arrivals)
                   & (F.col("arrivals") > F.col("trailing_mean") + sigmas * F.col("trailing_sd")))
            .select("arrive_port", "day", "arrivals", "trailing_mean", "trailing_sd"))


def rule_checks(columns: dict[str, Column] | None = None) -> list[tuple[str, Column]]:
    """Validation rules over fact columns: name and the condition that breaks it.

    `columns` may give the fact columns as expressions over other inputs (the raw record).
    """
    cols = columns or {}
    a = cols.get("arrive_date", F.col("arrive_date"))
    d = cols.get("depart_date", F.col("depart_date"))
    age = cols.get("pers_age", F.col("pers_age"))
    return [
        ("arrive_date_missing", a.isNull()),
        ("age_out_of_range", age.isNotNull() & ((age < 0) | (age > MAX_AGE))),
        ("departs_before_arrival", a.isNotNull() & d.isNotNull() & (d < a)),
    ]


def broken_rules(columns: dict[str, Column] | None = None) -> Column:
    """Array of the names of the rules a fact row breaks (empty when valid)."""
    flags = [F.when(cond, F.lit(name)) for name, cond in rule_checks(columns)]
    return F.filter(F.array(*flags), lambda r: r.isNotNull())


def quarantine_rows(fact: DataFrame) -> DataFrame:
    """One row per (record, rule broken)."""
    return fact.select("i94_id", F.explode(broken_rules()).alias("rule"))


def load_with_quarantine(raw_arrivals: DataFrame, out_folder: str) -> dict[str, str]:
    """Write valid records to i94data and rule breakers, with their rules, to quarantine.

    The rules are decided on each raw row (copies are identical, so a record
    and its copies agree) before deduplication. The large valid part and the
    small quarantined part are then each deduplicated and written in one pass,
    and nothing is cached.
    """
    out = out_folder.rstrip("/")
    paths = {"i94data": f"{out}/i94data", "quarantine": f"{out}/quarantine"}
    raw_rules = broken_rules({"arrive_date": epoch_days_to_date("arrdate"),
                              "depart_date": epoch_days_to_date("depdate"),
                              "pers_age": cast_integer("i94bir")})
    flagged = raw_arrivals.withColumn("_rules", raw_rules)
    valid = shape_fact(flagged.where(F.size("_rules") == 0).drop("_rules"), clustered=True)
    write_partitioned(valid, paths["i94data"], FACT_PARTITIONS)
    held = shape_fact(flagged.where(F.size("_rules") > 0).drop("_rules"))
    write_table(held.withColumn("_rules", broken_rules())
                .select("*", F.explode("_rules").alias("rule")).drop("_rules"),
                paths["quarantine"])
    return paths


def match_lag(fact: DataFrame) -> DataFrame:
    """Per port, the days between arrival and matched departure of records flagged as matched.

    Lags are counted per port first, so the median comes from counts: the smallest lag that at
    least half of the dated records do not exceed.
    """
    lags = (fact.where(F.col("match_flag") == "M")
            .groupBy("arrive_port", F.datediff("depart_date", "arrive_date").alias("lag"))
            .agg(F.count(F.lit(1)).alias("n")))
    up_to = F.sum(F.when(F.col("lag").isNotNull(), F.col("n"))).over(
        Window.partitionBy("arrive_port").orderBy(F.col("lag").asc_nulls_last()))
    dated = F.sum(F.when(F.col("lag").isNotNull(), F.col("n"))).over(Window.partitionBy("arrive_port"))
    ranked = lags.select("*", up_to.alias("up_to"), dated.alias("of"))
    return ranked.groupBy("arrive_port").agg(
        F.sum("n").alias("matched"),
        F.coalesce(F.max("of"), F.lit(0)).alias("dated"),
        F.min("lag").alias("min_days"), F.max("lag").alias("max_days"),
        (F.sum(F.col("lag") * F.col("n")) / F.max("of")).alias("mean_days"),
        F.min(F.when(2 * F.col("up_to") >= F.col("of"), F.col("lag"))).alias("median_days"))


# Queries over a folder of raw inputs -------------------------------------------------------

def _both_dates() -> Column:
    return epoch_days_to_date("arrdate").isNotNull() & epoch_days_to_date("depdate").isNotNull()


def stay_length_by_visa(spark: SparkSession, folder: str) -> DataFrame:
    fact = Warehouse(spark, folder).fact_of("visa", "arrive_date", "depart_date",
                                            where=_both_dates())
    return stay_statistics(fact)


def stay_length_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    fact = Warehouse(spark, folder).fact_of("visa", "arrive_date", "depart_date",
                                            where=_both_dates())
    return stay_quantiles(fact)


def stay_survival_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of visitors still in the country by days since arrival, as known on DEFAULT_AS_OF."""
    fact = Warehouse(spark, folder).fact_of("arrive_date", "depart_date", "visa")
    return survival_curve(fact, DEFAULT_AS_OF)


def overstay_candidates(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    ended = (epoch_days_to_date("depdate").isNull()
             & (parse_mmddyyyy("dtaddto") < F.lit(as_of)))
    fact = Warehouse(spark, folder).fact_of("i94_id", "arrive_date", "depart_date",
                                            "allow_stay_until", where=ended)
    return overstays(fact, as_of)


def in_country_daily(spark: SparkSession, folder: str) -> DataFrame:
    return daily_presence(Warehouse(spark, folder).fact_of("arrive_date", "depart_date"))


def daily_port_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return port_anomalies(Warehouse(spark, folder).fact_of("arrive_port", "arrive_date"))


def validate_arrivals_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load valid records into a new warehouse folder, set the rest aside; return the rule rows."""
    out = new_run_folder(spark, "validated")
    paths = load_with_quarantine(Warehouse(spark, folder).raw.arrivals, out)
    return read_parquet(spark, paths["quarantine"]).select("i94_id", "rule")


def departure_match_lag(spark: SparkSession, folder: str) -> DataFrame:
    return match_lag(Warehouse(spark, folder).fact_of("arrive_port", "arrive_date", "depart_date", "match_flag"))


# Expected results as DuckDB SQL over the raw tables, used by the tests ------------------

STAY_LENGTH_BY_VISA_SQL = f"""
WITH fact AS ({FACT_ARRIVALS_SQL}),
s AS (SELECT visa, CAST(depart_date - arrive_date AS INTEGER) AS stay_days FROM fact
      WHERE arrive_date IS NOT NULL AND depart_date IS NOT NULL)
SELECT visa, count(*) AS records, min(stay_days) AS min_days, max(stay_days) AS max_days,
       avg(stay_days) AS mean_days, CAST(quantile_disc(stay_days, 0.5) AS INTEGER) AS median_days
FROM s GROUP BY visa
"""

OVERSTAY_CANDIDATES_SQL = f"""
WITH fact AS ({FACT_ARRIVALS_SQL}),
f AS (SELECT *, CASE WHEN regexp_full_match(allow_stay_until, '[0-9]{{8}}')
                     THEN TRY_CAST(try_strptime(allow_stay_until, '%m%d%Y') AS DATE) END
                  AS allowed_until FROM fact)
SELECT i94_id, arrive_date, allowed_until,
       CAST(DATE '2017-01-01' - allowed_until AS INTEGER) AS days_over
FROM f WHERE depart_date IS NULL AND allowed_until < DATE '2017-01-01'
"""

IN_COUNTRY_DAILY_SQL = f"""
WITH fact AS (SELECT * FROM ({FACT_ARRIVALS_SQL}) WHERE arrive_date IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(arrive_date), max(arrive_date), INTERVAL 1 DAY))
                     AS DATE) AS day FROM fact)
SELECT day,
       (SELECT count(*) FROM fact WHERE arrive_date = day) AS arrived,
       (SELECT count(*) FROM fact WHERE depart_date = day) AS departed,
       (SELECT count(*) FROM fact WHERE arrive_date <= day AND day < depart_date) AS present,
       (SELECT count(*) FROM fact WHERE arrive_date <= day AND depart_date IS NULL) AS open_stays
FROM days
"""

DAILY_PORT_ANOMALIES_SQL = f"""
WITH fact AS (SELECT * FROM ({FACT_ARRIVALS_SQL}) WHERE arrive_date IS NOT NULL),
b AS (SELECT min(arrive_date) AS first, max(arrive_date) AS last FROM fact),
days AS (SELECT CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
ports AS (SELECT DISTINCT arrive_port FROM fact),
c AS (SELECT arrive_port, arrive_date AS day, count(*) AS n FROM fact GROUP BY ALL),
grid AS (SELECT p.arrive_port, d.day, coalesce(c.n, 0) AS n
         FROM ports p CROSS JOIN days d
         LEFT JOIN c ON c.arrive_port = p.arrive_port AND c.day = d.day),
w AS (SELECT arrive_port, day, n,
             avg(n) OVER t AS trailing_mean, stddev_pop(n) OVER t AS trailing_sd,
             count(*) OVER t AS k
      FROM grid
      WINDOW t AS (PARTITION BY arrive_port ORDER BY day
                   ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT arrive_port, day, n AS arrivals, trailing_mean, trailing_sd FROM w
WHERE k = 28 AND n >= 5 AND n > trailing_mean + 3 * trailing_sd
"""

VALIDATE_ARRIVALS_QUARANTINE_SQL = f"""
WITH fact AS ({FACT_ARRIVALS_SQL})
SELECT i94_id, 'arrive_date_missing' AS rule FROM fact WHERE arrive_date IS NULL
UNION ALL SELECT i94_id, 'age_out_of_range' FROM fact WHERE pers_age < 0 OR pers_age > 120
UNION ALL SELECT i94_id, 'departs_before_arrival' FROM fact WHERE depart_date < arrive_date
"""

DEPARTURE_MATCH_LAG_SQL = f"""
WITH m AS (SELECT arrive_port, depart_date - arrive_date AS lag
           FROM ({FACT_ARRIVALS_SQL}) WHERE match_flag = 'M')
SELECT arrive_port, count(*) AS matched, count(lag) AS dated,
       CAST(min(lag) AS INTEGER) AS min_days, CAST(max(lag) AS INTEGER) AS max_days, avg(lag) AS mean_days,
       CAST(quantile_disc(lag, 0.5) AS INTEGER) AS median_days
FROM m GROUP BY arrive_port
"""

STAY_SURVIVAL_CURVE_SQL = f"""
WITH f AS (SELECT *, depart_date IS NOT NULL AND depart_date <= DATE '{DEFAULT_AS_OF}' AS known FROM ({FACT_ARRIVALS_SQL})
           WHERE arrive_date <= DATE '{DEFAULT_AS_OF}' AND (depart_date IS NULL OR depart_date >= arrive_date)),
s AS (SELECT visa, known, CAST((CASE WHEN known THEN depart_date ELSE DATE '{DEFAULT_AS_OF}' END) - arrive_date AS INTEGER) AS day FROM f),
d AS (SELECT visa, day, count(*) FILTER (WHERE known) AS ended, count(*) AS seen FROM s GROUP BY ALL),
r AS (SELECT visa, day, ended, sum(seen) OVER (PARTITION BY visa ORDER BY day DESC) AS at_risk FROM d)
SELECT visa, day, CAST(at_risk AS BIGINT) AS at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY visa ORDER BY day) AS remaining
FROM r WHERE ended > 0
"""
