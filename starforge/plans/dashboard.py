"""A dashboard table of daily arrivals that is kept current from newly added records alone.

Each load stores partial aggregates of the days it covers: counts, sums and sets of countries, which can
be merged. A ledger names the load that last covered each day, so a day that is loaded again replaces
itself. The table is then merged anew from the partials, only for the arrival months that changed. A load
that was stopped is finished by the next one. One load at a time may run on a dashboard.
"""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans.warehouse import FACT_ARRIVALS_SQL, FACT_COLUMNS, distinct_raw, record_tasks
from starforge.session import new_run_folder
from starforge.sources import RawInputs, append_rows, read_if_exists, replace_partitions

GROUPS = ["arrive_date", "arrive_to_state", "visa"]
MEASURES = ["pers_country_resid", "pers_age"]
# Stands for the day of records whose day is missing or unreadable; they come with the first load.
UNDATED = "undated"
GROUP_SCHEMA = "arrive_date date, arrive_to_state string, visa string, arrivals long, "
PARTIAL_SCHEMA = GROUP_SCHEMA + "age_sum long, ages long, countries array<int>, day string, load string, month string"
TABLE_SCHEMA = GROUP_SCHEMA + "countries long, mean_age double, month string"
LEDGER_SCHEMA = "load string, day string"


def added_day(column: str = "dtadfile") -> Column:
    """The day on which a record was added, as yyyymmdd text, or `UNDATED`."""
    readable = F.col(column).rlike("^[0-9]{8}$") & F.try_to_timestamp(F.col(column), F.lit("yyyyMMdd")).isNotNull()
    return F.when(readable, F.col(column)).otherwise(F.lit(UNDATED))


def days_added(raw_arrivals: DataFrame) -> list[date]:
    """The days on which records were added, in order (one entry per calendar day at most)."""
    rows = raw_arrivals.select(added_day().alias("day")).where(F.col("day") != UNDATED).distinct().collect()
    return sorted(date(int(r.day[:4]), int(r.day[4:6]), int(r.day[6:])) for r in rows)


def partial_counts(raw_arrivals: DataFrame) -> DataFrame:
    """Mergeable aggregates of the records per day added and dashboard group."""
    spec = [s for s in FACT_COLUMNS if s[0] in (*GROUPS, *MEASURES)]
    records = distinct_raw(raw_arrivals, ["dtadfile", *[src for _, src, _ in spec]]).select(
        added_day().alias("day"), *[fn(src).alias(name) for name, src, fn in spec])
    tasks = record_tasks(raw_arrivals)
    if tasks:
        # Of a large table, no task sees enough of a group's records to make merging its partial sets pay.
        records = records.repartition(*tasks, "day", *GROUPS)
    return records.groupBy("day", *GROUPS).agg(
        F.count(F.lit(1)).alias("arrivals"), F.sum("pers_age").alias("age_sum"), F.count("pers_age").alias("ages"),
        # At most one entry for each country code.
        F.collect_set("pers_country_resid").alias("countries"))


def merge_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("month", *GROUPS).agg(
        F.sum("arrivals").alias("arrivals"),
        F.size(F.array_distinct(F.flatten(F.collect_list("countries")))).cast("long").alias("countries"),
        (F.sum("age_sum") / F.when(F.sum("ages") > 0, F.sum("ages"))).alias("mean_age"))


def _rows(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """A stored table with its declared types, empty if nothing was written yet."""
    found = read_if_exists(spark, folder, schema)
    return spark.createDataFrame([], schema) if found is None else found


def read_dashboard(spark: SparkSession, dashboard: str) -> DataFrame:
    """arrivals, countries and mean_age per arrival date, destination state and visa category."""
    return _rows(spark, f"{dashboard}/table", TABLE_SCHEMA).drop("month")


def load_days(spark: SparkSession, raw_arrivals: DataFrame, dashboard: str, first: date, last: date) -> None:
    """Bring the dashboard up to date with the records added from `first` to `last`.

    Days can come in any order, in any number per load, and again: a repeated day replaces what it
    contributed before. Only groups that the days' records fall into change.
    """
    ledger = {(r.load, r.day) for r in _rows(spark, f"{dashboard}/ledger", LEDGER_SCHEMA).collect()}
    days = [f"{first + timedelta(n):%Y%m%d}" for n in range((last - first).days + 1)]
    wanted = F.col("dtadfile").between(days[0], days[-1]) & (added_day() != UNDATED)
    if UNDATED not in {day for _, day in ledger}:
        days.append(UNDATED)
        wanted = wanted | (added_day() == UNDATED)
    load = f"{max((int(name[:8]) for name, _ in ledger), default=0) + 1:08d}-{uuid.uuid4().hex}"
    month = F.coalesce(F.date_format("arrive_date", "yyyy-MM"), F.lit(UNDATED))
    append_rows(partial_counts(raw_arrivals.where(wanted)).withColumn("load", F.lit(load)).withColumn("month", month),
                f"{dashboard}/partials", ["load", "month"])
    # The load counts from here on; what was written before is ignored if it stops earlier.
    entries = spark.createDataFrame([(load, day) for day in days], LEDGER_SCHEMA)
    append_rows(entries.coalesce(1), f"{dashboard}/ledger")
    publish(spark, dashboard)


def publish(spark: SparkSession, dashboard: str) -> None:
    """Merge the months that loads changed since the table was last brought up to date."""
    ledger = [(r.load, r.day) for r in _rows(spark, f"{dashboard}/ledger", LEDGER_SCHEMA).collect()]
    published = {r.load for r in _rows(spark, f"{dashboard}/published", "load string").collect()}
    pending = sorted({load for load, _ in ledger} - published)
    if not pending:
        return
    changed_days = {day for load, day in ledger if load in pending}
    involved = sorted({load for load, day in ledger if day in changed_days})
    latest = spark.createDataFrame([(load, day) for day, load in {day: load for load, day in sorted(ledger)}.items()],
                                   LEDGER_SCHEMA)
    partials = _rows(spark, f"{dashboard}/partials", PARTIAL_SCHEMA)
    changed = partials.where(F.col("load").isin(involved)).join(
        F.broadcast(spark.createDataFrame([(d,) for d in sorted(changed_days)], "day string")), "day")
    months = [r.month for r in changed.select("month").distinct().collect()]
    # The ledger's latest loads are one row per calendar day, so they can always be broadcast.
    current = partials.where(F.col("month").isin(months)).join(F.broadcast(latest), ["load", "day"])
    filled = {r.month for r in current.select("month").distinct().collect()}
    if filled:
        replace_partitions(merge_partials(current).repartition("month"), f"{dashboard}/table", ["month"])
    for gone in set(months) - filled:
        # A dynamic overwrite leaves partitions alone that it has no rows for.
        (spark.createDataFrame([], TABLE_SCHEMA).drop("month")
         .write.mode("overwrite").parquet(f"{dashboard}/table/month={gone}"))
    append_rows(spark.createDataFrame([(load,) for load in pending], "load string").coalesce(1), f"{dashboard}/published")


def refresh_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Load all days but the last two at once, then each of those by itself; returns the table."""
    arrivals, dashboard = RawInputs(spark, folder).arrivals, new_run_folder(spark, "dashboard")
    days = days_added(arrivals) or [date(1970, 1, 1)]
    late = days[1:][-2:]
    load_days(spark, arrivals, dashboard, days[0], days[-1 - len(late)])
    for day in late:
        load_days(spark, arrivals, dashboard, day, day)
    return read_dashboard(spark, dashboard)


REFRESH_DASHBOARD_SQL = f"""
SELECT arrive_date, arrive_to_state, visa, count(*) AS arrivals, count(DISTINCT pers_country_resid) AS countries,
       avg(pers_age) AS mean_age
FROM ({FACT_ARRIVALS_SQL}) GROUP BY ALL
"""
