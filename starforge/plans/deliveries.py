"""Monthly deliveries: how the mix of values of each column moves from month to month, and a profile of
all records that each delivery brings up to date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions import percentage
from starforge.operators.sketches import column_sketches, running_profile
from starforge.plans.maintenance import delivery_months
from starforge.plans.warehouse import distinct_raw
from starforge.session import new_run_folder, staged
from starforge.sources import RawInputs, replace_partitions

DRIFT_COLUMNS = ("i94cit", "i94res", "i94port", "i94mode", "i94addr", "i94visa", "visapost", "entdepa", "entdepd",
                 "gender", "airline", "visatype")


def value_counts(raw_arrivals: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Records per delivery month, column and value, from one pass over the records.

    `position` numbers the months that occur, in time order.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    counts = (distinct_raw(raw_arrivals, ["i94yr", "i94mon", *columns])
              .select(F.col("i94yr").cast("int").alias("year"), F.col("i94mon").cast("int").alias("month"),
                      F.explode(cells).alias("cell"))
              .groupBy("year", "month", "cell.column", "cell.value").agg(F.count(F.lit(1)).alias("n")))
    counts = staged(counts, "value-counts")
    # A row per delivery month: the only window without a partition.
    months = counts.select("year", "month").distinct().withColumn("position", F.row_number().over(Window.orderBy("year", "month")))
    return counts.join(F.broadcast(months), ["year", "month"])


def delivery_drift(counts: DataFrame) -> DataFrame:
    """null_pct, new_values and distance to the month before, per month and column of `value_counts`.

    Each value's share counts for its own month and, negatively, for the next one. What remains of a value
    in a month is the difference of the two shares.
    """
    total = F.sum("n").over(Window.partitionBy("position", "column"))
    # One window partition holds the months of one value.
    first = F.min("position").over(Window.partitionBy("column", "value"))
    counts = counts.withColumns({"share": F.col("n") / total, "first": first})
    months = counts.groupBy("year", "month", "position", "column").agg(
        percentage(F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)), F.sum("n")).alias("null_pct"),
        F.count_if(F.col("value").isNotNull() & (F.col("first") == F.col("position"))).alias("new_values"))
    moved = counts.select("column", "value", F.explode(F.array(
        F.struct("position", F.col("share").alias("change")),
        F.struct((F.col("position") + 1).alias("position"), (-F.col("share")).alias("change")))).alias("s"))
    distance = (moved.groupBy("column", "value", "s.position").agg(F.abs(F.sum("s.change")).alias("change"))
                .groupBy("column", "position").agg((F.sum("change") / 2).alias("distance")))
    return months.join(distance, ["position", "column"]).select(
        "year", "month", "column", "null_pct", "new_values", F.when(F.col("position") > 1, F.col("distance")).alias("distance"))


def delivery_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """How each coded column of a monthly delivery differs from the delivery before it."""
    return delivery_drift(value_counts(RawInputs(spark, folder).arrivals, DRIFT_COLUMNS))


def add_to_profile(records: DataFrame, store: str) -> None:
    """Store the mergeable profile of one or more whole deliveries of raw records.

    Only `records` are read. A delivery that is loaded again replaces what it left before.
    """
    keyed = records.withColumns({"year": F.col("i94yr").cast("int"), "month": F.col("i94mon").cast("int")})
    replace_partitions(column_sketches(keyed, "year", "month"), store, ["year", "month"])


def read_profile(spark: SparkSession, store: str) -> DataFrame:
    """The profile of all records up to each delivery, merged from the stored ones: one row per delivery and column."""
    return running_profile(spark.read.parquet(store), ["year", "month"])


def profile_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Profile all columns after every delivery: the latest is added to the stored profile of those before it."""
    arrivals, store = RawInputs(spark, folder).arrivals, new_run_folder(spark, "delivery-profiles")
    *_, (year, month) = delivery_months(arrivals) or [(0, 0)]
    latest = (F.col("i94yr") == year) & (F.col("i94mon") == month)
    add_to_profile(arrivals.where(~latest), store)
    add_to_profile(arrivals.where(latest), store)
    return read_profile(spark, store)


DELIVERY_DRIFT_REPORT_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM arrival_records),
v AS ({" UNION ALL ".join(f"SELECT CAST(i94yr AS INTEGER) AS year, CAST(i94mon AS INTEGER) AS month, '{c}' AS col, CAST({c} AS VARCHAR) AS value FROM r" for c in DRIFT_COLUMNS)}),
m AS (SELECT *, row_number() OVER (ORDER BY year, month) AS p FROM (SELECT DISTINCT year, month FROM v)),
c AS (SELECT m.p, col, value, count(*) AS n FROM v JOIN m USING (year, month) GROUP BY ALL),
s AS (SELECT p, col, value, n / sum(n) OVER (PARTITION BY p, col) AS share FROM c),
d AS (SELECT coalesce(a.p, b.p + 1) AS p, coalesce(a.col, b.col) AS col,
             sum(abs(coalesce(a.share, 0) - coalesce(b.share, 0))) / 2 AS distance
      FROM s a FULL JOIN s b ON a.p = b.p + 1 AND a.col = b.col AND a.value IS NOT DISTINCT FROM b.value GROUP BY ALL),
f AS (SELECT col, value, min(p) AS p, count(*) AS k FROM c WHERE value IS NOT NULL GROUP BY ALL)
SELECT m.year, m.month, c.col AS "column", 100.0 * coalesce(sum(n) FILTER (WHERE value IS NULL), 0) / sum(n) AS null_pct,
       (SELECT count(*) FROM f WHERE f.col = c.col AND f.p = m.p) AS new_values,
       CASE WHEN m.p > 1 THEN any_value(d.distance) END AS distance
FROM c JOIN m USING (p) JOIN d ON d.p = c.p AND d.col = c.col
GROUP BY m.year, m.month, m.p, c.col
"""
