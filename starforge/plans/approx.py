"""Approximate answers: distinct counts, heavy hitters and samples.

Distinct counts use HyperLogLog++ sketches, merged map-side. Samples select
records by a hash of their id: copies of a record share the id and so are kept
or dropped together, and only the kept rows are shuffled to remove copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions import cast_integer
from starforge.sources import RawInputs

DISTINCT_RSD = 0.01
HIT_SUPPORT = 0.01
HIT_FLOOR = 0.005
DEFAULT_FRACTION = 0.01
DEFAULT_SEED = 17
_UNIT = 2 ** 53


def unit_hash(key: Column, seed: int) -> Column:
    """A pseudo-random number in [0, 1) fixed by the key and the seed."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(_UNIT)).cast("double") / F.lit(float(_UNIT))


def file_month(raw: DataFrame) -> list[Column]:
    return [cast_integer("i94yr").alias("arrive_year"), cast_integer("i94mon").alias("arrive_month")]


def distinct_per_month(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct admission numbers per file month; copies cannot change it."""
    return (raw.groupBy(*file_month(raw))
            .agg(F.approx_count_distinct("admnum", rsd).cast("double").alias("travelers_est")))


def heavy_hitters(raw: DataFrame, support: float = HIT_SUPPORT, floor: float = HIT_FLOOR) -> DataFrame:
    """Ports with a share of their file month's records of at least `support`, none below `floor`.

    Every distinct record counts. A month has few ports, so counts per port stay small and exact;
    the cut lies halfway between floor and support.
    """
    month = file_month(raw)
    records = raw.select(*month, "cicid", F.col("i94port").alias("arrive_port")).repartition(F.col("cicid")).distinct()
    counts = records.groupBy("arrive_year", "arrive_month", "arrive_port").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("arrive_year", "arrive_month"))
    return (counts.withColumn("share_est", F.col("n") / total).drop("n")
            .where(F.col("share_est") >= (support + floor) / 2))


def stratified_sample(raw: DataFrame, fraction: float = DEFAULT_FRACTION,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """Each record kept with probability `fraction`, decided by a hash of its id and the seed;
    the same seed and input give the same rows. Months are strata of independent draws."""
    kept = raw.where(unit_hash(F.col("cicid"), seed) < F.lit(fraction))
    return (kept.select("cicid", *file_month(raw)).repartition(F.col("cicid")).distinct()
            .select(cast_integer("cicid").alias("i94_id"), "arrive_year", "arrive_month"))


# Queries over a folder of raw inputs -------------------------------------------------------

def distinct_travelers_approx(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_per_month(RawInputs(spark, folder).arrivals)


def port_heavy_hitters_approx(spark: SparkSession, folder: str) -> DataFrame:
    return heavy_hitters(RawInputs(spark, folder).arrivals)


def arrivals_stratified_sample(spark: SparkSession, folder: str,
                               fraction: float = DEFAULT_FRACTION,
                               seed: int = DEFAULT_SEED) -> DataFrame:
    return stratified_sample(RawInputs(spark, folder).arrivals, fraction, seed)
