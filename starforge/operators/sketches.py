"""Column profiles that can be stored and merged: exact counts beside sketches of the values.

A sketch has a bounded size however many rows it stands for, so a profile over many loads is merged
from what each load left behind, without reading its rows again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Two to this power registers: distinct counts have a standard error of 0.8 %.
DISTINCT_BITS = 14
# Ranks of quantiles are off by less than 0.5 %.
QUANTILE_SIZE = 800


def column_sketches(table: DataFrame, *keys: str) -> DataFrame:
    """A mergeable profile of every other column for each combination of `keys`, from one pass.

    Rows of (keys..., column, rows, nulls, nans, distinct, quantiles). NaN is a value of its own, larger than
    all others. `quantiles` is null for columns that do not hold numbers.
    """
    def profile(field: T.StructField) -> Column:
        value, number = F.col(field.name), isinstance(field.dataType, T.NumericType)
        # The sketch ignores NaN, which is larger than all numbers: it takes part as infinity.
        as_double = value.cast("double")
        ranked = F.when(F.isnan(as_double), F.lit(float("inf"))).otherwise(as_double)
        return F.struct(
            F.lit(field.name).alias("column"), F.count(F.lit(1)).alias("rows"), F.count_if(value.isNull()).alias("nulls"),
            (F.count_if(F.isnan(as_double)) if number else F.lit(0).cast("long")).alias("nans"),
            F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), DISTINCT_BITS).alias("distinct"),
            (F.kll_sketch_agg_double(ranked, QUANTILE_SIZE) if number else F.lit(None).cast("binary")).alias("quantiles"))

    columns = [profile(field) for field in table.schema if field.name not in keys]
    return table.groupBy(*keys).agg(F.array(*columns).alias("columns")).select(*keys, F.inline("columns"))


def running_profile(sketches: DataFrame, order: Sequence[str]) -> DataFrame:
    """rows, nulls, distinct_est and median_est per column over all rows up to each place in `order`.

    `sketches` holds one row per place and column. One window partition holds one column's sketches.
    """
    so_far = Window.partitionBy("column").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = sketches.select(
        *order, "column", *[F.sum(c).over(so_far).alias(c) for c in ("rows", "nulls", "nans")],
        F.hll_union_agg("distinct").over(so_far).alias("distinct"), F.col("quantiles").isNotNull().alias("is_number"),
        F.kll_merge_agg_double("quantiles").over(so_far).alias("quantiles"))
    values = F.col("rows") - F.col("nulls")
    median = F.when(2 * F.col("nans") > values, F.lit(float("nan"))).otherwise(
        F.kll_sketch_get_quantile_double(F.when(values > 0, F.col("quantiles")), F.lit(0.5)))
    return merged.select(*order, "column", "rows", "nulls", F.hll_sketch_estimate("distinct").cast("double").alias("distinct_est"),
                         F.when(F.col("is_number"), median).alias("median_est"))
