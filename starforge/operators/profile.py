"""Column profiles of any table, each computed by as few scans as the answer allows.

Completeness and null counts are one aggregation over all columns (one scan).
Distinct counts run one aggregation per column: each reads only its own
column from Parquet, so together they read the table once, and no Expand
multiplies the rows as a multi-distinct aggregate would.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions import percentage, ratio
from starforge.operators.dimensional import with_scalars


def _require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in table: {missing}")


def unpivot_columns(df: DataFrame, columns: Sequence[str], name: str = "column",
                    value: str = "value") -> DataFrame:
    """Wide to long: one row per input row and listed column, values cast to a common type."""
    return df.unpivot([c for c in df.columns if c not in columns], list(columns), name, value)


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """column, nulls for the chosen columns (all by default), in one aggregation."""
    cols = list(df.columns if columns is None else columns)
    _require_columns(df, cols)
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return wide.unpivot([], cols, "column", "nulls")


def completeness(df: DataFrame) -> DataFrame:
    """column, nulls, present_pct. NaN and the empty string count as present."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = wide.unpivot(["_rows"], cols, "column", "nulls")
    return long.select("column", "nulls",
                       percentage(F.col("_rows") - F.col("nulls"), "_rows").alias("present_pct"))


def top_values(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """The k most frequent values of a column as text, null included, beside the row count.

    Ties go to the smaller value, null last. The grouped counts are partially
    aggregated before the shuffle, and only the top k reach the final sort.
    """
    _require_columns(df, [column])
    value = F.col(column).cast("string")
    counts = df.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.col("count").desc(), F.col("value").asc_nulls_last()).limit(k)
    order = Window.orderBy(F.col("count").desc(), F.col("value").asc_nulls_last())
    ranked = top.withColumn("position", F.row_number().over(order))
    total = df.agg(F.count(F.lit(1)).alias("total"))
    return with_scalars(ranked, total).select("position", "value", "count", "total")


def column_stats(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """column, rows, present, distinct_values (exact, distinct non-null), one scan per column."""
    cols = list(df.columns if columns is None else columns)
    _require_columns(df, cols)
    parts = [df.select(c).agg(F.count(F.lit(1)).alias("rows"),
                              F.count(F.col(c)).alias("present"),
                              F.count_distinct(F.col(c)).alias("distinct_values"))
             .select(F.lit(c).alias("column"), "rows", "present", "distinct_values")
             for c in cols]
    return reduce(DataFrame.unionByName, parts)


def droppable_columns(df: DataFrame, min_present: float = 0.5) -> DataFrame:
    """Columns mostly null (present share below `min_present`) or holding at most one value.

    One aggregation over all columns finds rows, present values, minimum and
    maximum; a column is constant when its minimum equals its maximum (or it
    has no value), which needs no distinct count. Exact distinct counts are
    then taken only for the mostly-null columns the answer lists, so a
    column with billions of distinct values is never counted distinct.
    """
    cols = df.columns
    first = df.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.struct(F.count(F.col(c)).alias("present"),
                              (F.min(c) == F.max(c)).alias("single")).alias(c)
                     for c in cols]).first()
    rows = first["_rows"]
    found = []
    for c in cols:
        present, single = first[c]["present"], bool(first[c]["single"])
        share = present / rows if rows else None
        mostly_null = share is None or share < min_present
        constant = present == 0 or single
        if mostly_null or constant:
            found.append((c, share, mostly_null, constant, present, single))
    spark = df.sparkSession
    schema = "column string, reason string, present_share double, distinct_values bigint"
    known = [(c, "constant", share, 0 if present == 0 else 1)
             for c, share, _, constant, present, _ in found if constant]
    out = spark.createDataFrame(known, schema)
    counted = [c for c, _, mostly_null, constant, _, _ in found if mostly_null and not constant]
    if counted:
        exact = column_stats(df, counted).select(
            "column", F.lit("mostly_null").alias("reason"),
            ratio("present", "rows").alias("present_share"), "distinct_values")
        out = out.unionByName(exact)
    small = [(c, "mostly_null", share, 0 if present == 0 else 1)
             for c, share, mostly_null, constant, present, _ in found if mostly_null and constant]
    if small:
        out = out.unionByName(spark.createDataFrame(small, schema))
    return out


def date_bounds(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """column, first, last, nulls of each date column, in one aggregation."""
    _require_columns(df, columns)
    aggs = []
    for c in columns:
        aggs.append(F.struct(F.lit(c).alias("column"), F.min(c).alias("first"),
                             F.max(c).alias("last"),
                             F.count_if(F.col(c).isNull()).alias("nulls")))
    return df.agg(F.array(*aggs).alias("_b")).select(F.inline("_b"))


def schema_rows(tables: dict[str, DataFrame]) -> list[tuple[str, int, str, str]]:
    """(table, position, column, type) for every column of every table; reads no data."""
    return [(name, i, f.name, f.dataType.simpleString())
            for name, df in tables.items()
            for i, f in enumerate(df.schema.fields, start=1)]
