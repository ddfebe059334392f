"""Discovery of the columns through which tables can be joined.

One index over all tables says which columns hold each distinct value. Values that lie in the same columns
are then counted together, so pairs of columns are compared on a few counts, never on their values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType, NumericType, StringType

from starforge.functions import ratio
from starforge.sources import RAW_SCHEMAS, RawInputs

# Columns in one bit mask.
MASK_BITS = 63


def _is_whole(number: Column) -> Column:
    return (number == F.floor(number)) & (F.abs(number) < float(1 << 62))


def _cell(column: Column, kind: DataType) -> tuple[Column, Column, Column]:
    """A value as (value, whole, real), of which `_comparable` makes its key.

    Doubles stay as they are in `real`, so that their text is made by code for one cell, not by code for each column.
    """
    no_text, no_whole, no_real = [F.lit(None).cast(t) for t in ("string", "long", "double")]
    if isinstance(kind, StringType):
        return column, no_whole, no_real
    if isinstance(kind, DoubleType):
        return no_text, no_whole, column
    if isinstance(kind, FloatType):  # through its text, so that 0.1 equals the double 0.1
        return no_text, no_whole, F.when(_is_whole(column), column.cast("double")).otherwise(column.cast("string").cast("double"))
    if isinstance(kind, DecimalType):
        text = column.cast("string")
        whole = text.try_cast("long")
        return F.when(whole.isNotNull(), "").otherwise(text), F.coalesce(whole, F.lit(0)), no_real
    return F.when(column.isNotNull(), ""), column.cast("long"), no_real


def _comparable(cells: DataFrame) -> DataFrame:
    """Cells without nulls and NaN, with a key (value, whole) that is equal for equal values.

    Texts have no `whole`. Whole numbers have no text in `value`; other numbers have theirs, and 0 in `whole`.
    """
    real, found = F.col("real"), F.col("real").isNotNull()
    value = F.when(found, F.when(_is_whole(real), "").otherwise(real.cast("string"))).otherwise(F.col("value"))
    whole = F.when(found, F.when(_is_whole(real), real.cast("long")).otherwise(0)).otherwise(F.col("whole"))
    return (cells.where(F.col("value").isNotNull() | (found & ~F.isnan(real)))
            .withColumns({"value": value, "whole": whole}).drop("real"))


def value_index(tables: dict[str, DataFrame]) -> tuple[DataFrame, list[tuple[str, str]]]:
    """How many distinct values lie in exactly the same columns.

    Returns rows of (columns, n), where `columns` are numbers into the list returned beside them. All text
    and number columns of all tables take part in a single shuffle, after equal values were merged in each
    task. Nulls and NaN are no values.
    """
    names = [(t, f.name) for t, df in tables.items() for f in df.schema.fields
             if isinstance(f.dataType, (StringType, NumericType))]
    masks = [f"mask_{k}" for k in range(-(-len(names) // MASK_BITS))]
    parts = []
    for table, df in tables.items():
        cells = []
        for number, (t, c) in enumerate(names):
            if t == table:
                value, whole, real = _cell(F.col(f"`{c}`"), df.schema[c].dataType)
                cells.append(F.struct(value.alias("value"), whole.alias("whole"), real.alias("real"), *[
                    F.lit(1 << number % MASK_BITS if number // MASK_BITS == k else 0).cast("long").alias(m)
                    for k, m in enumerate(masks)]))
        parts.append(_comparable(df.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")))
    holders = (reduce(DataFrame.unionByName, parts).groupBy("value", "whole").agg(*[F.bit_or(m).alias(m) for m in masks])
               .groupBy(*masks).agg(F.count(F.lit(1)).alias("n")))
    held = [F.when(F.col(masks[k // MASK_BITS]).bitwiseAND(F.lit(1 << k % MASK_BITS)) != 0, F.lit(k)) for k in range(len(names))]
    return holders.select(F.array_compact(F.array(*held)).alias("columns"), "n"), names


def column_overlaps(tables: dict[str, DataFrame]) -> DataFrame:
    """Per ordered pair of columns of different tables: the left column's distinct values, and how many of
    them the right column holds. Pairs without a shared value are left out."""
    index, names = value_index(tables)
    label = F.array(*[F.struct(F.lit(t).alias("table"), F.lit(c).alias("column")) for t, c in names])
    total = F.sum("n").over(Window.partitionBy("left"))
    # Every value lies in a column. A plain `explode` would have Spark check that for each value, before they are counted.
    left = index.select("columns", "n", F.explode_outer("columns").alias("left")).withColumn("left_values", total)
    pairs = left.select("left", "left_values", "n", F.explode_outer("columns").alias("right"))
    pairs = pairs.select(label[F.col("left")].alias("l"), label[F.col("right")].alias("r"), "left_values", "n")
    return (pairs.where(F.col("l.table") != F.col("r.table"))
            .groupBy(F.col("l.table").alias("left_table"), F.col("l.column").alias("left_column"),
                     F.col("r.table").alias("right_table"), F.col("r.column").alias("right_column"), "left_values")
            .agg(F.sum("n").alias("shared"))
            .withColumn("share", ratio("shared", "left_values")))


def discover_join_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns of the raw tables hold values of each other, and what share of them."""
    raw = RawInputs(spark, folder)
    return column_overlaps({name: raw.labels if name == "label_files" else raw.table(name) for name in RAW_SCHEMAS})


def _cells_sql() -> str:
    parts = []
    for table, schema in RAW_SCHEMAS.items():
        for f in schema.fields:
            number = not isinstance(f.dataType, StringType)
            value = f'CAST("{f.name}" AS DOUBLE)' if number else "NULL::DOUBLE"
            keep = f' AND NOT isnan({value})' if number else ""
            parts.append(f"""SELECT DISTINCT '{table}' AS t, '{f.name}' AS c, {value} AS num,
                             {'NULL' if number else f'"{f.name}"'}::VARCHAR AS txt
                             FROM {table} WHERE "{f.name}" IS NOT NULL{keep}""")
    return " UNION ALL ".join(parts)


DISCOVER_JOIN_COLUMNS_SQL = f"""
WITH v AS ({_cells_sql()}), n AS (SELECT t, c, count(*) AS n FROM v GROUP BY ALL)
SELECT a.t AS left_table, a.c AS left_column, b.t AS right_table, b.c AS right_column,
       any_value(n.n) AS left_values, count(*) AS shared, count(*) / any_value(n.n) AS share
FROM v a JOIN v b ON a.t <> b.t AND a.num IS NOT DISTINCT FROM b.num AND a.txt IS NOT DISTINCT FROM b.txt
JOIN n ON n.t = a.t AND n.c = a.c
GROUP BY ALL
"""
