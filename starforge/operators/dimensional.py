"""Dimensional-modelling operators: date dimension, placeholder members,
grain-aware rollups, code bucketing.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions import date_parts

def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of `df`."""
    return df.join(F.broadcast(one_row), how="cross")


def date_dimension(table: DataFrame, date_cols: Sequence[str]) -> DataFrame:
    """One row per distinct non-null date found in any of `date_cols`, with calendar parts.

    All columns are exploded in a single pass, so the table is scanned and
    shuffled once, and the distinct is partially aggregated before the shuffle.
    """
    dates = (table
             .select(F.explode(F.array(*[F.col(c) for c in date_cols])).alias("date"))
             .where(F.col("date").isNotNull())
             .distinct())
    return dates.select("date", *date_parts("date"))


def missing_members(dim: DataFrame, key: str, candidates: DataFrame, candidate_key: str,
                    label: Callable[[Column], Column], label_col: str = "name") -> DataFrame:
    """One placeholder row per distinct non-null candidate key that `dim` lacks.

    Candidates are reduced to distinct keys before the anti join, so a large
    fact contributes only its distinct codes.
    """
    missing = (candidates
               .select(F.col(candidate_key).alias(key))
               .where(F.col(key).isNotNull())
               .distinct()
               .join(dim.select(key), key, "left_anti"))
    return missing.select(key, label(F.col(key)).alias(label_col))


def add_placeholder_members(dim: DataFrame, key: str, candidates: DataFrame,
                            candidate_key: str, label: Callable[[Column], Column],
                            label_col: str = "name") -> DataFrame:
    """`dim` plus one member per distinct non-null candidate key it lacks.
    Rerunning on the result adds nothing."""
    placeholders = missing_members(dim, key, candidates, candidate_key, label, label_col)
    return dim.select(key, label_col).unionByName(placeholders)


def rollup_at_grain(table: DataFrame, group: Sequence[str], measures: Mapping[str, str],
                    grain: Sequence[str] | None = None) -> DataFrame:
    """Sum measures per `group`, first reducing repeated measures to one value per `grain`.

    `measures` maps an input column to its output name. With a grain (say a
    city whose totals repeat on every race row) each grain member contributes
    the maximum of its rows once; without one every row is summed. Sums skip
    nulls and are null only when every value is null.
    """
    if grain:
        keys = list(dict.fromkeys([*grain, *group]))
        reduced = table.groupBy(*keys).agg(*[F.max(c).alias(c) for c in measures])
    else:
        reduced = table
    return reduced.groupBy(*group).agg(
        *[F.sum(F.col(c).cast("bigint")).alias(out) for c, out in measures.items()])


def bucket_invalid_codes(table: DataFrame, col: str, valid_codes: DataFrame, code_col: str,
                         out_col: str, other: str) -> DataFrame:
    """Add `out_col`: the code when it is on the valid list, null when null, else `other`."""
    valid = valid_codes.select(F.col(code_col).alias("_valid_code")).distinct()
    joined = table.join(valid, table[col] == F.col("_valid_code"), "left")
    bucket = (F.when(F.col(col).isNull(), F.lit(None).cast("string"))
              .when(F.col("_valid_code").isNotNull(), F.col(col))
              .otherwise(F.lit(other)))
    return joined.withColumn(out_col, bucket).drop("_valid_code")


def first_per_key(table: DataFrame, key: str, order_col: str,
                  carry: Sequence[str], count_as: str | None = None) -> DataFrame:
    """One row per non-null `key`: the row with the smallest `order_col`, plus a row count.

    Uses min over a struct instead of a window, so a hot key is reduced by the
    map-side partial aggregation instead of landing in one task.
    """
    picked = F.min(F.struct(F.col(order_col), *[F.col(c) for c in carry])).alias("_first")
    aggs = [picked]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = table.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    cols = [key, F.col(f"_first.{order_col}").alias(order_col),
            *[F.col(f"_first.{c}").alias(c) for c in carry]]
    if count_as:
        cols.append(count_as)
    return out.select(*cols)
