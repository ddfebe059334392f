"""Exact sets of whole-number ids as bitmaps, one bit per id, so that large tables can be compared by
their ids without reading them again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def id_sets(rows: DataFrame, column: str, *keys: str) -> DataFrame:
    """The ids in `column` for each combination of `keys`: rows of (keys..., bucket, ids).

    A bucket covers 32,768 neighbouring ids in 4 kB. Nulls are left out, and repeated ids count once.
    """
    ids = rows.where(F.col(column).isNotNull())
    return (ids.groupBy(*keys, F.bitmap_bucket_number(column).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(column)).alias("ids")))


def merged(sets: DataFrame) -> DataFrame:
    """One set with all ids."""
    return sets.groupBy("bucket").agg(F.bitmap_or_agg("ids").alias("ids"))


def shared_ids(left: DataFrame, right: DataFrame) -> DataFrame:
    """The number of ids that both collections of sets hold, as one row."""
    both = merged(left).unionByName(merged(right)).groupBy("bucket").agg(
        (F.sum(F.bitmap_count("ids")) - F.bitmap_count(F.bitmap_or_agg("ids"))).alias("shared"))
    return both.agg(F.coalesce(F.sum("shared"), F.lit(0)).alias("shared"))
