"""Data-quality operators. Each returns a lazy DataFrame; only `enforce` acts.

A check is a one-row DataFrame (check, violations). A report is the union of
checks, evaluated together by one action, with `passed` = violations = 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starforge.functions import percentage


class QualityGateError(RuntimeError):
    """Raised when a blocking check fails; carries the full report."""

    def __init__(self, report: list[Row]):
        self.report = report
        failed = [f"{r['check']}={r['violations']}" for r in report if not r["passed"]]
        super().__init__("quality gate failed: " + ", ".join(failed))


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_as: str = "copies") -> DataFrame:
    """Key values held by more than one row, with their row counts. Null is a value."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_as)).where(F.col(count_as) > 1)


def check(name: str, violations: DataFrame) -> DataFrame:
    """Name a one-row, one-column violation count as a check."""
    col = violations.columns[0]
    return violations.select(F.lit(name).alias("check"),
                             F.coalesce(F.col(col).cast("bigint"), F.lit(0).cast("bigint"))
                             .alias("violations"))


def unique_check(name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number of key values held by more than one row."""
    return check(name, duplicate_keys(df.select(*keys), keys).agg(F.count(F.lit(1))))


def not_null_check(name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number of rows in which any key column is null."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return check(name, df.agg(F.count_if(any_null)))


def reference_check(name: str, fact: DataFrame, fk: str, dim: DataFrame, pk: str) -> DataFrame:
    """Distinct non-null foreign-key values with no dimension row (exact comparison).

    Both sides are reduced to distinct keys first, so adaptive execution
    sees their real sizes after the shuffle and broadcasts the smaller one
    without a separate counting job.
    """
    values = fact.select(F.col(fk).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    keys = dim.select(F.col(pk).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    return check(name, values.join(keys, "_v", "left_anti").agg(F.count(F.lit(1))))


def report(checks: Sequence[DataFrame]) -> DataFrame:
    """Union of checks with a `passed` flag."""
    union = reduce(DataFrame.unionByName, checks)
    return union.withColumn("passed", F.col("violations") == 0)


def enforce(report_df: DataFrame) -> list[Row]:
    """Evaluate a report with one action; raise QualityGateError if any check failed."""
    rows = report_df.collect()
    if not all(r["passed"] for r in rows):
        raise QualityGateError(rows)
    return rows


def missing_references(fact: DataFrame, fk: str, dim: DataFrame, pk: str,
                       count_as: str = "rows") -> DataFrame:
    """Fact values of `fk` that `dim.pk` lacks, with their row counts; null is one value.

    The fact is grouped first (partial aggregation keeps the shuffle small),
    then the distinct values are anti-joined to the dimension keys.
    """
    counts = fact.groupBy(fk).agg(F.count(F.lit(1)).alias(count_as))
    keys = dim.select(F.col(pk).alias(fk)).where(F.col(fk).isNotNull()).distinct()
    return counts.join(keys, fk, "left_anti")


def key_coverage(values: DataFrame, key: str, targets: DataFrame, target_key: str) -> DataFrame:
    """matched, total and pct of the distinct `key` values found among non-null targets.

    A null value counts in total only.
    """
    distinct_values = values.select(F.col(key).alias("_v")).distinct()
    target_values = (targets.select(F.col(target_key).alias("_t"))
                     .where(F.col("_t").isNotNull()).distinct()
                     .withColumn("_hit", F.lit(True)))
    joined = distinct_values.join(target_values,
                                  distinct_values["_v"] == target_values["_t"], "left")
    return joined.agg(F.count_if(F.col("_hit")).alias("matched"),
                      F.count(F.lit(1)).alias("total")) \
        .withColumn("pct", percentage("matched", "total"))
