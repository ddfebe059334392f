"""Column-level reshaping that fails loudly: Spark silently ignores a rename or drop of a
column that does not exist, so these check every name against the table first."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"columns not in table: {missing}")


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename in one projection; old names may hold spaces or hyphens."""
    require_columns(df, mapping)
    return df.withColumnsRenamed(dict(mapping))


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    names = list(names)
    require_columns(df, names)
    return df.drop(*names)


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add columns, or replace existing ones in place, in one projection."""
    return df.withColumns(dict(exprs))
