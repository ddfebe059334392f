"""Loading of the lookup sources as they are delivered: delimited text and label files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.profile import column_stats
from starforge.sources import RAW_SCHEMAS, read_parquet, table_path, write_table
from starforge.sources.delimited import (
    bind_columns,
    check_values,
    read_source_text,
    read_text_files,
    typed_columns,
)

DELIMITED_SOURCES = ("country_codes", "city_demographics", "airport_codes", "state_temperatures")
LABEL_SOURCE = "label_files"


def import_sources(spark: SparkSession, source_folder: str, out_folder: str) -> DataFrame:
    """Load `<name>.csv` of each lookup and the text files in `label_files` into typed Parquet tables.

    The tables are written as `<name>.parquet`, which is where the warehouse's builders look for them.
    Every header and value is checked before the first write: a missing column or a value that does not
    fit its type raises `SourceFormatError`. Returns one row per column loaded, with its type, its nulls
    and its distinct values.
    """
    source, tables = source_folder.rstrip("/"), {}
    texts = {name: bind_columns(read_source_text(spark, f"{source}/{name}.csv"), RAW_SCHEMAS[name], f"{name}.csv")
             for name in DELIMITED_SOURCES}
    for name, text in texts.items():
        check_values(text, RAW_SCHEMAS[name], f"{name}.csv")
        tables[name] = typed_columns(text, RAW_SCHEMAS[name])
    tables[LABEL_SOURCE] = read_text_files(spark, f"{source}/{LABEL_SOURCE}")
    for name, table in tables.items():
        write_table(table, table_path(out_folder, name))
    return import_report({name: read_parquet(spark, table_path(out_folder, name)) for name in tables})


def import_report(tables: dict[str, DataFrame]) -> DataFrame:
    """table, column, type, rows, nulls and distinct_values of every column."""
    parts = []
    for name, table in tables.items():
        types = F.create_map(*[F.lit(x) for pair in table.dtypes for x in pair])
        parts.append(column_stats(table).select(
            F.lit(name).alias("table"), "column", types[F.col("column")].alias("type"), "rows",
            (F.col("rows") - F.col("present")).alias("nulls"), "distinct_values"))
    return reduce(DataFrame.unionByName, parts)
