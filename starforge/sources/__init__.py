"""Readers of the raw inputs and Parquet sinks."""

from starforge.sources.sinks import append_rows, replace_partitions, write_partitioned, write_table
from starforge.sources.tables import (
    RAW_KEYS,
    RAW_SCHEMAS,
    RawInputs,
    read_delimited,
    read_if_exists,
    read_named_columns,
    read_parquet,
    read_table,
    table_path,
)

__all__ = [
    "RAW_KEYS",
    "RAW_SCHEMAS",
    "RawInputs",
    "append_rows",
    "read_delimited",
    "read_if_exists",
    "read_named_columns",
    "read_parquet",
    "read_table",
    "replace_partitions",
    "table_path",
    "write_partitioned",
    "write_table",
]
