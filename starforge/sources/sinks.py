"""Parquet sinks: whole-table replace, partitioned replace, partition replace and append.

The writers never repartition by the partition columns alone: at scale one
month is far more than one task should write. Rows keep the distribution of
the stage that produced them (usually the shuffle on the record key), Spark's
writer sorts each task's rows by the partition columns, and `max_records_per_file`
bounds file size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

DEFAULT_MAX_RECORDS_PER_FILE = 5_000_000


def write_table(df: DataFrame, path: str,
                max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE) -> None:
    """Replace the unpartitioned table at `path`."""
    (df.write.mode("overwrite")
     .option("maxRecordsPerFile", max_records_per_file)
     .parquet(path))


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str],
                      max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE) -> None:
    """Replace the whole table at `path`, laid out in folders by `partition_cols`."""
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "static")
     .option("maxRecordsPerFile", max_records_per_file)
     .partitionBy(*partition_cols)
     .parquet(path))


def replace_partitions(df: DataFrame, path: str, partition_cols: Sequence[str],
                       max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE) -> None:
    """Replace only the partitions that `df` holds rows for; all others stay."""
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", max_records_per_file)
     .partitionBy(*partition_cols)
     .parquet(path))


def append_rows(df: DataFrame, path: str, partition_cols: Sequence[str] = (),
                max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE) -> None:
    """Add rows to the table at `path`, creating it when missing."""
    writer = df.write.mode("append").option("maxRecordsPerFile", max_records_per_file)
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
