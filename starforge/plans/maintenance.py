"""Incremental loads and upkeep of a written warehouse: the monthly refresh and
file compaction.

Both jobs only ever add rows to dimensions and replace whole fact partitions,
so a rerun after a stop converges to the same tables: checks run before the
first write, dimensions are written before the fact, and every append is an anti
join against what is already there. Compaction keeps a journal of the complete
copies it swaps in, and a rerun finishes a swap that was cut short.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starforge.operators import quality
from starforge.functions import placeholder_label
from starforge.operators.dimensional import missing_members
from starforge.operators.id_sets import id_sets, shared_ids
from starforge.plans.warehouse import (
    DATE_PARTITIONS,
    FACT_PARTITIONS,
    ID_SETS,
    RawInputs,
    build_date_dim,
    build_warehouse_to,
    shape_countries,
    shape_fact,
)
from starforge.session import new_run_folder, shared_root
from starforge.sources import append_rows, read_if_exists, read_parquet, replace_partitions, write_table

DEFAULT_TARGET_FILE_BYTES = 128 * 1024 * 1024
# In a copy of partitions, the number of the new file that a row goes to.
NEW_FILE = "_new_file"


class RefreshError(RuntimeError):
    """A batch failed its checks; nothing was written."""


def _table_rows(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    parts = [read_parquet(spark, path).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table"), "rows") for name, path in paths.items()]
    return reduce(DataFrame.unionByName, parts)


ID_SET_SCHEMA = "bucket long, ids binary, arrive_year int, arrive_month int"


def held_ids(spark: SparkSession, ids_path: str, fact: DataFrame) -> DataFrame:
    """The id sets of the months in a warehouse, made from its fact if it has none yet."""
    if read_if_exists(spark, ids_path, ID_SET_SCHEMA) is None:
        replace_partitions(id_sets(fact, "i94_id", *FACT_PARTITIONS), ids_path, FACT_PARTITIONS)
    return read_parquet(spark, ids_path, ID_SET_SCHEMA)


def batch_checks(batch: DataFrame, held: DataFrame | None, year: int, month: int) -> DataFrame:
    """Null ids, repeated ids and ids already held by another month (by the id sets `held`), as a report."""
    checks = [quality.not_null_check("batch_id_not_null", batch, ["i94_id"]),
              quality.unique_check("batch_id_unique", batch, ["i94_id"])]
    if held is not None:
        others = held.where(~((F.col("arrive_year") == year) & (F.col("arrive_month") == month)))
        checks.append(quality.check("batch_id_in_other_month", shared_ids(id_sets(batch, "i94_id"), others)))
    return quality.report(checks)


def refresh_month(spark: SparkSession, raw_folder: str, warehouse: str, year: int,
                  month: int) -> DataFrame:
    """Load delivery month (year, month) of the raw records into the warehouse.

    Replaces that month's fact partition only, appends missing dates and
    placeholder countries, and returns (table, rows) after the load. Ids held by
    other months are known from stored bitmaps, so their records are not read.
    """
    out = warehouse.rstrip("/")
    paths = {"i94data": f"{out}/i94data", "date": f"{out}/date", "countries": f"{out}/countries"}
    ids_path = f"{out}/{ID_SETS}"
    raw = RawInputs(spark, raw_folder)
    # One month only: each task of the hash distinct already writes a single file.
    batch = shape_fact(raw.arrivals.where((F.col("i94yr") == year) & (F.col("i94mon") == month)))
    batch = batch.persist()
    try:
        existing_fact = read_if_exists(spark, paths["i94data"])
        try:
            held = None if existing_fact is None else held_ids(spark, ids_path, existing_fact)
            quality.enforce(batch_checks(batch, held, year, month))
        except quality.QualityGateError as err:
            raise RefreshError(str(err)) from err

        countries = read_if_exists(spark, paths["countries"])
        if countries is None:
            write_table(shape_countries(raw.countries), paths["countries"])
            countries = read_parquet(spark, paths["countries"])
        new_members = missing_members(countries, "id", batch, "pers_country_birth",
                                      placeholder_label)
        append_rows(new_members, paths["countries"])

        new_dates = build_date_dim(batch)
        dates = read_if_exists(spark, paths["date"])
        if dates is not None:
            # One row per calendar day (years 1 to 9999 at most): always small enough to broadcast.
            new_dates = new_dates.join(F.broadcast(dates.select("date")), "date", "left_anti")
        append_rows(new_dates.repartition(*DATE_PARTITIONS), paths["date"], DATE_PARTITIONS)

        # Until the fact is replaced, both its old and its new ids count as held.
        new_ids = id_sets(batch, "i94_id", *FACT_PARTITIONS)
        append_rows(new_ids, ids_path, FACT_PARTITIONS)
        for table, path in ((batch, paths["i94data"]), (new_ids, ids_path)):
            if not batch.isEmpty():
                replace_partitions(table, path, FACT_PARTITIONS)
            elif existing_fact is not None:
                # A dynamic overwrite leaves partitions alone that it has no rows for.
                empty = table.drop(*FACT_PARTITIONS).limit(0)
                empty.write.mode("overwrite").parquet(partition_path(path, FACT_PARTITIONS, (year, month)))
    finally:
        batch.unpersist()
    return _table_rows(spark, paths)


def partition_path(table_path: str, cols: Sequence[str], key: Sequence) -> str:
    """Folder of one partition of whole numbers; null has Spark's default name."""
    parts = [f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for c, v in zip(cols, key)]
    return "/".join([table_path.rstrip("/"), *parts])


def delivery_months(raw_arrivals: DataFrame) -> list[tuple[int, int]]:
    """The (year, month) file months present in the raw records, in order (a handful of rows)."""
    months = raw_arrivals.select("i94yr", "i94mon").distinct().orderBy("i94yr", "i94mon").collect()
    return [(int(r[0]), int(r[1])) for r in months if r[0] is not None and r[1] is not None]


def partition_files(table: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Per partition: files, bytes and rows, from the file-source metadata columns."""
    files = (table.select(*partition_cols, F.col("_metadata.file_path").alias("file"),
                          F.col("_metadata.file_size").alias("size")))
    per_file = files.groupBy(*partition_cols, "file").agg(
        F.first("size").alias("size"), F.count(F.lit(1)).alias("rows"))
    return per_file.groupBy(*partition_cols).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"), F.sum("rows").alias("rows"))


def _same_partition(cols: Sequence[str], key: Sequence) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(cols, key)])


def _finish_swaps(spark: SparkSession, table_path: str, journal: str, cols: Sequence[str]) -> None:
    """Bring back partitions that an earlier run removed but did not replace, and close every entry.

    An entry left open would bring old rows back once its partition is emptied on purpose.
    """
    entries = read_if_exists(spark, journal)
    if entries is None:
        return
    open_swaps = (entries.groupBy("staging", "files", *cols).agg(F.count_if("done").alias("ended"))
                  .where("ended = 0").collect())
    for row in open_swaps:
        key = [row[c] for c in cols]
        table = read_if_exists(spark, table_path)
        # Spark removes a partition before it moves the new one in, so it is whole or missing.
        if table is None or table.where(_same_partition(cols, key)).isEmpty():
            copy = read_parquet(spark, row.staging).where(_same_partition(cols, key)).drop(NEW_FILE)
            replace_partitions(copy.repartition(row.files), table_path, cols)
        _note_swap(spark, journal, row.staging, row.files, dict(zip(cols, key)), done=True)


def _note_swap(spark: SparkSession, journal: str, staging: str, files: int, key: dict, done: bool) -> None:
    kinds = read_parquet(spark, staging).schema
    append_rows(spark.range(1).select(F.lit(staging).alias("staging"), F.lit(files).alias("files"), *[
        F.lit(v).cast(kinds[c].dataType).alias(c) for c, v in key.items()], F.lit(done).alias("done")), journal)


def _rewrite(spark: SparkSession, table: DataFrame, table_path: str, journal: str, cols: Sequence[str],
             wanted: Sequence[tuple], total: int) -> None:
    """Rewrite the partitions `wanted` (key..., number of the first new file, files, rows) into `total` files."""
    plan = spark.createDataFrame(wanted, StructType([
        *[StructField(f"_{c}", table.schema[c].dataType) for c in cols],
        *[StructField(c, LongType()) for c in ("_first", "_files", "_rows")]]))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in cols])
    # Each old file's rows are dealt in turn, beginning anywhere, so the new files get equal shares.
    turn = F.col("_metadata.row_index") + F.crc32(F.col("_metadata.file_path").cast("binary"))
    placed = (table.select("*", turn.alias("_turn")).join(F.broadcast(plan), same)
              .select(*table.columns, (F.col("_first") + F.col("_turn") % F.col("_files")).cast("int").alias(NEW_FILE)))
    staging = new_run_folder(spark, "compact")
    # The copy only has to be complete. Rows are dealt to their new files once, on the way back to the table.
    placed.write.parquet(staging)
    staged = spark.read.schema(placed.schema).parquet(staging)
    copied = {tuple(r[c] for c in cols): r["rows"] for r in
              staged.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).collect()}
    for *key, _, _, rows in wanted:
        if copied.get(tuple(key)) != rows:
            raise RuntimeError(f"the copy of partition {key} differs from the table; the table is unchanged")
    for *key, _, files, _ in wanted:
        _note_swap(spark, journal, staging, files, dict(zip(cols, key)), done=False)
    replace_partitions(staged.repartitionById(total, F.col(NEW_FILE)).drop(NEW_FILE), table_path, cols)
    for *key, _, files, _ in wanted:
        _note_swap(spark, journal, staging, files, dict(zip(cols, key)), done=True)


def compact_partitions(spark: SparkSession, table_path: str,
                       partition_cols: list[str] | None = None,
                       target_bytes: int = DEFAULT_TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite each partition of a Parquet table into files near `target_bytes`.

    All partitions that need it are copied to the shared folder at once, checked
    and noted in a journal; then the copies replace them, a task for each new
    file. A rerun after a stop first puts back, from its copy, a partition that
    is missing. The journal belongs
    to the table's path, so the rerun needs the same shared folder.
    Returns (partition..., rows).
    """
    cols = partition_cols or list(FACT_PARTITIONS)
    name = hashlib.sha256(table_path.rstrip("/").encode()).hexdigest()[:24]
    journal = f"{shared_root(spark)}/compaction-journal-{name}"
    _finish_swaps(spark, table_path, journal, cols)
    table = read_parquet(spark, table_path)
    wanted, total = [], 0
    for row in partition_files(table, cols).collect():
        files = max(1, math.ceil(row["bytes"] / target_bytes))
        if row["files"] != files:
            wanted.append((*[row[c] for c in cols], total, files, row["rows"]))
            total += files
    if wanted:
        _rewrite(spark, table, table_path, journal, cols, wanted, total)
    return (read_parquet(spark, table_path).groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("rows")))


# Queries over a folder of raw inputs -------------------------------------------------------

def monthly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build a warehouse from every delivery month but the latest, then load the latest month
    into it incrementally; returns the row counts after the load."""
    raw = RawInputs(spark, folder)
    months = delivery_months(raw.arrivals)
    if not months:
        raise RefreshError("no delivery month in the raw records")
    year, month = months[-1]
    warehouse = new_run_folder(spark, "refreshed")
    latest = (F.col("i94yr") == year) & (F.col("i94mon") == month)
    if len(months) > 1:
        build_warehouse_to(spark, folder, warehouse, ~latest).collect()
    return refresh_month(spark, folder, warehouse, year, month)


def compact_fact_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact as a hash-distributed job leaves it (a file per task and month), then
    compact each month; returns rows per month."""
    out = new_run_folder(spark, "compacted")
    path = f"{out}/i94data"
    fact = shape_fact(RawInputs(spark, folder).arrivals)
    fact.write.mode("overwrite").partitionBy(*FACT_PARTITIONS).parquet(path)
    return compact_partitions(spark, path, list(FACT_PARTITIONS))
