"""A warehouse that is published as a whole after each delivery, in versions that never change.

Tables are written to folders of their own first. A version exists once its rows stand in the manifest,
which one small write adds together; what a stopped run left elsewhere is never read. The fact of a version
is made of the folders of all deliveries up to it, so no delivery is written twice.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starforge.functions import placeholder_label
from starforge.operators import quality
from starforge.operators.dimensional import add_placeholder_members
from starforge.operators.id_sets import id_sets, shared_ids
from starforge.plans.maintenance import delivery_months
from starforge.plans.warehouse import (
    arrival_checks,
    build_date_dim,
    build_race_counts,
    build_state_dim,
    shape_airports,
    shape_countries,
    shape_fact,
    state_checks,
)
from starforge.session import new_run_folder
from starforge.sources import RawInputs, append_rows, read_if_exists, read_parquet, write_table

MANIFEST_SCHEMA = "version int, year int, month int, table string, folder string, rows long"
FACT, IDS = "i94data", "ids"
TABLES = (FACT, "date", "countries", "states", "state_race_counts", "airports")


def manifest(spark: SparkSession, root: str) -> list[Row]:
    """What each version added: a row per version and table, so a few for each delivery."""
    found = read_if_exists(spark, f"{root}/manifest", MANIFEST_SCHEMA)
    return [] if found is None else sorted(found.collect(), key=lambda r: (r.version, r.table))


def _folders(entries: list[Row], table: str, version: int) -> list[str]:
    """The fact and its ids are spread over all deliveries; other tables are whole in each version."""
    return [r.folder for r in entries if r.table == table
            and (r.version <= version if table in (FACT, IDS) else r.version == version)]


def read_version(spark: SparkSession, root: str, version: int | None = None) -> dict[str, DataFrame]:
    """The six tables of a published version, by default the latest."""
    entries = manifest(spark, root)
    if version is None:
        version = max((r.version for r in entries), default=0)
    if version not in {r.version for r in entries}:
        raise ValueError(f"version {version} is not published in {root}")
    return {table: spark.read.parquet(*_folders(entries, table, version)) for table in TABLES}


def _write(table: DataFrame, root: str, name: str) -> str:
    folder = f"{root}/data/{name}-{uuid.uuid4().hex}"
    write_table(table, folder)
    return folder


def _row_counts(tables: dict[str, DataFrame]) -> dict[str, int]:
    counts = [t.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows") for name, t in tables.items()]
    return {r.table: r.rows for r in reduce(DataFrame.unionByName, counts).collect()}


def write_lookups(spark: SparkSession, raw: RawInputs, root: str) -> dict[str, tuple[str, int]]:
    """Write and check the tables that do not depend on arrivals, once for all versions; folder and rows of each."""
    shaped = {"states": build_state_dim(raw.cities), "state_race_counts": build_race_counts(raw.cities),
              "airports": shape_airports(raw.airports)}
    folders = {name: _write(table, root, name) for name, table in shaped.items()}
    tables = {name: read_parquet(spark, folder) for name, folder in folders.items()}
    quality.enforce(quality.report(state_checks(tables)))
    rows = _row_counts(tables)
    return {name: (folder, rows[name]) for name, folder in folders.items()}


def publish_delivery(spark: SparkSession, raw: RawInputs, root: str, year: int, month: int,
                     lookups: dict[str, tuple[str, int]]) -> None:
    """Write, check and publish the version that delivery (year, month) completes.

    `lookups` comes from `write_lookups`. Only the delivery's own records are read: earlier ids are known
    from their bitmaps. A failed check raises `QualityGateError` and publishes nothing.
    """
    entries = manifest(spark, root)
    version = max((r.version for r in entries), default=0) + 1
    records = raw.arrivals.where((F.col("i94yr") == year) & (F.col("i94mon") == month))
    folders = {FACT: _write(shape_fact(records), root, FACT)}
    fact = read_parquet(spark, folders[FACT])
    dates, codes = build_date_dim(fact), fact.select("pers_country_birth")
    if version > 1:
        earlier = {t: read_parquet(spark, _folders(entries, t, version - 1)[0]) for t in ("date", "countries")}
        dates = dates.unionByName(earlier["date"]).distinct()
        codes = codes.union(earlier["countries"].select("id"))
    folders["date"] = _write(dates, root, "date")
    countries = add_placeholder_members(shape_countries(raw.countries), "id", codes, "pers_country_birth", placeholder_label)
    folders["countries"] = _write(countries, root, "countries")
    folders[IDS] = _write(id_sets(fact, "i94_id"), root, IDS)
    tables = {name: read_parquet(spark, folder) for name, folder in folders.items()}
    checks = arrival_checks(tables)
    if version > 1:
        known = spark.read.parquet(*_folders(entries, IDS, version - 1))
        checks.append(quality.check("i94_unique_among_deliveries", shared_ids(tables[IDS], known)))
    quality.enforce(quality.report(checks))
    written = {name: (folders[name], rows) for name, rows in _row_counts(tables).items()} | lookups
    new = [(version, year, month, name, folder, rows) for name, (folder, rows) in written.items()]
    append_rows(spark.createDataFrame(new, MANIFEST_SCHEMA).coalesce(1), f"{root}/manifest")


def publish_deliveries(spark: SparkSession, raw_folder: str, root: str) -> DataFrame:
    """Publish a version for every delivery that has none yet, in time order; returns all versions.

    One row per version and table with the table's rows. A run that was stopped goes on where it was.
    """
    raw, root = RawInputs(spark, raw_folder), root.rstrip("/")
    done = {(r.year, r.month) for r in manifest(spark, root)}
    waiting = [m for m in delivery_months(raw.arrivals) if m not in done]
    if waiting:
        lookups = write_lookups(spark, raw, root)
        for year, month in waiting:
            publish_delivery(spark, raw, root, year, month, lookups)
    entries = manifest(spark, root)
    rows = [(r.version, r.year, r.month, r.table, sum(e.rows for e in entries if e.table == FACT and e.version <= r.version)
             if r.table == FACT else r.rows) for r in entries if r.table != IDS]
    return spark.createDataFrame(rows, "version int, year int, month int, table string, rows long")


def build_warehouse_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a version of the warehouse after each delivery of the raw records."""
    return publish_deliveries(spark, folder, new_run_folder(spark, "versions"))
