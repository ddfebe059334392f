"""Structured Streaming loads of arrival records.

The raw records arrive as Parquet files in a folder. Each job keeps its
progress in a checkpoint folder, so a stopped stream restarts where it left
off. Sinks are idempotent: a micro-batch replayed after a stop anti-joins
against what the tables already hold, so nothing is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.functions import epoch_days_to_date, placeholder_label
from starforge.operators.dimensional import missing_members
from starforge.plans.warehouse import (
    DATE_PARTITIONS,
    DIM_COUNTRIES_SQL,
    DIM_DATE_SQL,
    FACT_ARRIVALS_SQL,
    STAGE_COUNTRIES_SQL,
    FACT_NAMES,
    FACT_PARTITIONS,
    build_date_dim,
    decoded_records,
    shape_countries,
    shape_fact,
)
from starforge.session import new_run_folder, staged
from starforge.sources import (
    RawInputs,
    append_rows,
    read_if_exists,
    read_parquet,
    replace_partitions,
    table_path,
    write_table,
)
from starforge.sources.tables import ARRIVAL_RECORDS


def arrival_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw arrival records read as a stream from a Parquet file or folder."""
    reader = spark.readStream.schema(ARRIVAL_RECORDS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_fact(stream: DataFrame, table: str, checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Append each micro-batch's new records to the partitioned fact table.

    Within a batch copies are removed by the fact's distinct; across batches a
    record already in the table (same month and id: copies are identical) is
    anti-joined away, reading only the months the batch touches.
    """
    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        spark = batch.sparkSession
        fact = shape_fact(batch)
        existing = read_if_exists(spark, table)
        if existing is not None:
            keys = list(FACT_PARTITIONS) + ["i94_id"]
            months = decoded_records(batch, FACT_PARTITIONS).distinct()  # copies change no month
            held = existing.select(*keys).join(months, list(FACT_PARTITIONS), "left_semi")
            fact = fact.join(held, keys, "left_anti")
        append_rows(fact, table, FACT_PARTITIONS)

    writer = (stream.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def daily_port_counts(stream: DataFrame) -> DataFrame:
    """Distinct records per (arrive_date, arrive_port), late records included.

    Deduplication keeps every record id seen in the state store (copies may
    arrive any time apart), and the count has no watermark, so a late record
    still updates its own day.
    """
    records = stream.select(
        "cicid", epoch_days_to_date("arrdate").alias("arrive_date"),
        F.col("i94port").alias("arrive_port")).where(F.col("arrive_date").isNotNull())
    return (records.dropDuplicates(["cicid"])
            .groupBy("arrive_date", "arrive_port").agg(F.count(F.lit(1)).alias("arrivals")))


def write_counts(counts: DataFrame, table: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Keep `table` equal to the running counts, partitioned by month of arrival (`month`, as 201601).

    A batch brings the new totals of the days and ports it changed, and only the months of those
    days are rewritten. A batch that is replayed brings the same totals again.
    """
    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        month = (F.year("arrive_date") * 100 + F.month("arrive_date")).alias("month")
        changed = staged(batch.select("*", month), "changed-counts")
        existing = read_if_exists(batch.sparkSession, table)
        if existing is not None:
            new, old = changed.alias("new"), existing.alias("old")
            same = ((F.col("old.arrive_date") == F.col("new.arrive_date"))
                    & F.col("old.arrive_port").eqNullSafe(F.col("new.arrive_port")))
            kept = (old.join(changed.select("month").distinct(), "month", "left_semi").alias("old")
                    .join(new, same, "left_anti"))
            changed = staged(changed.unionByName(kept), "changed-counts")
        replace_partitions(changed.repartition("month"), table, ["month"])

    writer = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def extend_dimensions(stream: DataFrame, warehouse: str, stage_countries: DataFrame,
                      checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append unseen dates and placeholder countries as records arrive; never rewrite rows."""
    out = warehouse.rstrip("/")
    date_path, country_path = f"{out}/date", f"{out}/countries"

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        spark = batch.sparkSession
        countries = read_if_exists(spark, country_path)
        if countries is None:
            write_table(stage_countries, country_path)
            countries = read_parquet(spark, country_path)
        records = decoded_records(batch, ["arrive_date", "depart_date", "pers_country_birth"])
        new_members = missing_members(countries, "id", records, "pers_country_birth",
                                      placeholder_label)
        append_rows(new_members, country_path)
        new_dates = build_date_dim(records)
        dates = read_if_exists(spark, date_path)
        if dates is not None:
            # One row per calendar day at most: always small enough to broadcast.
            new_dates = new_dates.join(F.broadcast(dates.select("date")), "date", "left_anti")
        append_rows(new_dates, date_path, DATE_PARTITIONS)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def added_members(spark: SparkSession, warehouse: str, stage_countries: DataFrame) -> DataFrame:
    """dimension, member: every date row and every country row not in the starting list."""
    out = warehouse.rstrip("/")
    dates = read_parquet(spark, f"{out}/date").select(
        F.lit("date").alias("dimension"), F.date_format("date", "yyyy-MM-dd").alias("member"))
    countries = (read_parquet(spark, f"{out}/countries").select("id")
                 .join(stage_countries.select("id"), "id", "left_anti")
                 .select(F.lit("countries").alias("dimension"),
                         F.col("id").cast("string").alias("member")))
    return dates.unionByName(countries)


# Queries over a folder of raw inputs -------------------------------------------------------

def _source(folder: str) -> str:
    # A glob, so the stream reads the table whether it is one file or a folder of files.
    return table_path(folder, "arrival_records") + "*"


def stream_arrivals_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw records into a new fact table and return the table read back."""
    out = new_run_folder(spark, "stream-ingest")
    _run(ingest_fact(arrival_stream(spark, _source(folder)), f"{out}/i94data",
                     f"{out}/_progress"))
    return read_parquet(spark, f"{out}/i94data").select(*FACT_NAMES)


def stream_daily_port_counts(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_folder(spark, "stream-counts")
    _run(write_counts(daily_port_counts(arrival_stream(spark, _source(folder))),
                      f"{out}/daily_port_counts", f"{out}/_progress"))
    return read_parquet(spark, f"{out}/daily_port_counts").drop("month")


def stream_dimension_extend(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_folder(spark, "stream-dimensions")
    stage = shape_countries(RawInputs(spark, folder).countries)
    _run(extend_dimensions(arrival_stream(spark, _source(folder)), out, stage,
                           f"{out}/_progress"))
    return added_members(spark, out, stage)


# Expected results as DuckDB SQL over the raw tables, used by the tests ------------------

STREAM_ARRIVALS_INGEST_SQL = FACT_ARRIVALS_SQL

STREAM_DAILY_PORT_COUNTS_SQL = f"""
SELECT arrive_date, arrive_port, count(*) AS arrivals FROM ({FACT_ARRIVALS_SQL})
WHERE arrive_date IS NOT NULL GROUP BY ALL
"""

STREAM_DIMENSION_EXTEND_SQL = f"""
SELECT 'date' AS dimension, strftime(date, '%Y-%m-%d') AS member FROM ({DIM_DATE_SQL})
UNION ALL
SELECT 'countries', CAST(id AS VARCHAR) FROM ({DIM_COUNTRIES_SQL})
WHERE id NOT IN (SELECT id FROM ({STAGE_COUNTRIES_SQL}))
"""
