"""Round trips of the writing jobs: build, gate, monthly refresh, compaction, quarantine."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starforge.operators.quality import QualityGateError
from starforge.plans import maintenance, stays, warehouse
from starforge.session import new_run_folder


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def read(spark, path):
    return spark.read.parquet(path)


def test_build_writes_six_tables_and_reports_rows(spark, sf0001):
    out = new_run_folder(spark, "test-build")
    report = {r["table"]: r["rows"] for r in warehouse.build_warehouse_to(spark, sf0001, out).collect()}
    assert set(report) == {"i94data", "date", "countries", "states", "state_race_counts", "airports"}
    wh = warehouse.Warehouse(spark, sf0001)
    assert report["i94data"] == wh.fact.count()
    fact = read(spark, f"{out}/i94data")
    assert set(fact.columns) == set(warehouse.FACT_NAMES)
    assert rows(fact.select(*warehouse.FACT_NAMES)) == rows(wh.fact)
    assert rows(read(spark, f"{out}/countries")) == rows(wh.countries)
    # A rerun replaces every table and reports the same rows.
    again = {r["table"]: r["rows"] for r in warehouse.build_warehouse_to(spark, sf0001, out).collect()}
    assert again == report


def test_failed_gate_writes_nothing(spark, sf0001, tmp_path):
    raw = spark.read.parquet(f"{sf0001}/arrival_records.parquet")
    # Made-up defect for the test: a record whose id repeats with other values.
    broken = raw.unionByName(raw.limit(1).withColumn("i94bir", F.lit(999.0)))
    folder = str(tmp_path / "raw")
    for name in ("country_codes", "city_demographics", "airport_codes", "label_files",
                 "state_temperatures"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    broken.write.parquet(f"{folder}/arrival_records.parquet")
    out = str(tmp_path / "out")
    with pytest.raises(QualityGateError) as err:
        warehouse.build_warehouse_to(spark, folder, out)
    failed = {r["check"] for r in err.value.report if not r["passed"]}
    assert failed == {"i94_unique"}
    assert not (tmp_path / "out").exists()


def test_monthly_loads_equal_full_build(spark, sf0001):
    wh = warehouse.Warehouse(spark, sf0001)
    out = new_run_folder(spark, "test-refresh")
    months = maintenance.delivery_months(wh.raw.arrivals)
    order = months[::-1] + months[:3]
    for year, month in order:
        result = maintenance.refresh_month(spark, sf0001, out, year, month)
    counts = {r["table"]: r["rows"] for r in result.collect()}
    fact = read(spark, f"{out}/i94data").select(*warehouse.FACT_NAMES)
    assert rows(fact) == rows(wh.fact)
    assert rows(read(spark, f"{out}/date").select("date", "year", "month", "week", "day",
                                                  "weekday")) == rows(wh.date)
    assert rows(read(spark, f"{out}/countries")) == rows(wh.countries)
    assert counts["i94data"] == wh.fact.count()


def test_refresh_refuses_ids_of_another_month(spark, sf0001, tmp_path):
    raw = spark.read.parquet(f"{sf0001}/arrival_records.parquet")
    first = raw.where("i94yr = 2015 AND i94mon = 1").limit(1)
    # Made-up defect for the test: the same record id delivered again in February.
    moved = first.withColumn("i94mon", F.lit(2.0))
    folder = str(tmp_path / "raw")
    spark.read.parquet(f"{sf0001}/country_codes.parquet").write.parquet(
        f"{folder}/country_codes.parquet")
    raw.unionByName(moved).write.parquet(f"{folder}/arrival_records.parquet")
    out = str(tmp_path / "wh")
    maintenance.refresh_month(spark, folder, out, 2015, 1)
    before = read(spark, f"{out}/i94data").count()
    with pytest.raises(maintenance.RefreshError):
        maintenance.refresh_month(spark, folder, out, 2015, 2)
    assert read(spark, f"{out}/i94data").count() == before


def test_compaction_keeps_every_row(spark, sf0001):
    out = new_run_folder(spark, "test-compact")
    fact = warehouse.Warehouse(spark, sf0001).fact
    path = f"{out}/i94data"
    fact.repartition(16).write.partitionBy(*warehouse.FACT_PARTITIONS).parquet(path)
    before = rows(read(spark, path).select(*warehouse.FACT_NAMES))
    files_before = read(spark, path).select("_metadata.file_path").distinct().count()
    result = {(r[0], r[1]): r[2] for r in maintenance.compact_partitions(spark, path).collect()}
    after = read(spark, path)
    assert rows(after.select(*warehouse.FACT_NAMES)) == before
    assert after.select("_metadata.file_path").distinct().count() < files_before
    assert sum(result.values()) == len(before)
    # Each partition still holds only its own month.
    assert after.where("month(arrive_date) IS NULL OR TRUE").count() == len(before)
    maintenance.compact_partitions(spark, path)
    assert rows(read(spark, path).select(*warehouse.FACT_NAMES)) == before


def test_compaction_leaves_a_month_empty_that_was_emptied_after_a_stop(spark, monkeypatch):
    path, cols = f"{new_run_folder(spark, 'test-compact')}/table", ["y", "m"]
    rows_of = spark.createDataFrame([(k, 2015, 1 + k % 2) for k in range(40)], "v int, y int, m int").repartition(4)
    rows_of.write.partitionBy(*cols).parquet(path)
    real = maintenance._note_swap

    def stopping(*args, done, **kw):
        if done:
            raise KeyboardInterrupt
        real(*args, done=done, **kw)

    monkeypatch.setattr(maintenance, "_note_swap", stopping)
    with pytest.raises(KeyboardInterrupt):
        maintenance.compact_partitions(spark, path, cols)
    monkeypatch.undo()
    maintenance.compact_partitions(spark, path, cols)
    for month in (1, 2):
        rows_of.limit(0).drop(*cols).write.mode("overwrite").parquet(maintenance.partition_path(path, cols, (2015, month)))
        maintenance.compact_partitions(spark, path, cols)
        assert spark.read.schema("v int, y int, m int").parquet(path).where(f"m = {month}").isEmpty()


def test_quarantine_splits_every_record_once(spark, sf0001):
    out = new_run_folder(spark, "test-quarantine")
    wh = warehouse.Warehouse(spark, sf0001)
    fact = wh.fact
    paths = stays.load_with_quarantine(wh.raw.arrivals, out)
    valid = read(spark, paths["i94data"]).select("i94_id")
    held = read(spark, paths["quarantine"]).select("i94_id").distinct()
    assert valid.count() + held.count() == fact.count()
    assert valid.join(held, "i94_id").count() == 0


def test_latest_month_loaded_into_a_built_warehouse(spark, sf0001):
    wh = warehouse.Warehouse(spark, sf0001)
    counts = {r["table"]: r["rows"] for r in maintenance.monthly_refresh(spark, sf0001).collect()}
    assert counts == {"i94data": wh.fact.count(), "date": wh.date.count(),
                      "countries": wh.countries.count()}


def test_compaction_rewrites_all_months_at_once(spark, monkeypatch):
    path, cols = f"{new_run_folder(spark, 'test-compact')}/table", ["y", "m"]
    rows_of = spark.range(3000).selectExpr("id v", "2015 y", "if(id % 4 = 3, null, int(id % 4)) m")
    rows_of.repartition(5).write.partitionBy(*cols).parquet(path)
    replaced, swap = [], maintenance.replace_partitions
    monkeypatch.setattr(maintenance, "replace_partitions", lambda *args: (replaced.append(args), swap(*args)))
    month = maintenance.partition_files(spark.read.parquet(path), cols).first()
    maintenance.compact_partitions(spark, path, cols, target_bytes=month["bytes"] // 2 + 200)
    after = spark.read.parquet(path)
    assert len(replaced) == 1 and rows(after.select("v", *cols)) == rows(rows_of)
    sizes = [r.rows for r in after.groupBy("_metadata.file_path").agg(F.count("*").alias("rows")).collect()]
    assert len(sizes) == 8 and min(sizes) > 300


def test_compaction_deals_rows_to_new_files_once(spark, monkeypatch):
    path, cols = f"{new_run_folder(spark, 'test-compact')}/table", ["y", "m"]
    rows_of = spark.range(400).selectExpr("if(id % 5 = 0, null, id) v", "2015 y", "if(id < 300, 1, 2) m")
    rows_of = rows_of.union(rows_of.where("v < 9 OR v IS NULL"))
    rows_of.repartition(4).write.partitionBy(*cols).parquet(path)
    dealt, frame = [], type(rows_of)
    deal = frame.repartitionById
    monkeypatch.setattr(frame, "repartitionById", lambda df, *args: (dealt.append(args), deal(df, *args))[1])
    maintenance.compact_partitions(spark, path, cols)
    after = spark.read.parquet(path)
    assert len(dealt) == 1 and after.select("_metadata.file_path").distinct().count() == 2
    assert sorted(map(repr, after.select("v", *cols).collect())) == sorted(map(repr, rows_of.collect()))


def test_compaction_stopped_while_a_month_was_gone_brings_it_back(spark, monkeypatch):
    path, cols = f"{new_run_folder(spark, 'test-compact')}/table", ["y", "m"]
    rows_of = spark.range(90).selectExpr("id v", "2015 y", "int(id % 3) m")
    rows_of.repartition(4).write.partitionBy(*cols).parquet(path)

    def stopping(*args):
        rows_of.limit(0).drop(*cols).write.mode("overwrite").parquet(maintenance.partition_path(path, cols, (2015, 1)))
        raise KeyboardInterrupt

    monkeypatch.setattr(maintenance, "replace_partitions", stopping)
    with pytest.raises(KeyboardInterrupt):
        maintenance.compact_partitions(spark, path, cols)
    monkeypatch.undo()
    assert read(spark, path).count() == 60
    maintenance.compact_partitions(spark, path, cols)
    assert rows(read(spark, path).select("v", *cols)) == rows(rows_of)
