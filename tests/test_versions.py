"""Versions of the warehouse: whole, unchanging, and published once however often a run is stopped."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starforge.operators.id_sets import id_sets, shared_ids
from starforge.operators.quality import QualityGateError
from starforge.plans import versions, warehouse
from starforge.session import new_run_folder


def rows(table):
    return sorted(map(repr, table.select(*sorted(table.columns)).collect()))


@pytest.fixture(scope="module")
def raw(spark, sf0001):
    """The first three deliveries of the small raw tables."""
    folder = new_run_folder(spark, "versions-raw")
    for name in ("country_codes", "city_demographics", "airport_codes"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    arrivals = spark.read.parquet(f"{sf0001}/arrival_records.parquet").where("i94yr = 2015 AND i94mon <= 3")
    arrivals.write.parquet(f"{folder}/arrival_records.parquet")
    return folder


def test_a_stopped_run_goes_on_and_the_last_version_is_the_whole_warehouse(spark, raw, monkeypatch):
    root, real, calls = new_run_folder(spark, "versions-test"), versions.append_rows, []

    def stopping(*args):
        calls.append(1)
        if len(calls) == 2:
            raise KeyboardInterrupt
        real(*args)

    monkeypatch.setattr(versions, "append_rows", stopping)
    with pytest.raises(KeyboardInterrupt):
        versions.publish_deliveries(spark, raw, root)
    monkeypatch.undo()
    first = {name: rows(table) for name, table in versions.read_version(spark, root).items()}
    report = versions.publish_deliveries(spark, raw, root)
    assert rows(report) == rows(versions.publish_deliveries(spark, raw, root))
    assert {name: rows(table) for name, table in versions.read_version(spark, root, 1).items()} == first
    assert report.select("version", "month").distinct().count() == 3 and report.count() == 18
    last, whole = versions.read_version(spark, root), warehouse.Warehouse(spark, raw).tables()
    for name in versions.TABLES:
        assert rows(last[name]) == rows(whole[name]), name
        assert report.where(f"version = 3 AND table = '{name}'").first().rows == whole[name].count()


def test_an_id_of_an_earlier_delivery_stops_the_next_version(spark, raw):
    folder, root = new_run_folder(spark, "versions-raw"), new_run_folder(spark, "versions-test")
    for name in ("country_codes", "city_demographics", "airport_codes"):
        spark.read.parquet(f"{raw}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    arrivals = spark.read.parquet(f"{raw}/arrival_records.parquet").where("i94mon <= 2")
    # Made-up defect for the test: a record of January delivered again as one of February.
    again = arrivals.where("i94mon = 1").limit(1).withColumn("i94mon", F.lit(2.0))
    arrivals.unionByName(again).write.parquet(f"{folder}/arrival_records.parquet")
    with pytest.raises(QualityGateError, match="i94_unique_among_deliveries=1"):
        versions.publish_deliveries(spark, folder, root)
    assert {r.version for r in versions.manifest(spark, root)} == {1}
    with pytest.raises(ValueError, match="not published"):
        versions.read_version(spark, root, 2)


def test_id_sets_count_shared_ids_exactly(spark):
    ids = lambda *values: id_sets(spark.createDataFrame([(v,) for v in values], "id int"), "id")
    far = 2_000_000_000
    assert shared_ids(ids(1, 1, 2, None, -5, far), ids(2, 3, -5, far, far)).first()[0] == 3
    assert shared_ids(ids(1, 32_768), ids(2, 32_769)).first()[0] == 0
    assert shared_ids(ids(), ids(1)).first()[0] == 0
