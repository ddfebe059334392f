"""Laws of the dashboard: however its days are split, repeated, ordered or cut short, the table is the same."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from starforge.plans import dashboard
from starforge.session import new_run_folder
from starforge.sources import RAW_SCHEMAS

D = [date(2016, 1, d) for d in range(1, 6)]


def record(cicid, added, arrived, state="NY", country=101.0, age=30.0, visa=2.0):
    given = {"cicid": float(cicid), "i94yr": 2016.0, "i94mon": 1.0, "dtadfile": added, "arrdate": arrived, "i94addr": state,
             "i94res": country, "i94bir": age, "i94visa": visa, "count": 1.0, "i94port": "NYC"}
    return tuple(given.get(name) for name in RAW_SCHEMAS["arrival_records"].names)


def day(month, d):
    return float((date(2016, month, d) - date(1960, 1, 1)).days)


@pytest.fixture(scope="module")
def records(spark):
    """Made-up records added over five days, some late, some copies, some without a readable day."""
    rows = [record(k, f"2016010{k % 5 + 1}", day(1 + k % 3, 1 + k % 4), "NY" if k % 2 else None, 100.0 + k % 7, float(k % 9) - 1)
            for k in range(60)]
    rows += [rows[3], rows[3], record(70, None, day(1, 1)), record(71, "20161399", day(2, 2)), record(72, "soon", None, age=None)]
    return spark.createDataFrame(rows, RAW_SCHEMAS["arrival_records"]).cache()


def stored(spark, folder):
    return sorted(map(repr, dashboard.read_dashboard(spark, folder).collect()))


@pytest.fixture(scope="module")
def expected(spark, records):
    folder = new_run_folder(spark, "dashboard-test")
    dashboard.load_days(spark, records, folder, D[0], D[-1])
    assert dashboard.read_dashboard(spark, folder).agg(F.sum("arrivals")).first()[0] == 63
    return stored(spark, folder)


@pytest.mark.parametrize("loads", [
    [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4)], [(3, 4), (0, 0), (1, 2)], [(0, 3), (2, 4), (0, 0), (0, 0)],
])
def test_splits_orders_and_repeats_give_one_table(spark, records, expected, loads):
    folder = new_run_folder(spark, "dashboard-test")
    for first, last in loads:
        dashboard.load_days(spark, records, folder, D[first], D[last])
    assert stored(spark, folder) == expected


@pytest.mark.parametrize("step,calls", [("append_rows", 0), ("append_rows", 1), ("append_rows", 2), ("replace_partitions", 0)])
def test_a_stopped_load_is_finished_by_the_next(spark, records, expected, monkeypatch, step, calls):
    folder = new_run_folder(spark, "dashboard-test")
    dashboard.load_days(spark, records, folder, D[0], D[1])
    real, seen = getattr(dashboard, step), []

    def stopping(*args, **kw):
        if len(seen) == calls:
            raise KeyboardInterrupt
        seen.append(1)
        return real(*args, **kw)

    monkeypatch.setattr(dashboard, step, stopping)
    with pytest.raises(KeyboardInterrupt):
        dashboard.load_days(spark, records, folder, D[2], D[3])
    monkeypatch.undo()
    if (step, calls) in [("append_rows", 0), ("append_rows", 1)]:  # nothing was entered in the ledger yet
        dashboard.load_days(spark, records, folder, D[2], D[3])
    dashboard.load_days(spark, records, folder, D[4], D[4])
    assert stored(spark, folder) == expected


def test_only_groups_of_new_records_change(spark, records):
    folder = new_run_folder(spark, "dashboard-test")
    dashboard.load_days(spark, records, folder, D[0], D[3])
    files = lambda: {r[0] for r in spark.read.parquet(f"{folder}/table").select("_metadata.file_path").distinct().collect()}
    before, files_before = set(stored(spark, folder)), files()
    late = spark.createDataFrame([record(900, "20160105", day(2, 2), "TX")], RAW_SCHEMAS["arrival_records"])
    dashboard.load_days(spark, late, folder, D[4], D[4])
    after = set(stored(spark, folder))
    assert before < after and len(after - before) == 1 and "TX" in (after - before).pop()
    assert {f for f in files_before - files() if "month=2016-02" not in f} == set()


def test_a_corrected_day_replaces_what_it_said_before(spark):
    folder, schema = new_run_folder(spark, "dashboard-test"), RAW_SCHEMAS["arrival_records"]
    dashboard.load_days(spark, spark.createDataFrame([record(1, "20160101", day(1, 1)), record(2, "20160102", day(3, 1))], schema),
                        folder, D[0], D[1])
    dashboard.load_days(spark, spark.createDataFrame([record(2, "20160102", day(2, 1))], schema), folder, D[1], D[1])
    assert sorted(r.arrive_date for r in dashboard.read_dashboard(spark, folder).collect()) == [date(2016, 1, 1), date(2016, 2, 1)]


def test_no_records(spark):
    folder = new_run_folder(spark, "dashboard-test")
    dashboard.load_days(spark, spark.createDataFrame([], RAW_SCHEMAS["arrival_records"]), folder, D[0], D[0])
    assert stored(spark, folder) == []
