"""Physical plans: what reaches the scan, how many shuffles, which joins, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io
import re

from starforge.plans import audits, dashboard, joins, trends, warehouse
from starforge.session import estimated_bytes, new_run_folder
from starforge.sources import RawInputs


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def read_schema(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_no_python_evaluation(spark, sf0001):
    for query in (warehouse.fact_arrivals, trends.trend_seasonal, joins.star_join,
                  audits.port_key_coverage, trends.state_arrivals_moving_avg):
        plan = plan_text(query(spark, sf0001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_raw_filter_reaches_the_scan(spark, sf0001):
    plan = plan_text(trends.airline_monthly_share(spark, sf0001))
    assert "EqualTo(i94mode,1.0)" in plan
    plan = plan_text(trends.country_yoy_growth(spark, sf0001))
    assert "GreaterThanOrEqual(i94yr,2015.0)" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_text(trends.trend_demographic(spark, sf0001))
    fact_scan = [s for s in read_schema(plan) if "cicid" in s]
    assert fact_scan == ["cicid:double,i94bir:double,i94visa:double,gender:string"]


def test_fact_dedup_is_one_hash_shuffle(spark, sf0001):
    raw = warehouse.RawInputs(spark, sf0001).arrivals
    for clustered in (False, True):
        plan = plan_text(warehouse.shape_fact(raw, clustered=clustered))
        assert "SortAggregate" not in plan and "rangepartitioning" not in plan
        exchanges = re.findall(r"\(\d+\) Exchange\n", plan)
        assert len(exchanges) == 1


def test_star_join_broadcasts_its_lookups(spark, sf0001):
    plan = plan_text(joins.star_join(spark, sf0001))
    assert plan.count("BroadcastHashJoin LeftOuter") == 4
    assert "SortMergeJoin" not in plan


def test_written_fact_prunes_partitions(spark, sf0001):
    out = new_run_folder(spark, "plan-test")
    warehouse.build_warehouse_to(spark, sf0001, out).collect()
    month = spark.read.parquet(f"{out}/i94data").where("arrive_year = 2016 AND arrive_month = 3")
    plan = plan_text(month)
    assert "PartitionFilters: [isnotnull(arrive_year" in plan
    assert "(arrive_month" in plan and "= 3)" in plan


def test_fact_tasks_grow_with_the_input(spark, sf0001, monkeypatch):
    raw = RawInputs(spark, sf0001).arrivals
    small = warehouse.shape_fact(raw, clustered=True)
    monkeypatch.setattr(warehouse, "TASK_BYTES", estimated_bytes(raw) // 60)
    large = warehouse.shape_fact(raw, clustered=True)
    assert "REPARTITION_BY_NUM" not in small._jdf.queryExecution().executedPlan().toString()
    assert large.rdd.getNumPartitions() >= 60 and large.count() == small.count()


def test_tasks_of_record_shuffles_do_not_grow_with_the_input(spark, sf0001, monkeypatch):
    raw = RawInputs(spark, sf0001).arrivals
    build = {"ids": lambda: warehouse.distinct_row_ids(raw, ["arrive_date"]).groupBy("i94_id").count(),
             "fact": lambda: warehouse.shape_fact(raw), "dashboard": lambda: dashboard.partial_counts(raw)}
    small = {name: make().count() for name, make in build.items()}
    monkeypatch.setattr(warehouse, "TASK_BYTES", estimated_bytes(raw) // 60)
    for name, make in build.items():
        large = make()
        assert large.rdd.getNumPartitions() >= 60 and large.count() == small[name], name
