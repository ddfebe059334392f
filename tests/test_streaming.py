"""Streams over monthly files, stopped half way and restarted from their saved progress,
end equal to the batch answers; repeated deliveries in later files count once."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from starforge.plans import warehouse
from starforge.streaming import arrivals as streams


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def landing(spark, sf0001, tmp_path_factory):
    """Raw records split into one folder per month, plus a late folder of repeated rows."""
    root = tmp_path_factory.mktemp("landing")
    staged = root / "staged"
    raw = spark.read.parquet(f"{sf0001}/arrival_records.parquet")
    months = sorted((int(r[0]), int(r[1])) for r in raw.select("i94yr", "i94mon").distinct().collect())
    for i, (y, m) in enumerate(months):
        (raw.where((F.col("i94yr") == y) & (F.col("i94mon") == m)).coalesce(1)
         .write.parquet(str(staged / f"part-{i:03d}")))
    raw.orderBy("cicid").limit(40).coalesce(1).write.parquet(str(staged / "part-999-repeats"))
    return root


def _deliver(landing, names, target):
    target.mkdir(exist_ok=True)
    for name in names:
        src = landing / "staged" / name
        for f in src.glob("*.parquet"):
            shutil.copy(f, target / f"{name}-{f.name}")


def _in_two_runs(spark, landing, tag, start):
    names = sorted(p.name for p in (landing / "staged").iterdir())
    incoming = landing / f"incoming-{tag}"
    half = len(names) // 2
    _deliver(landing, names[:half] + ["part-999-repeats"], incoming)
    streams._run(start(streams.arrival_stream(spark, str(incoming), files_per_batch=3)))
    _deliver(landing, names[half:], incoming)
    streams._run(start(streams.arrival_stream(spark, str(incoming), files_per_batch=3)))


def test_ingest_resumes_without_loss_or_copies(spark, sf0001, landing):
    out = landing / "ingest"
    _in_two_runs(spark, landing, "ingest", lambda s: streams.ingest_fact(
        s, str(out / "i94data"), str(out / "_progress")))
    got = spark.read.parquet(str(out / "i94data")).select(*warehouse.FACT_NAMES)
    assert rows(got) == rows(warehouse.fact_arrivals(spark, sf0001))


def test_daily_counts_resume(spark, sf0001, landing):
    out = landing / "counts"
    _in_two_runs(spark, landing, "counts", lambda s: streams.write_counts(
        streams.daily_port_counts(s), str(out / "counts"), str(out / "_progress")))
    got = spark.read.parquet(str(out / "counts")).drop("month")  # the partition column
    fact = warehouse.fact_arrivals(spark, sf0001)
    expected = (fact.where("arrive_date IS NOT NULL").groupBy("arrive_date", "arrive_port")
                .agg(F.count(F.lit(1)).alias("arrivals")))
    assert rows(got) == rows(expected)


def test_dimensions_extend_once(spark, sf0001, landing):
    out = landing / "dims"
    stage = warehouse.stage_countries(spark, sf0001)
    _in_two_runs(spark, landing, "dims", lambda s: streams.extend_dimensions(
        s, str(out), stage, str(out / "_progress")))
    dates = spark.read.parquet(str(out / "date")).select("date", "year", "month", "week", "day",
                                                         "weekday")
    assert rows(dates) == rows(warehouse.dim_date(spark, sf0001))
    assert rows(spark.read.parquet(str(out / "countries"))) == rows(
        warehouse.dim_countries(spark, sf0001))
    members = streams.added_members(spark, str(out), stage)
    assert members.count() == members.distinct().count()
