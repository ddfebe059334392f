"""Models: holdout accuracy, repeatability, forecast arithmetic on a made-up series."""

from __future__ import annotations

from pyspark.sql import functions as F

from starforge.plans import models
from starforge.plans.warehouse import Warehouse


def test_visa_model_holdout_accuracy_and_repeatability(spark, sf001):
    fact = Warehouse(spark, sf001).fact_of("i94_id", "visa", *models.VISA_CATEGORICAL,
                                           *models.VISA_NUMERIC)
    preds, accuracy = models.visa_predictions(fact)
    acc = accuracy.first()
    assert acc["holdout_records"] > 0 and acc["accuracy"] >= 0.9
    first = sorted(tuple(r) for r in preds.collect())
    targets = fact.where((F.col("i94_id") % 10 == 0) | (F.col("visa") == "Other")).count()
    assert len(first) == targets
    assert {p for _, p in first} <= set(models.VISA_CLASSES)
    again = sorted(tuple(r) for r in models.visa_category_model(spark, sf001).collect())
    assert again == first


def test_forecast_follows_season_and_level(spark):
    # Made-up monthly counts: 10 a month in the first year, 20 a month in the second.
    rows = [(101, "AAA", y, m) for y, n in ((2015, 10), (2016, 20)) for m in range(1, 13)
            for _ in range(n)]
    fact = spark.createDataFrame(rows, "pers_country_resid int, arrive_port string, "
                                       "arrive_year int, arrive_month int")
    got = {(r["arrive_year"], r["arrive_month"]): r["forecast"]
           for r in models.seasonal_forecast(fact).collect()}
    assert set(got) == {(2017, m) for m in range(1, 13)}
    assert all(v == 40.0 for v in got.values())


def test_open_stays_are_scored(spark, sf0001):
    wh = Warehouse(spark, sf0001)
    scored = models.stay_length_model(spark, sf0001)
    open_stays = wh.fact.where("arrive_date IS NOT NULL AND depart_date IS NULL").count()
    assert scored.count() == open_stays
    assert scored.where("expected_stay_days < 0 OR expected_departure < arrive_date").count() == 0


def test_segments_cover_every_record(spark, sf0001):
    seg = models.traveler_segments(spark, sf0001)
    n = Warehouse(spark, sf0001).fact.count()
    assert seg.count() == n and seg.select("i94_id").distinct().count() == n
    assert seg.select("segment").distinct().count() <= models.SEGMENTS


def test_segment_profiles_add_up(spark, sf0001):
    wh = Warehouse(spark, sf0001)
    fact = wh.fact_of("i94_id", "pers_age", "arrive_date", "depart_date", "visa", "arrive_by",
                      "pers_country_resid")
    segments = models.traveler_clusters(fact)
    profiles = models.segment_profiles(fact, segments).collect()
    assert sum(r["records"] for r in profiles) == fact.count()
    assert all(r["main_visa"] in models.VISA_CLASSES + ["Other"] for r in profiles)
