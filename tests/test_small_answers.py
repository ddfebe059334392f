"""Jobs over small made-up inputs, with answers worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from starforge.operators import quality
from starforge.operators.graph import connected_components
from starforge.plans import approx, audits, climate, joins, labels, maintenance, models, stays, trends, warehouse
from starforge.session import new_run_folder
from starforge.sources import RAW_SCHEMAS, RawInputs, table_path

COUNTRIES = [(101, "'ALBANIA'"), (209, "'JAPAN'")]
CITIES = [("Reno", "Nevada", "NV", "White", 10, 10, 20, 7), ("Reno", "Nevada", "NV", "Asian", 10, 10, 20, 5),
          ("Elko", "Nevada", "NV", "White", 1, 2, 3, 3), ("Bend", "Oregon", "OR", "White", 4, 4, 8, 8)]
AIRPORTS = [("KRNO", "small", "Reno", "US-NV", "RNO", "US"), ("KAAA", "small", "Twin", "US-NV", "RNO", "US"),
            ("KBDN", "small", "Bend", "US-OR", "BDN", "US"), ("EGLL", "large", "London", "GB-ENG", "LHR", "GB")]


def day(year: int, month: int, dom: int) -> float:
    return float((date(year, month, dom) - date(1960, 1, 1)).days)


def arrival(cicid: int, **values) -> dict:
    row = {"cicid": float(cicid), "i94yr": 2016.0, "i94mon": 1.0, "i94cit": 101.0, "i94res": 209.0, "i94port": "RNO",
           "arrdate": day(2016, 1, 10), "i94mode": 1.0, "i94addr": "NV", "depdate": day(2016, 1, 15), "i94visa": 2.0,
           "count": 1.0, "matflag": "M"}
    return row | values


def write(spark, folder: str, name: str, rows: list[dict]) -> None:
    schema = RAW_SCHEMAS[name]
    filled = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(filled, schema).write.mode("overwrite").parquet(table_path(folder, name))


@pytest.fixture
def deliver(spark):
    """A function that writes arrivals, with the small lookups beside them, to a new folder."""
    def make(arrivals: list[dict]) -> str:
        folder = new_run_folder(spark, "small-inputs")
        write(spark, folder, "arrival_records", arrivals)
        write(spark, folder, "country_codes", [dict(zip(("id", "name"), r)) for r in COUNTRIES])
        names = ("city", "state", "state_code", "race", "male_population", "female_population", "total_population", "count")
        write(spark, folder, "city_demographics", [dict(zip(names, r)) for r in CITIES])
        names = ("ident", "type", "municipality", "iso_region", "local_code", "iso_country")
        write(spark, folder, "airport_codes", [dict(zip(names, r)) | {"coordinates": "1.5, 2.5"} for r in AIRPORTS])
        temps = [("2010-01-01", 1.0), ("2011-01-01", 3.0), ("2011-02-01", 9.0)]
        write(spark, folder, "state_temperatures", [
            {"dt": d, "AverageTemperature": t, "State": "Nevada", "Country": "United States"} for d, t in temps])
        return folder
    return make


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_a_value_that_changes_columns_breaks_the_id_gate(spark, deliver):
    """Two different rows with one id, whose values differ only in the column they stand in."""
    folder = deliver([arrival(1, entdepd="O"), arrival(1, entdepu="O"), arrival(2), arrival(2)])
    gate = {r.check: r.violations for r in warehouse.quality_gate(spark, folder).collect()}
    assert gate["i94_unique"] == 1
    contract = {r.check: r.violations for r in audits.check_contract(spark, folder).collect()}
    assert contract["unique:i94data"] == 1
    out = new_run_folder(spark, "gated")
    with pytest.raises(quality.QualityGateError):
        warehouse.build_warehouse_to(spark, folder, out)
    assert maintenance.read_if_exists(spark, f"{out}/countries") is None


def test_build_reports_air_ports_and_takes_csv(spark, deliver, tmp_path):
    folder = deliver([arrival(1), arrival(2, i94port="XXX"), arrival(3, i94port="YYY", i94mode=2.0)])
    out = new_run_folder(spark, "built")
    counts = rows(warehouse.build_warehouse_to(spark, folder, out))
    assert counts == [("airports", 3), ("countries", 2), ("date", 2), ("i94data", 3), ("state_race_counts", 3), ("states", 2)]
    assert rows(spark.read.parquet(f"{out}/_reports/air_port_match")) == [(1, 2, 50.0)]
    # The same lookups as text, under the headers that such files usually have.
    spark.read.parquet(table_path(folder, "arrival_records")).write.parquet(f"{tmp_path}/arrival_records.parquet")
    for name, sep in (("country_codes", ";"), ("city_demographics", ";"), ("airport_codes", ",")):
        table = spark.read.parquet(table_path(folder, name))
        headed = table.toDF(*[c.replace("_", " ").title() if name == "city_demographics" else c for c in table.columns])
        headed.coalesce(1).write.option("header", True).option("sep", sep).csv(f"{tmp_path}/{name}.csv")
    again = new_run_folder(spark, "built")
    warehouse.build_warehouse_to(spark, str(tmp_path), again)
    for name, _ in counts:
        assert rows(spark.read.parquet(f"{again}/{name}")) == rows(spark.read.parquet(f"{out}/{name}"))


def test_dimension_jobs_write_and_read_back(spark, deliver):
    folder = deliver([arrival(1), arrival(1), arrival(2, i94cit=500.0, i94mon=2.0)])
    fact = warehouse.fact_arrivals(spark, folder)
    assert fact.columns == warehouse.FACT_NAMES and fact.count() == 2
    assert all("/arrive_year=2016/arrive_month=" in f for f in fact.inputFiles())
    dates = warehouse.dim_date(spark, folder)
    assert all("/year=2016/month=1/" in f for f in dates.inputFiles())
    assert [r.date for r in dates.orderBy("date").collect()] == [date(2016, 1, 10), date(2016, 1, 15)]
    assert rows(warehouse.dim_countries(spark, folder)) == [(101, "ALBANIA"), (209, "JAPAN"), (500, "Nonexistent 500")]
    with pytest.raises(quality.QualityGateError):
        warehouse.dim_countries(spark, deliver([arrival(1, i94res=999.0)]))
    assert rows(warehouse.dim_states(spark, folder).select("state_code", "pop_total")) == [("NV", 23), ("OR", 8)]


def test_star_join(spark, deliver):
    folder = deliver([arrival(1), arrival(2, i94mode=2.0, i94addr="ZZ", i94cit=None), arrival(3, depdate=None, i94port="BDN")])
    assert rows(joins.star_join(spark, folder)) == [
        (1, 1, 6, "ALBANIA", "JAPAN", "Nevada", 23, "KAAA"), (2, 1, 6, None, "JAPAN", None, None, None),
        (3, 1, None, "ALBANIA", "JAPAN", "Nevada", 23, "KBDN")]


def test_arrivals_with_climate_uses_the_states_full_names(spark, deliver):
    folder = deliver([arrival(1), arrival(2), arrival(3, i94addr="OR"), arrival(4, arrdate=None)])
    assert rows(climate.arrivals_with_climate(spark, folder)) == [("NV", "Nevada", 1, 2, 2.0), ("OR", "Oregon", 1, 1, None)]


def test_regional_trend(spark, deliver):
    folder = deliver([arrival(1), arrival(2), arrival(2), arrival(3, i94addr="QQ"), arrival(4, i94addr=None)])
    assert rows(trends.trend_regional(spark, folder)) == [
        ("NV", "Nevada", 2, 23, pytest.approx(2000 / 23)), ("QQ", None, 1, None, None), (None, None, 1, None, None)]


def test_late_reported_arrivals(spark, deliver):
    folder = deliver([arrival(1), arrival(2, arrdate=day(2015, 12, 30)), arrival(3, arrdate=day(2016, 2, 1)),
                      arrival(4, arrdate=None), arrival(5, i94mon=2.0, arrdate=day(2016, 2, 29))])
    assert rows(trends.late_reported_arrivals(spark, folder)) == [(2016, 1, 4, 1, 1, 2), (2016, 2, 1, 0, 0, None)]


def test_moving_average_counts_months_without_records(spark, deliver):
    folder = deliver([*(arrival(k, i94mon=2.0) for k in range(6)), arrival(9, i94mon=4.0)])
    found = {(r.arrive_year, r.arrive_month): (r.arrivals, r.moving_avg)
             for r in trends.state_arrivals_moving_avg(spark, folder).collect()}
    assert len(found) == 24
    assert [found[2016, m] for m in (1, 2, 3, 4, 5)] == [
        (0, 0), (6, 2), (0, 2), (1, pytest.approx(7 / 3)), (0, pytest.approx(1 / 3))]


def test_ports_match_airports_by_city_and_state(spark, deliver):
    folder = deliver([arrival(1)])
    content = ("value portl\r\n" "\t'XRN'\t=\t'RENO, NV         '\r\n" "\t'XBD'\t=\t'Bend, OR'\r\n"
               "\t'XNO'\t=\t'BEND, NV'\r\n" "\t'XXX'\t=\t'NOWHERE'\r\n;\r\n")
    write(spark, folder, "label_files", [{"file_name": "labels.txt", "content": content}])
    assert rows(labels.port_airport_match(spark, folder).select("code", "id")) == [("XBD", "KBDN"), ("XRN", "KRNO")]


def test_departure_match_lag(spark, deliver):
    folder = deliver([arrival(1), arrival(1), arrival(2, depdate=day(2016, 1, 9)), arrival(3, depdate=day(2016, 1, 30)),
                      arrival(4, depdate=None), arrival(5, matflag=None), arrival(6, i94port="BDN", depdate=None)])
    assert rows(stays.departure_match_lag(spark, folder)) == [("BDN", 1, 0, None, None, None, None), ("RNO", 4, 3, -1, 20, 8.0, 5)]


def test_heavy_hitters_count_every_record(spark, deliver):
    folder = deliver([*(arrival(k) for k in range(199)), *[arrival(500, i94port="BDN")] * 9])
    assert rows(approx.port_heavy_hitters_approx(spark, folder)) == [(2016, 1, "RNO", 0.995)]


def test_unknown_stays_are_not_zero_days(spark, deliver):
    folder = deliver([arrival(1), arrival(2, depdate=None), arrival(3, depdate=day(2016, 1, 1))])
    fact = warehouse.Warehouse(spark, folder).fact
    assert [r.log_stay is None for r in models.segment_features(fact).orderBy("i94_id").collect()] == [False, True, False]


def test_forecast_follows_growth_without_a_bound(spark):
    """A large series that grew fivefold is forecast at nearly five times; a tiny one at the overall growth."""
    months = [(y, m) for y in (2015, 2016) for m in range(1, 13)]
    data = [(209, "RNO", y, m) for y, m in months for _ in range(500 if y == 2016 else 100)] + [(101, "BDN", 2016, 3)]
    fact = spark.createDataFrame(data, "pers_country_resid int, arrive_port string, arrive_year int, arrive_month int")
    found = {(r.arrive_port, r.arrive_month): r.forecast for r in models.seasonal_forecast(fact).collect()}
    assert found["RNO", 7] == pytest.approx(2500, rel=0.01)
    assert found["BDN", 3] == pytest.approx(5, rel=0.02) and found["BDN", 4] == 0


def test_stay_model_beats_a_constant(spark, sf0001):
    """On records whose stay is known, the model's error is below that of the best constant."""
    fact = warehouse.Warehouse(spark, sf0001).fact_of("i94_id", "arrive_date", "depart_date", "pers_age", *models.STAY_CATEGORICAL)
    features = models.stay_features(fact).where("label IS NOT NULL")
    held = F.pmod(F.col("i94_id"), F.lit(5)) == 0
    scored = models.train_stay_model(features.where(~held)).transform(features.where(held))
    constant = features.where(~held).agg(F.avg("label")).first()[0]
    error, plain = scored.agg(F.avg((F.col("prediction") - F.col("label")) ** 2), F.avg((F.lit(constant) - F.col("label")) ** 2)).first()
    assert error < plain


def test_an_emptied_month_leaves_the_warehouse(spark, deliver):
    out = new_run_folder(spark, "emptied")
    folder = deliver([arrival(1), arrival(2, i94mon=2.0)])
    for month in (1, 2):
        maintenance.refresh_month(spark, folder, out, 2016, month)
    maintenance.refresh_month(spark, deliver([arrival(1)]), out, 2016, 2)
    assert [r.i94_id for r in spark.read.parquet(f"{out}/i94data").collect()] == [1]


def test_compaction_finishes_a_swap_that_was_cut_short(spark, deliver, monkeypatch):
    table = f"{new_run_folder(spark, 'compacted')}/i94data"
    fact = warehouse.Warehouse(spark, deliver([arrival(k, i94mon=1.0 + k % 3) for k in range(60)])).fact
    fact.repartition(6).write.partitionBy(*warehouse.FACT_PARTITIONS).parquet(table)
    before, swap = rows(fact), maintenance.replace_partitions

    def stop_midway(df, path, cols):
        """Stands for a job that ends when Spark has removed a partition but not moved the new one in."""
        lost = df.select(*cols).first()
        kept = spark.read.parquet(path).where(~maintenance._same_partition(cols, list(lost)))
        copy = new_run_folder(spark, "copy")
        kept.write.partitionBy(*cols).parquet(copy)
        spark.read.parquet(copy).write.mode("overwrite").partitionBy(*cols).parquet(path)
        raise KeyboardInterrupt

    monkeypatch.setattr(maintenance, "replace_partitions", stop_midway)
    with pytest.raises(KeyboardInterrupt):
        maintenance.compact_partitions(spark, table)
    assert spark.read.parquet(table).count() == 40
    monkeypatch.setattr(maintenance, "replace_partitions", swap)
    assert sum(r.rows for r in maintenance.compact_partitions(spark, table).collect()) == 60
    after = spark.read.parquet(table)
    assert rows(after.select(*warehouse.FACT_NAMES)) == before and len(after.inputFiles()) == 3


def test_a_long_chain_of_shared_codes_is_one_cluster(spark):
    nodes = spark.createDataFrame([(f"n{k:03}",) for k in range(302)], "node string")
    links = [(f"n{(k + j) * 10 % 301:03}", k) for k in range(300) for j in (0, 1)]
    found = connected_components(nodes, "node", spark.createDataFrame(links, "node string, code int"), "code")
    sizes = {r.component: r.component_size for r in found.collect()}
    assert sizes == {"n000": 301, "n301": 1}


def test_label_texts_may_be_plain_files(spark, tmp_path):
    (tmp_path / "label_files").mkdir()
    text = "value portl\r\n 'RNO'\t=\t'RENO, NV   '\r\n;\r\n"
    (tmp_path / "label_files" / "labels.txt").write_text(text, newline="")
    assert rows(RawInputs(spark, str(tmp_path)).labels) == [("labels.txt", text)]
