"""Source files come in without loss, and broken ones are refused. All files here are made up for the tests."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starforge.plans import imports
from starforge.sources import RAW_SCHEMAS, RawInputs
from starforge.sources.delimited import SourceFormatError, read_source_text, read_text_files

AWKWARD = st.one_of(st.none(), st.text(alphabet='a0 ";,\'\t\n\r\\é#', max_size=6))


def quoted(value, sep):
    """A cell as the format asks: nothing for null, quotes where needed."""
    if value is None:
        return ""
    if value == "" or any(c in value for c in f'{sep}"\n\r'):
        return '"' + value.replace('"', '""') + '"'
    return value


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(AWKWARD, AWKWARD, AWKWARD), min_size=1, max_size=12), st.sampled_from(";,"),
       st.sampled_from(["\n", "\r\n"]))
def test_every_value_comes_back(spark, tmp_path_factory, rows, sep, end):
    path = tmp_path_factory.mktemp("csv") / "file.csv"
    lines = [sep.join(["First Name", "b-c", "D"]), *[sep.join(quoted(v, sep) for v in r) for r in rows]]
    path.write_bytes((end.join(lines) + end).encode())
    found = read_source_text(spark, str(path))
    assert found.columns == ["First Name", "b-c", "D"]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, rows))


def test_files_without_inner_line_breaks_are_split(spark, tmp_path):
    path = tmp_path / "long.csv"
    path.write_text("a,b\n" + "".join(f'{k},"x, ""{k}"""\n' for k in range(20_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        rows = read_source_text(spark, str(path))
        assert rows.count() == 20_000 and rows.rdd.getNumPartitions() > 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


FILES = {
    "country_codes": "id;name\n7;'A'\n60;\"'B;'\"\n",
    "city_demographics": "Race;Count;City;State;Median Age;Male Population;Female Population;Total Population;"
                         "Number of Veterans;Foreign-born;Average Household Size;State Code;Extra\n"
                         "G;5;\"New\nTown\";S;33.5;1;2;3;;4;2.5;ST;x\n",
    "airport_codes": ",".join(RAW_SCHEMAS["airport_codes"].names) + "\nK1,heliport,\"The \"\"Pad\"\"\",12,NA,US,US-ST,"
                     "\" Town \",0012,,\"\",\"1.0, 2.0\"\n",
    "state_temperatures": ",".join(RAW_SCHEMAS["state_temperatures"].names) + "\r\n1900-01-01,,0.25,S,United States\r\n",
}


def write_files(folder, **changed):
    for name, text in (FILES | changed).items():
        (folder / f"{name}.csv").write_bytes(text.encode())
    (folder / "label_files").mkdir()
    (folder / "label_files" / "my labels+1.fmt").write_bytes(b"value X\r\n 1 = 'a'\r\n;\r\n")


def test_lookups_are_typed_and_reported(spark, tmp_path):
    write_files(tmp_path)
    report = imports.import_sources(spark, str(tmp_path), str(tmp_path / "out"))
    raw = RawInputs(spark, str(tmp_path / "out"))
    assert [tuple(r) for r in raw.countries.orderBy("id").collect()] == [(7, "'A'"), (60, "'B;'")]
    assert tuple(raw.cities.first()) == ("New\nTown", "S", 33.5, 1, 2, 3, None, 4, 2.5, "ST", "G", 5)
    assert tuple(raw.airports.first()) == ("K1", "heliport", 'The "Pad"', 12, "NA", "US", "US-ST", " Town ", "0012",
                                           None, "", "1.0, 2.0")
    assert tuple(raw.temperatures.first()) == ("1900-01-01", None, 0.25, "S", "United States")
    assert tuple(raw.labels.first()) == ("my labels+1.fmt", "value X\r\n 1 = 'a'\r\n;\r\n")
    rows = {(r.table, r.column): tuple(r)[2:] for r in report.collect()}
    assert len(rows) == sum(len(RAW_SCHEMAS[t].names) for t in (*imports.DELIMITED_SOURCES, imports.LABEL_SOURCE))
    assert rows["country_codes", "id"] == ("bigint", 2, 0, 2)
    assert rows["city_demographics", "number_of_veterans"] == ("int", 1, 1, 0)


@pytest.mark.parametrize("changed,message", [
    ({"country_codes": "id;title\n7;x\n"}, r"country_codes.csv lacks the columns \['name'\]"),
    ({"country_codes": "id;name;ID\n7;x;8\n"}, "names a column twice"),
    ({"country_codes": "id;name\nseven;x\n8;y\n"}, "1 of id are no bigint"),
    ({"country_codes": ""}, "no header"),
])
def test_wrong_files_are_refused_before_any_write(spark, tmp_path, changed, message):
    write_files(tmp_path, **changed)
    with pytest.raises(SourceFormatError, match=message):
        imports.import_sources(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_rows_with_missing_values_are_refused(spark, tmp_path):
    (tmp_path / "cut.csv").write_text("a,b\n1,2\n3\n")
    with pytest.raises(Exception, match="(?i)malformed|FAILED_READ_FILE"):
        read_source_text(spark, str(tmp_path / "cut.csv")).count()


def test_label_texts_by_name(spark, tmp_path):
    (tmp_path / "100% done.txt").write_text("x")
    assert read_text_files(spark, str(tmp_path)).collect()[0].file_name == "100% done.txt"
