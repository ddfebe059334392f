"""The label-text parser against a plain line-by-line reading of the same text."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starforge.operators.labels import merged_labels, parse_label_files, split_place


def brute_force_entries(file_name: str, content: str) -> list[tuple[str, str, str, str]]:
    """A straightforward reader: drop comments, walk lines, track the open block."""
    text = re.sub(r"/\*.*?\*/", " ", content, flags=re.S)
    out, block = [], None
    for line in text.split("\r\n"):
        stripped = line.strip()
        start = re.match(r"(?i)value\s+\$?(\w+)", stripped)
        if start:
            block = start.group(1)
            stripped = stripped[start.end():].strip()
        if block is None:
            continue
        entry = re.match(r"('(?:[^']|'')*'|[^\s=';]+)\s*=\s*'((?:[^']|'')*)'\s*(;?)", stripped)
        if entry:
            code = entry.group(1).strip(" \t'")
            label = entry.group(2).replace("''", "'").strip(" ")
            out.append((file_name, block, code, label))
            if entry.group(3):
                block = None
        elif stripped.startswith(";"):
            block = None
    return out


# Made-up label text for the test, with the awkward cases of the real files.
INVENTED = (
    "libname x 'nowhere' ;\r\n"
    "/* value fake\r\n  1 = 'not an entry' */\r\n"
    "  value $portl\r\n"
    "   'AB1'\t=\t'SOME CITY, ST   '\r\n"
    "   '060'  =  'O''NEILL ; TOWN, XY'\r\n"
    "   'CD2'\t=\t'NO COMMA HERE' ;\r\n"
    "value model\r\n"
    "\t1 = 'Air'\r\n"
    "\t9 = 'Not reported'\r\n"
    ";\r\n"
    "value addrl\r\n"
    "\t'99'='Any other code' ;\r\n"
    "end ;\r\n"
)


def test_invented_text(spark):
    files = spark.createDataFrame([("main.fmt", INVENTED)], "file_name string, content string")
    got = sorted(tuple(r) for r in parse_label_files(files).collect())
    assert got == sorted(brute_force_entries("main.fmt", INVENTED))
    assert ("main.fmt", "portl", "060", "O'NEILL ; TOWN, XY") in got
    assert len(got) == 6


def test_label_files_of_the_tables(spark, sf001):
    rows = pq.read_table(f"{sf001}/label_files.parquet").to_pylist()
    expected = sorted(e for r in rows for e in brute_force_entries(r["file_name"], r["content"]))
    files = spark.read.parquet(f"{sf001}/label_files.parquet")
    got = sorted(tuple(r) for r in parse_label_files(files).collect())
    assert got == expected
    keys = [(f, b, c) for f, b, c, _ in got]
    assert len(keys) == len(set(keys))


def test_addendum_replaces_main_label(spark):
    rows = [("main.fmt", "portl", "A", "OLD, XX"), ("main.fmt", "portl", "B", "KEEP, YY"),
            ("extra.fmt", "portl", "A", "NEW, ZZ")]
    df = spark.createDataFrame(rows, "file_name string, block string, code string, label string")
    got = {r["code"]: r["label"] for r in merged_labels(df, "main.fmt").collect()}
    assert got == {"A": "NEW, ZZ", "B": "KEEP, YY"}


def test_split_place(spark):
    df = spark.createDataFrame([("A, B, CC ",), ("NOCOMMA ",), (None,)], "label string")
    city, state = split_place(df["label"])
    got = [tuple(r) for r in df.select(city, state).collect()]
    assert got == [("A, B", "CC"), ("NOCOMMA", None), (None, None)]


label_text = st.text(alphabet=st.sampled_from(list("ABC xyz,;=-'()")), min_size=1, max_size=12)
code_text = st.text(alphabet=st.sampled_from(list("ABC0129")), min_size=1, max_size=4)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(code_text, label_text, st.booleans()), min_size=1, max_size=6,
                unique_by=lambda e: e[0]))
def test_generated_blocks_match_the_line_reader(spark, entries):
    # Made-up label text for the test: one block, one entry per line, quoted or bare codes.
    lines = ["/* generated; value fake */", "  value $gen"]
    for code, label, quoted in entries:
        shown = f"'{code}'" if quoted else code
        lines.append(f"   {shown}\t=\t'{label.replace(chr(39), chr(39) * 2)}'")
    lines[-1] += " ;"
    lines.append("end ;")
    content = "\r\n".join(lines) + "\r\n"
    files = spark.createDataFrame([("gen.fmt", content)], "file_name string, content string")
    got = sorted(tuple(r) for r in parse_label_files(files).collect())
    assert got == sorted(brute_force_entries("gen.fmt", content))
    assert len(got) == len(entries)
