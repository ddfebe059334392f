"""Lossless reading of delimited text files whose header names the columns.

Values may hold separators, doubled quotes and line breaks inside quotes, outer spaces and leading
zeros stay, and an empty value without quotes is null while `""` is empty text. Rows with too few or
too many values are an error.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Stands for a value that is missing between two separators. Text cannot hold it.
MISSING = "\0"
BYTE_ORDER_MARK = "\ufeff"
LOSSLESS = {"header": True, "quote": '"', "escape": '"', "nullValue": MISSING, "mode": "FAILFAST",
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
            # Without this a query that needs few columns would not notice broken rows.
            "columnPruning": False}


class SourceFormatError(ValueError):
    """A source file does not have the columns or values that it should."""


def plain_name(header: str) -> str:
    """A header cell as a column name: `Foreign-born ` is `foreign_born`."""
    return header.strip().lower().replace(" ", "_").replace("-", "_")


def read_source_text(spark: SparkSession, path: str) -> DataFrame:
    """Every value of a delimited file (or folder of such files) as text, under the header's names.

    The separator is the semicolon if the header has more of them than commas. Files in which no value
    spans lines are read in parallel pieces; one task reads a file in which some value does. All files of
    a folder must have the same header.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    first = lines.first()
    if first is None:
        raise SourceFormatError(f"{path} has no header line")
    line = first[0]
    sep = ";" if line.count(";") > line.count(",") else ","
    names = next(csv.reader([line.rstrip("\r").removeprefix(BYTE_ORDER_MARK)], delimiter=sep))
    if len({plain_name(n) for n in names}) < len(names):
        raise SourceFormatError(f"{path} names a column twice: {names}")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    inner_break = (quotes % 2 == 1) | F.rtrim(F.col("value"), F.lit("\r")).contains("\r")
    several_lines = not lines.where(inner_break).isEmpty()
    schema = StructType()
    for name in names:
        schema.add(name, "string")
    return (spark.read.options(**LOSSLESS, sep=sep, multiLine=several_lines, enforceSchema=line.startswith(BYTE_ORDER_MARK),
                               lineSep="\r\n" if line.endswith("\r") else "\n")
            .schema(schema).csv(path))


def bind_columns(rows: DataFrame, schema: StructType, source: str) -> DataFrame:
    """The columns of `schema` as text, found by name in any order; other columns are left out."""
    found = {plain_name(c): c for c in rows.columns}
    missing = [f.name for f in schema.fields if plain_name(f.name) not in found]
    if missing:
        raise SourceFormatError(f"{source} lacks the columns {missing}; it has {rows.columns}")
    quoted = {k: "`" + c.replace("`", "``") + "`" for k, c in found.items()}
    return rows.select(*[F.col(quoted[plain_name(f.name)]).alias(f.name) for f in schema.fields])


def _typed(name: str, schema: StructType) -> Column:
    return F.col(f"`{name}`").try_cast(schema[name].dataType)


def typed_columns(text: DataFrame, schema: StructType) -> DataFrame:
    """Text columns as the declared types; a value that does not fit becomes null."""
    return text.select(*[_typed(f.name, schema).alias(f.name) for f in schema.fields])


def check_values(text: DataFrame, schema: StructType, source: str) -> None:
    """Raise if a value does not fit its declared type, naming each such column and its count."""
    bad = text.agg(*[F.count_if(F.col(f"`{f.name}`").isNotNull() & _typed(f.name, schema).isNull()).alias(f.name)
                     for f in schema.fields]).first().asDict()
    wrong = [f"{n} of {name} are no {schema[name].dataType.simpleString()}" for name, n in bad.items() if n]
    if wrong:
        raise SourceFormatError(f"{source}: values do not fit: {'; '.join(wrong)}")


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Whole text files as rows of file_name and content."""
    files = spark.read.text(folder, wholetext=True)
    # Paths are reported with escapes such as %20, in which a plus sign stands for itself.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return files.select(name.alias("file_name"), F.col("value").alias("content"))
