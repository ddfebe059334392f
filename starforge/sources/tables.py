"""Declared schemas of the raw inputs and readers that use them.

Reading with a declared schema skips inference, keeps code columns as text
(an all-digit code such as 060 stays 060) and lets a reader fail fast when a
source changes shape. Each raw table is stored as `<folder>/<name>.parquet`.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from starforge.sources.delimited import LOSSLESS, bind_columns, read_source_text, read_text_files, typed_columns


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


D, S, I, L = DoubleType(), StringType(), IntegerType(), LongType()

ARRIVAL_RECORDS = _schema(
    ("cicid", D), ("i94yr", D), ("i94mon", D), ("i94cit", D), ("i94res", D),
    ("i94port", S), ("arrdate", D), ("i94mode", D), ("i94addr", S), ("depdate", D),
    ("i94bir", D), ("i94visa", D), ("count", D), ("dtadfile", S), ("visapost", S),
    ("occup", S), ("entdepa", S), ("entdepd", S), ("entdepu", S), ("matflag", S),
    ("biryear", D), ("dtaddto", S), ("gender", S), ("insnum", S), ("airline", S),
    ("admnum", D), ("fltno", S), ("visatype", S),
)

COUNTRY_CODES = _schema(("id", L), ("name", S))

LABEL_FILES = _schema(("file_name", S), ("content", S))

CITY_DEMOGRAPHICS = _schema(
    ("city", S), ("state", S), ("median_age", D), ("male_population", I),
    ("female_population", I), ("total_population", I), ("number_of_veterans", I),
    ("foreign_born", I), ("average_household_size", D), ("state_code", S),
    ("race", S), ("count", I),
)

AIRPORT_CODES = _schema(
    ("ident", S), ("type", S), ("name", S), ("elevation_ft", I), ("continent", S),
    ("iso_country", S), ("iso_region", S), ("municipality", S), ("gps_code", S),
    ("iata_code", S), ("local_code", S), ("coordinates", S),
)

STATE_TEMPERATURES = _schema(
    ("dt", S), ("AverageTemperature", D), ("AverageTemperatureUncertainty", D),
    ("State", S), ("Country", S),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "arrival_records": ARRIVAL_RECORDS,
    "country_codes": COUNTRY_CODES,
    "label_files": LABEL_FILES,
    "city_demographics": CITY_DEMOGRAPHICS,
    "airport_codes": AIRPORT_CODES,
    "state_temperatures": STATE_TEMPERATURES,
}

# Natural key of each raw table, in the order reports list them.
RAW_KEYS: dict[str, tuple[str, ...]] = {
    "arrival_records": ("cicid",),
    "country_codes": ("id",),
    "city_demographics": ("city", "state", "race"),
    "airport_codes": ("ident",),
    "state_temperatures": ("dt", "State", "Country"),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read one raw table with its declared schema (or the one given)."""
    declared = schema if schema is not None else RAW_SCHEMAS.get(name)
    reader = spark.read if declared is None else spark.read.schema(declared)
    return reader.parquet(table_path(folder, name))


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet file or folder, with a declared schema when given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_delimited(spark: SparkSession, path: str, sep: str = ",",
                   schema: StructType | None = None, infer: bool = True) -> DataFrame:
    """Read delimited text with a header line.

    With a schema the columns are bound by position and typed without an
    inference pass; without one the types are inferred (an extra full read), or
    all columns are text if `infer` is false. Values in quotes may hold doubled
    quotes and line breaks; an empty value without quotes is null.
    """
    reader = spark.read.options(**LOSSLESS, multiLine=True, sep=sep)
    if schema is None:
        reader = reader.option("inferSchema", infer)
    else:
        reader = reader.schema(schema).option("enforceSchema", False)
    return reader.csv(path)


def read_if_exists(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The Parquet table at `path`, or None if nothing is there; any other fault is raised."""
    try:
        return read_parquet(spark, path, schema)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_named_columns(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read delimited text whose header names the columns of `schema` in any order.

    Case, spaces and hyphens in the header do not matter (`Foreign-born` is `foreign_born`). A value
    that does not fit its declared type becomes null, and columns outside the schema are left out.
    """
    return typed_columns(bind_columns(read_source_text(spark, path), schema, path), schema)


class RawInputs:
    """The raw tables of one delivery folder, read lazily with declared schemas.

    Each is `<name>.parquet` or, where that is missing, `<name>.csv`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        try:
            return read_table(self.spark, self.folder, name)
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            try:
                return read_named_columns(self.spark, f"{self.folder.rstrip('/')}/{name}.csv", RAW_SCHEMAS[name])
            except AnalysisException:
                raise err from None

    @property
    def arrivals(self) -> DataFrame:
        return self.table("arrival_records")

    @property
    def countries(self) -> DataFrame:
        return self.table("country_codes")

    @property
    def labels(self) -> DataFrame:
        """The label texts: a table of them, or the text files in the folder `label_files`."""
        try:
            return self.table("label_files")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return read_text_files(self.spark, f"{self.folder.rstrip('/')}/label_files")

    @property
    def cities(self) -> DataFrame:
        return self.table("city_demographics")

    @property
    def airports(self) -> DataFrame:
        return self.table("airport_codes")

    @property
    def temperatures(self) -> DataFrame:
        return self.table("state_temperatures")
