"""Lookups from the code-label text files and the reports that decode arrivals with them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions import whole_number_text
from starforge.operators.dimensional import bucket_invalid_codes
from starforge.operators.labels import (
    BLOCK_KEYWORD,
    COMMENT_PATTERN,
    TOKEN_PATTERN,
    merged_labels,
    parse_label_files,
    split_place,
)
from starforge.plans.warehouse import (
    DIM_AIRPORTS_SQL,
    FACT_ARRIVALS_SQL,
    Warehouse,
    distinct_raw,
    shape_airports,
    shape_countries,
)
from starforge.sources import RawInputs

# The main label file; entries of the other files amend it.
MAIN_LABEL_FILE = "arrival_labels.fmt"
# Blocks of the label text: countries, ports, travel modes, destination states.
COUNTRY_BLOCK, PORT_BLOCK, MODE_BLOCK, STATE_BLOCK = "cntryl", "portl", "model", "addrl"
# Catch-all destination state code for codes off the valid list.
OTHER_STATE = "99"

# Coded arrival columns, the label block that lists their codes, and whether codes
# compare as whole numbers (True) or as exact text (False).
CODED_COLUMNS: list[tuple[str, str, bool]] = [
    ("i94port", PORT_BLOCK, False),
    ("i94addr", STATE_BLOCK, False),
    ("i94cit", COUNTRY_BLOCK, True),
    ("i94res", COUNTRY_BLOCK, True),
    ("i94mode", MODE_BLOCK, True),
]


def lookups(spark: SparkSession, folder: str) -> DataFrame:
    return parse_label_files(RawInputs(spark, folder).labels)


def block_labels(spark: SparkSession, folder: str, block: str) -> DataFrame:
    """code, label of one block, the addendum amending the main file."""
    merged = merged_labels(lookups(spark, folder), MAIN_LABEL_FILE)
    return merged.where(F.col("block") == F.lit(block)).select("code", "label")


def port_places(ports: DataFrame) -> DataFrame:
    city, state = split_place(F.col("label"))
    return ports.select("code", city.alias("port_city"), state.alias("port_state"))


def port_names(fact: DataFrame, ports: DataFrame) -> DataFrame:
    counts = fact.groupBy("arrive_port").agg(F.count(F.lit(1)).alias("arrivals"))
    places = port_places(ports).withColumnRenamed("code", "arrive_port").withColumn(
        "known", F.lit(True))
    joined = counts.join(places, "arrive_port", "left")
    return joined.select("arrive_port", "arrivals",
                         F.coalesce("known", F.lit(False)).alias("known"),
                         "port_city", "port_state")


def unknown_codes(records: DataFrame, label_codes: DataFrame) -> DataFrame:
    """Per coded column: null records, records with a code off its list, distinct such codes.

    The records are reduced to counts per (column, code) first, so only the
    distinct codes meet the lookup.
    """
    parts = []
    for column, block, numeric in CODED_COLUMNS:
        raw = F.col(column)
        shown = raw.cast("string")
        key = whole_number_text(raw) if numeric else raw
        parts.append(F.struct(F.lit(column).alias("column"), F.lit(block).alias("block"),
                              shown.alias("value"), key.alias("key")))
    per_code = (records.select(F.explode(F.array(*parts)).alias("c")).select("c.*")
                .groupBy("column", "block", "value", "key").agg(F.count(F.lit(1)).alias("n")))
    numeric_blocks = {b for _, b, numeric in CODED_COLUMNS if numeric}
    code_key: Column = F.when(F.col("block").isin(*numeric_blocks),
                              F.col("code").try_cast("bigint").cast("string")).otherwise(F.col("code"))
    valid = (label_codes.select("block", code_key.alias("key")).where("key IS NOT NULL")
             .distinct().withColumn("_known", F.lit(True)))
    joined = per_code.join(valid, ["block", "key"], "left")
    unknown = F.col("value").isNotNull() & F.col("_known").isNull()
    return joined.groupBy("column", "block").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0))
        .alias("null_records"),
        F.coalesce(F.sum(F.when(unknown, F.col("n"))), F.lit(0)).alias("unknown_records"),
        F.count_distinct(F.when(unknown, F.col("value"))).alias("unknown_codes"))


def reconcile_countries(stage: DataFrame, labels: DataFrame) -> DataFrame:
    """Country list against the country labels: presence on each side and name agreement."""
    def norm(c: Column) -> Column:
        return F.lower(F.trim(F.replace(c, F.lit("''"), F.lit("'"))))

    listed = stage.select(F.col("id").alias("code"), F.col("name").alias("list_name"),
                          F.lit(True).alias("in_list"))
    labelled = labels.select(F.col("code").try_cast("int").alias("code"),
                             F.col("label").alias("label_name"), F.lit(True).alias("in_labels"))
    both = listed.join(labelled, "code", "full")
    return both.select(
        "code",
        F.coalesce("in_list", F.lit(False)).alias("in_list"),
        F.coalesce("in_labels", F.lit(False)).alias("in_labels"),
        "list_name", "label_name",
        (norm(F.col("list_name")) == norm(F.col("label_name"))).alias("same_name"))


def match_ports_to_airports(ports: DataFrame, airports: DataFrame) -> DataFrame:
    """Ports whose label city and state equal an airport's city (any case, trimmed) and state."""
    places = (port_places(ports).where(F.col("port_state").isNotNull())
              .withColumn("_city", F.lower(F.col("port_city"))))
    fields = airports.select("id", F.lower(F.trim("city")).alias("_city"),
                             F.col("state_code").alias("port_state"))
    joined = fields.join(places, ["_city", "port_state"], "inner")
    return joined.select("code", "id", "port_city", "port_state")


def port_state_flows(fact: DataFrame, ports: DataFrame) -> DataFrame:
    """Arrivals per state of the port of entry (from its label) and destination state.

    Counts per (port, destination) come first, so only distinct ports meet the labels.
    """
    counts = fact.groupBy("arrive_port", "arrive_to_state").agg(F.count(F.lit(1)).alias("n"))
    places = port_places(ports).select(F.col("code").alias("arrive_port"), "port_state")
    joined = counts.join(places, "arrive_port", "left")
    return joined.groupBy("port_state", "arrive_to_state").agg(F.sum("n").alias("arrivals"))


# Queries over a folder of raw inputs -------------------------------------------------------

def label_lookup_tables(spark: SparkSession, folder: str) -> DataFrame:
    return lookups(spark, folder)


def bucket_invalid_states(spark: SparkSession, folder: str) -> DataFrame:
    main = lookups(spark, folder).where(
        (F.col("file_name") == F.lit(MAIN_LABEL_FILE)) & (F.col("block") == F.lit(STATE_BLOCK)))
    valid = main.select("code").unionByName(
        spark.range(1).select(F.lit(OTHER_STATE).alias("code")))
    fact = Warehouse(spark, folder).fact_of("i94_id", "arrive_to_state")
    return bucket_invalid_codes(fact, "arrive_to_state", valid, "code", "state_bucket",
                                OTHER_STATE)


def arrivals_by_port_name(spark: SparkSession, folder: str) -> DataFrame:
    fact = Warehouse(spark, folder).fact_of("arrive_port")
    return port_names(fact, block_labels(spark, folder, PORT_BLOCK))


def arrivals_by_port_state(spark: SparkSession, folder: str) -> DataFrame:
    fact = Warehouse(spark, folder).fact_of("arrive_port", "arrive_to_state")
    return port_state_flows(fact, block_labels(spark, folder, PORT_BLOCK))


def unknown_code_report(spark: SparkSession, folder: str) -> DataFrame:
    cols = [c for c, _, _ in CODED_COLUMNS]
    records = distinct_raw(RawInputs(spark, folder).arrivals, cols)
    return unknown_codes(records, lookups(spark, folder))


def country_code_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    stage = shape_countries(RawInputs(spark, folder).countries)
    return reconcile_countries(stage, block_labels(spark, folder, COUNTRY_BLOCK))


def port_airport_match(spark: SparkSession, folder: str) -> DataFrame:
    airports = shape_airports(RawInputs(spark, folder).airports)
    return match_ports_to_airports(block_labels(spark, folder, PORT_BLOCK), airports)


# Expected results as DuckDB SQL over the raw tables, used by the tests ------------------


def _literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


_CODE_TRIM = r"^[\s']+|[\s']+$"

LABEL_LOOKUP_TABLES_SQL = f"""
WITH t AS (SELECT file_name,
                  regexp_extract_all(regexp_replace(content, {_literal(COMMENT_PATTERN)}, ' ', 'g'),
                                     {_literal(TOKEN_PATTERN)}, 0) AS toks
           FROM label_files),
k AS (SELECT file_name, unnest(range(len(toks))) AS pos, unnest(toks) AS tok FROM t),
m AS (SELECT file_name, pos, tok, lag(tok) OVER w AS prev, lead(tok) OVER w AS next,
             CASE WHEN lower(tok) = '{BLOCK_KEYWORD}'
                  THEN regexp_replace(lead(tok) OVER w, '^[$]', '') END AS start_name,
             lower(tok) = '{BLOCK_KEYWORD}' AS is_start,
             sum(CASE WHEN tok = ';' THEN 1 ELSE 0 END)
               OVER (PARTITION BY file_name ORDER BY pos ROWS UNBOUNDED PRECEDING) AS ends_so_far
      FROM k WINDOW w AS (PARTITION BY file_name ORDER BY pos)),
p AS (SELECT *,
             last_value(start_name IGNORE NULLS)
               OVER (PARTITION BY file_name ORDER BY pos ROWS UNBOUNDED PRECEDING) AS block,
             last_value(CASE WHEN is_start THEN ends_so_far END IGNORE NULLS)
               OVER (PARTITION BY file_name ORDER BY pos ROWS UNBOUNDED PRECEDING) AS ends_at_start
      FROM m)
SELECT file_name, block,
       regexp_replace(prev, {_literal(_CODE_TRIM)}, '', 'g') AS code,
       trim(replace(regexp_extract(next, {_literal("^'(.*)'$")}, 1), {_literal("''")},
                    {_literal("'")}), ' ') AS label
FROM p
WHERE tok = '=' AND ends_so_far = ends_at_start AND starts_with(next, {_literal("'")})
  AND prev NOT IN (';', '=') AND lower(prev) <> '{BLOCK_KEYWORD}'
"""

MERGED_LOOKUPS_SQL = f"""
SELECT block, code, arg_max(label, (file_name <> '{MAIN_LABEL_FILE}', file_name)) AS label
FROM lookups GROUP BY block, code
"""

ARRIVALS_BY_PORT_NAME_SQL = f"""
WITH lookups AS ({LABEL_LOOKUP_TABLES_SQL}),
fact AS ({FACT_ARRIVALS_SQL}),
p AS (SELECT code, label FROM ({MERGED_LOOKUPS_SQL}) WHERE block = 'portl'),
c AS (SELECT arrive_port, count(*) AS arrivals FROM fact GROUP BY ALL)
SELECT c.arrive_port, c.arrivals, p.code IS NOT NULL AS known,
       CASE WHEN p.label LIKE '%,%' THEN trim(regexp_extract(p.label, '^(.*),[^,]*$', 1))
            ELSE trim(p.label) END AS port_city,
       CASE WHEN p.label LIKE '%,%' THEN trim(regexp_extract(p.label, ',([^,]*)$', 1)) END
         AS port_state
FROM c LEFT JOIN p ON c.arrive_port = p.code
"""

BUCKET_INVALID_STATES_SQL = f"""
WITH lookups AS ({LABEL_LOOKUP_TABLES_SQL}),
fact AS ({FACT_ARRIVALS_SQL}),
v AS (SELECT code FROM lookups WHERE file_name = '{MAIN_LABEL_FILE}' AND block = 'addrl'
      UNION SELECT '99')
SELECT i94_id, arrive_to_state,
       CASE WHEN arrive_to_state IS NULL THEN NULL
            WHEN arrive_to_state IN (SELECT code FROM v) THEN arrive_to_state
            ELSE '99' END AS state_bucket
FROM fact
"""

COUNTRY_CODE_RECONCILE_SQL = f"""
WITH lookups AS ({LABEL_LOOKUP_TABLES_SQL}),
s AS (SELECT CAST(id AS INTEGER) AS code, trim(name, '''') AS list_name FROM country_codes),
l AS (SELECT TRY_CAST(code AS INTEGER) AS code, label AS label_name
      FROM ({MERGED_LOOKUPS_SQL}) WHERE block = 'cntryl')
SELECT coalesce(s.code, l.code) AS code, s.code IS NOT NULL AS in_list,
       l.code IS NOT NULL AS in_labels, list_name, label_name,
       lower(trim(replace(list_name, '''''', ''''))) = lower(trim(replace(label_name, '''''', '''')))
         AS same_name
FROM s FULL JOIN l ON s.code = l.code
"""

PORT_AIRPORT_MATCH_SQL = f"""
WITH lookups AS ({LABEL_LOOKUP_TABLES_SQL}),
a AS ({DIM_AIRPORTS_SQL}),
p AS (SELECT code, trim(regexp_extract(label, '^(.*),[^,]*$', 1)) AS port_city,
             trim(regexp_extract(label, ',([^,]*)$', 1)) AS port_state
      FROM ({MERGED_LOOKUPS_SQL}) WHERE block = 'portl' AND label LIKE '%,%')
SELECT p.code, a.id, p.port_city, p.port_state
FROM p JOIN a ON lower(trim(a.city)) = lower(p.port_city) AND a.state_code = p.port_state
"""

UNKNOWN_CODE_REPORT_SQL = f"""
WITH lookups AS ({LABEL_LOOKUP_TABLES_SQL}),
r AS (SELECT DISTINCT cicid, i94port, i94addr, i94cit, i94res, i94mode FROM arrival_records),
codes AS (SELECT block, CASE WHEN block IN ('cntryl', 'model')
                             THEN CAST(TRY_CAST(code AS BIGINT) AS VARCHAR) ELSE code END AS key
          FROM lookups),
v AS (SELECT 'i94port' AS "column", 'portl' AS block, i94port AS value, i94port AS key FROM r
      UNION ALL SELECT 'i94addr', 'addrl', i94addr, i94addr FROM r
      UNION ALL SELECT 'i94cit', 'cntryl', CAST(i94cit AS VARCHAR),
             CASE WHEN i94cit = floor(i94cit) THEN CAST(CAST(i94cit AS BIGINT) AS VARCHAR) END FROM r
      UNION ALL SELECT 'i94res', 'cntryl', CAST(i94res AS VARCHAR),
             CASE WHEN i94res = floor(i94res) THEN CAST(CAST(i94res AS BIGINT) AS VARCHAR) END FROM r
      UNION ALL SELECT 'i94mode', 'model', CAST(i94mode AS VARCHAR),
             CASE WHEN i94mode = floor(i94mode) THEN CAST(CAST(i94mode AS BIGINT) AS VARCHAR) END
      FROM r),
m AS (SELECT v.*, EXISTS (SELECT 1 FROM codes WHERE codes.block = v.block AND codes.key = v.key)
             AS known FROM v)
SELECT "column", block, count(*) FILTER (WHERE value IS NULL) AS null_records,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT known) AS unknown_records,
       count(DISTINCT value) FILTER (WHERE value IS NOT NULL AND NOT known) AS unknown_codes
FROM m GROUP BY ALL
"""

ARRIVALS_BY_PORT_STATE_SQL = f"""
WITH lookups AS ({LABEL_LOOKUP_TABLES_SQL}), fact AS ({FACT_ARRIVALS_SQL}),
p AS (SELECT code, label FROM ({MERGED_LOOKUPS_SQL}) WHERE block = 'portl'),
f AS (SELECT fact.arrive_to_state,
             CASE WHEN p.label LIKE '%,%' THEN trim(regexp_extract(p.label, ',([^,]*)$', 1)) END
               AS port_state
      FROM fact LEFT JOIN p ON fact.arrive_port = p.code)
SELECT port_state, arrive_to_state, count(*) AS arrivals FROM f GROUP BY ALL
"""
