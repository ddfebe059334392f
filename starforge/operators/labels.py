"""Code-label text files to lookup rows, as a Spark job over whole file texts.

A label file holds blocks `value NAME` ... `;` of entries `code = 'label'`
among `/* */` comments. Each file is one row. Its text is cleaned of comments
and cut into tokens (quoted strings, `;`, `=`, bare words) by one regular
expression whose matches are short, so no match recurses over a whole block.
The tokens are exploded with their positions; windows over each file's
tokens then find block starts, the `;` that ends each block and every
`code = 'label'` triple. A quoted token is a unit, so a `;` or `=` inside a
label never ends a block or an entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A quoted string in which a doubled quote stands for one quote. The loop is
# unrolled (plain characters, then one doubled quote) so that a regex engine
# repeats the group once per doubled quote, not once per character.
QUOTED_PATTERN = r"'[^']*(?:''[^']*)*'"
TOKEN_PATTERN = QUOTED_PATTERN + r"|;|=|[^\s=';]+"
COMMENT_PATTERN = r"(?s)/\*.*?\*/"
BLOCK_KEYWORD = "value"


def _unquote_label(raw: Column) -> Column:
    inner = F.regexp_extract(raw, r"^'(.*)'$", 1)
    return F.trim(F.replace(inner, F.lit("''"), F.lit("'")))


def _clean_code(raw: Column) -> Column:
    return F.regexp_replace(raw, r"^[\s']+|[\s']+$", "")


def parse_label_files(files: DataFrame, name_col: str = "file_name",
                      content_col: str = "content") -> DataFrame:
    """file_name, block, code, label: one row per entry inside a value block."""
    text = F.regexp_replace(F.col(content_col), COMMENT_PATTERN, " ")
    tokens = files.select(
        F.col(name_col).alias("file_name"),
        F.posexplode(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)).alias("pos", "tok"))
    order = Window.partitionBy("file_name").orderBy("pos")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tok, prev, nxt = F.col("tok"), F.lag("tok", 1).over(order), F.lead("tok", 1).over(order)
    is_start = F.lower(tok) == F.lit(BLOCK_KEYWORD)
    marked = tokens.select(
        "file_name", "pos", "tok",
        prev.alias("prev"), nxt.alias("next"),
        F.when(is_start, F.regexp_replace(nxt, r"^\$", "")).alias("start_name"),
        is_start.alias("is_start"),
        F.sum((tok == F.lit(";")).cast("int")).over(running).alias("ends_so_far"))
    placed = marked.select(
        "*",
        F.last("start_name", ignorenulls=True).over(running).alias("block"),
        F.last(F.when(F.col("is_start"), F.col("ends_so_far")), ignorenulls=True)
        .over(running).alias("ends_at_start"))
    entries = placed.where(
        (F.col("tok") == F.lit("="))
        & (F.col("ends_so_far") == F.col("ends_at_start"))
        & F.col("next").startswith("'")
        & ~F.col("prev").isin(";", "=")
        & (F.lower(F.col("prev")) != F.lit(BLOCK_KEYWORD)))
    return entries.select("file_name", "block",
                          _clean_code(F.col("prev")).alias("code"),
                          _unquote_label(F.col("next")).alias("label"))


def merged_labels(lookups: DataFrame, main_file: str) -> DataFrame:
    """block, code, label across files: an entry of any other file (an addendum)
    replaces the main file's label for the same code; among addenda the last
    file name wins. An aggregation, not a window, so no block lands in one task."""
    rank = F.struct((F.col("file_name") != F.lit(main_file)).alias("_addendum"),
                    F.col("file_name"), F.col("label"))
    return (lookups.groupBy("block", "code").agg(F.max(rank).alias("_pick"))
            .select("block", "code", F.col("_pick.label").alias("label")))


def split_place(label: Column) -> tuple[Column, Column]:
    """`CITY, ST` split at the last comma into trimmed city and state.

    Without a comma the city is the whole trimmed label and the state is null.
    """
    has_comma = label.contains(",")
    city = F.when(has_comma, F.regexp_extract(label, r"^(.*),[^,]*$", 1)).otherwise(label)
    state = F.when(has_comma, F.regexp_extract(label, r",([^,]*)$", 1))
    return F.trim(city), F.trim(state)
