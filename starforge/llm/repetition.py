"""Quality rules on repetition: how much of a text stands in repeated lines and word n-grams.

Rolling hashes give every window of several lengths a number; equal numbers within one text mark
repeated windows. The measure is coverage: the share of the text's characters that lie inside at
least one window already seen earlier in the text, so long repeats count in full, overlaps only
once, and the first copy not at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.words import (
    NOT_WHITE,
    byte_table,
    find_words,
    gives_back_memory,
    hash_spans,
    mix,
    steps,
    sum_by_text,
    text_buffer,
)

# Largest share of a text's word characters inside windows of so many words that repeat earlier ones.
MAX_WINDOW_COVERAGE = {5: 0.25, 6: 0.24, 7: 0.23, 8: 0.22, 9: 0.21, 10: 0.20}
# Largest share of a text's word characters in lines that stand earlier in the text.
MAX_LINE_COVERAGE = 0.20
MIN_WORDS = 50
BASE_WINDOW = 3

SYMBOLS = byte_table(b"#*$%&|<>")
NOT_BREAK = ~byte_table(b"\n")

REPORT_SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                 "n_repeat_words long, base_failed boolean, kept boolean, line_coverage double, "
                 "window_coverage double")


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of them repeat an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    shared, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    shared[order[1:][same]] = True
    later[order[1:][same]] = True
    shared[order[:-1][same]] = True
    return shared, later


def covered(begins: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of `n` words lie in a window of `length` words that begins at one of `begins`."""
    change = np.zeros(n + 1, dtype=np.int64)
    change[begins] += 1
    change[begins + length] -= 1
    return np.cumsum(change)[:-1] > 0


def repetition_figures(buffer: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The figures of REPORT_SCHEMA, from n_words on, for each text of a buffer."""
    starts, ends, firsts = find_words(buffer, offsets, NOT_WHITE)
    n, n_texts = len(starts), len(offsets) - 1
    characters = np.concatenate([[0], np.cumsum((buffer & 0xC0) != 0x80)])
    sizes = characters[ends] - characters[starts]
    n_words, word_chars = np.diff(firsts), sum_by_text(sizes, firsts)
    symbols = np.concatenate([[0], np.cumsum(SYMBOLS[buffer])])
    text_of = np.repeat(np.arange(n_texts), n_words)

    # Lines that hold a word; a line's text is everything between two breaks.
    line_starts, line_ends, line_firsts = find_words(buffer, offsets, NOT_BREAK)
    line_text = np.repeat(np.arange(n_texts), np.diff(line_firsts))
    borders = np.searchsorted(starts, np.append(line_starts, len(buffer)))
    full = np.diff(borders) > 0
    keys = mix(hash_spans(buffer, line_starts, line_ends) + line_text.astype(np.uint64))
    later = np.zeros(len(keys), bool)
    later[full] = repeated(keys[full])[1]
    n_dup_lines = sum_by_text(later.astype(np.int64), line_firsts)
    in_dup_line = np.repeat(later, np.diff(borders))

    hashes = mix(hash_spans(buffer, starts, ends) + np.uint64(1))
    last = firsts[1:][text_of]  # past the last word of each word's text
    rolling = mix(text_of.astype(np.uint64) + np.uint64(0x51ED2701))
    begins, n_repeat, worst = np.arange(n), np.zeros(n_texts, np.int64), np.zeros(n_texts)
    failed = np.zeros(n_texts, bool)
    share = lambda part: sum_by_text(np.where(part, sizes, 0), firsts) / np.maximum(word_chars, 1)
    for length in range(1, max(MAX_WINDOW_COVERAGE) + 1):
        # A window can only repeat if its first words do, so each length looks at fewer places.
        begins = begins[begins + length <= last[begins]]
        rolling[begins] = mix(rolling[begins] * np.uint64(31) + hashes[begins + length - 1])
        again = begins
        if length >= BASE_WINDOW:
            shared, later = repeated(rolling[begins])
            begins, again = begins[shared], begins[later]
        if length == BASE_WINDOW:
            n_repeat = sum_by_text(covered(begins, length, n).astype(np.int64), firsts)
        if length in MAX_WINDOW_COVERAGE:
            coverage = share(covered(again, length, n))
            failed |= coverage > MAX_WINDOW_COVERAGE[length]
            worst = np.maximum(worst, coverage)
    line_coverage = share(in_dup_line)
    base_failed = (n_words < MIN_WORDS) | (100 * n_repeat > 50 * n_words)
    return {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": np.diff(symbols[offsets]),
        "n_dup_lines": n_dup_lines, "n_repeat_words": n_repeat, "base_failed": base_failed,
        "kept": ~(base_failed | failed | (line_coverage > MAX_LINE_COVERAGE)),
        "line_coverage": line_coverage, "window_coverage": worst}


def repetition_report(docs: DataFrame) -> DataFrame:
    """Repetition figures and verdict (REPORT_SCHEMA) for each row of `docs` (doc_id, text).

    Windows are compared within a text, never between texts. A null text has no words and fails.
    """
    @gives_back_memory
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, offsets = text_buffer(batch.column(1))
            for first, last in steps(offsets):
                figures = repetition_figures(buffer[offsets[first]:offsets[last]],
                                             offsets[first:last + 1] - offsets[first])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), *map(pa.array, figures.values())],
                    ["doc_id", *figures])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(report, REPORT_SCHEMA)


def keep_varied(docs: DataFrame) -> DataFrame:
    """The rows of `docs`, with all their columns, that pass the rules."""
    place = docs.columns.index("text")

    @gives_back_memory
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, offsets = text_buffer(batch.column(place))
            kept = [repetition_figures(buffer[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])["kept"]
                    for a, b in steps(offsets)]
            yield batch.filter(pa.array(np.concatenate([np.zeros(0, bool), *kept])))

    return docs.mapInArrow(keep, docs.schema)


def document_repetition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition figures and verdicts of all documents."""
    return repetition_report(spark.read.parquet(f"{sf_dir}/documents.parquet"))
