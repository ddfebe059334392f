"""Benchmark items inside training documents, exact or edited.

A document is contaminated if a stretch of it turns into an item by changing, adding or dropping at
most a fifth of its words, or at most a fifth of its letters. Letters find small changes in many
words, and items in scripts without spaces; see `letters`. The search for words goes over windows as
long as the items:

1. Windows are laid where a match is possible at all. If so few words of an item change, some run
   of up to four of its words stays whole, so a place without any such run needs no window.
2. A random walk over the words (the CGK embedding) turns edit distance into Hamming distance: a
   coin per step and word decides whether the walk moves on, so two walks that an edit has set apart
   soon meet again.
3. Windows and items that agree at a few sampled steps of the walk become candidates. Samples are
   repeated over several walks until the chance to miss an item falls below the target.
4. The exact edit distance decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.letters import LetterItems, allowed_edits, find_letters
from starforge.llm.words import LOWER, WORDLIKE, find_words, gives_back_memory, hash_spans, mix, steps, text_buffer

SEED_WORDS = 4
WALKS = 4
SAMPLED_STEPS = 2
TARGET_RECALL = 0.99
# Least share of steps at which the walks of an item and its edited copy agree, as measured on
# copies with a fifth of the words edited.
STEP_AGREEMENT = 0.35
# Items that one pass over the documents looks for; more of them take several passes.
ITEMS_PER_PASS = 100_000

MATCH_SCHEMA = ("doc_id long, item_id long, first_word long, edits int, item_words int, "
                "edited_letters int, item_letters int")


def samples_per_walk(recall: float = TARGET_RECALL) -> int:
    """Repetitions that reach the recall if every step agrees with the measured chance."""
    miss = 1 - STEP_AGREEMENT**SAMPLED_STEPS
    return math.ceil(math.log(1 - recall) / math.log(miss) / WALKS)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the `length` words from each place on; the last places have none."""
    n = max(len(words) - length + 1, 0)
    h = np.full(n, length, dtype=np.uint64)
    for k in range(length):
        h = mix(h * np.uint64(31) + words[k:k + n])
    return h


@dataclass
class Items:
    """Benchmark items as word hashes, with the runs of words that mark possible matches."""

    ids: np.ndarray
    words: np.ndarray
    offsets: np.ndarray
    seeds: dict[int, tuple[np.ndarray, np.ndarray]]  # run length: sorted run hashes, item lengths
    letters: LetterItems

    @staticmethod
    def of(ids: np.ndarray, texts: pa.Array) -> Items:
        buffer, offsets = text_buffer(texts)
        text = LOWER[buffer]
        starts, ends, firsts = find_words(text, offsets, WORDLIKE)
        words, sizes, seeds = hash_spans(text, starts, ends), np.diff(firsts), {}
        edits = allowed_edits(sizes)
        runs = np.minimum(-(-(sizes - edits) // (edits + 1)), SEED_WORDS)
        for length in set(runs[sizes > 0].tolist()):
            pairs = [np.column_stack([h, np.full(len(h), sizes[k], np.uint64)])
                     for k in np.flatnonzero(runs == length)
                     for h in [window_hashes(words[firsts[k]:firsts[k + 1]], length)]]
            table = np.unique(np.concatenate(pairs), axis=0)
            seeds[length] = (table[:, 0], table[:, 1].astype(np.int64))
        return Items(ids, words, firsts, seeds, LetterItems.of(buffer, offsets))


def possible_windows(items: Items, words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Distinct rows (start, item length, text): windows that share a run of words with an item of
    that length. A window may begin before its text or end behind it."""
    found = [np.zeros((0, 3), np.int64)]
    for length, (keys, sizes) in items.seeds.items():
        runs = window_hashes(words, length)
        low, high = np.searchsorted(keys, runs), np.searchsorted(keys, runs, side="right")
        at = np.flatnonzero(high > low)
        text = np.searchsorted(firsts, at, side="right") - 1
        inside = at + length <= firsts[text + 1]
        at, text = at[inside], text[inside]
        n = high[at] - low[at]
        size = sizes[np.repeat(low[at] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
        at, text = np.repeat(at, n), np.repeat(text, n)
        edits = allowed_edits(size)
        first, many = at - (size - length) - edits, size - length + 2 * edits + 1
        steps_in = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        rows = np.column_stack([np.repeat(first, many) + steps_in, np.repeat(size, many), np.repeat(text, many)])
        found.append(np.unique(rows, axis=0))
    return np.unique(np.concatenate(found), axis=0)


def walk_samples(words: np.ndarray, starts: np.ndarray, low: np.ndarray, high: np.ndarray, size: int,
                 repeats: int) -> np.ndarray:
    """Signatures of windows of `size` words: one column per sample of the walks' steps. Places
    outside `low` to `high` hold no word."""
    columns, length = [], size + size // 2 + 1
    padded = np.append(words, np.uint64(0))
    for walk in range(WALKS):
        random = np.random.default_rng((size, walk))
        coins = random.integers(0, 2**63, length, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        picked = random.integers(0, length, (repeats, SAMPLED_STEPS))
        kept = np.zeros((repeats, len(starts)), np.uint64) + np.arange(repeats, dtype=np.uint64)[:, None]
        at = starts.copy()
        for step in range(length):
            inside = (at >= low) & (at < high) & (at < starts + size)
            word = padded[np.where(inside, at, len(words))]
            for k in np.nonzero((picked == step).any(axis=1))[0]:
                kept[k] = mix(kept[k] * np.uint64(31) + word)
            outside = at < low  # a window that begins before its text goes straight on
            at += np.where(outside, 1, (mix(word * coins[step]) >> np.uint64(63)).astype(np.int64))
        columns.append(mix(kept + np.uint64(walk * 1000)))
    return np.concatenate(columns).T


def edit_distances(patterns: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the fewest word edits that turn some stretch of the text into the pattern, and
    where that stretch ends."""
    column = np.arange(texts.shape[1] + 1)
    row = np.zeros((len(texts), texts.shape[1] + 1), np.int64)
    for k in range(patterns.shape[1]):
        new = np.full_like(row, k + 1)
        new[:, 1:] = np.minimum(row[:, :-1] + (texts != patterns[:, k:k + 1]), row[:, 1:] + 1)
        row = np.minimum.accumulate(new - column, axis=1) + column
    return row.min(axis=1), row.argmin(axis=1)


def find_items(items: Items, words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Rows (text, item, first word, edits, item words), the best match of each item in each text."""
    windows, sizes = possible_windows(items, words, firsts), np.diff(items.offsets)
    found, repeats = [np.zeros((0, 5), np.int64)], samples_per_walk()
    for size in np.unique(windows[:, 1]).tolist():
        starts, _, text = windows[windows[:, 1] == size].T
        own = np.flatnonzero(sizes == size)
        begins = items.offsets[own]
        wanted = walk_samples(items.words, begins, begins, begins + size, size, repeats)
        sampled = walk_samples(words, starts, firsts[text], firsts[text + 1], size, repeats)
        pairs = [np.zeros((0, 2), np.int64)]
        for k in range(wanted.shape[1]):
            order = np.argsort(wanted[:, k], kind="stable")
            keys = wanted[order, k]
            low, high = np.searchsorted(keys, sampled[:, k]), np.searchsorted(keys, sampled[:, k], side="right")
            n = high - low
            item = order[np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())]
            pairs.append(np.column_stack([item, np.repeat(np.arange(len(starts)), n)]))
        # Neighbouring windows see nearly the same words: one wider stretch serves all that begin
        # within half an item of each other.
        pairs = np.unique(np.concatenate(pairs), axis=0)
        item, window = pairs.T
        half = max(size // 2, 1)
        stretch = np.unique(np.column_stack([item, text[window], (starts[window] - firsts[text[window]]) // half]),
                            axis=0)
        edits = int(allowed_edits(np.array(size)))
        for part in np.array_split(stretch, len(stretch) // 4096 + 1):
            item, of_text, block = part.T
            first = firsts[of_text] + block * half - edits
            at = first[:, None] + np.arange(size + half + 2 * edits)
            inside = (at >= firsts[of_text][:, None]) & (at < firsts[of_text + 1][:, None])
            texts = np.where(inside, words[np.clip(at, 0, len(words) - 1)], np.uint64(0))
            patterns = items.words[begins[item][:, None] + np.arange(size)]
            distance, end = edit_distances(patterns, texts)
            good = distance <= edits
            place = np.maximum(first + end - size - firsts[of_text], 0)
            found.append(np.column_stack([of_text, own[item], place, distance,
                                          np.full(len(part), size)])[good])
    rows = np.concatenate(found)
    rows = rows[np.lexsort((rows[:, 2], rows[:, 3], rows[:, 1], rows[:, 0]))]
    first = np.ones(len(rows), bool)
    first[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
    return rows[first]


def search_texts(items: Items, texts: pa.Array) -> np.ndarray:
    """Rows (text, item, first word, edits, item words, edited letters, item letters), one for each
    item in each text. Where its words are close enough, they count and the letters are -1; else the
    other way round. Texts without a shared run of words are left out early from the search for words."""
    buffer, offsets = text_buffer(texts)
    parts, kept, counts, by_letters = [np.zeros(0, np.uint64)], [], [], [np.zeros((0, 7), np.int64)]
    for first, last in steps(offsets):
        text, at = buffer[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        letters, places, letter_firsts = find_letters(text, at)
        text = LOWER[text]
        starts, ends, firsts = find_words(text, at, WORDLIKE)
        close = items.letters.search(letters, letter_firsts)
        word = np.searchsorted(starts, places[close[:, 2]], side="right") - 1 - firsts[close[:, 0]]
        unknown = np.full(len(close), -1)
        by_letters.append(np.column_stack([close[:, 0] + first, close[:, 1], np.maximum(word, 0), unknown, unknown,
                                           close[:, 3:]]))
        words = hash_spans(text, starts, ends)
        hits = np.zeros(len(words) + 1, np.int64)
        for length, (keys, _) in items.seeds.items():
            runs = window_hashes(words, length)
            at = np.minimum(np.searchsorted(keys, runs), len(keys) - 1)
            hits[1:1 + len(runs)] += keys[at] == runs
        hits = np.cumsum(hits)
        for k in np.flatnonzero(hits[firsts[1:]] > hits[firsts[:-1]]).tolist():
            parts.append(words[firsts[k]:firsts[k + 1]])
            kept.append(first + k)
            counts.append(len(parts[-1]))
    rows = np.concatenate(by_letters)
    if kept:
        by_words = find_items(items, np.concatenate(parts), np.concatenate([[0], np.cumsum(counts)]))
        by_words[:, 0] = np.array(kept)[by_words[:, 0]]
        rows = np.concatenate([np.column_stack([by_words, np.full((len(by_words), 2), -1)]), rows])
    rows = rows[np.lexsort((rows[:, 2], rows[:, 5], rows[:, 1], rows[:, 0]))]
    best = np.ones(len(rows), bool)
    best[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
    return rows[best]


def item_passes(benchmark: DataFrame, per_pass: int) -> Iterator[Items]:
    """The items of `benchmark` (item_id, text) in sets of about `per_pass`."""
    rows = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text IS NOT NULL")
    passes = max(1, -(-rows.count() // per_pass))
    for k in range(passes):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).toArrow()
        if part.num_rows:
            yield Items.of(np.array(part.column("item_id").to_pylist(), object), part.column("text"))


def contaminated(docs: DataFrame, benchmark: DataFrame, per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """Matches (MATCH_SCHEMA) of benchmark items in `docs` (doc_id, text), the best one of each item
    in each row. Words are runs of letters and digits, regardless of ASCII case. An item found by its
    letters only has null `edits` and `item_words`; one found by its words has null letter columns.

    Null or empty texts and items match nothing. Repeated rows each give their own matches.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = spark.createDataFrame([], MATCH_SCHEMA)
    for items in item_passes(benchmark, per_pass):
        shared = spark.sparkContext.broadcast(items)

        @gives_back_memory
        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                text, item, first, *sizes = search_texts(shared.value, batch.column(1)).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text)), pa.array(shared.value.ids[item].tolist(), pa.int64()),
                     pa.array(first), *(pa.array(x.astype(np.int32), mask=x < 0) for x in sizes)],
                    ["doc_id", "item_id", "first_word", "edits", "item_words", "edited_letters", "item_letters"])

        found = found.unionByName(rows.mapInArrow(search, MATCH_SCHEMA))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """The rows of `docs`, with all their columns, that hold no benchmark item."""
    place, schema = docs.columns.index("text"), docs.schema
    for items in item_passes(benchmark, per_pass):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        @gives_back_memory
        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[search_texts(shared.value, batch.column(place))[:, 0]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, schema)
    return docs


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and number of edited words or letters."""
    return contaminated(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                        spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
