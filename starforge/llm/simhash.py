"""Near-duplicate documents by SimHash fingerprints.

Two texts are linked if their 64-bit fingerprints differ in at most three bits. Then one half of
the fingerprint differs in at most one bit. Each half is compared around anchor points: the code
words of the binary Golay code, whose balls of radius three cover all 23-bit words. A fingerprint
goes to every anchor within that radius plus one, about five of 4096, so two halves that differ in
one bit always meet at an anchor. As the table grows, anchors also fix up to nine further bits.

At an anchor, all pairs are compared but only a spanning forest of the links is kept, so a group of
copies gives as many links as it has members. Anchors with many members are split into tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.words import LOWER, NOT_WHITE, find_words, gives_back_memory, steps, text_buffer
from starforge.operators.graph import linked_components
from starforge.session import new_run_folder, staged

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
GOLAY_BITS, GOLAY_CHECKS, GOLAY_POLYNOMIAL = 23, 11, 0b110001110101
EXTRA_BITS = 9
# Distinct fingerprints for which 4096 anchors are enough; twice as many take one more bit.
FINGERPRINTS_PER_CODE = 1 << 18
TILE_MEMBERS = 16_384

FINGERPRINT_SCHEMA = "doc_id long, fingerprint long"


def shingle_hashes(text: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every run of `length` words joined by single spaces, and the number of runs before
    each text. A shorter text is one run; a text without words has none."""
    starts, ends, firsts = find_words(text, offsets, NOT_WHITE)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    sizes = ends - starts + 1
    begins = np.cumsum(sizes) - sizes
    joined = text[np.minimum(np.repeat(starts - begins, sizes) + np.arange(sizes.sum()), len(text) - 1)]
    joined[begins + sizes - 1] = 32
    words = np.diff(firsts)
    runs = np.where(words >= length, words - length + 1, np.minimum(words, 1))
    before = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(firsts[:-1] - before[:-1], runs) + np.arange(before[-1])
    last = first + np.repeat(np.minimum(words, length), runs) - 1
    raw, digest = joined.tobytes(), xxhash.xxh64_intdigest
    spans = zip(begins[first].tolist(), (begins[last] + sizes[last] - 1).tolist())
    return np.fromiter((digest(raw[a:b], HASH_SEED) for a, b in spans), np.uint64, len(first)), before


def fingerprints(buffer: np.ndarray, offsets: np.ndarray, length: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each text: a bit is set if more than half of the shingles' hashes have it."""
    hashes, before = shingle_hashes(LOWER[buffer], offsets, length)
    runs, out = np.diff(before), np.zeros(len(offsets) - 1, np.uint64)
    filled = np.flatnonzero(runs)
    if len(filled):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts = np.add.reduceat(bits, before[:-1][filled], axis=0, dtype=np.int64)
        most = np.packbits(2 * counts > runs[filled][:, None], axis=1, bitorder="little")
        out[filled] = most.view(np.uint64).ravel()
    return out


def fingerprint_table(docs: DataFrame, length: int = SHINGLE_WORDS) -> DataFrame:
    """FINGERPRINT_SCHEMA for each row of `docs` (doc_id, text); a null text has no words."""
    @gives_back_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, offsets = text_buffer(batch.column(1))
            found = [fingerprints(buffer[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], length)
                     for a, b in steps(offsets)]
            values = np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, FINGERPRINT_SCHEMA)


def golay_leaders() -> np.ndarray:
    """For each remainder modulo the code's polynomial, the word of at most three bits that has it."""
    leaders = np.zeros(1 << GOLAY_CHECKS, np.int64)
    bits = 1 << np.arange(GOLAY_BITS)
    errors = [0, *bits, *(a | b for a in bits for b in bits if a < b),
              *(a | b | c for a in bits for b in bits if a < b for c in bits if b < c)]
    errors = np.array(errors, np.int64)
    leaders[golay_remainder(errors)] = errors
    return leaders


def golay_remainder(words: np.ndarray) -> np.ndarray:
    left = words.copy()
    for bit in range(GOLAY_BITS - 1, GOLAY_CHECKS - 1, -1):
        left ^= ((left >> bit) & 1) * (GOLAY_POLYNOMIAL << (bit - GOLAY_CHECKS))
    return left


def anchors(prints: np.ndarray, extra_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and anchors: each fingerprint beside every anchor where a fingerprint within
    reach may have its home. The anchor's lowest bit tells the half."""
    leaders, rows, keys = golay_leaders(), [], []
    width = GOLAY_BITS + extra_bits
    flips = np.concatenate([[0], 1 << np.arange(width)])
    for half in (0, 1):
        part = (prints.view(np.uint64) >> np.uint64(32 * half)).astype(np.int64) & ((1 << width) - 1)
        near = part[:, None] ^ flips
        word = near & ((1 << GOLAY_BITS) - 1)
        home = np.sort(((near ^ leaders[golay_remainder(word)]) << 1) | half, axis=1)
        new = np.ones(home.shape, bool)
        new[:, 1:] = home[:, 1:] != home[:, :-1]
        rows.append(np.nonzero(new)[0])
        keys.append(home[new])
    return np.concatenate(rows), np.concatenate(keys)


def link_forest(prints: np.ndarray, max_bits: int) -> tuple[list[int], list[int]]:
    """Places of linked fingerprints: a spanning forest of all links, never all pairs."""
    near = lambda a, b: np.bitwise_count(a ^ b) <= max_bits
    left = np.arange(len(prints))
    if len(prints) <= 1024:
        left = np.flatnonzero(near(prints[:, None], prints).sum(axis=1) > 1)
    parents, children = [], []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            linked = near(prints[left], prints[at])
            found = left[linked].tolist()
            if found:
                left = left[~linked]
                parents += [int(at)] * len(found)
                children += found
                queue += found
    return parents, children


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between the nodes of `distinct` (node, fingerprint) that connect all nodes
    within `max_bits`, which may be 0 to 3. Fingerprints must not repeat."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError("anchors are laid out for at most three differing bits")
    size = distinct.count()
    extra = min(EXTRA_BITS, max(0, (size // FINGERPRINTS_PER_CODE).bit_length()))

    @gives_back_memory
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys = anchors(batch.column(1).to_numpy(), extra)
            part = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(keys)], ["node", "fingerprint", "anchor"])

    placed = distinct.select("node", "fingerprint").mapInArrow(place, "node long, fingerprint long, anchor long")
    tiles = placed.groupBy("anchor").agg(F.ceil(F.count("*") / TILE_MEMBERS).cast("int").alias("tiles"))
    # A member of tile i meets those of every tile j: the pair (i, j) is one group.
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    pair = F.explode(F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda other: F.struct(
        F.least(F.col("own"), other).alias("i"), F.greatest(F.col("own"), other).alias("j"))))
    grouped = placed.join(tiles, "anchor").withColumn("own", own).select("anchor", "node", "fingerprint",
                                                                        pair.alias("tile"))

    def compare(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        a, b = link_forest(table.column("fingerprint").to_numpy().view(np.uint64), max_bits)
        return pa.table({"a": pa.array(nodes[a], pa.int64()), "b": pa.array(nodes[b], pa.int64())})

    return grouped.groupBy("anchor", "tile").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, length: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (long) and component_id, the smallest id reachable over links, for each
    row of `docs` (doc_id, text).

    Texts without words share fingerprint zero and are linked like any others. Rows with a null id
    get the component of their fingerprint, which is null if no row with an id reaches it.
    """
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "fingerprints")
    fingerprint_table(docs, length).write.parquet(folder)
    prints = spark.read.schema(FINGERPRINT_SCHEMA).parquet(folder)
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    found = linked_components(near_links(distinct.where("node IS NOT NULL"), max_bits), "a", "b")
    classes = distinct.join(found, "node", "left").select(
        F.col("fingerprint").alias("print"), F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, prints.fingerprint == classes.print).drop("print")


def keep_one_each(docs: DataFrame, length: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of `docs`, with all their columns, that represent their group of near copies: those
    with the group's smallest id. Of repeated rows with one id and text, one stays. Rows with a null
    id stay, as nothing tells them apart."""
    found = near_duplicates(docs, length, max_bits)
    # Written first, so that Spark knows the size of the id list and need not shuffle the texts for a
    # short one.
    copies = staged(found.where("doc_id <> component_id").select(F.col("doc_id").alias("other_id")).distinct())
    first = docs.join(copies, docs["doc_id"] == copies["other_id"], "left_anti")
    repeated = (found.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1")
                .select(F.col("doc_id").alias("other_id")))
    if repeated.isEmpty():
        return first
    same = first["doc_id"] == repeated["other_id"]
    return (first.join(repeated, same, "left_anti")
            .unionByName(first.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of all documents."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
