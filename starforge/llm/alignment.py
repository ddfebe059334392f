"""Alignment of the tokens that two vocabularies cut the same texts into.

Texts are tokenized whole by both, and the ends of all tokens of a run of texts are compared at once.
How often two ids overlap in the whole corpus is counted by Spark, and each run of texts gets back only
the counts of the pairs that it holds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.class_model import pack_places, unpack_places
from starforge.llm.subword import PieceEncoder, read_vocabulary
from starforge.llm.token_bytes import TokenBytes, byte_level_tokens, sentence_piece_tokens
from starforge.llm.words import gives_back_memory, number_values, steps, text_buffer
from starforge.session import staged

# Distinct pieces whose ids a worker process remembers before it starts anew.
REMEMBERED = 500_000
# Bytes of text whose tokens are compared at once.
RUN_BYTES = 1 << 18
# Texts of a task are stored in row groups of so many runs: writers and readers hold one in memory.
ROW_GROUP = 4
# Bytes of text that are aligned together and share one list of id pairs.
CHUNK_BYTES = 1 << 21

GROUPS_SCHEMA = "doc_id long, groups string"
CHUNK_SCHEMA = ("chunk long, docs array<struct<doc_id: long, n_a: long, n_b: long, n_groups: long, n_links: long, "
                "groups_sha256: string>>, links binary, pairs array<struct<pair: long, n: long>>")
SCORE_SCHEMA = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                "groups_sha256 string")
_aligners: dict[int, Aligner] = {}


class PlainEncoder(PieceEncoder):
    """A byte-level encoder that takes special strings inside texts as ordinary text."""

    def __init__(self, vocabulary: bytes, remembered: int):
        super().__init__(vocabulary, remembered)
        self.tokenizer.encode_special_tokens = True
        self.special = []


class Aligned(NamedTuple):
    """Aligned texts. A window is a whole text that both vocabularies spell out; other texts have none."""

    n_windows: np.ndarray
    windows: np.ndarray
    groups: list[str]
    links: list[bytes]  # overlapping id pairs (a << 32 | b) in text order
    sizes: np.ndarray   # tokens of the first vocabulary, of the second, and groups of each window


class Aligner:
    """Aligns a byte-level vocabulary (a) with a sentencepiece vocabulary (b)."""

    def __init__(self, a_vocabulary: bytes, b_vocabulary: bytes, remembered: int = REMEMBERED):
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = PlainEncoder(a_vocabulary, remembered), SentencePieceProcessor(model_proto=b_vocabulary)
        self.a_tokens = TokenBytes(byte_level_tokens(self.a.tokenizer))
        self.b_tokens = TokenBytes(sentence_piece_tokens(self.b))
        self.numbers = TokenBytes([b"%d," % i for i in range(max(len(self.a_tokens.sizes), len(self.b_tokens.sizes)))])

    def align(self, buffer: np.ndarray, offsets: np.ndarray) -> Aligned:
        """Align texts; those that are empty or that a vocabulary does not spell out have no windows."""
        filled = np.flatnonzero(np.diff(offsets))
        # The second vocabulary adds a space before a text by itself, the first needs it written.
        buffer = np.insert(buffer, offsets[filled], 32)
        at = np.concatenate([[0], np.cumsum(np.diff(offsets)[filled] + 1)])
        a, a_at = self.a.encode(buffer, at)
        n_windows, groups, links, sizes = np.zeros(len(offsets) - 1, np.int64), [], [], [np.zeros((3, 0), np.int64)]
        for first, last in steps(at, RUN_BYTES):
            sound, own_groups, own_links, own_sizes = self._align_run(
                buffer[at[first]:at[last]], at[first:last + 1] - at[first], a[a_at[first]:a_at[last]],
                np.diff(a_at[first:last + 1]))
            n_windows[filled[first:last][sound]] = 1
            groups += own_groups
            links += own_links
            sizes.append(own_sizes)
        return Aligned(n_windows, np.arange(len(groups)), groups, links, np.hstack(sizes))

    def _align_run(self, buffer: np.ndarray, at: np.ndarray, a: np.ndarray, a_counts: np.ndarray
                   ) -> tuple[np.ndarray, list[str], list[bytes], np.ndarray]:
        """Which texts both vocabularies spell out, and the groups, links and sizes of these."""
        raw, lengths = buffer.tobytes(), np.diff(at)
        found = self.b.encode([raw[s + 1:e].decode() for s, e in zip(at[:-1].tolist(), at[1:].tolist())], num_threads=1)
        b_counts = np.array([len(x) for x in found], np.int64)
        b = np.fromiter(chain.from_iterable(found), np.int64, int(b_counts.sum()))
        sound = np.ones(len(lengths), bool)
        for ids, counts, tokens in ((a, a_counts, self.a_tokens), (b, b_counts, self.b_tokens)):
            same = _sum_runs(tokens.sizes[ids], counts) == lengths
            spelled = tokens.spell(ids[np.repeat(same, counts)])
            differs = np.flatnonzero(spelled != buffer[np.repeat(same, lengths)])
            same[np.flatnonzero(same)[np.searchsorted(np.cumsum(lengths[same]), differs, side="right")]] = False
            sound &= same
        if not sound.any():
            return sound, [], [], np.zeros((3, 0), np.int64)
        a, b = a[np.repeat(sound, a_counts)].astype(np.int64), b[np.repeat(sound, b_counts)]
        borders = np.cumsum(lengths[sound])
        a_ends, b_ends = (np.zeros(borders[-1] + 1, bool) for _ in range(2))
        a_ends[np.cumsum(self.a_tokens.sizes[a])] = b_ends[np.cumsum(self.b_tokens.sizes[b])] = True
        # Two tokens overlap in exactly one of the stretches between neighbouring ends.
        ends = np.flatnonzero(a_ends | b_ends)
        a_ends, b_ends = a_ends[ends], b_ends[ends]
        a_stops, b_stops, shared = np.cumsum(a_ends), np.cumsum(b_ends), a_ends & b_ends
        links = (a[a_stops - a_ends] << 32 | b[b_stops - b_ends]).tobytes()
        n_links = np.searchsorted(ends, borders, side="right")
        n_groups = np.searchsorted(ends[shared], borders, side="right")
        sizes = np.stack([a_counts[sound], b_counts[sound], np.diff(n_groups, prepend=0)])
        return (sound, self._spell_groups(a, b, a_stops[shared], b_stops[shared], n_groups),
                [links[8 * s:8 * e] for s, e in zip([0, *n_links.tolist()], n_links.tolist())], sizes)

    def _spell_groups(self, a: np.ndarray, b: np.ndarray, a_stops: np.ndarray, b_stops: np.ndarray,
                      n_groups: np.ndarray) -> list[str]:
        """Each text's groups in writing. Group k ends before tokens `a_stops[k]` and `b_stops[k]`; a text's last
        group is the one before `n_groups`."""
        ids = np.empty(len(a) + len(b), np.int64)
        a_sizes, b_sizes = np.diff(a_stops, prepend=0), np.diff(b_stops, prepend=0)
        ids[np.arange(len(a)) + np.repeat(b_stops - b_sizes, a_sizes)] = a
        ids[np.arange(len(b)) + np.repeat(a_stops, b_sizes)] = b
        text, ends = self.numbers.spell(ids), np.cumsum(self.numbers.sizes[ids])
        text[ends[a_stops + b_stops - b_sizes - 1] - 1] = ord("|")
        group_ends = ends[a_stops + b_stops - 1]
        text[group_ends - 1] = ord(";")
        raw, stops = text.tobytes().decode("ascii"), group_ends[n_groups - 1].tolist()
        return [raw[s:e - 1] for s, e in zip([0, *stops], stops)]


def aligner_for(a_vocabulary: bytes, b_vocabulary: bytes) -> Aligner:
    """This worker process's aligner of two vocabularies, kept from task to task."""
    key = hash((a_vocabulary, b_vocabulary))
    if key not in _aligners:
        _aligners[key] = Aligner(a_vocabulary, b_vocabulary)
    return _aligners[key]


def _aligned(batches: Iterator[pa.RecordBatch], aligner: Aligner) -> Iterator[tuple[pa.Array, Aligned, list[str]]]:
    """Ids of a run of texts, their windows, and each text's groups."""
    for batch in batches:
        buffer, offsets = text_buffer(batch.column(1))
        for first, last in steps(offsets, CHUNK_BYTES):
            found = aligner.align(buffer[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
            groups = iter(found.groups)
            yield (batch.column(0).slice(first, last - first), found,
                   [next(groups) if n else "" for n in found.n_windows.tolist()])


def _sum_runs(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of `values` of the given lengths."""
    sums = np.concatenate([[0], np.cumsum(values)])
    return np.diff(sums[np.concatenate([[0], np.cumsum(counts)])])


def aligned_groups(docs: DataFrame, a_vocabulary: bytes, b_vocabulary: bytes) -> DataFrame:
    """The aligned token ids of each row of `docs` (doc_id, text), as `a1,a2|b1;a3|b2,b3`.

    A group is a shortest run of tokens that covers the same bytes in both vocabularies. A text that is
    null or empty, or that a vocabulary does not spell out byte for byte, has no groups.
    """
    shared = docs.sparkSession.sparkContext.broadcast((a_vocabulary, b_vocabulary))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, texts in _aligned(batches, aligner_for(*shared.value)):
            yield pa.RecordBatch.from_arrays([ids, pa.array(texts, pa.string())], ["doc_id", "groups"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(gives_back_memory(align), GROUPS_SCHEMA)


def align_chunks(docs: DataFrame, a_vocabulary: bytes, b_vocabulary: bytes) -> DataFrame:
    """Runs of aligned texts, one row each, with the id pairs that occur in them; written once."""
    shared = docs.sparkSession.sparkContext.broadcast((a_vocabulary, b_vocabulary))
    pair_type = pa.list_(pa.struct([("pair", pa.int64()), ("n", pa.int64())]))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        chunk = TaskContext.get().partitionId() << 33
        for ids, found, texts in _aligned(batches, aligner_for(*shared.value)):
            pairs, links = number_values(np.frombuffer(b"".join(found.links), np.int64))
            n = np.bincount(links, minlength=len(pairs))
            # Small numbers for frequent pairs compress well.
            order = np.argsort(-n, kind="stable")
            place = np.empty_like(order)
            place[order] = np.arange(len(order))
            sums = np.zeros((4, len(ids)), np.int64)
            sums[:, found.n_windows > 0] = *found.sizes, [len(x) // 8 for x in found.links]
            digests = [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in texts]
            docs = pa.StructArray.from_arrays([ids, *map(pa.array, sums), pa.array(digests, pa.string())],
                                              ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
            counted = pa.StructArray.from_arrays([pa.array(pairs[order]), pa.array(n[order])], ["pair", "n"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk]), pa.ListArray.from_arrays([0, len(docs)], docs),
                 pa.array([pack_places(place[links])], pa.binary()),
                 pa.ListArray.from_arrays([0, len(counted)], counted).cast(pair_type)],
                ["chunk", "docs", "links", "pairs"])
            chunk += 1

    return staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(gives_back_memory(align), CHUNK_SCHEMA),
                  "aligned", **{"parquet.block.row.count.limit": ROW_GROUP})


def pair_counts(chunks: DataFrame) -> DataFrame:
    """How often two ids overlap in all texts, and whether no other `a` overlaps this `b` more often."""
    totals = (chunks.select(F.explode("pairs").alias("p")).groupBy("p.pair").agg(F.sum("p.n").alias("n"))
              .withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF)))
    # A partition of this window holds at most one row for each id of the first vocabulary.
    most = F.max("n").over(Window.partitionBy("b"))
    return totals.select("pair", F.shiftright("pair", 32).alias("a"), "b", "n", (F.col("n") == most).alias("best"))


def score_alignment(docs: DataFrame, a_vocabulary: bytes, b_vocabulary: bytes) -> DataFrame:
    """How each row of `docs` (doc_id, text) aligns, measured by the id pairs of the whole corpus.

    Returns tokens, groups and links (overlapping token pairs) of each text; `n_best`, the links whose
    first id is the most frequent partner of the second; `count_sum`, the corpus counts of all links; and
    the digest of the text's `aligned_groups`. Texts without groups have zeros and an empty digest. Rows
    that repeat count as often as they occur.
    """
    chunks = align_chunks(docs, a_vocabulary, b_vocabulary)
    wanted = (chunks.select(F.col("chunk").alias("holder"), F.posexplode("pairs").alias("place", "p"))
              .select("holder", "place", "p.pair"))
    found = wanted.join(pair_counts(chunks).select("pair", "n", "best"), "pair").select("holder", "place", "n", "best")

    def score(chunk: pa.Table, found: pa.Table) -> pa.Table:
        n, best = np.zeros(len(found), np.int64), np.zeros(len(found), np.int64)
        place = found.column("place").to_numpy()
        n[place], best[place] = found.column("n").to_numpy(), found.column("best").to_numpy()
        links, docs = unpack_places(chunk.column("links")[0].as_py()), chunk.column("docs").combine_chunks().flatten()
        sums = {name: pa.array(_sum_runs(x[links], docs.field("n_links").to_numpy()))
                for name, x in (("n_best", best), ("count_sum", n))}
        names = [f.split()[0] for f in SCORE_SCHEMA.split(", ")]
        return pa.table({name: sums[name] if name in sums else docs.field(name) for name in names})

    return chunks.drop("pairs").groupBy("chunk").cogroup(found.groupBy("holder")).applyInArrow(score, SCORE_SCHEMA)


def document_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the byte-level and the sentencepiece tokens of all documents align."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_alignment(docs, read_vocabulary("byte_bpe_50k.json"), read_vocabulary("piece_bpe_32k.model"))
