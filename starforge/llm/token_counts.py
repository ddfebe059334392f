"""Token counts of whole documents without making their token ids.

A sentencepiece BPE vocabulary never merges across the start of a run of spaces, so the tokens of a
text are the tokens of its pieces: each run of spaces with the characters behind it.

1. Documents become blocks: a list of the block's distinct pieces, and how often each document holds which.
2. Each block's pieces are sent out by their hash, packed together for each range of hashes, so equal pieces of
   all blocks meet. Each distinct piece of the corpus is counted once, and its number of tokens goes back to
   every block that holds it.
3. A document's tokens are the sum over its pieces of frequency times tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.class_model import pack_places, unpack_places
from starforge.llm.subword import read_vocabulary
from starforge.llm.words import hash_spans, steps, text_buffer
from starforge.session import new_run_folder

SPACE_MARK = "▁"
BLOCK_BYTES = 12 << 20
# Pieces meet in this many ranges of hashes at least; more blocks make more ranges, so none outgrows a task.
LEAST_RANGES = 64
BLOCKS_PER_RANGE = 4
# Pieces whose token ids are in memory at once.
COUNTED_AT_ONCE = 1 << 14

BLOCK_SCHEMA = ("block long, doc_ids array<long>, n_bytes array<long>, firsts array<long>, places binary, "
                "times binary, pieces array<string>")
SENT_SCHEMA = "range int, of_block long, first long, sizes binary, texts binary"
COUNT_SCHEMA = "doc_id long, n_bytes long, n_tokens long"
_counters: dict[int, PieceCounter] = {}


class PieceCounter:
    """Counts the tokens of pieces by one vocabulary."""

    def __init__(self, vocabulary: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=vocabulary)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        if any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces):
            raise ValueError("this vocabulary merges across spaces, so pieces cannot be counted alone")

    def count(self, pieces: list[str]) -> np.ndarray:
        """Tokens of each piece, given without its first space, which the model adds."""
        found = (x for k in range(0, len(pieces), COUNTED_AT_ONCE)
                 for x in self.model.encode(pieces[k:k + COUNTED_AT_ONCE], num_threads=1))
        return np.array([len(x) if piece else 1 for piece, x in zip(pieces, found)], np.int64)


def cut_pieces(buffer: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts with a space before each, start and end of every piece in them, and the number of pieces before
    each text (one more entry than texts)."""
    # The model puts one space before every text that is not empty; so does this.
    filled = np.flatnonzero(np.diff(offsets))
    if not len(filled):
        return buffer, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    padded = np.insert(buffer, offsets[:-1][filled], 32)
    at = offsets + np.concatenate([[0], np.cumsum(np.diff(offsets) > 0)])
    begins = padded == 32
    begins[1:] &= padded[:-1] != 32
    # A literal space mark counts as a space, so a space behind one does not begin a piece.
    begins[3:] &= ~((padded[2:-1] == 0x81) & (padded[1:-2] == 0x96) & (padded[:-3] == 0xE2))
    begins[at[:-1][filled]] = True
    starts = np.flatnonzero(begins)
    return padded, starts, np.append(starts[1:], len(padded)), np.searchsorted(starts, at)


def encode_blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Blocks (BLOCK_SCHEMA) of at least `block_bytes` of text from rows (doc_id, text). Pieces stand in the order
    of their hashes; the places of a document's pieces are kept as steps from one to the next."""
    from pyspark import TaskContext

    task, serial, size = TaskContext.get().partitionId(), 0, 0
    parts: list[tuple] = []

    def block() -> pa.RecordBatch:
        doc_ids, n_bytes, hashes, pieces, entries, places, times = zip(*parts)
        before = np.cumsum([0, *map(len, hashes[:-1])])
        _, where, merged = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        firsts = np.concatenate([[0], np.cumsum(np.concatenate(entries))])
        held = merged[np.concatenate([p + b for p, b in zip(places, before)])]
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        return pa.RecordBatch.from_arrays(
            [pa.array([(task << 32) + serial]), one(pa.concat_arrays(doc_ids)), one(pa.array(np.concatenate(n_bytes))),
             one(pa.array(firsts)), pa.array([pack_places(np.diff(held, prepend=0))], pa.binary()),
             pa.array([pack_places(np.concatenate(times))], pa.binary()), one(pa.concat_arrays(pieces).take(pa.array(where)))],
            ["block", "doc_ids", "n_bytes", "firsts", "places", "times", "pieces"])

    for batch in batches:
        buffer, offsets = text_buffer(batch.column("text"))
        for first, last in steps(offsets):
            part, starts, ends, firsts = cut_pieces(buffer[offsets[first]:offsets[last]],
                                                    offsets[first:last + 1] - offsets[first])
            distinct, where, place = np.unique(hash_spans(part, starts + 1, ends), return_index=True,
                                               return_inverse=True)
            raw, width = part.tobytes(), max(len(distinct), 1)
            doc = np.repeat(np.arange(last - first), np.diff(firsts))
            held, times = np.unique(doc * width + place, return_counts=True)
            parts.append((batch.column("doc_id").slice(first, last - first), np.diff(offsets[first:last + 1]), distinct,
                          pa.array([raw[a + 1:b].decode("utf-8") for a, b in zip(starts[where].tolist(), ends[where].tolist())],
                                   pa.string()),
                          np.bincount(held // width, minlength=last - first), held % width, times))
            size += len(part)
            if size >= block_bytes:
                yield block()
                parts, size, serial = [], 0, serial + 1
    if parts:
        yield block()


def send_pieces(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    """The pieces of blocks (block, pieces) as rows (SENT_SCHEMA), one for each range of hashes that a block has."""
    for batch in batches:
        for block, pieces in zip(batch.column(0).to_pylist(), batch.column(1)):
            buffer, offsets = text_buffer(pieces.values)
            hashes = hash_spans(buffer, offsets[:-1], offsets[1:])
            part = ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int32)
            firsts = np.flatnonzero(np.diff(part, prepend=-1))
            spans = list(zip(firsts.tolist(), [*firsts[1:].tolist(), len(part)]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[firsts]), pa.array([block] * len(spans), pa.int64()), pa.array(firsts),
                 pa.array([pack_places(np.diff(offsets[a:b + 1])) for a, b in spans], pa.binary()),
                 pa.array([pa.compress(buffer[offsets[a]:offsets[b]], "zstd", asbytes=True) for a, b in spans], pa.binary())],
                ["range", "of_block", "first", "sizes", "texts"])


def count_pieces(blocks: DataFrame, vocabulary: bytes) -> DataFrame:
    """Tokens of every block's pieces, packed as rows (of_block, first, n) for the pieces from place `first` on."""
    ranges = max(LEAST_RANGES, blocks.count() // BLOCKS_PER_RANGE)
    shared = blocks.sparkSession.sparkContext.broadcast(vocabulary)

    def count(sent: pa.Table) -> pa.Table:
        key = hash(shared.value)
        if key not in _counters:
            _counters[key] = PieceCounter(shared.value)
        sizes = [unpack_places(x) for x in sent.column("sizes").to_pylist()]
        texts = [pa.decompress(x, int(n.sum()), "zstd", asbytes=True) for x, n in zip(sent.column("texts").to_pylist(), sizes)]
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        pieces = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1,
                                       [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(texts))]).dictionary_encode()
        n = _counters[key].count(pieces.dictionary.to_pylist())[pieces.indices.to_numpy()]
        parts = np.split(n, np.cumsum([len(x) for x in sizes])[:-1])
        return pa.table({"of_block": sent.column("of_block"), "first": sent.column("first"),
                         "n": pa.array([pack_places(x) for x in parts], pa.binary())})

    return (blocks.select("block", "pieces").mapInArrow(lambda batches: send_pieces(batches, ranges), SENT_SCHEMA)
            .groupBy("range").applyInArrow(count, "of_block long, first long, n binary"))


def add_up(left: pa.Table, right: pa.Table) -> pa.Table:
    """Token counts (COUNT_SCHEMA) of a block's documents from the tokens of its pieces."""
    row = {n: left.column(n)[0] for n in left.column_names}
    found = sorted(zip(right.column("first").to_pylist(), right.column("n").to_pylist()))
    sizes = np.concatenate([np.zeros(0, np.int64), *(unpack_places(n) for _, n in found)])
    places, times = np.cumsum(unpack_places(row["places"].as_py())), unpack_places(row["times"].as_py())
    sums = np.concatenate([[0], np.cumsum(sizes[places] * times)])
    return pa.table({"doc_id": row["doc_ids"].values, "n_bytes": row["n_bytes"].values,
                     "n_tokens": np.diff(sums[row["firsts"].values.to_numpy()])})


def count_tokens(docs: DataFrame, vocabulary: bytes, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """UTF-8 bytes and tokens of each row of `docs` (doc_id, text); a null text has none. Repeated rows each
    give their own counts."""
    spark = docs.sparkSession
    folder = new_run_folder(spark, "token-counts")
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .mapInArrow(lambda batches: encode_blocks(batches, block_bytes), BLOCK_SCHEMA)
     .write.option("compression", "zstd").parquet(folder))
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(folder)
    return (blocks.drop("pieces").groupBy("block").cogroup(count_pieces(blocks, vocabulary).groupBy("of_block"))
            .applyInArrow(add_up, COUNT_SCHEMA))


def document_token_counts(spark: SparkSession, sf_dir: str, limit: int = 4096) -> DataFrame:
    """Token counts of all documents, and whether each is longer than a context of `limit` tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return (count_tokens(docs, read_vocabulary("piece_bpe_32k.model"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
