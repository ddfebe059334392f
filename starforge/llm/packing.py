"""Pack tokenized documents into fixed-length training sequences with little padding.

Best-fit decreasing: pieces go in from the longest to the shortest, each into the open sequence
that it fills most tightly. A segment tree over remaining capacities finds that sequence in
logarithmic time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.subword import encoder_for, read_vocabulary
from starforge.llm.words import batch_steps, gives_back_memory
from starforge.session import new_run_folder

# Pieces packed together. A group wastes at most about one sequence more than a global packing.
GROUP_PIECES = 65_536

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, salt long"
PACKED_SCHEMA = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
                 "sequence_id long, offset long")


class OpenSequences:
    """Open sequences by remaining capacity; the leaves of the tree count them."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        self._add(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the sequence (id, room) with the least room of at least `length`."""
        node = length + self.leaves
        if not self.counts[node]:
            # Climb until a right-hand neighbour holds an open sequence, then go down its left edge.
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.by_room[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; every length must be 1 to `capacity`."""
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened, rooms = 0, OpenSequences(capacity)
    for k in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[k])
        found = rooms.take_tightest(length)
        if found is None:
            found = (opened, capacity)
            opened += 1
        sequences[k], offsets[k] = found[0], capacity - found[1]
        if found[1] > length:
            rooms.put(found[0], found[1] - length)
    return sequences, offsets


def cut_lengths(tokens: int, capacity: int) -> list[int]:
    """A document's pieces: whole if it fits, else full pieces behind a first one with the rest."""
    rest, full = tokens % capacity, tokens // capacity
    return [rest] * bool(rest) + [capacity] * full


def tokenized_pieces(docs: DataFrame, vocabulary: bytes, capacity: int, end_id: int = 0) -> DataFrame:
    """Each document's tokens with the end id, cut to pieces of at most `capacity`: place, length
    and the CRC-32 of the ids as little-endian 32-bit integers."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @gives_back_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, task, serial = encoder_for(shared.value), TaskContext.get().partitionId(), 0
        for batch, buffer, offsets in batch_steps(batches, 1):
            ids, at = encoder.encode(buffer, offsets)
            rows = []
            for k, doc_id in enumerate(batch.column(0).to_pylist()):
                own = np.append(ids[at[k]:at[k + 1]], end_id).astype("<u4")
                start = 0
                for piece, length in enumerate(cut_lengths(len(own), capacity)):
                    crc = zlib.crc32(own[start:start + length].tobytes())
                    rows.append((doc_id, piece, start, length, crc, (task << 33) + serial))
                    start += length
                    serial += 1
            if rows:
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "salt"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECE_SCHEMA)


def pack_documents(docs: DataFrame, vocabulary: bytes, capacity: int = 2048, end_id: int = 0,
                   group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Pack `docs` (doc_id, text) into sequences of at most `capacity` tokens; one row per piece.

    Full pieces are sequences of their own. The others are dealt evenly into groups of about
    `group_pieces`, which are packed in parallel. A null text is an empty document of one end id;
    rows that repeat are packed as often as they occur.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "pieces")
    tokenized_pieces(docs, vocabulary, capacity, end_id).write.parquet(folder)
    pieces = spark.read.schema(PIECE_SCHEMA).parquet(folder)
    full, short = pieces.where(F.col("length") == capacity), pieces.where(F.col("length") < capacity)
    groups = max(1, -(-short.count() // group_pieces))

    def pack(table: pa.Table) -> pa.Table:
        order = np.lexsort([table.column(c).to_numpy() for c in ("salt",)])
        table = table.take(pa.array(order))
        sequences, offsets = best_fit_decreasing(table.column("length").to_numpy(), capacity)
        group = table.column("bin_group")[0].as_py()
        return (table.drop_columns(["bin_group", "salt"])
                .append_column("sequence_id", pa.array((sequences * groups + group) * 2))
                .append_column("offset", pa.array(offsets)))

    packed = (short.withColumn("bin_group", F.pmod(F.xxhash64("salt"), F.lit(groups)))
              .groupBy("bin_group").applyInArrow(pack, PACKED_SCHEMA))
    alone = full.select("doc_id", "piece", "start", "length", "ids_crc32",
                        (F.col("salt") * 2 + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(alone)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack_documents(docs, read_vocabulary("byte_bpe_50k.json"))
