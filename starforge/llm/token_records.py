"""Tokenized documents as length-delimited binary records with checksums, and their index.

A record file is a plain sequence of records, so it can be read from any record's offset:

    length      8 bytes   bytes of the payload
    checksum    4 bytes   masked CRC-32 of the length bytes
    payload     length    document id (8 bytes, signed), 1 if the id is null (1 byte),
                          bytes per token (1 byte), then the token ids
    checksum    4 bytes   masked CRC-32 of the payload

All numbers are little-endian. Tokens take two bytes where every id of the vocabulary fits,
else four. The mask (rotate by 15 bits and add a constant) keeps a checksum that is itself part of
checksummed data from cancelling out. The index is a Parquet table with the file, offset and token
count of every record, for reads in any order.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.subword import encoder_for, read_vocabulary
from starforge.llm.words import batch_steps
from starforge.session import new_run_folder

HEADER = struct.Struct("<qBB")
FRAME = struct.Struct("<QI")
MASK_DELTA = 0xA282EAD8
FILE_TEXT_BYTES = 64 << 20

INDEX_SCHEMA = "doc_id long, shard int, position int, file string, record_offset long, n_tokens long"
RECORD_SCHEMA = "doc_id long, shard int, position int, record_offset long, n_tokens long, ids_crc32 long"


class CorruptRecord(ValueError):
    """A record whose checksum does not match its bytes."""


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    size = struct.pack("<Q", len(payload))
    return b"".join((size, struct.pack("<I", masked_crc(size)), payload,
                     struct.pack("<I", masked_crc(payload))))


def read_frames(stream) -> Iterator[tuple[int, bytes]]:
    """Offset and payload of each record of a binary stream; raises CorruptRecord."""
    offset = 0
    while head := stream.read(FRAME.size):
        if len(head) < FRAME.size:
            raise CorruptRecord(f"the file ends within the record at {offset}")
        size, check = FRAME.unpack(head)
        if masked_crc(head[:8]) != check:
            raise CorruptRecord(f"wrong length checksum at {offset}")
        body = stream.read(size + 4)
        if len(body) < size + 4 or masked_crc(body[:size]) != struct.unpack("<I", body[size:])[0]:
            raise CorruptRecord(f"wrong payload checksum at {offset}")
        yield offset, body[:size]
        offset += FRAME.size + size + 4


def pack_tokens(doc_id: int | None, ids: np.ndarray, width: int) -> bytes:
    return HEADER.pack(doc_id or 0, doc_id is None, width) + ids.astype(f"<u{width}").tobytes()


def unpack_tokens(payload: bytes) -> tuple[int | None, np.ndarray]:
    doc_id, missing, width = HEADER.unpack_from(payload)
    ids = np.frombuffer(payload, f"<u{width}", offset=HEADER.size).astype("<u4")
    return (None if missing else doc_id), ids


def open_store(path: str):
    """The file system of a folder's URI and the folder's path in it."""
    from pyarrow import fs

    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def write_records(docs: DataFrame, folder: str, vocabulary: bytes, end_id: int = 0,
                  file_text_bytes: int = FILE_TEXT_BYTES) -> DataFrame:
    """Tokenize `docs` (doc_id, text) and write them in ascending doc_id order, null ids first.

    Returns the index (INDEX_SCHEMA), read back from `folder`/index. Each attempt of a task writes
    a file name of its own, and the index names only files of attempts that Spark committed, so
    lost executors and repeated tasks leave no doubled records. A null text is an empty document,
    which still gets its end id. Repeated ids stay, each with its own record.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, -(-size // file_text_bytes), spark.sparkContext.defaultParallelism)
    shared = spark.sparkContext.broadcast(vocabulary)
    records = f"{folder}/records"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard, position, offset, out = TaskContext.get().partitionId(), 0, 0, None
        encoder = encoder_for(shared.value)
        width = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else 4
        name = f"part-{shard:06d}-{uuid.uuid4().hex}.records"
        try:
            for batch, buffer, starts in batch_steps(batches, 1):
                if out is None:
                    store, base = open_store(records)
                    store.create_dir(base, recursive=True)
                    out = store.open_output_stream(f"{base}/{name}")
                keys = batch.column(0).to_pylist()
                ids, at = encoder.encode(buffer, starts)
                offsets = []
                for k, doc_id in enumerate(keys):
                    data = frame(pack_tokens(doc_id, np.append(ids[at[k]:at[k + 1]], end_id), width))
                    offsets.append(offset)
                    offset += len(data)
                    out.write(data)
                n = len(keys)
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys, pa.int64()), pa.array(np.full(n, shard, np.int32)),
                    pa.array(np.arange(position, position + n, dtype=np.int32)),
                    pa.array([name] * n, pa.string()), pa.array(offsets, pa.int64()),
                    pa.array(np.diff(at) + 1)],
                    ["doc_id", "shard", "position", "file", "record_offset", "n_tokens"])
                position += n
        finally:
            if out is not None:
                out.close()

    ordered = docs.repartitionByRange(int(shards), "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read every record of the indexed files back and check it; returns RECORD_SCHEMA."""
    files = index.groupBy("file", "shard").agg(F.count("*").alias("n_records"))
    # The list of files is tiny, so Spark would leave it, and all the reading, to one task.
    files = files.repartition(max(index.select("file").distinct().count(), 1))
    records = f"{folder}/records"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(records)
        for batch in batches:
            for row in batch.to_pylist():
                rows = []
                with store.open_input_stream(f"{base}/{row['file']}", buffer_size=1 << 20) as stream:
                    for k, (offset, payload) in enumerate(read_frames(stream)):
                        doc_id, ids = unpack_tokens(payload)
                        rows.append((doc_id, row["shard"], k, offset, len(ids), zlib.crc32(ids.tobytes())))
                if len(rows) != row["n_records"]:
                    raise CorruptRecord(f"{row['file']} holds {len(rows)} records, not {row['n_records']}")
                names = ["doc_id", "shard", "position", "record_offset", "n_tokens", "ids_crc32"]
                kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    return files.mapInArrow(read, RECORD_SCHEMA)


def with_starts(records: DataFrame, index: DataFrame) -> DataFrame:
    """Add `start`, the number of tokens in all records before each one.

    Sums run within a shard; the shards' own totals, one row per file, carry them across.
    """
    totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = totals.select("shard", F.coalesce(F.sum("total").over(
        Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    within = F.coalesce(F.sum("n_tokens").over(
        Window.partitionBy("shard").orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (records.withColumn("within", within).join(before, "shard")
            .withColumn("start", F.col("before") + F.col("within")).drop("before", "within"))


def token_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token records, read the files back and report each document's place,
    length and checksum."""
    folder = new_run_folder(spark, "token-records")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    index = write_records(docs, folder, read_vocabulary("byte_bpe_50k.json"))
    return with_starts(read_records(index, folder), index).select(
        "doc_id", "start", "n_tokens", "ids_crc32", "shard", "record_offset")
