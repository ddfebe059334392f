import io
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from samples import SCHEMA, odd_rows, prose

from starforge.llm import packing, token_counts, token_records
from starforge.llm.subword import PieceEncoder, read_vocabulary
from starforge.llm.words import text_buffer
from starforge.session import new_run_folder

BYTE_BPE = read_vocabulary("byte_bpe_50k.json")
PIECE_BPE = read_vocabulary("piece_bpe_32k.model")
encoder, counter = PieceEncoder(BYTE_BPE), token_counts.PieceCounter(PIECE_BPE)
mixed = st.lists(st.text(alphabet="ab's1 \n\t.é  –漢▁<", max_size=16), min_size=1, max_size=5)


def direct_ids(text: str | None) -> list[int]:
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(mixed)
def test_pieces_encode_and_count_like_whole_texts(texts):
    ids, at = encoder.encode(*text_buffer(pa.array(texts)))
    assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])] == [direct_ids(t) for t in texts]
    padded, starts, ends, firsts = token_counts.cut_pieces(*text_buffer(pa.array(texts)))
    sizes = counter.count([padded[a + 1:b].tobytes().decode() for a, b in zip(starts, ends)])
    assert [sizes[a:b].sum() for a, b in zip(firsts[:-1], firsts[1:])] == [len(counter.model.encode(t)) for t in texts]


def test_forgetting_pieces_changes_nothing():
    small = PieceEncoder(BYTE_BPE, remembered=3)
    texts = [prose(30, k) for k in range(4)]
    ids, _ = small.encode(*text_buffer(pa.array(texts)))
    assert ids.tolist() == [i for t in texts for i in direct_ids(t)]


def test_records_round_trip_in_id_order(spark):
    docs, folder = spark.createDataFrame(odd_rows(), SCHEMA), new_run_folder(spark, "records-test")
    index = token_records.write_records(docs, folder, BYTE_BPE)
    rows = token_records.with_starts(token_records.read_records(index, folder), index).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 5, 6, 6, 7, 8]
    want = {r[0]: np.array([*direct_ids(r[1]), 0], "<u4") for r in odd_rows()}
    start = 0
    for r in rows:
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(want[r.doc_id]), zlib.crc32(want[r.doc_id].tobytes()))
        start += r.n_tokens


def test_files_are_read_in_parallel(spark):
    docs, folder = spark.createDataFrame([(k, prose(9, k)) for k in range(400)], "doc_id long, text string"), new_run_folder(spark, "records-test")
    index = token_records.write_records(docs, folder, BYTE_BPE)
    found = token_records.read_records(index, folder)
    assert found.rdd.getNumPartitions() == index.select("file").distinct().count() > 4 and found.count() == 400


def test_any_record_can_be_read_by_its_offset(spark):
    docs = spark.createDataFrame([(k, prose(9, k)) for k in range(20)], "doc_id long, text string")
    folder = new_run_folder(spark, "records-test")
    row = token_records.write_records(docs, folder, BYTE_BPE).where("doc_id = 13").first()
    store, base = token_records.open_store(f"{folder}/records")
    with store.open_input_file(os.path.join(base, row.file)) as stream:
        stream.seek(row.record_offset)
        _, payload = next(token_records.read_frames(stream))
    doc_id, ids = token_records.unpack_tokens(payload)
    assert (doc_id, ids.tolist()) == (13, [*direct_ids(prose(9, 13)), 0])


def test_damaged_records_are_refused():
    data = token_records.frame(b"some payload")
    assert list(token_records.read_frames(io.BytesIO(data * 2))) == [(0, b"some payload"), (len(data), b"some payload")]
    # Corrupted on purpose: one byte of the length, one of the payload, and a cut end.
    for broken in (b"\x01" + data[1:], data[:14] + b"?" + data[15:], data[:-1]):
        with pytest.raises(token_records.CorruptRecord):
            list(token_records.read_frames(io.BytesIO(broken)))


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=40))
def test_best_fit_chooses_the_tightest_open_sequence(lengths):
    sequences, offsets = packing.best_fit_decreasing(np.array(lengths, np.int64), 20)
    rooms, want = [], {}
    for k in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        fitting = [room for room in rooms if room >= lengths[k]]
        room = min(fitting, default=20)
        if fitting:
            rooms.remove(room)
        rooms.append(room - lengths[k])
        want[k] = 20 - room
    assert offsets.tolist() == [want[k] for k in range(len(lengths))]
    assert len(set(sequences.tolist())) == len(rooms)


@pytest.mark.parametrize("group_pieces", [3, 65_536])
def test_packed_pieces_hold_every_token_once(spark, group_pieces):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    rows = packing.pack_documents(docs, BYTE_BPE, 512, group_pieces=group_pieces).collect()
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 512
    for doc_id in (1, 4, 5):
        ids = np.array([*direct_ids(next(r[1] for r in odd_rows() if r[0] == doc_id)), 0], "<u4")
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.length for r in own[1:]] == [512] * (len(own) - 1) and sum(r.length for r in own) == len(ids)
        assert all(zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in own)


@pytest.mark.parametrize("block_bytes", [1, 1 << 20])
def test_token_counts_of_odd_rows(spark, block_bytes):
    rows = token_counts.count_tokens(spark.createDataFrame(odd_rows(), SCHEMA), PIECE_BPE, block_bytes).collect()
    key = lambda r: (r[0] or 0, r[1], r[2])
    want = [(r[0], len((r[1] or "").encode()), len(counter.model.encode(r[1] or ""))) for r in odd_rows()]
    assert sorted(map(tuple, rows), key=key) == sorted(want, key=key)


def test_pieces_travel_packed(spark):
    """The pieces of a block reach their counts as few rows that take less room than the pieces' letters. The words
    are made up for the test."""
    rng = np.random.default_rng(1)
    words = ["".join(w) for w in rng.choice(list("aeionrst"), (20_000, 9))]
    docs = spark.createDataFrame([(0, " ".join(words))], "doc_id long, text string").coalesce(1)
    blocks = docs.mapInArrow(lambda b: token_counts.encode_blocks(b, 1), token_counts.BLOCK_SCHEMA).select("block", "pieces")
    sent = blocks.mapInArrow(lambda b: token_counts.send_pieces(b, 8), token_counts.SENT_SCHEMA).collect()
    assert sorted(r["range"] for r in sent) == list(range(8))
    assert sum(len(r.texts) for r in sent) < 0.6 * 9 * len(set(words))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    folder = new_run_folder(spark, "records-test")
    index = token_records.write_records(none, folder, BYTE_BPE)
    assert token_records.with_starts(token_records.read_records(index, folder), index).count() == 0
    assert packing.pack_documents(none, BYTE_BPE).count() == 0
    assert token_counts.count_tokens(none, PIECE_BPE).count() == 0
