"""Aligned tokens of two vocabularies against plain readings of their tokenizations."""

import hashlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from samples import SCHEMA, odd_rows, prose

from starforge.llm import alignment
from starforge.llm.subword import read_vocabulary
from starforge.llm.words import text_buffer

A, B = read_vocabulary("byte_bpe_50k.json"), read_vocabulary("piece_bpe_32k.model")
aligner = alignment.Aligner(A, B, remembered=50)


def spans(text):
    """(id, start, end) of both vocabularies' tokens in bytes; none if either does not spell out the text."""
    whole, out = f" {text or ''}".encode(), []
    if not text:
        return [], []
    for ids, tokens in ((aligner.a.tokenizer.encode(f" {text}", add_special_tokens=False).ids, aligner.a_tokens),
                        (aligner.b.encode(text), aligner.b_tokens)):
        own, at, spelled = [], 0, b""
        for i in ids:
            piece = tokens.data[tokens.starts[i]:tokens.starts[i] + tokens.sizes[i]].tobytes()
            own.append((i, at, at + len(piece)))
            at, spelled = at + len(piece), spelled + piece
        if spelled != whole:
            return [], []
        out.append(own)
    return out[0], out[1]


def plain_groups(a, b):
    ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
    inside = lambda own, s, e: ",".join(str(i) for i, x, y in own if s <= x and y <= e)
    return ";".join(f"{inside(a, s, e)}|{inside(b, s, e)}" for s, e in zip([0, *ends], ends))


def plain_links(a, b):
    return [(i, j) for i, s, e in a for j, x, y in b if s < y and x < e]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet="ab's1 \n\t.é –漢▁<|>endoftext", max_size=24), min_size=1, max_size=5))
def test_groups_and_links_equal_a_plain_reading(texts):
    found = aligner.align(*text_buffer(pa.array(texts)))
    at = 0
    for text, n in zip(texts, found.n_windows.tolist()):
        own = found.windows[at:at + n].tolist()
        at += n
        a, b = spans(text)
        assert ";".join(found.groups[w] for w in own) == plain_groups(a, b)
        links = [x for w in own for x in memoryview(found.links[w]).cast("q")]
        assert sorted((x >> 32, x & 0xFFFFFFFF) for x in links) == sorted(plain_links(a, b))


def test_scores_count_pairs_of_the_whole_corpus(spark):
    rows = [(r[0], r[1], "en", 1, "x") for r in odd_rows() if len(r[1] or "") < 1000]
    rows += [(20 + k, prose(30, k), "en", 1, "x") for k in range(12)] + [(40, "a ▁ b", "en", 1, "x")]
    read = {(r[0], r[1]): spans(r[1]) for r in rows}
    links = {k: plain_links(*v) for k, v in read.items()}
    counts = Counter(link for r in rows for link in links[r[0], r[1]])
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    want = []
    for r in rows:
        (a, b), own = read[r[0], r[1]], links[r[0], r[1]]
        groups = plain_groups(a, b)
        want.append((r[0], len(a), len(b), len(groups.split(";")) if groups else 0, len(own),
                     sum(counts[x] == most[x[1]] for x in own), sum(counts[x] for x in own),
                     hashlib.sha256(groups.encode()).hexdigest() if groups else ""))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    key = lambda r: (r[0] or 0, r[1:])
    assert sorted(map(tuple, alignment.score_alignment(docs, A, B).collect()), key=key) == sorted(want, key=key)
    groups = {(r.doc_id, r.groups) for r in alignment.aligned_groups(docs, A, B).collect()}
    assert groups == {(k[0], plain_groups(*v)) for k, v in read.items()}


def test_very_long_texts(spark):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    found = {r.doc_id: r for r in alignment.score_alignment(docs, A, B).collect()}
    assert len(found) == len({r[0] for r in odd_rows()}) and found[4].n_a > 40_000 and found[5].n_b > 1000


def test_no_texts(spark):
    assert alignment.score_alignment(spark.createDataFrame([], SCHEMA), A, B).count() == 0


def test_stored_texts_are_read_a_few_at_a_time(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    try:
        docs = spark.createDataFrame([(k, prose(20, k), "en", 1, "x") for k in range(12)], SCHEMA).coalesce(1)
        (path,) = alignment.align_chunks(docs, A, B).inputFiles()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    stored = pq.ParquetFile(path.removeprefix("file://")).metadata
    assert stored.num_rows == 12
    assert max(stored.row_group(k).num_rows for k in range(stored.num_row_groups)) <= alignment.ROW_GROUP
