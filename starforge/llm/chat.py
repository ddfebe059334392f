"""Training examples from conversations: token ids and a mask of the tokens to learn from.

A turn is written as `[INST]role[/INST]text</s>`. The three marks are tokens of their own, with ids
behind the vocabulary's, so a token never reaches from a mark into a text. Marks and the vocabulary's
own special strings inside a text are escaped by a backslash after their first character, which
reading takes out again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.subword import PieceEncoder
from starforge.llm.token_bytes import TokenBytes, byte_level_tokens

MARKS = ("[INST]", "[/INST]", "</s>")
# A conversation with more text than this becomes several examples, cut between turns.
PART_CHARS = 1 << 20

EXAMPLE_SCHEMA = "conv_id long, part int, ids array<int>, loss_mask array<boolean>"
SUMMARY_SCHEMA = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                  "formatted_chars long")
_templates: dict[int, ChatTemplate] = {}


class ChatTemplate:
    """Renders turns with one vocabulary, encodes them, and reads them back from the ids."""

    def __init__(self, vocabulary: bytes, marks: tuple[str, str, str] = MARKS):
        self.encoder = PieceEncoder(vocabulary)
        tokens = byte_level_tokens(self.encoder.tokenizer)
        self.first_mark, self.marks = len(tokens), marks
        self.tokens = TokenBytes([*tokens, *[m.encode() for m in marks]])
        self.find_mark = re.compile("|".join(re.escape(m) for m in marks).encode())
        self.mark_ids = {m.encode(): len(tokens) + k for k, m in enumerate(marks)}
        controls = [*marks, *[s.decode() for s in self.encoder.special]]
        if any(c in rest for rest in (m[1:] for m in controls) for c in {"\\", *[m[0] for m in controls]}):
            raise ValueError("the rest of a mark must hold neither a backslash nor a mark's first character")
        self.plain = re.compile("|".join(rf"{re.escape(m[0])}(?=\\*{re.escape(m[1:])})" for m in controls))
        self.escaped = re.compile("|".join(rf"{re.escape(m[0])}\\(?=\\*{re.escape(m[1:])})" for m in controls))

    def escape(self, text: str) -> str:
        return self.plain.sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self.escaped.sub(lambda m: m[0][0], text)

    def encode(self, rendered: bytes) -> np.ndarray:
        """Ids of rendered turns; what stands between two marks is encoded by itself."""
        found = list(self.find_mark.finditer(rendered))
        starts = np.array([m.start() for m in found], np.int64)
        sizes = np.array([len(m[0]) for m in found], np.int64)
        text = self.find_mark.sub(b"", rendered)
        cuts = starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]) if found else starts
        ids, at = self.encoder.encode(np.frombuffer(text, np.uint8), np.concatenate([[0], cuts, [len(text)]]))
        return np.insert(ids, at[1:-1], [self.mark_ids[m[0]] for m in found])

    def examples(self, parts: list[list[tuple[str, str]]], learned: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids and loss mask of many lists of (role, text) turns, and where each list's ids begin."""
        pieces, spans, borders, length = [], [], [0], 0
        for turns in parts:
            for role, text in turns:
                head = f"{self.marks[0]}{self.escape(role)}{self.marks[1]}".encode()
                body = self.escape(text).encode()
                pieces += [head, body, self.marks[2].encode()]
                if role == learned:
                    spans.append((length + len(head), length + len(head) + len(body)))
                length += len(head) + len(body) + len(pieces[-1])
            borders.append(length)
        ids = self.encode(b"".join(pieces))
        ends = np.cumsum(self.tokens.sizes[ids])
        begins = ends - self.tokens.sizes[ids]
        # Spans and tokens are both in order, so a binary search finds the tokens that a span touches.
        span = np.array(spans, np.int64).reshape(-1, 2)
        change = np.zeros(len(ids) + 1, np.int64)
        np.add.at(change, np.searchsorted(ends, span[:, 0], side="right"), 1)
        np.add.at(change, np.searchsorted(begins, span[:, 1], side="left"), -1)
        return ids, np.cumsum(change[:-1]) > 0, np.searchsorted(begins, borders)

    def turns(self, ids: np.ndarray, mask: np.ndarray) -> Iterator[tuple[str, str, str]]:
        """Role, text and text under the mask of each turn of an example."""
        for end in np.split(np.arange(len(ids)), np.flatnonzero(ids == self.first_mark + 2) + 1)[:-1]:
            body = end[0] + int(np.argmax(ids[end] == self.first_mark + 1))
            text = slice(body + 1, end[-1])
            yield (self.unescape(self.tokens.join(ids[end[0] + 1:body]).decode()),
                   self.unescape(self.tokens.join(ids[text]).decode()),
                   self.unescape(self.tokens.join(ids[end[0]:end[-1] + 1][mask[end[0]:end[-1] + 1]]).decode()))


def template_for(vocabulary: bytes) -> ChatTemplate:
    """This worker process's template of a vocabulary, kept from task to task."""
    key = hash(vocabulary)
    if key not in _templates:
        _templates[key] = ChatTemplate(vocabulary)
    return _templates[key]


def _parts(batches: Iterable[pa.RecordBatch], limit: int
           ) -> Iterator[tuple[int | None, int, list[tuple[str, str]]]]:
    """Runs of turns of one conversation, each with its number and at most `limit` characters
    unless a single turn is longer."""
    conv, part, turns, size = None, 0, [], 0
    for batch in batches:
        for conv_id, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "role", "text")]):
            role, text = role or "", text or ""
            if turns and (conv_id != conv or size + len(text) > limit):
                yield conv, part, turns
                part, turns, size = (part + 1 if conv_id == conv else 0), [], 0
            conv = conv_id
            turns.append((role, text))
            size += len(text)
    if turns:
        yield conv, part, turns


def format_conversations(turns: DataFrame, vocabulary: bytes, learned: str = "assistant",
                         part_chars: int = PART_CHARS) -> DataFrame:
    """Token ids and loss mask of each conversation in `turns` (conv_id, turn, role, text).

    The mask covers exactly the texts of the role `learned`. Turns come in the order of `turn`, and
    where that is equal or null, of role and text. A null role or text is empty, repeated rows are
    repeated turns, and turns with a null conv_id form one conversation. A conversation of
    more than `part_chars` characters becomes several rows, numbered by `part`; the parts follow each other in one partition.
    """
    shared = turns.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template, waiting, size = template_for(shared.value), [], 0

        def batch() -> pa.RecordBatch:
            ids, mask, at = template.examples([w[2] for w in waiting], learned)
            places = pa.array(at, pa.int32())
            return pa.RecordBatch.from_arrays(
                [pa.array([w[0] for w in waiting], pa.int64()), pa.array([w[1] for w in waiting], pa.int32()),
                 pa.ListArray.from_arrays(places, pa.array(ids, pa.int32())),
                 pa.ListArray.from_arrays(places, pa.array(mask))], ["conv_id", "part", "ids", "loss_mask"])

        for found in _parts(batches, part_chars):
            waiting.append(found)
            size += sum(len(text) for _, text in found[2])
            if size >= part_chars:
                yield batch()
                waiting, size = [], 0
        if waiting:
            yield batch()

    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(encode, EXAMPLE_SCHEMA))


def summarize_examples(examples: DataFrame, vocabulary: bytes) -> DataFrame:
    """What each conversation holds, read back from its ids and mask alone.

    `turns_sha256` is the digest of role, line break, text and line break of every turn;
    `loss_sha256` that of the texts under the mask. Comparing them with the source shows whether
    formatting lost anything. `examples` must hold a conversation's parts one after another, as
    `format_conversations` returns them.
    """
    shared = examples.sparkSession.sparkContext.broadcast(vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template, done, names = template_for(shared.value), [], [f.split()[0] for f in SUMMARY_SCHEMA.split(", ")]
        conv, n, chars, length, whole, learned = None, 0, 0, 0, hashlib.sha256(), hashlib.sha256()

        def rows() -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), kinds)], names)

        for batch in batches:
            for k in range(batch.num_rows):
                conv_id, part = batch.column(0)[k].as_py(), batch.column(1)[k].as_py()
                if part == 0:
                    if n:
                        done.append((conv, n, whole.hexdigest(), chars, learned.hexdigest(), length))
                    conv, n, chars, length, whole, learned = conv_id, 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                ids = batch.column(2)[k].values.to_numpy()
                mask = batch.column(3)[k].values.to_numpy(zero_copy_only=False)
                length += len(template.tokens.join(ids).decode())
                for role, text, under in template.turns(ids, mask):
                    n += 1
                    whole.update(f"{role}\n{text}\n".encode())
                    learned.update(under.encode())
                    chars += len(under)
            if done:
                yield rows()
                done.clear()
        if n:
            done.append((conv, n, whole.hexdigest(), chars, learned.hexdigest(), length))
            yield rows()

    return examples.select("conv_id", "part", "ids", "loss_mask").mapInArrow(read, SUMMARY_SCHEMA)
