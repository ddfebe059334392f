"""Token ids of whole texts by a byte-level BPE vocabulary file of the tokenizers library.

The library spends its time on each piece anew. Natural text repeats most pieces, so each
distinct piece is encoded once per worker process and its ids are copied to every place.
"""

from __future__ import annotations

import os

import numpy as np

from starforge.llm.words import WHITE, byte_table, hash_spans, steps

# Distinct pieces that a worker process remembers before it starts anew.
REMEMBERED = 500_000

_LETTER = byte_table(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")
_SIGN = byte_table(bytes(range(33, 48)) + bytes(range(58, 65)) + bytes(range(91, 97))
                   + bytes(range(123, 127)))
_BREAK = byte_table(b"\t\n\x0b\x0c\r")
# Last bytes of white-space characters beyond ASCII, and the bytes that can stand before them.
_WIDE_LAST = byte_table(bytes([0x80, *range(0x81, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]))
_WIDE_BEFORE = byte_table(b"\xc2\x80\x81\x9a")
_encoders: dict[int, PieceEncoder] = {}


def find_pieces(buffer: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of the pieces in which texts can be encoded independently.

    A text is cut only where the vocabulary's split pattern always cuts: before white space that
    follows none, between a lone line break or tab and an ASCII letter, digit or sign, and between
    an ASCII letter or digit and a sign. Leaving out a cut is safe.
    """
    if not len(buffer):
        return np.zeros(0, np.int64)
    before, now = buffer[:-1], buffer[1:]
    before2 = np.concatenate([np.zeros(1, np.uint8), buffer[:-2]])[:len(before)]
    white = WHITE[before] | (_WIDE_LAST[before] & _WIDE_BEFORE[before2])
    cut = np.ones(len(buffer), dtype=bool)
    alone = _BREAK[before] & ~WHITE[before2] & ~_WIDE_LAST[before2]
    cut[1:] = ((WHITE[now] & ~white) | (alone & (_LETTER[now] | _SIGN[now]))
               | (_LETTER[before] & _SIGN[now]))
    cut[offsets[:-1][offsets[:-1] < len(buffer)]] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes texts with one vocabulary and remembers the ids of the pieces it has met."""

    def __init__(self, vocabulary: bytes, remembered: int = REMEMBERED):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary.decode("utf-8"))
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.remembered = remembered
        # Special strings such as an end-of-text mark may hold places where pieces are cut.
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        # Sorted hashes of the known pieces and their slots: a tenth of a dictionary's memory.
        self.keys, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.ids = np.zeros(1 << 16, dtype=np.int32)
        self.ends = np.zeros(1 << 14, dtype=np.int64)  # slot k holds ids[ends[k]:ends[k + 1]]

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        known = len(self.keys)
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        ends = self.ends[known] + np.cumsum([len(x) for x in found])
        while known + len(found) >= len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        while ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.ends[known]:ends[-1]] = [i for x in found for i in x]
        self.ends[known + 1:known + 1 + len(found)] = ends
        keys = np.concatenate([self.keys, hashes])
        order = np.argsort(keys, kind="stable")
        slots = np.concatenate([self.slots, np.arange(known, len(keys), dtype=np.int32)])
        self.keys, self.slots = keys[order], slots[order]

    def encode(self, buffer: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and where each text's ids begin."""
        parts, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for first, last in steps(offsets):
            part, at = buffer[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
            raw = part.tobytes()
            if any(s in raw for s in self.special):
                texts = [raw[a:b].decode("utf-8") for a, b in zip(at[:-1], at[1:])]
                found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
                parts += [np.array(x, dtype=np.int32) for x in found]
                counts.append(np.array([len(x) for x in found], dtype=np.int64))
                continue
            starts = find_pieces(part, at)
            ends = np.append(starts[1:], len(part)) if len(starts) else starts
            distinct, where, place = np.unique(hash_spans(part, starts, ends), return_index=True,
                                               return_inverse=True)
            if len(self.keys) + len(distinct) > self.remembered:
                self._forget()
            missing = ~np.isin(distinct, self.keys, assume_unique=True)
            if missing.any():
                spans = zip(starts[where[missing]].tolist(), ends[where[missing]].tolist())
                self._learn(distinct[missing], [raw[a:b].decode("utf-8") for a, b in spans])
            slots = self.slots[np.searchsorted(self.keys, distinct)][place]
            begins, sizes = self.ends[slots], self.ends[slots + 1] - self.ends[slots]
            total = np.concatenate([[0], np.cumsum(sizes)])
            parts.append(self.ids[np.repeat(begins - total[:-1], sizes) + np.arange(total[-1])])
            counts.append(np.diff(total[np.searchsorted(starts, at)]))
        return np.concatenate(parts), np.concatenate([[0], np.cumsum(np.concatenate(counts))])


def encoder_for(vocabulary: bytes) -> PieceEncoder:
    """This worker process's encoder of a vocabulary, kept from task to task."""
    key = hash(vocabulary)
    if key not in _encoders:
        _encoders[key] = PieceEncoder(vocabulary)
    return _encoders[key]


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content, read on Spark's driver and sent to the executors."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()
