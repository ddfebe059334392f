"""Words of many texts at once, as numpy arrays over Arrow's string buffers.

The Arrow batches that Spark hands to a task keep all texts of a column in one byte buffer.
These helpers find and hash the words of a whole batch without making a Python string for each.
All separators are ASCII, so working on UTF-8 bytes gives the same words as working on characters.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa

# What one step works on: bytes of text whose numpy temporaries fit in a few dozen megabytes.
STEP_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_table(members: bytes) -> np.ndarray:
    """A truth table over byte values."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


WHITE = byte_table(b"\t\n\x0b\x0c\r ")
NOT_WHITE = ~WHITE
# Letters and digits of ASCII, and every byte of a character beyond ASCII.
WORDLIKE = byte_table(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
WORDLIKE[128:] = True

_random = np.random.default_rng(20240229)
_BYTE_CODES = _random.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the hash base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) <= n:
        out = []
        for base in (_BASE, _INVERSE):
            steps = np.full(max(n + 1, 1 << 16), base, dtype=np.uint64)
            steps[0] = 1
            out.append(np.multiply.accumulate(steps))
        _powers = (out[0], out[1])
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def gives_back_memory(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
                      ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Let a task over Arrow batches return freed memory to the system when it ends.

    Spark reuses its worker processes. Without this each would hold on to the most that any earlier
    stage needed, and a job of many stages would fill its executors.
    """
    @wraps(run)
    def tidy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # a function of the GNU C library
            if trim:
                trim(0)

    return tidy


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and where each begins (one more entry than
    texts). A null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)
    ends = ends[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or ends[-1] == ends[0]:
        return np.zeros(0, np.uint8), ends - ends[0]
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def steps(offsets: np.ndarray, limit: int = STEP_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of texts (first, past the last) of at most `limit` bytes; a longer text stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def batch_steps(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of Arrow batches whose texts fill at most one step, each with its text buffer."""
    for batch in batches:
        buffer, offsets = text_buffer(batch.column(column))
        for first, last in steps(offsets):
            yield (batch.slice(first, last - first), buffer[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])


def find_words(buffer: np.ndarray, offsets: np.ndarray, member: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every longest run of member bytes, and the number of words before each
    text (one more entry than texts). No word crosses from one text to the next."""
    if not len(buffer):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = np.zeros(len(buffer) + 1, dtype=bool)
    inside[:-1] = member[buffer]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(buffer))]
    begins[borders] = inside[borders]
    starts = np.flatnonzero(begins)
    stops = inside[:-1] & ~inside[1:]
    stops[borders - 1] = inside[borders - 1]
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def hash_spans(buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; equal spans have equal hashes wherever they stand."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverses = _powers_to(len(buffer))
    sums = np.zeros(len(buffer) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[buffer] * powers[:len(buffer)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def number_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order of appearance, and the number of each value's entry among them.

    A hash table finds them in one pass, where `np.unique` would sort all values.
    """
    found = pa.array(values).dictionary_encode()
    return found.dictionary.to_numpy(), found.indices.to_numpy()


def hash_bytes(piece: bytes) -> int:
    """The hash that `hash_spans` gives for this span."""
    data = np.frombuffer(piece, np.uint8)
    return int(hash_spans(data, np.array([0]), np.array([len(data)]))[0])


def sum_by_text(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sums of the words' values for each text; `firsts` as returned by `find_words`."""
    sums = np.zeros(len(values) + 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[firsts[1:]] - sums[firsts[:-1]]
