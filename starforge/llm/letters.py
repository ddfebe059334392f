"""Items inside texts, compared letter by letter.

Letters are the letters, marks and digits of any script; case, spaces and punctuation do not count.
So texts without spaces between words are searched like all others. A text holds an item if some
stretch of it turns into the item by changing, adding or dropping at most a fifth of the letters:

1. A text that holds an item shares pairs of short runs with it, at nearly the same distances. An edit may
   stand between the runs of a pair, so edits at even distances leave pairs as well. Places with enough
   shared pairs are looked at; how many are enough follows from what edits at random and at even places
   leave. A pair counts once, however often it stands there. Short items are found by single runs.
2. The exact edit distance decides.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np

MAX_EDIT_SHARE = 0.2
# Chance that edits at random places leave fewer runs of an item than asked for.
MISSED_SHARE = 0.01
TRIALS = 1000
# Letters in each run of a pair, and the fewest shared pairs that tell an item from other texts.
PAIRED = 4
LEAST_PAIRS = 3
PAIRS = 0  # stands for pairs where other numbers are the length of single runs
# Longer items keep at least the same share of their runs.
LONGEST_TRIAL = 400
FILTER_BITS = 20
NEAR_BITS = 16
FACTOR = np.uint64(0x9E3779B97F4A7C15)
PAIR_FACTOR = np.uint64(0xD6E8FEB86659FD93)
# Stretches compared at once.
BATCH = 1024


def allowed_edits(sizes: np.ndarray) -> np.ndarray:
    return (sizes * MAX_EDIT_SHARE + 1e-9).astype(np.int64)


@cache
def folded_codes() -> np.ndarray:
    """The lower-case code point of every letter, mark and digit, and 0 for all others."""
    codes = np.zeros(0x110000, np.uint32)
    for code in range(0x33480):  # no letters are assigned behind these
        char = chr(code)
        if char.isalnum() or unicodedata.category(char)[0] == "M":
            lower = char.lower()
            codes[code] = ord(lower) if len(lower) == 1 else code
    return codes


def find_letters(buffer: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters of UTF-8 texts, the byte where each begins, and the number of letters before each
    text (one more entry than texts)."""
    at = np.flatnonzero((buffer & 0xC0) != 0x80)
    codes = buffer[at].astype(np.uint32)
    wide = np.flatnonzero(codes >= 0x80)
    if len(wide):
        lead, padded = codes[wide], np.append(buffer, np.zeros(3, np.uint8)).astype(np.uint32)
        b, c, d = (padded[at[wide] + k] & 0x3F for k in (1, 2, 3))
        codes[wide] = np.where(lead < 0xE0, (lead & 0x1F) << 6 | b, np.where(
            lead < 0xF0, (lead & 0x0F) << 12 | b << 6 | c, (lead & 0x07) << 18 | b << 12 | c << 6 | d))
    letters = folded_codes()[np.minimum(codes, 0x10FFFF)]
    kept = letters > 0
    at = at[kept]
    return letters[kept], at, np.searchsorted(at, offsets)


def run_hashes(letters: np.ndarray, lengths: Iterable[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each length in rising order, the hash of so many letters from each place on; the last
    places have none."""
    h, done = np.zeros(len(letters), np.uint64), 0
    for length in lengths:
        for done in range(done + 1, length + 1):
            h = h[:max(len(letters) - done + 1, 0)] * FACTOR
            h += letters[done - 1:done - 1 + len(h)]
        yield length, h * FACTOR


def pair_hashes(letters: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The width and hashes of pairs of runs from each place on, first without and then with a letter between
    them. Equal runs have equal hashes either way, so a letter may be changed, added or dropped there."""
    _, runs = next(run_hashes(letters, [PAIRED]))
    for width in (2 * PAIRED, 2 * PAIRED + 1):
        n = max(len(letters) - width + 1, 0)
        yield width, (runs[:n] * PAIR_FACTOR + runs[width - PAIRED:width - PAIRED + n]) * FACTOR


def marks(letters: np.ndarray, kinds: Iterable[int]) -> Iterator[tuple[int, int, np.ndarray]]:
    """Kind, width and hashes of all runs and pairs of the given kinds, which stand in rising order."""
    kinds = list(kinds)
    if PAIRS in kinds:
        yield from ((PAIRS, *x) for x in pair_hashes(letters))
    yield from ((length, length, h) for length, h in run_hashes(letters, [k for k in kinds if k != PAIRS]))


@cache
def runs_left(size: int, kind: int) -> int:
    """Runs of a length, or pairs, that an item of `size` letters shares with nearly all of its edited copies."""
    if size > LONGEST_TRIAL:
        return runs_left(LONGEST_TRIAL, kind) * size // LONGEST_TRIAL
    edited = np.random.default_rng(size).random((TRIALS, size)).argsort(axis=1) < allowed_edits(np.array(size))
    before = np.pad(np.cumsum(edited, axis=1), ((0, 0), (1, 0)))
    length = kind or PAIRED
    whole = before[:, length:] == before[:, :-length]
    if kind == PAIRS:
        behind = np.pad(whole[:, PAIRED:], ((0, 0), (0, PAIRED)))
        whole &= behind | np.pad(behind[:, 1:], ((0, 0), (0, 1)))
    left = int(np.quantile(whole.sum(axis=1), MISSED_SHARE))
    # Edits at even distances may leave one pair around each of them, or one run between two.
    even = (size - 2 * PAIRED) // (2 * PAIRED) if kind == PAIRS else max(size // (kind + 1), 1)
    return min(left if kind == PAIRS else max(left, 1), even)


def run_kind(size: int) -> int:
    """What marks an item: pairs if enough are left, else single runs as long as any edits leave one whole."""
    if size > 2 * PAIRED and runs_left(size, PAIRS) >= LEAST_PAIRS:
        return PAIRS
    edits = int(allowed_edits(np.array(size)))
    return -(-(size - edits) // (edits + 1))


def close_matches(patterns: np.ndarray, sizes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Rows (place, edits, end): where a stretch of a text turns into its pattern by few enough edits,
    the fewest edits and where that stretch ends. Patterns stand in rising order of size."""
    kind = np.int16 if texts.shape[1] + patterns.shape[1] < 1 << 15 else np.int32
    column = np.arange(texts.shape[1] + 1, dtype=kind)
    row, place, edits = np.zeros((len(texts), len(column)), kind), np.arange(len(texts)), allowed_edits(sizes)
    found = [np.zeros((0, 3), np.int64)]
    for k in range(patterns.shape[1]):
        new = np.full_like(row, k + 1)
        np.minimum(row[:, :-1] + (texts != patterns[:, k:k + 1]), row[:, 1:] + kind(1), out=new[:, 1:])
        new -= column
        row = np.minimum.accumulate(new, axis=1)
        row += column
        if k % 8 == 7 or sizes[0] == k + 1:
            # The fewest edits never fall from one letter to the next.
            fewest = row.min(axis=1)
            good = fewest <= edits
            done = good & (sizes == k + 1)
            found.append(np.column_stack([place[done], fewest[done], row[done].argmin(axis=1)]))
            left = good & (sizes > k + 1)
            row, place, edits, sizes, texts, patterns = (x[left] for x in (row, place, edits, sizes, texts, patterns))
            if not len(place):
                break
    return np.concatenate(found)


def distinct_counts(groups: np.ndarray, group: np.ndarray, value: np.ndarray) -> np.ndarray:
    """For each of the sorted `groups`, the distinct values in it and the group behind it."""
    codes, width = [], int(value.max(initial=0)) + 1
    for wanted in (group, group - 1):
        at = np.minimum(np.searchsorted(groups, wanted), len(groups) - 1)
        own = groups[at] == wanted
        codes.append(at[own] * width + value[own])
    return np.bincount(np.unique(np.concatenate(codes)) // width, minlength=len(groups))


@dataclass
class Runs:
    """Runs of one kind in all items, by their hashes."""

    present: np.ndarray  # filter by the first bits of a hash
    hashes: np.ndarray   # sorted and distinct
    firsts: np.ndarray   # first entry of each hash among items and places
    items: np.ndarray
    places: np.ndarray

    @staticmethod
    def of(hashes: np.ndarray, items: np.ndarray, places: np.ndarray) -> Runs:
        order = np.argsort(hashes, kind="stable")
        distinct, firsts = np.unique(hashes[order], return_index=True)
        present = np.zeros(1 << FILTER_BITS, bool)
        present[distinct >> np.uint64(64 - FILTER_BITS)] = True
        return Runs(present, distinct, np.append(firsts, len(order)), items[order], places[order])

    def shared(self, hashes: np.ndarray, width: int, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where texts share runs: the run's place among all letters, and its entry here. `ends` tells for
        each letter where its text ends."""
        at = np.flatnonzero(self.present[hashes >> np.uint64(64 - FILTER_BITS)])
        at = at[at + width <= ends[at]]
        slot = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        same = self.hashes[slot] == hashes[at]
        at, slot = at[same], slot[same]
        n = self.firsts[slot + 1] - self.firsts[slot]
        return np.repeat(at, n), np.repeat(self.firsts[slot] - (np.cumsum(n) - n), n) + np.arange(n.sum())


@dataclass
class LetterItems:
    """Items as letters, with their runs."""

    letters: np.ndarray
    offsets: np.ndarray
    runs: dict[int, Runs]
    needed: np.ndarray  # shared runs that make a match possible

    @staticmethod
    def of(buffer: np.ndarray, byte_offsets: np.ndarray) -> LetterItems:
        letters, _, offsets = find_letters(buffer, byte_offsets)
        sizes, parts = np.diff(offsets), {}
        owner = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(letters)) - offsets[owner]
        kinds = np.array([run_kind(n) if n else -1 for n in sizes.tolist()], np.int64)
        needed = np.array([runs_left(n, k) if n else 1 for n, k in zip(sizes.tolist(), kinds.tolist())], np.int64)
        for kind, width, hashes in marks(letters, np.unique(kinds[kinds >= 0]).tolist()):
            own = owner[:len(hashes)]
            at = np.flatnonzero((kinds[own] == kind) & (place[:len(hashes)] + width <= sizes[own]))
            parts.setdefault(kind, []).append((hashes[at], own[at], place[at]))
        return LetterItems(letters, offsets, {kind: Runs.of(*map(np.concatenate, zip(*found))) for kind, found in parts.items()},
                           needed)

    def marked(self, letters: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Distinct rows (item, text, block): where shared runs put an item in a
        text. Blocks of beginnings overlap by half, which is more than
        the edits allowed, so the runs of a match meet in one block."""
        found, sizes, hits = [np.zeros(0, np.int64)], np.diff(self.offsets), {}
        margin = int(sizes.max(initial=0)) + 2
        span = int(np.diff(firsts).max(initial=0)) + 2 * margin
        text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
        ends, blocks = firsts[1:][text], allowed_edits(sizes) + 1
        for kind, width, hashes in marks(letters, self.runs):
            hits.setdefault(kind, []).append(self.runs[kind].shared(hashes, width, ends))
            if kind == PAIRS and len(hits[kind]) == 1:
                continue
            runs, (at, row) = self.runs[kind], map(np.concatenate, zip(*hits.pop(kind)))
            item, place = runs.items[row], runs.places[row]
            # Blocks may begin before the text, by less than an item and one block.
            key = (item * len(firsts) + text[at]) * span + (at - firsts[text[at]] - place) // blocks[item] + margin
            groups, many = np.unique(key, return_counts=True)
            many[:-1] += np.where(groups[1:] == groups[:-1] + 1, many[1:], 0)
            needed = self.needed[groups // (span * len(firsts))]
            groups, needed = groups[many >= needed], needed[many >= needed]
            if not len(groups):
                continue
            # Common runs stand many times in an item or a text: each place counts once on either side.
            fold = lambda x: x.astype(np.uint64) * FACTOR >> np.uint64(64 - NEAR_BITS)
            near = np.zeros(1 << NEAR_BITS, bool)
            near[fold(groups)] = near[fold(groups + 1)] = True
            kept = near[fold(key)]
            for value in (place, at):
                enough = distinct_counts(groups, key[kept], value[kept]) >= needed
                groups, needed = groups[enough], needed[enough]
                if not len(groups):
                    break
            found.append(groups)
        key, block = np.divmod(np.unique(np.concatenate(found)), span)
        return np.column_stack([*np.divmod(key, len(firsts)), block - margin])

    def search(self, letters: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Rows (text, item, first letter, edits, item letters) of all matches, also overlapping ones."""
        item, text, block = self.marked(letters, firsts).T
        sizes = np.diff(self.offsets)[item]
        edits = allowed_edits(sizes)
        begin = firsts[text] + block * (edits + 1)
        low = np.maximum(begin - edits, firsts[text])
        high = np.minimum(begin + 2 * (edits + 1) + sizes + 2 * edits, firsts[text + 1])
        found = [np.zeros((0, 5), np.int64)]
        order = np.argsort(sizes, kind="stable")
        for a in range(0, len(order), BATCH):
            rows = order[a:a + BATCH]
            at = low[rows][:, None] + np.arange((high[rows] - low[rows]).max())
            texts = np.where(at < high[rows][:, None], letters[np.minimum(at, len(letters) - 1)], 0)
            at = self.offsets[item[rows]][:, None] + np.arange(sizes[rows].max())
            patterns = self.letters[np.minimum(at, len(self.letters) - 1)]
            place, distance, end = close_matches(patterns, sizes[rows], texts).T
            rows = rows[place]
            first = np.maximum(low[rows] + end - sizes[rows], firsts[text[rows]])
            found.append(np.column_stack([text[rows], item[rows], first, distance, sizes[rows]]))
        return np.concatenate(found)
