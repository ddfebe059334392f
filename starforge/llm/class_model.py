"""Class-based n-gram language model: fluency scores for documents.

Every word has a class, and a text's probability is a chain of class transitions, each followed by the
emission of the word from its class. Classes follow from the words' neighbours alone, by exchange
clustering: a word moves to the class where the likelihood of the corpus gains most.

1. The most frequent words (CORE_WORDS) move one after another until none gains any more. Their table
   of pairs has a fixed size, so this part runs on Spark's driver.
2. All other words then choose their class at once, in parallel: each by the classes that stand before
   and after its places in the whole corpus.

The number of classes grows with the vocabulary. The corpus is encoded once as blocks: a list of a
block's distinct words, and its documents as places in that list. Corpus counts and classes are joined to
the blocks' distinct words, never to each token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.words import (
    LOWER,
    NOT_WHITE,
    find_words,
    hash_spans,
    number_values,
    steps,
    text_buffer,
)
from starforge.session import new_run_folder

CORE_WORDS = 2000
SWEEPS = 10
# Units and classes 0 and 1: the border between texts, and all words outside the core while it is clustered.
BORDER, OTHER = 0, 1
BLOCK_BYTES = 12 << 20
# Blocks in a row group of the stored corpus: writers and readers hold one in memory.
ROW_GROUP = 2
# Tokens of a block whose probabilities are computed at once.
STEP_TOKENS = 1 << 18

BLOCK_SCHEMA = ("block long, doc_ids array<long>, learn array<boolean>, firsts array<long>, "
                "tokens binary, words array<struct<place:int,word:long,n:int>>")
LEXICON_SCHEMA = "word long, n long, class int"
CODED_SCHEMA = ("doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, "
                "emission double, classes binary")
SCORE_SCHEMA = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                "base_score double, score double")


def pack_places(places: np.ndarray) -> bytes:
    """Places as 32-bit integers, all their first bytes before all their second ones and so on:
    the high bytes are nearly all zero and vanish when Spark compresses them."""
    return places.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack_places(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<i4").ravel()


def encode_blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Blocks (BLOCK_SCHEMA) of at least `block_bytes` of text from rows (doc_id, text, learn)."""
    from pyspark import TaskContext

    task, serial = TaskContext.get().partitionId(), 0
    parts: list[tuple] = []
    size = 0

    def block() -> pa.RecordBatch:
        hashes = np.concatenate([p[2] for p in parts])
        counts = np.concatenate([p[3] for p in parts])
        learn = np.concatenate([p[1] for p in parts])
        distinct, tokens = number_values(hashes)
        # Small numbers for frequent words compress well.
        order = np.argsort(-np.bincount(tokens, minlength=len(distinct)), kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        distinct, tokens = distinct[order], place[tokens]
        learned = np.bincount(tokens, weights=np.repeat(learn, counts), minlength=len(distinct))
        words = pa.StructArray.from_arrays(
            [pa.array(np.arange(len(distinct), dtype=np.int32)), pa.array(distinct.view(np.int64)),
             pa.array(learned.astype(np.int32))],
            ["place", "word", "n"])
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        firsts = np.concatenate([[0], np.cumsum(counts)])
        return pa.RecordBatch.from_arrays(
            [pa.array([(task << 32) + serial]), one(pa.concat_arrays([p[0] for p in parts])),
             one(pa.array(learn)), one(pa.array(firsts)),
             pa.array([pack_places(tokens)], pa.binary()), one(words)],
            ["block", "doc_ids", "learn", "firsts", "tokens", "words"])

    for batch in batches:
        buffer, offsets = text_buffer(batch.column("text"))
        for first, last in steps(offsets):
            text = LOWER[buffer[offsets[first]:offsets[last]]]
            starts, stops, firsts = find_words(text, offsets[first:last + 1] - offsets[first], NOT_WHITE)
            parts.append((batch.column("doc_id").slice(first, last - first),
                          batch.column("learn").slice(first, last - first).to_numpy(zero_copy_only=False),
                          hash_spans(text, starts, stops), np.diff(firsts)))
            size += len(text)
            if size >= block_bytes:
                yield block()
                parts, size, serial = [], 0, serial + 1
    if parts:
        yield block()


def exchange_classes(pairs: np.ndarray, classes: int, sweeps: int = SWEEPS, fixed: int = 1) -> np.ndarray:
    """Assign units to classes by exchange clustering.

    `pairs[a, b]` counts how often unit b follows unit a. The first `fixed` units keep
    a class each for themselves. Sweeps end when no unit moves, or after `sweeps`. Ties go to the smallest class.
    """
    pairs = pairs.astype(np.float64)
    totals = pairs.sum(axis=0) + pairs.sum(axis=1)
    order = [u for u in np.argsort(-totals, kind="stable").tolist() if u >= fixed and totals[u]]
    member = np.minimum(np.arange(len(pairs)), fixed)
    for k, u in enumerate(order):
        member[u] = fixed + k % (classes - fixed)
    onehot = np.zeros((len(pairs), classes))
    onehot[np.arange(len(pairs)), member] = 1
    table = onehot.T @ pairs @ onehot

    def info(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    for _ in range(sweeps):
        moved = 0
        after, before = pairs @ onehot, pairs.T @ onehot
        for u in order:
            own, old = pairs[u, u], member[u]
            out, into = after[u].copy(), before[u].copy()
            out[old] -= own
            into[old] -= own
            table[old] -= out
            table[:, old] -= into
            table[old, old] -= own
            rows, columns = table.sum(axis=1), table.sum(axis=0)
            now = info(table)
            gain = (info(table + out) - now).sum(axis=1) + (info(table.T + into) - now.T).sum(axis=1)
            corner = np.diag(table)
            gain += (info(corner + out + into + own) - info(corner + out) - info(corner + into)
                     + info(corner))
            gain -= info(rows + out.sum() + own) - info(rows)
            gain -= info(columns + into.sum() + own) - info(columns)
            gain[:fixed] = -np.inf
            new = int(np.argmax(gain))
            if gain[new] <= gain[old] + 1e-9:
                new = old
            table[new] += out
            table[:, new] += into
            table[new, new] += own
            if new != old:
                moved += 1
                member[u] = new
                onehot[u, old], onehot[u, new] = 0, 1
                after[:, old] -= pairs[:, u]
                after[:, new] += pairs[:, u]
                before[:, old] -= pairs[u]
                before[:, new] += pairs[u]
        if not moved:
            break
    return member


@dataclass
class ClassModel:
    """What scoring needs beside each word's own count and class; its size hardly grows with the corpus."""

    class_tokens: np.ndarray  # tokens of each class
    class_words: np.ndarray   # distinct words of each class
    discount: float           # taken from each word's count for words never seen
    texts: int                # texts learned from, each with one end
    tokens: int               # N
    distinct: int             # V

    @property
    def unseen(self) -> int:
        """The class of words never learned from, behind all others."""
        return len(self.class_tokens)

    def emissions(self, counts: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """log10 probability of words within their classes. The transition to a word never seen covers it all."""
        tokens = np.append(self.class_tokens, 1)[classes]
        return np.log10(np.where(counts > 0, counts - self.discount, tokens) / tokens)

    def transitions(self, pairs: np.ndarray) -> np.ndarray:
        """log10 probability of each class after another, from how often classes follow each other.

        What each word's discount leaves of its class goes to words never seen.
        """
        n = len(pairs)
        shares = (pairs.sum(axis=0) + 1) / (pairs.sum() + n)
        after = np.vstack([(pairs + n * shares) / (pairs.sum(axis=1, keepdims=True) + n), shares])
        # A class without words has nothing else to emit.
        left = np.where(self.class_words > 0, self.discount * self.class_words / self.class_tokens, 1)
        left[BORDER] = 0
        return np.log10(np.column_stack([after, after @ left]))


def class_count(distinct: int) -> int:
    """Number of classes for a vocabulary, the two fixed ones included; it stays below 256."""
    return 3 + 4 * ceil(log2(distinct + 1))


def units_of(words: np.ndarray, core: np.ndarray) -> np.ndarray:
    """Unit of each word: one of its own if it is among the sorted `core` words, else OTHER."""
    if not len(core):
        return np.full(len(words), OTHER)
    at = np.minimum(np.searchsorted(core, words), len(core) - 1)
    return np.where(core[at] == words, OTHER + 1 + at, OTHER)


def with_borders(tokens: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Insert -1 behind each text's tokens; also returns where each text then begins."""
    out = np.insert(tokens, firsts[1:], -1)
    return out, firsts + np.arange(len(firsts))


def block_tokens(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """A block's tokens with a border behind each text, and where each text begins."""
    return with_borders(unpack_places(row["tokens"].as_py()), row["firsts"].values.to_numpy())


def unit_pairs(blocks: DataFrame, core: np.ndarray) -> np.ndarray:
    """How often each unit follows another in the texts to learn from: a table of bounded size."""
    size = OTHER + 1 + len(core)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(size * size, dtype=np.int64)
        for batch in batches:
            for k in range(batch.num_rows):
                row = {n: batch.column(n)[k] for n in batch.schema.names}
                tokens, at = block_tokens(row)
                unit_of = np.append(units_of(row["words"].values.field("word").to_numpy(), core), BORDER)
                learned = row["learn"].values.to_numpy(zero_copy_only=False)
                for a, b in steps(at, STEP_TOKENS):
                    units = unit_of[tokens[at[a]:at[b]]]
                    learn = np.repeat(learned[a:b], np.diff(at[a:b + 1]))
                    before = np.concatenate([[0], units[:-1]])
                    keys, n = np.unique((before * size + units)[learn], return_counts=True)
                    pairs[keys] += n
        keys = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(pairs[keys])], ["pair", "n"])

    found = (blocks.select("learn", "firsts", "tokens", "words").mapInArrow(count, "pair long, n long")
             .groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    pairs = np.zeros(size * size, dtype=np.int64)
    pairs[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    return pairs.reshape(size, size)


def word_contexts(blocks: DataFrame, core: np.ndarray, classes: np.ndarray, count: int) -> DataFrame:
    """The neighbours of all words outside the core, in the texts to learn from: a row (word, slots) per block
    and word. Each place of the word adds two slots: the class before it, and `count` plus the one behind it."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {n: batch.column(n)[k] for n in batch.schema.names}
                tokens, at = block_tokens(row)
                words = row["words"].values.field("word").to_numpy()
                unit_of = np.append(units_of(words, core), BORDER)
                near = classes[unit_of].astype(np.int16)[tokens]
                learn = np.repeat(row["learn"].values.to_numpy(zero_copy_only=False), np.diff(at))
                # A border ends each text, so no such word is the last token.
                place = np.flatnonzero(learn & (unit_of == OTHER)[tokens])
                place = np.sort(tokens[place].astype(np.int64) << 32 | place) & 0xFFFFFFFF
                owner = tokens[place]
                slots = np.column_stack([np.where(place > 0, near[place - 1], BORDER), near[place + 1] + count]).ravel()
                first = np.flatnonzero(np.diff(owner, prepend=-1))
                ends = pa.array((2 * np.append(first, len(owner))).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words[owner[first]]), pa.ListArray.from_arrays(ends, pa.array(slots.astype(np.int16)))],
                    ["word", "slots"])

    return blocks.select("learn", "firsts", "tokens", "words").mapInArrow(find, "word long, slots array<short>")


def choose_classes(contexts: DataFrame, gains: np.ndarray) -> DataFrame:
    """The class (LEXICON_SCHEMA) that each word of `contexts` gains most from; `gains[slot, class]` is what one
    neighbour adds. Ties go to the smallest class."""
    # One shuffle by word serves both groupings; a word has at most two slots for each class.
    slots = (contexts.repartition("word").select("word", F.explode("slots").alias("slot"))
             .groupBy("word", "slot").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("word").agg(F.collect_list(F.struct("slot", "n")).alias("slots")))
    shared = contexts.sparkSession.sparkContext.broadcast(gains)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            for first in range(0, batch.num_rows, 4096):
                part = batch.slice(first, 4096)
                sizes, found = part.column("slots").value_lengths().to_numpy(), part.column("slots").flatten()
                slot, n = found.field("slot").to_numpy(), found.field("n").to_numpy()
                at = np.cumsum(sizes) - sizes
                best = np.add.reduceat(table[slot] * n[:, None], at, axis=0).argmax(axis=1)
                # Each place of a word has one neighbour before it.
                often = np.add.reduceat(np.where(slot < table.shape[1], n, 0), at)
                yield pa.RecordBatch.from_arrays([part.column("word"), pa.array(often), pa.array(best.astype(np.int32))],
                                                 ["word", "n", "class"])

    return slots.mapInArrow(choose, LEXICON_SCHEMA)


def learn_lexicon(blocks: DataFrame, vocabulary: DataFrame, count: int, core_words: int) -> DataFrame:
    """Count and class (LEXICON_SCHEMA) of every word of `vocabulary` (word, n)."""
    top = vocabulary.orderBy(F.desc("n"), "word").limit(core_words).toArrow().sort_by("word")
    core = top.column("word").to_numpy()
    pairs = unit_pairs(blocks, core)
    classes = exchange_classes(pairs, count, fixed=OTHER + 1)
    onehot = np.eye(count)[classes]
    table = onehot.T @ pairs @ onehot
    tokens = table.sum(axis=0)
    shares = (tokens + 1) / (tokens.sum() + count)
    after = np.log((table + count * shares) / (table.sum(axis=1, keepdims=True) + count))
    gains = np.vstack([after - np.log(np.maximum(tokens, 1)), after.T])
    gains[:, :OTHER + 1] = gains[:, tokens == 0] = -np.inf
    known = blocks.sparkSession.createDataFrame(pa.table(
        {"word": core, "n": top.column("n"), "class": classes[OTHER + 1:].astype(np.int32)}), LEXICON_SCHEMA)
    return known.unionByName(choose_classes(word_contexts(blocks, core, classes, count), gains))


def code_documents(blocks: DataFrame, counts: DataFrame, model: ClassModel) -> DataFrame:
    """All documents as the classes of their tokens, a byte each, with the scores that need no neighbours
    (CODED_SCHEMA); `counts` holds (of_block, place, n, class) of every block's words."""
    shared = blocks.sparkSession.sparkContext.broadcast(model)

    def code(left: pa.Table, right: pa.Table) -> pa.Table:
        m = shared.value
        row = {n: left.column(n)[0] for n in left.column_names}
        tokens, at = block_tokens(row)
        place = right.column("place").to_numpy()
        n, class_of = np.zeros(right.num_rows + 1, np.int64), np.zeros(right.num_rows + 1, np.uint8)
        n[place], n[-1] = right.column("n").to_numpy(), m.texts
        class_of[place] = right.column("class").to_numpy()
        base_of, emission_of = np.log10((n + 1) / (m.tokens + m.distinct + 1)), m.emissions(n, class_of)
        emission_of[-1] = 0  # the border is alone in its class
        sums, coded = [], []
        for a, b in steps(at, STEP_TOKENS):
            part, firsts = tokens[at[a]:at[b]], at[a:b + 1] - at[a]
            sums.append([np.add.reduceat(x[part], firsts[:-1]) for x in ((n > 0).astype(np.int64), base_of, emission_of)])
            coded.append(pa.Array.from_buffers(pa.binary(), b - a, [
                None, pa.py_buffer(firsts.astype(np.int32)), pa.py_buffer(class_of[part])]))
        n_known, base_score, emission = map(np.concatenate, zip(*sums))
        return pa.table({
            "doc_id": row["doc_ids"].values, "held_out": pa.array(~row["learn"].values.to_numpy(zero_copy_only=False)),
            "n_tokens": np.diff(at), "n_known": n_known, "base_score": base_score, "emission": emission,
            "classes": pa.chunked_array(coded)})

    return blocks.groupBy("block").cogroup(counts.groupBy("of_block")).applyInArrow(code, CODED_SCHEMA)


def class_steps(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of coded documents (first, past the last), where each begins, their classes and those before them."""
    buffer, offsets = text_buffer(batch.column("classes"))
    for a, b in steps(offsets, STEP_TOKENS):
        now = buffer[offsets[a]:offsets[b]].astype(np.int64)
        yield a, b, offsets[a:b + 1] - offsets[a], now, np.concatenate([[BORDER], now[:-1]])


def class_pairs(coded: DataFrame, count: int) -> np.ndarray:
    """How often each class follows another in the texts to learn from."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(count * count, np.int64)
        for batch in batches:
            for _, _, _, now, before in class_steps(batch):
                pairs += np.bincount(before * count + now, minlength=count * count)
        at = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(pairs[at])], ["pair", "n"])

    found = (coded.where("NOT held_out").select("classes").mapInArrow(find, "pair long, n long")
             .groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    pairs = np.zeros(count * count)
    pairs[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    return pairs.reshape(count, count)


def add_transitions(coded: DataFrame, transitions: np.ndarray, tokens: int) -> DataFrame:
    """Scores (SCORE_SCHEMA) of coded documents."""
    shared = coded.sparkSession.sparkContext.broadcast(transitions)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [np.zeros(0)]
            for _, _, firsts, now, before in class_steps(batch):
                sums.append(np.add.reduceat(shared.value[before, now], firsts[:-1]))
            scores = np.concatenate(sums) + batch.column("emission").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "held_out", "n_tokens", "n_known")),
                 pa.array(np.full(batch.num_rows, tokens)), batch.column("base_score"), pa.array(scores)],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return coded.mapInArrow(score, SCORE_SCHEMA)


def score_documents(docs: DataFrame, held_out: Column, block_bytes: int = BLOCK_BYTES,
                    core_words: int = CORE_WORDS) -> DataFrame:
    """Score every document of `docs` (doc_id, text) with a model of those not held out.

    A null text is empty and is scored by its end alone; a null `held_out` counts as false. Repeated
    rows are learned and scored as often as they occur. Without any text to learn from, `score`
    equals the base score.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "class-model")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                       (~F.coalesce(held_out, F.lit(False))).alias("learn"))
    (rows.mapInArrow(lambda batches: encode_blocks(batches, block_bytes), BLOCK_SCHEMA)
     .write.options(**{"compression": "zstd", "parquet.block.row.count.limit": ROW_GROUP}).parquet(f"{folder}/blocks"))
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/blocks")
    words = blocks.select("block", F.inline("words"))
    words.where("n > 0").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/vocabulary")
    vocabulary = spark.read.schema("word long, n long").parquet(f"{folder}/vocabulary")
    texts = blocks.select(F.sum(F.size(F.filter("learn", lambda x: x)))).first()[0] or 0
    total = vocabulary.agg(F.sum("n").alias("n"), F.count("*").alias("v"),
                           F.count_if(F.col("n") == 1).alias("n1"), F.count_if(F.col("n") == 2).alias("n2")).first()
    count = class_count(total.v)
    learn_lexicon(blocks, vocabulary, count, core_words).write.parquet(f"{folder}/lexicon")
    lexicon = spark.read.schema(LEXICON_SCHEMA).parquet(f"{folder}/lexicon")
    class_tokens, class_words = np.ones(count), np.zeros(count)
    for r in lexicon.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        class_tokens[r["class"]], class_words[r["class"]] = r.n, r.v
    model = ClassModel(class_tokens, class_words, (total.n1 + 1) / (total.n1 + 2 * total.n2 + 2), texts,
                       (total.n or 0) + texts, total.v + (texts > 0))
    counts = (words.select(F.col("block").alias("of_block"), "place", "word").join(lexicon, "word", "left")
              .select("of_block", "place", F.coalesce("n", F.lit(0)).alias("n"),
                      F.coalesce("class", F.lit(model.unseen)).alias("class")))
    code_documents(blocks.drop("words"), counts, model).write.parquet(f"{folder}/coded")
    coded = spark.read.schema(CODED_SCHEMA).parquet(f"{folder}/coded")
    if not texts:
        return coded.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(0).cast("long").alias("train_tokens"),
                            "base_score", F.col("base_score").alias("score"))
    return add_transitions(coded, model.transitions(class_pairs(coded, count)), model.tokens)


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents; one in seven is held out, chosen by a checksum of its id."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(docs, held_out).withColumn(
        "perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
