"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model of the characters in words. A text belongs to
the language whose model gives it the lowest cross-entropy per character; one that even the best
model finds far stranger than the labelled texts of that language is rejected.

The models of all languages lie in common arrays, sorted by the hash of the character sequence, so
one binary search serves every language. Words do not look past their own start, and each distinct
word of a batch is scored once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.words import NOT_WHITE, find_words, gives_back_memory, hash_spans, mix, steps, text_buffer

ORDER = 4
# About how many labelled texts of each language the models learn from.
SAMPLE_TEXTS = 2000
DISCOUNT = 0.75
BORDER = 32
UNKNOWN = "und"
# A text is rejected beyond this multiple of the distance that 99 % of labelled texts keep to.
REJECT_FACTOR = 4.0

GRAM_FIELDS = [f"c{i}" for i in range(ORDER)]
PREDICTION_SCHEMA = ("doc_id long, lang_pred string, score double, cross_entropy double, "
                     "rejected boolean")
_letters: list[np.ndarray] = []


def letters() -> np.ndarray:
    """Which code points are letters; built once per process."""
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _letters[0]


def word_grams(buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Character sequences of each word, lower-cased: rows of ORDER code points, the last being the
    character to predict, and the word that each row belongs to. Characters other than letters are
    borders; a border behind a letter is predicted too."""
    raw = buffer.tobytes()
    text = "\n".join([raw[a:b].decode("utf-8") for a, b in zip(starts.tolist(), ends.tolist())]).lower()
    points = np.frombuffer((text + "\n").encode("utf-32-le", "surrogatepass"), np.int32)
    word = np.cumsum(points == 10) - (points == 10)
    is_letter = letters()[points]
    shown = np.where(is_letter, points, BORDER)
    columns = [shown]
    for back in range(1, ORDER):
        earlier = np.full(len(shown), BORDER, np.int32)
        earlier[back:] = shown[:-back]
        if back > 1:
            earlier[columns[-1] == BORDER] = BORDER
        columns.append(earlier)
    wanted = is_letter.copy()
    wanted[1:] |= is_letter[:-1]
    return np.stack(columns[::-1], axis=1)[wanted], word[wanted]


def gram_hash(grams: np.ndarray) -> np.ndarray:
    """One hash per row of code points."""
    h = np.full(len(grams), grams.shape[1], dtype=np.uint64)
    for column in grams.T:
        h = mix(h * np.uint64(31) + column.astype(np.uint64))
    return h


@dataclass
class CharacterModels:
    """Kneser-Ney models of several languages in arrays sorted by hash, one set per order."""

    languages: list[str]
    keys: list[np.ndarray] = field(default_factory=list)      # sequences of 1 to ORDER characters
    logs: list[np.ndarray] = field(default_factory=list)      # log probability per language
    contexts: list[np.ndarray] = field(default_factory=list)  # the same without the last character
    backoffs: list[np.ndarray] = field(default_factory=list)  # log weight of the next lower order
    unseen: np.ndarray | None = None                          # log probability of a new character
    mean: np.ndarray | None = None                            # cross-entropy of labelled texts
    spread: np.ndarray | None = None                          # its deviation per character
    limit: float = np.inf                                     # largest accepted distance

    def score(self, grams: np.ndarray) -> np.ndarray:
        """Log probability of each row's last character after the others, for each language."""
        out = np.repeat(self.unseen[None, :], len(grams), axis=0)
        for n in range(1, len(self.keys) + 1):
            if n > 1:
                at, found = find(self.contexts[n - 1], gram_hash(grams[:, ORDER - n:ORDER - 1]))
                out[found] += self.backoffs[n - 1][at[found]]
            at, found = find(self.keys[n - 1], gram_hash(grams[:, ORDER - n:]))
            out[found] = self.logs[n - 1][at[found]]
        return out


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of `wanted` in the sorted `keys`, and whether they are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def build_models(grams: np.ndarray, language: np.ndarray, counts: np.ndarray, languages: list[str]
                 ) -> CharacterModels:
    """Kneser-Ney models from the counts of distinct (language, sequence of ORDER characters).

    The highest order uses the counts; each lower one counts the distinct characters in front.
    """
    size, models = len(languages), CharacterModels(languages)
    levels = [(grams, language, counts.astype(np.float64))]
    for _ in range(ORDER - 1):
        g, lang, _n = levels[0]
        rows, n = np.unique(np.column_stack([lang, g[:, 1:]]), axis=0, return_counts=True)
        levels.insert(0, (rows[:, 1:], rows[:, 0], n.astype(np.float64)))
    alphabet = len(np.unique(levels[0][0])) + 1
    lower = np.full((1, size), -np.log(alphabet))
    for n, (g, lang, count) in enumerate(levels, 1):
        keys, first, place = np.unique(gram_hash(g), return_index=True, return_inverse=True)
        contexts, inverse = np.unique(gram_hash(g[:, :-1]), return_inverse=True)
        total, kinds = np.zeros((len(contexts), size)), np.zeros((len(contexts), size))
        np.add.at(total, (inverse, lang), count)
        np.add.at(kinds, (inverse, lang), 1)
        backoff = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        seen = np.zeros((len(keys), size))
        seen[place, lang] = np.maximum(count - DISCOUNT, 0) / total[inverse, lang]
        if n > 1:
            # The models hold the lower orders by now; give them these sequences' tails.
            lower = models.score(np.column_stack([np.full((len(first), ORDER - n), BORDER), g[first]]))
        else:
            models.unseen = np.log(backoff[0]) + lower[0]
        models.keys.append(keys)
        models.logs.append(np.log(seen + backoff[inverse[first]] * np.exp(lower)))
        models.contexts.append(contexts)
        models.backoffs.append(np.log(backoff))
    return models


def text_entropy(models: CharacterModels, buffer: np.ndarray, offsets: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Cross-entropy per character of each text under each model, and its number of characters."""
    starts, ends, firsts = find_words(buffer, offsets, NOT_WHITE)
    n_texts, size = len(offsets) - 1, len(models.languages)
    if not len(starts):
        return np.zeros((n_texts, size)), np.zeros(n_texts, np.int64)
    _, where, place = np.unique(hash_spans(buffer, starts, ends), return_index=True, return_inverse=True)
    grams, word = word_grams(buffer, starts[where], ends[where])
    logs = models.score(grams)
    sums = np.stack([np.bincount(word, weights=logs[:, k], minlength=len(where)) for k in range(size)], axis=1)
    sizes = np.bincount(word, minlength=len(where))
    totals = np.zeros((len(starts) + 1, size))
    np.cumsum(sums[place], axis=0, out=totals[1:])
    characters = np.concatenate([[0], np.cumsum(sizes[place])])[firsts]
    n = np.diff(characters)
    return -np.diff(totals[firsts], axis=0) / np.maximum(n, 1)[:, None], n


def predict(models: CharacterModels, texts: pa.Array) -> dict[str, np.ndarray]:
    """Prediction columns for an array of texts."""
    if not models.languages:
        return {"lang_pred": np.full(len(texts), UNKNOWN, object), "score": np.zeros(len(texts)),
                "cross_entropy": np.zeros(len(texts)), "rejected": np.ones(len(texts), bool)}
    buffer, offsets = text_buffer(texts)
    parts = [text_entropy(models, buffer[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
             for a, b in steps(offsets)]
    entropy = np.concatenate([np.zeros((0, len(models.languages))), *(p[0] for p in parts)])
    n = np.concatenate([np.zeros(0, np.int64), *(p[1] for p in parts)])
    best = np.argmin(entropy, axis=1)
    lowest = entropy[np.arange(len(n)), best]
    odds = np.exp(np.maximum((lowest[:, None] - entropy) * n[:, None], -700)).sum(axis=1)
    far = np.zeros(len(n), bool)
    if models.mean is not None:
        far = distance(models, lowest, n, best) > models.limit
    return {"lang_pred": np.where(n > 0, np.array(models.languages, object)[best], UNKNOWN),
            "score": np.where(n > 0, 1 / odds, 0.0), "cross_entropy": lowest, "rejected": (n == 0) | far}


def distance(models: CharacterModels, entropy: np.ndarray, n: np.ndarray, language: np.ndarray) -> np.ndarray:
    """How far a text's cross-entropy lies above its language's usual one, in standard errors for
    short texts and in fifths of a nat for long ones."""
    error = np.sqrt(models.spread[language] ** 2 / np.maximum(n, 1) + 0.04)
    return (entropy - models.mean[language]) / error


@gives_back_memory
def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of distinct character sequences from rows (lang, text)."""
    for batch in batches:
        buffer, offsets = text_buffer(batch.column(1))
        names = np.array(batch.column(0).to_pylist(), dtype=object)
        for first, last in steps(offsets):
            part = buffer[offsets[first]:offsets[last]]
            starts, ends, firsts = find_words(part, offsets[first:last + 1] - offsets[first], NOT_WHITE)
            grams, word = word_grams(part, starts, ends) if len(starts) else (np.zeros((0, ORDER), int), [])
            kinds, codes = np.unique(names[first:last].astype(str), return_inverse=True)
            owner = np.repeat(codes, np.diff(firsts))[word] if len(grams) else np.zeros(0, int)
            rows, n = np.unique(np.column_stack([owner, grams]), axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(kinds[rows[:, 0]].tolist(), pa.string()),
                 *(pa.array(rows[:, k + 1].astype(np.int32)) for k in range(ORDER)), pa.array(n)],
                ["lang", *GRAM_FIELDS, "n"])


def train_models(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> CharacterModels:
    """Learn from about `sample_texts` texts of each language in `labelled` (doc_id, text, lang).

    The sample follows a hash of id and text, so it is the same in every run. Rows without a text
    or a language are left out.
    """
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    totals = labelled.groupBy("lang").agg(F.count("*").alias("total"))
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    # One row per language, so the texts need no shuffle.
    sample = labelled.join(F.broadcast(totals), "lang").where(draw * F.col("total") < sample_texts).select("lang", "text")
    schema = "lang string, " + ", ".join(f"{c} int" for c in GRAM_FIELDS) + ", n long"
    counts = (sample.mapInArrow(count_grams, schema).groupBy("lang", *GRAM_FIELDS)
              .agg(F.sum("n").alias("n")).toArrow())
    if not counts.num_rows:
        return CharacterModels([])
    languages, language = np.unique(np.array(counts.column("lang").to_pylist()), return_inverse=True)
    grams = np.stack([counts.column(c).to_numpy() for c in GRAM_FIELDS], axis=1).astype(np.int64)
    n = counts.column("n").to_numpy()
    models = build_models(grams, language, n, languages.tolist())
    logs = models.score(grams)[np.arange(len(n)), language]
    weight = np.bincount(language, weights=n)
    models.mean = -np.bincount(language, weights=n * logs) / weight
    models.spread = np.sqrt(np.maximum(np.bincount(language, weights=n * logs**2) / weight - models.mean**2, 0))
    models.limit = calibrate(sample, models)
    return models


def calibrate(sample: DataFrame, models: CharacterModels) -> float:
    """The largest accepted distance, from the labelled texts' own distances."""
    shared = sample.sparkSession.sparkContext.broadcast(models)

    @gives_back_memory
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, offsets = text_buffer(batch.column(1))
            for a, b in steps(offsets):
                entropy, n = text_entropy(shared.value, buffer[offsets[a]:offsets[b]],
                                          offsets[a:b + 1] - offsets[a])
                best = np.argmin(entropy, axis=1)
                far = distance(shared.value, entropy[np.arange(len(n)), best], n, best)
                yield pa.RecordBatch.from_arrays([pa.array(far[n > 0])], ["far"])

    usual = sample.mapInArrow(measure, "far double").agg(F.percentile_approx("far", F.lit(0.99))).first()[0]
    return REJECT_FACTOR * max(usual or 0.0, 1.0)


def identify(docs: DataFrame, models: CharacterModels) -> DataFrame:
    """Predicted language (PREDICTION_SCHEMA) of each row of `docs` (doc_id, text).

    A text without a letter, or null, is `und` and rejected. Ties go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @gives_back_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = predict(shared.value, batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found.pop("lang_pred").tolist(), pa.string()),
                 *map(pa.array, found.values())], ["doc_id", "lang_pred", *found])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PREDICTION_SCHEMA)


def keep_identified(docs: DataFrame, models: CharacterModels) -> DataFrame:
    """The rows of `docs`, with all their columns, whose text is in a known language. If the models
    know none, no row stays."""
    shared, place = docs.sparkSession.sparkContext.broadcast(models), docs.columns.index("text")

    @gives_back_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(~predict(shared.value, batch.column(place))["rejected"]))

    return docs.mapInArrow(run, docs.schema)


def held_out_rows() -> Column:
    """One document in four, chosen by a checksum of its id, from which no model learns."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of all documents, with models of the labelled ones not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    models = train_models(docs.where(~held_out_rows()))
    return identify(docs, models).withColumn("held_out", held_out_rows()).select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected")
