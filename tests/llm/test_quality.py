import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from samples import SCHEMA, odd_rows, prose

from starforge.llm import class_model, language, repetition
from starforge.llm.words import hash_bytes, text_buffer
from starforge.session import new_run_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_figures(text: str) -> tuple:
    """Words, characters, symbols, repeated lines and words in repeated triples, counted one by one."""
    words, seen, repeated_lines = WORD.findall(text), set(), 0
    triples = Counter(zip(words, words[1:], words[2:]))
    inside = {k + j for k in range(len(words) - 2) if triples[tuple(words[k:k + 3])] > 1 for j in range(3)}
    for line in text.split("\n"):
        if WORD.search(line):
            repeated_lines += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(inside))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet="ab é#\n", max_size=60), min_size=1, max_size=5))
def test_repetition_figures_match_plain_counts(texts):
    found = list(repetition.repetition_figures(*text_buffer(pa.array(texts))).values())[:5]
    assert list(zip(*(f.tolist() for f in found))) == [plain_figures(t) for t in texts]


def test_repeated_passages_fail_and_varied_texts_stay(spark):
    passage = prose(30, 1)
    rows = [(1, prose(200, 2), "", 0, ""), (2, "\n".join([prose(100, 3), passage, prose(9, 4), passage]), "", 0, ""),
            (3, prose(49, 5), "", 0, ""), (4, "\n".join([prose(70, 6)] * 2), "", 0, ""), *odd_rows()]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = repetition.keep_varied(docs)
    assert kept.columns == docs.columns
    report = {r.doc_id: r for r in repetition.repetition_report(docs.limit(4)).collect()}
    assert [report[k].kept for k in (1, 2, 3, 4)] == [True, True, False, False]
    assert math.isclose(report[2].window_coverage, len(passage.replace(" ", "")) / report[2].word_chars)
    assert repetition.keep_varied(docs.limit(0)).count() == 0


def test_class_model_scores(spark):
    """Base scores match plain counts; the model finds unseen text of the same kind likelier."""
    rows = [(k, prose(60, k, s), "", 0, "") for k in range(10, 150) for s in ("the on er ing", "eau les qui oi")[k % 2:k % 2 + 1]]
    docs = spark.createDataFrame([*rows, *odd_rows()], SCHEMA)
    scores = class_model.score_documents(docs, F.col("doc_id") % 7 == 2, block_bytes=2000).collect()
    tokens = [(r[0], [*WORD.findall((r[1] or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))), None]) for r in (*rows, *odd_rows())]
    counts = Counter(w for k, t in tokens if k is None or k % 7 != 2 for w in t)
    total, kinds = sum(counts.values()), len(counts)
    want = sorted((k or 0, len(t), sum(counts[w] > 0 for w in t),
                   round(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in t), 4)) for k, t in tokens)
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in scores) == want
    assert {r.train_tokens for r in scores} == {total}
    new = [r for r in scores if r.held_out and r.doc_id >= 10]
    assert sum(r.score for r in new) > sum(r.base_score for r in new)


def test_exchange_clustering_separates_words_that_never_mix():
    """Units 1 to 4 follow each other, and so do 5 to 8, but never across."""
    pairs = np.zeros((9, 9), int)
    pairs[1:5, 1:5] = pairs[5:, 5:] = 10
    pairs[0, 1:] = pairs[1:, 0] = 1
    classes = class_model.exchange_classes(pairs, classes=3).tolist()
    assert classes[0] == 0 and len(set(classes[1:5])) == len(set(classes[5:])) == 1 and classes[1] != classes[5]


def test_all_words_get_classes_from_their_neighbours(spark, monkeypatch):
    """Two kinds of sentences that share no word: words outside the core join the classes of their own kind.
    Scores equal those of a plain chain over the learned classes."""
    folder = new_run_folder(spark, "class-model-test")
    monkeypatch.setattr(class_model, "new_run_folder", lambda *_: folder)
    texts = [" ".join(f"{'ab'[k % 2]}{(k * 7 + j * j) % (5 if j % 2 else 40)}{'xy'[j % 2]}" for j in range(60)) for k in range(80)]
    docs = spark.createDataFrame([(k, t + (" new words" if k == 79 else "")) for k, t in enumerate(texts)], "doc_id long, text string")
    scores = class_model.score_documents(docs, F.col("doc_id") >= 70, block_bytes=2000, core_words=12).collect()
    found = {r.word: r for r in spark.read.parquet(f"{folder}/lexicon").collect()}
    of = lambda word: found.get(int(np.uint64(hash_bytes(word.encode())).astype(np.int64)))
    counts = Counter(w for t in texts[:70] for w in t.split())
    assert len(found) == len(counts) == 50 and all(of(w).n == n for w, n in counts.items())
    kinds = {of(w)["class"]: w[0] for w in counts}
    assert all(kinds[of(w)["class"]] == w[0] for w in counts) and min(kinds) > class_model.OTHER
    size = class_model.class_count(len(counts))
    classes = lambda text: [*(of(w)["class"] if of(w) else size for w in text.split()), 0]
    pairs = np.zeros((size, size))
    for t in texts[:70]:
        np.add.at(pairs, ([0, *classes(t)[:-1]], classes(t)), 1)
    once, twice = (sum(n == k for n in counts.values()) for k in (1, 2))
    discount, tokens = (once + 1) / (once + 2 * twice + 2), pairs.sum(axis=0)
    kinds_in = Counter(of(w)["class"] for w in counts)
    shares = (tokens + 1) / (tokens.sum() + size)

    def chance(before, now, word):
        after = shares if before == size else (pairs[before] + size * shares) / (pairs[before].sum() + size)
        if now == size:
            return sum(after[c] * (discount * kinds_in[c] / tokens[c] if kinds_in[c] else 1) for c in range(1, size))
        return after[now] * ((counts[word] - discount) / tokens[now] if now else 1)

    for r in scores:
        text = texts[r.doc_id] + (" new words" if r.doc_id == 79 else "")
        chain = classes(text)
        want = sum(math.log10(chance(*step)) for step in zip([0, *chain], chain, [*text.split(), None]))
        assert math.isclose(r.score, want, rel_tol=1e-9)


def test_class_model_probabilities_sum_to_one():
    """All words, the text's end and a word never seen share one after any class."""
    model = class_model.ClassModel(np.array([3.0, 1, 6, 6]), np.array([0, 0, 2, 2]), 0.6, texts=3, tokens=15, distinct=5)
    after = 10 ** model.transitions(np.array([[0, 0, 2, 1], [0, 0, 0, 0], [1, 0, 1, 4], [2, 0, 3, 1]]))
    words = 10 ** model.emissions(np.array([5, 1, 2, 4]), np.array([2, 2, 3, 3]))
    assert np.allclose(after[:, 0] + after[:, [2, 2, 3, 3]] @ words + after[:, model.unseen], 1)


def test_class_model_without_texts_to_learn_from(spark):
    docs = spark.createDataFrame(odd_rows()[:3], SCHEMA)
    rows = class_model.score_documents(docs, F.lit(True)).collect()
    assert len(rows) == 3 and all(r.score == r.base_score and r.train_tokens == 0 for r in rows)
    assert class_model.score_documents(docs.limit(0), F.lit(False)).count() == 0


def test_language_models_know_held_out_texts(spark):
    kinds = {"aa": "the on er ing and", "bb": "eau les qui oi ment", "cc": "ung sch ein zu ver"}
    rows = [(k, prose(30, k, s), lang, 0, "") for k in range(60) for lang, s in kinds.items()]
    models = language.train_models(spark.createDataFrame([*rows, *odd_rows()[:4]], SCHEMA).where("lang <> 'en'"))
    assert models.languages == sorted(kinds)
    new = [(k, prose(5, 1000 + k, s), lang, 0, "") for k, (lang, s) in enumerate(kinds.items())]
    docs = spark.createDataFrame([*new, (50, None, "aa", 0, ""), (51, "12 + 7 = !", "aa", 0, ""), (52, "漢字" * 99, "aa", 0, "")], SCHEMA)
    found = {r.doc_id: r for r in language.identify(docs, models).collect()}
    assert [found[k].lang_pred for k in range(3)] == sorted(kinds)
    assert found[50].lang_pred == found[51].lang_pred == "und" and found[50].rejected and found[51].rejected
    assert found[52].rejected and found[52].lang_pred in kinds
    kept = language.keep_identified(docs, models)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 2]
    assert language.identify(docs.limit(0), models).count() == 0
    assert {r.lang_pred for r in language.identify(docs, language.train_models(docs.limit(0))).collect()} == {"und"}


def test_language_model_probabilities_sum_to_one():
    """After a known context, all characters of the alphabet and an unseen one share one."""
    buffer, _ = text_buffer(pa.array(["abba cab bac"]))
    starts = np.array([0, 5, 9])
    grams, _ = language.word_grams(buffer, starts, np.array([4, 8, 12]))
    rows, n = np.unique(grams, axis=0, return_counts=True)
    models = language.build_models(rows, np.zeros(len(rows), int), n, ["xx"])
    alphabet = [*map(ord, "abc "), ord("z")]
    for context in rows[:, :-1]:
        assert math.isclose(np.exp(models.score(np.array([[*context, c] for c in alphabet]))).sum(), 1, rel_tol=1e-9)
