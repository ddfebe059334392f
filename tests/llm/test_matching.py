import random
import re

import numpy as np
import pyarrow as pa
import xxhash
from samples import SCHEMA, odd_rows, prose

from starforge.llm import contamination, license_scan, simhash, url_filter
from starforge.llm.letters import LetterItems, find_letters
from starforge.llm.words import text_buffer


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
    runs = [" ".join(words[k:k + 3]) for k in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_plain_counts():
    texts = ["", "one", "one two", "A  b\n\nC d", prose(50, 1), " lead", "trail "]
    assert simhash.fingerprints(*text_buffer(pa.array(texts))).tolist() == [plain_fingerprint(t) for t in texts]


def test_anchors_bring_together_all_close_fingerprints():
    rng = np.random.default_rng(7)
    prints = rng.integers(0, 2**64, 500, dtype=np.uint64)
    moved = prints.copy()
    for _ in range(simhash.MAX_BITS):
        moved ^= np.uint64(1) << rng.integers(0, 64, len(prints)).astype(np.uint64)
    for extra in (0, 4, 9):
        meet = set(zip(*map(np.ndarray.tolist, simhash.anchors(prints, extra)))) & set(
            zip(*map(np.ndarray.tolist, simhash.anchors(moved, extra))))
        assert len({row for row, _ in meet}) == len(prints)


def test_near_links_connect_what_all_pairs_connect(spark, monkeypatch):
    """Chains and groups of close fingerprints, also where anchors are split into tiles."""
    rng = np.random.default_rng(3)
    prints = {int(x) for x in rng.integers(0, 2**63, 60)}
    for x in list(prints)[:20]:
        for _ in range(15):
            x ^= 1 << int(rng.integers(0, 63))
            x ^= 1 << int(rng.integers(0, 63))
            prints.add(x)
    prints = sorted(prints)
    parent = list(range(len(prints)))

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                high, low = sorted((root(a), root(b)), reverse=True)
                parent[high] = low
    table = spark.createDataFrame(list(enumerate(prints)), "node long, fingerprint long")
    for tile in (simhash.TILE_MEMBERS, 5):
        monkeypatch.setattr(simhash, "TILE_MEMBERS", tile)
        found = simhash.linked_components(simhash.near_links(table), "a", "b").collect()
        labels = {r.node: r.component for r in found}
        assert [labels.get(k, k) for k in range(len(prints))] == [root(k) for k in range(len(prints))]


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([*odd_rows(), (90, prose(80, 6), "en", 0, ""), (91, prose(80, 91), "en", 0, "")], SCHEMA)
    docs = docs.withColumn("other_id", docs["count"]).withColumn("component_id", docs["lang"])
    kept = simhash.keep_one_each(docs)
    assert kept.columns == docs.columns
    # 2 and 3 have no words like 1; 90 copies 6, which stands there twice.
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 8, 91]
    assert simhash.keep_one_each(docs.limit(0)).count() == 0


def edited(words: list[str], edits: int, rng: random.Random) -> list[str]:
    words = list(words)
    for k in range(edits):
        at = rng.randrange(len(words))
        kind = rng.random()
        words[at:at + (kind < 0.7)] = [] if kind < 0.3 else [f"changed{k}"]
    return words


def test_edited_items_are_found_and_other_texts_are_not(spark):
    rng = random.Random(11)
    items = {k: prose(rng.randint(15, 60), 500 + k).split() for k in range(30)}
    rows = []
    for k, words in items.items():
        around = [prose(rng.randint(0, 90), 900 + 10 * k + j) for j in range(2)]
        few, many = len(words) // 5, len(words) // 2
        rows.append((k, " ".join([around[0], *edited(words, few, rng), around[1]]).upper(), "", 0, ""))
        rows.append((100 + k, " ".join([around[0], *edited(words, many + 3, rng), around[1]]), "", 0, ""))
        rows.append((200 + k, prose(120, 7000 + k), "", 0, ""))
    docs = spark.createDataFrame([*rows, *((1000, *r[1:]) for r in odd_rows())], SCHEMA)
    benchmark = spark.createDataFrame([*((k, " ".join(w)) for k, w in items.items()), (70, None), (None, ""), (71, "")],
                                      "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.contaminated(docs, benchmark).collect()}
    wanted = {(k, k) for k in items}
    assert len(found & wanted) >= 0.97 * len(wanted)
    assert not {d for d, _ in found} - set(items) - {100 + k for k in items}
    in_parts = contamination.contaminated(docs, benchmark, per_pass=10)
    assert {(r.doc_id, r.item_id) for r in in_parts.collect()} == found
    clean = contamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == docs.count() - len({d for d, _ in found})
    assert contamination.contaminated(docs, benchmark.limit(0)).count() == 0
    assert contamination.contaminated(docs.limit(0), benchmark).count() == 0


def test_items_are_found_by_their_letters(spark):
    """Items in scripts without spaces, and changed letters in more words than may change. All texts
    are made up for the test."""
    rng = random.Random(5)
    script = lambda n: "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(n))
    dense, short, spaced = script(60), script(9), prose(40, 77).split()
    typos = [w[:-1] + "q" if k % 4 == 0 or k % 7 == 0 else w for k, w in enumerate(spaced)]
    edited_dense = "".join("。" if k % 20 == 7 else c for k, c in enumerate(dense))
    texts = [script(300) + dense + script(200), script(50) + edited_dense + script(50), f"{script(40)}，{short}{script(40)}",
             " ".join([prose(50, 78), *typos, prose(50, 79)]), script(500), prose(200, 80)]
    docs = spark.createDataFrame([(k, t, "", 0, "") for k, t in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame([(0, dense), (1, short), (2, " ".join(spaced))], "item_id long, text string")
    found = contamination.contaminated(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 0), (2, 1), (3, 2)}
    by_doc = {r.doc_id: r for r in found}
    assert (by_doc[0].edited_letters, by_doc[0].item_letters, by_doc[1].edited_letters) == (0, 60, 3)
    assert by_doc[3].first_word == 50 and by_doc[3].edits is None
    assert [r.doc_id for r in contamination.drop_contaminated(docs, benchmark).orderBy("doc_id").collect()] == [4, 5]


def test_evenly_edited_letters_are_found_at_few_places():
    """Items with every k-th letter changed, dropped or doubled by another, and how few places need a comparison. All
    texts are made up for the test."""
    texts = ["".join(prose(n, 300 + n).split()) for n in range(15, 60, 3)]
    items = LetterItems.of(*text_buffer(pa.array(texts)))
    for every in range(5, 11):
        for edit in ("q", "", "{}q"):
            copies = ["zu" * 50 + "".join(edit.format(c) if k % every == every - 1 else c for k, c in enumerate(t)) + "ky" * 50
                      for t in texts]
            letters, _, firsts = find_letters(*text_buffer(pa.array(copies)))
            found = items.search(letters, firsts)
            assert {(k, k) for k in range(len(texts))} <= set(map(tuple, found[:, :2].tolist())), (every, edit)
    # A common run that stands many times in a text is no sign of an item.
    letters, _, firsts = find_letters(*text_buffer(pa.array([texts[-1][:12] * 200])))
    assert not len(items.marked(letters, firsts))


def test_edit_distance_within_a_text():
    patterns = np.array([[1, 2, 3, 4]] * 4, np.uint64)
    texts = np.array([[9, 1, 2, 3, 4, 9], [1, 2, 9, 3, 4, 9], [9, 2, 3, 4, 9, 9], [9, 9, 9, 9, 9, 9]], np.uint64)
    distances, ends = contamination.edit_distances(patterns, texts)
    assert distances.tolist() == [0, 1, 1, 4] and ends[0] == 5


def scan(spark, *texts):
    rows = [(k, t, "en", 0, "old") for k, t in enumerate(texts)]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()
    return [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in found]


def test_licenses_and_their_places(spark):
    assert scan(spark, None, "", "All rights reserved, see CC-BY; cc by cc bye", "Licensed under the Apache License, Version 2.0",
                "the GNU General Public License version 3 or the MIT license") == [
        (0, 0, None, None, "", ""), (0, 0, None, None, "", ""),
        (10, 3, 0, 6, "cc-by,reserved", "cc-by,reserved"),
        (8, 0, None, None, "", "apache-2.0"),
        (11, 1, 2, 2, "gpl", "gpl,gpl-3,mit")]


def test_license_scan_of_odd_rows(spark):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    assert license_scan.scan_licenses(docs).count() == len(odd_rows())
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0
    assert scan(spark, "all rights reserved " * 3000)[0][:4] == (9000, 3000, 0, 8997)


def test_every_license_rule_has_an_anchor_and_its_keyword():
    """A rule that the word filters hide could never match."""
    for _, label, keyword, pattern in license_scan.signature_rules():
        plain = " " + re.sub(r"\([^()]*\)\??|\[cs\]", lambda m: "s" if m[0] == "[cs]" else m[0], pattern) + " "
        assert keyword in plain, (label, keyword)
        assert any(a.strip() in plain for a in license_scan.ANCHORS), (label, pattern)


def shortest_texts(pattern: str) -> list[str]:
    """What a license expression matches with every optional part left out, for each alternative."""
    pattern = re.sub(r"\.\{(\d),\d+\}\?", lambda m: "x" * int(m[1]), pattern)
    pattern = re.sub(r"\(\?:[^()]*\)\*\+|\([^()]*\)\{0,3\}", "", pattern)
    pattern = pattern.replace("[0-9]{2}", "20").replace("[0-9]", "2").replace("[cs]", "s")
    group = re.search(r"\(([^()]*)\)([?*]?)", pattern)
    if not group:
        return [re.sub(r".\?", "", pattern)]
    choices = [""] if group[2] else group[1].split("|")
    return [t for c in choices for t in shortest_texts(pattern[:group.start()] + c + pattern[group.end():])]


def test_the_shortest_text_of_every_license_rule_has_an_anchor():
    for _, label, keyword, pattern in license_scan.signature_rules():
        for text in shortest_texts(pattern):
            assert re.fullmatch(pattern, text), (pattern, text)
            assert keyword in text and any(a in f" {text} " for a in license_scan.ANCHORS), (label, text)


def test_creative_commons_without_the_word_license(spark):
    found = scan(spark, "Available under Creative Commons Attribution 4.0", "Creative Commons Attribution-ShareAlike")
    assert [r[-1] for r in found] == ["cc-by-4.0", "cc-by-sa"]


def test_url_rules_and_model(spark):
    rows = [(k, f"https://{'shop' if k % 2 else 'news'}{k}.example.{'com/de' if k % 2 else 'net/en'}/{'buy-cheap' if k % 2 else 'report'}/{k}")
            for k in range(200)]
    odd = [(900, None), (901, ""), (902, "no scheme"), (903, "http://Sub.ORG/fr/x?y#z"), (904, "http://a.net"), (905, "http://a.net/"),
           (906, "http://examplexnet/en/"), (907, "http://x.example.org/report/7"), (908, "http://x.example.org/buy-cheap/7"), (908, "http://x.example.org/buy-cheap/7")]
    found = url_filter.filter_urls(spark.createDataFrame(rows + odd, "page_id long, url string")).collect()
    assert len(found) == len(rows + odd)
    by_id = {r.page_id: r for r in found}
    assert {(by_id[k].rule, by_id[k].verdict) for k in range(200)} == {("example.net/en/", "allow"), ("example.com/de/", "block")}
    assert [(by_id[k].host, by_id[k].path, by_id[k].rule) for k in range(900, 907)] == [
        ("", "", None), ("", "", None), ("", "", None), ("sub.org", "/fr/x", "org/fr/"), ("a.net", "", None),
        ("a.net", "/", "net/"), ("examplexnet", "/en/", None)]
    assert (by_id[907].verdict, by_id[908].verdict) == ("allow", "block")


def test_url_model_reads_queries_fragments_and_urls_without_a_scheme(spark):
    rows = [(k, f"https://example.{'com/de' if k % 2 else 'net/en'}/page?{'ref=buy-cheap' if k % 2 else 'id=report'}#{k}")
            for k in range(200)]
    tested = [(900, "http://x.example.org/page?id=report"), (901, "http://x.example.org/page?ref=buy-cheap"),
              (902, "x.example.org/page#id=report"), (903, "x.example.org/page#ref=buy-cheap")]
    found = url_filter.filter_urls(spark.createDataFrame(rows + tested, "page_id long, url string"))
    by_id = {r.page_id: r for r in found.where("page_id >= 900").collect()}
    assert [by_id[k].verdict for k in range(900, 904)] == ["allow", "block", "allow", "block"]
    assert [(by_id[k].host, by_id[k].path) for k in (900, 902)] == [("x.example.org", "/page"), ("", "")]


def test_url_filter_with_nothing_to_learn_from(spark):
    pages = spark.createDataFrame([(1, "http://a.com/x", 7), (2, None, 7)], "page_id long, url string, score int")
    assert {r.verdict for r in url_filter.filter_urls(pages).collect()} == {"allow"}
    assert url_filter.filter_urls(pages.limit(0)).count() == 0
