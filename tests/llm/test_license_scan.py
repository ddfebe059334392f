"""The license scan against a plain reading of its own rules, on made-up texts, and on texts that hold very much."""

from __future__ import annotations

import random
import re
import time

import pytest

from starforge.llm import license_scan

SCHEMA = "doc_id long, text string, words string, base string, given string, _found string"


def scan(spark, *texts):
    rows = [(k, t, "w", "b", "g", "f") for k, t in enumerate(texts)]
    return license_scan.scan_licenses(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()


def plain_scan(text):
    """Labels and strongest kind of all matches that lie in no other of the same or a stronger kind."""
    words = " " + re.sub(license_scan.SEPARATORS, " ", text.lower()).strip() + " "
    found = {(words[:m.start()].count(" ") - 1, words[:m.end()].count(" "), kind, label)
             for kind, label, _, pattern in license_scan.signature_rules()
             for m in re.finditer(f"(?<= )(?:{pattern})(?= )", words)}
    inside = lambda a, b: b[0] <= a[0] and a[1] <= b[1] and b[2] <= a[2]
    kept = [a for a in found if not any(inside(a, b) and (b[:3] != a[:3]) for b in found)]
    return {a[3] for a in kept}, {a[:3] for a in kept}


@pytest.mark.parametrize("text,labels", [
    ("GPLv3", "gpl-3"), ("LGPLv2.1+", "lgpl-2.1"), ("SPDX-License-Identifier: MIT", "mit"),
    ("SPDX-License-Identifier: Apache-2.0", "apache-2.0"), ("CC0 1.0", "cc0-1.0"), ("see the Unlicense", "unlicense"),
    ("Apache 2.0 licensed", "apache-2.0"), ("a licence to drive", ""), ("Apache helicopters", "")])
def test_short_notices(spark, text, labels):
    assert scan(spark, text)[0].labels == labels


def test_places_and_labels_equal_a_plain_reading(spark):
    rng, parts = random.Random(5), []
    for _, _, _, pattern in license_scan.signature_rules():
        text = re.sub(r"\.\{\d,\d+\}\?|\(\?: \[12\]\[0-9\]\{3\}\)\*\+", "x", pattern).replace("[0-9]{2}", "21").replace("[cs]", "s")
        while "(" in text:
            text = re.sub(r"\(([^()|]*)[^()]*\)(\{0,3\}|[?*])?", lambda m: rng.choice([m[1], "" if m[2] else m[1]]), text)
        parts.append(re.sub(r"\[0-9\]|.\?", "2", text))
    texts = ["; ".join(rng.choices([*parts, "other words", "under the", "license"], k=6)) for _ in range(300)]
    for text, row in zip(texts, scan(spark, *texts)):
        found, places = plain_scan(text)
        base = {label for phrase, label in license_scan.BASE_PHRASES.items() if f" {phrase} " in f" {re.sub('[^a-z0-9]+', ' ', text)} "}
        # Rules of one kind that match the same words suppress each other; either label may stay.
        assert set(row.labels.split(",")) - {""} <= found | base and base <= set(row.labels.split(","))
        assert bool(row.labels) == bool(found | base)
        if len(places) == len(found):
            assert set(row.labels.split(",")) - {""} == found | base, text


def test_texts_with_very_many_matches(spark):
    started = time.monotonic()
    years, phrases, words = scan(spark, "copyright " + "1999 " * 100_000, "all rights reserved " * 100_000,
                                 "may not be copied without " + "prior written " * 50_000)
    assert years.labels == "copyright" and years.n_words == 100_001
    assert (phrases.n_base, phrases.first_word, phrases.last_word) == (100_000, 0, 299_997)
    assert words.labels == "" and time.monotonic() - started < 60


def test_columns_of_the_same_names_as_inner_ones_stay(spark):
    row = scan(spark, "the MIT license")[0]
    assert (row.labels, row.words, row.base, row.given, row._found) == ("mit", "w", "b", "g", "f")
