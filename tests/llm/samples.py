"""Small made-up texts for the tests, and the odd rows that every operator must bear."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, count long, n_words string"


def prose(n: int, seed: int, syllables: str = "the on er ing and ou at re is") -> str:
    """`n` invented words, the same for the same seed."""
    rng, parts = random.Random(seed), syllables.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n))


def odd_rows() -> list[tuple]:
    """Nulls in every column, empty and very long texts, repeated rows and repeated ids."""
    return [
        (1, None, "en", 1, "x"), (None, "text without an id", None, None, None), (2, "", "en", 2, None),
        (3, " \n\t ", None, 3, "x"), (4, prose(40_000, 4), "en", 4, "x"), (5, "x" * 300_000, "en", 5, "x"),
        (6, prose(80, 6), "en", 6, "x"), (6, prose(80, 6), "en", 6, "x"), (7, "é ñ 漢字 　 ▁ 🙂\u0085", "fr", 7, "x"),
        (8, "<|endoftext|> <s> a\n\n  b", "en", 8, "x"),
    ]
