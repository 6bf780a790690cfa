"""Small documents for the tests, odd ones included; all texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string, score string"
SYLLABLES = {
    "en": "the and ing er th on re at en ed of to".split(),
    "fr": "le la eau ou re ment que tion oi eux".split(),
}


def sentence(rng: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def documents(n: int = 60) -> list[tuple]:
    """Plain texts, then NULLs, an empty text, a long one, repeated rows and texts without letters."""
    rng = random.Random(5)
    rows = []
    for k in range(n):
        lang = ("en", "fr")[k % 2]
        rows.append((k, sentence(rng, lang, rng.randint(30, 90)) + ".", lang, f"s{k % 3}"))
    rows += [
        (1000, None, "en", "s0"),
        (1001, "", "fr", "s1"),
        (1002, "12 34 !!", None, None),
        (None, "the and the", "en", "s2"),
        (1003, sentence(rng, "en", 30_000), "en", None),
        (1004, rows[4][1], "en", "s0"),
        rows[0],
        rows[0],
    ]
    return [(*r, 1, "x", "y", "z") for r in rows]
