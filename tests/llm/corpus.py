"""Invented texts for the tests of the corpus operators."""

import random

SYLLABLES = "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo na ne ni no ra re ri ro sa se si so".split()


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def text(rng: random.Random, n: int, line: int = 12) -> str:
    w = words(rng, n)
    return "\n".join(" ".join(w[i:i + line]).capitalize() + "." for i in range(0, n, line))


ODD_TEXTS = [None, "", " ", "\n\n", "a", "...", "é", "é É İ ΑΣ", "日本語" * 400, "x" * 30_000, "7 7 7", "a\x00b \x00",
             "<|startoftext|>a <|ENDOFTEXT|>", "a b c\x1cd\te\r\nf", "don't I'LL we've", "\U0001f600 ok"]
