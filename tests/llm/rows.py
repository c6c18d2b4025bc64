"""Small documents made up for these tests, with the odd cases that real tables hold."""

from __future__ import annotations

import random

SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi zo".split()


def prose(seed: int, n: int) -> str:
    """Invented words, the same for the same seed."""
    dice = random.Random(seed)
    return " ".join("".join(dice.choices(SYLLABLES, k=dice.randint(1, 3))) for _ in range(n))


def documents() -> list[tuple[int | None, str | None]]:
    """Ids and texts: null, empty, blank, one word, repeated, near copies, very long and no id."""
    long = prose(1, 9000)
    texts = [None, "", " \n\t", "Word", prose(2, 80), prose(2, 80), prose(2, 80) + " end", long, "naïve Éa ÉA 東京 🙂 it's"]
    rows = list(enumerate([*texts, *(prose(i, 30 + i) for i in range(20, 40))], start=5))
    return [*rows, rows[4], (None, "no id")]
