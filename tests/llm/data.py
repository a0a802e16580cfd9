"""Small documents that the tests build; all text is made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = "the of and to in is that it was for with as his on be at by had not are but from".split()
GERMAN = "der die und den von das mit sich des auf dem nicht ein eine als auch nach wird bei".split()


def words(seed: int, count: int, vocabulary: list[str] | None = None) -> list[str]:
    draw = random.Random(seed)
    return [draw.choice(vocabulary) if vocabulary and draw.random() < 0.6
            else "".join(draw.choice("abcdefghiklmnoprstuw") for _ in range(draw.randint(3, 8))) for _ in range(count)]


def odd_documents(spark):
    """NULLs in every column, empty and blank texts, one very long text, and a repeated row."""
    rows = [(1, " ".join(words(1, 60)), "en", "a", 5), (2, None, None, None, None), (3, "", "en", "a", 0),
            (None, " ".join(words(2, 60)), "de", None, 1), (4, " \t\n ", "en", "b", 4),
            (5, " ".join(words(3, 30_000)), None, "a", 1), (6, "Zoë 😀 naïve", "en", "a", 12)]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA)
