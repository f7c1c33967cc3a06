"""Rows that every corpus operator has to take: made up for the tests, odd ones included."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, label string, node string, shard int"


def made_up_text(seed: int, words: int) -> str:
    """Invented words, the same for the same seed."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghijklmnop", k=pick.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Copies, near copies, empty, null, tiny and long texts, null metadata, a repeated row and clashing columns."""
    base = made_up_text(1, 120)
    near = base.split()
    near[60] = "changed"
    texts = [base, base, " ".join(near), "", None, "one two", "one two", made_up_text(2, 20_000), made_up_text(3, 90) + "\n" + base[:200]]
    texts += [made_up_text(i, 40) for i in range(10, 40)] + ["É è 漢字 ퟿ 🙂 " * 3, "same same same same same same same same same same same same"]
    rows = [(i, t, [None, "en", "fr"][i % 3], [None, "a", "b", "b"][i % 4], None, "x", "y", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[9]], DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="session")
def texts_of():
    """The ``(doc_id, text)`` pairs of a table."""
    return lambda df: [(r.doc_id, r.text or "") for r in df.select("doc_id", "text").collect()]
