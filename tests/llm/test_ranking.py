"""Ranked search against scoring every document by the plain formula."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from retailstar.llm import ranking
from tests.llm.conftest import made_up_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def _plain(docs, items, k):
    """Every document's score for every item."""
    held = [(i, Counter(WORD.findall((text or "").translate(LOWER)))) for i, text in docs]
    n_docs, total = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    holders = Counter(w for _, c in held for w in c)
    rows = []
    for item, text in items:
        scored = []
        for doc_id, counts in held:
            m = 75 + 25 * counts.total() * n_docs // max(total, 1)
            score = 0
            for word in WORD.findall((text or "").translate(LOWER)):
                if tf := counts[word]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[word] + 1)))
                    score += weight * (1_000_000_000 * tf // (1000 * tf + 12 * m))
            if score > 0:
                scored.append((-score, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("leaf, at_once", [(1, 3), (64, 2_000)])
def test_best_documents_match_plain_scoring(spark, odd_docs, texts_of, monkeypatch, leaf, at_once):
    monkeypatch.setattr(ranking, "QUERIES_AT_ONCE", at_once)
    monkeypatch.setattr(ranking, "LEAF", leaf)
    pick = random.Random(5)
    words = made_up_text(77, 300).split()
    drawn = [" ".join(pick.choices(words, [1 / (i + 1) for i in range(300)], k=pick.randint(1, 60))) for _ in range(400)]
    more = [(1000 + i, text) for i, text in enumerate(drawn + drawn[:3] * 30)]  # copies in plenty, so equal scores too
    docs = odd_docs.dropDuplicates(["doc_id"]).select("doc_id", "text").unionByName(spark.createDataFrame(more, "doc_id long, text string"))
    items = [(i, " ".join(pick.choices(words, k=25))) for i in range(5)] + [(7, drawn[1].upper()), (8, "É 漢字 one-two same"), (9, ""), (10, None), (11, "unheardof")]
    got = ranking.rank_documents(docs.repartition(3), spark.createDataFrame([*items, items[0]], "item_id long, text string"), 20)
    assert sorted(map(tuple, got.collect())) == _plain(texts_of(docs), items, 20)


def test_nothing_to_search(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert ranking.rank_documents(no_docs, items).count() == 0
    assert ranking.rank_documents(odd_docs, items.limit(0)).count() == 0
