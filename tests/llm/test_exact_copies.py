"""Exact copies against a plain grouping of all texts."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from retailstar.llm.exact_copies import count_frequent, mark_copies, without_copies


def _digest(text):
    return hashlib.sha256(re.sub(r"[ \t-\r]+", " ", text or "").encode()).hexdigest()


@pytest.mark.parametrize("counters", [2, 10_000])
def test_copies_match_a_plain_grouping(spark, odd_docs, texts_of, counters):
    spaced = spark.createDataFrame([(100 + i, text) for i, text in enumerate(["one \t\n two", "one  two", " one two", "onetwo", "", None] * 20)], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").unionByName(spaced).repartition(5)
    groups = defaultdict(list)
    for doc_id, text in texts_of(docs):
        groups[_digest(text)].append(doc_id)
    want = sorted((i, min(ids), len(ids), i == min(ids), digest) for digest, ids in groups.items() for i in ids)
    assert sorted(map(tuple, mark_copies(docs, counters).collect())) == want


def test_one_document_of_each_text_stays(spark, odd_docs, no_docs):
    kept = without_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in odd_docs.collect()} - {r.doc_id for r in kept.collect()} == {1, 4, 6}
    assert mark_copies(no_docs).count() == without_copies(no_docs).count() == 0


def test_rows_without_an_id_give_way(spark):
    rows = [(None, "a"), (5, "a"), (None, "b")]
    got = mark_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.kept) for r in got) == [("5", "5", True), ("None", "5", False), ("None", "None", True)]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.integers(0, 30), max_size=60), max_size=6), st.integers(1, 8))
def test_counts_are_low_by_a_known_bound(batches, counters):
    arrays = [pa.RecordBatch.from_pydict({"digest": pa.array([bytes([v]) for v in b], pa.binary())}) for b in batches]
    (out,) = count_frequent(iter(arrays), counters)
    got = dict(zip(out.column(0).to_pylist(), out.column(1).to_pylist()))
    true = Counter(bytes([v]) for b in batches for v in b)
    assert len(got) <= counters
    assert all(count - sum(true.values()) / (counters + 1) <= got.get(digest, 0) <= count for digest, count in true.items())
