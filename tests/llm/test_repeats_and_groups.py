"""Repeated passages and groups of similar texts against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from retailstar.llm import similar_texts
from retailstar.llm.repeats import places_by_value, remove_repeats
from retailstar.llm.set_trie import SetTrie, linked_groups
from retailstar.llm.similar_texts import group_similar_texts, one_of_each_group


def cleaned_by_hand(pairs, length):
    seen, out = {}, {}
    for doc_id, text in sorted(set(pairs)):
        data = text.encode()
        gone = [False] * len(data)
        for p in range(len(data) - length + 1):
            if seen.setdefault(data[p : p + length], doc_id) < doc_id:
                gone[p : p + length] = [True] * length
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        out[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_repeats_equal_brute_force(odd_docs, texts_of):
    want = cleaned_by_hand(texts_of(odd_docs), 50)
    for chunk_bytes in (3_000, 1 << 30):
        got = remove_repeats(odd_docs, chunk_bytes=chunk_bytes).collect()
        assert len(got) == odd_docs.count()
        assert {r[0]: tuple(r[1:]) for r in got} == want


def test_repeats_at_shifted_and_periodic_places(spark, texts_of):
    pick = random.Random(5)
    parts = ["".join(pick.choices("ab", k=70)) for _ in range(6)] + ["ab" * 60, "a" * 90]
    rows = [(i, "".join(pick.choices(parts, k=3))[pick.randint(0, 40) :]) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r[0]: tuple(r[1:]) for r in remove_repeats(docs, chunk_bytes=1_500).collect()}
    assert got == cleaned_by_hand(rows, 50)


def test_places_of_each_value_are_handed_out_once():
    values = np.array([3, 1, 3, 2, 1, 3], np.int32)
    assert [(v, at.tolist()) for v, at in places_by_value(values)] == [(1, [1, 4]), (2, [3]), (3, [0, 2, 5])]
    assert list(places_by_value(values[:0])) == []


def test_no_documents(no_docs):
    assert remove_repeats(no_docs).count() == 0
    assert group_similar_texts(no_docs).count() == 0


def groups_by_hand(pairs, size=5, percent=75):
    sets = {}
    for doc_id, text in pairs:
        words = text.encode().lower().split()
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_groups_equal_brute_force(odd_docs, texts_of):
    got = group_similar_texts(odd_docs).collect()
    assert len(got) == odd_docs.count()
    assert {r[0]: tuple(r[1:]) for r in got} == groups_by_hand(texts_of(odd_docs))


def test_large_group_over_many_blocks(spark):
    """Chains of ever different copies stay whole although no task compares all of them."""
    pick = random.Random(3)
    base = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(80):
        words = list(base)
        for _ in range(pick.randint(0, 3)):
            words[pick.randrange(60)] = f"x{pick.random()}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r[0]: tuple(r[1:]) for r in group_similar_texts(docs, block=9).collect()} == groups_by_hand(rows)


def test_unlike_sets_of_a_large_cluster_are_compared_in_small_cells(spark, monkeypatch):
    common = np.arange(40)
    sets = [np.append(common, 1_000 + 10 * i + np.arange(10)) for i in range(60)] + [np.append(common, 1_001 + 10 * i + np.arange(9)) for i in range(9)]
    rows = [(0, len(sets), i, bytearray(s.astype(np.uint64).tobytes())) for i, s in enumerate(sets)]
    sizes, link_cells = [], similar_texts.link_cells

    def counted(cells, percent):
        sizes.extend(r["count"] for r in cells.groupBy("cluster", "block").count().collect())
        return link_cells(cells, percent)

    monkeypatch.setattr(similar_texts, "link_cells", counted)
    found = similar_texts.linked_sets(spark.createDataFrame(rows, "cluster long, n_sets long, doc_id long, shingles binary"), 75, 12)
    assert {r.node: r.root for r in found.collect() if r.node != r.root} == {60 + i: i for i in range(9)}
    assert max(sizes) <= 3 * 12


def test_a_shared_phrase_does_not_put_texts_into_one_cluster(spark):
    """Short texts, made up for the test, that all hold one phrase, and longer ones with a passage in common."""
    pick = random.Random(11)

    def words(n):
        return [f"w{pick.randrange(10**9)}" for _ in range(n)]

    phrase, passage = words(6), words(14)
    rows = [(i, " ".join([*words(7), *phrase, *words(7)])) for i in range(60)]
    rows += [(60 + i, " ".join([*words(90), *passage, *words(90)])) for i in range(60)]
    signed = similar_texts.sign_texts(spark.createDataFrame(rows, "doc_id long, text string"), 5, 75)
    assert similar_texts.candidate_clusters(signed, 75).select("cluster").distinct().count() == len(rows)


def test_links_near_the_limit_are_found_for_all_sizes(spark):
    """Pairs of made-up texts whose similarity lies around the limit, one of them longer, shorter or changed inside."""
    pick = random.Random(12)
    rows = []
    for i in range(150):
        n = pick.choice([6, 9, 15, 30, 60, 200])
        base = [f"{i}-{j}" for j in range(n)]
        cut, changed = pick.randint(0, n // 4), pick.randint(0, n // 12)
        other = base[: n - cut]
        for _ in range(changed):
            other[pick.randrange(len(other))] = "x"
        rows += [(2 * i, " ".join(base)), (2 * i + 1, " ".join(other))]
    want = groups_by_hand(rows)
    assert 40 < sum(i != c for i, (_, c) in want.items()) < 140
    assert {r[0]: tuple(r[1:]) for r in group_similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()} == want


def test_one_document_of_each_group_stays(odd_docs, texts_of):
    kept = one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, c) in groups_by_hand(texts_of(odd_docs)).items() if i == c}


@settings(max_examples=60, deadline=None)
@given(st.lists(st.frozensets(st.integers(0, 12), min_size=1), min_size=1, max_size=12, unique=True), st.sampled_from([50, 75, 100]))
def test_trie_finds_all_similar_sets(sets, percent):
    trie = SetTrie([np.array(sorted(s), np.uint64) for s in sets])
    like = [[j for j, b in enumerate(sets) if 100 * len(a & b) >= percent * len(a | b)] for a in sets]
    assert [sorted(trie.similar(i, percent)) for i in range(len(sets))] == like
    labels = linked_groups(trie, percent, np.arange(len(sets)), np.arange(len(sets)))
    assert all(labels[i] == labels[j] for i, near in enumerate(like) for j in near)
