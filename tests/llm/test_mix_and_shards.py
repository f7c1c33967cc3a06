"""Source mixes, shards and the whole pipeline."""

from __future__ import annotations

import itertools
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from retailstar.llm.components import connected_components
from retailstar.llm.mixing import mixed_documents, taken_words
from retailstar.llm.sharding import hilbert_index, shard_manifest, sharded_documents


def targets_by_hand(sizes, weights, share, epochs):
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = dict(zip(names, itertools.cycle(weights)))
    left, target, open_ = share * sum(sizes.values()), {}, set(names)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > epochs * sizes[s]}
        target |= {s: epochs * sizes[s] if full else level * weight[s] for s in full or open_}
        left -= sum(target[s] for s in full)
        open_ = open_ - full if full else set()
    return target


def test_mix_comes_near_its_targets(spark, odd_docs, no_docs):
    rows = [(i, "w " * (i % 50 + 1), None if i % 7 == 0 else "abcd"[min(i % 9, 3)]) for i in range(1_000, 1_600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = taken_words(docs, [3, 1, 2], 1.5, 2).join(docs.select("doc_id", "source"), "doc_id").collect()
    sizes = Counter()
    for r in got:
        sizes[r.source] += r.size
    want, taken = targets_by_hand(sizes, [3, 1, 2], 1.5, 2), Counter()
    for r in got:
        taken[r.source] += r.taken
        assert abs(r.target - want[r.source]) < 1e-6 and r.source_size == sizes[r.source] and r.taken <= 2 * r.size
    assert all(abs(taken[s] - want[s]) <= 50 for s in sizes)
    again = {r.doc_id: r.taken for r in taken_words(docs.repartition(5), [3, 1, 2], 1.5, 2).collect()}
    assert again == {r.doc_id: r.taken for r in got}
    assert taken_words(odd_docs, [3, 1, 2], 1.5, 2).count() == odd_docs.count()
    assert taken_words(no_docs, [3, 1, 2], 1.5, 2).count() == 0
    assert mixed_documents(odd_docs, [3, 1, 2]).columns == odd_docs.columns


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    index = hilbert_index(cells, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even_and_slots_gapless(odd_docs, no_docs):
    rows = shard_manifest(odd_docs, 7).collect()
    assert len(rows) == odd_docs.count()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert shard_manifest(no_docs, 7).count() == 0
    spread = sharded_documents(odd_docs, 7)
    assert spread.columns == [*[c for c in odd_docs.columns if c != "shard"], "shard", "slot"]
    assert spread.groupBy("shard").agg((F.max("slot") + 1 == F.count("*")).alias("ok")).where("not ok").count() == 0
    assert spread.count() == odd_docs.count()


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (500, 499)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 30)} | {500: 499}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_pipeline_keeps_whole_documents(spark, small_dir):
    shards = run(spark, small_dir)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert [name for name, _ in STAGES] == ["quality", "near_copies", "decontamination", "mix", "shards"]
    assert shards.columns == [*docs.columns, "shard", "slot"]
    assert shards.select(*docs.columns).distinct().join(docs, docs.columns, "left_anti").count() == 0
    assert 0 < shards.select("doc_id").distinct().count() < docs.count()


def test_columns_of_documents_can_have_any_names(spark, odd_docs, small_dir):
    """All stages take columns named like those they work with, and give them back unchanged."""
    taken = ["_id", "_copies", "_start", "_rank", "_total", "_rows", "_none", "document", "key", "a.b", "copies", "digest"]
    docs = odd_docs.select("*", *[F.lit(name).alias(name) for name in taken])
    for _, stage in STAGES:
        out = stage(spark, docs, small_dir)
        assert [c for c in out.columns if c not in ("shard", "slot")] == [c for c in docs.columns if c != "shard"]
        rows = out.select(*[F.col(f"`{c}`") for c in taken]).distinct().collect()
        assert [tuple(r) for r in rows] == [tuple(taken)]
