"""Corpus operators against plain Python over many small rows, all made up for these tests."""

from __future__ import annotations

import random
import zlib
from itertools import product

from retailstar.llm.chat import format_chats
from retailstar.llm.licenses import scan_licenses
from retailstar.llm.sharding import shard_manifest
from retailstar.llm.urls import judge_urls

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def test_chats_that_no_longer_one_begins_with(spark):
    pick = random.Random(1)
    turns = [("user", "a"), ("user", "b"), ("assistant", "a"), ("usera", "")]
    logs = {i: [pick.choice(turns) for _ in range(pick.randint(1, 5))] for i in range(400)}
    want = {}
    for i, log in logs.items():
        if not any(len(other) > len(log) and other[: len(log)] == log for other in logs.values()):
            equal = [j for j, other in logs.items() if other == log]
            want[min(equal)] = (len(log), len(equal), "\n".join(f"<|im_start|>{role}\n{text}<|im_end|>" for role, text in log))
    rows = [(i, n, *turn) for i, log in logs.items() for n, turn in enumerate(log)]
    pick.shuffle(rows)
    got = format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {r.conv_id: (r.n_turns, r.n_copies, r.text) for r in got} == want
    assert 50 < len(want) < 400


def test_places_of_licence_phrases(spark):
    pick = random.Random(2)
    vocabulary = ["cc", "BY", "General", "public", "license", "all", "rights", "reserved", "by", "ccby", "é"]
    texts = [[pick.choice(vocabulary) for _ in range(pick.randint(0, 60))] for _ in range(300)]
    want = {}
    for i, words in enumerate(texts):
        low = [w.lower() for w in words]
        hits = [(n, label) for phrase, label in PHRASES.items() for n in range(len(low)) if low[n : n + len(phrase.split())] == phrase.split()]
        places = [n for n, _ in hits]
        want[i] = (len(words), len(hits), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in hits})))
    rows = [(i, "".join(w + pick.choice([" ", "\n", ", ", "-", "_"]) for w in words)) for i, words in enumerate(texts)]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got} == want
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in got)


def test_every_url_gets_its_longest_rule(spark):
    pick = random.Random(3)
    hosts = [".".join(h) for n in (1, 2, 3) for h in product(["a", "b", "com"], repeat=n)]
    paths = ["", "/", "/x", "/x/", "/x/y", "/xy/", "/x//y"]
    rules = {pick.choice(hosts) + pick.choice(["/", "/x", "/x/", "/x/y"]): pick.choice(["allow", "block"]) for _ in range(25)}
    want = {}
    for host, path in product(hosts, paths):
        fits = [r for r in rules if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
        # Of the rules that fit, the one with the longest host counts, then the one with the longest path.
        best = max(fits, key=lambda r: (r.index("/"), len(r)), default=None)
        want[f"http://{host}{path}?/x"] = (host, path, best, rules.get(best, "allow"))
    pages = spark.createDataFrame([(u,) for u in want], "url string")
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, list(rules.items())).collect()} == want


def test_sizes_and_checksums_of_sharded_documents(spark, odd_docs):
    texts = {r.doc_id: (r.text or "").encode() for r in odd_docs.collect()}
    got = shard_manifest(odd_docs, 7).collect()
    assert len(got) == odd_docs.count()
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 16, zlib.crc32(texts[r.doc_id])) for r in got)
