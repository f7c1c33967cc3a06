"""Chats, token files, licences and url rules."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from retailstar.llm.chat import format_chats
from retailstar.llm.licenses import evaluate, parse_expression, scan_licenses
from retailstar.llm.token_store import BLOCK, pack, stored_tokens, unpack
from retailstar.llm.urls import judge_urls

TURNS = "conv_id long, turn int, role string, text string, place int"


def test_only_the_longest_log_of_a_chat_stays(spark):
    """Chat turns made up for this test."""
    talk = [("user", "hi"), ("assistant", "hello"), ("user", "bye"), (None, None)]
    logs = {1: talk[:1], 2: talk[:3], 3: talk, 4: talk, 5: [("user", "hi"), ("user", "hello")], 6: [("user", "hi hello")]}
    rows = [(c, i, role, text, 0) for c, turns in logs.items() for i, (role, text) in enumerate(turns)]
    got = {r.conv_id: r for r in format_chats(spark.createDataFrame([*rows, rows[-1], (None, 1, "user", "x", 0)], TURNS)).collect()}
    assert set(got) == {3, 5, 6}
    assert (got[3].n_turns, got[3].n_copies) == (4, 2)
    assert got[5].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>user\nhello<|im_end|>"
    assert got[3].text.endswith("<|im_start|>user\n<|im_end|>")
    assert format_chats(spark.createDataFrame([], TURNS)).count() == 0


@settings(max_examples=80, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 60_000), st.integers(0, 2**32 - 1)), max_size=400))
def test_packed_ids_come_back(ids):
    ids = np.array(ids, np.uint32)
    words, block_words = pack(ids)
    assert unpack(words).tolist() == ids.tolist()
    assert block_words.sum() == len(words)
    if len(block_words) > 1:
        assert unpack(words[block_words[0] :]).tolist() == ids[BLOCK:].tolist()


def test_stored_tokens_are_those_of_the_whole_text(odd_docs, no_docs, texts_of):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start, want = Tokenizer.from_file(path), 0, []
    for doc_id, text in sorted(texts_of(odd_docs)):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, stored_tokens(odd_docs, path).collect())) == want
    assert stored_tokens(no_docs, path).count() == 0


def test_licences_of_odd_texts(spark, odd_docs, no_docs):
    rows = [
        (900, "CC-BY: cc by. General Public, License! all rights\nreserved cc  by"),
        (901, "// SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND Apache-2.0 WITH LLVM-exception"),
    ]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert (got[900].n_words, got[900].n_base, got[900].first_word, got[900].last_word) == (12, 5, 0, 10)
    assert got[900].base_labels == "cc-by,gpl,reserved" and got[900].score == 0.0
    assert got[901].labels == "apache,gpl,mit" and got[901].score == 0.9
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    assert all(got[r.doc_id].n_words == len(word.findall((r.text or "").lower())) for r in odd_docs.collect())
    assert got[4].first_word is None and got[4].labels == ""
    assert scan_licenses(no_docs).count() == 0


def test_expression_precedence():
    assert parse_expression("MIT or BSD and ISC") == ["MIT", "BSD", "ISC", "and", "or"]
    assert parse_expression("(MIT or BSD) and ISC -->") == ["MIT", "BSD", "or", "ISC", "and"]
    assert parse_expression("and )(") == []
    assert evaluate(["MIT", "GPL-3.0", "and"]) == ({"mit", "gpl"}, 0.3)


def test_longest_url_rule_wins(spark):
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("a.com/p/q", "block")]
    cases = {
        "https://Example.com/en/x?y": ("example.com", "/en/x", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://x.net/es": ("x.net", "/es", None, "allow"),
        "http://b.a.com/p/query#f": ("b.a.com", "/p/query", "a.com/p/q", "block"),
        "http://a.com": ("a.com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(cases)], "page_id long, url string, host string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == cases
    assert judge_urls(pages.limit(0), rules).count() == 0
