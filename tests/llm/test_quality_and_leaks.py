"""Text quality and benchmark leaks."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from retailstar.llm import quality
from retailstar.llm.decontamination import find_leaks, text_words, weighted_ngrams, windows_in_place, without_leaks
from retailstar.llm.quality import ORDER, good_documents, judge_quality, log_chances, smoothed, symbol_table, text_grams
from tests.llm.conftest import made_up_text

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts_by_hand(text):
    words = WORD.findall(text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(5)} if len(runs) < 5_000 else set()
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_counts_equal_brute_force(odd_docs, texts_of, spark):
    extra = spark.createDataFrame([(900, "a # b\n\na # b\n \na # b c d e f g | h", "en"), (901, "x y z v w q x y z v w " * 2, None)], "doc_id long, text string, lang string")
    docs = odd_docs.select("doc_id", "text", "lang").union(extra)
    got = judge_quality(docs).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: tuple(r)[1:7] for r in got} == {i: counts_by_hand(t) for i, t in texts_of(docs)}
    assert not any(r.kept and r.base_failed for r in got)


def test_unlikely_text_is_rejected_and_others_stay(spark):
    rows = [(i, made_up_text(i, 150), "en", "extra") for i in range(60)] + [(60, "ZQ9 !!x 7%7 qzv0 " * 2 + " ".join(f"{i * 7919}#q" for i in range(90)), "en", "extra")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, model string")
    kept = good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(60))


def test_words_strewn_with_signs_are_rejected(spark):
    # Made up for this test: every fourth word of the last ten texts has signs at its end.
    strewn = [" ".join(w + "*%&"[i % 3] * 3 * (i % 4 == 0) for i, w in enumerate(made_up_text(i, 150).split())) for i in range(200, 210)]
    rows = list(enumerate([made_up_text(i, 150) for i in range(200)] + strewn))
    kept = {r.doc_id for r in good_documents(spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit("en"))).collect()}
    assert not kept & set(range(200, 210))
    assert len(kept) >= 195


def test_random_letters_of_other_scripts_are_rejected(spark):
    # Made up for this test: texts from 200 invented Cyrillic words, and ten of random letters in words as long.
    pick = random.Random(6)
    letters = [chr(c) for c in range(0x430, 0x450)]
    known = ["".join(pick.choices(letters, k=pick.randint(2, 8))) for _ in range(200)]
    texts = [pick.choices(known, k=150) for _ in range(200)]
    texts += [["".join(pick.choices(letters, k=len(w))) for w in pick.choices(known, k=150)] for _ in range(10)]
    docs = spark.createDataFrame([(i, "ru", " ".join(t)) for i, t in enumerate(texts)], "doc_id long, lang string, text string")
    kept = {r.doc_id for r in good_documents(docs).collect()}
    assert not kept & set(range(200, 210))
    assert len(kept) >= 190


def test_each_of_many_languages_has_its_own_model(spark, monkeypatch):
    monkeypatch.setattr(quality, "AT_ONCE", 20_000)
    langs = [None, *(f"l{i:02}" for i in range(16)), "small"]
    texts = [(lang, made_up_text(i, 100)) for lang in langs[:-1] for i in range(20)]
    texts += [("small", made_up_text(i, 100).translate(str.maketrans("abcdefghijklmnop", "zyxwvutsrqzyxwvu"))) for i in range(10)]
    docs = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, lang string, text string")
    got = judge_quality(docs).join(docs, "doc_id").collect()
    assert len(got) == len(texts)
    for lang in langs:
        kept = [r.kept for r in got if r.lang == lang]
        assert sum(kept) >= 0.7 * len(kept)


def test_probabilities_of_a_context_sum_to_one():
    grams, counts = np.unique(text_grams(made_up_text(4, 3_000), symbol_table()), return_counts=True)
    model = smoothed(grams, counts)
    for context in grams[5:400:37] % 32 ** (ORDER - 1):
        assert abs(np.exp(log_chances((int(context) << 5) + np.arange(32), model)).sum() - 1) < 1e-6


def test_planted_items_are_found(spark, odd_docs):
    items = [(i, made_up_text(500 + i, 30 + i)) for i in range(12)] + [(50, "too short"), (51, None), (52, made_up_text(501, 31))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    edited = items[3][1].split()
    edited[1] = "other"
    rows = [
        (700, made_up_text(8, 50) + " " + items[1][1].upper() + ". " + made_up_text(9, 50)),
        (701, items[2][1]),
        (702, made_up_text(10, 9) + " " + " ".join(edited)),
        (703, made_up_text(11, 9) + " " + " ".join(items[4][1].split()[:12])),
    ]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {(r.doc_id, r.item_id): r for r in find_leaks(docs, benchmark).collect()}
    assert set(found) == {(700, 1), (700, 52), (701, 2), (702, 3)}
    assert found[700, 1].first_word == 50 and found[701, 2].similarity == 1.0
    kept = without_leaks(docs, benchmark)
    assert {r.doc_id for r in docs.select("doc_id").subtract(kept.select("doc_id")).collect()} == {700, 701, 702}


def test_passages_with_a_changed_run_of_words_are_found(spark):
    items = [(i, made_up_text(1_000 + i, 100)) for i in range(60)]
    words = [text.split() for _, text in items]
    docs = [(i, " ".join([made_up_text(3_000 + i, 30), *w[:40], made_up_text(2_000 + i, 9), *w[49:]])) for i, w in enumerate(words)]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.first_word, round(r.similarity, 6)) for r in found.collect()} == {(i, i, 30, round(83 / 109, 6)) for i in range(60)}


def leaks_by_hand(docs, items):
    """The similarity of every item and document from ``SIMILARITY`` on, comparing every window where n-grams stand in place."""
    runs = {key: [tuple(words[i : i + 5]) for i in range(len(words) - 4)] for key, words in [*docs.items(), *items.items()]}
    having = Counter(run for item in items for run in set(runs[item]))

    def weight(some):
        return sum(math.log((1 + len(items)) / having[run]) if run in having else math.log(1 + len(items)) for run in some)

    found = {}
    for item, words in items.items():
        places = [(run, i) for i, run in enumerate(runs[item])]
        for doc in docs:
            at = defaultdict(list)
            for i, run in enumerate(runs[doc]):
                at[run].append(i)
            starts = Counter(i - j for run, j in places for i in at.get(run, ()))
            for start in (s for s, n in starts.items() if n >= min(3, len(places))):
                own = set(runs[doc][max(start, 0) : start + len(places)])
                common = weight(own & set(runs[item]))
                similarity = common / (weight(own) + weight(set(runs[item])) - common)
                if similarity >= 0.75:
                    found[doc, item] = max(found.get((doc, item), 0), round(similarity, 9))
    return found


def test_edited_copies_equal_brute_force(spark):
    # Made up for this test: items that share an opening, and copies of them with words changed, left out or put in.
    pick = random.Random(12)
    opening = made_up_text(77, 12).split()
    items = {f"i{i}": [*opening[: 12 * (i % 2)], *made_up_text(5_000 + i, pick.randint(5, 90)).split()] for i in range(80)}
    docs = {}
    for i, words in enumerate(list(items.values()) * 4):
        words = list(words)
        for _ in range(pick.randint(0, 2)):
            place = pick.randrange(len(words))
            words[place : place + pick.randint(0, 4)] = made_up_text(pick.randrange(10**6), 9).split()[: pick.randint(0, 4)]
        docs[f"d{i}"] = [*made_up_text(6_000 + i, 20).split()[: pick.choice([0, 20])], *words, *opening]
    expected = leaks_by_hand(docs, items)
    assert 100 < len(expected) < 320
    rows = [spark.createDataFrame([(k, " ".join(w)) for k, w in table.items()], f"{name} string, text string") for table, name in ((docs, "doc_id"), (items, "item_id"))]
    assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in find_leaks(*rows).collect()} == expected


def test_items_with_one_opening_are_not_paired_with_every_document(spark):
    opening = made_up_text(78, 12)
    items = spark.createDataFrame([(i, f"{opening} {made_up_text(7_000 + i, 20)}") for i in range(300)], "item_id long, text string")
    docs = spark.createDataFrame([(i, f"{opening} {made_up_text(8_000 + i, 20)}") for i in range(300)], "doc_id long, text string")
    prepared = items.select("item_id", text_words(F.col("text")).alias("words")).withColumn("item", F.col("item_id"))
    # All pairs would be 90,000; a few documents go on after the opening as some item does.
    assert windows_in_place(docs, weighted_ngrams(prepared)).count() < 100
    assert 300 <= windows_in_place(items.withColumnRenamed("item_id", "doc_id"), weighted_ngrams(prepared)).count() < 400


def test_all_texts_of_an_item_id_are_searched(spark):
    texts = [made_up_text(4_000 + i, 40) for i in range(3)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0] + " " + texts[1]])), "doc_id long, text string")
    benchmark = spark.createDataFrame([("q", t) for t in [*texts, texts[0]]], "item_id string, text string")
    assert sorted(tuple(r) for r in find_leaks(docs, benchmark).collect()) == [(i, "q", 0, 1.0) for i in range(4)]


def test_nothing_to_search(spark, no_docs, odd_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(odd_docs, none).count() == 0
    assert find_leaks(no_docs, spark.createDataFrame([(1, made_up_text(1, 20))], "item_id long, text string")).count() == 0
    assert judge_quality(no_docs).count() == 0
