"""Find passages of benchmark items in documents, with DataFrame functions only.

Windows of a document as long as an item are compared with it by SimHash: fingerprints of like sets of
n-grams differ in few bits. Fingerprints that are near enough agree in a block, and are then checked exactly.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm.small_tables import sent_if_small, without_ids
from retailstar.sources.storage import shared_root

SIZE = 5
SIMILARITY = 0.75
#: A window is laid where this many of an item's n-grams stand in place.
SEEDS = 3
#: Fingerprints that differ in up to ``RADIUS`` bits agree in at least one of ``RADIUS + 1`` blocks. At the lowest
#: similarity that counts, about 11 bits differ on average and more than 23 in about one of 11,000 windows.
BITS, RADIUS = 64, 23

BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """Lower-cased words of letters and digits; a null text has none."""
    trimmed = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), f"^{BREAK}|{BREAK}$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BREAK))


def with_ngrams(rows: DataFrame, words: str, *keep: str) -> DataFrame:
    """``keep, place, ngram``: a hash of each run of ``SIZE`` words and where it starts."""
    count = F.greatest(F.size(words) - (SIZE - 1), F.lit(0))
    runs = F.arrays_zip(*[F.slice(words, i + 1, count).alias(f"w{i}") for i in range(SIZE)])
    return rows.select(*keep, F.posexplode(runs).alias("place", "run")).select(
        *keep, "place", F.xxhash64(*[F.col("run")[f"w{i}"] for i in range(SIZE)]).alias("ngram")
    )


def weighted_ngrams(items: DataFrame) -> DataFrame:
    """``item, n_words, place, ngram, weight, rare``: an n-gram weighs more the fewer items have it.

    The ``rare`` n-grams of an item are its heaviest ones, together over ``1 - SIMILARITY`` of its weight. A window
    without any of them cannot be similar enough, so n-grams that many items share need not be searched.
    """
    ngrams = with_ngrams(items.withColumn("n_words", F.size("words")), "words", "item", "n_words").checkpoint()
    weight = F.log(F.lit(1.0 + items.count()) / F.countDistinct("item")).alias("weight")
    sets = ngrams.select("item", "ngram").distinct().join(ngrams.groupBy("ngram").agg(weight), "ngram")
    heaviest = Window.partitionBy("item").orderBy(F.desc("weight"), "ngram").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.sum("weight").over(heaviest) - F.col("weight")
    enough = (1 - SIMILARITY + 1e-9) * F.sum("weight").over(Window.partitionBy("item"))
    return ngrams.join(sets.withColumn("rare", before <= enough), ["item", "ngram"]).select(
        "item", "n_words", "place", "ngram", "weight", "rare"
    )


def windows_in_place(docs: DataFrame, item_ngrams: DataFrame) -> DataFrame:
    """``doc_id, start, n_words, item``: windows in which some n-grams of an item stand where the item has them."""
    known = item_ngrams.select("ngram").distinct().checkpoint()
    ngrams = with_ngrams(docs.select("doc_id", text_words(F.col("text")).alias("words")), "words", "doc_id")
    ngrams = ngrams.join(sent_if_small(known), "ngram", "left_semi").distinct().checkpoint()
    rare = item_ngrams.where("rare").select("item", "ngram").distinct()
    pairs = ngrams.join(sent_if_small(rare), "ngram").select("doc_id", "item").distinct()
    placed = item_ngrams.select("item", "n_words", F.col("place").alias("item_place"), "ngram")
    starts = pairs.join(sent_if_small(placed), "item").join(ngrams, ["doc_id", "ngram"])
    enough = F.count("*") >= F.least(F.lit(SEEDS), F.col("n_words") - (SIZE - 1))
    windows = starts.groupBy("doc_id", (F.col("place") - F.col("item_place")).alias("start"), "n_words", "item")
    return windows.agg(enough.alias("enough")).where("enough").drop("enough")


def fingerprints(ngrams: DataFrame, *key: str) -> DataFrame:
    """``key, fingerprint``: a SimHash of each key's weighted n-grams, each bit as most of their weight has it.

    N-grams count by the root of their weight. The angle between two sets then has an upper bound that follows
    from their similarity, and the share of bits in which fingerprints differ is that angle's share of a half turn.
    """
    rows = ngrams.select(*key, "ngram", F.round(F.sqrt("weight") * 1000).cast("long").alias("force"))
    ones = [F.sum(F.shiftrightunsigned("ngram", i).bitwiseAND(F.lit(1)) * F.col("force")).alias(f"b{i}") for i in range(BITS)]
    summed = rows.groupBy(*key).agg(F.sum("force").alias("all"), *ones)
    bits = [F.when(F.col(f"b{i}") * 2 > F.col("all"), F.shiftleft(F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")) for i in range(BITS)]
    return summed.select(*key, reduce(lambda a, b: a.bitwiseOR(b), bits).alias("fingerprint"))


def with_blocks(prints: DataFrame) -> DataFrame:
    """One row for each of the ``RADIUS + 1`` blocks of a fingerprint, as ``block`` of number and bits."""
    edges = [BITS * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    parts = [F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit(2 ** (high - low) - 1)) for low, high in pairwise(edges)]
    blocks = F.array(*[F.struct(F.lit(i).alias("number"), part.alias("bits")) for i, part in enumerate(parts)])
    return prints.withColumn("block", F.explode(blocks))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, first_word, similarity`` for each item of ``benchmark`` that a document holds.

    All whole texts are searched. A window counts if the weighted n-grams that it shares with the item
    are ``SIMILARITY`` of those that either has; an n-gram weighs more the fewer items have it.
    ``first_word`` is where the best window starts. Null texts and items of under ``SIZE`` words
    hold nothing. Repeated rows count once; different texts with one ``item_id`` are all searched, and the
    most similar one is reported. Without documents or items the result is empty.
    Other columns are ignored.
    """
    shared_root(docs.sparkSession)
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    items = benchmark.where("item_id is not null").select("item_id", text_words(F.col("text")).alias("words")).distinct()
    items = items.where(F.size("words") >= SIZE).withColumn("item", F.monotonically_increasing_id()).checkpoint()
    item_ngrams = weighted_ngrams(items).checkpoint()
    window = ["doc_id", "start", "n_words"]
    laid = windows_in_place(docs, item_ngrams).checkpoint()

    texts = docs.join(sent_if_small(laid.select(*window).distinct()), "doc_id").select(*window, text_words(F.col("text")).alias("all"))
    first = F.greatest("start", F.lit(0))
    cut = F.slice("all", first + 1, F.greatest(F.col("start") + F.col("n_words") - first, F.lit(0)))
    texts = texts.select(*window, cut.alias("words")).dropDuplicates(window)
    weights = item_ngrams.select("ngram", "weight").distinct()
    own = with_ngrams(texts, "words", *window).select(*window, "ngram").distinct().join(weights, "ngram", "left")
    own = own.fillna(math.log(1.0 + items.count()), "weight").checkpoint()
    theirs = item_ngrams.select("item", "ngram", "weight").distinct()

    blocks = with_blocks(laid.join(fingerprints(own, *window), window))
    item_blocks = with_blocks(fingerprints(theirs, "item")).withColumnRenamed("fingerprint", "item_fingerprint").checkpoint()
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= RADIUS
    candidates = blocks.join(sent_if_small(item_blocks), ["item", "block"]).where(near).select("item", *window).distinct()

    common = candidates.join(own, window).join(theirs.select("item", "ngram"), ["item", "ngram"])
    common = common.groupBy("item", *window).agg(F.sum("weight").alias("common"))
    sizes = own.groupBy(*window).agg(F.sum("weight").alias("own"))
    item_sizes = theirs.groupBy("item").agg(F.sum("weight").alias("theirs"))
    similarity = F.col("common") / (F.col("own") + F.col("theirs") - F.col("common"))
    scored = common.join(sizes, window).join(item_sizes, "item").withColumn("similarity", similarity)
    best = F.max_by("start", F.struct("similarity", -F.col("start")))
    return scored.where(F.col("similarity") >= SIMILARITY).join(items.select("item", "item_id"), "item").groupBy("doc_id", "item_id").agg(
        F.greatest(best, F.lit(0)).alias("first_word"), F.max("similarity").alias("similarity")
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no item of ``benchmark``, with all their columns."""
    return without_ids(docs, find_leaks(docs, benchmark))
