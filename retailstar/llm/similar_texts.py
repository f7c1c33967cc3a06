"""Group documents whose sets of word n-grams are alike, without losing a link.

Every set is put into one global order, rare n-grams first. Two sets with the asked similarity
then share several n-grams near their beginnings (see ``prefix_length``), so these beginnings
tell which documents may be linked. Only such groups are compared, by a prefix tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm.components import connected_components
from retailstar.llm.set_trie import SetTrie, linked_groups
from retailstar.llm.small_tables import without_ids
from retailstar.llm.words import FACTORS, WordHashes, mixed, shingle_set, utf8
from retailstar.sources.storage import new_workspace

#: Size bound of the table of frequent n-grams. It only decides the global order, never the result.
FREQUENT = 1 << 20
COUNTED_AT_ONCE = 1 << 22
#: n-grams that two linked sets share near their beginnings, if they have so many.
EVIDENCE = 4
BANDS, BAND_ROWS = 12, 4
#: The most sets that one task compares with each other.
BLOCK = 2000

SIGNED = "doc_id long, n_shingles long, key_a long, key_b long, prefix array<long>, bands array<long>"
LINKED = "cluster long, block int, doc_id long, label long, offset long"


def text_shingles(text: str | None, known: WordHashes, size: int) -> np.ndarray:
    """Distinct hashed runs of ``size`` words of a text, A-Z lower-cased."""
    return shingle_set(known.of(utf8(text).lower().split()), size)


def frequent_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """Up to ``FREQUENT`` n-grams that are common in many documents, ascending by frequency.

    All texts are counted. A task reports what at least three of its documents share, so rare
    n-grams are never sent.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, sets, held = WordHashes(), [], 0

        def common() -> pa.RecordBatch:
            values, n = np.unique(np.concatenate(sets), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(values[n > 2].view(np.int64)), pa.array(n[n > 2])], ["shingle", "n"])

        for batch in batches:
            for text in batch.column("text"):
                sets.append(text_shingles(text.as_py(), known, size))
                held += len(sets[-1])
                if held > COUNTED_AT_ONCE:
                    yield common()
                    sets, held = [], 0
        if sets:
            yield common()

    counts = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    most = counts.orderBy(F.desc("n"), "shingle").limit(FREQUENT).toPandas().sort_values(["n", "shingle"])
    return most["shingle"].to_numpy(np.int64).view(np.uint64)


def prefix_length(n: int, percent: int) -> int:
    """How far into the global order two linked sets must share ``EVIDENCE`` values (or all that they share).

    A partner shares at least ``percent`` of the ``n`` values. The last ones of these can stand at
    the end, so the first few stand before that.
    """
    least = -(-n * percent // 100)
    return n - least + min(least, EVIDENCE)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """``BANDS`` keys of a set, each from ``BAND_ROWS`` neighbouring values at a place of its own; like sets share some.

    A short set has the same number of different values in a key as a long one, so sharing a phrase is not enough.
    """
    starts = np.searchsorted(shingles, np.arange(BANDS, dtype=np.uint64) * np.uint64(2**64 // BANDS))
    smallest = shingles[(starts[:, None] + np.arange(BAND_ROWS)) % len(shingles)]
    return mixed((smallest * FACTORS[:BAND_ROWS]).sum(axis=1) + np.arange(BANDS, dtype=np.uint64))


def sign_texts(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``SIGNED`` for each document: set size, a 128-bit key of the set, the start of its global order, band keys."""
    frequent = frequent_shingles(docs, size)
    order = np.argsort(frequent)
    sent = docs.sparkSession.sparkContext.broadcast((frequent[order], order))
    names = [c.split()[0] for c in SIGNED.split(", ")]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        values, places = sent.value
        for batch in batches:
            sizes, keys, prefixes, bands = [], [], [], []
            for text in batch.column("text"):
                s = text_shingles(text.as_py(), known, size)
                sizes.append(len(s))
                keys.append((int(s.sum()), int(np.bitwise_xor.reduce(mixed(s * FACTORS[0])))) if len(s) else (0, 0))
                wanted = prefix_length(len(s), percent)
                at = np.searchsorted(values, s)
                found = values[np.minimum(at, len(values) - 1)] == s if len(values) else np.zeros(len(s), bool)
                start = s[~found][:wanted]
                if len(start) < wanted:
                    start = np.concatenate([start, s[found][np.argsort(places[at[found]])][: wanted - len(start)]])
                prefixes.append(start)
                bands.append(band_keys(s) if len(s) else s)
            columns = [
                batch.column("doc_id"),
                pa.array(sizes, pa.int64()),
                *[pa.array(np.array([k[i] for k in keys], np.uint64).view(np.int64)) for i in (0, 1)],
                *[
                    pa.ListArray.from_arrays(np.cumsum([0, *map(len, part)]).astype(np.int32), np.concatenate(part).view(np.int64))
                    for part in (prefixes, bands)
                ],
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(sign, SIGNED)


def with_root(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each id in ``column`` by the root of its component, if it has one."""
    found = rows.join(roots.select(F.col("node").alias(column), F.col("root").alias("_root")), column, "left")
    return found.withColumn(column, F.coalesce("_root", column)).drop("_root")


def shared_at_start(low: Column, high: Column, percent: int) -> Column:
    """The least number of values that the beginnings of two linked sets share, if both have ``low`` to ``high`` values.

    The intersection is at least ``percent / (100 + percent)`` of both sizes together. Of its values, those that are
    not in both beginnings stand behind one of them, where ``prefix_length`` leaves fewer than ``percent`` of
    ``high``, less ``EVIDENCE - 1``. Sets of equal size so need about a tenth of their values in common there.
    """
    least = F.least(F.ceil(low * percent / 100), F.lit(EVIDENCE))
    intersection = (low + high) * percent / (100 + percent)
    behind = high * percent / 100 - (EVIDENCE - 1)
    return F.when(low * percent >= 100 * EVIDENCE, F.greatest(least, F.ceil(intersection - behind - 1e-6))).otherwise(least)


def candidate_clusters(signed: DataFrame, percent: int) -> DataFrame:
    """``doc_id, n_shingles, key_a, key_b, cluster``: linked documents always get the same cluster.

    Band keys first bring near copies together, each linked to the smallest id with its key. Then
    clusters are merged if they share enough n-grams at the start of the global order for a link
    between sets of their sizes (see ``shared_at_start``). Only clusters are paired, so a large
    group of copies is one row for each n-gram.
    """
    filled = signed.where("n_shingles > 0")
    keys = filled.select("doc_id", F.explode("bands").alias("band"))
    first = keys.groupBy("band").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    near = connected_components(keys.join(first, "band").where("doc_id > first").select("doc_id", "first").distinct())
    clustered = with_root(filled.withColumn("cluster", F.col("doc_id")), "cluster", near)
    starts = clustered.select("cluster", "n_shingles", F.explode("prefix").alias("shingle")).groupBy("shingle", "cluster")
    starts = starts.agg(F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
    shared = starts.withColumn("n", F.count("*").over(Window.partitionBy("shingle"))).where("n > 1").drop("n").checkpoint()
    other = shared.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("cluster", "low", "high")])
    like_sizes = (F.col("high") * 100 >= F.col("other_low") * percent) & (F.col("other_high") * 100 >= F.col("low") * percent)
    pairs = shared.join(other, "shingle").where("cluster < other_cluster").where(like_sizes)
    need = shared_at_start(F.least("low", "other_low"), F.greatest("high", "other_high"), percent)
    merged = pairs.groupBy("cluster", "other_cluster").agg((F.count("*") >= F.min(need)).alias("enough")).where("enough")
    return with_root(clustered.drop("prefix", "bands"), "cluster", connected_components(merged.select("cluster", "other_cluster")))


def link_cells(cells: DataFrame, percent: int) -> DataFrame:
    """Compare the sets of each ``(cluster, block)`` and report the smallest ``label`` that each is linked with.

    ``probe`` marks the sets whose links are wanted. Rows with the same ``label`` are known to be
    linked. ``offset`` tells how far a set is from what most sets of its cell have.
    """

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["label", "doc_id"], ignore_index=True)
        trie = SetTrie([np.frombuffer(s, np.uint64) for s in rows["shingles"]])
        known, groups = np.unique(rows["label"], return_inverse=True)
        labels = linked_groups(trie, percent, np.flatnonzero(rows["probe"]), groups)
        return rows[["cluster", "block", "doc_id"]].assign(label=known[labels], offset=trie.distance_to_majority())

    return cells.select("cluster", "block", "doc_id", "label", "probe", "shingles").groupBy("cluster", "block").applyInPandas(link, LINKED)


def linked_sets(sets: DataFrame, percent: int, block: int) -> DataFrame:
    """``node, root`` of all similarity links within the clusters of ``sets (cluster, n_sets, doc_id, shingles)``.

    A cluster of up to ``block`` sets is compared in one task. A larger one is dealt into
    blocks, whose middles are then compared with each other; that joins nearly all of a group of near
    copies. Sets outside the largest group found so far are at last compared with every block,
    so no link is lost. They are dealt into blocks too, and each pair of blocks is a task of its own.
    """
    blocks = F.ceil(F.col("n_sets") / block).cast("int")
    dealt = sets.withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
    inside = link_cells(dealt.select("*", F.col("doc_id").alias("label"), F.lit(True).alias("probe")), percent).checkpoint()
    links = inside.where("doc_id <> label").select("doc_id", "label")
    large = dealt.where(F.col("n_sets") > block)
    if large.isEmpty():
        return connected_components(links)
    middles = large.select("cluster").distinct().join(inside, "cluster").groupBy("cluster", "block").agg(F.min_by("doc_id", "offset").alias("doc_id"))
    deals = F.ceil(F.count("*").over(Window.partitionBy("cluster")) / block)
    middles = middles.select("cluster", "doc_id", F.pmod(F.xxhash64("doc_id"), deals).cast("int").alias("block"))
    middles = middles.join(sets.select("doc_id", "shingles"), "doc_id").select("*", F.col("doc_id").alias("label"), F.lit(True).alias("probe"))
    links = links.union(link_cells(middles, percent).where("doc_id <> label").select("doc_id", "label"))
    roots = connected_components(links)
    grouped = with_root(large.withColumn("label", F.col("doc_id")), "label", roots)
    sizes = grouped.groupBy("cluster", "label").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("cluster").agg(F.max_by("label", F.struct("n", "label")).alias("largest"), F.max("n").alias("n_largest"))
    open_ = grouped.join(largest, "cluster").where("n_largest < n_sets")
    deals = F.ceil((F.col("n_sets") - F.col("n_largest")) / block).cast("int")
    open_ = open_.withColumn("deal", F.when(F.col("label") != F.col("largest"), F.pmod(F.xxhash64("doc_id"), deals)).otherwise(deals - 1).cast("int"))
    # Of two sets outside the largest group, the one with the smaller deal asks.
    members = open_.select("*", F.explode(F.sequence(F.lit(0), "deal")).alias("asking"), F.lit(False).alias("probe"))
    probes = open_.where("label <> largest").withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    probes = probes.select("*", F.col("deal").alias("asking"), F.lit(True).alias("probe"))
    cell = (F.col("asking") * blocks + F.col("block")).alias("block")
    members, probes = (part.select("cluster", cell, "doc_id", "label", "probe", "shingles") for part in (members, probes))
    across = link_cells(members.union(probes), percent)
    before = open_.select("doc_id", F.col("label").alias("was"))
    more = across.join(before, "doc_id").where("label <> was").select("was", "label")
    return connected_components(roots.union(more))


def group_similar_texts(docs: DataFrame, size: int = 5, percent: int = 75, block: int = BLOCK) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs (doc_id, text)``.

    A document's set holds its distinct runs of ``size`` words, A-Z lower-cased; one with
    fewer words has its whole sequence as one run. Two documents are linked if their intersection is at
    least ``percent`` of their union. ``component_id`` is the smallest id that links lead to. Whole
    texts count. A null or empty text has an empty set and is linked with nothing, as is a row without id.
    Repeated rows are equal documents. An empty table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    root = new_workspace(spark, "similar")
    sign_texts(docs, size, percent).write.parquet(f"{root}/signed")
    signed = spark.read.schema(SIGNED).parquet(f"{root}/signed")
    known = candidate_clusters(signed.where("doc_id is not null"), percent).checkpoint()
    key = ["cluster", "n_shingles", "key_a", "key_b"]
    distinct = known.groupBy(*key).agg(F.min("doc_id").alias("first"))
    several = distinct.groupBy("cluster").agg(F.count("*").alias("n_sets")).where("n_sets > 1")
    wanted = distinct.join(several, "cluster").select("cluster", "n_sets", F.col("first").alias("doc_id"))

    @F.pandas_udf("binary")
    def shingles(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = WordHashes()
        for texts in batches:
            yield texts.map(lambda t: text_shingles(t, words, size).tobytes())

    texts = docs.join(wanted, "doc_id").select("cluster", "n_sets", "doc_id", shingles("text").alias("shingles"))
    texts.dropDuplicates(["doc_id"]).write.parquet(f"{root}/sets")
    roots = linked_sets(spark.read.parquet(f"{root}/sets"), percent, block)
    components = with_root(distinct.withColumn("component_id", F.col("first")), "component_id", roots).drop("first")
    placed = known.join(components, key).select("doc_id", "component_id").distinct()
    return signed.select("doc_id", "n_shingles").join(placed, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """The document with the smallest id of each group of similar texts, with all its columns."""
    return without_ids(docs, group_similar_texts(docs, size, percent).where("doc_id <> component_id"))
