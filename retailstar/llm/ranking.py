"""Ranked lexical search: the best documents for each query, without scoring every document.

A first pass keeps each document's length and how often it holds the words of the queries. Tasks then
search these rows in blocks. A block has one posting list a word, and over it a sparse table that gives
the list's highest impact in any interval of documents. The sum of these over a query's words bounds what
a document of the interval can score. The most promising intervals are split at the document with the highest
impact, until no interval can hold a better document than those found.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from retailstar.sources.storage import new_workspace

#: Queries searched at a time, which bounds what is sent to each task.
QUERIES_AT_ONCE = 2_000
#: Documents in a block.
BLOCK = 8_192
#: Intervals of at most so many documents are scored whole.
LEAF = 64
#: Intervals that are split or scored together.
STEP = 32

# Letters other than ASCII ones, A to Z lower-cased, digits and a to z belong to words; the rest is space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """Words of letters and digits as UTF-8, with A to Z lower-cased; a null text has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def count_terms(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """``doc_id, n_terms, terms, counts``: length of each document, and which words of the vocabulary it holds how often."""
    for batch in batches:
        lengths, held = [], []
        for text in batch.column(1):
            words = terms(text.as_py())
            lengths.append(len(words))
            held.append(Counter(filter(None, map(vocabulary.get, words))))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(lengths, pa.int64()),
                pa.array([list(c) for c in held], pa.list_(pa.int32())),
                pa.array([list(c.values()) for c in held], pa.list_(pa.int32())),
            ],
            ["doc_id", "n_terms", "terms", "counts"],
        )


@dataclass
class Postings:
    """The posting lists of one block of documents, sorted by word and then by document."""

    docs: np.ndarray
    places: np.ndarray  # word * len(docs) + document, ascending
    impacts: np.ndarray
    highest: list[np.ndarray]  # level k: index of the highest impact in the 2^k postings from here, the first of equal ones

    @classmethod
    def of(cls, doc_ids, n_terms, words, counts, owners, weights, n_docs: int, total_terms: int) -> Postings:
        """Lists of a block. ``owners`` says which document each of the flat ``words`` and ``counts`` belongs to."""
        order = np.argsort(doc_ids, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        length = 75 + 25 * n_terms * n_docs // max(total_terms, 1)
        places = words.astype(np.int64) * len(order) + rank[owners]
        by_place = np.argsort(places, kind="stable")
        counts = counts.astype(np.int64)
        impacts = weights[words] * (1_000_000_000 * counts // (1000 * counts + 12 * length[owners]))
        impacts = impacts[by_place]
        highest = [np.arange(len(impacts), dtype=np.int32)]
        longest = int(np.bincount(words, minlength=1).max()) if len(words) else 0
        while 2 << (len(highest) - 1) <= longest:
            half, below = 1 << (len(highest) - 1), highest[-1]
            left, right = below[:-half], below[half:]
            highest.append(np.where(impacts[right] > impacts[left], right, left))
        return cls(doc_ids[order], places[by_place], impacts, highest)

    def best_in(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest impact, and its document, of each word (column) in each interval (row) of documents; 0 and -1 if it has none."""
        base = words * len(self.docs)
        first = np.searchsorted(self.places, base + starts[:, None])
        last = np.searchsorted(self.places, base + ends[:, None])
        size = last - first
        value, document = np.zeros(size.shape, np.int64), np.full(size.shape, -1)
        level = np.frexp(np.maximum(size, 1))[1] - 1
        for k in np.unique(level[size > 0]):
            at = (level == k) & (size > 0)
            a, b = self.highest[k][first[at]], self.highest[k][last[at] - (1 << int(k))]
            best = np.where(self.impacts[b] > self.impacts[a], b, a)
            value[at], document[at] = self.impacts[best], self.places[best] % len(self.docs)
        return value, document

    def scores(self, words: np.ndarray, repeats: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of the intervals that hold a word of the query, and their exact scores."""
        base = words * len(self.docs)
        first = np.searchsorted(self.places, base + starts[:, None]).ravel()
        size = np.searchsorted(self.places, base + ends[:, None]).ravel() - first
        postings = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        documents, owner = np.unique(self.places[postings] % len(self.docs), return_inverse=True)
        gained = self.impacts[postings] * np.repeat(np.tile(repeats, len(starts)), size)
        total = np.zeros(len(documents), np.int64)
        np.add.at(total, owner, gained)
        return documents, total


def better_first(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest positive scores, equal ones by smaller id."""
    order = np.lexsort((ids, -scores))[:k]
    order = order[scores[order] > 0]
    return ids[order], scores[order]


def search_block(block: Postings, words: np.ndarray, repeats: np.ndarray, found: tuple[np.ndarray, np.ndarray], k: int):
    """Add a block's documents to the ``k`` best ``found`` (ids, scores) for one query, best intervals first."""
    starts, ends = np.array([0]), np.array([len(block.docs)])
    values, tops = block.best_in(words, starts, ends)
    while len(starts):
        bounds = values @ repeats
        ids, scores = found
        if len(ids) == k:
            # An interval whose bound only equals the last score still matters if it has smaller ids.
            open_ = (bounds > scores[-1]) | ((bounds == scores[-1]) & (block.docs[starts] <= ids[-1]))
        else:
            open_ = bounds > 0
        starts, ends, values, tops, bounds = (a[open_] for a in (starts, ends, values, tops, bounds))
        order = np.lexsort((starts, -bounds))
        now, later = order[:STEP], order[STEP:]
        small = ends[now] - starts[now] <= LEAF
        split = now[~small]
        # Each large interval is split at the document with the highest impact of any of the query's words.
        middle = tops[split, np.argmax(values[split] * repeats, axis=1)]
        leaves = np.concatenate([starts[now[small]], middle]), np.concatenate([ends[now[small]], middle + 1])
        if len(leaves[0]):
            documents, total = block.scores(words, repeats, *leaves)
            found = better_first(np.concatenate([ids, block.docs[documents]]), np.concatenate([scores, total]), k)
        new_starts, new_ends = np.concatenate([starts[split], middle + 1]), np.concatenate([middle, ends[split]])
        filled = new_starts < new_ends
        new_starts, new_ends = new_starts[filled], new_ends[filled]
        new_values, new_tops = block.best_in(words, new_starts, new_ends)
        starts, ends = np.concatenate([starts[later], new_starts]), np.concatenate([ends[later], new_ends])
        values, tops = np.concatenate([values[later], new_values]), np.concatenate([tops[later], new_tops])
    return found


def search_task(batches: Iterator[pa.RecordBatch], queries, weights: np.ndarray, n_docs: int, total_terms: int, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best documents of a task's rows for each query: ``query, doc_id, score``."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            doc_ids, n_terms, words, counts = (batch.column(i).slice(start, BLOCK) for i in range(4))
            owners = np.repeat(np.arange(len(words)), words.value_lengths().to_numpy(zero_copy_only=False))
            block = Postings.of(
                doc_ids.to_numpy(), n_terms.to_numpy(), words.flatten().to_numpy(), counts.flatten().to_numpy(),
                owners, weights, n_docs, total_terms,
            )
            for i, (query_words, repeats) in enumerate(queries):
                found[i] = search_block(block, query_words, repeats, found[i], k)
    numbers = np.repeat(np.arange(len(found)), [len(ids) for ids, _ in found])
    ids, scores = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]) for i in (0, 1))
    yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(ids), pa.array(scores)], ["query", "doc_id", "score"])


def search_some(docs: DataFrame, queries: list[Row], k: int) -> DataFrame:
    """:func:`rank_documents` for a bounded number of queries."""
    spark = docs.sparkSession
    queries = [q for q in queries if terms(q.text)]
    counted = [Counter(terms(q.text)) for q in queries]
    # 0 stands for no word, so that ids are true and other words are not.
    vocabulary = {word: i for i, word in enumerate(sorted(set().union(*counted)), 1)}
    path = new_workspace(spark, "term_counts")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: count_terms(batches, vocabulary), "doc_id long, n_terms long, terms array<int>, counts array<int>"
    ).write.parquet(path)
    rows = spark.read.parquet(path)
    n_docs, total_terms = rows.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary) + 1, np.int64)
    for word, holders in rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[word] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))
    searched = [
        (np.array([vocabulary[w] for w in c], np.int64), np.array(list(c.values()), np.int64)) for c in counted
    ]
    found = rows.where("doc_id is not null").mapInArrow(
        lambda batches: search_task(batches, searched, weights, n_docs, total_terms, k), "query int, doc_id long, score long"
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    names = spark.createDataFrame([(i, q.item_id) for i, q in enumerate(queries)], "query int, item_id long")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .join(F.broadcast(names), "query")
        .select("item_id", "rank", "doc_id", "score")
    )


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that match the text of each item best.

    A rare word counts more than a common one, further uses of a word in a document count less and less,
    and so does a word in a long document. All whole texts are searched. Documents without any of an
    item's words are not returned, so null and empty texts find and match nothing. Equal scores are ranked
    by smaller ``doc_id``. Repeated items are searched once; different texts with one ``item_id`` are searched
    as one text. Items without an id are left out. Documents without one count in the
    statistics but are not returned. Other columns are ignored; without documents or items the result is empty.
    """
    spark = docs.sparkSession
    texts = items.where("item_id is not null").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(
        F.concat_ws(" ", F.sort_array(F.collect_set("text"))).alias("text")
    )
    path = new_workspace(spark, "queries")
    part = F.floor((F.row_number().over(Window.orderBy("item_id")) - 1) / QUERIES_AT_ONCE)
    texts.withColumn("part", part).write.parquet(path)
    stored = spark.read.parquet(path)
    result = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for row in stored.select("part").distinct().orderBy("part").collect():
        result = result.unionByName(search_some(docs, stored.where(F.col("part") == row.part).collect(), k))
    return result
