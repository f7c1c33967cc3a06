"""Exact copies of texts: one document of each group stays, however large the group.

A text that a large part of the corpus shares would send that part to one task. Misra-Gries counters,
kept by every task over its own rows, find all such texts in one pass. What stays of each of them
is a small table that goes to every task, so their copies are settled where they are. All other texts
have few copies each and meet in an ordinary shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm.small_tables import without_ids
from retailstar.sources.storage import new_workspace, shared_root

#: Counters of each task, and so the most texts that can count as frequent.
COUNTERS = 10_000


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with every run of white space as one space; a null text is empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \x09-\x0D]+", " "), 256))


def count_frequent(batches: Iterator[pa.RecordBatch], counters: int = COUNTERS) -> Iterator[pa.RecordBatch]:
    """Misra-Gries counts of a task's digests.

    When more than ``counters`` are held, all go down by the size of the first one too many, and those at
    zero go. A count is never too high, and too low by at most ``rows / counters``.
    """
    held: dict[bytes, int] = {}
    for batch in batches:
        for entry in batch.column(0).value_counts().to_pylist():
            held[entry["values"]] = held.get(entry["values"], 0) + entry["counts"]
        if len(held) > counters:
            surplus = sorted(held.values(), reverse=True)[counters]
            held = {digest: count - surplus for digest, count in held.items() if count > surplus}
    yield pa.RecordBatch.from_pydict({"digest": pa.array(held.keys(), pa.binary()), "seen": pa.array(held.values(), pa.int64())})


def frequent_texts(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """``digest, keep_id, group_size`` of at most ``counters`` texts: all with ``2 / counters`` of the rows or more, and some others.

    The counters only propose texts; their size and smallest id are then taken from all rows.
    """
    rows = digests.count()
    seen = digests.select("digest").mapInArrow(lambda batches: count_frequent(batches, counters), "digest binary, seen long")
    proposed = seen.groupBy("digest").agg(F.sum("seen").alias("seen")).where(F.col("seen") * counters >= max(rows, 1))
    return (
        digests.join(F.broadcast(proposed.select("digest")), "digest")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )


def mark_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts are equal if they differ only in the length and kind of their white space; null texts are
    empty ones. The smallest ``doc_id`` of equal texts stays. Rows that repeat an id with an equal text
    are one document: all are kept or none. A row without an id stays only if no row with its text has
    one. Other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    shared_root(spark)
    path = new_workspace(spark, "digests")
    docs.select("doc_id", text_digest(F.col("text")).alias("digest")).write.parquet(path)
    digests = spark.read.parquet(path)
    frequent = F.broadcast(frequent_texts(digests, counters).checkpoint())
    group = Window.partitionBy("digest")
    others = digests.join(frequent, "digest", "left_anti").select(
        "digest", "doc_id", F.min("doc_id").over(group).alias("keep_id"), F.count("*").over(group).alias("group_size")
    )
    return (
        digests.join(frequent, "digest")
        .select(*others.columns)
        .unionByName(others)
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of equal texts (see :func:`mark_copies`), all columns kept."""
    return without_ids(docs, mark_copies(docs).where("not kept").select("doc_id"))
