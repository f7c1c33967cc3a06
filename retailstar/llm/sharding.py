"""Cut documents into shards along a Hilbert curve through their metadata.

Neighbours on the curve are alike in every dimension, so a shard covers a small box
of the metadata space and a reader that filters on any dimension skips most files.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm.ordering import running_totals

BITS = 5


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on the Hilbert curve of each row of ``cells`` (n points, d dimensions).

    From the highest bit down, a point's orthant decides how the curve turns inside it:
    either the low bits of the first axis are flipped, or they are swapped with those of
    another axis. The turned coordinates, read as one Gray code, give the index.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            inside = (axis >> bit) & 1 == 1
            swap = np.where(inside, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(inside, low, swap)
            axis ^= swap
    gray = np.zeros(x.shape[1], dtype=np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            gray = gray << 1 | (axis >> bit) & 1
    shift = 1
    while shift < bits * len(x):
        gray ^= gray >> shift
        shift *= 2
    return gray


def cell_starts(docs: DataFrame, dimension: str, cells: int) -> list:
    """The smallest value of each of at most ``cells`` ranges that hold about equally many rows.

    Values are counted first, so a frequent one is a single row; only the ``cells`` bounds
    come to the driver. Nulls are left out.
    """
    counts = docs.where(F.col(dimension).isNotNull()).groupBy(F.col(dimension).alias("value")).agg(F.count("*").alias("n"))
    placed = running_totals(counts, [F.col("value")], start="n")
    total = counts.agg(F.sum("n").alias("total"))
    cell = F.floor(F.col("start") * cells / F.col("total"))
    rows = placed.join(F.broadcast(total)).groupBy(cell.alias("cell")).agg(F.min("value").alias("value")).collect()
    return sorted(r["value"] for r in rows)


def curve_column(docs: DataFrame, dimensions: list[str], bits: int = BITS) -> Column:
    """The Hilbert index of each row over ``dimensions``, each quantised to ``2**bits`` ranges; null counts as lowest."""
    starts = [cell_starts(docs, d, 2**bits - 1) for d in dimensions]
    cells = [
        sum((F.when(F.col(d) >= F.lit(v), 1).otherwise(0) for v in values), F.lit(0)).cast("int")
        for d, values in zip(dimensions, starts, strict=True)
    ]

    @F.pandas_udf("long")
    def index(points: pd.DataFrame) -> pd.Series:
        return pd.Series(hilbert_index(points.to_numpy(), bits))

    return index(F.struct(*[c.alias(f"c{i}") for i, c in enumerate(cells)]))


def placed(rows: DataFrame, rank: Column, total: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` by rank: runs of the order that differ by at most one row."""
    shard = F.floor(rank * shards / F.col("_total"))
    first = F.ceil(F.col("shard") * F.col("_total") / shards)
    with_shard = rows.join(F.broadcast(total)).withColumn("shard", shard.cast("int"))
    return with_shard.withColumn("slot", (rank - first).cast("long")).drop("_total")


def document_metadata(docs: DataFrame) -> DataFrame:
    """Id, source, language, stored size and checksum of each document; a null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    size = (F.octet_length(text) + 16).cast("long").alias("size")
    return docs.select("doc_id", "source", "lang", size, F.crc32(text.cast("binary")).alias("text_crc32"))


def shard_manifest(docs: DataFrame, shards: int, dimensions: tuple[str, ...] = ("lang", "source", "size")) -> DataFrame:
    """One row per document: its metadata, shard and ``slot``, counted from 0 in each shard.

    Rows are ordered by curve index, then id, and cut into equal runs (``law`` is ``rows``), so
    each has a place even if all metadata agree. Repeated rows stand next to each other. Texts
    are not moved. An empty table gives an empty manifest.
    """
    metadata = document_metadata(docs)
    on_curve = metadata.select("*", curve_column(metadata, list(dimensions)).alias("_curve"), F.lit(1).alias("_one"))
    ranked = running_totals(on_curve, [F.col("_curve"), F.col("doc_id"), F.col("text_crc32")], _rank="_one")
    total = docs.agg(F.count("*").alias("_total"))
    return placed(ranked, F.col("_rank"), total, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "lang", "source"
    )


def sharded_documents(docs: DataFrame, shards: int, dimensions: tuple[str, ...] = ("lang", "source", "size")) -> DataFrame:
    """The documents with ``shard`` and ``slot``, one partition per shard, in slot order.

    Written as they are, they give one file per shard. Rows with the same id, such as repeats of
    a mix, take neighbouring slots. Input columns named ``shard`` or ``slot`` are replaced.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")]
    metadata = document_metadata(docs).groupBy("doc_id").agg(*[F.min(d).alias(d) for d in dimensions], F.count("*").alias("_rows"))
    on_curve = metadata.select("doc_id", "_rows", curve_column(metadata, list(dimensions)).alias("_curve"))
    known_id = F.coalesce(F.col("doc_id"), F.lit(-1)).alias("_id"), F.col("doc_id").isNull().alias("_none")
    starts = running_totals(on_curve, [F.col("_curve"), F.col("doc_id")], _start="_rows").select(*known_id, "_start")
    # The join and the count of copies need the same partitions, so texts are exchanged once for both.
    # Each row travels as one value, so its columns can have any names.
    joined = docs.select(F.struct(*columns).alias("document"), *known_id).join(starts, ["_id", "_none"])
    copy = F.row_number().over(Window.partitionBy("_id", "_none").orderBy("_start")) - 1
    total = docs.agg(F.count("*").alias("_total"))
    numbered = joined.withColumn("_rank", F.col("_start") + copy)
    spread = placed(numbered, F.col("_rank"), total, shards).select("document.*", "shard", "slot")
    return spread.repartitionById(shards, "shard").sortWithinPartitions("slot")
