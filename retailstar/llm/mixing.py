"""Mix document sources to target weights, cut at each source's word budget."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm.ordering import running_totals

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: list[float], share: float, max_epochs: int) -> DataFrame:
    """The word target of each source, from rows ``(source, source_size)``.

    Sources take ``weights`` in code-point order, null last, over and over. Together they
    get ``share`` times all words. No target passes ``max_epochs`` times its source's
    size; what a full source leaves goes to the others by weight. Sorted by the level at
    which a source fills up, the full ones come first, so running sums give the common
    level of the rest without a loop. Adds ``rank``, ``source_start`` (words of the
    sources before it) and ``target``.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    earlier = by_name.rowsBetween(Window.unboundedPreceding, -1)
    place = F.row_number().over(by_name) - 1
    ranked = sources.select(
        "source",
        F.col("source_size").cast("long").alias("source_size"),
        place.alias("rank"),
        F.get(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights)).alias("weight"),
        F.coalesce(F.sum("source_size").over(earlier), F.lit(0)).alias("source_start"),
        (F.col("source_size") * F.lit(float(max_epochs))).alias("cap"),
    )
    every = Window.partitionBy()
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "rank")
    fuller = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.lit(float(share)) * F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(fuller), F.lit(0.0))) / F.sum(
        "weight"
    ).over(filling.rowsBetween(0, Window.unboundedFollowing))
    leveled = ranked.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") < F.col("cap"))
    common = F.min(F.when(F.col("open"), F.struct(F.col("cap") / F.col("weight"), "rank", "level"))).over(every)["level"]
    return leveled.withColumn("common", common).select(
        "source",
        "rank",
        "source_size",
        "source_start",
        F.least("cap", F.coalesce(F.col("common") * F.col("weight"), F.col("cap"))).alias("target"),
    )


def mix_sources(
    docs: DataFrame, weights: list[float], share: float = 1.0, max_epochs: int = 2, seed: int = 17
) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target, copies``.

    Documents of a source stand in a random but repeatable order (a hash of ``doc_id`` and
    ``seed``). A source is taken whole as often as its target allows; the rest of the target
    is filled from the front of that order, cut between two documents where the sum comes
    nearest. One global sort by source and hash spreads a large source over many
    partitions. Size is the number of words; a null text has none and is taken as often as
    its source is taken whole. Only these columns are moved, never the texts. Repeated rows
    count each for itself. An empty table gives an empty mix.
    """
    sized = docs.select(
        "doc_id",
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("key"),
    )
    placed = running_totals(sized, [F.col("source").asc_nulls_last(), F.col("key"), F.col("doc_id"), F.col("size")], start="size")
    targets = source_targets(placed.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_epochs)
    joined = placed.alias("d").join(targets.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    left = F.col("target") - F.col("whole") * F.col("source_size")
    first = F.col("start") - F.col("source_start") + F.col("size") / 2 < left
    return joined.withColumn("whole", whole).select(
        "doc_id",
        "d.source",
        "size",
        "source_size",
        "target",
        (F.col("whole") + F.when(first, 1).otherwise(0)).cast("int").alias("copies"),
    )


def taken_words(docs: DataFrame, weights: list[float], share: float, max_epochs: int) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes, repeats counted."""
    mixed = mix_sources(docs, weights, share, max_epochs)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def mixed_documents(docs: DataFrame, weights: list[float], share: float = 1.0, max_epochs: int = 2) -> DataFrame:
    """The documents of the mix with all their columns, each row as often as the mix takes it."""
    taken = mix_sources(docs, weights, share, max_epochs).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies"))
    # Each row travels as one value, so its columns can have any names.
    rows = docs.select(F.struct("*").alias("document"))
    repeated = rows.join(taken.where("_copies > 0"), F.col("document.doc_id").eqNullSafe(F.col("_id")))
    return repeated.select("document", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("document.*")
