"""Render logged chats for training, each once and at its full length.

A chat service often logs a conversation again after every turn, so most logged
rows are the beginnings of longer ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn with its place in the conversation and hashes of all turns so far.

    Two 64-bit hashes of each turn, its place included, are combined by exclusive or from the
    first turn on, so equal beginnings have equal hashes, whatever follows. A repeated
    log row (same conversation, turn, role and text) counts once. Texts stay behind.
    """
    content = [F.coalesce(F.col("role"), F.lit("")), F.coalesce(F.col("text"), F.lit(""))]
    digest = F.struct(F.xxhash64(*content).alias("a"), F.xxhash64(F.lit("b"), *content).alias("b"))
    logged = turns.select("conv_id", "turn", digest.alias("turn_hash")).distinct()
    so_far = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "turn_hash")
    placed = logged.withColumn("place", F.row_number().over(so_far))
    running = [
        F.bit_xor(F.xxhash64("place", f"turn_hash.{x}")).over(so_far.rowsBetween(Window.unboundedPreceding, 0)).alias(f"hash_{x}")
        for x in "ab"
    ]
    length = F.count("*").over(Window.partitionBy("conv_id")).alias("n_turns")
    return placed.select("conv_id", "place", *running, length)


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, n_copies`` of the conversations that no longer one begins with.

    Of equal conversations the smallest id stays. A frequent beginning or conversation is
    reduced to one row per task before rows are exchanged.
    """
    key = ["place", "hash_a", "hash_b"]
    prefixes = turn_prefixes(turns)
    whole = prefixes.where("place = n_turns").groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    continued = prefixes.where("place < n_turns").select(*key).distinct()
    return whole.join(continued, key, "left_anti").select("conv_id", F.col("place").alias("n_turns"), "n_copies")


def format_chats(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, n_copies, text``: each maximal conversation rendered in turn order.

    A turn reads ``<|im_start|>role``, a line break, its text and ``<|im_end|>``. A turn with a
    null text is rendered empty, a null role as ``user``. Rows without ``conv_id`` belong to no
    conversation and are left out. Turns with the same number keep a fixed order. An empty log
    gives no chats. Other columns are ignored.
    """
    turns = turns.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", "role", "text")
    kept = maximal_conversations(turns)
    said = F.concat(
        F.lit(TURN_START), F.coalesce("role", F.lit("user")), F.lit("\n"), F.coalesce("text", F.lit("")), F.lit(TURN_END)
    )
    rendered = (
        turns.join(kept, "conv_id")
        .select("conv_id", "n_turns", "n_copies", "turn", said.alias("said"))
        .groupBy("conv_id", "n_turns", "n_copies")
        .agg(F.array_sort(F.collect_set(F.struct("turn", "said"))).alias("turns"))
    )
    return rendered.select("conv_id", "n_turns", "n_copies", F.array_join("turns.said", "\n").alias("text"))
