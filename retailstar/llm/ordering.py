"""Distributed positions: running totals over a global sort order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.sources.storage import shared_root


def running_totals(df: DataFrame, order: list[Column], **totals: str) -> DataFrame:
    """Add, for each ``new_name="column"``, the sum of the column over all earlier rows.

    Rows are range-partitioned and sorted by ``order``, which has to tell any two
    rows apart unless they are interchangeable. The sorted rows go to the shared
    checkpoint folder once, so every later step sees the same partitions. Each
    partition then needs only the total of those before it: a table with one row
    per partition, which is safe to broadcast. An empty input gives an empty result.
    """
    shared_root(df.sparkSession)
    placed = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    parts = placed.groupBy("_part").agg(*[F.sum(c).alias(f"_{name}") for name, c in totals.items()])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_part", *[F.coalesce(F.sum(f"_{n}").over(before), F.lit(0)).alias(f"_{n}") for n in totals])
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return placed.join(F.broadcast(offsets), "_part").select(
        *df.columns,
        *[(F.col(f"_{n}") + F.coalesce(F.sum(c).over(inside), F.lit(0))).alias(n) for n, c in totals.items()],
    )
