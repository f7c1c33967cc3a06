"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.sources.storage import shared_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node but the roots; a root is the smallest node of its component.

    ``links`` has two columns of node ids. In turn, the larger and the smaller neighbours of each
    node are linked to its smallest one, until every component is a star. The number of
    turns grows with the logarithm of the graph's size. Each turn is written to the shared
    checkpoint folder; only row counts and checksums reach the driver.
    """
    shared_root(links.sparkSession)
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node <> root").distinct().checkpoint()
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root")), F.sum(F.xxhash64("root", "node").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return pairs
        before = state
        both = pairs.select("node", F.col("root").alias("other")).union(pairs.select(F.col("root").alias("node"), F.col("node").alias("other")))
        lowest = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("low"))
        up = both.where("other > node").join(lowest, "node").select(F.col("other").alias("node"), F.col("low").alias("root")).distinct()
        lowest = up.groupBy("node").agg(F.min("root").alias("low"))
        down = up.join(lowest, "node").select(F.explode(F.array("node", "root")).alias("node"), F.col("low").alias("root"))
        pairs = down.where("node <> root").distinct().checkpoint()
