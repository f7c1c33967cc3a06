"""Market baskets: which products the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.plans.star_model import SalesStar, star_totals
from retailstar.sources.storage import new_workspace

#: A basket with more products is cut into slices of this many, whose pairs are counted by different tasks.
SLICE = 200


def products_bought_together(star: SalesStar, min_percent: int = 1) -> DataFrame:
    """Pairs of products that at least ``min_percent`` % of customers both bought, with their lift.

    A pair is only as frequent as its rarer product, so products below the limit
    go before any pair is formed. What stays is few: a customer who buys b products
    on average leaves at most ``100 / min_percent * b`` frequent ones, whatever the
    number of customers, which bounds the broadcast table and each basket.
    Distinct (customer, product) pairs are stored once for the three passes over them.
    """
    path = new_workspace(star.fact.sparkSession, "customer_products")
    star_totals(star, "product", ["produto"], ["sk_cliente"]).select("sk_cliente", "produto").write.parquet(path)
    bought = star.fact.sparkSession.read.parquet(path)
    customers = bought.agg(F.count_distinct("sk_cliente")).scalar()
    frequent = (
        bought.groupBy("produto")
        .agg(F.count(F.lit(1)).alias("clientes"))
        .where(F.col("clientes") * 100 >= customers * min_percent)
        .select(F.row_number().over(Window.orderBy("produto")).alias("id"), "produto", "clientes")
    )
    baskets = (
        bought.join(F.broadcast(frequent), "produto").groupBy("sk_cliente").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )
    together = count_pairs(baskets)
    a, b = (frequent.select(*[F.col(c).alias(f"{c}_{side}") for c in frequent.columns]) for side in "ab")
    return (
        together.where(F.col("clientes_ambos") * 100 >= customers * min_percent)
        .join(F.broadcast(a), "id_a")
        .join(F.broadcast(b), "id_b")
        .select(
            "produto_a", "produto_b", "clientes_a", "clientes_b", "clientes_ambos",
            (
                F.col("clientes_ambos").cast("double") * customers / (F.col("clientes_a").cast("double") * F.col("clientes_b"))
            ).alias("lift"),
        )
    )


def count_pairs(baskets: DataFrame, slice_size: int = SLICE) -> DataFrame:
    """How many baskets hold each pair of ids (``id_a`` < ``id_b``, ``clientes_ambos``).

    ``baskets`` has a key ``sk_cliente`` and ascending distinct ``ids``. Pairs of a
    basket within one slice are formed where the basket is. A larger one is cut,
    and each pair of its slices becomes a row of its own that any task can take.
    """
    last = F.floor((F.size("ids") - 1) / slice_size).cast("int")

    def piece(number: str):
        return F.slice("ids", F.col(number) * slice_size + 1, F.lit(slice_size))

    small = baskets.where(F.size("ids") <= slice_size).select(F.col("ids").alias("left"), F.col("ids").alias("right"))
    large = (
        baskets.where(F.size("ids") > slice_size)
        .select("sk_cliente", "ids", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("i"))
        .select("sk_cliente", "ids", "i", F.explode(F.sequence("i", "last")).alias("j"))
        .select("sk_cliente", "i", "j", piece("i").alias("left"), piece("j").alias("right"))
        .repartition("sk_cliente", "i", "j")
        .select("left", "right")
    )
    return (
        small.unionByName(large)
        .select(F.explode("left").alias("id_a"), "right")
        .select("id_a", F.explode("right").alias("id_b"))
        .where(F.col("id_a") < F.col("id_b"))
        .groupBy("id_a", "id_b")
        .agg(F.count(F.lit(1)).alias("clientes_ambos"))
    )
