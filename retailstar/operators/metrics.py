"""Generic star-schema metrics: totals through a dimension, top-k, share and growth.

Totals through a dimension pre-aggregate the fact by the dimension key first:
every task combines its lines per key before the shuffle, so only one partial
row per key and task moves, whatever the skew of a product or customer. The
small per-key result then joins the dimension (an inner join, so a line whose
key is shared by two dimension rows counts under both, and a line with a NULL
key drops out) and is re-aggregated by the dimension attributes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.functions.numeric import percent

MONEY = "decimal(20,2)"

#: Sums kept per customer and day or month; coarser periods add them up.
MONTH_SUMS = ["n", "receita", "receita_n", "lucro", "quantidade", "margem", "margem_n"]

# Partial totals kept per key; each merges again by summing.
_PARTIALS = {
    "receita_total": lambda: F.sum("receita"),
    "lucro_total": lambda: F.sum("lucro"),
    "linhas": lambda: F.count(F.lit(1)),
    "receita_n": lambda: F.count("receita"),
    "lucro_n": lambda: F.count("lucro"),
    "linhas_prejuizo": lambda: F.count_if(F.col("lucro") < 0),
}


def partial_totals(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sums and counts of the fact per key tuple (unused ones are pruned by the optimizer)."""
    return fact.groupBy(*keys).agg(*[make().alias(name) for name, make in _PARTIALS.items()])


def merge_totals(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Re-aggregate partial totals by coarser keys; money stays decimal(20,2)."""
    aggs = []
    for name in _PARTIALS:
        total = F.sum(name)
        if name in ("receita_total", "lucro_total"):
            total = total.cast(MONEY)
        else:
            total = total.cast("bigint")
        aggs.append(total.alias(name))
    return partials.groupBy(*keys).agg(*aggs)


def totals_through(
    fact: DataFrame,
    key: str,
    dimension: DataFrame,
    by_dimension: Sequence[str],
    by_fact: Sequence[str] = (),
    fact_keys: Sequence[str] = (),
) -> DataFrame:
    """Fact totals grouped by dimension attributes, as an inner star join would give.

    ``by_fact`` are fact columns kept in the result; ``fact_keys`` are extra fact
    columns used for the pre-aggregation grain (for a second dimension join).
    """
    grain = [key, *fact_keys, *by_fact]
    part = partial_totals(fact.where(F.col(key).isNotNull()), grain)
    joined = part.join(dimension.select(key, *by_dimension), key, "inner")
    return merge_totals(joined, [*by_dimension, *fact_keys, *by_fact])


def top_k(df: DataFrame, value: str, key: str, k: int = 10) -> DataFrame:
    """The k rows with the highest ``value``, NULL last, ties by ``key`` ascending."""
    return df.orderBy(F.col(value).desc_nulls_last(), F.col(key).asc()).limit(k)


def top_k_per_group(df: DataFrame, group: str, value: str, key: str, k: int, rank_name: str) -> DataFrame:
    """The k best rows within each group by ``value`` (NULL last), ties by ``key``."""
    w = Window.partitionBy(group).orderBy(F.col(value).desc_nulls_last(), F.col(key).asc())
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def margin(lucro_total: Column, receita_total: Column) -> Column:
    """Margin percentage of totals, exact, rounded half away from zero; decimal(27,2)."""
    return percent(lucro_total, receita_total, places=2, precision=27)


def growth(current: Column, previous: Column) -> Column:
    """Growth percentage from ``previous`` to ``current``; NULL for a NULL or zero base."""
    return percent(current - previous, previous, places=2, precision=28)


def with_previous(df: DataFrame, value: str, order: Sequence[str], partition: Sequence[str] = (), name: str = "anterior") -> DataFrame:
    """Add the previous row's ``value`` in ``order`` (within ``partition``)."""
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(name, F.lag(value).over(w))


def rollup_lines(
    lines: DataFrame,
    attrs: dict[str, Column],
    by: Sequence[str],
    by_line: dict[str, Column] | None = None,
    key=None,
    where: Column | None = None,
) -> DataFrame:
    """Totals of clean lines by dimension attributes, as an inner join of fact and dimension gives them.

    ``attrs`` are the dimension's attributes as line expressions; the dimension
    is their distinct tuples. When ``key`` is None the key is injective (one
    dimension row per line), so lines group by the requested attributes
    directly. Otherwise ``key(*attrs)`` is the surrogate key, which two tuples
    can share: per-tuple partial totals are merged per key and every tuple
    holding that key receives them, exactly as the keyed inner join would.
    Everything after the first, map-side-combined aggregate is dimension-sized.
    """
    by_line = by_line or {}
    line_names = list(by_line)
    names = list(attrs) if key is not None else list(by)
    exprs = attrs if key is not None else {n: attrs[n] for n in by}
    base = lines.where(where) if where is not None else lines
    sel = base.select(*[c.alias(n) for n, c in exprs.items()], *[c.alias(n) for n, c in by_line.items()], "receita", "lucro")
    part = partial_totals(sel, [*names, *line_names])
    if key is None:
        return merge_totals(part, [*by, *line_names])
    # Every tuple holding a key, attached to each of the key's rows by a window
    # over the key: partitions hold the few tuples that share a key, and the
    # plan stays one lineage over one read of the lines.
    keyed = part.withColumn("_k", key(*[F.col(n) for n in names]))
    tuples = keyed.withColumn("_rows", F.collect_set(F.struct(*names)).over(Window.partitionBy("_k")))
    measures = list(_PARTIALS)
    per_key = tuples.groupBy("_k", *line_names).agg(
        *[F.sum(m).alias(m) for m in measures], F.first("_rows").alias("_rows")
    )
    spread_rows = per_key.select(*line_names, *measures, F.explode("_rows").alias("_t")).select("_t.*", *line_names, *measures)
    return merge_totals(spread_rows, [*by, *line_names])
