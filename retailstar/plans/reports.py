"""Business reports over the sales star: products, customers, places and time.

Each report takes a :class:`~retailstar.plans.star_model.SalesStar` and returns a
lazy DataFrame. Reports group through a dimension with
:func:`~retailstar.plans.star_model.star_totals`, so lines are combined per
dimension attribute set (or per key) on the map side before anything joins or
shuffles at line volume.
Windows without a partition run only on monthly aggregates, whose size is
bounded by the number of calendar months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.functions.numeric import mean_rounded, percent
from retailstar.operators.metrics import (
    MONEY,
    growth,
    margin,
    top_k,
    top_k_per_group,
    with_previous,
)
from retailstar.functions.keys import surrogate_key
from retailstar.functions.text import trim_spaces
from retailstar.plans.star_model import SalesStar, star_totals

# Products -------------------------------------------------------------------


def _by_product_name(star: SalesStar) -> DataFrame:
    return star_totals(star, "product", ["produto"])


def top_products_revenue(star: SalesStar, k: int = 10) -> DataFrame:
    """The k product names with the highest revenue; all variants of a name pool."""
    return top_k(_by_product_name(star), "receita_total", "produto", k).select("produto", "receita_total")


def top_products_profit(star: SalesStar, k: int = 10) -> DataFrame:
    """The k product names with the highest profit."""
    return top_k(_by_product_name(star), "lucro_total", "produto", k).select("produto", "lucro_total")


def top_products_margin(star: SalesStar, k: int = 10) -> DataFrame:
    """The k product names with the highest margin among names with positive revenue."""
    named = _by_product_name(star).where(F.col("receita_total") > 0)
    with_margin = named.select(
        "produto", "receita_total", "lucro_total", margin(F.col("lucro_total"), F.col("receita_total")).alias("margem_percentual")
    )
    return top_k(with_margin, "margem_percentual", "produto", k)


def revenue_by_category(star: SalesStar) -> DataFrame:
    """Revenue per category, highest first."""
    t = star_totals(star, "product", ["categoria"])
    return t.select("categoria", F.col("receita_total").alias("faturamento")).orderBy(F.col("faturamento").desc(), "categoria")


def revenue_by_brand(star: SalesStar) -> DataFrame:
    """Revenue per brand, highest first."""
    t = star_totals(star, "product", ["marca"])
    return t.select("marca", F.col("receita_total").alias("faturamento")).orderBy(F.col("faturamento").desc(), "marca")


def top_products_by_category(star: SalesStar, k: int = 3) -> DataFrame:
    """The k highest-revenue product names within each category, ranked 1..k."""
    t = star_totals(star, "product", ["categoria", "produto"])
    ranked = top_k_per_group(t, "categoria", "receita_total", "produto", k, "posicao")
    return ranked.select("categoria", F.col("posicao").cast("int"), "produto", "receita_total").orderBy("categoria", "posicao")


def loss_making_products(star: SalesStar) -> DataFrame:
    """Product names with negative total profit, with loss-making and all line counts."""
    t = _by_product_name(star)
    return (
        t.where(F.col("lucro_total") < 0)
        .select("produto", "lucro_total", "linhas_prejuizo", "linhas")
        .orderBy(F.col("lucro_total").asc(), "produto")
    )


def brand_share_by_category(star: SalesStar) -> DataFrame:
    """Each brand's revenue in each category and its percentage of the category."""
    t = star_totals(star, "product", ["categoria", "marca"])
    category_total = F.sum("receita_total").over(Window.partitionBy("categoria"))
    return (
        t.select("categoria", "marca", F.col("receita_total").alias("faturamento"), category_total.alias("_c"))
        .select("categoria", "marca", "faturamento", percent(F.col("faturamento"), F.col("_c")).alias("participacao_percentual"))
        .orderBy("categoria", F.col("faturamento").desc(), "marca")
    )


def product_key_variants(star: SalesStar) -> DataFrame:
    """Product names held by two or more product rows, with the categories and brands they span."""
    return (
        star.dim_product.groupBy("produto")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.count_distinct("categoria").alias("categorias"),
            F.count_distinct("marca").alias("marcas"),
        )
        .where(F.col("variants") > 1)
        .orderBy(F.col("variants").desc(), "produto")
    )


# Customers ------------------------------------------------------------------


def _by_customer(star: SalesStar) -> DataFrame:
    return star_totals(star, "customer", ["nome_completo"])


def top_customers(star: SalesStar, k: int = 10) -> DataFrame:
    """The k customers with the highest revenue."""
    return top_k(_by_customer(star), "receita_total", "nome_completo", k).select("nome_completo", "receita_total")


def customer_share(star: SalesStar) -> DataFrame:
    """Each customer's revenue and its share of the revenue of all fact lines.

    The total is a scalar subquery over the whole fact, lines without a customer
    included, so the shares may sum to less than 100.
    """
    total = star.fact.agg(F.sum("receita").cast(MONEY)).scalar()
    t = _by_customer(star).withColumn("_t", total)
    return t.select(
        "nome_completo",
        F.col("receita_total").alias("receita_cliente"),
        percent(F.col("receita_total"), F.col("_t")).alias("participacao_percentual"),
    ).orderBy(F.col("receita_cliente").desc(), "nome_completo")


def repeat_customers(star: SalesStar) -> DataFrame:
    """Customers who bought on more than one distinct day."""
    per_day = star_totals(star, "customer", ["nome_completo"], ["data_id"])
    t = per_day.groupBy("nome_completo").agg(
        F.count(F.lit(1)).cast("bigint").alias("dias_compra"), F.sum("receita_total").cast(MONEY).alias("receita_total")
    )
    return t.where(F.col("dias_compra") > 1).orderBy(F.col("dias_compra").desc(), "nome_completo")


def average_ticket(star: SalesStar) -> DataFrame:
    """Each customer's revenue, line count and revenue per line."""
    t = _by_customer(star)
    return t.select(
        "nome_completo",
        "receita_total",
        F.col("linhas").alias("quantidade_compras"),
        mean_rounded(F.col("receita_total"), F.col("linhas"), places=2, precision=21).alias("ticket_medio"),
    ).orderBy(F.col("ticket_medio").desc(), "nome_completo")


def customer_product_totals(star: SalesStar) -> DataFrame:
    """Revenue and line count per customer and product key.

    Over clean lines, lines combine per (customer name, product attributes) first
    and the two MD5 keys are computed once per group, not once per line.
    """
    if star.has_clean_lines:
        named = star.clean.where(F.col("nome_completo").isNotNull())
        part = named.groupBy(
            trim_spaces("nome_completo").alias("_c"),
            trim_spaces("produto").alias("_p"),
            trim_spaces(F.coalesce("categoria", F.lit(""))).alias("_g"),
            trim_spaces(F.coalesce("marca", F.lit(""))).alias("_m"),
        ).agg(F.sum("receita").alias("_r"), F.count(F.lit(1)).alias("_n"))
        keyed = part.select(
            F.md5("_c").alias("sk_cliente"), surrogate_key("_p", "_g", "_m").alias("sk_produto"), "_r", "_n"
        )
        return keyed.groupBy("sk_cliente", "sk_produto").agg(
            F.sum("_r").cast(MONEY).alias("produto_receita"), F.sum("_n").cast("bigint").alias("produto_compras")
        )
    return (
        star.fact.where(F.col("sk_cliente").isNotNull())
        .groupBy("sk_cliente", "sk_produto")
        .agg(F.sum("receita").alias("produto_receita"), F.count(F.lit(1)).alias("produto_compras"))
    )


# Places ---------------------------------------------------------------------


def revenue_by_country(star: SalesStar) -> DataFrame:
    """Revenue per country; a country seen with two continents pools both."""
    t = star_totals(star, "location", ["pais"])
    return t.select("pais", F.col("receita_total").alias("faturamento")).orderBy(F.col("faturamento").desc(), "pais")


def profit_by_continent(star: SalesStar) -> DataFrame:
    """Profit per continent."""
    t = star_totals(star, "location", ["continente"])
    return t.select("continente", "lucro_total").orderBy(F.col("lucro_total").desc(), "continente")


def margin_by_country(star: SalesStar) -> DataFrame:
    """Revenue, profit and margin per country with positive revenue."""
    t = star_totals(star, "location", ["pais"]).where(F.col("receita_total") > 0)
    return t.select(
        "pais", "receita_total", "lucro_total", margin(F.col("lucro_total"), F.col("receita_total")).alias("margem_percentual")
    ).orderBy(F.col("margem_percentual").desc_nulls_last(), "pais")


# Time -----------------------------------------------------------------------


def _monthly(star: SalesStar) -> DataFrame:
    return star_totals(star, "calendar", ["ano", "mes", "nome_mes"])


def monthly_trend(star: SalesStar) -> DataFrame:
    """Revenue and profit per calendar month with sales, in time order."""
    return _monthly(star).select("ano", "mes", "nome_mes", "receita_total", "lucro_total").orderBy("ano", "mes")


def seasonality(star: SalesStar) -> DataFrame:
    """Revenue and mean line revenue per month of the year, years pooled."""
    t = star_totals(star, "calendar", ["mes", "nome_mes"])
    return t.select(
        "mes",
        "nome_mes",
        "receita_total",
        mean_rounded(F.col("receita_total"), F.col("receita_n"), places=6, precision=14).alias("receita_media"),
    ).orderBy("mes")


def month_over_month(star: SalesStar) -> DataFrame:
    """Monthly revenue with the previous month that has sales and the growth from it."""
    m = _monthly(star).select("ano", "mes", "nome_mes", "receita_total")
    m = with_previous(m, "receita_total", ["ano", "mes"], name="receita_mes_anterior")
    return m.select(
        "ano", "mes", "nome_mes", "receita_total", "receita_mes_anterior",
        growth(F.col("receita_total"), F.col("receita_mes_anterior")).alias("crescimento_mom_percentual"),
    ).orderBy("ano", "mes")


def quarterly_revenue(star: SalesStar) -> DataFrame:
    """Revenue, profit and line count per calendar quarter."""
    t = star_totals(star, "calendar", ["ano", "trimestre"])
    return t.select("ano", "trimestre", "receita_total", "lucro_total", "linhas").orderBy("ano", "trimestre")


def year_over_year(star: SalesStar) -> DataFrame:
    """Monthly revenue against the same month a year earlier."""
    m = _monthly(star).select("ano", "mes", "receita_total")
    earlier = m.select((F.col("ano") + 1).alias("ano"), "mes", F.col("receita_total").alias("receita_ano_anterior"))
    j = m.join(earlier, ["ano", "mes"], "left")
    return j.select(
        "ano", "mes", "receita_total", "receita_ano_anterior",
        growth(F.col("receita_total"), F.col("receita_ano_anterior")).alias("crescimento_yoy_percentual"),
    ).orderBy("ano", "mes")


def _category_month(star: SalesStar) -> DataFrame:
    return star_totals(star, "product", ["categoria"], ["ano", "mes"])


def revenue_by_category_month(star: SalesStar) -> DataFrame:
    """Revenue and profit per category and calendar month."""
    return _category_month(star).select("categoria", "ano", "mes", "receita_total", "lucro_total").orderBy("categoria", "ano", "mes")


def category_month_over_month(star: SalesStar) -> DataFrame:
    """Per category, monthly revenue against the category's previous month with sales."""
    t = _category_month(star).select("categoria", "ano", "mes", "receita_total")
    t = with_previous(t, "receita_total", ["ano", "mes"], partition=["categoria"], name="receita_mes_anterior")
    return t.select(
        "categoria", "ano", "mes", "receita_total", "receita_mes_anterior",
        growth(F.col("receita_total"), F.col("receita_mes_anterior")).alias("crescimento_mom_percentual"),
    ).orderBy("categoria", "ano", "mes")


def profit_by_country_month(star: SalesStar) -> DataFrame:
    """Profit and revenue per country and calendar month."""
    t = star_totals(star, "location", ["pais"], ["ano", "mes"])
    return t.select("pais", "ano", "mes", "receita_total", "lucro_total").orderBy("pais", "ano", "mes")


def new_customers_by_month(star: SalesStar) -> DataFrame:
    """Customers making their first purchase in each month, and their spend in it.

    Per customer the months with lines are few (bounded by the calendar), so the
    window that finds the first one is small even for the busiest customer.
    """
    per_month = star_totals(star, "customer", ["nome_completo"], ["ano", "mes"])
    first = Window.partitionBy("nome_completo").orderBy("ano", "mes")
    firsts = per_month.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1)
    return (
        firsts.groupBy("ano", "mes")
        .agg(F.count(F.lit(1)).alias("novos_clientes"), F.sum("receita_total").cast(MONEY).alias("receita_primeiro_mes"))
        .orderBy("ano", "mes")
    )


def cohort_retention(star: SalesStar) -> DataFrame:
    """Customers by month of their first purchase: how many buy again in each later month, and their revenue.

    Lines combine per customer and month first, so the window that finds a
    customer's first month is bounded by the calendar, and the one over a cohort
    by its months. Everybody buys in month 0, which therefore gives the cohort's size.
    """
    month = F.col("ano") * 12 + F.col("mes")
    per_month = star_totals(star, "customer", ["nome_completo"], ["ano", "mes"]).withColumn("_mes", month)
    first = F.min("_mes").over(Window.partitionBy("nome_completo"))
    active = (
        per_month.select(first.alias("_coorte"), (F.col("_mes") - first).cast("int").alias("meses"), "receita_total")
        .groupBy("_coorte", "meses")
        .agg(F.count(F.lit(1)).alias("clientes_ativos"), F.sum("receita_total").cast(MONEY).alias("receita_total"))
    )
    size = F.first("clientes_ativos").over(Window.partitionBy("_coorte").orderBy("meses"))
    zero_based = F.col("_coorte") - 1
    return active.withColumn("clientes_coorte", size).select(
        F.make_date(F.floor(zero_based / 12).cast("int"), (zero_based % 12 + 1).cast("int"), F.lit(1)).alias("coorte"),
        "meses",
        "clientes_coorte",
        "clientes_ativos",
        percent(F.col("clientes_ativos"), F.col("clientes_coorte"), precision=5, scale=0).alias("retencao_percentual"),
        "receita_total",
    ).orderBy("coorte", "meses")


def profit_bridge(star: SalesStar) -> DataFrame:
    """Why each category's profit differs from the year before: volume, prices, costs, new and discontinued products.

    Lines combine per product and year first. Each of these rows then counts twice, as
    the later year of its own and as the earlier one of the next, so both years of a product
    meet in one grouping instead of a join. The five effects add up to the change in profit.
    """
    lines = star.clean.where(F.col("receita").isNotNull() & F.col("lucro").isNotNull())
    per_year = lines.groupBy("categoria", "produto", F.year("data_venda").alias("ano")).agg(
        F.sum("quantidade").alias("q"), F.sum("receita").alias("r"), F.sum("lucro").alias("l")
    )
    years = lines.select(F.year("data_venda").alias("ano")).distinct()
    compared = years.join(years.select((F.col("ano") + 1).alias("ano")), "ano")
    roles = F.explode(F.array(*[F.struct((F.col("ano") + i).alias("ano"), F.lit(i).alias("ago")) for i in (0, 1)])).alias("_role")
    both = per_year.select("categoria", "produto", "q", "r", "l", roles).groupBy("categoria", "produto", F.col("_role.ano").alias("ano"))
    sums = both.agg(*[F.sum(F.when(F.col("_role.ago") == ago, F.col(c))).alias(f"{c}{1 - ago}") for c in "qrl" for ago in (0, 1)])

    def unit(value: Column, year: int) -> Column:
        return value.cast("double") / F.col(f"q{year}")

    def effect(of_product: Column, name: str) -> Column:
        return F.coalesce(F.sum(of_product), F.lit(0.0)).alias(name)

    def money(of_product: Column, name: str) -> Column:
        return F.coalesce(F.sum(of_product), F.lit(0)).cast(MONEY).alias(name)

    cost0, cost1 = F.col("r0") - F.col("l0"), F.col("r1") - F.col("l1")
    return (
        sums.join(F.broadcast(compared), "ano")
        .groupBy("categoria", "ano")
        .agg(
            money(F.col("l0"), "lucro_anterior"),
            money(F.col("l1"), "lucro_total"),
            effect((F.col("q1") - F.col("q0")) * unit(F.col("l0"), 0), "efeito_volume"),
            effect((unit(F.col("r1"), 1) - unit(F.col("r0"), 0)) * F.col("q1"), "efeito_preco"),
            effect((unit(cost0, 0) - unit(cost1, 1)) * F.col("q1"), "efeito_custo"),
            money(F.when(F.col("q0").isNull(), F.col("l1")), "produtos_novos"),
            money(F.when(F.col("q1").isNull(), -F.col("l0")), "produtos_descontinuados"),
        )
        .orderBy("categoria", "ano")
    )


# Audits of the star ---------------------------------------------------------


def unmatched_fact_keys(star: SalesStar) -> DataFrame:
    """Fact lines and revenue per dimension key that is NULL, in one pass over the fact."""
    keys = ["sk_data", "sk_produto", "sk_cliente", "sk_localidade"]
    aggs = []
    for k in keys:
        aggs.append(F.count_if(F.col(k).isNull()).alias(f"{k}__n"))
        aggs.append(F.sum(F.when(F.col(k).isNull(), F.col("receita"))).cast(MONEY).alias(f"{k}__r"))
    wide = star.fact.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(k).alias("key_name"),
                F.col(f"{k}__n").cast("bigint").alias("null_lines"),
                F.col(f"{k}__r").alias("receita_sem_chave"),
            )
            for k in keys
        ]
    )
    return wide.select(F.inline(rows))


def fact_preview(star: SalesStar, n: int = 20) -> DataFrame:
    """A few fact lines, in no particular order, for a quick look."""
    return star.fact.limit(n)


# Approximate reports ----------------------------------------------------------


def approx_customers_by_month(star: SalesStar, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct buying customers per calendar month, from mergeable HLL sketches.

    One sketch per sale date is built on the map side and the sketches of a month
    are unioned; no shuffle of customer keys happens. A customer key is the MD5
    of the trimmed name, so sketching the names counts the same customers.
    ``lg_config_k`` = 14 gives about 0.8% relative standard error, well within
    5%, and an empty sketch estimates 0.
    """
    if star.has_clean_lines:
        # A sketch ignores empty text, so a sign stands before each name.
        who = F.when(F.col("nome_completo").isNotNull(), F.concat(F.lit("="), trim_spaces("nome_completo")))
        per_day = star.clean.groupBy("data_venda").agg(F.hll_sketch_agg(who, lg_config_k).alias("_sketch"))
        dated = per_day.select(F.year("data_venda").alias("ano"), F.month("data_venda").alias("mes"), "_sketch")
    else:
        per_day = star.fact.groupBy("sk_data").agg(F.hll_sketch_agg("sk_cliente", lg_config_k).alias("_sketch"))
        dated = per_day.join(star.dim_calendar.select("sk_data", "ano", "mes"), "sk_data")
    return (
        dated.groupBy("ano", "mes")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("_sketch", True)).cast("bigint").alias("clientes_aprox"))
        .orderBy("ano", "mes")
    )


def approx_ticket_quantiles(star: SalesStar, k: int = 1000) -> DataFrame:
    """Estimated median and 90th percentile of line revenue per category, from mergeable KLL sketches.

    Revenue is sketched as whole cents per product attribute tuple (or per
    product key over a stored star) on the map side; sketches merge per key,
    go to every product row holding the key, and merge again per category, so
    only sketches are shuffled. A sketch returns values it has seen, so each
    estimate is a real line revenue; with ``k`` = 1000 the rank error is about
    0.3% of the category's lines, and a sketch holding fewer than ``k`` values
    is exact.
    """
    cents = (F.col("receita") * F.lit(100)).cast("long")
    sketch = F.kll_sketch_agg_bigint(cents, k).alias("_s")
    if star.has_clean_lines:
        lines = star.clean.where(F.col("receita").isNotNull())
        per_tuple = lines.groupBy(
            trim_spaces("produto").alias("produto"),
            trim_spaces("categoria").alias("categoria"),
            trim_spaces("marca").alias("marca"),
        ).agg(sketch, F.count(F.lit(1)).alias("_n"))
        keyed = per_tuple.withColumn("sk_produto", surrogate_key("produto", "categoria", "marca"))
        per_key = keyed.groupBy("sk_produto").agg(F.kll_merge_agg_bigint("_s", k).alias("_s"), F.sum("_n").alias("_n"))
    else:
        per_key = star.fact.where(F.col("receita").isNotNull()).groupBy("sk_produto").agg(sketch, F.count(F.lit(1)).alias("_n"))
    by_category = per_key.join(star.dim_product.select("sk_produto", "categoria"), "sk_produto").groupBy("categoria").agg(
        F.kll_merge_agg_bigint("_s", k).alias("_s"), F.sum("_n").cast("bigint").alias("linhas")
    )
    step = F.lit(0.01).cast("decimal(3,2)")

    def quantile(q: float) -> Column:
        return (F.kll_sketch_get_quantile_bigint("_s", F.lit(q)) * step).cast("decimal(10,2)")

    return by_category.select(
        "categoria", "linhas", quantile(0.5).alias("receita_p50"), quantile(0.9).alias("receita_p90")
    ).orderBy("categoria")


def approx_top_products(star: SalesStar, min_share: float = 0.01) -> DataFrame:
    """Product names holding at least ``min_share`` of all joined sale lines, with line counts.

    Line counts are combined per product key on the map side, so the shuffle
    carries one row per key and task; the counts returned are exact, which is
    within any stated error.
    """
    t = _by_product_name(star).select("produto", "linhas")
    total = t.agg(F.sum("linhas")).scalar()
    return (
        t.withColumn("_n", total)
        .where(F.col("linhas") >= F.col("_n") * F.lit(min_share))
        .select("produto", F.col("linhas").cast("bigint").alias("linhas_aprox"))
        .orderBy(F.col("linhas_aprox").desc(), "produto")
    )
