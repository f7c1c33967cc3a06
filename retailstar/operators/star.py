"""Star schema: four dimensions and the sales fact.

Every surrogate key is a function of the line's own values, so the fact computes
its keys in the same projection as its measures instead of looking them up with
three joins: a line whose name or location cannot be split gets a NULL key, as a
left lookup would give it. Dimensions take the distinct attribute sets first and
hash afterwards, so MD5 runs once per distinct value, not once per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.functions.calendar import month_name_pt
from retailstar.functions.keys import date_key, surrogate_key
from retailstar.functions.numeric import rounded_quotient_long
from retailstar.functions.text import trim_spaces
from retailstar.operators.clean import fact_rules
from retailstar.operators.quality import apply_rules

FACT_COLUMNS = [
    "sk_data", "sk_produto", "sk_cliente", "sk_localidade", "quantidade", "preco_unitario",
    "custo_unitario", "receita", "lucro", "margem_percentual", "mes", "nome_mes",
]


def customer_key(nome_completo: Column) -> Column:
    return F.md5(trim_spaces(nome_completo))


def product_key(produto: Column, categoria: Column, marca: Column) -> Column:
    return surrogate_key(trim_spaces(produto), trim_spaces(categoria), trim_spaces(marca))


def location_key(pais: Column, continente: Column) -> Column:
    return surrogate_key(trim_spaces(pais), trim_spaces(continente))


def dim_customer(clean: DataFrame) -> DataFrame:
    """One row per distinct trimmed customer name; namesakes are one customer."""
    names = clean.where(F.col("nome_completo").isNotNull()).select(trim_spaces("nome_completo").alias("nome_completo")).distinct()
    return names.select(F.md5("nome_completo").alias("sk_cliente"), "nome_completo")


def dim_product(clean: DataFrame) -> DataFrame:
    """One row per distinct trimmed (product, category, brand)."""
    attrs = (
        clean.where(F.col("produto").isNotNull() & F.col("categoria").isNotNull() & F.col("marca").isNotNull())
        .select(
            trim_spaces("produto").alias("produto"),
            trim_spaces("categoria").alias("categoria"),
            trim_spaces("marca").alias("marca"),
        )
        .distinct()
    )
    return attrs.select(surrogate_key("produto", "categoria", "marca").alias("sk_produto"), "produto", "categoria", "marca")


def dim_location(clean: DataFrame) -> DataFrame:
    """One row per distinct trimmed (country, continent); both parts are required."""
    attrs = (
        clean.where(F.col("pais").isNotNull() & F.col("continente").isNotNull())
        .select(trim_spaces("pais").alias("pais"), trim_spaces("continente").alias("continente"))
        .distinct()
    )
    return attrs.select(surrogate_key("pais", "continente").alias("sk_localidade"), "pais", "continente")


def calendar_rows(dates: DataFrame, date_col: str = "data_venda") -> DataFrame:
    """Calendar columns for a frame of distinct dates."""
    d = F.col(date_col)
    return dates.select(
        date_key(d).alias("sk_data"),
        d.alias("data_id"),
        F.dayofmonth(d).alias("dia"),
        F.month(d).alias("mes"),
        F.year(d).alias("ano"),
        F.quarter(d).alias("trimestre"),
        month_name_pt(d).alias("nome_mes"),
    )


def dim_calendar(clean: DataFrame) -> DataFrame:
    """One row per date that has a clean sale."""
    dates = clean.where(F.col("data_venda").isNotNull()).select("data_venda").distinct()
    return calendar_rows(dates)


def line_margin(lucro: Column, receita: Column) -> Column:
    """Line margin ``lucro / receita * 100``, exact and rounded half away from zero.

    0.00 unless revenue is positive; NULL when profit is NULL or the rounded value
    does not fit decimal(5,2).
    """
    # Cents of a decimal(10,2) are below 10**10, so the rounding stays in exact longs.
    hundredths = rounded_quotient_long((lucro * F.lit(100)).cast("long"), (receita * F.lit(100)).cast("long"), 10000)
    fitted = (hundredths * F.lit(0.01).cast("decimal(3,2)")).try_cast("decimal(5,2)")
    return F.when(receita > 0, fitted).otherwise(F.lit(0).cast("decimal(5,2)"))


def margin_of_cents(lucro: Column, receita: Column) -> Column:
    """:func:`line_margin` in hundredths, from profit and revenue in whole cents."""
    hundredths = rounded_quotient_long(lucro, receita, 10000)
    return F.when(receita > 0, F.when(F.abs(hundredths) < 100000, hundredths)).otherwise(F.lit(0))


def fact_sales(clean: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Sales fact: one row per clean line, with keys, measures, margin and month.

    ``extra`` keeps further clean columns (for example ``data_venda``) next to the
    fact columns for jobs that need them; the stored fact has none.
    """
    produto, categoria, marca = (F.col(c) for c in ("produto", "categoria", "marca"))
    fact = clean.select(
        date_key("data_venda").alias("sk_data"),
        product_key(produto, F.coalesce(categoria, F.lit("")), F.coalesce(marca, F.lit(""))).alias("sk_produto"),
        customer_key(F.col("nome_completo")).alias("sk_cliente"),
        location_key(F.col("pais"), F.col("continente")).alias("sk_localidade"),
        "quantidade",
        "preco_unitario",
        "custo_unitario",
        "receita",
        "lucro",
        line_margin(F.col("lucro"), F.col("receita")).alias("margem_percentual"),
        F.month("data_venda").alias("mes"),
        month_name_pt("data_venda").alias("nome_mes"),
        *[F.col(c) for c in extra],
    )
    return apply_rules(fact, fact_rules())


def fact_sales_by_lookup(
    clean: DataFrame, calendar: DataFrame, customers: DataFrame, locations: DataFrame
) -> DataFrame:
    """The sales fact with calendar, customer and location keys looked up by left joins.

    Each key is found by joining the hash of the line's own value to the
    dimension's key, so a line with no match keeps a NULL key. It gives the same
    rows as :func:`fact_sales`, which computes the keys directly and needs no
    join; it is kept for facts whose dimensions carry keys not derivable from
    the line.
    """
    lines = clean.select(
        "*",
        date_key("data_venda").alias("_dk"),
        customer_key(F.col("nome_completo")).alias("_ck"),
        location_key(F.col("pais"), F.col("continente")).alias("_lk"),
    )
    cal = calendar.select(F.col("sk_data").alias("_dk"), "sk_data", F.col("mes").alias("_mes"), F.col("nome_mes").alias("_nome_mes"))
    cus = customers.select(F.col("sk_cliente").alias("_ck"), "sk_cliente")
    loc = locations.select(F.col("sk_localidade").alias("_lk"), "sk_localidade").distinct()
    j = lines.join(cal, "_dk", "left").join(cus, "_ck", "left").join(loc, "_lk", "left")
    produto, categoria, marca = (F.col(c) for c in ("produto", "categoria", "marca"))
    fact = j.select(
        "sk_data",
        product_key(produto, F.coalesce(categoria, F.lit("")), F.coalesce(marca, F.lit(""))).alias("sk_produto"),
        "sk_cliente",
        "sk_localidade",
        "quantidade",
        "preco_unitario",
        "custo_unitario",
        "receita",
        "lucro",
        line_margin(F.col("lucro"), F.col("receita")).alias("margem_percentual"),
        F.col("_mes").alias("mes"),
        F.col("_nome_mes").alias("nome_mes"),
    )
    return apply_rules(fact, fact_rules())
