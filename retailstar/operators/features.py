"""Customer features for purchase propensity, and customer behaviour profiles.

All features come from lines with a customer, already combined per
(customer, month) or (customer, date) on the map side, so a customer holding
a large share of all lines costs one partial row per task, not a hot shuffle
partition. Per customer, the rows left are bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.functions.numeric import mean_rounded
from retailstar.operators.metrics import MONEY, MONTH_SUMS

FEATURE_COLUMNS = [
    "sk_cliente", "total_purchases", "total_revenue", "total_quantity", "avg_ticket",
    "unique_products", "unique_products_count", "last_purchase_date", "first_purchase_date",
    "avg_margin", "total_profit", "recency_days", "customer_lifetime_days",
    "avg_monthly_purchases", "category_diversity", "n_categories_visited",
    "avg_purchases_per_month", "std_purchases_per_month", "nome_completo",
]

#: The model inputs: every feature except the key, the name and the two dates.
MODEL_INPUTS = [
    c for c in FEATURE_COLUMNS if c not in ("sk_cliente", "nome_completo", "first_purchase_date", "last_purchase_date")
]


def purchase_label(max_recency_days: int = 60) -> Column:
    """1 for a repeat buyer whose last purchase is less than ``max_recency_days`` before the data's end, else 0."""
    return F.when((F.col("total_purchases") > 1) & (F.col("recency_days") < max_recency_days), 1).otherwise(0).cast("int")


_LINES_OF_MONTH = [f"_linhas_{m:02d}" for m in range(1, 13)]


def _running_inputs(over=None) -> list[Column]:
    """Sums of customer months that features derive from: over all rows, or over a window's rows so far."""

    def total(c: Column) -> Column:
        return c.over(over) if over is not None else c

    of_month = [F.sum(F.when(F.month("inicio") == m, F.col("n"))) for m in range(1, 13)]
    return [
        *[total(F.sum(c)).alias(f"_{c}") for c in [*MONTH_SUMS, "produtos_novos"]],
        total(F.min("primeira")).alias("first_purchase_date"),
        total(F.max("ultima")).alias("last_purchase_date"),
        *[total(c).alias(name) for c, name in zip(of_month, _LINES_OF_MONTH)],
    ]


def _recency(latest: Column) -> Column:
    """Days from a customer's last purchase to ``latest``."""
    return F.coalesce(F.datediff(latest, F.col("last_purchase_date")), F.lit(0)).alias("recency_days")


def _feature_columns() -> list[Column]:
    """The feature table's columns except key, name and recency, from :func:`_running_inputs`.

    Means of cents are rounded exactly to 6 places, as a decimal average of all
    lines gives them. Monthly regularity pools years by month of year, and comes
    from exact integer sums, so it does not depend on row order.
    """
    lifetime = F.datediff("last_purchase_date", "first_purchase_date")
    purchases = F.col("_n").cast("bigint")
    products = F.col("_produtos_novos").cast("bigint")
    zero_money = F.lit(0).cast(MONEY)
    lines = [F.coalesce(_big(F.col(c)), _big(F.lit(0))) for c in _LINES_OF_MONTH]
    months = sum((F.when(c > 0, 1).otherwise(0) for c in lines), F.lit(0))
    squares = sum((c * c for c in lines), _big(F.lit(0)))
    spread = _big(months) * squares - _big(purchases) * _big(purchases)
    deviation = F.when(months > 1, F.sqrt(spread.cast("double") / _big(months * (months - 1)).cast("double")))
    return [
        purchases.alias("total_purchases"),
        F.coalesce(F.col("_receita").cast(MONEY), zero_money).alias("total_revenue"),
        F.coalesce(F.col("_quantidade").cast("bigint"), F.lit(0).cast("bigint")).alias("total_quantity"),
        F.coalesce(
            mean_rounded(F.col("_receita"), F.col("_receita_n"), places=6, precision=14), F.lit(0).cast("decimal(14,6)")
        ).alias("avg_ticket"),
        products.alias("unique_products"),
        products.alias("unique_products_count"),
        F.col("last_purchase_date"),
        F.col("first_purchase_date"),
        F.coalesce(
            mean_rounded(F.col("_margem"), F.col("_margem_n"), places=6, precision=9), F.lit(0).cast("decimal(9,6)")
        ).alias("avg_margin"),
        F.coalesce(F.col("_lucro").cast(MONEY), zero_money).alias("total_profit"),
        F.coalesce(lifetime, F.lit(0)).alias("customer_lifetime_days"),
        F.when(lifetime > 0, purchases / (lifetime / F.lit(30.0))).otherwise(purchases.cast("double")).alias("avg_monthly_purchases"),
        (products / purchases).cast("double").alias("category_diversity"),
        products.alias("n_categories_visited"),
        (purchases.cast("double") / months).alias("avg_purchases_per_month"),
        F.coalesce(deviation, F.lit(0.0)).alias("std_purchases_per_month"),
    ]


def customer_features(months: DataFrame, latest: Column, customers: DataFrame | None = None) -> DataFrame:
    """One row per customer key with volume, value, recency, lifetime, rate, diversity and regularity.

    ``months`` holds lines combined per (customer, month) (see
    :func:`retailstar.plans.star_model.customer_months`) and ``latest`` the latest
    sale date over all lines. ``unique_products``, ``unique_products_count`` and
    ``n_categories_visited`` all count distinct product keys; the names are kept
    for the model. ``customers`` is the customer dimension if ``months`` names
    customers by key; else it names them by their full name.
    """
    totals = months.where(F.col("cliente").isNotNull()).groupBy("cliente").agg(*_running_inputs())
    return _with_customer(totals.select("cliente", *_feature_columns(), _recency(latest)), customers).select(*FEATURE_COLUMNS)


def _with_customer(rows: DataFrame, customers: DataFrame | None) -> DataFrame:
    """Give rows with a ``cliente`` the customer's key and name."""
    if customers is None:
        return rows.select(F.md5("cliente").alias("sk_cliente"), F.col("cliente").alias("nome_completo"), "*")
    return rows.withColumnRenamed("cliente", "sk_cliente").join(customers.select("sk_cliente", "nome_completo"), "sk_cliente", "left")


def feature_history(months: DataFrame, customers: DataFrame | None = None, horizon_days: int = 60) -> DataFrame:
    """The feature table as it stood at the end of every month with sales, and what each customer did next.

    A snapshot only uses lines dated up to its month's end. Each customer's
    running sums change in the months it buys in; a month's state then stands for
    every snapshot until the customer's next purchase, whose date also gives
    ``label``: 1 if it comes within ``horizon_days`` of the snapshot, 0 if not, NULL
    if the data ends too early to tell. Features are worked out once for each state;
    only recency and label differ between its snapshots. Windows hold one customer's
    months, and the table of snapshots has one row per calendar month.
    """
    snapshots = months.groupBy("inicio").agg(F.max("ultima").alias("_latest")).select(
        F.col("inicio").alias("_mes"), F.last_day("inicio").alias("snapshot_date"), "_latest"
    )
    ends = snapshots.agg(F.max("_latest").alias("data"), F.max("_mes").alias("mes"))
    so_far = Window.partitionBy("cliente").orderBy("inicio").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    following = Window.partitionBy("cliente").orderBy("inicio")
    states = months.where(F.col("cliente").isNotNull()).select(
        "cliente", "inicio", *_running_inputs(so_far),
        F.lead("inicio").over(following).alias("_next_month"),
        F.lead("primeira").over(following).alias("_next_purchase"),
    )
    until = F.coalesce(F.add_months("_next_month", -1), ends.select("mes").scalar())
    featured = _with_customer(states.select("cliente", "inicio", "_next_month", "_next_purchase", *_feature_columns()), customers)
    standing = featured.withColumn("_mes", F.explode(F.sequence("inicio", until, F.expr("INTERVAL 1 MONTH"))))
    due = F.date_add("snapshot_date", horizon_days)
    label = F.when(due <= ends.select("data").scalar(), F.coalesce((F.col("_next_purchase") <= due).cast("int"), F.lit(0)))
    rows = standing.join(F.broadcast(snapshots), "_mes").select("*", _recency(F.col("_latest")), label.alias("label"))
    return rows.select("snapshot_date", *FEATURE_COLUMNS, "label")


def _big(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def exact_slope(x: Column, y: Column) -> Column:
    """Least-squares slope of integer y on integer x from exact integer sums; NULL without spread in x."""
    n = _big(F.count(F.lit(1)))
    sx, sy = F.sum(_big(x)), F.sum(_big(y))
    sxy, sxx = F.sum(_big(x) * _big(y)), F.sum(_big(x) * _big(x))
    num = n * sxy - sx * sy
    den = n * sxx - sx * sx
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def customer_labels(days: DataFrame, latest: Column) -> DataFrame:
    """Repeat buyers who bought lately, from lines combined per customer and day (see :func:`purchase_label`).

    The label is a function of two model inputs, a known leak kept on purpose;
    :func:`forward_labels` gives a leak-free variant.
    """
    per_customer = days.groupBy("sk_cliente").agg(
        F.sum("n").cast("bigint").alias("total_purchases"), F.datediff(latest, F.max("data_id")).alias("recency_days")
    )
    return per_customer.withColumn("label", purchase_label())


def forward_labels(days: DataFrame, latest: Column, horizon_days: int = 60) -> DataFrame:
    """History up to a cut-off ``horizon_days`` before the data's end, labelled by a later purchase."""
    cutoff = F.date_sub(latest, horizon_days)
    before = F.col("data_id") <= cutoff
    per_customer = days.groupBy("sk_cliente").agg(
        F.sum(F.when(before, F.col("n"))).cast("bigint").alias("total_purchases"),
        F.sum(F.when(before, F.col("receita"))).cast(MONEY).alias("total_revenue"),
        F.max(F.when(before, F.col("data_id"))).alias("_last"),
        F.max(F.when(~before, F.lit(1))).alias("_after"),
    )
    return per_customer.where(F.col("_last").isNotNull()).select(
        "sk_cliente",
        "total_purchases",
        F.coalesce("total_revenue", F.lit(0).cast(MONEY)).alias("total_revenue"),
        F.datediff(cutoff, F.col("_last")).alias("recency_days"),
        F.coalesce(F.col("_after"), F.lit(0)).cast("int").alias("label"),
    )


def _preferred(df: DataFrame, value: str, count: str) -> Column:
    """The value with the highest count, ties to the smallest value in binary order."""
    return F.min_by(F.col(value), F.struct((-F.col(count)).alias("c"), F.col(value).alias("v")))


def customer_category_preferences(by_category: DataFrame, by_brand: DataFrame) -> DataFrame:
    """Distinct categories bought, and the preferred category and brand by line count.

    Inputs are line counts per (sk_cliente, categoria) and (sk_cliente, marca)
    through the product dimension, in a column ``linhas``.
    """
    cat_pref = by_category.groupBy("sk_cliente").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_categorias"),
        _preferred(by_category, "categoria", "linhas").alias("categoria_preferida"),
    )
    brand_pref = by_brand.groupBy("sk_cliente").agg(_preferred(by_brand, "marca", "linhas").alias("marca_preferida"))
    return cat_pref.join(brand_pref, "sk_cliente").select("sk_cliente", "n_categorias", "categoria_preferida", "marca_preferida")


def customer_purchase_trend(days: DataFrame) -> DataFrame:
    """Least-squares slope of monthly line counts over months (``ano * 12 + mes``)."""
    months = days.groupBy("sk_cliente", "ano", "mes").agg(F.sum("n").alias("y"))
    x = F.col("ano") * 12 + F.col("mes")
    per = months.groupBy("sk_cliente").agg(
        F.count(F.lit(1)).cast("bigint").alias("meses_ativos"), exact_slope(x, F.col("y")).alias("_slope")
    )
    return per.select("sk_cliente", "meses_ativos", F.when(F.col("meses_ativos") >= 2, F.col("_slope")).alias("purchase_trend"))


def customer_weekday_preference(days: DataFrame) -> DataFrame:
    """Preferred weekday (1 = Monday .. 7 = Sunday) and weekend buying."""
    wd = days.select("sk_cliente", "n", (F.weekday("data_id") + 1).alias("wd"))
    per_wd = wd.groupBy("sk_cliente", "wd").agg(F.sum("n").alias("n"))
    out = per_wd.groupBy("sk_cliente").agg(
        _preferred(per_wd, "wd", "n").cast("int").alias("dia_semana_preferido"),
        F.coalesce(F.sum(F.when(F.col("wd") >= 6, F.col("n"))), F.lit(0)).cast("bigint").alias("linhas_fim_de_semana"),
    )
    return out.withColumn("compra_fim_de_semana", F.col("linhas_fim_de_semana") > 0)
