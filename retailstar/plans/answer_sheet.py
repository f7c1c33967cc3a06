"""The business reports as one long table: a row for each report, group and measure."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.plans import reports
from retailstar.plans.star_model import SalesStar

BUSINESS_REPORTS = [
    reports.top_products_revenue,
    reports.top_products_profit,
    reports.top_products_margin,
    reports.revenue_by_category,
    reports.revenue_by_brand,
    reports.top_customers,
    reports.customer_share,
    reports.repeat_customers,
    reports.average_ticket,
    reports.revenue_by_country,
    reports.profit_by_continent,
    reports.margin_by_country,
    reports.monthly_trend,
    reports.seasonality,
    reports.month_over_month,
]

GROUPS = ["produto", "categoria", "marca", "nome_completo", "pais", "continente", "ano", "mes"]
LABELS = ["sk_cliente", "nome_mes"]


def group_text(columns: list[str]) -> Column:
    """The group of a report row: its name as it is, ``yyyy-mm`` for a month, ``mm`` for a month of all years."""
    parts = {"ano": F.lpad(F.col("ano").cast("string"), 4, "0"), "mes": F.lpad(F.col("mes").cast("string"), 2, "0")} if "mes" in columns else {}
    named = [parts.get(c, F.col(c)) for c in columns if c in GROUPS]
    return named[0] if len(named) == 1 else F.concat_ws("-", *named)


def answer_sheet(star: SalesStar) -> DataFrame:
    """``relatorio, grupo, medida, valor`` of all business reports; a NULL measure keeps its row."""

    def long_form(report) -> DataFrame:
        table = report(star)
        measures = [c for c in table.columns if c not in GROUPS + LABELS]
        values = F.array(*[F.struct(F.lit(c).alias("medida"), F.col(c).cast("decimal(38,6)").alias("valor")) for c in measures])
        rows = table.select(F.lit(report.__name__).alias("relatorio"), group_text(table.columns).alias("grupo"), F.explode(values).alias("m"))
        return rows.select("relatorio", "grupo", "m.medida", "m.valor")

    return reduce(DataFrame.unionByName, map(long_form, BUSINESS_REPORTS))
