"""Reports over lines equal reports over a stored star; laws that tie reports together."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from retailstar.plans import propensity, reports
from retailstar.plans.star_model import SalesStar

REPORTS = [
    "top_products_revenue", "top_products_profit", "top_products_margin", "revenue_by_category",
    "revenue_by_brand", "top_customers", "customer_share", "repeat_customers", "average_ticket",
    "revenue_by_country", "profit_by_continent", "margin_by_country", "monthly_trend", "seasonality",
    "month_over_month", "quarterly_revenue", "year_over_year", "revenue_by_category_month",
    "category_month_over_month", "profit_by_country_month", "top_products_by_category",
    "loss_making_products", "new_customers_by_month", "brand_share_by_category",
    "customer_product_totals", "unmatched_fact_keys", "approx_top_products",
]
PROFILES = ["customer_features", "forward_labels", "customer_category_preferences",
            "customer_purchase_trend", "customer_weekday_preference"]


@pytest.fixture(scope="module")
def stars(spark, small_dir):
    derived = SalesStar.from_data_dir(spark, small_dir)
    tables = {
        "fact_sales": derived.fact,
        "dim_customer": derived.dim_customer,
        "dim_product": derived.dim_product,
        "dim_location": derived.dim_location,
        "dim_calendar": derived.dim_calendar,
    }
    return derived, SalesStar.from_tables(tables)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("name", REPORTS)
def test_reports_over_lines_equal_keyed_star_joins(stars, name):
    derived, stored = stars
    assert _same(getattr(reports, name)(derived), getattr(reports, name)(stored))


@pytest.mark.parametrize("name", PROFILES)
def test_profiles_over_lines_equal_keyed_star_joins(stars, name):
    derived, stored = stars
    assert _same(getattr(propensity, name)(derived), getattr(propensity, name)(stored))


def test_totals_agree_across_reports(stars):
    derived, _ = stars
    total = derived.fact.agg(F.sum("receita")).first()[0]
    for df, col in [(reports.monthly_trend(derived), "receita_total"), (reports.revenue_by_category(derived), "faturamento"),
                    (reports.revenue_by_brand(derived), "faturamento")]:
        assert df.agg(F.sum(col)).first()[0] == total


def test_fact_has_one_row_per_clean_line_and_unique_keys(stars):
    derived, _ = stars
    assert derived.fact.count() == derived.clean.count()
    for dim, key in [("dim_customer", "sk_cliente"), ("dim_calendar", "sk_data")]:
        df = getattr(derived, dim)
        assert df.select(key).distinct().count() == df.count()


def test_new_customers_sum_to_feature_rows(stars):
    derived, _ = stars
    n = reports.new_customers_by_month(derived).agg(F.sum("novos_clientes")).first()[0]
    assert n == propensity.customer_features(derived).count()


def test_results_survive_repartitioning(spark, small_dir):
    a = SalesStar.from_data_dir(spark, small_dir)
    raw = spark.read.parquet(f"{small_dir}/erp_sale_rows.parquet").repartition(5, "nome_cliente")
    b = SalesStar.from_raw(raw)
    assert _same(reports.customer_share(a), reports.customer_share(b))
    assert _same(propensity.customer_features(a), propensity.customer_features(b))


def test_ticket_quantiles_within_rank_error(spark, data_root):
    star = SalesStar.from_data_dir(spark, f"{data_root}/sf0.01")
    got = {r["categoria"]: r for r in reports.approx_ticket_quantiles(star).collect()}
    lines = star.fact.where(F.col("receita").isNotNull()).join(star.dim_product, "sk_produto")
    values: dict[str, list] = {}
    for r in lines.select("categoria", "receita").collect():
        values.setdefault(r["categoria"], []).append(r["receita"])
    assert set(got) == set(values)
    for cat, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[cat]["linhas"] == n
        tol = max(1, 0.01 * n)
        for q, col in [(0.5, "receita_p50"), (0.9, "receita_p90")]:
            v = got[cat][col]
            positions = [i for i, x in enumerate(vals) if x == v]
            assert positions, (cat, col, v)
            assert min(abs(p - q * n) for p in positions) <= tol + 1


def test_shared_product_keys_count_under_every_row(spark):
    # Made-up lines: two product tuples whose pipe-joined text is equal share one key.
    from retailstar.sources.erp import SALE_ROWS_SCHEMA

    rows = [
        ("f.csv", 1, "2024-01-02", "a|b", "c", "10.00", "5.00", "m", "1", "Silva, Ana", "Brasil - América do Sul", None),
        ("f.csv", 2, "2024-02-03", "a", "b|c", "20.00", "5.00", "m", "1", "Silva, Ana", "Brasil - América do Sul", None),
        ("f.csv", 3, "2024-02-03", "z", "c", "1.00", "0.50", "m", "1", "Costa, Rui", "Portugal - Europa", None),
    ]
    derived = SalesStar.from_raw(spark.createDataFrame(rows, SALE_ROWS_SCHEMA))
    stored = SalesStar.from_tables({
        "fact_sales": derived.fact, "dim_customer": derived.dim_customer, "dim_product": derived.dim_product,
        "dim_location": derived.dim_location, "dim_calendar": derived.dim_calendar,
    })
    by_cat = {r["categoria"]: r["faturamento"] for r in reports.revenue_by_category(derived).collect()}
    assert {k: str(v) for k, v in by_cat.items()} == {"c": "31.00", "b|c": "30.00"}
    for name in ["revenue_by_category", "revenue_by_category_month", "top_products_revenue", "brand_share_by_category",
                 "loss_making_products", "approx_top_products"]:
        assert _same(getattr(reports, name)(derived), getattr(reports, name)(stored)), name
    assert _same(propensity.customer_category_preferences(derived), propensity.customer_category_preferences(stored))
    assert _same(reports.approx_ticket_quantiles(derived), reports.approx_ticket_quantiles(stored))


def test_join_free_fact_equals_left_lookups(spark, small_dir):
    from retailstar.operators.star import fact_sales_by_lookup

    star = SalesStar.from_data_dir(spark, small_dir)
    looked_up = fact_sales_by_lookup(star.clean, star.dim_calendar, star.dim_customer, star.dim_location)
    assert _same(star.fact, looked_up)
