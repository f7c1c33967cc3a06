"""Reports over a few made-up lines whose answers were worked out by hand."""

from __future__ import annotations

import pandas as pd

from retailstar.plans import jobs
from retailstar.plans.star_model import SalesStar
from retailstar.sources.erp import RAW_FIELDS, SALE_ROWS_SCHEMA


def line(day, product, category, brand, customer):
    return (day, product, category, "10.00", "4.00", brand, "1", customer, "Brasil - América do Sul", None)


def store_lines(spark, folder, lines):
    rows = [("a.csv", i + 1, *fields) for i, fields in enumerate(lines)]
    spark.createDataFrame(rows, SALE_ROWS_SCHEMA).write.mode("overwrite").parquet(f"{folder}/erp_sale_rows.parquet")


def test_a_report_sees_lines_that_land_between_two_runs(spark, scratch):
    file = f"{scratch}/erp_sale_rows.parquet"
    rows = [("a.csv", 1, *line("2024-01-02", "Mouse", "P", "Acme", "Silva, Ana"))]
    frame = pd.DataFrame(rows, columns=["source_file", "line_no", *RAW_FIELDS]).astype({"line_no": "int32"})
    frame["unnamed_9"] = frame["unnamed_9"].astype("string")
    frame.to_parquet(file)
    assert [r.mes for r in jobs.monthly_trend(spark, scratch).collect()] == [1]
    later = frame.assign(data_da_venda="2024-02-02", line_no=pd.Series([2], dtype="int32"))
    pd.concat([frame, later]).to_parquet(file)
    assert [r.mes for r in jobs.monthly_trend(spark, scratch).collect()] == [1, 2]


def test_products_that_share_a_key_count_in_both_categories(spark, scratch):
    lines = [line("2024-01-02", "a|b", "c", "d", "Silva, Ana"), line("2024-01-03", "a", "b|c", "d", None)]
    store_lines(spark, scratch, lines)
    rows = jobs.customer_category_preferences(spark, scratch).collect()
    assert [(r.n_categorias, r.categoria_preferida, r.marca_preferida) for r in rows] == [(2, "b|c", "d")]


def test_estimated_customers_count_an_empty_name(spark, scratch):
    store_lines(spark, scratch, [line("2024-01-02", "a", "b", "c", " "), line("2024-02-02", "a", "b", "c", "Silva, Ana")])
    exact = SalesStar.from_data_dir(spark, scratch).fact.where("sk_cliente is not null").select("sk_data", "sk_cliente").distinct().count()
    assert sum(r.clientes_aprox for r in jobs.approx_customers_by_month(spark, scratch).collect()) == exact
