"""Cleaning, star and reports on a small invented feed with known answers."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from retailstar.plans import audits, propensity, reports
from retailstar.plans.star_model import SalesStar
from tests.edge_feed import edge_rows

D = Decimal


@pytest.fixture(scope="module")
def star(spark):
    return SalesStar.from_raw(edge_rows(spark))


def test_typed_read_keeps_every_line(star):
    typed = star.typed.collect()
    assert len(typed) == 15
    assert typed[8]["data_venda"] is None  # dd/mm/yyyy is not a date
    assert typed[3]["quantidade"] == 2.7
    assert typed[2]["produto"] == " Mouse "  # raw text is kept as sent
    assert all(r["ingested_timestamp"] is not None for r in typed)


def test_clean_lines_and_measures(star):
    rows = star.clean.orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == [1, 2, 3, 4, 6, 7, 8, 15]
    by_line = {r["line_no"]: r for r in rows}
    assert (by_line[1]["receita"], by_line[1]["lucro"]) == (D("100.00"), D("40.00"))
    assert by_line[3]["produto"] == "Mouse" and by_line[3]["marca"] == "Acme"
    assert by_line[3]["nome_completo"] == "Ana Silva"
    assert by_line[1]["nome_completo"] == " Ana Silva"  # untrimmed until the dimension
    assert (by_line[4]["quantidade"], by_line[4]["receita"], by_line[4]["lucro"]) == (2, D("27.00"), D("16.20"))
    assert (by_line[4]["pais"], by_line[4]["continente"]) == ("Guiné-Bissau", "África")
    assert (by_line[6]["receita"], by_line[6]["lucro"]) == (D("0.00"), D("-5.00"))
    assert by_line[8]["receita"] == D("1.01")  # 1.005 rounds half up
    assert by_line[8]["nome_completo"] is None and by_line[8]["continente"] is None
    assert by_line[15]["receita"] is None and by_line[15]["lucro"] == D("20000000.00")


def test_fact_margins_and_keys(star):
    fact = star.fact.collect()
    assert len(fact) == 8
    margins = sorted(str(r["margem_percentual"]) for r in fact)
    assert margins == sorted(["40.00", "40.00", "40.00", "60.00", "0.00", "None", "49.50", "0.00"])
    assert sum(1 for r in fact if r["sk_cliente"] is None) == 1
    assert sum(1 for r in fact if r["sk_localidade"] is None) == 1
    assert all(r["sk_data"] is not None and r["sk_produto"] is not None for r in fact)


def test_dimension_sizes(star):
    assert star.dim_customer.count() == 2
    assert star.dim_product.count() == 4
    assert star.dim_location.count() == 3
    assert star.dim_calendar.count() == 7
    names = {r["nome_completo"] for r in star.dim_customer.collect()}
    assert names == {"Ana Silva", "Rui Costa"}


def test_totals(star):
    row = star.fact.agg({"receita": "sum", "lucro": "sum"}).collect()[0]
    assert row["sum(receita)"] == D("279.01")
    assert row["sum(lucro)"] == D("20000092.70")


def test_customer_share_excludes_unkeyed_lines_from_shares(star):
    rows = {r["nome_completo"]: r["participacao_percentual"] for r in reports.customer_share(star).collect()}
    assert rows == {"Ana Silva": D("89.60"), "Rui Costa": D("10.04")}


def test_average_ticket_counts_lines_with_null_revenue(star):
    rows = {r["nome_completo"]: (r["ticket_medio"], r["quantidade_compras"]) for r in reports.average_ticket(star).collect()}
    assert rows == {"Ana Silva": (D("83.33"), 3), "Rui Costa": (D("7.00"), 4)}


def test_month_over_month_skips_missing_months(star):
    rows = [(r["ano"], r["mes"], r["crescimento_mom_percentual"]) for r in reports.month_over_month(star).collect()]
    assert rows == [(2024, 1, None), (2024, 3, D("-61.00")), (2025, 1, D("-98.71"))]


def test_quality_report(star):
    counts = {r["check"]: r["lines"] for r in audits.quality_report(star).collect()}
    assert counts["lines_read"] == 15
    assert counts["removed_missing_date_or_quantity"] == 2
    assert counts["lines_dropped"] == 5
    assert counts["lines_kept"] == 8
    assert counts["valid_produto"] == 1 and counts["valid_categoria"] == 1 and counts["valid_marca"] == 1
    assert counts["quantidade_positiva"] == 1 and counts["preco_valido"] == 1 and counts["custo_valido"] == 1
    assert counts["receita_overflow"] == 1 and counts["lucro_overflow"] == 0 and counts["margem_overflow"] == 1
    assert counts["lines_read"] == counts["removed_missing_date_or_quantity"] + counts["lines_dropped"] + counts["lines_kept"]


def test_features_recency_and_labels(star):
    feats = {r["nome_completo"]: r for r in propensity.customer_features(star).collect()}
    assert feats["Ana Silva"]["recency_days"] == 316
    assert feats["Rui Costa"]["recency_days"] == 0
    assert feats["Ana Silva"]["last_purchase_date"] == date(2024, 3, 2)
    labels = {r["sk_cliente"]: r["label"] for r in propensity.customer_labels(star).collect()}
    by_name = {feats[n]["sk_cliente"]: n for n in feats}
    assert {by_name[k]: v for k, v in labels.items()} == {"Ana Silva": 0, "Rui Costa": 1}


def test_name_parse_failures(star):
    rows = {(r["field"], r["raw_value"]): (r["lines"], r["receita_total"]) for r in audits.name_parse_failures(star).collect()}
    assert rows == {("cliente", "Madalena"): (1, D("1.01")), ("localidade", "Portugal"): (1, D("1.01"))}
