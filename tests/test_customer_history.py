"""Customers over time, baskets and quarantined lines, on made-up lines with answers worked out by hand."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from retailstar.functions.numeric import from_cents
from retailstar.operators.star import line_margin, margin_of_cents
from retailstar.plans import audits, jobs, replay
from retailstar.plans.baskets import count_pairs
from retailstar.plans.star_model import SalesStar, customer_months
from retailstar.sources.erp import RAW_FIELDS, SALE_ROWS_SCHEMA
from retailstar.sources.tables import TableStore
from tests.edge_feed import EDGE_LINES, edge_rows
from tests.test_known_answers import line, store_lines

ANA, RUI = "Silva, Ana", "Costa, Rui"


@pytest.fixture()
def folder(spark, scratch):
    """Ana buys in January, twice, and March; Rui in March; a line without a customer ends the data in June."""
    lines = [
        line("2024-01-10", "Mouse", "P", "Acme", ANA),
        line("2024-01-20", "Cabo", "P", "Acme", ANA),
        line("2024-03-05", "Mouse", "P", "Acme", ANA),
        line("2024-03-30", "Mouse", "P", "Acme", RUI),
        line("2024-06-01", "Mouse", "P", "Acme", None),
    ]
    store_lines(spark, scratch, lines)
    return scratch


def test_features_at_each_month_end(spark, folder):
    history = jobs.customer_feature_history(spark, folder)
    rows = {(str(r.snapshot_date), r.nome_completo): r for r in history.collect()}
    assert {key: r.label for key, r in rows.items()} == {
        ("2024-01-31", "Ana Silva"): 1,  # buys again on 5 March, 34 days later
        ("2024-03-31", "Ana Silva"): 0,
        ("2024-03-31", "Rui Costa"): 0,
        ("2024-06-30", "Ana Silva"): None,  # the data ends before the outcome is known
        ("2024-06-30", "Rui Costa"): None,
    }
    january, march, june = (rows[day, "Ana Silva"] for day in ("2024-01-31", "2024-03-31", "2024-06-30"))
    assert (january.total_purchases, january.unique_products, january.recency_days) == (2, 2, 0)
    assert (march.total_purchases, march.unique_products, march.recency_days) == (3, 2, 25)  # to 30 March
    assert (june.recency_days, june.total_revenue, june.customer_lifetime_days) == (88, Decimal("30.00"), 55)
    assert march.avg_purchases_per_month == 1.5 and march.std_purchases_per_month == pytest.approx(0.5**0.5)
    last = history.where("snapshot_date = '2024-06-30'").drop("snapshot_date", "label")
    assert sorted(last.collect()) == sorted(jobs.customer_features(spark, folder).collect())


def test_customer_months_exchange_the_lines_once(spark, folder, capsys):
    """One exchange of lines by customer and product, one of the months that are left."""
    customer_months(SalesStar.from_data_dir(spark, folder)).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_customer_months_combine_the_lines_once(spark, folder, capsys):
    """Lines are not grouped by product before they are grouped by month; each grouping is two steps of the plan."""
    customer_months(SalesStar.from_data_dir(spark, folder)).explain()
    assert capsys.readouterr().out.count("HashAggregate") == 2


def test_margins_of_cents_are_those_of_lines(spark):
    """Half-way values, a loss, no revenue, a missing profit and margins just within and beyond the type."""
    amounts = [("3.00", "8.00"), ("-1.00", "8.00"), ("0.01", "16.00"), ("5.00", "0.00"), (None, "4.00"), ("2.00", None), ("-999.99", "100.00"), ("-1000.00", "100.00")]
    df = spark.createDataFrame(amounts, "l string, r string").select(*[F.col(c).cast("decimal(10,2)").alias(c) for c in "lr"])
    cents = [(F.col(c) * 100).cast("bigint") for c in "lr"]
    rows = df.select(line_margin(F.col("l"), F.col("r")).alias("want"), from_cents(margin_of_cents(*cents)).alias("got")).collect()
    assert [r.got for r in rows] == [r.want for r in rows]


def test_lines_sent_once_are_left_out_before_whole_lines_are_grouped(spark, capsys):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 2, "x"), ("a", 3, "y")], "source_file string, line_no int, produto string")
    rows = rows.select("*", *[F.lit(None).cast("string").alias(c) for c in RAW_FIELDS if c != "produto"])
    report = audits.duplicate_lines_report(rows, spark.createDataFrame([("a", datetime(2024, 1, 1))], "source_file string, landed_at timestamp"))
    assert [(r.produto, r.occurrences, r.files) for r in report.collect()] == [("x", 2, 1)]
    report.explain()
    assert "LeftSemi" in capsys.readouterr().out


def test_cohorts_keep_their_size_and_skip_idle_months(spark, folder):
    rows = [tuple(r) for r in jobs.cohort_retention(spark, folder).collect()]
    assert rows == [
        (date(2024, 1, 1), 0, 1, 1, Decimal("100.00"), Decimal("20.00")),
        (date(2024, 1, 1), 2, 1, 1, Decimal("100.00"), Decimal("10.00")),
        (date(2024, 3, 1), 0, 1, 1, Decimal("100.00"), Decimal("10.00")),
    ]


def test_products_bought_together(spark, folder):
    """Both buy a mouse, only Ana also buys a cable: together once, no more than by chance."""
    assert [tuple(r) for r in jobs.products_bought_together(spark, folder).collect()] == [("Cabo", "Mouse", 1, 2, 1, 1.0)]


def test_large_baskets_are_cut_without_losing_a_pair(spark):
    draw = random.Random(3)
    baskets = [(str(i), sorted(draw.sample(range(30), draw.choice([1, 2, 5, 9, 30])))) for i in range(40)]
    want = Counter(pair for _, ids in baskets for pair in combinations(ids, 2))
    df = spark.createDataFrame(baskets, "sk_cliente string, ids array<int>")
    assert {(r.id_a, r.id_b): r.clientes_ambos for r in count_pairs(df, slice_size=4).collect()} == want


def test_dropped_lines_are_kept_as_sent_with_their_rules(spark, scratch):
    edge_rows(spark).write.parquet(f"{scratch}/erp_sale_rows.parquet")
    rows = {r.line_no: r for r in jobs.quarantined_lines(spark, scratch).collect()}
    assert {n: r.regras for n, r in rows.items()} == {
        5: ["quantidade_positiva"],  # 0.5 becomes 0
        9: ["valid_data_venda"],
        10: ["valid_quantidade", "quantidade_positiva"],
        11: ["valid_produto"],
        12: ["valid_categoria", "valid_marca"],
        13: ["preco_valido"],
        14: ["custo_valido"],
    }
    assert all(tuple(r)[2:12] == EDGE_LINES[n - 1] for n, r in rows.items())
    assert len(rows) + TableStore.of_data(spark, scratch).read("clean_sales").count() == len(EDGE_LINES)


def test_history_shows_what_each_run_changed(spark, scratch):
    """Three files, four runs: the second run was stopped, so its file falls to the third."""
    sales = [("a", "2024-01-10", ANA), ("b", "2024-01-08", ANA), ("b", "2024-01-12", ANA), ("b", "2024-01-12", RUI), ("c", "2024-01-20", RUI)]
    raw = SalesStar.from_data_dir(spark, _stored(spark, scratch, sales)).clean
    files = spark.createDataFrame([(f, datetime(2024, 1, d, 12)) for f, d in (("a", 10), ("b", 12), ("c", 20))], "source_file string, landed_at timestamp")
    runs = spark.createDataFrame(
        [(7, datetime(2024, 1, 11), "completed"), (8, datetime(2024, 1, 13), "stopped"),
         (9, datetime(2024, 1, 14), "completed"), (10, datetime(2024, 1, 21), "completed")],
        "run_id long, started_at timestamp, outcome string",
    )
    store = TableStore(spark, f"{scratch}/at_once")
    got = replay.replay_activity(store, runs, files, raw).drop("sk_cliente").collect()
    ten, day = Decimal("10.00"), lambda d: date(2024, 1, d)
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == [
        (7, "Ana Silva", day(10), day(10), 1, ten, None, None),
        (9, "Ana Silva", day(8), day(12), 3, 3 * ten, 1, ten),
        (9, "Rui Costa", day(12), day(12), 1, ten, None, None),
        (10, "Rui Costa", day(12), day(20), 2, 2 * ten, 1, ten),
    ]
    changes = store.read("customer_activity_changes")
    one_by_one = TableStore(spark, f"{scratch}/one_by_one")
    for order in (1, 2, 3):
        replay.merge_runs(one_by_one, changes.where(changes.run_order == order))
    history = one_by_one.read(replay.ACTIVITY_HISTORY)
    assert sorted(history.collect(), key=str) == sorted(store.read(replay.ACTIVITY_HISTORY).select(*history.columns).collect(), key=str)
    assert {r.nome_completo: r.linhas for r in replay.activity_as_of(history, 2).collect()} == {"Ana Silva": 3, "Rui Costa": 1}


def test_effects_explain_the_change_in_profit(spark, scratch):
    """Mice: 1 at 10 (cost 4), then 3 at 12 (cost 5). A cable only in the first year, a pad only in the second."""

    def sale(day, product, price, cost, quantity):
        return (day, product, "P", price, cost, "Acme", quantity, ANA, "Brasil - América do Sul", None)

    lines = [
        sale("2023-05-01", "Mouse", "10.00", "4.00", "1"), sale("2023-06-01", "Cabo", "5.00", "3.00", "1"),
        sale("2024-05-01", "Mouse", "12.00", "5.00", "3"), sale("2024-06-01", "Pad", "8.00", "9.00", "2"),
    ]
    store_lines(spark, scratch, lines)
    (row,) = jobs.profit_bridge(spark, scratch).collect()
    assert (row.categoria, row.ano, row.lucro_anterior, row.lucro_total) == ("P", 2024, 8, 19)
    assert (row.efeito_volume, row.efeito_preco, row.efeito_custo) == pytest.approx((12, 6, -3))
    assert (row.produtos_novos, row.produtos_descontinuados) == (-2, -2)


def test_prices_far_from_the_usual_one(spark, scratch):
    """Prices around 10: exactly 5 times that is still usual, more is not, and nor is a free product."""
    prices = ["10.00", "10.00", "10.00", "10.00", "50.00", "50.01", "0"]
    lines = [("2024-01-01", "Mouse", "P", price, "4.00", "Acme", "1", ANA, None, None) for price in prices]
    few = [("2024-01-01", "Pad", "P", price, "4.00", "Acme", "1", ANA, None, None) for price in ("1.00", "1.00", "1.00", "900.00")]
    store_lines(spark, scratch, lines + few)
    rows = jobs.suspect_prices(spark, scratch).collect()
    assert sorted((r.line_no, r.preco_usual, r.motivos) for r in rows) == [(6, 10, ["preco_alto"]), (7, 10, ["preco_baixo"])]


def _stored(spark, folder, sales):
    rows = [(file, i, *line(day, "Mouse", "P", "Acme", who)) for i, (file, day, who) in enumerate(sales)]
    spark.createDataFrame(rows, SALE_ROWS_SCHEMA).write.parquet(f"{folder}/erp_sale_rows.parquet")
    return folder
