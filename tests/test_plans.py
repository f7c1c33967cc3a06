"""Physical plans: no Python evaluation, top-k as one ordered take, pruned scans."""

from __future__ import annotations

from retailstar.plans import reports
from retailstar.plans.star_model import SalesStar


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm(spark, small_dir):
    star = SalesStar.from_data_dir(spark, small_dir)
    for name in ["top_products_revenue", "customer_share", "month_over_month", "brand_share_by_category"]:
        plan = _plan(getattr(reports, name)(star))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_is_a_single_ordered_take(spark, small_dir):
    plan = _plan(reports.top_products_revenue(SalesStar.from_data_dir(spark, small_dir)))
    assert "TakeOrderedAndProject" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(reports.monthly_trend(SalesStar.from_raw(spark.read.parquet(f"{small_dir}/erp_sale_rows.parquet"))))
    assert "nome_cliente" not in plan.split("ReadSchema")[1].split("\n")[0]
