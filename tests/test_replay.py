"""Run-log replay: every file committed once, and restatements end at the monthly totals."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from retailstar.plans import replay, reports
from retailstar.plans.star_model import SalesStar
from retailstar.sources import erp


def test_each_file_committed_by_exactly_one_completed_run(spark, small_dir):
    files, runs = erp.read_drop_files(spark, small_dir), erp.read_refresh_runs(spark, small_dir)
    commits = replay.file_commits(runs, files)
    assert commits.count() == files.count()
    assert commits.select("source_file").distinct().count() == files.count()
    joined = commits.join(runs.select("run_id", "started_at", "outcome"), "run_id")
    assert joined.where((F.col("outcome") != "completed") | (F.col("landed_at") > F.col("started_at"))).count() == 0


def test_commit_summary_laws(spark, small_dir):
    rows = erp.read_sale_rows(spark, small_dir)
    files, runs = erp.read_drop_files(spark, small_dir), erp.read_refresh_runs(spark, small_dir)
    summary = replay.run_commit_summary(runs, files, replay.lines_per_file(rows))
    totals = summary.agg(F.sum("files"), F.sum("lines"), F.count(F.lit(1))).first()
    assert totals[0] == files.count() and totals[1] == rows.count()
    assert totals[2] == runs.where("outcome = 'completed'").count()


def test_restatements_end_at_monthly_totals(spark, small_dir):
    star = SalesStar.from_data_dir(spark, small_dir)
    files, runs = erp.read_drop_files(spark, small_dir), erp.read_refresh_runs(spark, small_dir)
    rest = replay.monthly_restatements(runs, files, star.clean)
    order = runs.select("run_id", F.row_number().over(Window.orderBy("started_at", "run_id")).alias("o"))
    last = (
        rest.join(order, "run_id")
        .withColumn("_r", F.row_number().over(Window.partitionBy("ano", "mes").orderBy(F.desc("o"))))
        .where("_r = 1")
        .select("ano", "mes", "receita_total")
    )
    trend = reports.monthly_trend(star).select("ano", "mes", "receita_total")
    assert last.exceptAll(trend).count() == 0 and trend.exceptAll(last).count() == 0
