"""Replay of the logged refresh runs: which run committed each file, and what it changed.

Runs are ordered by start time, then id. A completed run commits every file that
landed at or before its start and that no earlier completed run committed; a
stopped run commits nothing, so its files fall to the next completed run. That
makes each completed run own the landing-time interval (previous completed
start, own start], and a file belongs to the run whose interval holds its
landing time.

The interval lookup is a range join. It runs as an equi-join on the landing day:
each interval is expanded into the days it touches (a table bounded by the run
log's time span, not by the data volume), files join on their landing day, and
a range filter keeps the one interval that holds the landing time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.functions.text import trim_spaces
from retailstar.operators.clean import TYPED_COLUMNS, standardize
from retailstar.operators.metrics import MONEY
from retailstar.plans.audits import utc_date
from retailstar.sources.tables import TableStore


def completed_run_intervals(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Completed runs with their commit interval (``_from`` exclusive, ``_to`` inclusive) and order."""
    done = runs.where(F.col("outcome") == "completed").select("run_id", "started_at")
    order = Window.orderBy("started_at", "run_id")
    earliest = files.agg(F.min("landed_at")).scalar()
    first_from = F.least(earliest, F.col("started_at")) - F.expr("INTERVAL 1 SECOND")
    return done.select(
        "run_id",
        F.row_number().over(order).alias("run_order"),
        F.coalesce(F.lag("started_at").over(order), first_from).alias("_from"),
        F.col("started_at").alias("_to"),
    )


def file_commits(runs: DataFrame, files: DataFrame) -> DataFrame:
    """One row per committed file: source_file, landed_at, run_id, run_order."""
    intervals = completed_run_intervals(runs, files)
    days = intervals.select(
        "*", F.explode(F.sequence(utc_date(F.col("_from")), utc_date(F.col("_to")))).alias("_day")
    )
    f = files.select("source_file", "landed_at", utc_date(F.col("landed_at")).alias("_day"))
    j = f.join(days, "_day")
    return j.where((F.col("landed_at") > F.col("_from")) & (F.col("landed_at") <= F.col("_to"))).select(
        "source_file", "landed_at", "run_id", "run_order"
    )


def run_commit_summary(runs: DataFrame, files: DataFrame, lines_per_file: DataFrame) -> DataFrame:
    """One row per completed run: files it committed and lines in them (zero when none)."""
    commits = file_commits(runs, files)
    with_lines = commits.join(lines_per_file, "source_file", "left")
    per_run = with_lines.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("files"), F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines")
    )
    done = runs.where(F.col("outcome") == "completed").select("run_id", "started_at")
    return (
        done.join(per_run, "run_id", "left")
        .select(
            "run_id",
            F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
            F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
            "started_at",
        )
        .orderBy("started_at", "run_id")
        .drop("started_at")
    )


def lines_per_file(raw: DataFrame) -> DataFrame:
    return raw.groupBy("source_file").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))


def monthly_restatements(runs: DataFrame, files: DataFrame, clean: DataFrame) -> DataFrame:
    """Per completed run and sale month: revenue known after the run, where it changed.

    Clean lines are combined per (file, month) first; runs then add their
    files' partial sums, and a running sum per month gives the revenue known
    after each run. A month's row appears on its first run and whenever its
    revenue differs (NULL-safe) from the previous run that touched it.
    """
    per_file_month = clean.groupBy(
        "source_file", F.year("data_venda").alias("ano"), F.month("data_venda").alias("mes")
    ).agg(F.sum("receita").alias("_r"))
    commits = file_commits(runs, files)
    per_run = (
        per_file_month.join(commits.select("source_file", "run_id", "run_order"), "source_file")
        .groupBy("run_id", "run_order", "ano", "mes")
        .agg(F.sum("_r").alias("_r"))
    )
    w = Window.partitionBy("ano", "mes").orderBy("run_order")
    known = per_run.select(
        "run_id",
        "run_order",
        "ano",
        "mes",
        F.sum("_r").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(MONEY).alias("receita_total"),
        F.row_number().over(w).alias("_k"),
    )
    with_prev = known.withColumn("receita_anterior", F.lag("receita_total").over(w))
    changed = (F.col("_k") == 1) | ~F.col("receita_total").eqNullSafe(F.col("receita_anterior"))
    return (
        with_prev.where(changed)
        .select("run_id", "ano", "mes", "receita_total", "receita_anterior", "run_order")
        .orderBy("run_order", "ano", "mes")
        .drop("run_order")
    )


def replay_into_raw(raw_rows: DataFrame, runs: DataFrame, files: DataFrame, raw_path: str) -> None:
    """Write the raw table as the completed runs would have appended it.

    Every committed file's typed lines carry the ``run_id`` of the run that
    appended them, in one write; a file with no completed run after its landing
    stays out. Runs are a column rather than a folder each, so a long run log
    does not turn into thousands of small files.
    """
    commits = file_commits(runs, files).select("source_file", "run_id")
    typed = standardize(raw_rows, carry=("source_file",)).join(commits, "source_file")
    typed.select("run_id", "source_file", *TYPED_COLUMNS).write.mode("overwrite").parquet(raw_path)


ACTIVITY_HISTORY = "customer_activity_history"


def activity_changes(runs: DataFrame, files: DataFrame, clean: DataFrame) -> DataFrame:
    """What each completed run's files hold per customer: the changes to merge, in run order."""
    per_file = clean.where(F.col("nome_completo").isNotNull()).groupBy(
        "source_file", trim_spaces("nome_completo").alias("nome_completo")
    )
    totals = per_file.agg(
        F.min("data_venda").alias("first_purchase"),
        F.max("data_venda").alias("last_purchase"),
        F.count(F.lit(1)).alias("linhas"),
        F.sum("receita").alias("receita_total"),
    )
    return (
        totals.join(file_commits(runs, files).select("source_file", "run_id", "run_order"), "source_file")
        .groupBy("run_order", "run_id", "nome_completo")
        .agg(
            F.min("first_purchase").alias("first_purchase"),
            F.max("last_purchase").alias("last_purchase"),
            F.sum("linhas").alias("linhas"),
            F.sum("receita_total").cast(MONEY).alias("receita_total"),
        )
    )


def activity_as_of(history: DataFrame, run_order: int | None = None) -> DataFrame:
    """The customer table as a run left it (the latest run if none is named): each customer's last row up to it."""
    rows = history if run_order is None else history.where(F.col("run_order") <= run_order)
    columns = [c for c in history.columns if c != "nome_completo"]
    latest = rows.groupBy("nome_completo").agg(F.max_by(F.struct(*columns), "run_order").alias("_row"))
    return latest.select("nome_completo", "_row.*")


def merge_runs(store: TableStore, changes: DataFrame) -> None:
    """Merge the changes of one or more new runs into the stored history of customer rows.

    Only customers that a run touched get a new row, which holds their totals after
    and before the run; older rows stay, so the table can be read as any run left
    it. However runs are divided among calls, the same rows result. The window holds
    one customer's runs, and only touched customers meet the stored table.
    """
    before = changes.select(*changes.columns, F.lit(True).alias("_new"))
    if store.has(ACTIVITY_HISTORY):
        touched = changes.select("nome_completo").distinct()
        known = activity_as_of(store.read(ACTIVITY_HISTORY).join(touched, "nome_completo", "left_semi"))
        before = before.unionByName(known.select(*changes.columns, F.lit(False).alias("_new")))
    so_far = Window.partitionBy("nome_completo").orderBy("run_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = so_far.rowsBetween(Window.unboundedPreceding, -1)
    merged = before.select(
        "run_order",
        "run_id",
        "nome_completo",
        F.min("first_purchase").over(so_far).alias("first_purchase"),
        F.max("last_purchase").over(so_far).alias("last_purchase"),
        F.sum("linhas").over(so_far).cast("bigint").alias("linhas"),
        F.sum("receita_total").over(so_far).cast(MONEY).alias("receita_total"),
        F.sum("linhas").over(earlier).cast("bigint").alias("linhas_anterior"),
        F.sum("receita_total").over(earlier).cast(MONEY).alias("receita_anterior"),
        "_new",
    )
    store.append(ACTIVITY_HISTORY, merged.where("_new").drop("_new"))


def replay_activity(store: TableStore, runs: DataFrame, files: DataFrame, clean: DataFrame) -> DataFrame:
    """Merge the logged runs into a new customer history, a year of runs at a time, and read it back."""
    changes = store.replace("customer_activity_changes", activity_changes(runs, files, clean))
    by_run = runs.select("run_id", F.year("started_at").alias("_year"))
    for row in by_run.select("_year").distinct().orderBy("_year").collect():
        merge_runs(store, changes.join(by_run.where(F.col("_year") == row["_year"]).select("run_id"), "run_id", "left_semi"))
    return store.read(ACTIVITY_HISTORY).select(
        "run_id", F.md5("nome_completo").alias("sk_cliente"), "nome_completo", "first_purchase", "last_purchase",
        "linhas", "receita_total", "linhas_anterior", "receita_anterior",
    )
