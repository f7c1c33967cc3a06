"""CSV drop folders: header binding by name, triggered runs, restarts and running aggregates."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from retailstar.operators.clean import TYPED_COLUMNS, clean_sales, standardize
from retailstar.sources import erp
from retailstar.streaming import ingest
from tests.edge_feed import HEADER, edge_csv, edge_rows

SWAPPED = "Data da Venda,Produto,Marca,PrecoUnitario,Custo Unitário,Categoria,Qtd. Vendida,Nome Cliente,Localidade,Unnamed: 9"
SHORT = "Data da Venda,Produto,Categoria,PrecoUnitario,Custo Unitário,Marca,Qtd. Vendida,Nome Cliente,Localidade"


def _drop(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def _expected(spark):
    return standardize(edge_rows(spark)).select(*TYPED_COLUMNS).drop("ingested_timestamp")


def test_header_binding_by_name(spark, scratch):
    folder = f"{scratch}/drop"
    _drop(folder, "a.csv", edge_csv())
    _drop(folder, "b.csv", edge_csv(SWAPPED, [0, 1, 5, 3, 4, 2, 6, 7, 8, 9]))
    _drop(folder, "c.csv", edge_csv(SHORT, list(range(9))))
    _drop(folder, "empty.csv", HEADER + "\n")
    got = ingest.read_drop_folder(spark, folder)
    assert got.count() == 45
    want = _expected(spark)
    for name in ("a.csv", "b.csv", "c.csv"):
        part = got.where(F.col("source_file") == name).select(*TYPED_COLUMNS).drop("ingested_timestamp")
        assert part.exceptAll(want).count() == 0 and want.exceptAll(part).count() == 0


def test_headers_are_found_without_sorting_lines(spark, scratch):
    _drop(f"{scratch}/drop", "a.csv", edge_csv())
    lines = erp.with_line_lineage(erp.csv_line_reader(spark).csv(f"{scratch}/drop"))
    plan = erp.bind_by_header(lines, broadcast_headers=True)._jdf.queryExecution().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_files_of_a_batch_are_not_looked_up_one_by_one(spark, scratch, monkeypatch):
    cores, runs, start = spark.sparkContext.defaultParallelism, [], ingest.start_ingest
    monkeypatch.setattr(ingest, "start_ingest", lambda *a, **kw: runs.append(start(*a, **kw)) or runs[-1])
    before = spark.conf.get(ingest.LISTING_TASKS)
    n_files = max(40, 3 * cores)
    for i in range(n_files):
        _drop(f"{scratch}/drop", f"{i}.csv", edge_csv())
    ingest.run_ingest(spark, f"{scratch}/drop", f"{scratch}/raw", f"{scratch}/ckpt")
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup(str(runs[0].runId))]
    tasks = [tracker.getStageInfo(stage).numTasks for job in jobs for stage in job.stageIds]
    assert tasks and max(tasks) < n_files
    assert spark.conf.get(ingest.LISTING_TASKS) == before
    assert ingest.read_raw(spark, f"{scratch}/raw").count() == 15 * n_files


def test_triggered_runs_take_each_file_once(spark, scratch):
    folder, raw, ckpt = f"{scratch}/drop", f"{scratch}/raw", f"{scratch}/ckpt"
    _drop(folder, "a.csv", edge_csv())
    ingest.run_ingest(spark, folder, raw, ckpt)
    assert ingest.read_raw(spark, raw).count() == 15
    ingest.run_ingest(spark, folder, raw, ckpt)  # no new file: appends nothing
    assert ingest.read_raw(spark, raw).count() == 15
    _drop(folder, "b.csv", edge_csv(SWAPPED, [0, 1, 5, 3, 4, 2, 6, 7, 8, 9]))
    ingest.run_ingest(spark, folder, raw, ckpt)
    stored = ingest.read_raw(spark, raw)
    assert stored.count() == 30
    assert stored.where(F.col("ingested_timestamp").isNull()).count() == 0
    assert stored.groupBy("source_file").count().where("count != 15").count() == 0


def test_replayed_batch_writes_nothing_new(spark, scratch):
    raw = f"{scratch}/raw"
    typed = standardize(edge_rows(spark), carry=("source_file",))
    ingest.append_batch(typed, 0, raw)
    first = sorted(os.listdir(f"{raw}/ingest_batch=0"))
    ingest.append_batch(typed, 0, raw)
    assert sorted(os.listdir(f"{raw}/ingest_batch=0")) == first
    assert ingest.read_raw(spark, raw).count() == 15


def test_header_binding_when_a_file_spans_several_splits(spark, scratch):
    folder = f"{scratch}/drop"
    body = edge_csv(SWAPPED, [0, 1, 5, 3, 4, 2, 6, 7, 8, 9]).split("\n", 1)[1]
    _drop(folder, "big.csv", SWAPPED + "\n" + body * 200)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        lines = ingest.erp.csv_line_reader(spark).csv(folder)
        assert lines.rdd.getNumPartitions() > 3
        got = ingest.read_drop_folder(spark, folder).select(*TYPED_COLUMNS).drop("ingested_timestamp")
        assert got.count() == 15 * 200
        want = _expected(spark)
        got_counts = got.groupBy(*want.columns).count()
        want_counts = want.groupBy(*want.columns).count().withColumn("count", F.col("count") * 200)
        assert got_counts.exceptAll(want_counts).count() == 0 and want_counts.exceptAll(got_counts).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_two_drop_folders_feed_one_raw_table(spark, scratch):
    raw = f"{scratch}/raw"
    for name in ("a", "b"):
        _drop(f"{scratch}/{name}", f"{name}.csv", edge_csv())
        ingest.run_ingest(spark, f"{scratch}/{name}", raw, f"{scratch}/ckpt-{name}")
    assert ingest.read_raw(spark, raw).groupBy("source_file").count().where("count = 15").count() == 2
    ingest.run_ingest(spark, f"{scratch}/a", raw, f"{scratch}/ckpt-new")  # knows no file: takes a.csv again
    assert ingest.read_raw(spark, raw).where("source_file = 'a.csv'").count() == 30


def test_quoted_text_comes_back_unchanged(spark, scratch):
    """The field texts are made up to hold every special sign of a CSV file."""
    fields = ['2024-01-02', '"Monitor 24"" IPS"', '""', "10.50", "5.00", '"a, b"', "1", '"Silva, ""Ana"""', "", ""]
    _drop(f"{scratch}/drop", "q.csv", HEADER + "\n" + ",".join(fields) + "\n")
    row = ingest.read_drop_folder(spark, f"{scratch}/drop").first()
    assert (row.produto, row.categoria, row.marca, row.cliente, row.localidade) == ('Monitor 24" IPS', "", "a, b", 'Silva, "Ana"', None)
