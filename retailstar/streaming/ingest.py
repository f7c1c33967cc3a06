"""Incremental ingest of ERP CSV drop folders into the append-only raw sales table.

A triggered run is a Structured Streaming query with ``availableNow``: it takes
every file the checkpoint has not recorded, then stops, so a rerun with no new
file appends nothing. Each micro-batch binds columns by each file's header,
types the fields and appends to the raw table under its own batch folder;
a batch replayed after a failure finds that folder committed and adds nothing.
Batch folders carry the id of their checkpoint, so several drop folders can
feed one raw table. A new or reset checkpoint has a new id and knows no file:
its first run appends every file of its folder, again if need be.
``maxFilesPerTrigger`` bounds the files per micro-batch, which bounds the
header table each batch broadcasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from retailstar.operators.clean import TYPED_COLUMNS, standardize
from retailstar.sources import erp

RAW_SCHEMA = T.StructType(
    [
        T.StructField("data_venda", T.DateType()),
        T.StructField("produto", T.StringType()),
        T.StructField("categoria", T.StringType()),
        T.StructField("preco_unitario", T.DoubleType()),
        T.StructField("custo_unitario", T.DoubleType()),
        T.StructField("marca", T.StringType()),
        T.StructField("quantidade", T.DoubleType()),
        T.StructField("cliente", T.StringType()),
        T.StructField("localidade", T.StringType()),
        T.StructField("ingested_timestamp", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

BATCH_COLUMN = "ingest_batch"
DEFAULT_MAX_FILES_PER_TRIGGER = 10_000
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def typed_from_lines(lines: DataFrame, broadcast_headers: bool = False) -> DataFrame:
    """Typed raw rows (plus ``source_file``) from positional CSV lines with lineage."""
    bound = erp.bind_by_header(erp.with_line_lineage(lines) if "_file_path" not in lines.columns else lines, broadcast_headers)
    source = F.col("source_file") if "source_file" in bound.columns else F.regexp_extract("_file_path", r"([^/]+)$", 1)
    return standardize(bound.withColumn("source_file", source), carry=("source_file",))


def read_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Typed raw rows of every CSV file under ``folder`` (a batch read)."""
    return typed_from_lines(erp.csv_line_reader(spark).csv(folder))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a completed Spark write left its ``_SUCCESS`` marker in ``path``."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def batch_name(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """A name that only this batch of this checkpoint has, the same when it is replayed."""
    return f"{spark.read.json(f'{checkpoint}/metadata').first()['id']}-{batch_id}"


def append_batch(batch: DataFrame, name: str, raw_path: str) -> None:
    """Write one micro-batch of typed rows under its own batch folder, exactly once.

    A batch replayed after a failure finds its folder committed and writes
    nothing, so streams reading the raw table never see its lines twice; a
    write that failed before committing left only hidden temporary files and is
    redone in full.
    """
    target = f"{raw_path}/{BATCH_COLUMN}={name}"
    if committed(batch.sparkSession, target):
        return
    batch.select(*TYPED_COLUMNS, "source_file").write.mode("overwrite").parquet(target)


def start_ingest(
    spark: SparkSession,
    folder: str,
    raw_path: str,
    checkpoint: str,
    max_files_per_trigger: int = DEFAULT_MAX_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Start one triggered run: take all files not yet taken, append them, stop."""
    stream = erp.csv_line_reader(spark, streaming=True, maxFilesPerTrigger=str(max_files_per_trigger)).csv(folder)
    lines = erp.with_line_lineage(stream)

    def process(batch: DataFrame, batch_id: int) -> None:
        typed = typed_from_lines(batch, broadcast_headers=True)
        append_batch(typed, batch_name(batch.sparkSession, checkpoint, batch_id), raw_path)

    return (
        lines.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_ingest(spark: SparkSession, folder: str, raw_path: str, checkpoint: str, **kw) -> None:
    """One triggered run, waited for. Files of a batch are looked up by one task per core, not one per file."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, spark.sparkContext.defaultParallelism)
    try:
        q = start_ingest(spark, folder, raw_path, checkpoint, **kw)
        q.awaitTermination()
    finally:
        spark.conf.set(LISTING_TASKS, before)
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def read_raw(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw sales table as stored: typed columns plus source file."""
    return spark.read.schema(RAW_SCHEMA).parquet(raw_path)


def raw_lines_stream(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw sales table as a stream of appended rows."""
    return spark.readStream.schema(RAW_SCHEMA).parquet(raw_path)
