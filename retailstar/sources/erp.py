"""ERP sale-line sources: the landed line table and CSV drop folders.

The ERP exports sale lines as CSV files with a header. Columns are bound by
header name, never by position: some exports swap ``Marca`` and ``Categoria``
and some leave out the trailing empty column. Every field is kept as raw text
here; typing happens in :mod:`retailstar.operators.clean`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ERP header names, in the usual file order, and the raw column each one feeds.
ERP_HEADERS = [
    ("Data da Venda", "data_da_venda"),
    ("Produto", "produto"),
    ("Categoria", "categoria"),
    ("PrecoUnitario", "preco_unitario"),
    ("Custo Unitário", "custo_unitario"),
    ("Marca", "marca"),
    ("Qtd. Vendida", "qtd_vendida"),
    ("Nome Cliente", "nome_cliente"),
    ("Localidade", "localidade"),
    ("Unnamed: 9", "unnamed_9"),
]

RAW_FIELDS = [name for _, name in ERP_HEADERS]

#: Positional schema used to split any CSV line, header or data, into text fields.
POSITIONAL_SCHEMA = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(ERP_HEADERS))])

SALE_ROWS_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(n, T.StringType()) for n in RAW_FIELDS]
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_sale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed ERP lines: one row per CSV data line, all ten fields as raw text."""
    return read_table(spark, data_dir, "erp_sale_rows")


def read_drop_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per dropped CSV file: name, landing time and header line."""
    return read_table(spark, data_dir, "erp_drop_files")


def read_refresh_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per triggered run of the ingest-and-refresh job."""
    return read_table(spark, data_dir, "refresh_runs")


def csv_line_reader(spark: SparkSession, streaming: bool = False, **options: str):
    """A CSV reader that yields every line, header included, as ten positional text fields.

    Fields are never trimmed. A doubled quote inside a quoted field is one quote, a quoted empty
    field is empty text, and a field with nothing between its commas is NULL. ``source_file`` comes from a
    ``source_file=<name>`` directory when the folder is laid out that way.
    """
    schema = POSITIONAL_SCHEMA
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.schema(schema)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("nullValue", "\x00")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader


def with_line_lineage(lines: DataFrame) -> DataFrame:
    """Attach file path, split start and a read-order id to positional CSV lines."""
    return lines.select(
        "*",
        F.col("_metadata.file_path").alias("_file_path"),
        F.col("_metadata.file_block_start").alias("_block_start"),
    )


def bind_by_header(lines: DataFrame, broadcast_headers: bool = False) -> DataFrame:
    """Bind positional CSV lines to the ten raw ERP columns by each file's header.

    ``lines`` holds the positional fields ``_c0.._c9`` plus ``_file_path`` and
    ``_block_start`` (see :func:`with_line_lineage`). A file's header is its first
    line: the earliest line read from the split that starts at byte 0. Headers are
    found with one map-side-combined aggregate (one row per file), joined back on
    the file path. Where a header names each column is kept as one number, four bits
    a column, so that lines are combined by hash instead of being sorted by file.

    ``broadcast_headers`` may be set when the caller bounds the number of files,
    as a streaming micro-batch does with ``maxFilesPerTrigger``; otherwise Spark's
    adaptive execution picks the join from the measured header-table size.
    """
    fields = [f"_c{i}" for i in range(len(ERP_HEADERS))]
    values = F.array(*fields)
    ordered = lines.withColumn("_row_id", F.monotonically_increasing_id())
    places = [F.shiftleft(F.array_position(values, F.lit(header)), 4 * i) for i, (header, _) in enumerate(ERP_HEADERS)]
    headers = (
        ordered.where(F.col("_block_start") == 0)
        .groupBy("_file_path")
        .agg(F.min("_row_id").alias("_header_row"), F.min_by(sum(places[1:], places[0]), "_row_id").alias("_places"))
    )
    if broadcast_headers:
        headers = F.broadcast(headers)
    joined = ordered.join(headers, "_file_path").where(F.col("_row_id") != F.col("_header_row"))
    bound = [
        F.get(values, (F.shiftright("_places", 4 * i).bitwiseAND(F.lit(15)) - F.lit(1)).cast("int")).alias(name)
        for i, (_, name) in enumerate(ERP_HEADERS)
    ]
    extra = [c for c in lines.columns if c not in fields and not c.startswith("_")]
    return joined.select(*extra, F.col("_file_path"), *bound)
