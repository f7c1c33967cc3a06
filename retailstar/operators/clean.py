"""Typed raw table and clean sales lines.

``standardize`` turns raw ERP text fields into the typed raw (bronze) columns;
``normalize`` computes the clean (silver) columns; ``clean_sales`` keeps the
lines that pass the eight named rules.

Revenue and profit are computed on the raw DOUBLE price, cost and quantity and
rounded once, so quantity 2.7 at 10.00 stores quantity 2 and revenue 27.00. All
columns come from one ``select`` over the typed raw columns, so every measure
sees the untruncated values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.functions.numeric import decimal_text_to_double, iso_text_to_date, to_cents
from retailstar.functions.text import location_part, reorder_name, trim_spaces
from retailstar.operators.quality import apply_rules, passes

TYPED_COLUMNS = [
    "data_venda", "produto", "categoria", "preco_unitario", "custo_unitario",
    "marca", "quantidade", "cliente", "localidade", "ingested_timestamp",
]

CLEAN_COLUMNS = [
    "data_venda", "produto", "categoria", "marca", "quantidade", "preco_unitario",
    "custo_unitario", "receita", "lucro", "nome_completo", "pais", "continente",
    "ingested_timestamp",
]


def standardize(raw: DataFrame, carry: Sequence[str] = (), stamp: Column | None = None) -> DataFrame:
    """Typed raw lines: snake-case names, declared types, ingestion time.

    Dates must be valid ``yyyy-mm-dd``; numbers must use a decimal point; any other
    text becomes NULL. Text fields are kept exactly as sent. ``carry`` names raw
    columns to keep for lineage (for instance ``source_file``).
    """
    ts = stamp if stamp is not None else F.current_timestamp()
    return raw.select(
        *[F.col(c) for c in carry],
        iso_text_to_date("data_da_venda").alias("data_venda"),
        F.col("produto"),
        F.col("categoria"),
        decimal_text_to_double("preco_unitario").alias("preco_unitario"),
        decimal_text_to_double("custo_unitario").alias("custo_unitario"),
        F.col("marca"),
        decimal_text_to_double("qtd_vendida").alias("quantidade"),
        F.col("nome_cliente").alias("cliente"),
        F.col("localidade"),
        ts.alias("ingested_timestamp"),
    )


CLEAN_RULE_NAMES = [
    "valid_data_venda", "valid_produto", "valid_categoria", "valid_marca",
    "valid_quantidade", "quantidade_positiva", "preco_valido", "custo_valido",
]


def clean_rules() -> dict[str, Column]:
    """The eight drop-row rules of the clean table, over its output columns."""
    q = F.col("quantidade")
    return {
        "valid_data_venda": F.col("data_venda").isNotNull(),
        "valid_produto": F.col("produto").isNotNull(),
        "valid_categoria": F.col("categoria").isNotNull(),
        "valid_marca": F.col("marca").isNotNull(),
        "valid_quantidade": q.isNotNull(),
        "quantidade_positiva": q > 0,
        "preco_valido": F.col("preco_unitario") >= 0,
        "custo_valido": F.col("custo_unitario") >= 0,
    }


def fact_rules() -> dict[str, Column]:
    """The four drop-row rules of the fact table; all are implied by the clean rules."""
    q = F.col("quantidade")
    return {
        "valid_quantidade": q.isNotNull(),
        "quantidade_positiva": q > 0,
        "valid_preco": F.col("preco_unitario") >= 0,
        "valid_custo": F.col("custo_unitario") >= 0,
    }


def has_date_and_quantity(typed: DataFrame) -> DataFrame:
    """Lines that carry both a sale date and a raw quantity."""
    return typed.where(F.col("data_venda").isNotNull() & F.col("quantidade").isNotNull())


def normalize(typed: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Clean columns from typed raw columns, in one projection (see module doc)."""
    price = F.col("preco_unitario")
    cost = F.col("custo_unitario")
    qty = F.col("quantidade")
    gross = price * qty
    return typed.select(
        *[F.col(c) for c in carry],
        F.col("data_venda"),
        trim_spaces("produto").alias("produto"),
        trim_spaces("categoria").alias("categoria"),
        trim_spaces("marca").alias("marca"),
        qty.try_cast("int").alias("quantidade"),
        to_cents(price).alias("preco_unitario"),
        to_cents(cost).alias("custo_unitario"),
        to_cents(gross).alias("receita"),
        to_cents(gross - cost * qty).alias("lucro"),
        reorder_name("cliente").alias("nome_completo"),
        location_part("localidade", 0).alias("pais"),
        location_part("localidade", 1).alias("continente"),
        F.col("ingested_timestamp"),
    )


def clean_sales(typed: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Clean sale lines: dated, with a quantity, passing all eight rules. Repeats stay."""
    return apply_rules(normalize(has_date_and_quantity(typed), carry), clean_rules())


def quarantined_lines(raw: DataFrame) -> DataFrame:
    """Every line that :func:`clean_sales` drops, exactly as it was sent, with the names of all rules it fails.

    A line without a readable date or quantity is dropped before the rules run;
    it fails their date or quantity rule too, so ``regras`` is never empty.
    """
    lines = standardize(raw.select(F.struct("*").alias("linha"), "*"), carry=("linha",))
    judged = normalize(lines, carry=("linha",))
    failed = F.array_compact(F.array(*[F.when(~passes(rule), F.lit(name)) for name, rule in clean_rules().items()]))
    return judged.select("linha.*", failed.alias("regras")).where(F.size("regras") > 0)
