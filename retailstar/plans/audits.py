"""Data-quality and lineage reports over the ERP feed and the star.

Each report makes one pass over the lines it needs and combines per key on the
map side before shuffling; joins to the file table happen after that combine,
on at most one row per file (or per file and date).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.operators import clean as clean_ops
from retailstar.operators.metrics import MONEY
from retailstar.operators.quality import all_pass, failure_counts, key_audit as audit_keys, passes, unpivot_counts
from retailstar.functions.keys import surrogate_key
from retailstar.functions.text import trim_spaces
from retailstar.operators.star import line_margin
from retailstar.plans.star_model import SalesStar


def flagged_lines(typed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every typed line with its clean columns and whether it is kept.

    ``_has_dq`` marks lines with a date and a raw quantity; ``_kept`` marks lines
    that also pass all clean rules, that is the clean table's lines.
    """
    has_dq = F.col("data_venda").isNotNull() & F.col("quantidade").isNotNull()
    marked = typed.select(*carry, *clean_ops.TYPED_COLUMNS, has_dq.alias("_has_dq"))
    normalized = clean_ops.normalize(marked, carry=(*carry, "_has_dq"))
    return normalized.withColumn("_kept", F.col("_has_dq") & all_pass(clean_ops.clean_rules()))


QUALITY_CHECKS = [
    "lines_read",
    "removed_missing_date_or_quantity",
    *clean_ops.CLEAN_RULE_NAMES,
    "lines_dropped",
    "lines_kept",
    "receita_overflow",
    "lucro_overflow",
    "margem_overflow",
]


def quality_report(star: SalesStar) -> DataFrame:
    """Lines read, removed, failing each rule, dropped, kept and kept with overflow, in one pass."""
    lines = flagged_lines(star.typed)
    remaining = F.col("_has_dq")
    kept = F.col("_kept")
    rule_counts = [
        F.count_if(remaining & ~passes(rule)).alias(name) for name, rule in clean_ops.clean_rules().items()
    ]
    margin = line_margin(F.col("lucro"), F.col("receita"))
    wide = lines.agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(~remaining).alias("removed_missing_date_or_quantity"),
        *rule_counts,
        F.count_if(remaining & ~kept).alias("lines_dropped"),
        F.count_if(kept).alias("lines_kept"),
        F.count_if(kept & F.col("receita").isNull()).alias("receita_overflow"),
        F.count_if(kept & F.col("lucro").isNull()).alias("lucro_overflow"),
        F.count_if(kept & all_pass(clean_ops.fact_rules()) & margin.isNull()).alias("margem_overflow"),
    )
    return unpivot_counts(wide, QUALITY_CHECKS)


def rule_failures(star: SalesStar) -> DataFrame:
    """Failures per clean rule among dated lines with a quantity (NULL counts as failure)."""
    lines = clean_ops.normalize(clean_ops.has_date_and_quantity(star.typed))
    return unpivot_counts(lines.agg(*failure_counts(lines, clean_ops.clean_rules())), clean_ops.CLEAN_RULE_NAMES, "rule", "lines")


DIMENSION_KEYS = [
    ("dim_customer", "sk_cliente"),
    ("dim_product", "sk_produto"),
    ("dim_location", "sk_localidade"),
    ("dim_calendar", "sk_data"),
]


def key_audit(star: SalesStar) -> DataFrame:
    """NULL and duplicated primary keys of the four dimensions.

    Over clean lines, one scan explodes each line into its four dimension
    attribute tuples, keeps the distinct tuples (combined on the map side), and
    hashes the keys once per distinct tuple; a stored star audits its tables.
    """
    if not star.has_clean_lines:
        parts = [audit_keys(name, getattr(star, name), key) for name, key in DIMENSION_KEYS]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
    t = trim_spaces
    none = F.lit(None).cast("string")
    c = F.col
    def attrs(name: str, a1: Column, a2: Column, a3: Column, present: Column) -> Column:
        return F.struct(F.lit(name).alias("d"), a1.alias("a1"), a2.alias("a2"), a3.alias("a3"), present.alias("ok"))

    tuples = F.array(
        attrs("dim_customer", t(c("nome_completo")), none, none, c("nome_completo").isNotNull()),
        attrs("dim_product", t(c("produto")), t(c("categoria")), t(c("marca")),
              c("produto").isNotNull() & c("categoria").isNotNull() & c("marca").isNotNull()),
        attrs("dim_location", t(c("pais")), t(c("continente")), none, c("pais").isNotNull() & c("continente").isNotNull()),
        attrs("dim_calendar", c("data_venda").cast("string"), none, none, c("data_venda").isNotNull()),
    )
    rows = star.clean.select(F.inline(tuples)).where("ok").drop("ok").distinct()
    key = (
        F.when(c("d") == "dim_product", surrogate_key("a1", "a2", "a3"))
        .when(c("d") == "dim_location", surrogate_key("a1", "a2"))
        .otherwise(F.md5("a1"))
    )
    per_key = rows.groupBy("d", key.alias("k")).agg(F.count(F.lit(1)).alias("n"))
    aggs = []
    for name, _ in DIMENSION_KEYS:
        mine = c("d") == name
        aggs += [
            F.coalesce(F.sum(F.when(mine, c("n"))), F.lit(0)).cast("bigint").alias(f"{name}__rows"),
            F.coalesce(F.sum(F.when(mine & c("k").isNull(), c("n"))), F.lit(0)).cast("bigint").alias(f"{name}__null"),
            F.count_if(mine & c("k").isNotNull() & (c("n") > 1)).cast("bigint").alias(f"{name}__dup"),
        ]
    wide = per_key.agg(*aggs)
    out_rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("dimension"),
                c(f"{name}__rows").alias("rows"),
                c(f"{name}__null").alias("null_keys"),
                c(f"{name}__dup").alias("duplicated_keys"),
            )
            for name, _ in DIMENSION_KEYS
        ]
    )
    return wide.select(F.inline(out_rows))


def file_ingest_summary(star: SalesStar, files: DataFrame) -> DataFrame:
    """Per dropped file: landing time, lines read, kept and dropped (header-only files give zeros)."""
    lines = flagged_lines(star.typed, carry=("source_file",))
    per_file = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines_read"), F.count_if("_kept").alias("lines_kept")
    )
    j = files.select("source_file", "landed_at").join(per_file, "source_file", "left")
    read = F.coalesce(F.col("lines_read"), F.lit(0)).cast("bigint")
    kept_n = F.coalesce(F.col("lines_kept"), F.lit(0)).cast("bigint")
    return j.select("source_file", "landed_at", read.alias("lines_read"), kept_n.alias("lines_kept"), (read - kept_n).alias("lines_dropped"))


DUPLICATE_FIELDS = [
    ("data_da_venda", "data_venda"),
    ("produto", "produto"),
    ("categoria", "categoria"),
    ("preco_unitario", "preco_unitario"),
    ("custo_unitario", "custo_unitario"),
    ("marca", "marca"),
    ("qtd_vendida", "quantidade"),
    ("nome_cliente", "cliente"),
    ("localidade", "localidade"),
    ("unnamed_9", "unnamed_9"),
]


def duplicate_lines_report(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Combinations of the ten CSV fields sent more than once, with copies, files and first landing.

    Grouping treats NULL as equal to NULL. A count by hash first leaves out the lines that
    were sent once, so only repeated ones are exchanged whole. These are combined per
    (fields, file) so the file table joins at most one row per file and combination.
    """
    fields = [src for src, _ in DUPLICATE_FIELDS]
    hashed = raw.withColumn("_hash", F.xxhash64(*fields))
    again = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_hash")
    per_file = hashed.join(again, "_hash", "left_semi").groupBy(*fields, "source_file").agg(F.count(F.lit(1)).alias("_n"))
    landed = per_file.join(files.select("source_file", "landed_at"), "source_file", "left")
    combos = landed.groupBy(*fields).agg(
        F.sum("_n").cast("bigint").alias("occurrences"),
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.min("landed_at").alias("first_landed_at"),
    )
    return combos.where(F.col("occurrences") > 1).select(
        *[F.col(src).alias(dst) for src, dst in DUPLICATE_FIELDS], "occurrences", "files", "first_landed_at"
    )


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def late_sales_by_month(star: SalesStar, files: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per sale month: clean lines and revenue, and those that landed more than N days late."""
    per_file_day = star.clean.groupBy("source_file", "data_venda").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("receita").alias("_r")
    )
    j = per_file_day.join(files.select("source_file", "landed_at"), "source_file", "left")
    late = F.datediff(utc_date(F.col("landed_at")), F.col("data_venda")) > late_after_days
    return (
        j.groupBy(F.year("data_venda").alias("ano"), F.month("data_venda").alias("mes"))
        .agg(
            F.sum("_n").cast("bigint").alias("linhas"),
            F.coalesce(F.sum(F.when(late, F.col("_n"))), F.lit(0)).cast("bigint").alias("linhas_atrasadas"),
            F.sum("_r").cast(MONEY).alias("receita_total"),
            F.sum(F.when(late, F.col("_r"))).cast(MONEY).alias("receita_atrasada"),
        )
        .orderBy("ano", "mes")
    )


def name_parse_failures(star: SalesStar) -> DataFrame:
    """Raw customer and location texts that kept lines could not split, with lines and revenue."""
    carry = ("source_file", "cliente", "localidade")
    kept = clean_ops.clean_sales(star.typed.select(*carry, *[c for c in clean_ops.TYPED_COLUMNS if c not in carry]), carry=carry)
    rows = F.array(
        F.struct(
            F.lit("cliente").alias("field"),
            F.col("cliente").alias("raw_value"),
            F.col("nome_completo").isNull().alias("failed"),
        ),
        F.struct(
            F.lit("localidade").alias("field"),
            F.col("localidade").alias("raw_value"),
            (F.col("pais").isNull() | F.col("continente").isNull()).alias("failed"),
        ),
    )
    exploded = kept.select(F.inline(rows), "receita").where("failed")
    return (
        exploded.groupBy("field", "raw_value")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("receita").cast(MONEY).alias("receita_total"))
        .orderBy("field", F.col("lines").desc(), "raw_value")
    )


def suspect_prices(star: SalesStar, factor: int = 5, min_lines: int = 5) -> DataFrame:
    """Clean lines whose price or cost is more than ``factor`` times the product's median, or less than that part of it.

    Products with fewer than ``min_lines`` lines are not judged. Medians are exact; they are
    merged from counts per distinct value, so a product that many lines share stays small. The
    join back to the lines is left to adaptive execution, which splits a skewed product.
    """
    usual = (
        star.clean.groupBy("produto")
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.median("preco_unitario").cast("decimal(11,3)").alias("preco_usual"),
            F.median("custo_unitario").cast("decimal(11,3)").alias("custo_usual"),
        )
        .where(F.col("_lines") >= min_lines)
    )
    reasons = []
    for what, value in (("preco", "preco_unitario"), ("custo", "custo_unitario")):
        reasons.append(F.when(F.col(value) > F.col(f"{what}_usual") * factor, f"{what}_alto"))
        reasons.append(F.when(F.col(value) * factor < F.col(f"{what}_usual"), f"{what}_baixo"))
    judged = star.clean.join(usual, "produto").withColumn("motivos", F.array_compact(F.array(*reasons)))
    return judged.where(F.size("motivos") > 0).select(
        "source_file", "line_no", "produto", "preco_unitario", "preco_usual", "custo_unitario", "custo_usual", "receita", "motivos"
    )
