"""The sales star as one lazy bundle of DataFrames, built from landed ERP lines.

Nothing is computed when the bundle is made: each attribute is a lazy plan over
the raw lines, and Spark prunes the columns and operators a job does not use.
A stored star (see :mod:`retailstar.plans.refresh`) can be wrapped the same way
with :meth:`SalesStar.from_tables`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstar.operators import clean as clean_ops
from retailstar.operators import star as star_ops
from retailstar.functions.calendar import month_name_pt
from retailstar.functions.keys import key_text, surrogate_key
from retailstar.functions.numeric import from_cents
from retailstar.functions.text import trim_spaces
from retailstar.operators.metrics import merge_totals, partial_totals, rollup_lines, totals_through
from retailstar.sources import erp

LINEAGE = ("source_file", "line_no")


@dataclass
class SalesStar:
    """Raw, typed, clean, dimension and fact frames of one sales data set."""

    raw: DataFrame | None = None
    _tables: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def from_raw(cls, raw: DataFrame) -> SalesStar:
        """A star derived from ERP lines with the ten raw text columns (and lineage)."""
        return cls(raw=raw)

    @classmethod
    def from_typed(cls, typed: DataFrame) -> SalesStar:
        """A star derived from typed raw lines (the stored raw sales table)."""
        star = cls(raw=None)
        star.__dict__["typed"] = typed
        return star

    @classmethod
    def from_data_dir(cls, spark: SparkSession, data_dir: str) -> SalesStar:
        """A star derived from the landed line table in ``data_dir``."""
        return cls.from_raw(erp.read_sale_rows(spark, data_dir))

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> SalesStar:
        """A star over stored tables: keys ``clean_sales``, ``fact_sales`` and ``dim_*``."""
        return cls(raw=None, _tables=dict(tables))

    def of_files(self, files: DataFrame) -> SalesStar:
        """The same star from only those ERP lines whose ``source_file`` is in ``files``."""
        if self.raw is None:
            raise ValueError("picking files needs the raw lines")
        return SalesStar.from_raw(self.raw.join(files.select("source_file"), "source_file", "left_semi"))

    def _carry(self) -> tuple[str, ...]:
        source = self.raw if self.raw is not None else self.__dict__.get("typed")
        return tuple(c for c in LINEAGE if source is not None and c in source.columns)

    @property
    def has_clean_lines(self) -> bool:
        """True when the star is derived from lines (not read from stored star tables)."""
        return self.raw is not None or "typed" in self.__dict__

    @cached_property
    def typed(self) -> DataFrame:
        if self.raw is None:
            raise ValueError("typed lines need the raw lines")
        return clean_ops.standardize(self.raw, carry=self._carry())

    @cached_property
    def clean(self) -> DataFrame:
        if "clean_sales" in self._tables:
            return self._tables["clean_sales"]
        carry = self._carry()
        return clean_ops.clean_sales(self.typed.select(*carry, *clean_ops.TYPED_COLUMNS), carry=carry)

    @cached_property
    def clean_lines(self) -> DataFrame:
        """Clean lines in the clean table's columns only."""
        return self.clean.select(*clean_ops.CLEAN_COLUMNS)

    @cached_property
    def fact(self) -> DataFrame:
        if "fact_sales" in self._tables:
            return self._tables["fact_sales"]
        return star_ops.fact_sales(self.clean)

    @cached_property
    def dim_customer(self) -> DataFrame:
        if "dim_customer" in self._tables:
            return self._tables["dim_customer"]
        return star_ops.dim_customer(self.clean)

    @cached_property
    def dim_product(self) -> DataFrame:
        if "dim_product" in self._tables:
            return self._tables["dim_product"]
        return star_ops.dim_product(self.clean)

    @cached_property
    def dim_location(self) -> DataFrame:
        if "dim_location" in self._tables:
            return self._tables["dim_location"]
        return star_ops.dim_location(self.clean)

    @cached_property
    def dim_calendar(self) -> DataFrame:
        if "dim_calendar" in self._tables:
            return self._tables["dim_calendar"]
        return star_ops.dim_calendar(self.clean)


def _calendar_parts(d: Column) -> dict[str, Column]:
    return {
        "data_id": d,
        "dia": F.dayofmonth(d),
        "mes": F.month(d),
        "ano": F.year(d),
        "trimestre": F.quarter(d),
        "nome_mes": month_name_pt(d),
    }


def _dimension_spec(dimension: str, by: Sequence[str]):
    """Attributes, surrogate key and presence filter of a dimension, as line expressions."""
    t = trim_spaces
    if dimension == "product":
        attrs = {"produto": t(F.col("produto")), "categoria": t(F.col("categoria")), "marca": t(F.col("marca"))}
        present = F.col("produto").isNotNull() & F.col("categoria").isNotNull() & F.col("marca").isNotNull()
        return attrs, surrogate_key, present
    if dimension == "location":
        attrs = {"pais": t(F.col("pais")), "continente": t(F.col("continente"))}
        return attrs, surrogate_key, F.col("pais").isNotNull() & F.col("continente").isNotNull()
    if dimension == "customer":
        return {"nome_completo": t(F.col("nome_completo"))}, None, F.col("nome_completo").isNotNull()
    if dimension == "calendar":
        parts = _calendar_parts(F.col("data_venda"))
        return {n: parts[n] for n in by}, None, F.col("data_venda").isNotNull()
    raise ValueError(f"unknown dimension {dimension!r}")


_KEYS = {"product": "sk_produto", "location": "sk_localidade", "customer": "sk_cliente", "calendar": "sk_data"}


def _dimension_frame(star: SalesStar, dimension: str) -> DataFrame:
    return {
        "product": star.dim_product,
        "location": star.dim_location,
        "customer": star.dim_customer,
        "calendar": star.dim_calendar,
    }[dimension]


def star_totals(star: SalesStar, dimension: str, by: Sequence[str], by_line: Sequence[str] = ()) -> DataFrame:
    """Fact totals grouped by dimension attributes ``by`` and line keys ``by_line``.

    ``by_line`` holds calendar parts (``data_id``, ``ano``, ``mes``, ...) and may
    hold ``sk_cliente``, which keeps only lines with a customer. Totals per customer
    are combined per customer and dimension key, then joined to the dimension, so no
    task gathers the customers of a popular product. Other totals over clean lines: one map-side-combined aggregate by the dimension's own attributes yields both
    the dimension and its totals, so the lines are read once and MD5 keys are
    computed per group, not per line; over a stored star, the fact is combined
    per key and joined to the stored dimensions. Both give what a keyed inner
    join of fact and dimension gives, a key shared by two dimension rows included.
    """
    by_customer = "sk_cliente" in by_line
    months = [c for c in by_line if c != "sk_cliente"]
    if star.has_clean_lines and not by_customer:
        attrs, key, present = _dimension_spec(dimension, by)
        parts = _calendar_parts(F.col("data_venda"))
        return rollup_lines(star.clean, attrs, by, {n: parts[n] for n in months}, key, present)
    key_col = _KEYS[dimension]
    fact = star.fact.where(F.col(key_col).isNotNull())
    fact_keys = ["sk_cliente"] if by_customer else []
    if by_customer:
        fact = fact.where(F.col("sk_cliente").isNotNull())
    if not months and not fact_keys:
        return totals_through(fact, key_col, _dimension_frame(star, dimension), by)
    if not months:
        part = partial_totals(fact, [key_col, *fact_keys])
        joined = part.join(_dimension_frame(star, dimension).select(key_col, *by), key_col)
        return merge_totals(joined, [*by, *fact_keys])
    part = partial_totals(fact, [key_col, "sk_data", *fact_keys])
    joined = part.join(_dimension_frame(star, dimension).select(key_col, *by), key_col)
    dated = joined.join(star.dim_calendar.select("sk_data", *months), "sk_data")
    return merge_totals(dated, [*by, *months, *fact_keys])


def customer_days(star: SalesStar) -> DataFrame:
    """Lines with a customer combined per (customer, sale date), with the sums features need.

    Columns: sk_cliente, data_id, ano, mes, n, receita, receita_n, lucro,
    quantidade, margem, margem_n.
    """
    if star.has_clean_lines:
        lines = star.clean.where(F.col("nome_completo").isNotNull())
        margin = star_ops.line_margin(F.col("lucro"), F.col("receita"))
        per = lines.groupBy(trim_spaces("nome_completo").alias("_nome"), F.col("data_venda").alias("data_id")).agg(
            *_day_sums(F.col("receita"), F.col("lucro"), F.col("quantidade"), margin)
        )
        per = per.withColumn("sk_cliente", F.md5("_nome")).drop("_nome")
    else:
        fact = star.fact.where(F.col("sk_cliente").isNotNull())
        per = fact.groupBy("sk_cliente", "sk_data").agg(
            *_day_sums(F.col("receita"), F.col("lucro"), F.col("quantidade"), F.col("margem_percentual"))
        )
        per = per.join(star.dim_calendar.select("sk_data", "data_id"), "sk_data").drop("sk_data")
    return per.withColumn("ano", F.year("data_id")).withColumn("mes", F.month("data_id"))


def _day_sums(receita: Column, lucro: Column, quantidade: Column, margem: Column) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum(receita).alias("receita"),
        F.count(receita).alias("receita_n"),
        F.sum(lucro).alias("lucro"),
        F.sum(quantidade).alias("quantidade"),
        F.sum(margem).alias("margem"),
        F.count(margem).alias("margem_n"),
    ]


def customer_months(star: SalesStar, until: Column | None = None) -> DataFrame:
    """Lines combined per (customer, calendar month), the grain of features and cohorts.

    Columns: ``cliente`` (the trimmed name over clean lines, the customer key over
    a stored star, NULL for lines without a customer), ``inicio`` (first day of the
    month), the sums of :func:`_day_sums`, ``primeira`` and ``ultima`` (first and
    last sale date) and ``produtos_novos``, the product keys that the customer had
    never bought before that month. ``until`` leaves out later lines.

    Lines are exchanged once, by customer and product, and sorted by date there, which
    shows the first line of each product. Then they are combined per month. Money is
    summed in whole cents, which takes less room and time than decimals; a sum can
    hold 900 million lines of the largest revenue. Lines without a customer need no
    product; they are dealt out by month and price.
    """
    spread = F.concat_ws("|", F.trunc("data_venda" if star.has_clean_lines else "data_id", "month"), F.col("preco_unitario") % 8)
    measures = [*[(F.col(c) * F.lit(100)).cast("bigint").alias(c) for c in ("receita", "lucro")], F.col("quantidade")]
    if star.has_clean_lines:
        named = F.col("nome_completo").isNotNull()
        product = key_text(trim_spaces("produto"), trim_spaces("categoria"), trim_spaces("marca"))
        lines = star.clean.select(
            F.when(named, trim_spaces("nome_completo")).alias("cliente"),
            F.when(named, product).otherwise(spread).alias("produto"),
            F.col("data_venda").alias("data_id"),
            *measures,
        )
    else:
        lines = star.fact.join(star.dim_calendar.select("sk_data", "data_id"), "sk_data").select(
            F.col("sk_cliente").alias("cliente"),
            F.when(F.col("sk_cliente").isNotNull(), F.col("sk_produto")).otherwise(spread).alias("produto"),
            "data_id",
            *measures,
        )
    if until is not None:
        lines = lines.where(F.col("data_id") <= until)
    earlier = Window.partitionBy("cliente", "produto").orderBy("data_id")
    first_line = F.col("cliente").isNotNull() & F.col("produto").isNotNull() & (F.row_number().over(earlier) == 1)
    months = (
        lines.repartition("cliente", "produto")
        .select("*", star_ops.margin_of_cents(F.col("lucro"), F.col("receita")).alias("margem"), first_line.cast("bigint").alias("_novo"))
        .groupBy("cliente", F.trunc("data_id", "month").alias("inicio"))
        .agg(
            *_day_sums(*[F.col(c) for c in ("receita", "lucro", "quantidade", "margem")]),
            F.min("data_id").alias("primeira"),
            F.max("data_id").alias("ultima"),
            F.sum("_novo").alias("produtos_novos"),
        )
    )
    return months.withColumns({c: from_cents(F.col(c)) for c in ("receita", "lucro", "margem")})


def latest_sale_date(star: SalesStar) -> Column:
    """Scalar subquery: the latest sale date over all fact lines."""
    if star.has_clean_lines:
        return star.clean.agg(F.max("data_venda")).scalar()
    keys = star.fact.select("sk_data").distinct()
    return keys.join(star.dim_calendar.select("sk_data", "data_id"), "sk_data").agg(F.max("data_id")).scalar()
