"""A small invented ERP feed covering the cleaning rules and their edge cases.

The names, places and amounts are made up for the tests. Each line is the ten
raw CSV fields in the usual header order; ``EDGE_CSV`` is the same feed as a
CSV file with its header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailstar.sources.erp import RAW_FIELDS, SALE_ROWS_SCHEMA

EDGE_LINES = [
    ("2024-01-15", "Mouse", "Periféricos", "50.00", "30.00", "Acme", "2", "Silva, Ana", "Brasil - América do Sul", None),
    ("2024-01-15", "Mouse", "Periféricos", "50.00", "30.00", "Acme", "2", "Silva, Ana", "Brasil - América do Sul", None),
    ("2024-03-02", " Mouse ", "Periféricos", "50.00", "30.00", " Acme", "1", "Silva,Ana", "Brasil - América do Sul", None),
    ("2024-03-05", "Cabo", "Acessórios", "10.00", "4.00", "Beta", "2.7", "Costa, Rui", "Guiné-Bissau - África", None),
    ("2024-03-05", "Cabo", "Acessórios", "10.00", "4.00", "Beta", "0.5", "Costa, Rui", "Portugal - Europa", None),
    ("2024-03-06", "Brinde", "Acessórios", "0", "5.00", "Beta", "1", "Costa, Rui", "Portugal - Europa", None),
    ("2024-03-07", "Cabo", "Acessórios", "1.00", "20.00", "Beta", "1", "Costa, Rui", "Portugal - Europa", None),
    ("2025-01-10", "Mouse", "Periféricos", "1.005", "0.50", "Acme", "1", "Madalena", "Portugal", None),
    ("15/01/2024", "Mouse", "Periféricos", "50.00", "30.00", "Acme", "1", "Silva, Ana", "Brasil - América do Sul", None),
    ("2024-01-16", "Mouse", "Periféricos", "50.00", "30.00", "Acme", None, "Silva, Ana", "Brasil - América do Sul", None),
    ("2024-01-16", None, "Periféricos", "50.00", "30.00", "Acme", "1", "Silva, Ana", "Brasil - América do Sul", None),
    ("2024-01-16", "Mouse", None, "50.00", "30.00", None, "1", "Silva, Ana", "Brasil - América do Sul", None),
    ("2024-01-16", "Mouse", "Periféricos", "-1.00", "30.00", "Acme", "1", "Silva, Ana", "Brasil - América do Sul", None),
    ("2024-01-16", "Mouse", "Periféricos", "50.00", None, "Acme", "1", "Silva, Ana", "Brasil - América do Sul", None),
    ("2025-01-12", "Servidor", "Informática", "60000000.00", "50000000.00", "Acme", "2", "Costa, Rui", "Portugal - Europa", None),
]

HEADER = "Data da Venda,Produto,Categoria,PrecoUnitario,Custo Unitário,Marca,Qtd. Vendida,Nome Cliente,Localidade,Unnamed: 9"


def _csv_field(v: str | None) -> str:
    if v is None:
        return ""
    if v == "" or any(ch in v for ch in ',"\n') or v != v.strip(" "):
        return '"' + v.replace('"', '""') + '"'
    return v


def edge_csv(header: str = HEADER, order: list[int] | None = None) -> str:
    """The feed as CSV text; ``order`` picks and orders the fields to match ``header``."""
    idx = order if order is not None else list(range(10))
    lines = [header] + [",".join(_csv_field(line[i]) for i in idx) for line in EDGE_LINES]
    return "\n".join(lines) + "\n"


def edge_rows(spark: SparkSession, source_file: str = "vendas_erp_20250112_n000_000000.csv") -> DataFrame:
    """The feed as landed line rows (source_file, line_no, ten raw fields)."""
    rows = [(source_file, i + 1, *line) for i, line in enumerate(EDGE_LINES)]
    return spark.createDataFrame(rows, SALE_ROWS_SCHEMA)


assert len(RAW_FIELDS) == 10
