"""Calendar parts and Portuguese month names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese month names, January to December, capitalized as the reports show them.
MONTH_NAMES_PT = [
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
]


def month_name_pt(d: Column | str) -> Column:
    """Portuguese name of the month of a date."""
    d = F.col(d) if isinstance(d, str) else d
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES_PT]), F.month(d))
