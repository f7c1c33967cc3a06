"""Joins with tables that may be small enough to send to every task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Up to so many narrow rows, about 100 MB, are sent; a larger table is joined by shuffle.
SMALL_TABLE_ROWS = 2_000_000


def sent_if_small(table: DataFrame) -> DataFrame:
    """Mark a stored table of a few narrow columns for broadcast if it is small; else Spark joins it by shuffle."""
    return F.broadcast(table) if table.count() <= SMALL_TABLE_ROWS else table


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in ``ids``, with all their columns. Rows without an id stay."""
    return docs.join(sent_if_small(ids.select("doc_id").distinct().checkpoint()), "doc_id", "left_anti").select(
        *[F.col(f"`{c}`") for c in docs.columns]
    )
