"""Text helpers for ERP fields: trimming, name reordering and location splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(F.col(c) if isinstance(c, str) else c)


def reorder_name(c: Column | str) -> Column:
    """Turn ``"Surname, Given"`` into ``"Given Surname"`` without trimming.

    The text after the first comma (up to any second comma), one space, then the
    text before the first comma. NULL when the text has no comma or is NULL, so a
    third part such as ``", Filho"`` is lost and a bare name gets no customer.
    """
    parts = F.split(F.col(c) if isinstance(c, str) else c, ",")
    return F.concat(F.get(parts, 1), F.lit(" "), F.get(parts, 0))


LOCATION_SEPARATOR = " - "


def location_part(c: Column | str, index: int) -> Column:
    """Zero-based part of a ``"Country - Continent"`` text split on ``" - "``.

    A bare hyphen (``Guiné-Bissau``) does not split. Part 0 is the whole text when
    there is no separator; part 1 is then NULL.
    """
    parts = F.split(F.col(c) if isinstance(c, str) else c, LOCATION_SEPARATOR)
    return F.get(parts, index)
