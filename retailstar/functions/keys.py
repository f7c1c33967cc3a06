"""Surrogate keys: lower-case hex MD5 of trimmed parts joined by a pipe."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "|"


def key_text(*parts: Column | str) -> Column:
    """The text ``p1|p2|...`` that a surrogate key is the MD5 of; NULL when any part is NULL.

    Two rows share a key exactly when they share this text, so groups can form
    on it without hashing every line.

    ``concat`` is used rather than ``concat_ws`` because ``concat_ws`` skips NULL
    parts and would give a key to an incomplete row. Parts that contain a pipe can
    share a key; the key audit reports such collisions.
    """
    cols: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit(KEY_SEPARATOR))
        cols.append(F.col(p) if isinstance(p, str) else p)
    return F.concat(*cols)


def surrogate_key(*parts: Column | str) -> Column:
    """MD5 of :func:`key_text`; NULL when any part is NULL."""
    return F.md5(key_text(*parts))


def date_key(d: Column | str) -> Column:
    """Calendar key: MD5 of the date's ``yyyy-MM-dd`` text."""
    d = F.col(d) if isinstance(d, str) else d
    return F.md5(d.cast("string"))
