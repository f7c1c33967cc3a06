"""Exact numeric helpers: strict text parsing, cents and half-away-from-zero ratios.

Spark's decimal division keeps a limited scale, and a product such as
``ratio * 100`` loses more, so ``round(a / b * 100, 2)`` can round twice and
miss by a cent on rare half-way values. The helpers here compute the rounded
quotient in whole integers and correct the last digit, so results are exact at
any volume while staying inside JVM expressions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with a point as separator: optional sign, digits, optional
# fraction. Decimal commas ('12,50'), thousands groups and exponents are not numbers.
DECIMAL_TEXT = r"^ *[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+) *$"

# A calendar date written year-month-day, surrounding spaces allowed.
ISO_DATE_TEXT = r"^ *[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} *$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text_to_double(c: Column | str) -> Column:
    """DOUBLE of a decimal text with a point separator, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast("double"))


def iso_text_to_date(c: Column | str) -> Column:
    """DATE of a valid ``yyyy-mm-dd`` text, else NULL (``dd/mm/yyyy``, ``2023-02-29``)."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_TEXT), F.trim(c).try_cast("date"))


def to_cents(c: Column | str, precision: int = 10) -> Column:
    """Round a DOUBLE half up to cents on its shortest decimal form; NULL on overflow."""
    return _col(c).try_cast(f"decimal({precision},2)")


def from_cents(c: Column) -> Column:
    """The amount of a whole number of cents, as decimal(30,2)."""
    return (c.cast("decimal(28,0)") * F.lit(Decimal("0.01"))).cast("decimal(30,2)")


def _unscaled(c: Column, scale: int) -> Column:
    """The integer ``c * 10**scale`` as decimal(38,0); exact for a value of that scale."""
    return (c * F.lit(10**scale)).cast("decimal(38,0)")


def rounded_quotient(a: Column, b: Column, multiplier: int) -> Column:
    """``a * multiplier / b`` rounded half away from zero to a whole number, exactly.

    ``a`` and ``b`` must be integral (decimal(38,0) or long). NULL when ``b`` is 0
    or either side is NULL. The first quotient comes from Spark's decimal division
    and is corrected by one in either direction with exact products.
    """
    num = F.abs(a).cast("decimal(38,0)")
    den = F.abs(b).cast("decimal(38,0)")
    n = num * F.lit(2 * multiplier) + den
    d = den * F.lit(2)
    q0 = F.floor(n / d)
    q = (
        F.when((q0 + F.lit(1)) * d <= n, q0 + F.lit(1))
        .when(q0 * d > n, q0 - F.lit(1))
        .otherwise(q0)
    )
    negative = (a < 0) != (b < 0)
    signed = F.when(negative, -q).otherwise(q)
    return F.when(b != 0, signed)


def rounded_quotient_long(a: Column, b: Column, multiplier: int) -> Column:
    """``a * multiplier / b`` rounded half away from zero, in exact 64-bit arithmetic.

    For longs ``a`` and ``b`` with ``|a| * 2 * multiplier + |b|`` below 2**63; a
    line's cents qualify. Half of ``b`` is added away from zero, then whole division
    cuts the fraction off. NULL when ``b`` is 0 or either side is NULL.
    """
    half = F.when((a < 0) == (b < 0), b).otherwise(-b)
    return F.when(b != 0, F.call_function("div", a * F.lit(2 * multiplier) + half, b * F.lit(2)))


def percent(num: Column, den: Column, places: int = 2, precision: int = 27, scale: int = 2) -> Column:
    """``num / den * 100`` rounded half away from zero to ``places``, as decimal(precision, places).

    ``num`` and ``den`` are decimals of the same ``scale``. NULL when ``den`` is 0
    or NULL, or when ``num`` is NULL.
    """
    q = rounded_quotient(_unscaled(num, scale), _unscaled(den, scale), 100 * 10**places)
    step = Decimal(1).scaleb(-places)
    return (q * F.lit(step)).try_cast(f"decimal({precision},{places})")


def mean_rounded(total: Column, count: Column, places: int = 2, precision: int = 21, scale: int = 2) -> Column:
    """``total / count`` rounded half away from zero to ``places``; ``total`` has ``scale``."""
    q = rounded_quotient(_unscaled(total, scale), count.cast("decimal(38,0)"), 10 ** (places - scale) if places >= scale else 1)
    step = Decimal(1).scaleb(-places)
    return (q * F.lit(step)).try_cast(f"decimal({precision},{places})")
