"""Scalar helpers: strict parsing, exact rounding, keys, names and locations."""

from __future__ import annotations

import hashlib
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.functions.calendar import month_name_pt
from retailstar.functions.keys import surrogate_key
from retailstar.functions.numeric import (
    decimal_text_to_double,
    iso_text_to_date,
    mean_rounded,
    percent,
    rounded_quotient_long,
)
from retailstar.functions.text import location_part, reorder_name


def _half_away(x: Fraction, places: int) -> Decimal:
    scaled = abs(x) * 10**places
    q = int(scaled)
    if scaled - q >= Fraction(1, 2):
        q += 1
    return (Decimal(q if x >= 0 else -q)).scaleb(-places)


def test_decimal_text_parsing(spark):
    texts = ["12.50", "12,50", " 3 ", "3.0", "-1", "1e5", "NaN", "", None, "9.9.9", ".5", "+2."]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(decimal_text_to_double("t")).collect()]
    assert got == [12.5, None, 3.0, 3.0, -1.0, None, None, None, None, None, 0.5, 2.0]


def test_iso_dates(spark):
    texts = ["2024-01-15", " 2024-01-15 ", "15/01/2024", "2023-02-29", "2024-02-29", "2024", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [str(r[0]) if r[0] else None for r in df.select(iso_text_to_date("t")).collect()]
    assert got == ["2024-01-15", "2024-01-15", None, None, "2024-02-29", None, None]


def test_name_and_location_parts(spark):
    rows = [("Silva, Ana", "Brasil - América do Sul"), ("Silva,Ana", "Guiné-Bissau - África"), ("Madalena", "Portugal"),
            ("Falcão Correia, Quitéria, Filho", "Brasil-América do Sul"), (None, None)]
    df = spark.createDataFrame(rows, "c string, l string")
    got = df.select(reorder_name("c"), location_part("l", 0), location_part("l", 1)).collect()
    assert [tuple(r) for r in got] == [
        (" Ana Silva", "Brasil", "América do Sul"),
        ("Ana Silva", "Guiné-Bissau", "África"),
        (None, "Portugal", None),
        (" Quitéria Falcão Correia", "Brasil-América do Sul", None),
        (None, None, None),
    ]


def test_surrogate_key_is_null_when_any_part_is_null(spark):
    df = spark.createDataFrame([("a", "b"), ("a", None)], "x string, y string")
    got = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    assert got[0] == hashlib.md5("a|b".encode("utf-8")).hexdigest()
    assert got[1] is None


def test_month_names(spark):
    df = spark.createDataFrame([(f"2024-{m:02d}-01",) for m in range(1, 13)], "d string").select(F.col("d").cast("date").alias("d"))
    names = [r[0] for r in df.select(month_name_pt("d")).collect()]
    assert names[0] == "Janeiro" and names[2] == "Março" and names[11] == "Dezembro"


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**10, 10**10), st.integers(1, 10**10)), min_size=1, max_size=40))
def test_percent_is_exact(spark, pairs):
    schema = T.StructType([T.StructField("a", T.DecimalType(20, 2)), T.StructField("b", T.DecimalType(20, 2))])
    rows = [(Decimal(a).scaleb(-2), Decimal(b).scaleb(-2)) for a, b in pairs]
    df = spark.createDataFrame(rows, schema)
    got = [r[0] for r in df.select(percent(F.col("a"), F.col("b"))).collect()]
    want = [_half_away(Fraction(a, b) * 100, 2) for a, b in pairs]
    assert got == want


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**10, 10**10), st.integers(1, 10**10)), min_size=1, max_size=40))
def test_long_quotient_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(rounded_quotient_long(F.col("a"), F.col("b"), 10000)).collect()]
    want = [int(_half_away(Fraction(a * 10000, b), 0)) for a, b in pairs]
    assert got == want


def test_mean_rounded_to_six_places(spark):
    schema = T.StructType([T.StructField("s", T.DecimalType(20, 2)), T.StructField("n", T.LongType())])
    df = spark.createDataFrame([(Decimal("10.00"), 3), (Decimal("-0.01"), 7), (Decimal("1.00"), 0)], schema)
    got = [r[0] for r in df.select(mean_rounded(F.col("s"), F.col("n"), places=6, precision=14)).collect()]
    want = [(Decimal("10.00") / 3).quantize(Decimal("0.000001"), ROUND_HALF_UP), Decimal("-0.001429"), None]
    assert got == want


def test_long_quotient_is_exact_beyond_doubles(spark):
    df = spark.createDataFrame([(300_000_000_000_001, 1), (-300_000_000_000_001, 1)], "a long, b long")
    got = [r[0] for r in df.select(rounded_quotient_long(F.col("a"), F.col("b"), 10000)).collect()]
    assert got == [3_000_000_000_000_010_000, -3_000_000_000_000_010_000]
