"""Each report equals its DuckDB reference SQL over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from retailstar.plans import jobs
from retailstar.plans.reference_sql import PROFIT_BRIDGE_SQL, REFERENCE_SQL

TABLES = ["erp_sale_rows", "erp_drop_files", "refresh_runs"]


def _normalize(rows):
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float):
                v = round(v, 9)
            if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
                v = v.replace(tzinfo=None)
            vals.append(None if v is None else str(v))
        out.append(tuple(vals))
    return sorted(out, key=lambda t: tuple("" if x is None else x for x in t))


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(small_dir, t)}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_report_matches_reference_sql(spark, duck, small_dir, name):
    want = _normalize(duck.execute(REFERENCE_SQL[name]).fetchall())
    got = _normalize([tuple(r) for r in getattr(jobs, name)(spark, small_dir).collect()])
    assert len(got) == len(want)
    assert got == want


def test_profit_bridge_matches_reference_sql(spark, duck, small_dir):
    """Its effects are sums of doubles, so they are compared to a thousandth."""
    want = sorted(duck.execute(PROFIT_BRIDGE_SQL).fetchall())
    got = sorted(tuple(r) for r in jobs.profit_bridge(spark, small_dir).collect())
    assert [r[:2] for r in got] == [r[:2] for r in want]
    for g, w in zip(got, want):
        assert [float(v) for v in g[2:]] == pytest.approx([float(v) for v in w[2:]], abs=1e-3)
