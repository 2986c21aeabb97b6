"""Approximate queries stay within their stated error of brute-force exact answers."""

from __future__ import annotations

import math

import pytest

from eventlift.operators.bills_sql import DAILY_CTE
from eventlift.plans import reports
from tests.conftest import data_dir, duck_for


def _rank_ok(value, values, q) -> bool:
    """``value`` is one of ``values`` with rank within 0.01 n + 1 of ceil(q n)."""
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(sorted(values)) if math.isclose(v, value, rel_tol=1e-12, abs_tol=1e-9)]
    return any(abs(r - target) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_period_quartiles_within_rank_error(spark, folder):
    d = data_dir(folder)
    con = duck_for(d)
    exact = {}
    for store, period, rev in con.execute(f"WITH {DAILY_CTE} SELECT store_id, period_name, revenue::DOUBLE FROM daily "
                                          "WHERE revenue IS NOT NULL").fetchall():
        exact.setdefault((store, period), []).append(rev)
    rows = reports.approx_period_median(spark, d).collect()
    assert len(rows) == len(exact)
    for r in rows:
        vals = exact[(r.store_id, r.period_name)]
        assert r.n_days == len(vals)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(v, vals, q), (r, q)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_bills_within_five_percent(spark, folder):
    d = data_dir(folder)
    con = duck_for(d)
    exact = {
        (s, dt): (n, k)
        for s, dt, n, k in con.execute(
            f"WITH {DAILY_CTE} SELECT store_id, date, bill_rows, distinct_bills FROM daily"
        ).fetchall()
    }
    rows = reports.approx_distinct_bills(spark, d).collect()
    assert len(rows) == len(exact)
    for r in rows:
        n, k = exact[(r.store_id, r.date)]
        assert r.bills == n
        if k == 0:
            assert r.approx_distinct_bills == 0
        else:
            assert abs(r.approx_distinct_bills - k) <= 0.05 * k


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_region_deciles_within_rank_error(spark, folder):
    d = data_dir(folder)
    con = duck_for(d)
    exact = {}
    for region, rev in con.execute(
        f"WITH {DAILY_CTE} SELECT s.region, d.revenue::DOUBLE FROM daily d LEFT JOIN stores s "
        "ON d.store_id = s.store_id WHERE d.revenue IS NOT NULL"
    ).fetchall():
        exact.setdefault(region, []).append(rev)
    rows = reports.approx_daily_revenue_quantiles(spark, d).collect()
    assert len(rows) == 9 * len(exact)
    for r in rows:
        vals = exact[r.region]
        assert r.n_days == len(vals)
        assert _rank_ok(r.value, vals, r.k / 10), r
