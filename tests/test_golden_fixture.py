"""A 17-bill fixture around the event dates, with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from eventlift.operators import analysis, counterfactual, views
from eventlift.operators.bills import bills
from eventlift.plans.jobs import period_summary
from tests.builders import export_rows, iso_to_day_first

FIXTURE = [
    ("2024-12-31", 1, "CASH", 95.00, 5.00, 100.00),
    ("2025-01-01", 1, "CASH", 57.00, 3.00, 60.00),
    ("2025-01-01", 2, "CARD", 57.00, 3.00, 60.00),
    ("2025-03-28", 1, "CASH", 80.00, 0.00, 80.00),
    ("2025-03-29", 1, "CARD", 142.50, 7.50, 150.00),
    ("2025-03-30", 1, "SPLIT", 161.50, 8.50, 170.00),
    ("2025-03-31", 1, "CASH", 76.00, 4.00, 80.00),
    ("2025-04-01", 1, "CASH", 114.00, 6.00, 120.00),
    ("2025-04-06", 1, "CARD", 95.00, 5.00, 100.00),
    ("2025-04-06", 1, "CARD", 190.00, 10.00, 200.00),
    ("2025-04-07", 1, "OTHER", 228.00, 12.00, 240.00),
    ("2025-05-30", 1, "CASH", 209.00, 11.00, 220.00),
    ("2025-05-31", 1, "SPLIT", 304.00, 16.00, 320.00),
    ("2025-07-31", 1, "CASH", 228.00, 12.00, 240.00),
    ("2025-08-01", 1, "CARD", 171.00, 9.00, 180.00),
    ("2025-08-02", 1, "CASH", 95.00, 5.00, 100.00),
    ("2025-08-02", 2, None, 152.00, 8.00, 160.00),
]


@pytest.fixture(scope="module")
def fixture_bills(spark):
    rows = [(iso_to_day_first(d), b, t, g, s, tot) for d, b, t, g, s, tot in FIXTURE]
    return bills(export_rows(spark, rows))


def by_period(df, *cols):
    out = {}
    for r in df.collect():
        out[r["period_name"]] = tuple(r[c] for c in cols)
    return [out["Pre-Closure"], out["Post-Closure"], out["Post-Opening"]]


def close(a, b, places=4):
    return a is not None and abs(a - b) < 0.5 * 10**-places


def test_calendar_and_daily_views(fixture_bills):
    cal = views.period_calendar(fixture_bills).collect()
    counts = {}
    for r in cal:
        counts[r.period_order] = counts.get(r.period_order, 0) + 1
    assert len(cal) == 14 and counts == {1: 6, 2: 6, 3: 2}
    day = dt.date(2025, 4, 6)
    assert [r.daily_transactions for r in views.daily_metrics(fixture_bills).collect() if r.date == day] == [2]
    assert [r.daily_transactions for r in views.daily_day_type(fixture_bills).collect() if r.date == day] == [1]


def test_transaction_value_stats(fixture_bills):
    (r,) = views.transaction_value_stats(fixture_bills).collect()
    assert close(r.avg_transaction_value, 151.7647) and r.min_transaction_value == 60 and r.max_transaction_value == 320


def test_period_averages(fixture_bills):
    daily = by_period(analysis.period_daily_averages(fixture_bills), "avg_daily_sales", "avg_daily_transactions")
    for got, want in zip(daily, [(116.6667, 1.1667), (240, 1.1667), (220, 1.5)]):
        assert close(got[0], want[0]) and close(got[1], want[1])
    monthly = by_period(analysis.period_monthly_averages(fixture_bills), "avg_monthly_sales", "avg_monthly_transactions")
    for got, want in zip(monthly, [(233.3333, 2.3333), (480, 2.3333), (440, 3)]):
        assert close(got[0], want[0]) and close(got[1], want[1])


def test_post_event_monthly(fixture_bills):
    rows = {(r.month, r.period_name): r.monthly_sales for r in analysis.post_event_monthly(fixture_bills).collect()}
    assert rows == {
        (dt.date(2025, 4, 1), "Post-Closure"): 660.0,
        (dt.date(2025, 5, 1), "Post-Closure"): 540.0,
        (dt.date(2025, 7, 1), "Post-Closure"): 240.0,
        (dt.date(2025, 8, 1), "Post-Opening"): 440.0,
    }


def test_basket_is_mean_of_daily_means(fixture_bills):
    got = by_period(analysis.volume_vs_basket(fixture_bills), "avg_bill_value")
    for (g,), want in zip(got, [106.6667, 215, 155]):
        assert close(g, want)


def test_weekday_weekend(fixture_bills):
    rows = {(r.period_order, r.day_type): r for r in analysis.weekday_weekend(fixture_bills).collect()}
    expect = {
        "Weekday": [(1.25, 95, 80), (1, 205, 205), (1, 180, 180)],
        "Weekend": [(1, 160, 160), (1, 310, 235), (2, 260, 130)],
    }
    for day_type, triples in expect.items():
        for p, (bills_, revenue, basket) in enumerate(triples, start=1):
            r = rows[(p, day_type)]
            assert close(r.avg_daily_transactions, bills_)
            assert close(r.avg_daily_sales, revenue)
            assert close(r.avg_bill_value, basket)


def test_distribution(fixture_bills):
    got = by_period(
        analysis.period_distribution(fixture_bills),
        "median_daily_sales",
        "stddev_daily_sales",
        "min_daily_sales",
        "max_daily_sales",
    )
    want = [(110, 37.2380, 80, 170), (240, 70.4273, 120, 320), (220, 56.5685, 180, 260)]
    for g, w in zip(got, want):
        assert all(close(a, b) for a, b in zip(g, w))


def test_weekly_ramp(fixture_bills):
    rows = sorted((r.week_number, r.avg_daily_sales, r.total_weekly_sales) for r in analysis.weekly_ramp(fixture_bills).collect())
    assert rows == [(1, 210.0, 420.0), (2, 240.0, 240.0), (9, 270.0, 540.0), (18, 240.0, 240.0)]


def test_payment_mix(fixture_bills):
    got = by_period(analysis.payment_mix(fixture_bills), "cash_pct", "card_pct", "split_pct")
    want = [("57.14", "28.57", "14.29"), ("42.86", "28.57", "14.29"), ("33.33", "33.33", "0.00")]
    assert [tuple(str(v) for v in g) for g in got] == [tuple(w) for w in want]


def test_reaction_lag(fixture_bills):
    rows = sorted(analysis.reaction_lag(fixture_bills).collect(), key=lambda r: r.date)
    assert [r.date for r in rows] == [dt.date(2025, 4, 1), dt.date(2025, 4, 6), dt.date(2025, 4, 7), dt.date(2025, 5, 30)]
    assert all(r.baseline_avg == 120 for r in rows)
    assert [r.uplift_amount for r in rows] == [0, 180, 120, 100]
    assert [r.above_baseline_flag for r in rows] == [0, 1, 1, 1]


def test_uplift_retention(fixture_bills):
    (r,) = analysis.uplift_retention(fixture_bills).collect()
    assert tuple(r)[1:] == (116.67, 240.0, 220.0, 123.33, 20.0, 83.78)


def test_counterfactual(fixture_bills):
    features = counterfactual.daily_features(fixture_bills)
    (fit,) = counterfactual.fit_baseline(features).collect()
    assert fit.n_train == 6
    assert close(fit.intercept, 110.0448) and close(fit.day_index_coef, -0.3381) and close(fit.is_weekend_coef, 79.8758)
    uplift = sorted(counterfactual.counterfactual_uplift(features).collect(), key=lambda r: r.date)
    assert len(uplift) == 8 and close(uplift[0].predicted_baseline, 79.2790)
    (total,) = counterfactual.total_uplift(features).collect()
    assert close(total.total_uplift, 1173.8315)


def test_rolling_trend(fixture_bills):
    rows = sorted(counterfactual.rolling_trend(counterfactual.daily_features(fixture_bills)).collect(), key=lambda r: r.date)
    assert [r.trend for r in rows[:6]] == [None] * 6
    want = [117.1429, 145.7143, 162.8571, 182.8571, 207.1429, 217.1429, 231.4286, 251.4286]
    assert all(close(r.trend, w) for r, w in zip(rows[6:], want))


def test_period_summary_agrees_with_separate_reports(fixture_bills):
    (row,) = [r for r in period_summary(fixture_bills).collect() if r.period_order == 2]
    assert close(row.avg_daily_sales, 240) and close(row.avg_bill_value, 215) and str(row.cash_pct) == "42.86"
