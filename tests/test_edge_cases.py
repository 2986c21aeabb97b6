"""Edge cases: odd dates, amounts and payment texts, degenerate periods and fits, empty input."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from eventlift.functions import parse_day_first
from eventlift.operators import analysis, counterfactual, views
from eventlift.operators.bills import bills
from eventlift.sources import csv
from eventlift.sources.storage import fresh_dir
from tests.builders import export_rows


def test_day_first_dates(spark):
    df = spark.createDataFrame([("05-04-2025",), ("5-4-2025",), ("31-02-2025",), ("2025/04/01",), ("",), (None,)], "t string")
    got = [r.d for r in df.select(parse_day_first("t").alias("d")).collect()]
    assert got == [dt.date(2025, 4, 5), dt.date(2025, 4, 5), None, None, None, None]
    with pytest.raises(Exception, match="invalid day-first date"):
        df.select(parse_day_first("t", strict=True)).collect()


def test_lowercase_payment_type_counts_only_in_denominator(spark):
    b = bills(export_rows(spark, [("01-01-2025", 1, "cash", 1, 0, 1), ("01-01-2025", 2, "CASH", 1, 0, 1)]))
    (r,) = analysis.payment_mix(b).collect()
    assert str(r.cash_pct) == "50.00" and str(r.card_pct) == "0.00"


def test_day_with_only_null_amounts(spark):
    b = bills(export_rows(spark, [("01-01-2025", 1, "CASH", 1, 0, None)]))
    (d,) = views.daily_sales(b).collect()
    assert d.daily_total_sales is None and d.daily_transaction_count == 1 and d.avg_bill_value is None
    (f,) = counterfactual.daily_features(b).collect()
    assert f.total_amt == 0.0


def test_one_day_period_has_null_deviation(spark):
    b = bills(export_rows(spark, [("01-01-2025", 1, "CASH", 1, 0, 10)]))
    (r,) = analysis.period_distribution(b).collect()
    assert r.stddev_daily_sales is None and r.median_daily_sales == 10


def test_equal_or_missing_period_means_give_null_retention(spark):
    b = bills(export_rows(spark, [("01-01-2025", 1, "CASH", 1, 0, 10), ("01-05-2025", 1, "CASH", 1, 0, 10)]))
    (r,) = analysis.uplift_retention(b).collect()
    assert r.uplift_captured_post_closure_avg == 0 and r.retention_percent_post_opening_avg is None
    assert r.post_opening_avg_daily_sales is None


def test_no_baseline_days(spark):
    b = bills(export_rows(spark, [("02-04-2025", 1, "CASH", 1, 0, 10)]))
    (r,) = analysis.reaction_lag(b).collect()
    assert r.baseline_avg is None and r.uplift_amount is None and r.above_baseline_flag == 0


def _series(spark, days, revenue):
    start = dt.date(2025, 1, 1)
    rows = []
    for i in days:
        d = start + dt.timedelta(days=i)
        rows.append((d.strftime("%d-%m-%Y"), 1, "CASH", 1, 0, revenue(i, d)))
    return counterfactual.daily_features(bills(export_rows(spark, rows)))


def test_exact_linear_revenue_is_recovered(spark):
    def revenue(i, d):
        w = 1 if d.weekday() >= 5 else 0
        return 100 + 2 * i + 30 * w + (50 if d >= dt.date(2025, 4, 1) else 0)

    features = _series(spark, range(0, 120), revenue)
    (fit,) = counterfactual.fit_baseline(features).collect()
    assert abs(fit.intercept - 100) < 1e-6 and abs(fit.day_index_coef - 2) < 1e-9 and abs(fit.is_weekend_coef - 30) < 1e-6
    uplifts = [r.daily_uplift for r in counterfactual.counterfactual_uplift(features).collect()]
    assert uplifts and all(abs(u - 50) < 1e-6 for u in uplifts)


def test_weekday_only_training_gives_zero_weekend_coefficient(spark):
    weekdays = [i for i in range(0, 60) if (dt.date(2025, 1, 1) + dt.timedelta(days=i)).weekday() < 5]
    features = _series(spark, weekdays, lambda i, d: 10 + i)
    (fit,) = counterfactual.fit_baseline(features).collect()
    assert fit.is_weekend_coef == 0 and abs(fit.day_index_coef - 1) < 1e-9


def test_no_train_days_and_no_impact_days(spark):
    late = _series(spark, range(100, 110), lambda i, d: 10)
    (fit,) = counterfactual.fit_baseline(late).collect()
    assert fit.n_train == 0 and fit.intercept is None
    (total,) = counterfactual.total_uplift(late).collect()
    assert total.total_uplift is None
    early = _series(spark, range(0, 10), lambda i, d: 10)
    assert counterfactual.counterfactual_uplift(early).count() == 0
    (total,) = counterfactual.total_uplift(early).collect()
    assert total.total_uplift == 0.0


def test_fewer_than_seven_days_have_no_trend(spark):
    features = _series(spark, range(0, 6), lambda i, d: 10)
    assert all(r.trend is None for r in counterfactual.rolling_trend(features).collect())


def test_fit_matches_numpy_least_squares(spark, small_dir):
    import numpy as np

    from eventlift.plans.reports import load_features

    features = load_features(spark, small_dir).where(F.col("date") < F.lit(dt.date(2025, 4, 1)))
    fits = {r.store_id: r for r in counterfactual.fit_baseline(load_features(spark, small_dir)).collect()}
    per_shop = {}
    for r in features.collect():
        per_shop.setdefault(r.store_id, []).append((r.day_index, r.is_weekend, r.total_amt))
    for shop, rows in per_shop.items():
        if len(rows) < 3:
            continue
        a = np.array([[1.0, t, w] for t, w, _ in rows])
        y = np.array([v for _, _, v in rows])
        coef, *_ = np.linalg.lstsq(a, y, rcond=None)
        fit = fits[shop]
        assert np.allclose(coef, [fit.intercept, fit.day_index_coef, fit.is_weekend_coef], rtol=1e-6, atol=1e-6)


def test_empty_export(spark):
    empty = bills(export_rows(spark, []))
    assert analysis.period_daily_averages(empty).count() == 0
    assert analysis.uplift_retention(empty).count() == 0
    assert views.transaction_value_stats(empty).count() == 0


def test_csv_text_survives_round_trip(spark):
    # Made-up payment texts with commas, quotes, padding and Unicode, for the round trip only.
    texts = [" a,b ", 'say "hi"', "", None, "नमस्ते é", "line\nbreak"]
    rows = [(1, i + 1, dt.date(2025, 1, 1), i, t, Decimal("1.00"), Decimal("0.05"), Decimal("1.05")) for i, t in enumerate(texts)]
    from eventlift.sources.schemas import CANONICAL_SALES

    df = spark.createDataFrame(rows, CANONICAL_SALES)
    path = fresh_dir(spark, "csv-edge")
    csv.write_sales_csv(df, path)
    back = sorted(csv.read_sales_csv(spark, path).collect(), key=lambda r: r.transaction_id)
    assert [r.sales_type for r in back] == texts
