"""Counterfactual queries agree with their reference SQL on the small and the odd tables."""

from __future__ import annotations

import pytest

from eventlift.operators import counterfactual_sql as sql
from eventlift.plans import reports
from tests.conftest import check_against_sql, data_dir

CASES = {
    "daily_features": sql.DAILY_FEATURES_SQL,
    "split_at_event": sql.SPLIT_AT_EVENT_SQL,
    "fit_baseline": sql.FIT_BASELINE_SQL,
    "counterfactual_uplift": sql.COUNTERFACTUAL_UPLIFT_SQL,
    "total_uplift": sql.TOTAL_UPLIFT_SQL,
    "rolling_trend": sql.ROLLING_TREND_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_counterfactual_matches_sql(spark, name, folder):
    d = data_dir(folder)
    check_against_sql(getattr(reports, name)(spark, d), d, CASES[name], rel=1e-7, abs_tol=1e-5)
