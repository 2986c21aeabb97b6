"""Each report query agrees with its reference SQL on the small and the odd tables."""

from __future__ import annotations

import pytest

from eventlift.operators import analysis_sql, views_sql
from eventlift.plans import reports
from tests.conftest import check_against_sql, data_dir

CASES = {
    "period_calendar": views_sql.PERIOD_CALENDAR_SQL,
    "daily_metrics": views_sql.DAILY_METRICS_SQL,
    "daily_day_type": views_sql.DAILY_DAY_TYPE_SQL,
    "sales_enriched": views_sql.SALES_ENRICHED_SQL,
    "daily_sales": views_sql.DAILY_SALES_SQL,
    "monthly_trend": views_sql.MONTHLY_TREND_SQL,
    "transaction_value_stats": views_sql.TRANSACTION_VALUE_STATS_SQL,
    "period_daily_averages": analysis_sql.PERIOD_DAILY_AVERAGES_SQL,
    "period_monthly_averages": analysis_sql.PERIOD_MONTHLY_AVERAGES_SQL,
    "post_event_monthly": analysis_sql.POST_EVENT_MONTHLY_SQL,
    "volume_vs_basket": analysis_sql.VOLUME_VS_BASKET_SQL,
    "weekday_weekend": analysis_sql.WEEKDAY_WEEKEND_SQL,
    "period_distribution": analysis_sql.PERIOD_DISTRIBUTION_SQL,
    "uplift_consistency": analysis_sql.UPLIFT_CONSISTENCY_SQL,
    "period_volatility": analysis_sql.PERIOD_VOLATILITY_SQL,
    "weekly_ramp": analysis_sql.WEEKLY_RAMP_SQL,
    "payment_mix": analysis_sql.PAYMENT_MIX_SQL,
    "reaction_lag": analysis_sql.REACTION_LAG_SQL,
    "uplift_retention": analysis_sql.UPLIFT_RETENTION_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, folder):
    d = data_dir(folder)
    check_against_sql(getattr(reports, name)(spark, d), d, CASES[name])
