"""Quality, bookkeeping and own-event queries agree with their reference SQL."""

from __future__ import annotations

import pytest

from eventlift.operators import checks_sql, own_events_sql
from eventlift.plans import checks, own_events
from tests.conftest import check_against_sql, data_dir

CASES = {
    "duplicate_bills": (checks.duplicate_bills, checks_sql.DUPLICATE_BILLS_SQL),
    "duplicate_line_keys": (checks.duplicate_line_keys, checks_sql.DUPLICATE_LINE_KEYS_SQL),
    "date_parse_failures": (checks.date_parse_failures, checks_sql.DATE_PARSE_FAILURES_SQL),
    "unrecognised_payment_types": (checks.unrecognised_payment_types, checks_sql.UNRECOGNISED_PAYMENT_TYPES_SQL),
    "export_quality_report": (checks.export_quality_report, checks_sql.EXPORT_QUALITY_REPORT_SQL),
    "resent_bill_detection": (checks.resent_bill_detection, checks_sql.RESENT_BILL_DETECTION_SQL),
    "batch_manifest_reconciliation": (
        checks.batch_manifest_reconciliation,
        checks_sql.BATCH_MANIFEST_RECONCILIATION_SQL,
    ),
    "late_row_report": (checks.late_row_report, checks_sql.LATE_ROW_REPORT_SQL),
    "late_line_restatement": (checks.late_line_restatement, checks_sql.LATE_LINE_RESTATEMENT_SQL),
    "event_calendar": (checks.event_calendar, own_events_sql.EVENT_CALENDAR_UPSERT_SQL),
    "store_event_periods": (own_events.store_event_periods, own_events_sql.STORE_EVENT_PERIODS_SQL),
    "store_event_retention": (own_events.store_event_retention, own_events_sql.STORE_EVENT_RETENTION_SQL),
    "store_event_reaction_lag": (own_events.store_event_reaction_lag, own_events_sql.STORE_EVENT_REACTION_LAG_SQL),
    "store_event_weekly_ramp": (own_events.store_event_weekly_ramp, own_events_sql.STORE_EVENT_WEEKLY_RAMP_SQL),
    "store_event_volume_vs_basket": (
        own_events.store_event_volume_vs_basket,
        own_events_sql.STORE_EVENT_VOLUME_VS_BASKET_SQL,
    ),
    "store_event_distribution": (own_events.store_event_distribution, own_events_sql.STORE_EVENT_DISTRIBUTION_SQL),
    "store_event_weekday_weekend": (
        own_events.store_event_weekday_weekend,
        own_events_sql.STORE_EVENT_WEEKDAY_WEEKEND_SQL,
    ),
    "store_event_payment_mix": (own_events.store_event_payment_mix, own_events_sql.STORE_EVENT_PAYMENT_MIX_SQL),
    "store_event_monthly_trend": (own_events.store_event_monthly_trend, own_events_sql.STORE_EVENT_MONTHLY_TREND_SQL),
    "store_event_summary_report": (
        own_events.store_event_summary_report,
        own_events_sql.STORE_EVENT_SUMMARY_REPORT_SQL,
    ),
    "store_event_counterfactual": (
        own_events.store_event_counterfactual,
        own_events_sql.STORE_EVENT_COUNTERFACTUAL_SQL,
    ),
    "store_event_actual_vs_baseline": (
        own_events.store_event_actual_vs_baseline,
        own_events_sql.STORE_EVENT_ACTUAL_VS_BASELINE_SQL,
    ),
    "uplift_by_event_kind": (own_events.uplift_by_event_kind, own_events_sql.UPLIFT_BY_EVENT_KIND_SQL),
    "retention_by_segment": (own_events.retention_by_segment, own_events_sql.RETENTION_BY_SEGMENT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    d = data_dir(folder)
    check_against_sql(job(spark, d), d, sql, rel=1e-7, abs_tol=1e-5)
