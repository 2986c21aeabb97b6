"""What drove revenue, and what past reports knew: against plain SQL and the laws that the figures follow."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventlift.operators import drivers, drivers_sql
from eventlift.operators.calendar import event_calendar
from eventlift.operators.own_events import store_event_retention
from eventlift.plans import own_events as jobs
from eventlift.plans.reports import load_bills
from eventlift.sources import tables
from tests.conftest import check_against_sql, data_dir

CASES = {
    "growth_drivers": (jobs.growth_drivers, drivers_sql.GROWTH_DRIVERS_SQL),
    "findings_as_reported": (jobs.findings_as_reported, drivers_sql.FINDINGS_AS_REPORTED_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    d = data_dir(folder)
    check_against_sql(job(spark, d), d, sql, rel=1e-7, abs_tol=1e-6)


def test_drivers_add_up_to_the_change_in_daily_revenue(spark, small_dir):
    means = {(r.store_id, r.period_order): r.mean_daily_sales for r in jobs.store_event_distribution(spark, small_dir).collect()}
    summed = jobs.growth_drivers(spark, small_dir).groupBy("store_id", "period_order", "previous_order").agg(
        F.sum("revenue_change").alias("change"), F.sum(F.col("from_bills") + F.col("from_bill_value")).alias("parts")
    ).collect()
    assert summed
    for r in summed:
        change = means[r.store_id, r.period_order] - means[r.store_id, r.previous_order]
        assert (r.change, r.parts) == (pytest.approx(change, abs=1e-6), pytest.approx(change, abs=1e-6))


def test_later_lines_and_records_change_no_earlier_report(spark, small_dir):
    lines, events = tables.pos_export(spark, small_dir), tables.store_events(spark, small_dir)
    until = "2025-07-01"
    early = drivers.findings_as_reported(lines.where(F.col("ingested_at") < until), events.where(F.col("recorded_at") < until))
    whole = drivers.findings_as_reported(lines, events).where(F.col("report_date") <= until)
    rows = {tuple(r) for r in whole.collect()}
    assert rows and {tuple(r) for r in early.collect()} <= rows


def test_the_last_report_is_the_present_finding(spark, small_dir):
    lines, events = tables.pos_export(spark, small_dir), tables.store_events(spark, small_dir)
    known = events.withColumn("recorded_at", F.timestamp_seconds("event_id"))  # long before any line
    reports = drivers.findings_as_reported(lines, known)
    last = reports.groupBy("store_id").agg(F.max_by(F.struct(*reports.columns[3:]), "report_date").alias("r")).select("store_id", "r.*")
    now = store_event_retention(load_bills(spark, small_dir), event_calendar(known))
    assert sorted(map(tuple, last.collect()), key=lambda r: r[0]) == sorted(map(tuple, now.collect()), key=lambda r: r[0])


def test_empty_export(spark, small_dir):
    lines, events = tables.pos_export(spark, small_dir).where("false"), tables.store_events(spark, small_dir)
    assert drivers.findings_as_reported(lines, events).isEmpty()
