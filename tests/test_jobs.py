"""Jobs that write tables: their results agree with reference SQL, and their writes behave."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from eventlift.operators import counterfactual_sql, own_events_sql
from eventlift.plans import jobs, jobs_sql
from eventlift.sources import csv
from eventlift.sources.schemas import CANONICAL_SALES
from eventlift.sources.storage import fresh_dir
from tests.conftest import check_against_sql, data_dir

CASES = {
    "export_ingest_clean": (jobs.export_ingest_clean, jobs_sql.EXPORT_INGEST_CLEAN_SQL),
    "clean_sales_csv_export": (jobs.clean_sales_csv_export, jobs_sql.CLEAN_SALES_CSV_EXPORT_SQL),
    "inferred_csv_load": (jobs.inferred_csv_load, jobs_sql.INFERRED_CSV_LOAD_SQL),
    "counterfactual_study": (jobs.counterfactual_study, jobs_sql.COUNTERFACTUAL_STUDY_SQL),
    "retention_study": (jobs.retention_study, jobs_sql.RETENTION_STUDY_SQL),
    "event_calendar_upsert": (jobs.event_calendar_upsert, own_events_sql.EVENT_CALENDAR_UPSERT_SQL),
    "export_line_dedup": (jobs.export_line_dedup, jobs_sql.EXPORT_LINE_DEDUP_SQL),
    "sales_repair": (jobs.sales_repair, jobs_sql.SALES_REPAIR_SQL),
    "actual_vs_baseline": (jobs.actual_vs_baseline, counterfactual_sql.ACTUAL_VS_BASELINE_SQL),
    "period_summary_report": (jobs.period_summary_report, jobs_sql.PERIOD_SUMMARY_REPORT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    d = data_dir(folder)
    check_against_sql(job(spark, d), d, sql, rel=1e-7, abs_tol=1e-5)


def test_ids_are_gap_free_per_shop_with_many_partitions(spark, odd_dir):
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    try:
        out = jobs.export_ingest_clean(spark, odd_dir)
        bad = (
            out.groupBy("store_id")
            .agg(F.count("*").alias("n"), F.min("transaction_id").alias("lo"), F.max("transaction_id").alias("hi"),
                 F.count_distinct("transaction_id").alias("d"))
            .where("lo != 1 OR hi != n OR d != n")
        )
        assert bad.count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_rerun_replaces_tables(spark, small_dir):
    out = fresh_dir(spark, "rerun-test")
    first = sorted(jobs.export_ingest_clean(spark, small_dir, out).collect())
    second = sorted(jobs.export_ingest_clean(spark, small_dir, out).collect())
    assert first == second
    report_a = sorted(jobs.period_summary_report(spark, small_dir, out).collect())
    report_b = sorted(jobs.period_summary_report(spark, small_dir, out).collect())
    assert report_a == report_b


def test_csv_export_writes_headed_part_files(spark, small_dir):
    out = fresh_dir(spark, "csv-test")
    jobs.clean_sales_csv_export(spark, small_dir, out)
    parts = glob.glob(os.path.join(out.replace("file:", ""), "csv", "part-*"))
    assert parts
    with open(parts[0], encoding="utf-8") as fh:
        assert fh.readline().strip() == "store_id,transaction_id,date,bill_no,sales_type,gross_amt,gst_amt,total_amt"


def test_reload_reads_the_csv_once_and_finds_repeated_and_missing_ids(spark):
    """Sales made up for the test, some of them damaged."""
    sale = ("2025-04-05", "1", "CASH", "9.50", "0.50", "10.00")
    rows = [("1", "1", *sale)] * 3 + [("1", "2", *sale), (None, "5", *sale), (None, "5", *sale), ("2", None, None, None, "x" * 51, "1", "1", "1")]
    out = fresh_dir(spark, "reload-once")
    csv.append_sales_csv(spark.createDataFrame(rows, ", ".join(f"{name} string" for name in CANONICAL_SALES.names)), f"{out}/csv")
    report = jobs.reload_canonical_csv(spark, f"{out}/csv", quarantine_dir=f"{out}/quarantine")
    broken = {(r.store_id, r.rule): r.violations for r in report.collect() if r.violations}
    assert report.count() == 3 * 7
    assert broken == {(1, "id_repeated"): 2, (None, "id_repeated"): 1} | {(2, rule): 1 for rule in ("date_null", "id_null", "bill_no_null", "type_too_long")}
    held = spark.read.parquet(f"{out}/quarantine")
    assert sorted((r.store_id, r.transaction_id or 0, r.id_repeated) for r in held.collect()) == [(1, 1, True)] * 3 + [(2, 0, False)]
    assert not [f for f in report.inputFiles() if f.endswith(".csv")]


def test_event_calendar_upsert_is_idempotent(spark, odd_dir):
    out = fresh_dir(spark, "calendar-test")
    first = sorted(jobs.event_calendar_upsert(spark, odd_dir, out).collect())
    second = sorted(jobs.event_calendar_upsert(spark, odd_dir, out).collect())
    assert first == second


def test_strict_retention_stops_before_writing(spark, odd_dir):
    out = fresh_dir(spark, "strict-test")
    with pytest.raises(Exception, match="constraints broken"):
        jobs.retention_study(spark, odd_dir, out, strict=True)
    assert not os.path.exists(os.path.join(out.replace("file:", ""), "retention"))
