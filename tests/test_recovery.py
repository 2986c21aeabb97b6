"""Failed writes, strict loads and unusual files: nothing is lost, cut or silently misread."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eventlift import Study
from eventlift.operators import analysis, constraints
from eventlift.plans import jobs, reports, streams
from eventlift.sources import csv, storage, tables
from eventlift.sources.schemas import RAW_EXPORT_CSV
from eventlift.sources.storage import fresh_dir
from eventlift.streaming import export_stream as es


@pytest.mark.parametrize("table", ["lines", "daily", "retention"])
def test_failed_stream_write_is_made_good_by_the_replay(spark, odd_dir, monkeypatch, table):
    lines = tables.pos_export(spark, odd_dir)
    first, second = lines.where("line_no % 3 = 0"), lines.where("line_no % 3 > 0")
    good, bad = fresh_dir(spark, "undisturbed"), fresh_dir(spark, "disturbed")
    for out in (good, bad):
        es.retention_handler(out)(first, 0)
    es.retention_handler(good)(second, 1)
    write = es.write_epoch

    def fail_half_way(df, root, epoch_id, *options):
        if root.endswith(table):
            write(df.limit(1), root, epoch_id, *options)
            raise OSError("the executor is lost")
        write(df, root, epoch_id, *options)

    monkeypatch.setattr(es, "write_epoch", fail_half_way)
    with pytest.raises(OSError):
        es.retention_handler(bad)(second, 1)
    monkeypatch.setattr(es, "write_epoch", write)
    es.retention_handler(bad)(second, 1)
    for read in (es.read_daily_sales, es.read_retention):
        assert sorted(map(str, read(spark, bad).collect())) == sorted(map(str, read(spark, good).collect()))


def test_failed_calendar_write_leaves_the_last_version(spark, small_dir):
    path, records = fresh_dir(spark, "calendar"), tables.store_events(spark, small_dir)
    whole = sorted(map(str, jobs.upsert_event_calendar(spark, records, path).collect()))
    storage.replace_parquet(records.limit(1), f"{path}/version=2")
    os.remove(f"{path}/version=2/_SUCCESS".removeprefix("file:"))
    assert sorted(map(str, jobs.upsert_event_calendar(spark, records.where("store_id = 1"), path).collect())) == whole


def test_stream_takes_a_study_with_one_event(spark, small_dir):
    study = Study(events=((dt.date(2025, 4, 1), "After"),))
    got = streams.retention_stream(spark, tables.table_path(small_dir, "pos_export"), fresh_dir(spark, "one"), study=study)
    rows, shops = got.collect(), reports.uplift_retention(spark, small_dir, study).select("store_id").collect()
    assert {r.store_id for r in rows} == {r.store_id for r in shops}
    assert any(r.uplift_captured_post_closure_avg for r in rows) and all(r.post_opening_avg_daily_sales is None for r in rows)


@pytest.mark.parametrize(("third", "percent"), [("0.15", 0.0), ("150.00", 5.0), ("-150.01", -5.0), ("0.16", 0.01)])
def test_retention_is_rounded_once(spark, third, percent):
    days = spark.createDataFrame([(1, 1, "0.00"), (1, 2, "3000.01"), (1, 3, third)], "store_id bigint, period_order int, text string")
    got = analysis.retention_by_shop(days.withColumn("revenue", F.col("text").cast("decimal(20,2)"))).first()
    assert got.retention_percent_post_opening_avg == percent


def test_strict_load_reports_every_shop(spark):
    rows = [(k, 1, None, 1, "CASH", None, None, None) for k in range(30)]
    path, out = fresh_dir(spark, "strict"), fresh_dir(spark, "strict-out")
    storage.replace_parquet(spark.createDataFrame(rows, csv.CANONICAL_SALES), path)
    with pytest.raises(constraints.ConstraintViolation, match=r"date_null=30 \(in 30 shops\)"):
        jobs.retention_from_canonical(spark, path, out, strict=True)
    assert spark.read.parquet(f"{out}/violations").where("violations > 0").count() == 30


def write_text(spark, name, text):
    folder = fresh_dir(spark, "text").removeprefix("file:")
    os.makedirs(folder)
    for k, part in enumerate(text):
        with open(f"{folder}/{name}{k}.csv", "w", encoding="utf-8") as f:
            f.write(part)
    return f"file:{folder}"


def test_bad_value_fails_even_in_a_column_that_is_not_used(spark):
    names = RAW_EXPORT_CSV.names
    value = {"Bill No": "7", "TotAmt": "1.05"}
    text = lambda values: [",".join(names) + "\n" + ",".join(values.get(n, "") for n in names) + "\n"]
    good = csv.read_raw_export_csv(spark, write_text(spark, "raw", text(value)))
    assert good.count() == 1 and float(good.select("TotAmt").first()[0]) == 1.05
    bad = csv.read_raw_export_csv(spark, write_text(spark, "raw", text(value | {"Bill No": "xx"})))
    with pytest.raises(Exception, match="(?i)malformed"):
        bad.select("TotAmt").collect()


def test_missing_and_extra_fields_are_unreadable(spark):
    head = ",".join(csv.CANONICAL_SALES.names) + "\n"
    lines = ["1,1,2025-04-01,1,CASH,1.00,0.05,1.05\n", "1,2,2025-04-01,1,CASH,1.00\n", "1,3,2025-04-01,1,CASH,1.00,0.05,1.05,x,y\n"]
    report = jobs.reload_canonical_csv(spark, write_text(spark, "sales", [head + "".join(lines)]))
    assert {r.rule: r.violations for r in report.collect()}["unreadable"] == 2


def test_files_with_other_column_orders_fail(spark):
    path = write_text(spark, "sales", ["gst_amt,total_amt\n1,2\n", "total_amt,gst_amt\n2,1\n"])
    with pytest.raises(Exception, match="(?i)header"):
        csv.read_csv_by_header(spark, path, {"total_amt": "double"}).collect()


def test_control_characters_survive_the_export(spark):
    out = fresh_dir(spark, "control")
    rows = spark.createDataFrame([(1, 1, dt.date(2025, 4, 1), 1, "\u0001", None, None, None)], csv.CANONICAL_SALES)
    csv.write_sales_csv(rows, out)
    assert csv.read_sales_csv(spark, out).first().sales_type == "\u0001"


def test_published_views_return_the_reports(spark, small_dir):
    jobs.dashboard_views_publish(spark, small_dir)
    for view, report in (("period_calendar", reports.period_calendar), ("daily_metrics", reports.daily_metrics), ("daily_day_type", reports.daily_day_type)):
        name = next(t.name for t in spark.catalog.listTables() if view in t.name)
        assert sorted(map(str, spark.table(name).collect())) == sorted(map(str, report(spark, small_dir).collect()))
