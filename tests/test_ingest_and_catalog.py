"""Bills counted once, raw till files, and names that outlast the session."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from eventlift.plans import catalog, catalog_sql, jobs, jobs_sql
from eventlift.sources import tables
from eventlift.sources.storage import fresh_dir
from tests.conftest import check_against_sql, data_dir

HEADER = "Any,Header,Texts,Will,Do,Here,Too\n"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [(jobs.bills_counted_once, jobs_sql.BILLS_COUNTED_ONCE_SQL), (catalog.lasting_study_catalog, catalog_sql.LASTING_STUDY_CATALOG_SQL)],
)
def test_job_matches_sql(spark, job, sql, folder):
    d = data_dir(folder)
    check_against_sql(job(spark, d), d, sql)


def test_removed_bills_and_revenue(spark, small_dir):
    out = fresh_dir(spark, "once")
    jobs.bills_counted_once(spark, small_dir, out)
    removed = spark.read.parquet(f"{out}/removed").agg(F.sum("lines"), F.sum("bills"), F.sum("removed_bills"), F.sum("removed_revenue")).first()
    lines = tables.pos_export(spark, small_dir)
    assert removed[0] == lines.count() and removed[0] - removed[1] == removed[2] > 0 and removed[3] > 0


def till_file(spark, name: str, text: str, shop: int = 7) -> str:
    path = fresh_dir(spark, name)
    folder = os.path.join(path.removeprefix("file:"), f"store_id={shop}")
    os.makedirs(folder)
    with open(os.path.join(folder, "week.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write(HEADER + text)
    return path


def test_till_file_by_position(spark):
    """The sales here are made up for the test."""
    text = '05-04-2025,3,"Rao, ""R""\nx",CASH,95.005,5,100.005\n5-4-2025,,,"",,,\nN/A,1, pad ,CARD,1e2,-3,123456789012345678901234567890123\n'
    path = till_file(spark, "till", text)
    rows = jobs.ingest_till_files(spark, path, fresh_dir(spark, "ingested")).orderBy("transaction_id").collect()
    assert [(str(r.date), r.bill_no, r.sales_type, r.total_amt and float(r.total_amt)) for r in rows] == [
        ("2025-04-05", 3, "CASH", 100.01), ("2025-04-05", None, "", None), ("None", 1, "CARD", None)
    ]
    assert {r.store_id for r in rows} == {7} and float(rows[2].gross_amt) == 100
