"""Searches, controls, trials and pooled figures agree with plain SQL, NumPy and the laws they follow."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlift.operators import evidence, evidence_sql
from eventlift.plans import evidence as jobs
from eventlift.plans import own_events, reports
from tests.conftest import assert_same_rows, check_against_sql, data_dir, rows_of_spark

CASES = {
    "sales_shift_search": (jobs.sales_shift_search, evidence_sql.SALES_SHIFT_SEARCH_SQL),
    "controlled_uplift": (jobs.controlled_uplift, evidence_sql.CONTROLLED_UPLIFT_SQL),
    "baseline_backtest": (jobs.baseline_backtest, evidence_sql.BASELINE_BACKTEST_SQL),
    "segment_event_study": (jobs.segment_event_study, evidence_sql.SEGMENT_EVENT_STUDY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    d = data_dir(folder)
    check_against_sql(job(spark, d), d, sql, rel=1e-7, abs_tol=1e-5)


def test_a_made_up_shift_is_found(spark):
    days = spark.range(200).select(
        F.lit(1).alias("store_id"), F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int")).alias("date"), F.lit(1).alias("bill_no"),
        F.when(F.col("id") < 80, 100).otherwise(150).cast("decimal(10,2)").alias("amount"),
    )
    few = days.where("date < '2024-04-01'").withColumn("store_id", F.lit(2))
    calendar = spark.sql("SELECT 1 AS store_id, DATE '2024-03-19' AS event_date UNION ALL SELECT 1, DATE '2024-03-23'")
    rows = {r.store_id: r for r in evidence.sales_shift_search(days.unionByName(few), calendar).collect()}
    found = rows[1]
    assert str(found.shift_date) == "2024-03-21" and (found.before_avg, found.after_avg) == (100, 150)
    assert found.explained_share == pytest.approx(1) and (str(found.nearest_event_date), found.days_apart) == ("2024-03-19", 2)
    assert set(rows[2][1:]) == {None}


def test_every_trial_equals_a_separate_fit(spark, small_dir):
    days = {}
    for r in reports.daily_features(spark, small_dir).collect():
        days.setdefault(r.store_id, []).append((r.date.toordinal(), r.day_index, r.is_weekend, r.total_amt))
    trials = jobs.baseline_backtest(spark, small_dir).collect()
    assert max(r.trial for r in trials) > 3
    for r in trials:
        rows, at = np.array(sorted(days[r.store_id])), r.trial_date.toordinal()
        train, test = rows[rows[:, 0] < at], rows[(rows[:, 0] >= at) & (rows[:, 0] < at + 60)]
        assert (r.n_train, r.n_test) == (len(train), len(test))
        if len(train) > 10 and len(test) and 0 < train[:, 2].sum() < len(train):
            design = lambda m: np.column_stack([np.ones(len(m)), m[:, 1], m[:, 2]])
            fit = np.linalg.lstsq(design(train), train[:, 3], rcond=None)[0]
            assert r.mean_predicted == pytest.approx((design(test) @ fit).mean(), rel=1e-6)


def test_a_segment_with_one_shop_has_the_shops_figures(spark, small_dir):
    bills = reports.load_bills(spark, small_dir)
    shop = F.concat(F.lit("shop "), F.col("store_id")).alias("region")
    stores = bills.select("store_id").distinct().select("store_id", shop, F.lit(None).cast("string").alias("store_format"))
    found = evidence.segment_event_study(bills, stores).where("grain = 'region'")
    alone = reports.uplift_retention(spark, small_dir).join(reports.total_uplift(spark, small_dir), "store_id")
    assert_same_rows(rows_of_spark(found.drop("grain", "shops")), rows_of_spark(alone.withColumn("store_id", F.concat(F.lit("shop "), F.col("store_id")))))


def test_empty_export(spark, small_dir):
    bills, calendar = reports.load_bills(spark, small_dir).where("false"), own_events.load_calendar(spark, small_dir)
    assert evidence.sales_shift_search(bills, calendar).isEmpty()
    assert evidence.segment_event_study(bills, spark.read.parquet(f"{small_dir}/stores.parquet")).isEmpty()
