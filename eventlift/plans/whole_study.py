"""The whole study in one run: from raw till files to every report table and a row of findings per shop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlift.operators import analysis, counterfactual, quality
from eventlift.operators.bills import daily_rollup
from eventlift.operators.cleaning import canonical_bills, canonical_sales
from eventlift.operators.tasks import dealt
from eventlift.plans.catalog import DATABASE, SALES, publish
from eventlift.plans.jobs import load_till_files, period_summary
from eventlift.sources.storage import latest_version, materialize, replace_parquet
from eventlift.study import DEFAULT_STUDY, Study


def change_pct(report: DataFrame, value: str, name: str, where: Column | None = None) -> DataFrame:
    """Per shop: by how many percent ``value`` moved from the first period to the second."""
    rows = report if where is None else report.where(where)
    first, second = (F.max(F.when(F.col("period_order") == k, F.col(value))) for k in (1, 2))
    return rows.groupBy("store_id").agg(F.try_divide(100 * (second - first), first).alias(name))


def findings(days: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """One row per shop from its rollup of days, which has distinct bills: what changed, how soon, and what stayed."""
    averages, day_types = analysis.period_daily_averages(days, study), analysis.weekday_weekend(days, study)
    above = analysis.reaction_lag(days, study).where("above_baseline_flag = 1")
    retention = analysis.uplift_retention(days, study)
    parts = [
        change_pct(averages, "avg_daily_transactions", "transactions_change_pct"),
        change_pct(averages, "avg_daily_sales", "sales_change_pct"),
        change_pct(analysis.volume_vs_basket(days, study), "avg_bill_value", "bill_change_pct"),
        change_pct(day_types, "avg_daily_sales", "weekday_change_pct", F.col("day_type") == "Weekday"),
        change_pct(day_types, "avg_daily_sales", "weekend_change_pct", F.col("day_type") == "Weekend"),
        above.groupBy("store_id").agg(F.min("date").alias("first_day_above")),
        retention.select("store_id", F.col("retention_percent_post_opening_avg").alias("retention_pct")),
        counterfactual.total_uplift(counterfactual.daily_features(days, study), study),
    ]
    found = days.select("store_id").distinct()
    for part in parts:
        found = found.join(part, "store_id", "left")
    return found


def run_event_study(
    spark: SparkSession, till_files: str, output_dir: str, study: Study = DEFAULT_STUDY, database: str = DATABASE
) -> DataFrame:
    """Raw till files → published sales table and views, quality, summary and chart tables, and the findings.

    Bills are rolled up to shop-days once; every report reads that stored table.  A rerun replaces every table.
    """
    lines = load_till_files(spark, till_files)
    replace_parquet(quality.export_quality_report(lines, study), f"{output_dir}/quality")
    publish(canonical_sales(lines, study), output_dir, study, database)
    bills = dealt(canonical_bills(latest_version(spark, f"{output_dir}/{SALES}")), "store_id", "date")
    days = materialize(daily_rollup(bills, distinct_bills=True, payment_types=study.payment_types), "study_days")
    replace_parquet(period_summary(days, study), f"{output_dir}/summary")
    features = counterfactual.daily_features(days, study)
    replace_parquet(counterfactual.actual_vs_baseline(features, study), f"{output_dir}/chart")
    replace_parquet(findings(days, study), f"{output_dir}/findings")
    return spark.read.parquet(f"{output_dir}/findings")
