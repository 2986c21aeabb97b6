"""Whole jobs that write tables: ingest, CSV export and reload, the two studies and the reports.

Every job writes under ``output_dir``; when none is given it takes a fresh
folder under the session's shared checkpoint folder.  Writes replace an
earlier run of the same job in the same folder, so rerunning a job after a
stop gives the same tables.  Each job returns its main table read back from
storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlift.operators import analysis, calendar, cleaning, constraints, counterfactual, exports, quality, views
from eventlift.operators.bills import daily_rollup, with_period
from eventlift.plans.reports import load_bills
from eventlift.sources import csv, tables
from eventlift.sources.schemas import CANONICAL_SALES
from eventlift.sources.storage import fresh_dir, materialize, replace_parquet, latest_version, write_next_version
from eventlift.study import DEFAULT_STUDY, Study

SUMMARY_COLUMNS = (
    "store_id",
    "period_name",
    "period_order",
    "avg_daily_sales",
    "avg_daily_transactions",
    "avg_bill_value",
    "median_daily_sales",
    "stddev_daily_sales",
    "cash_pct",
    "card_pct",
    "split_pct",
)
INFERRED_COLUMNS = {"store_id": "bigint", "date": "date", "total_amt": "double"}


def _out(spark: SparkSession, output_dir: str | None, purpose: str) -> str:
    return output_dir.rstrip("/") if output_dir else fresh_dir(spark, purpose)


def export_ingest_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Raw export lines → canonical sales table (gap-free ids per shop), plus the list of unparsable dates."""
    out = _out(spark, output_dir, "export_ingest_clean")
    raw = tables.pos_export(spark, data_dir)
    replace_parquet(cleaning.canonical_sales(raw, study), f"{out}/sales")
    replace_parquet(quality.date_parse_failures(raw), f"{out}/date_parse_failures")
    return spark.read.schema(CANONICAL_SALES).parquet(f"{out}/sales")


def clean_sales_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Write the canonical table as CSV part files with a header and return the folder read back."""
    out = _out(spark, output_dir, "clean_sales_csv_export")
    canonical = cleaning.canonical_sales(tables.pos_export(spark, data_dir), study)
    csv.write_sales_csv(canonical, f"{out}/csv")
    return csv.read_sales_csv(spark, f"{out}/csv")


def inferred_csv_load(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export the canonical table as CSV, then load ``store_id, date, total_amt`` from it by header name."""
    out = _out(spark, output_dir, "inferred_csv_load")
    clean_sales_csv_export(spark, data_dir, out)
    return csv.read_csv_by_header(spark, f"{out}/csv", INFERRED_COLUMNS)


def reload_canonical_csv(
    spark: SparkSession, path: str, strict: bool = False, quarantine_dir: str | None = None
) -> DataFrame:
    """Reload canonical CSV files under the canonical schema and report violations per rule and shop.

    The violating rows go to ``quarantine_dir``, when given.  After that, strict
    mode fails on any violation; lenient mode returns the report.

    The files are read once, into a typed Parquet copy.  Repeated ids are stored, too: they are usually few, and
    Spark then sees that it can send them to the rows instead of shuffling all rows.
    """
    typed = constraints.typed_from_text(csv.read_csv_text(spark, path))
    flagged = constraints.with_rule_flags(materialize(typed, "reloaded_sales"))
    repeated = materialize(constraints.repeated_keys(flagged), "repeated_ids")
    report = constraints.constraint_report(flagged, repeated)
    if quarantine_dir:
        replace_parquet(constraints.violating_rows(flagged, repeated), quarantine_dir)
    if strict:
        constraints.raise_if_violated(report)
    return report


def counterfactual_study_from_csv(
    spark: SparkSession, csv_path: str, output_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Cleaned CSV → daily features → per-shop baseline; writes the chart table and the uplift table."""
    loaded = csv.read_csv_by_header(spark, csv_path, INFERRED_COLUMNS)
    bills = loaded.where(F.col("date").isNotNull()).select(
        "store_id",
        "date",
        F.lit(None).cast("int").alias("bill_no"),
        F.col("total_amt").cast("decimal(10,2)").alias("amount"),
    )
    features = materialize(counterfactual.daily_features(bills, study), "counterfactual_features")
    replace_parquet(counterfactual.actual_vs_baseline(features, study), f"{output_dir}/chart")
    fit = counterfactual.fit_baseline(features, study)
    uplift = counterfactual.total_uplift(features, study)
    result = fit.join(uplift, "store_id").select(
        "store_id", "n_train", "intercept", "day_index_coef", "is_weekend_coef", "total_uplift"
    )
    replace_parquet(result, f"{output_dir}/uplift")
    return spark.read.parquet(f"{output_dir}/uplift")


def counterfactual_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """The whole counterfactual job over the cleaned CSV export of a data folder."""
    out = _out(spark, output_dir, "counterfactual_study")
    clean_sales_csv_export(spark, data_dir, out, study)
    return counterfactual_study_from_csv(spark, f"{out}/csv", out, study)


def retention_from_canonical(
    spark: SparkSession, canonical_path: str, output_dir: str, strict: bool = False, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Reload the canonical table, report its constraint violations per rule and shop, write per-shop retention.

    In strict mode a broken rule stops the job after the full report is written and before any result is.
    """
    canonical = spark.read.schema(CANONICAL_SALES).parquet(canonical_path)
    report = constraints.constraint_report(constraints.with_rule_flags(canonical))
    replace_parquet(report, f"{output_dir}/violations")
    if strict:
        constraints.raise_if_violated(spark.read.parquet(f"{output_dir}/violations"))
    retention = analysis.uplift_retention(cleaning.canonical_bills(canonical), study)
    replace_parquet(retention, f"{output_dir}/retention")
    return spark.read.parquet(f"{output_dir}/retention")


def retention_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """The whole retention job: ingest the export into the canonical table, then retention from the reload."""
    out = _out(spark, output_dir, "retention_study")
    export_ingest_clean(spark, data_dir, out, study)
    return retention_from_canonical(spark, f"{out}/sales", out, strict, study)


def upsert_event_calendar(spark: SparkSession, records: DataFrame, calendar_path: str) -> DataFrame:
    """Merge event records into the calendar table at ``calendar_path`` (created when absent).

    Each merge writes a new version beside the old ones, so a failed write leaves the last one in force.
    """
    existing = latest_version(spark, calendar_path)
    merged = calendar.event_calendar(records) if existing is None else calendar.merge_event_calendar(existing, records)
    write_next_version(merged, calendar_path)
    return latest_version(spark, calendar_path)


def event_calendar_upsert(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge the staff event records into a calendar table and return the current calendar."""
    out = _out(spark, output_dir, "event_calendar_upsert")
    return upsert_event_calendar(spark, tables.store_events(spark, data_dir), f"{out}/calendar")


def export_line_dedup(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the export with each file line once and return it."""
    out = _out(spark, output_dir, "export_line_dedup")
    replace_parquet(exports.export_line_dedup(tables.pos_export(spark, data_dir)), f"{out}/lines")
    return spark.read.parquet(f"{out}/lines")


def sales_repair(spark: SparkSession, data_dir: str, output_dir: str | None = None, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Write the sales table with lost dates and totals won back, and return it."""
    out = _out(spark, output_dir, "sales_repair")
    replace_parquet(cleaning.repaired_sales(tables.pos_export(spark, data_dir), study), f"{out}/sales")
    return spark.read.parquet(f"{out}/sales")


def bills_counted_once(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """The canonical sales table with every sale once, and what was removed from each shop.

    Loading a line again, or a whole file under another number, changes nothing.
    """
    out = _out(spark, output_dir, "bills_counted_once")
    lines = tables.pos_export(spark, data_dir)
    replace_parquet(cleaning.canonical_sales(exports.bills_counted_once(lines), study), f"{out}/sales")
    sales = spark.read.schema(CANONICAL_SALES).parquet(f"{out}/sales")
    replace_parquet(exports.removed_per_shop(lines, sales, study), f"{out}/removed")
    return sales


def load_till_files(spark: SparkSession, path: str) -> DataFrame:
    """Export lines from raw till files; a malformed line anywhere stops the job before it writes any table.

    The files are read once, into a Parquet copy that is checked and from which all later steps read.  After a
    malformed line, nothing is left of the copy.
    """
    lines = cleaning.till_lines(csv.read_till_files(spark, path))
    return materialize(lines, "till_lines", check=cleaning.raise_if_malformed).drop("malformed")


def ingest_till_files(spark: SparkSession, path: str, output_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Raw till files → canonical sales table, its CSV export, and the quality counts of each shop."""
    lines = load_till_files(spark, path)
    replace_parquet(quality.export_quality_report(lines, study), f"{output_dir}/quality")
    replace_parquet(cleaning.canonical_sales(lines, study), f"{output_dir}/sales")
    sales = spark.read.schema(CANONICAL_SALES).parquet(f"{output_dir}/sales")
    csv.write_sales_csv(sales, f"{output_dir}/csv")
    return sales


def actual_vs_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Write the chart table (actual, trend, baseline, markers) and return it."""
    out = _out(spark, output_dir, "actual_vs_baseline")
    features = counterfactual.daily_features(load_bills(spark, data_dir, study), study)
    replace_parquet(counterfactual.actual_vs_baseline(features, study), f"{out}/chart")
    return spark.read.parquet(f"{out}/chart")


def period_summary(bills: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """One wide row per shop and period: volume, basket, distribution and payment mix.

    One shop-day rollup (with payment counts) feeds one aggregation per
    period, instead of joining four separately computed reports.
    """
    day = with_period(daily_rollup(bills, payment_types=study.payment_types), study)
    figures = analysis.summary_figures(day, ("store_id", "period_name", "period_order"), study)
    return figures.select(*SUMMARY_COLUMNS)


def period_summary_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Write the portfolio report table (one row per shop and period) and return it."""
    out = _out(spark, output_dir, "period_summary_report")
    replace_parquet(period_summary(load_bills(spark, data_dir, study), study), f"{out}/report")
    return spark.read.parquet(f"{out}/report")


DASHBOARD_VIEWS = {
    "vw_period_calendar": views.period_calendar,
    "vw_daily_metrics": views.daily_metrics,
    "vw_daily_day_type": views.daily_day_type,
    "vw_sales_enriched": views.sales_enriched,
}


def register_views(spark: SparkSession, bills: DataFrame, study: Study = DEFAULT_STUDY) -> list[str]:
    """Publish the dashboard views as temporary views for SQL users; returns their names."""
    for name, view in DASHBOARD_VIEWS.items():
        view(bills, study).createOrReplaceTempView(name)
    return list(DASHBOARD_VIEWS)


def dashboard_views_publish(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Publish the dashboard views by name and return ``view_name, row_count`` read through SQL."""
    names = register_views(spark, load_bills(spark, data_dir, study), study)
    counts = [spark.sql(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}") for n in names]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
