"""Report jobs over a data folder: read the export, run one analysis, return its rows.

Each job takes ``(spark, data_dir)`` and an optional :class:`Study`; the
result is a lazy DataFrame.  The data folder holds one Parquet file per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlift.operators import analysis, approx, counterfactual, views
from eventlift.operators.bills import bill_lines
from eventlift.sources import tables
from eventlift.study import DEFAULT_STUDY, Study


def load_bills(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    return bill_lines(tables.pos_export(spark, data_dir), study)


def period_calendar(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    return views.period_calendar(load_bills(spark, data_dir, study), study)


def daily_metrics(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    return views.daily_metrics(load_bills(spark, data_dir, study), study)


def daily_day_type(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    return views.daily_day_type(load_bills(spark, data_dir, study), study)


def sales_enriched(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    return views.sales_enriched(load_bills(spark, data_dir, study), study)


def daily_sales(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    return views.daily_sales(load_bills(spark, data_dir, study), study)


def monthly_trend(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    return views.monthly_trend(load_bills(spark, data_dir, study), study)


def transaction_value_stats(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    return views.transaction_value_stats(load_bills(spark, data_dir, study), study)


def period_daily_averages(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    return analysis.period_daily_averages(load_bills(spark, data_dir, study), study)


def period_monthly_averages(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    return analysis.period_monthly_averages(load_bills(spark, data_dir, study), study)


def post_event_monthly(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    return analysis.post_event_monthly(load_bills(spark, data_dir, study), study)


def volume_vs_basket(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    return analysis.volume_vs_basket(load_bills(spark, data_dir, study), study)


def weekday_weekend(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    return analysis.weekday_weekend(load_bills(spark, data_dir, study), study)


def period_distribution(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    return analysis.period_distribution(load_bills(spark, data_dir, study), study)


def uplift_consistency(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    return analysis.uplift_consistency(load_bills(spark, data_dir, study), study)


def period_volatility(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    return analysis.period_volatility(load_bills(spark, data_dir, study), study)


def weekly_ramp(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    return analysis.weekly_ramp(load_bills(spark, data_dir, study), study)


def payment_mix(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    return analysis.payment_mix(load_bills(spark, data_dir, study), study)


def reaction_lag(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    return analysis.reaction_lag(load_bills(spark, data_dir, study), study)


def uplift_retention(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    return analysis.uplift_retention(load_bills(spark, data_dir, study), study)


def load_features(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    return counterfactual.daily_features(load_bills(spark, data_dir, study), study)


def daily_features(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    return load_features(spark, data_dir, study)


def split_at_event(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    return counterfactual.split_at_event(load_features(spark, data_dir, study), study)


def fit_baseline(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    return counterfactual.fit_baseline(load_features(spark, data_dir, study), study)


def counterfactual_uplift(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    return counterfactual.counterfactual_uplift(load_features(spark, data_dir, study), study)


def total_uplift(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    return counterfactual.total_uplift(load_features(spark, data_dir, study), study)


def rolling_trend(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    return counterfactual.rolling_trend(load_features(spark, data_dir, study), study)


def approx_period_median(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    return approx.approx_period_median(load_bills(spark, data_dir, study), study)


def approx_distinct_bills(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    return approx.approx_distinct_bills(load_bills(spark, data_dir, study), study)


def approx_daily_revenue_quantiles(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    return approx.approx_daily_revenue_quantiles(load_bills(spark, data_dir, study), tables.stores(spark, data_dir), study)
