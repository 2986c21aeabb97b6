"""Jobs that cut each shop's trade by its own recorded events (``store_events``).

The report job writes its table under ``output_dir`` (by default a fresh
folder under the shared checkpoint folder), replacing an earlier run there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlift.operators import drivers, own_events
from eventlift.operators.calendar import event_calendar
from eventlift.plans.reports import load_bills, load_features
from eventlift.sources import tables
from eventlift.sources.storage import fresh_dir, replace_parquet
from eventlift.study import DEFAULT_STUDY, Study


def load_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_calendar(tables.store_events(spark, data_dir))


def store_event_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return own_events.store_event_periods(load_bills(spark, data_dir), load_calendar(spark, data_dir))


def store_event_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return own_events.store_event_retention(load_bills(spark, data_dir), load_calendar(spark, data_dir))


def growth_drivers(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Whether more bills or larger bills changed each shop's revenue at its events, per payment type."""
    return drivers.growth_drivers(load_bills(spark, data_dir, study), load_calendar(spark, data_dir), study)


def findings_as_reported(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """What each monthly report would have said about a shop's uplift, from what was known by then."""
    return drivers.findings_as_reported(tables.pos_export(spark, data_dir), tables.store_events(spark, data_dir), study)


def store_event_reaction_lag(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    return own_events.store_event_reaction_lag(load_bills(spark, data_dir), load_calendar(spark, data_dir), study)


def store_event_weekly_ramp(spark: SparkSession, data_dir: str) -> DataFrame:
    return own_events.store_event_weekly_ramp(load_bills(spark, data_dir), load_calendar(spark, data_dir))


def store_event_volume_vs_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    return own_events.store_event_volume_vs_basket(load_bills(spark, data_dir), load_calendar(spark, data_dir))


def store_event_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return own_events.store_event_distribution(load_bills(spark, data_dir), load_calendar(spark, data_dir))


def store_event_weekday_weekend(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    return own_events.store_event_weekday_weekend(load_bills(spark, data_dir), load_calendar(spark, data_dir), study)


def store_event_payment_mix(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    return own_events.store_event_payment_mix(load_bills(spark, data_dir), load_calendar(spark, data_dir), study)


def store_event_counterfactual(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    return own_events.store_event_counterfactual(load_features(spark, data_dir, study), load_calendar(spark, data_dir))


def store_event_actual_vs_baseline(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    return own_events.store_event_actual_vs_baseline(
        load_features(spark, data_dir, study), load_calendar(spark, data_dir), study
    )


def uplift_by_event_kind(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    calendar = load_calendar(spark, data_dir)
    counterfactual = own_events.store_event_counterfactual(load_features(spark, data_dir, study), calendar)
    return own_events.uplift_by_event_kind(counterfactual, calendar, tables.stores(spark, data_dir))


def retention_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    retention = store_event_retention(spark, data_dir)
    return own_events.retention_by_segment(retention, tables.stores(spark, data_dir))


def store_event_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return own_events.store_event_monthly_trend(load_bills(spark, data_dir), load_calendar(spark, data_dir))


def store_event_summary_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Write the portfolio report table per shop and own-event period and return it read back."""
    out = output_dir.rstrip("/") if output_dir else fresh_dir(spark, "store_event_summary_report")
    report = own_events.store_event_summary(load_bills(spark, data_dir, study), load_calendar(spark, data_dir), study)
    replace_parquet(report, f"{out}/report")
    return spark.read.parquet(f"{out}/report")
