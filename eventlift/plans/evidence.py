"""Jobs that weigh the evidence for an uplift, over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlift.operators import evidence
from eventlift.plans.own_events import load_calendar
from eventlift.plans.reports import load_bills, load_features
from eventlift.sources import tables
from eventlift.study import DEFAULT_STUDY, Study


def sales_shift_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date on which each shop's revenue shifted most, to find missing or misdated event records."""
    return evidence.sales_shift_search(load_bills(spark, data_dir), load_calendar(spark, data_dir))


def controlled_uplift(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Each shop's uplift net of what shops without events, and its own previous year, show for the same dates."""
    events = tables.store_events(spark, data_dir)
    return evidence.controlled_uplift(load_bills(spark, data_dir, study), load_calendar(spark, data_dir), events, study)


def baseline_backtest(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Whether the gap after a shop's event stands out from gaps after dates when nothing happened."""
    return evidence.baseline_backtest(load_features(spark, data_dir, study), load_calendar(spark, data_dir))


def segment_event_study(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """The study's figures for the whole chain, each region and each shop format."""
    return evidence.segment_event_study(load_bills(spark, data_dir, study), tables.stores(spark, data_dir), study)
