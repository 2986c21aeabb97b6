"""Quality and bookkeeping jobs over the raw export; they report and never change rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlift.operators import calendar, exports, quality
from eventlift.sources import tables
from eventlift.study import DEFAULT_STUDY, Study


def duplicate_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_bills(tables.pos_export(spark, data_dir))


def duplicate_line_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_line_keys(tables.pos_export(spark, data_dir))


def date_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.date_parse_failures(tables.pos_export(spark, data_dir))


def unrecognised_payment_types(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    return quality.unrecognised_payment_types(tables.pos_export(spark, data_dir), study)


def export_quality_report(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    return quality.export_quality_report(tables.pos_export(spark, data_dir), study)


def resent_bill_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.resent_bill_detection(tables.pos_export(spark, data_dir))


def batch_manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.batch_manifest_reconciliation(
        tables.export_batches(spark, data_dir), tables.pos_export(spark, data_dir)
    )


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.late_row_report(tables.pos_export(spark, data_dir))


def late_line_restatement(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    return exports.late_line_restatement(tables.pos_export(spark, data_dir), study)


def event_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.event_calendar(tables.store_events(spark, data_dir))
