"""Streaming jobs over a data folder's export, run until the available lines are processed.

Each job reads ``pos_export`` as a stream (a folder of export files, or one
file), keeps its checkpoint and tables under ``output_dir`` (by default a
fresh folder under the shared checkpoint folder) and returns its table read
back once the stream has caught up.  Running a job again with the same
``output_dir`` continues from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlift.sources.storage import fresh_dir
from eventlift.sources.tables import table_path
from eventlift.streaming import export_stream as es
from eventlift.study import DEFAULT_STUDY, Study


def _run(spark: SparkSession, source: str, out: str, handler, max_files_per_trigger: int | None) -> None:
    stream = es.read_export_stream(spark, source, max_files_per_trigger)
    es.run_stream(stream, handler, f"{out}/_checkpoint")


def incremental_ingest(
    spark: SparkSession, source: str, output_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    _run(spark, source, output_dir, es.incremental_ingest_handler(output_dir), max_files_per_trigger)
    return es.read_ingested(spark, output_dir)


def daily_upsert(spark: SparkSession, source: str, output_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    _run(spark, source, output_dir, es.daily_handler(output_dir), max_files_per_trigger)
    return es.read_daily_sales(spark, output_dir)


def retention_stream(
    spark: SparkSession,
    source: str,
    output_dir: str,
    max_files_per_trigger: int | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    _run(spark, source, output_dir, es.retention_handler(output_dir, study), max_files_per_trigger)
    return es.read_retention(spark, output_dir)


def quality_monitor(
    spark: SparkSession, source: str, output_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    _run(spark, source, output_dir, es.monitor_handler(output_dir), max_files_per_trigger)
    return es.read_monitor(spark, output_dir)


def incremental_export_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stream the export into the clean line table (each file line once) with a quarantine of bad dates."""
    out = output_dir or fresh_dir(spark, "incremental_export_ingest")
    return incremental_ingest(spark, table_path(data_dir, "pos_export"), out)


def daily_sales_upsert(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stream the export into the per-shop daily sales table, merging late lines into their days."""
    out = output_dir or fresh_dir(spark, "daily_sales_upsert")
    return daily_upsert(spark, table_path(data_dir, "pos_export"), out)


def streaming_uplift_retention(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stream the export and keep each shop's uplift and retention figures current."""
    out = output_dir or fresh_dir(spark, "streaming_uplift_retention")
    return retention_stream(spark, table_path(data_dir, "pos_export"), out)


def batch_quality_monitor(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stream the export and keep per-file counts of lines, repeats and bad values."""
    out = output_dir or fresh_dir(spark, "batch_quality_monitor")
    return quality_monitor(spark, table_path(data_dir, "pos_export"), out)
