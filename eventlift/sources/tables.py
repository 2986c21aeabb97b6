"""Parquet tables of a data folder: ``<data_dir>/<name>.parquet``.

Tables are read lazily; Catalyst prunes the columns each query uses and pushes
its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlift.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; known tables are read with their declared schema, never inferred."""
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def pos_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pos_export")


def stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stores")


def store_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_events")


def export_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_batches")
