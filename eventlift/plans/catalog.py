"""Lasting names for the sales table and the dashboard views.

A published folder holds every version of the sales table and the text of the views.  The names live in the
session's catalog: with a metastore they outlast the session, and :func:`attach` brings them back in any
session that knows the folder.

A new version of the table is written beside the old ones.  Only when it is complete does the name move to
it, in one step, so whoever reads the name gets the old or the new version, and a failed run changes nothing.
A running session that has read the table before stays with its version until ``REFRESH TABLE``.  Old versions
stay until someone removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlift.operators.cleaning import canonical_sales
from eventlift.sources import tables
from eventlift.sources.schemas import CANONICAL_SALES
from eventlift.sources.storage import fresh_dir, latest_version, versions, write_next_version
from eventlift.study import DEFAULT_STUDY, Study

DATABASE = "event_study"
SALES = "sales"
#: What the summary adds up in each object, if anything.
REVENUE = {SALES: "total_amt", "vw_period": None, "vw_daily_metrics": "daily_revenue", "vw_daily_weekday_weekend": "daily_revenue", "vw_sales_enriched": "total_amt"}


def view_queries(study: Study = DEFAULT_STUDY) -> dict[str, str]:
    """The dashboard views as SQL over a table named ``sales``."""

    def case(values: list[str]) -> str:
        return "CASE " + " ".join(f"WHEN date < DATE '{d}' THEN {v}" for (d, _), v in zip(study.events, values)) + f" ELSE {values[-1]} END"

    names = case(["'" + name.replace("\\", "\\\\").replace("'", "\\'") + "'" for name in study.period_names])
    periods = f"{names} AS period_name, {case([str(k + 1) for k in range(len(study.period_names))])} AS period_order"
    day_type = f"IF(weekday(date) IN ({', '.join(map(str, study.weekend_days))}), 'Weekend', 'Weekday') AS day_type"
    daily = f"FROM {SALES} WHERE date IS NOT NULL GROUP BY store_id, date"
    return {
        "vw_period": f"SELECT store_id, date, {periods} {daily}",
        "vw_daily_metrics": f"SELECT store_id, date, CAST(sum(total_amt) AS DOUBLE) AS daily_revenue, count(bill_no) AS daily_transactions {daily}",
        "vw_daily_weekday_weekend": f"SELECT store_id, date, {day_type}, CAST(sum(total_amt) AS DOUBLE) AS daily_revenue, count(DISTINCT bill_no) AS daily_transactions {daily}",
        "vw_sales_enriched": f"SELECT *, {periods}, {day_type}, CAST(trunc(date, 'MM') AS DATE) AS month FROM {SALES} WHERE date IS NOT NULL",
    }


def attach(spark: SparkSession, folder: str, database: str = DATABASE) -> None:
    """Make the names of a published folder available: the newest complete sales table, and the views over it."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{folder}/names'")
    sales, newest = f"{database}.{SALES}", f"{folder}/{SALES}/version={versions(spark, f'{folder}/{SALES}')[-1]}"
    if spark.catalog.tableExists(sales):
        spark.sql(f"ALTER TABLE {sales} SET LOCATION '{newest}'")
    else:
        spark.catalog.createTable(sales, path=newest, source="parquet", schema=CANONICAL_SALES)
    for name, query in latest_version(spark, f"{folder}/views").collect():  # a row for each view
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query.replace(f'FROM {SALES}', f'FROM {sales}')}")


def publish(sales: DataFrame, folder: str, study: Study = DEFAULT_STUDY, database: str = DATABASE) -> None:
    """Write the canonical ``sales`` as the newest version in ``folder`` and move the names to it."""
    spark = sales.sparkSession
    write_next_version(spark.createDataFrame(list(view_queries(study).items()), "name string, query string").coalesce(1), f"{folder}/views")
    write_next_version(sales, f"{folder}/{SALES}")
    attach(spark, folder, database)


def published_summary(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """``object_name, store_id, row_count, first_date, last_date, revenue`` of every published object, read by name."""

    def summed(name: str, revenue: str | None) -> DataFrame:
        total = F.sum(revenue).cast("double") if revenue else F.lit(None).cast("double")
        figures = [F.count(F.lit(1)).alias("row_count"), F.min("date").alias("first_date"), F.max("date").alias("last_date"), total.alias("revenue")]
        return spark.table(f"{database}.{name}").groupBy(F.lit(name).alias("object_name"), "store_id").agg(*figures)

    first, *rest = [summed(name, revenue) for name, revenue in REVENUE.items()]
    for df in rest:
        first = first.unionByName(df)
    return first


def lasting_study_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, study: Study = DEFAULT_STUDY, database: str = DATABASE
) -> DataFrame:
    """Publish the sales table and the dashboard views, and sum them up as another session reads them."""
    out = output_dir.rstrip("/") if output_dir else fresh_dir(spark, "lasting_study_catalog")
    publish(canonical_sales(tables.pos_export(spark, data_dir), study), out, study, database)
    return published_summary(spark.newSession(), database)
