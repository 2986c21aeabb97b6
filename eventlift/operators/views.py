"""Reporting views: the shop-day and bill-level tables behind dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlift.functions import day_type, mean_double, month_start, to_double
from eventlift.operators.bills import daily_rollup, with_bill_dates, with_period
from eventlift.study import DEFAULT_STUDY, Study


def period_calendar(bills: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """``store_id, date, period_name, period_order`` for each shop's trading dates."""
    days = daily_rollup(bills).select("store_id", "date")
    return with_period(days, study).select("store_id", "date", "period_name", "period_order")


def daily_metrics(bills: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Daily revenue and the number of bills that carry a bill number."""
    return daily_rollup(bills).select(
        "store_id",
        "date",
        to_double("revenue").alias("daily_revenue"),
        F.col("numbered_rows").alias("daily_transactions"),
    )


def daily_day_type(bills: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Daily revenue and distinct bill numbers, labelled weekday or weekend."""
    return daily_rollup(bills, distinct_bills=True).select(
        "store_id",
        "date",
        day_type("date", study).alias("day_type"),
        to_double("revenue").alias("daily_revenue"),
        F.col("distinct_bills").alias("daily_transactions"),
    )


def sales_enriched(bills: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Each bill with its period, day type and month; a projection, no shuffle."""
    return with_period(with_bill_dates(bills), study).select(
        "store_id",
        "batch_id",
        "line_no",
        "date",
        "bill_no",
        "sales_type",
        F.col("amount").alias("total_amt"),
        "period_name",
        "period_order",
        day_type("date", study).alias("day_type"),
        month_start("date").alias("month"),
    )


def daily_sales(bills: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Per shop and date: revenue, bill rows and mean bill value."""
    return daily_rollup(bills).select(
        "store_id",
        "date",
        to_double("revenue").alias("daily_total_sales"),
        F.col("bill_rows").alias("daily_transaction_count"),
        mean_double("revenue", "amount_rows").alias("avg_bill_value"),
    )


def monthly_trend(bills: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Per shop and calendar month: revenue and bill rows."""
    return (
        daily_rollup(bills)
        .groupBy("store_id", month_start("date").alias("month"))
        .agg(F.sum("revenue").alias("revenue"), F.sum("bill_rows").alias("transaction_count"))
        .select(
            "store_id",
            "month",
            to_double("revenue").alias("total_amt_monthly"),
            "transaction_count",
        )
    )


def transaction_value_stats(bills: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Per shop: mean, smallest and largest bill value over non-null amounts."""
    return daily_rollup(bills, extremes=True).groupBy("store_id").agg(
        mean_double(F.sum("revenue"), F.sum("amount_rows")).alias("avg_transaction_value"),
        to_double(F.min("min_amount")).alias("min_transaction_value"),
        to_double(F.max("max_amount")).alias("max_transaction_value"),
    )
