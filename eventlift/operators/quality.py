"""Data-quality checks on the raw export: they report problems and never remove or fix rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlift.functions import amount_overflows, is_day_first_date
from eventlift.operators.bills import sale_date
from eventlift.operators.tasks import dealt
from eventlift.study import DEFAULT_STUDY, Study

# sales_type values longer than this do not fit the canonical VARCHAR(50).
MAX_SALES_TYPE_CHARS = 50


def rows_per_bill(pos_export: DataFrame) -> DataFrame:
    """``store_id, date, bill_no, count``: the rows of each shop, date and bill number, NULL equal to NULL."""
    keys = ("store_id", "date", "bill_no")
    bills = pos_export.select("store_id", sale_date(pos_export).alias("date"), "bill_no")
    return dealt(bills, *keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def duplicate_bills(pos_export: DataFrame) -> DataFrame:
    """``store_id, date, bill_no, count`` for shop-date-bill combinations held by more than one row.

    Unparsable dates read as NULL; NULL dates and bill numbers form groups too.
    """
    return rows_per_bill(pos_export).where(F.col("count") > 1)


def duplicate_transaction_ids(sales: DataFrame) -> DataFrame:
    """``store_id, transaction_id, count`` for ids held by more than one row of the canonical table."""
    return (
        sales.groupBy("store_id", "transaction_id")
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") > 1)
    )


def duplicate_line_keys(pos_export: DataFrame) -> DataFrame:
    """``batch_id, line_no, count`` for export file lines loaded more than once."""
    return (
        pos_export.groupBy("batch_id", "line_no")
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") > 1)
    )


def date_parse_failures(pos_export: DataFrame) -> DataFrame:
    """Lines whose sale date text is present but not a valid day-first date, one row per line."""
    return pos_export.where(F.col("date_text").isNotNull() & ~is_day_first_date("date_text")).select(
        "store_id", "batch_id", "line_no", "date_text"
    )


def unrecognised_payment_types(pos_export: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Per shop, payment-type texts other than exactly the recognised ones, with their share of its rows."""
    recognised = F.col("sales_type").isin(list(study.payment_types))
    per_type = (
        pos_export.where(F.col("sales_type").isNull() | ~recognised)
        .groupBy("store_id", "sales_type")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    totals = pos_export.groupBy("store_id").agg(F.count(F.lit(1)).alias("store_rows"))
    return per_type.join(totals, "store_id").select(
        "store_id",
        "sales_type",
        "rows",
        (F.col("rows") / F.col("store_rows")).alias("share"),
    )


def export_quality_report(pos_export: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Per shop: counts of the problems the canonical table's checks and constraints look for."""
    date = sale_date(pos_export)
    limit = study.amount_limit
    per_shop = pos_export.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(date.isNull()).alias("date_nulls"),
        F.count_if(F.col("bill_no").isNull()).alias("bill_no_nulls"),
        F.count_if(F.col("sales_type").isNull()).alias("sales_type_nulls"),
        F.count_if(F.col("gross_amt").isNull()).alias("gross_amt_nulls"),
        F.count_if(F.col("gst_amt").isNull()).alias("gst_amt_nulls"),
        F.count_if(F.col("tot_amt").isNull()).alias("total_amt_nulls"),
        F.count_if((F.col("tot_amt") <= 0) | (F.col("gross_amt") < 0) | (F.col("gst_amt") < 0)).alias(
            "zero_or_negative"
        ),
        F.count_if(F.char_length("sales_type") > MAX_SALES_TYPE_CHARS).alias("long_sales_type"),
        F.count_if(
            amount_overflows("gross_amt", limit) | amount_overflows("gst_amt", limit) | amount_overflows("tot_amt", limit)
        ).alias("amount_overflow"),
        F.min(date).alias("min_date"),
        F.max(date).alias("max_date"),
    )
    repeated = F.count_if(F.col("count") > 1).alias("duplicate_bill_pairs")
    repeated_pairs = rows_per_bill(pos_export).groupBy("store_id").agg(repeated)
    return per_shop.join(repeated_pairs, "store_id").select(
        "store_id",
        "rows",
        "date_nulls",
        "bill_no_nulls",
        "sales_type_nulls",
        "gross_amt_nulls",
        "gst_amt_nulls",
        "total_amt_nulls",
        "zero_or_negative",
        "duplicate_bill_pairs",
        "long_sales_type",
        "amount_overflow",
        "min_date",
        "max_date",
    )
