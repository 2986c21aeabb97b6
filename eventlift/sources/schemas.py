"""Explicit schemas of the tables the library reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY_RAW = T.DecimalType(38, 10)
MONEY = T.DecimalType(10, 2)

# One line of a till export file.
POS_EXPORT = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("bill_no", T.IntegerType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("sales_type", T.StringType()),
        T.StructField("gross_amt", MONEY_RAW),
        T.StructField("gst_amt", MONEY_RAW),
        T.StructField("tot_amt", MONEY_RAW),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# The canonical sales table: one bill per row with a gap-free id per shop.
CANONICAL_SALES = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("bill_no", T.IntegerType()),
        T.StructField("sales_type", T.StringType()),
        T.StructField("gross_amt", MONEY),
        T.StructField("gst_amt", MONEY),
        T.StructField("total_amt", MONEY),
    ]
)

STORES = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("store_format", T.StringType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("gst_rate_pct", T.IntegerType()),
    ]
)

STORE_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("event_seq", T.IntegerType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("event_kind", T.StringType()),
        T.StructField("period_name", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
    ]
)

EXPORT_BATCHES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("week_start", T.DateType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("declared_rows", T.IntegerType()),
        T.StructField("status", T.StringType()),
    ]
)

SCHEMAS = {
    "pos_export": POS_EXPORT,
    "stores": STORES,
    "store_events": STORE_EVENTS,
    "export_batches": EXPORT_BATCHES,
}

# The till's raw CSV export, bound by position; the header line is skipped.
RAW_EXPORT_CSV = T.StructType(
    [
        T.StructField("Date", T.StringType()),
        T.StructField("Bill No", T.IntegerType()),
        T.StructField("CustomerName", T.StringType()),
        T.StructField("SalesType", T.StringType()),
        T.StructField("GrossAmt", MONEY_RAW),
        T.StructField("GST Amt", MONEY_RAW),
        T.StructField("TotAmt", MONEY_RAW),
    ]
)
