"""Bill lines and the shop-day rollup every period analysis starts from.

A bill is an export line whose sale date text is a real day-first date; its
amount is ``tot_amt`` rounded half away from zero to 2 places, NULL when it
does not fit decimal(10,2).  Repeated lines are kept.

``daily_rollup`` reduces any number of bills to one row per shop and trading
day.  Without distinct bill counts, raw export lines are first aggregated by
the date *text* (partial aggregation before the shuffle, so the shuffle
carries one row per shop, text and map task), the surviving texts are parsed
into dates and texts that name the same day (``5-4-2025`` and
``05-04-2025``) are merged.  The filter that drops unreadable dates still
sees every line, since Catalyst pushes it below the aggregate.  With distinct
bill counts the key holds the bill number, so pre-aggregating by text would
not shrink the lines; they are parsed line by line and go through a single
shuffle on shop, day and bill number, which spreads a shop holding a large
share of all lines over its many days and bills.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlift.functions import (
    DAY_FIRST_PATTERN,
    canonical_amount,
    mean_decimal,
    parse_day_first,
    period_name,
    period_order,
)
from eventlift.study import DEFAULT_STUDY, Study

DAY_KEYS = ("store_id", "date")


def sale_date(lines: DataFrame) -> Column:
    """The day of sale of export lines: their ``date`` when it is stored with them, else read from ``date_text``."""
    return F.col("date") if "date" in lines.columns else parse_day_first("date_text")


def bill_lines(pos_export: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Export lines that can be bills, with their date still as text.

    ``store_id, batch_id, line_no, date_text, bill_no, sales_type, amount``;
    lines whose text does not even look like a day-first date are dropped
    here, the rest are checked when their date is parsed.
    """
    return pos_export.where(F.col("date_text").rlike(DAY_FIRST_PATTERN)).select(
        "store_id",
        "batch_id",
        "line_no",
        "date_text",
        "bill_no",
        "sales_type",
        canonical_amount("tot_amt", study.amount_limit).alias("amount"),
    )


def with_bill_dates(lines: DataFrame) -> DataFrame:
    """Bill rows with a parsed ``date`` (lines whose text is not a real date are dropped)."""
    if "date" in lines.columns:
        return lines
    cols = [c for c in lines.columns if c != "date_text"]
    parsed = lines.select(*cols[:1], parse_day_first("date_text").alias("date"), *cols[1:])
    return parsed.where(F.col("date").isNotNull())


def bills(pos_export: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Bill rows: ``store_id, date, batch_id, line_no, bill_no, sales_type, amount``."""
    return with_bill_dates(bill_lines(pos_export, study))


def _rollup_aggs(payment_types: tuple[str, ...], extremes: bool) -> list:
    aggs = [
        F.sum("amount").alias("revenue"),
        F.count(F.lit(1)).alias("bill_rows"),
        F.count("amount").alias("amount_rows"),
        F.count("bill_no").alias("numbered_rows"),
    ]
    aggs += [F.count_if(F.col("sales_type") == F.lit(t)).alias(f"{t.lower()}_rows") for t in payment_types]
    if extremes:
        aggs += [F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount")]
    return aggs


def _merge_aggs(payment_types: tuple[str, ...], extremes: bool) -> list:
    cols = ["revenue", "bill_rows", "amount_rows", "numbered_rows"] + [f"{t.lower()}_rows" for t in payment_types]
    aggs = [F.sum(c).alias(c) for c in cols]
    if extremes:
        aggs += [F.min("min_amount").alias("min_amount"), F.max("max_amount").alias("max_amount")]
    return aggs


def daily_rollup(
    lines: DataFrame,
    distinct_bills: bool = False,
    payment_types: tuple[str, ...] = (),
    extremes: bool = False,
) -> DataFrame:
    """One row per shop and trading day.

    ``revenue``: exact decimal sum of non-null amounts (NULL if none);
    ``bill_rows``: rows, repeats and NULL amounts counted; ``amount_rows``:
    non-null amounts; ``numbered_rows``: rows with a bill number;
    ``mean_bill``: exact mean of the non-null amounts.  On request:
    ``distinct_bills`` (distinct non-null bill numbers), ``<type>_rows`` (rows
    whose payment type is exactly each given text) and ``min_amount`` /
    ``max_amount``.

    ``lines`` carry either a parsed ``date`` or the raw ``date_text``.  A rollup passes as it is, so every
    analysis of bills also takes a stored rollup that has the columns it needs.
    """
    if "revenue" in lines.columns:
        return lines
    aggs = _rollup_aggs(payment_types, extremes)
    if distinct_bills:
        per_bill = with_bill_dates(lines).groupBy(*DAY_KEYS, "bill_no").agg(*aggs)
        merge = _merge_aggs(payment_types, extremes)
        merge.append(F.count("bill_no").alias("distinct_bills"))
        daily = per_bill.groupBy(*DAY_KEYS).agg(*merge)
    elif "date" in lines.columns:
        daily = lines.groupBy(*DAY_KEYS).agg(*aggs)
    else:
        per_text = lines.groupBy("store_id", "date_text").agg(*aggs)
        daily = with_bill_dates(per_text).groupBy(*DAY_KEYS).agg(*_merge_aggs(payment_types, extremes))
    return daily.withColumn("mean_bill", mean_decimal("revenue", "amount_rows"))


def with_period(df: DataFrame, study: Study, date_col: str = "date") -> DataFrame:
    """Add ``period_order`` and ``period_name`` of the study, computed from the date."""
    return df.withColumns(
        {
            "period_order": period_order(date_col, study),
            "period_name": period_name(date_col, study),
        }
    )
