"""Analyses cut by each shop's own recorded events instead of fixed study dates.

A shop's calendar (one current record per event number, see
:mod:`eventlift.operators.calendar`) is packed into one small array per shop
and joined to the shop's daily rows; the period of a day is then an array
expression: 1 + the number of events dated on or before it, named after the
latest of them.  Bills are always rolled up to shop-days before the join, so
the join never sees bill-level rows of a busy shop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlift.functions import (
    day_type,
    mean_decimal,
    mean_double,
    month_start,
    percent_of,
    to_double,
    week_number,
)
from eventlift.operators.analysis import (
    daily_revenue_distribution,
    payment_counts,
    summary_figures,
)
from eventlift.operators.bills import daily_rollup
from eventlift.operators.counterfactual import trailing_trend, with_baseline
from eventlift.study import DEFAULT_STUDY, Study

# Name of the period before a shop's first recorded event.
BEFORE_EVENTS = "Pre-Event"
OWN_PERIOD_KEYS = ("store_id", "period_order", "period_name")


def shop_event_arrays(calendar: DataFrame) -> DataFrame:
    """One row per shop with its calendar events as an array, ordered by date then event number."""
    ev = F.struct("event_date", "event_seq", "period_name", "event_kind")
    return calendar.groupBy("store_id").agg(F.sort_array(F.collect_list(ev)).alias("events"))


def with_own_periods(days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``period_order, period_name, event_kind, period_start`` from each shop's own events.

    ``days`` has one row per shop and date; shops without events are all in
    period 1 (``Pre-Event``).
    """
    arrays = shop_event_arrays(calendar)
    joined = days.join(arrays, "store_id", "left")
    passed = F.filter(F.coalesce(F.col("events"), F.array()), lambda e: e["event_date"] <= F.col("date"))
    latest = F.when(F.size(passed) > 0, F.array_max(passed))
    return joined.withColumns(
        {
            "period_order": (F.size(passed) + F.lit(1)).cast("int"),
            "period_name": F.coalesce(latest["period_name"], F.lit(BEFORE_EVENTS)),
            "event_kind": latest["event_kind"],
            "period_start": latest["event_date"],
        }
    ).drop("events")


def event_dates(calendar: DataFrame, *seqs: int) -> DataFrame:
    """Per shop with events: the date of each requested event number as ``event<k>_date``."""
    return calendar.groupBy("store_id").agg(
        *[F.max(F.when(F.col("event_seq") == k, F.col("event_date"))).alias(f"event{k}_date") for k in seqs]
    )


def store_event_periods(bills: DataFrame, calendar: DataFrame) -> DataFrame:
    """Label every shop's trading dates with the periods its own recorded events open."""
    days = daily_rollup(bills).select("store_id", "date")
    return with_own_periods(days, calendar).select(
        "store_id", "date", "period_name", "period_order", "event_kind", "period_start"
    )


def _own_daily(bills: DataFrame, calendar: DataFrame, distinct_bills: bool = False) -> DataFrame:
    return with_own_periods(daily_rollup(bills, distinct_bills=distinct_bills), calendar)


def retention_figures(*periods: tuple[str, str]) -> list[Column]:
    """Retention columns from the revenue and the number of days of periods 1 to 3, given as pairs of column names."""
    m1, m2, m3 = (mean_decimal(total, days) for total, days in periods)
    gain = (m2 - m1).cast("double")
    kept = (m3 - m1).cast("double")
    return [
        to_double(m1).alias("m1"),
        to_double(m2).alias("m2"),
        to_double(m3).alias("m3"),
        to_double(m2 - m1).alias("captured"),
        to_double(m2 - m3).alias("lost"),
        F.when(m2 != m1, kept * F.lit(100.0) / gain).alias("retention_pct"),
    ]


def store_event_retention(bills: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per shop: uplift captured and retained across the periods its own events open (unrounded)."""
    daily = _own_daily(bills, calendar)
    aggs = []
    for k in (1, 2, 3):
        rev = F.when(F.col("period_order") == k, F.col("revenue"))
        aggs += [F.sum(rev).alias(f"revenue{k}"), F.count(rev).alias(f"days{k}")]
    out = daily.groupBy("store_id").agg(*aggs).join(event_dates(calendar, 1, 2), "store_id", "left")
    return out.select("store_id", "event1_date", "event2_date", *retention_figures(*[(f"revenue{k}", f"days{k}") for k in (1, 2, 3)]))


def _first_event_daily(bills: DataFrame, calendar: DataFrame) -> DataFrame:
    """Daily rows of shops that have an event 1, with its date ``e1`` (and ``e2`` if any)."""
    dates = event_dates(calendar, 1, 2).where(F.col("event1_date").isNotNull())
    return daily_rollup(bills).join(dates, "store_id")


def store_event_reaction_lag(bills: DataFrame, calendar: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Each trading day of the reaction window after a shop's own first event against the mean of the days before it."""
    daily = _first_event_daily(bills, calendar)
    offset = F.datediff("date", "event1_date")
    in_base = (offset >= -study.baseline_days) & (offset < 0)
    shop = Window.partitionBy("store_id")
    base = mean_decimal(
        F.sum(F.when(in_base, F.col("revenue"))).over(shop),
        F.count(F.when(in_base, F.col("revenue"))).over(shop),
    )
    near = daily.where((offset >= -study.baseline_days) & (offset < study.reaction_days))
    rows = near.withColumn("baseline", base).where((offset >= 0) & (offset < study.reaction_days))
    return rows.select(
        "store_id",
        "date",
        offset.alias("day_offset"),
        to_double("revenue").alias("daily_sales"),
        to_double("baseline").alias("baseline_avg"),
        to_double(F.col("revenue") - F.col("baseline")).alias("uplift_amount"),
        F.coalesce((F.col("revenue") > F.col("baseline")).cast("int"), F.lit(0)).alias("above_baseline_flag"),
    )


def store_event_weekly_ramp(bills: DataFrame, calendar: DataFrame) -> DataFrame:
    """Week by week from a shop's own first event until its second: mean daily and total weekly revenue."""
    daily = _first_event_daily(bills, calendar)
    e1, e2 = F.col("event1_date"), F.col("event2_date")
    before_second = e2.isNull() | (e2 <= e1) | (F.col("date") < e2)
    return (
        daily.where((F.col("date") >= e1) & before_second)
        .groupBy("store_id", week_number("date", e1).alias("week_number"))
        .agg(
            mean_double(F.sum("revenue"), F.count("revenue")).alias("avg_daily_sales"),
            to_double(F.sum("revenue")).alias("total_weekly_sales"),
        )
    )


def store_event_volume_vs_basket(bills: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per shop and own-event period: mean daily bill rows against the mean of daily mean bills."""
    return (
        _own_daily(bills, calendar)
        .groupBy(*OWN_PERIOD_KEYS)
        .agg(
            mean_double(F.sum("bill_rows"), F.count("bill_rows")).alias("avg_daily_transactions"),
            mean_double(F.sum("mean_bill"), F.count("mean_bill")).alias("avg_bill_value"),
        )
        .select("store_id", "period_name", "period_order", "avg_daily_transactions", "avg_bill_value")
    )


def store_event_distribution(bills: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per shop and own-event period: count, mean, median, deviation, min and max of daily revenue."""
    return daily_revenue_distribution(_own_daily(bills, calendar), OWN_PERIOD_KEYS, with_count=True).select(
        "store_id",
        "period_name",
        "period_order",
        "n_days",
        "mean_daily_sales",
        "median_daily_sales",
        "stddev_daily_sales",
        "min_daily_sales",
        "max_daily_sales",
    )


def store_event_weekday_weekend(bills: DataFrame, calendar: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Per shop, own-event period and day type: means of daily distinct bills, revenue and mean bill."""
    daily = _own_daily(bills, calendar, distinct_bills=True).withColumn("day_type", day_type("date", study))
    return (
        daily.groupBy(*OWN_PERIOD_KEYS, "day_type")
        .agg(
            mean_double(F.sum("distinct_bills"), F.count("distinct_bills")).alias("avg_daily_transactions"),
            mean_double(F.sum("revenue"), F.count("revenue")).alias("avg_daily_sales"),
            mean_double(F.sum("mean_bill"), F.count("mean_bill")).alias("avg_bill_value"),
        )
        .select(
            "store_id",
            "period_name",
            "period_order",
            "day_type",
            "avg_daily_transactions",
            "avg_daily_sales",
            "avg_bill_value",
        )
    )


def store_event_payment_mix(bills: DataFrame, calendar: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Per shop and own-event period: percent of bill rows paid in cash, by card and split."""
    daily = daily_rollup(bills, payment_types=study.payment_types)
    labelled = with_own_periods(daily, calendar)
    sums = payment_counts(labelled, OWN_PERIOD_KEYS, study)
    pct = [percent_of(f"{t.lower()}_rows", "bill_rows").alias(f"{t.lower()}_pct") for t in study.payment_types]
    return sums.select("store_id", "period_name", "period_order", *pct)


def store_event_monthly_trend(bills: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per shop, month and own-event period: trading days, revenue and bill rows.

    A month cut by one of the shop's events gives one row for each period it
    touches, so the trend shows where inside a month the trade changed.
    """
    daily = _own_daily(bills, calendar).withColumn("month", month_start("date"))
    return (
        daily.groupBy("store_id", "month", "period_order", "period_name")
        .agg(
            F.count(F.lit(1)).alias("trading_days"),
            to_double(F.sum("revenue")).alias("monthly_sales"),
            F.sum("bill_rows").alias("monthly_transactions"),
        )
        .select(
            "store_id", "month", "period_name", "period_order", "trading_days", "monthly_sales", "monthly_transactions"
        )
    )


def store_event_summary(bills: DataFrame, calendar: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Per shop and own-event period: the wide report row of volume, basket, distribution and payment mix."""
    daily = with_own_periods(daily_rollup(bills, payment_types=study.payment_types), calendar)
    return summary_figures(daily, OWN_PERIOD_KEYS, study).select(
        "store_id",
        "period_name",
        "period_order",
        "avg_daily_sales",
        "avg_daily_transactions",
        "avg_bill_value",
        "median_daily_sales",
        "stddev_daily_sales",
        *[f"{t.lower()}_pct" for t in study.payment_types],
    )


def store_event_counterfactual(features: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per shop: baseline fitted before its own first event and the revenue above it from that event on."""
    dates = event_dates(calendar, 1).where(F.col("event1_date").isNotNull())
    feats = features.join(dates, "store_id")
    e1 = F.col("event1_date")
    fitted = with_baseline(feats, F.col("date") < e1)
    impact = F.col("date") >= e1
    uplift = F.when(impact, F.col("total_amt") - F.col("predicted_baseline"))
    return fitted.groupBy("store_id").agg(
        F.max("event1_date").alias("event_date"),
        F.max("n_train").alias("n_train"),
        F.max("intercept").alias("intercept"),
        F.max("day_index_coef").alias("day_index_coef"),
        F.max("is_weekend_coef").alias("is_weekend_coef"),
        F.count_if(impact).alias("impact_days"),
        F.when(F.count_if(impact) == 0, F.lit(0.0)).otherwise(F.sum(uplift)).alias("total_uplift"),
    )


def event_markers(days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per shop and day: the names of the periods opened by events whose first trading day it is, in order."""
    opened = days.join(calendar.select("store_id", "event_seq", "event_date", "period_name"), "store_id").where(F.col("date") >= F.col("event_date"))
    first = opened.groupBy("store_id", "event_seq", "period_name").agg(F.min("date").alias("date"))
    names = F.sort_array(F.collect_list(F.struct("event_seq", "period_name")))["period_name"]
    return first.groupBy("store_id", "date").agg(F.array_join(names, ", ").alias("event_marker"))


def store_event_actual_vs_baseline(
    features: DataFrame, calendar: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """The chart table per shop against its own events: actual revenue, trend, baseline and markers.

    Only shops with an event 1 appear.  The baseline is fitted on the shop's
    days before its event 1 and shown from that event on; a marker names the
    period that an event opens on the shop's first trading day on or after it,
    for every event the shop has.
    """
    events = event_dates(calendar, 1).where(F.col("event1_date").isNotNull())
    fitted = with_baseline(features.join(events, "store_id"), F.col("date") < F.col("event1_date"))
    chart = fitted.select(
        "store_id",
        "date",
        "total_amt",
        trailing_trend(study).alias("trend"),
        F.when(F.col("date") >= F.col("event1_date"), F.col("predicted_baseline")).alias("predicted_baseline"),
    )
    return chart.join(event_markers(features.select("store_id", "date"), calendar), ["store_id", "date"], "left")


def retention_by_segment(retention: DataFrame, stores: DataFrame) -> DataFrame:
    """Per region and shop format: shops, shops with a retention figure, mean captured and mean retention."""
    seg = retention.select("store_id", "captured", "retention_pct").join(
        stores.select("store_id", "region", "store_format"), "store_id", "left"
    )
    return seg.groupBy("region", "store_format").agg(
        F.count(F.lit(1)).alias("shops"),
        F.count("retention_pct").alias("shops_with_retention"),
        F.avg("captured").alias("mean_captured"),
        F.avg("retention_pct").alias("mean_retention_pct"),
    )


def uplift_by_event_kind(counterfactual: DataFrame, calendar: DataFrame, stores: DataFrame) -> DataFrame:
    """Per kind of first event and region: shops, shops with a fitted uplift, mean total and mean daily uplift.

    ``counterfactual`` is :func:`store_event_counterfactual`; the daily uplift
    of a shop is its total uplift over its days from the event on.
    """
    kinds = calendar.where(F.col("event_seq") == 1).select("store_id", "event_kind")
    seg = (
        counterfactual.select("store_id", "impact_days", "total_uplift")
        .join(kinds, "store_id")
        .join(stores.select("store_id", "region"), "store_id", "left")
    )
    daily = F.when(F.col("impact_days") > 0, F.col("total_uplift") / F.col("impact_days"))
    return seg.groupBy("event_kind", "region").agg(
        F.count(F.lit(1)).alias("shops"),
        F.count("total_uplift").alias("shops_with_uplift"),
        F.avg("total_uplift").alias("mean_total_uplift"),
        F.avg(daily).alias("mean_daily_uplift"),
    )
