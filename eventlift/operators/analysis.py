"""Period analyses: how revenue, volume, basket, mix and volatility moved across a study's periods.

Every analysis first rolls bills up to shop-days (one shuffle with map-side
partial aggregation), then aggregates the small daily table per shop and
period.  Period labels are computed from the date, never joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlift.functions import (
    day_type,
    mean_decimal,
    mean_double,
    month_start,
    percent_of,
    round_money,
    signed_percent,
    to_double,
    week_number,
)
from eventlift.operators.bills import daily_rollup, with_period
from eventlift.study import DEFAULT_STUDY, Study

PERIOD_KEYS = ("store_id", "period_order", "period_name")


def _in_window(date_col: str, start, end) -> F.Column:
    d = F.col(date_col)
    cond = d >= F.lit(start)
    if end is not None:
        cond = cond & (d < F.lit(end))
    return cond


def _daily_by_period(bills: DataFrame, study: Study, distinct_bills: bool = False) -> DataFrame:
    return with_period(daily_rollup(bills, distinct_bills=distinct_bills), study)


def period_daily_averages(bills: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Per shop and period: mean daily revenue and mean daily bill rows over trading days."""
    return (
        _daily_by_period(bills, study)
        .groupBy(*PERIOD_KEYS)
        .agg(
            mean_double(F.sum("revenue"), F.count("revenue")).alias("avg_daily_sales"),
            mean_double(F.sum("bill_rows"), F.count("bill_rows")).alias("avg_daily_transactions"),
        )
        .select("store_id", "period_name", "period_order", "avg_daily_sales", "avg_daily_transactions")
    )


def period_monthly_averages(bills: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Per shop and period: mean monthly revenue and bill rows.

    A month cut by an event date forms one partial month in each period.
    """
    monthly = (
        _daily_by_period(bills, study)
        .groupBy(*PERIOD_KEYS, month_start("date").alias("month"))
        .agg(F.sum("revenue").alias("revenue"), F.sum("bill_rows").alias("bill_rows"))
    )
    return (
        monthly.groupBy(*PERIOD_KEYS)
        .agg(
            mean_double(F.sum("revenue"), F.count("revenue")).alias("avg_monthly_sales"),
            mean_double(F.sum("bill_rows"), F.count("bill_rows")).alias("avg_monthly_transactions"),
        )
        .select("store_id", "period_name", "period_order", "avg_monthly_sales", "avg_monthly_transactions")
    )


def post_event_monthly(bills: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Monthly revenue per shop in the periods from the first event on, one row per month and period."""
    return (
        _daily_by_period(bills, study)
        .where(F.col("date") >= F.lit(study.first_event))
        .groupBy("store_id", month_start("date").alias("month"), "period_name")
        .agg(to_double(F.sum("revenue")).alias("monthly_sales"))
    )


def volume_vs_basket(bills: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Per shop and period: mean daily bill rows against the unweighted mean of daily mean bills."""
    return (
        _daily_by_period(bills, study)
        .groupBy(*PERIOD_KEYS)
        .agg(
            mean_double(F.sum("bill_rows"), F.count("bill_rows")).alias("avg_daily_transactions"),
            mean_double(F.sum("mean_bill"), F.count("mean_bill")).alias("avg_bill_value"),
        )
        .select("store_id", "period_name", "period_order", "avg_daily_transactions", "avg_bill_value")
    )


def weekday_weekend(bills: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Per shop, period and day type: means of daily distinct bills, daily revenue and daily mean bill."""
    daily = _daily_by_period(bills, study, distinct_bills=True).withColumn(
        "day_type", day_type("date", study)
    )
    return (
        daily.groupBy(*PERIOD_KEYS, "day_type")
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


def _distribution_aggs(with_stddev: bool = True, with_count: bool = False) -> list:
    rev = F.col("revenue").cast("double")
    aggs = []
    if with_count:
        aggs.append(F.count("revenue").alias("n_days"))
    aggs += [
        mean_double(F.sum("revenue"), F.count("revenue")).alias("mean_daily_sales"),
        F.median(rev).alias("median_daily_sales"),
    ]
    if with_stddev:
        aggs.append(F.stddev_samp(rev).alias("stddev_daily_sales"))
    aggs += [
        to_double(F.min("revenue")).alias("min_daily_sales"),
        to_double(F.max("revenue")).alias("max_daily_sales"),
    ]
    return aggs


def daily_revenue_distribution(daily: DataFrame, keys, with_stddev: bool = True, with_count: bool = False) -> DataFrame:
    """Mean, interpolated median, sample deviation, min and max of daily revenue per group.

    The exact median buffers each group's values; groups hold one value per
    trading day, so a group never grows beyond the days of its period.
    """
    return daily.groupBy(*keys).agg(*_distribution_aggs(with_stddev, with_count))


def period_distribution(bills: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Per shop and period: mean, median, sample deviation, min and max of daily revenue."""
    return daily_revenue_distribution(_daily_by_period(bills, study), PERIOD_KEYS).select(
        "store_id",
        "period_name",
        "period_order",
        "mean_daily_sales",
        "median_daily_sales",
        "stddev_daily_sales",
        "min_daily_sales",
        "max_daily_sales",
    )


def uplift_consistency(bills: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Per shop and period: mean against median daily revenue, with min and max."""
    return daily_revenue_distribution(_daily_by_period(bills, study), PERIOD_KEYS, with_stddev=False).select(
        "store_id",
        "period_name",
        "period_order",
        "mean_daily_sales",
        "median_daily_sales",
        "min_daily_sales",
        "max_daily_sales",
    )


def period_volatility(bills: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Per shop and period: mean and sample standard deviation of daily revenue."""
    return (
        _daily_by_period(bills, study)
        .groupBy(*PERIOD_KEYS)
        .agg(
            mean_double(F.sum("revenue"), F.count("revenue")).alias("mean_daily_sales"),
            F.stddev_samp(F.col("revenue").cast("double")).alias("stddev_daily_sales"),
        )
        .select("store_id", "period_name", "period_order", "mean_daily_sales", "stddev_daily_sales")
    )


def weekly_ramp(bills: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Week by week through the period the first event opens: mean daily and total weekly revenue."""
    start, end = study.ramp_window
    return (
        daily_rollup(bills)
        .where(_in_window("date", start, end))
        .groupBy("store_id", week_number("date", study.week_anchor).alias("week_number"))
        .agg(
            mean_double(F.sum("revenue"), F.count("revenue")).alias("avg_daily_sales"),
            to_double(F.sum("revenue")).alias("total_weekly_sales"),
        )
    )


def payment_counts(daily: DataFrame, keys, study: Study) -> DataFrame:
    """Bill rows per group and, for each recognised payment type, rows with exactly that text.

    ``daily`` is a rollup made with the study's payment types.
    """
    cols = ["bill_rows"] + [f"{t.lower()}_rows" for t in study.payment_types]
    return daily.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in cols])


def summary_figures(daily: DataFrame, keys, study: Study = DEFAULT_STUDY) -> DataFrame:
    """One wide row per group of shop-days: volume, basket, distribution and payment mix.

    ``daily`` is a rollup made with the study's payment types and labelled
    with ``keys``; a single aggregation gives every figure, so no report is
    computed twice and joined back.
    """
    types = [t.lower() for t in study.payment_types]
    per = daily.groupBy(*keys).agg(
        mean_double(F.sum("revenue"), F.count("revenue")).alias("avg_daily_sales"),
        mean_double(F.sum("bill_rows"), F.count("bill_rows")).alias("avg_daily_transactions"),
        mean_double(F.sum("mean_bill"), F.count("mean_bill")).alias("avg_bill_value"),
        F.median(F.col("revenue").cast("double")).alias("median_daily_sales"),
        F.stddev_samp(F.col("revenue").cast("double")).alias("stddev_daily_sales"),
        F.sum("bill_rows").alias("bill_rows"),
        *[F.sum(f"{t}_rows").alias(f"{t}_rows") for t in types],
    )
    return per.select(
        *keys,
        "avg_daily_sales",
        "avg_daily_transactions",
        "avg_bill_value",
        "median_daily_sales",
        "stddev_daily_sales",
        *[percent_of(f"{t}_rows", "bill_rows").alias(f"{t}_pct") for t in types],
    )


def payment_mix(bills: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Per shop and period: percent of bill rows paid in cash, by card and split.

    Matching is exact; other and NULL types stay in the denominator.
    """
    daily = with_period(daily_rollup(bills, payment_types=study.payment_types), study)
    counts = payment_counts(daily, PERIOD_KEYS, study)
    pct = [percent_of(f"{t.lower()}_rows", "bill_rows").alias(f"{t.lower()}_pct") for t in study.payment_types]
    return counts.select("store_id", "period_name", "period_order", *pct)


def reaction_lag(bills: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Each trading day of the reaction window against the shop's mean daily revenue of the baseline window.

    The baseline mean is a window aggregate over the shop's days, so no join
    is needed; the window holds at most the days of the two windows.
    """
    b0, b1 = study.baseline_window
    r0, r1 = study.reaction_window
    lo, hi = min(b0, r0), max(b1, r1)
    daily = daily_rollup(bills).where(_in_window("date", lo, hi))
    in_base = _in_window("date", b0, b1)
    shop = Window.partitionBy("store_id")
    base_mean = mean_decimal(
        F.sum(F.when(in_base, F.col("revenue"))).over(shop),
        F.count(F.when(in_base, F.col("revenue"))).over(shop),
    )
    with_base = daily.withColumn("baseline", base_mean).where(_in_window("date", r0, r1))
    uplift = F.col("revenue") - F.col("baseline")
    return with_period(with_base, study).select(
        "store_id",
        "period_name",
        "date",
        to_double("revenue").alias("daily_sales"),
        to_double("baseline").alias("baseline_avg"),
        to_double(uplift).alias("uplift_amount"),
        F.coalesce((F.col("revenue") > F.col("baseline")).cast("int"), F.lit(0)).alias("above_baseline_flag"),
    )


def retention_by_shop(daily: DataFrame) -> DataFrame:
    """Retention figures per shop from its daily revenue, labelled with ``period_order``.

    Sums and day counts are exact; every figure is rounded once, half away from zero, to 2 places.
    """
    aggs = []
    for k in (1, 2, 3):
        revenue = F.when(F.col("period_order") == k, F.col("revenue"))
        aggs += [F.sum(revenue).alias(f"s{k}"), F.count(revenue).alias(f"n{k}")]
    sums = daily.groupBy("store_id").agg(*aggs)
    m1, m2, m3 = (mean_decimal(f"s{k}", f"n{k}") for k in (1, 2, 3))
    cents = {k: (F.col(f"s{k}") * 100).cast("decimal(38,0)") for k in (1, 2, 3)}
    days = {k: F.col(f"n{k}").cast("decimal(38,0)") for k in (1, 2, 3)}
    # (m3 - m1) / (m2 - m1), with the three day counts multiplied out
    kept = (cents[3] * days[1] - cents[1] * days[3]) * days[2]
    gained = (cents[2] * days[1] - cents[1] * days[2]) * days[3]

    def out(c: F.Column, name: str) -> F.Column:
        return to_double(round_money(c)).alias(name)

    return sums.select(
        "store_id",
        out(m1, "pre_closure_avg_daily_sales"),
        out(m2, "post_closure_avg_daily_sales"),
        out(m3, "post_opening_avg_daily_sales"),
        out(m2 - m1, "uplift_captured_post_closure_avg"),
        out(m2 - m3, "uplift_lost_post_opening_avg"),
        to_double(signed_percent(kept, gained)).alias("retention_percent_post_opening_avg"),
    )


def uplift_retention(bills: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Per shop: how much daily revenue the first event added and how much the second took away."""
    return retention_by_shop(_daily_by_period(bills, study))
