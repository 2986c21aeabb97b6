"""Approximate distributions: mergeable sketches that stay cheap for every shop at once.

``percentile_approx`` and ``hll_sketch_agg`` build partial sketches on
each map task and merge them after the shuffle, so a group holding a large
share of all rows never has to gather its values in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlift.operators.bills import daily_rollup, with_bill_dates, with_period
from eventlift.study import DEFAULT_STUDY, Study

# percentile_approx accuracy: the rank error is at most n / ACCURACY.
ACCURACY = 10_000
# log2 of the largest distinct-count sketch; sketches of few values are exact and small.
SKETCH_SIZE = 12


def approx_period_median(bills: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Per shop and period: exact count and approximate quartiles of the non-null daily revenues."""
    daily = with_period(daily_rollup(bills), study).where(F.col("revenue").isNotNull())
    q = F.percentile_approx(F.col("revenue").cast("double"), [0.25, 0.5, 0.75], ACCURACY)
    return (
        daily.groupBy("store_id", "period_name")
        .agg(F.count(F.lit(1)).alias("n_days"), q.alias("q"))
        .select("store_id", "period_name", "n_days", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                F.col("q")[2].alias("p75"))
    )


def approx_distinct_bills(bills: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Per shop and day: exact bill rows and an approximate count of distinct bill numbers."""
    return with_bill_dates(bills).groupBy("store_id", "date").agg(
        F.count(F.lit(1)).alias("bills"),
        F.hll_sketch_estimate(F.hll_sketch_agg("bill_no", SKETCH_SIZE)).alias("approx_distinct_bills"),
    )


def approx_daily_revenue_quantiles(bills: DataFrame, stores: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Per region: exact count and approximate deciles of shop daily revenue over all its shops' trading days."""
    daily = daily_rollup(bills).where(F.col("revenue").isNotNull())
    regions = stores.select("store_id", "region")
    labelled = daily.join(regions, "store_id", "left")
    levels = [k / 10 for k in range(1, 10)]
    per_region = labelled.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.percentile_approx(F.col("revenue").cast("double"), levels, ACCURACY).alias("q"),
    )
    return per_region.select(
        "region", F.posexplode("q").alias("i", "value"), "n_days"
    ).select("region", (F.col("i") + 1).cast("int").alias("k"), "n_days", "value")
