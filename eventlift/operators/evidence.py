"""How far an uplift can be trusted: shifts without a record, control shops, earlier trials, pooled sales.

All of them start from shop-days, so their work grows with shops and days, not with bills.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlift.functions import mean_decimal, to_double
from eventlift.operators.analysis import retention_by_shop
from eventlift.operators.bills import daily_rollup, with_period
from eventlift.operators.counterfactual import coefficients, features_of_days, total_uplift
from eventlift.operators.own_events import event_dates
from eventlift.study import DEFAULT_STUDY, Study

#: Trading days that a shop needs on either side of a shift.
SHIFT_DAYS = 60
#: Days between two trials of a baseline, and between a shop's first day and its earliest trial.
TRIAL_DAYS, TRIAL_HISTORY = 60, 90
#: 52 weeks, so that weekdays match those of the year before.
YEAR_DAYS = 364

GRAINS = ("chain", "region", "store_format")


def sales_shift_search(bills: DataFrame, calendar: DataFrame, side_days: int = SHIFT_DAYS) -> DataFrame:
    """Per shop: the date that splits its days into the two most different levels of revenue, and the nearest event.

    Of all dates with ``side_days`` days or more before them and from them on, the one that leaves the least
    squared distance from the means of both sides.  Running sums rate every date in one pass: with sums
    ``s1, s2`` over ``n1, n2`` days, the distance is least where ``(s1 n2 - s2 n1)^2 / (n1 n2)`` is largest.
    """
    shop = Window.partitionBy("store_id")
    earlier = shop.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    cents = (F.col("revenue") * 100).cast("decimal(38,0)")
    days = daily_rollup(bills).select("store_id", "date", cents.alias("cents"))
    rated = days.where(F.col("cents").isNotNull()).select(
        "store_id",
        "date",
        F.count("cents").over(earlier).alias("n1"),
        F.coalesce(F.sum("cents").over(earlier), F.lit(0)).alias("s1"),
        F.count("cents").over(shop).alias("n"),
        F.sum("cents").over(shop).alias("s"),
        F.sum(F.col("cents") * F.col("cents")).over(shop).alias("squares"),
    )
    rated = rated.withColumns({"n2": F.col("n") - F.col("n1"), "s2": F.col("s") - F.col("s1")})
    apart = to_double(F.col("s1") * F.col("n2") - F.col("s2") * F.col("n1"))
    rated = rated.withColumn("gain", apart * apart / (F.col("n1") * F.col("n2"))).where((F.col("n1") >= side_days) & (F.col("n2") >= side_days))
    order = F.struct("gain", (-F.unix_date("date")).alias("early"))
    best = rated.groupBy("store_id").agg(F.max_by(F.struct("date", "gain", "n1", "s1", "n2", "s2", "n", "s", "squares"), order).alias("best")).select("store_id", "best.*")
    spread = to_double(F.col("n") * F.col("squares") - F.col("s") * F.col("s"))
    shifts = best.select(
        "store_id",
        F.col("date").alias("shift_date"),
        (to_double("s1") / F.col("n1") / 100).alias("before_avg"),
        (to_double("s2") / F.col("n2") / 100).alias("after_avg"),
        F.when(spread > 0, F.col("gain") / spread).alias("explained_share"),
    )
    dates = calendar.groupBy("store_id").agg(F.array_sort(F.collect_set("event_date")).alias("dates"))
    found = days.select("store_id").distinct().join(shifts, "store_id", "left").join(dates, "store_id", "left")
    gaps = F.transform("dates", lambda d: F.struct(F.abs(F.datediff("shift_date", d)).alias("gap"), d.alias("date")))
    nearest = F.when(F.col("shift_date").isNotNull(), F.array_min(gaps)["date"])
    return found.withColumn("nearest_event_date", nearest).select(*shifts.columns, "nearest_event_date", F.datediff("shift_date", "nearest_event_date").alias("days_apart"))


def _mean_near(offset: Column, first: int, end: int) -> Column:
    """Mean revenue of the days ``first <= offset < end``."""
    revenue = F.when((offset >= first) & (offset < end), F.col("revenue"))
    return mean_decimal(F.sum(revenue), F.count(revenue))


def controlled_uplift(bills: DataFrame, calendar: DataFrame, store_events: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Per shop with a first event: revenue before and after it, corrected by control shops and by its previous year.

    Control shops have no event record at all.  Their means around an event's date are worked out once for
    each date, by windows over their days, however many shops had an event then.
    """
    back, ahead = study.baseline_days, study.reaction_days
    daily = daily_rollup(bills).select("store_id", "date", "revenue")
    events = event_dates(calendar, 1).where("event1_date IS NOT NULL").withColumnRenamed("event1_date", "event_date")
    offset = F.datediff("date", "event_date")
    own = daily.join(events, "store_id").groupBy("store_id", "event_date").agg(
        _mean_near(offset, -back, 0).alias("before"),
        _mean_near(offset, 0, ahead).alias("after"),
        _mean_near(offset + YEAR_DAYS, -back, 0).alias("before_last_year"),
        _mean_near(offset + YEAR_DAYS, 0, ahead).alias("after_last_year"),
    )

    controls = daily.join(store_events.select("store_id").distinct(), "store_id", "left_anti").withColumn("asked", F.lit(False))
    # One row: all event dates of the study, so at most one for each day.
    dates = events.agg(F.collect_set("event_date").alias("dates"))
    asked = controls.select("store_id").distinct().crossJoin(F.broadcast(dates)).select(
        "store_id", F.explode("dates").alias("date"), F.lit(None).cast(daily.schema["revenue"].dataType).alias("revenue"), F.lit(True).alias("asked")
    )
    by_day = Window.partitionBy("store_id").orderBy(F.unix_date("date"))
    mean = lambda frame: mean_decimal(F.sum("revenue").over(frame), F.count("revenue").over(frame))
    around = controls.unionByName(asked).select(
        "date", "asked", mean(by_day.rangeBetween(-back, -1)).alias("before"), mean(by_day.rangeBetween(0, ahead - 1)).alias("after")
    )
    ratios = around.where("asked AND before IS NOT NULL AND after IS NOT NULL").groupBy(F.col("date").alias("event_date")).agg(
        F.count(F.lit(1)).alias("control_shops"), F.try_divide(to_double(F.sum("after")), to_double(F.sum("before"))).alias("control_ratio")
    )
    before, after = to_double("before"), to_double("after")
    both = own.join(ratios, "event_date", "left").withColumn(
        "last_year_ratio", F.try_divide(to_double("after_last_year"), to_double("before_last_year"))
    )
    return both.select(
        "store_id",
        "event_date",
        before.alias("before_avg"),
        after.alias("after_avg"),
        F.coalesce("control_shops", F.lit(0)).alias("control_shops"),
        "control_ratio",
        "last_year_ratio",
        (after - before * F.col("control_ratio")).alias("uplift_vs_controls"),
        (after - before * F.col("last_year_ratio")).alias("uplift_vs_last_year"),
    )


def baseline_backtest(features: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per shop: the gap between revenue and its baseline after its first event, and after earlier dates without one.

    Trial 0 starts at the event, trial ``k`` 60 ``k`` days earlier.  A shop's days are summed up once for each
    stretch between two trials; running sums over these stretches then give the fit of every trial.
    """
    events = event_dates(calendar, 1).where("event1_date IS NOT NULL")
    ahead = F.datediff("event1_date", "date")
    last = F.greatest(F.floor((ahead + F.col("day_index") - TRIAL_HISTORY) / TRIAL_DAYS), F.lit(0))
    # Stretch k is tested by trial k and belongs to the train days of every later trial; what is older is one stretch.
    stretch = F.least(F.ceil(ahead / TRIAL_DAYS), last + 1)
    days = features.join(events, "store_id").select("*", last.alias("last"), stretch.alias("trial"))
    t, w, y = (F.col(c).cast("double") for c in ("day_index", "is_weekend", "total_amt"))
    sums = {"n": F.lit(1), "t": t, "w": w, "y": y, "tt": t * t, "ww": w * w, "tw": t * w, "ty": t * y, "wy": w * y}
    summed = days.where("trial >= 0").groupBy("store_id", "trial").agg(*[F.sum(c).alias(k) for k, c in sums.items()])
    shops = days.groupBy("store_id", "event1_date").agg(F.max("last").alias("last"))
    trials = shops.withColumn("trial", F.explode(F.expr("sequence(0L, last + 1)"))).join(summed, ["store_id", "trial"], "left")

    older = Window.partitionBy("store_id").orderBy(F.desc("trial")).rowsBetween(Window.unboundedPreceding, -1)
    trained = trials.select("*", *[F.coalesce(F.sum(k).over(older), F.lit(0)).alias(f"train_{k}") for k in sums]).where("trial <= last")
    s = {k: F.col(f"train_{k}") for k in sums}
    mean = lambda k: F.try_divide(s[k], s["n"])
    covariance = lambda a, b: F.try_divide(s["n"] * s[a + b] - s[a] * s[b], s["n"] * s["n"])
    moments = {"n": s["n"], "mt": mean("t"), "mw": mean("w"), "my": mean("y")}
    moments |= {"vt": covariance("t", "t"), "vw": covariance("w", "w"), "ctw": covariance("t", "w"), "cty": covariance("t", "y"), "cwy": covariance("w", "y")}
    fit = coefficients(moments)
    actual = F.try_divide("y", "n")
    predicted = fit["intercept"] + fit["day_index_coef"] * F.try_divide("t", "n") + fit["is_weekend_coef"] * F.try_divide("w", "n")
    return trained.select(
        "store_id",
        F.col("trial").cast("int").alias("trial"),
        F.date_sub("event1_date", (F.col("trial") * TRIAL_DAYS).cast("int")).alias("trial_date"),
        s["n"].cast("bigint").alias("n_train"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_test"),
        actual.alias("mean_actual"),
        predicted.alias("mean_predicted"),
        (actual - predicted).alias("mean_gap"),
    )


def segment_event_study(bills: DataFrame, stores: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Retention and counterfactual uplift of pooled sales: the whole chain, each region and each shop format.

    A group is studied as if all of its bills came from one shop, so its figures are not means of shops' figures.
    Shops missing from ``stores`` form a region and a format without a name.
    """
    daily = daily_rollup(bills).select("store_id", "date", "revenue").join(stores.select("store_id", *GRAINS[1:]), "store_id", "left")
    values = {"chain": F.lit("all")} | {g: F.col(g) for g in GRAINS[1:]}
    groups = F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), v.alias("segment")) for g, v in values.items()]))
    spread = daily.select(F.col("store_id").alias("shop"), "date", "revenue", groups.alias("group"))
    shops = spread.groupBy("group").agg(F.count_distinct("shop").alias("shops"))
    # The analyses know their groups as store_id; JSON makes a key even of a missing name.
    key = F.to_json("group", {"ignoreNullFields": "false"}).alias("store_id")
    pooled = spread.groupBy(key, "date").agg(F.sum("revenue").alias("revenue"))
    retention = retention_by_shop(with_period(pooled, study))
    uplift = total_uplift(features_of_days(pooled, study), study)
    found = shops.select(key, "group.*", "shops").join(retention, "store_id").join(uplift, "store_id")
    return found.select("grain", "segment", "shops", *retention.columns[1:], "total_uplift")
