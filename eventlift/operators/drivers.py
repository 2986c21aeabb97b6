"""Why a shop's revenue changed at its events, and what past reports could have said about it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlift.functions import canonical_amount, parse_day_first, to_double
from eventlift.operators.bills import with_bill_dates
from eventlift.operators.calendar import event_calendar
from eventlift.operators.exports import utc_date
from eventlift.operators.own_events import event_dates, retention_figures, with_own_periods
from eventlift.study import DEFAULT_STUDY, Study

OTHER_PAYMENT = "OTHER"

#: Version of a shop's calendar that holds no records yet.
NO_RECORDS = "0001-01-01"


def growth_drivers(bills: DataFrame, calendar: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Per shop, own-event period and payment type: the change in daily revenue, split into more bills and larger bills.

    Each period is compared with the shop's latest earlier one that has revenue.  Both parts use the mean of the two
    periods for what they hold still, so they add up to the change without a rest.
    """
    types = (*study.payment_types, OTHER_PAYMENT)
    paid = F.when(F.col("sales_type").isin(*study.payment_types), F.col("sales_type")).otherwise(OTHER_PAYMENT)
    of_type = [F.when(paid == t, F.col("amount")) for t in types]
    sums = [F.sum(a).alias(f"sum_{k}") for k, a in enumerate(of_type)] + [F.count(a).alias(f"n_{k}") for k, a in enumerate(of_type)]
    measures = [f"{m}_{k}" for m in ("sum", "n") for k in range(len(types))]
    added = [F.sum(m).alias(m) for m in measures]
    daily = with_bill_dates(bills.groupBy("store_id", "date_text").agg(*sums)).groupBy("store_id", "date").agg(*added)
    daily = daily.where(sum(F.col(f"n_{k}") for k in range(len(types))) > 0)

    periods = with_own_periods(daily, calendar).groupBy("store_id", "period_order").agg(F.count("*").alias("days"), *added)
    by_type = F.array(*[F.struct(F.lit(t).alias("type"), to_double(f"sum_{k}").alias("total"), F.col(f"n_{k}").alias("n")) for k, t in enumerate(types)])
    now = F.struct("period_order", "days", by_type.alias("types"))
    pairs = periods.select("store_id", now.alias("now"), F.lag(now).over(Window.partitionBy("store_id").orderBy("period_order")).alias("past"))
    both = pairs.where("past IS NOT NULL").select("store_id", "now", "past", F.explode(F.arrays_zip(F.col("past.types").alias("past"), F.col("now.types").alias("now"))).alias("t"))
    both = both.where("t.past.n > 0 OR t.now.n > 0")
    n1, n2 = F.col("t.past.n") / F.col("past.days"), F.col("t.now.n") / F.col("now.days")
    own1, own2 = F.try_divide("t.past.total", "t.past.n"), F.try_divide("t.now.total", "t.now.n")
    v1, v2 = F.coalesce(own1, own2), F.coalesce(own2, own1)
    return both.select(
        "store_id",
        F.col("now.period_order").alias("period_order"),
        F.col("t.now.type").alias("payment_type"),
        F.col("past.period_order").alias("previous_order"),
        (n2 * v2 - n1 * v1).alias("revenue_change"),
        ((n2 - n1) * (v1 + v2) / 2).alias("from_bills"),
        ((v2 - v1) * (n1 + n2) / 2).alias("from_bill_value"),
    )


def first_report(known_at: Column | str) -> Column:
    """The first monthly report (first of a month, 00:00 UTC) that knows what was recorded at an instant."""
    return F.add_months(F.trunc(utc_date(known_at), "month"), 1)


def findings_as_reported(pos_export: DataFrame, store_events: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Each shop's uplift and retention as every month's report would have shown them.

    A report knows the lines loaded and the event records entered before its date.  Lines are added up once, by shop,
    day and first report.  A shop's calendar changes only when records come in, so its days are placed in periods once
    for each version of the calendar, not once for each report.
    """
    sums = {"revenue": F.sum("amount"), "bills": F.count("*"), "amounts": F.count("amount")}
    lines = pos_export.select("store_id", "date_text", first_report("ingested_at").alias("known"), canonical_amount("tot_amt", study.amount_limit).alias("amount"))
    by_text = lines.groupBy("store_id", "date_text", "known").agg(*[f.alias(c) for c, f in sums.items()])
    # Lines without a usable date are no bills, but a shop's reports go on as long as it loads any lines.
    loads = by_text.groupBy("store_id", parse_day_first("date_text").alias("date"), "known").agg(*[F.sum(c).alias(c) for c in sums])
    shop, day = Window.partitionBy("store_id"), Window.partitionBy("store_id", "date")
    priced = F.when(F.col("amounts") > 0, F.col("known"))
    loads = loads.select(
        "*",
        F.min(F.when(F.col("date").isNotNull(), F.col("known"))).over(shop).alias("first"),
        F.max("known").over(shop).alias("last"),
        F.coalesce(priced == F.min(priced).over(day), F.lit(False)).cast("int").alias("new_day"),
    ).where("date IS NOT NULL")

    records = store_events.withColumn("known", first_report("recorded_at"))
    states = records.select("store_id", F.col("known").alias("version")).distinct()
    version_key = F.struct("store_id", "version")
    calendar = event_calendar(records.join(states, "store_id").where("known <= version").withColumn("store_id", version_key))
    states = states.groupBy("store_id").agg(F.array_sort(F.collect_list("version")).alias("versions"))
    versions = F.concat(F.array(F.lit(NO_RECORDS).cast("date")), F.coalesce("versions", F.array().cast("array<date>")))
    placed = loads.join(states, "store_id", "left").withColumn("versions", versions).select("*", F.posexplode("versions").alias("place", "version"))
    placed = placed.withColumns(
        {
            "from": F.greatest("version", "first", "known"),
            "to": F.least(F.add_months(F.get("versions", F.col("place") + 1), -1), F.col("last")),
        }
    ).where("from <= to")
    placed = with_own_periods(placed.withColumn("store_id", version_key), calendar)

    measures = {"known_bills": F.col("bills")}
    for k in (1, 2, 3):
        measures |= {f"revenue{k}": F.when(F.col("period_order") == k, F.col("revenue")), f"days{k}": F.when(F.col("period_order") == k, F.col("new_day"))}
    months = placed.groupBy("store_id", "from", "to").agg(*[F.sum(m).alias(c) for c, m in measures.items()])
    reports = months.withColumn("report_date", F.explode(F.expr("sequence(from, to, INTERVAL 1 MONTH)")))
    reports = reports.groupBy("store_id", "report_date").agg(*[F.sum(c).alias(c) for c in measures])
    found = reports.join(event_dates(calendar, 1, 2), "store_id", "left")
    return found.select(
        "store_id.store_id", "report_date", "known_bills", "event1_date", "event2_date", *retention_figures(*[(f"revenue{k}", f"days{k}") for k in (1, 2, 3)])
    )
