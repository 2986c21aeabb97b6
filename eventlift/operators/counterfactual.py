"""Counterfactual baseline: what each shop would have sold had nothing happened.

Per shop, daily revenue before the first event is fitted by ordinary least
squares on a calendar-day trend and a weekend flag; the fit is projected over
the days from the event on and the gap to actual revenue is the uplift.

The fit is a closed form over population moments (means, variances and
covariances), so it is an ordinary aggregate: every shop is fitted in the same
pass, and the per-row variant runs as a window over the shop's daily rows
(bounded by its number of trading days) instead of a join.  The model has no
control shop and no seasonality beyond the weekend flag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlift.functions import weekend_flag
from eventlift.operators.bills import daily_rollup
from eventlift.study import DEFAULT_STUDY, Study

# Relative size of the normal-equation determinant below which the two slopes
# are not unique (all train days weekdays, or only two train days).
SINGULAR_TOLERANCE = 1e-9



def _shop() -> Window:
    return Window.partitionBy("store_id")


def daily_features(bills: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """``store_id, date, total_amt, day_index, is_weekend`` per shop and trading day.

    ``total_amt`` counts NULL amounts as 0; ``day_index`` is calendar days since
    the shop's first trading day.  Days without bills stay absent.
    """
    return features_of_days(daily_rollup(bills), study)


def features_of_days(daily: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """The same from shop-days with their ``revenue``."""
    return daily.select(
        "store_id",
        "date",
        F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(10,2)")).cast("double").alias("total_amt"),
        F.datediff("date", F.min("date").over(_shop())).alias("day_index"),
        weekend_flag("date", study).alias("is_weekend"),
    )


def split_at_event(features: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Mark rows before the first event ``train`` and the rest ``impact``."""
    return features.withColumn(
        "split",
        F.when(F.col("date") < F.lit(study.first_event), F.lit("train")).otherwise(F.lit("impact")),
    )


def _moments(train: Column, over: Window | None = None) -> dict[str, Column]:
    """Population moments of (t, w, y) over the rows where ``train`` holds."""

    def agg(c: Column) -> Column:
        return c.over(over) if over is not None else c

    t = F.when(train, F.col("day_index").cast("double"))
    w = F.when(train, F.col("is_weekend").cast("double"))
    y = F.when(train, F.col("total_amt"))
    return {
        "n": agg(F.count(y)),
        "mt": agg(F.avg(t)),
        "mw": agg(F.avg(w)),
        "my": agg(F.avg(y)),
        "vt": agg(F.var_pop(t)),
        "vw": agg(F.var_pop(w)),
        "ctw": agg(F.covar_pop(t, w)),
        "cty": agg(F.covar_pop(t, y)),
        "cwy": agg(F.covar_pop(w, y)),
    }


def coefficients(m: dict[str, Column]) -> dict[str, Column]:
    """Closed-form least squares of y on (1, t, w) from the moments.

    With a singular system the minimum-norm slopes on centred data are
    ``(Cty, Cwy) / (Vt + Vw)``; one train day gives zero slopes; no train day
    gives NULL coefficients.
    """
    n, vt, vw, ctw, cty, cwy = m["n"], m["vt"], m["vw"], m["ctw"], m["cty"], m["cwy"]
    det = vt * vw - ctw * ctw
    regular = det > F.lit(SINGULAR_TOLERANCE) * vt * vw
    trace = vt + vw
    has = n > 0
    bt = (
        F.when(~has, F.lit(None).cast("double"))
        .when(regular, (cty * vw - cwy * ctw) / det)
        .when(trace > 0, cty / trace)
        .otherwise(F.lit(0.0))
    )
    bw = (
        F.when(~has, F.lit(None).cast("double"))
        .when(regular, (cwy * vt - cty * ctw) / det)
        .when(trace > 0, cwy / trace)
        .otherwise(F.lit(0.0))
    )
    b0 = F.when(has, m["my"] - bt * m["mt"] - bw * m["mw"])
    return {"intercept": b0, "day_index_coef": bt, "is_weekend_coef": bw, "n_train": n}


def fit_baseline_by(features: DataFrame, train: Column) -> DataFrame:
    """One row per shop: ``intercept, day_index_coef, is_weekend_coef, n_train`` over its train rows."""
    m = _moments(train)
    moments = features.groupBy("store_id").agg(*[c.alias(k) for k, c in m.items()])
    coef = coefficients({k: F.col(k) for k in m})
    return moments.select("store_id", *[coef[k].alias(k) for k in ("intercept", "day_index_coef", "is_weekend_coef", "n_train")])


def fit_baseline(features: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Per shop, the baseline fitted on the days before the first event."""
    return fit_baseline_by(features, F.col("date") < F.lit(study.first_event))


def with_baseline(features: DataFrame, train: Column) -> DataFrame:
    """Attach each shop's fitted coefficients to its rows, fitted over a window, and the prediction."""
    coef = coefficients(_moments(train, _shop()))
    out = features.withColumns({k: coef[k] for k in ("intercept", "day_index_coef", "is_weekend_coef", "n_train")})
    prediction = (
        F.col("intercept")
        + F.col("day_index_coef") * F.col("day_index")
        + F.col("is_weekend_coef") * F.col("is_weekend")
    )
    return out.withColumn("predicted_baseline", prediction)


def counterfactual_uplift(features: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Impact days with the predicted baseline and the daily uplift (actual minus predicted)."""
    e1 = F.lit(study.first_event)
    fitted = with_baseline(features, F.col("date") < e1)
    return fitted.where(F.col("date") >= e1).select(
        "store_id",
        "date",
        "total_amt",
        "day_index",
        "is_weekend",
        "predicted_baseline",
        (F.col("total_amt") - F.col("predicted_baseline")).alias("daily_uplift"),
    )


def total_uplift(features: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Per shop: signed sum of daily uplift from the first event on.

    0.0 without impact days; NULL with impact days but no fitted model.
    """
    e1 = F.lit(study.first_event)
    fitted = with_baseline(features, F.col("date") < e1)
    impact = F.col("date") >= e1
    uplift = F.when(impact, F.col("total_amt") - F.col("predicted_baseline"))
    return fitted.groupBy("store_id").agg(
        F.when(F.count_if(impact) == 0, F.lit(0.0)).otherwise(F.sum(uplift)).alias("total_uplift")
    )


def rolling_trend(features: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Trailing mean of daily revenue over the shop's last ``trend_rows`` trading days (rows, not calendar days)."""
    return features.select("store_id", "date", "total_amt", trailing_trend(study).alias("trend"))


def trailing_trend(study: Study = DEFAULT_STUDY) -> Column:
    """Mean of ``total_amt`` over the shop's last ``trend_rows`` rows; NULL until that many rows exist."""
    k = study.trend_rows
    frame = _shop().orderBy("date").rowsBetween(-(k - 1), 0)
    return F.when(F.count(F.lit(1)).over(frame) == k, F.avg("total_amt").over(frame))


def actual_vs_baseline(features: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """The chart table: actual revenue, trend, counterfactual baseline and event markers.

    The baseline is shown from the first event on.  A marker names the period
    an event opens, on the shop's first trading day on or after that event.
    """
    e1 = F.lit(study.first_event)
    fitted = with_baseline(features, F.col("date") < e1)
    markers = []
    for event_date, name in study.events:
        first_day = F.min(F.when(F.col("date") >= F.lit(event_date), F.col("date"))).over(_shop())
        markers.append(F.when(F.col("date") == first_day, F.lit(name)))
    marker = F.concat_ws(", ", *markers)
    return fitted.select(
        "store_id",
        "date",
        "total_amt",
        trailing_trend(study).alias("trend"),
        F.when(F.col("date") >= e1, F.col("predicted_baseline")).alias("predicted_baseline"),
        F.when(marker != "", marker).alias("event_marker"),
    )
