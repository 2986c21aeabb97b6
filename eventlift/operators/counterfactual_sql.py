"""Reference SQL (DuckDB) for the counterfactual baseline; see :mod:`eventlift.operators.bills_sql`."""

from eventlift.operators.bills_sql import BILLS_CTE

FEATURES_CTE = f"""{BILLS_CTE},
day_totals AS (
    SELECT store_id, date, coalesce(sum(amount), 0)::DOUBLE AS total_amt FROM bills GROUP BY 1, 2
),
features AS (
    SELECT store_id, date, total_amt,
           (date - min(date) OVER (PARTITION BY store_id))::INTEGER AS day_index,
           CASE WHEN isodow(date) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend
    FROM day_totals
)
"""


def fit_cte(train_condition: str, features: str = "features", by_join: str = "") -> str:
    """Moments and closed-form coefficients per shop over the rows where ``train_condition`` holds."""
    return f"""
moments AS (
    SELECT f.store_id,
           count(CASE WHEN {train_condition} THEN f.total_amt END) AS n,
           avg(CASE WHEN {train_condition} THEN f.day_index::DOUBLE END) AS mt,
           avg(CASE WHEN {train_condition} THEN f.is_weekend::DOUBLE END) AS mw,
           avg(CASE WHEN {train_condition} THEN f.total_amt END) AS my,
           var_pop(CASE WHEN {train_condition} THEN f.day_index::DOUBLE END) AS vt,
           var_pop(CASE WHEN {train_condition} THEN f.is_weekend::DOUBLE END) AS vw,
           covar_pop(CASE WHEN {train_condition} THEN f.day_index::DOUBLE END,
                     CASE WHEN {train_condition} THEN f.is_weekend::DOUBLE END) AS ctw,
           covar_pop(CASE WHEN {train_condition} THEN f.day_index::DOUBLE END,
                     CASE WHEN {train_condition} THEN f.total_amt END) AS cty,
           covar_pop(CASE WHEN {train_condition} THEN f.is_weekend::DOUBLE END,
                     CASE WHEN {train_condition} THEN f.total_amt END) AS cwy
    FROM {features} f {by_join}
    GROUP BY 1
),
slopes AS (
    SELECT store_id, n, mt, mw, my,
           CASE WHEN n = 0 THEN NULL
                WHEN vt * vw - ctw * ctw > 1e-9 * vt * vw THEN (cty * vw - cwy * ctw) / (vt * vw - ctw * ctw)
                WHEN vt + vw > 0 THEN cty / (vt + vw) ELSE 0.0 END AS bt,
           CASE WHEN n = 0 THEN NULL
                WHEN vt * vw - ctw * ctw > 1e-9 * vt * vw THEN (cwy * vt - cty * ctw) / (vt * vw - ctw * ctw)
                WHEN vt + vw > 0 THEN cwy / (vt + vw) ELSE 0.0 END AS bw
    FROM moments
),
coef AS (
    SELECT store_id, CASE WHEN n > 0 THEN my - bt * mt - bw * mw END AS intercept,
           bt AS day_index_coef, bw AS is_weekend_coef, n AS n_train
    FROM slopes
)"""


_FIT = fit_cte("f.date < DATE '2025-04-01'")

DAILY_FEATURES_SQL = f"""WITH {FEATURES_CTE}
SELECT store_id, date, total_amt, day_index, is_weekend FROM features
"""

SPLIT_AT_EVENT_SQL = f"""WITH {FEATURES_CTE}
SELECT store_id, date, total_amt, day_index, is_weekend,
       CASE WHEN date < DATE '2025-04-01' THEN 'train' ELSE 'impact' END AS split
FROM features
"""

FIT_BASELINE_SQL = f"""WITH {FEATURES_CTE}, {_FIT}
SELECT store_id, intercept, day_index_coef, is_weekend_coef, n_train FROM coef
"""

COUNTERFACTUAL_UPLIFT_SQL = f"""WITH {FEATURES_CTE}, {_FIT}
SELECT f.store_id, f.date, f.total_amt, f.day_index, f.is_weekend,
       c.intercept + c.day_index_coef * f.day_index + c.is_weekend_coef * f.is_weekend AS predicted_baseline,
       f.total_amt - (c.intercept + c.day_index_coef * f.day_index + c.is_weekend_coef * f.is_weekend) AS daily_uplift
FROM features f JOIN coef c ON f.store_id = c.store_id
WHERE f.date >= DATE '2025-04-01'
"""

TOTAL_UPLIFT_SQL = f"""WITH {FEATURES_CTE}, {_FIT}
SELECT f.store_id,
       CASE WHEN count(*) FILTER (WHERE f.date >= DATE '2025-04-01') = 0 THEN 0.0
            ELSE sum(f.total_amt - (c.intercept + c.day_index_coef * f.day_index
                                    + c.is_weekend_coef * f.is_weekend))
                 FILTER (WHERE f.date >= DATE '2025-04-01') END AS total_uplift
FROM features f JOIN coef c ON f.store_id = c.store_id
GROUP BY 1
"""

ROLLING_TREND_SQL = f"""WITH {FEATURES_CTE}
SELECT store_id, date, total_amt,
       CASE WHEN count(*) OVER w = 7 THEN avg(total_amt) OVER w END AS trend
FROM features
WINDOW w AS (PARTITION BY store_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

ACTUAL_VS_BASELINE_SQL = f"""WITH {FEATURES_CTE}, {_FIT}
SELECT f.store_id, f.date, f.total_amt,
       CASE WHEN count(*) OVER w = 7 THEN avg(f.total_amt) OVER w END AS trend,
       CASE WHEN f.date >= DATE '2025-04-01'
            THEN c.intercept + c.day_index_coef * f.day_index + c.is_weekend_coef * f.is_weekend END
           AS predicted_baseline,
       nullif(concat_ws(', ',
           CASE WHEN f.date = min(CASE WHEN f.date >= DATE '2025-04-01' THEN f.date END)
                              OVER (PARTITION BY f.store_id) THEN 'Post-Closure' END,
           CASE WHEN f.date = min(CASE WHEN f.date >= DATE '2025-08-01' THEN f.date END)
                              OVER (PARTITION BY f.store_id) THEN 'Post-Opening' END), '') AS event_marker
FROM features f JOIN coef c ON f.store_id = c.store_id
WINDOW w AS (PARTITION BY f.store_id ORDER BY f.date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""
