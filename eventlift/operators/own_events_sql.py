"""Reference SQL (DuckDB) for the own-event analyses and the event calendar.

The own-event period of a day is found here by a plain join of each shop-day
to the shop's calendar events dated on or before it.
"""

from eventlift.operators.bills_sql import BILLS_CTE, DAILY_CTE
from eventlift.operators.counterfactual_sql import FEATURES_CTE, fit_cte

# Current record per (store_id, event_seq): latest recorded_at, then highest event_id.
CALENDAR_CTE = """
cal AS (
    SELECT store_id, event_seq, event_id, event_date, event_kind, period_name,
           recorded_at AT TIME ZONE 'UTC' AS recorded_at, note
    FROM (
        SELECT *, row_number() OVER (PARTITION BY store_id, event_seq
                                     ORDER BY recorded_at DESC, event_id DESC) AS rn
        FROM store_events
    ) WHERE rn = 1
)
"""


def own_periods_cte(days: str) -> str:
    """``periods``: own-event period of every (store_id, date) of ``days``."""
    return f"""
joined AS (
    SELECT d.store_id, d.date, c.event_date, c.event_seq, c.period_name AS pn, c.event_kind AS ek,
           count(c.event_date) OVER (PARTITION BY d.store_id, d.date) AS n_ev,
           row_number() OVER (PARTITION BY d.store_id, d.date
                              ORDER BY c.event_date DESC NULLS LAST, c.event_seq DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT store_id, date FROM {days}) d
    LEFT JOIN cal c ON c.store_id = d.store_id AND c.event_date <= d.date
),
periods AS (
    SELECT store_id, date, coalesce(pn, 'Pre-Event') AS period_name, (n_ev + 1)::INTEGER AS period_order,
           ek AS event_kind, event_date AS period_start
    FROM joined WHERE rn = 1
)"""


_OWN_DAILY = f"""WITH {DAILY_CTE}, {CALENDAR_CTE}, {own_periods_cte('daily')},
od AS (
    SELECT d.store_id, d.date, d.revenue, d.bill_rows, d.amount_rows, d.distinct_bills, d.mean_bill,
           d.day_type, p.period_name, p.period_order
    FROM daily d JOIN periods p ON d.store_id = p.store_id AND d.date = p.date
)"""

_EVENT_DATES = """
ev AS (
    SELECT store_id, max(CASE WHEN event_seq = 1 THEN event_date END) AS e1,
           max(CASE WHEN event_seq = 2 THEN event_date END) AS e2
    FROM cal GROUP BY 1
)"""

EVENT_CALENDAR_UPSERT_SQL = f"""WITH {CALENDAR_CTE}
SELECT store_id, event_seq, event_id, event_date, event_kind, period_name, recorded_at, note FROM cal
"""

STORE_EVENT_PERIODS_SQL = f"""WITH {BILLS_CTE}, {CALENDAR_CTE}, {own_periods_cte('bills')}
SELECT store_id, date, period_name, period_order, event_kind, period_start FROM periods
"""

_RETENTION_BODY = f"""{_OWN_DAILY}, {_EVENT_DATES},
means AS (
    SELECT store_id,
           sum(revenue) FILTER (WHERE period_order = 1)::DOUBLE / count(revenue) FILTER (WHERE period_order = 1) AS m1,
           sum(revenue) FILTER (WHERE period_order = 2)::DOUBLE / count(revenue) FILTER (WHERE period_order = 2) AS m2,
           sum(revenue) FILTER (WHERE period_order = 3)::DOUBLE / count(revenue) FILTER (WHERE period_order = 3) AS m3
    FROM od GROUP BY 1
),
ret AS (
    SELECT m.store_id, ev.e1 AS event1_date, ev.e2 AS event2_date, m1, m2, m3,
           m2 - m1 AS captured, m2 - m3 AS lost,
           CASE WHEN m2 <> m1 THEN 100.0 * (m3 - m1) / (m2 - m1) END AS retention_pct
    FROM means m LEFT JOIN ev ON m.store_id = ev.store_id
)"""

STORE_EVENT_RETENTION_SQL = f"""{_RETENTION_BODY}
SELECT * FROM ret
"""

RETENTION_BY_SEGMENT_SQL = f"""{_RETENTION_BODY}
SELECT s.region, s.store_format, count(*) AS shops, count(r.retention_pct) AS shops_with_retention,
       avg(r.captured) AS mean_captured, avg(r.retention_pct) AS mean_retention_pct
FROM ret r LEFT JOIN stores s ON r.store_id = s.store_id
GROUP BY 1, 2
"""

STORE_EVENT_REACTION_LAG_SQL = f"""WITH {DAILY_CTE}, {CALENDAR_CTE}, {_EVENT_DATES},
base AS (
    SELECT d.store_id, sum(d.revenue) AS s, count(d.revenue) AS n
    FROM daily d JOIN ev ON d.store_id = ev.store_id
    WHERE d.date >= ev.e1 - 90 AND d.date < ev.e1
    GROUP BY 1
)
SELECT d.store_id, d.date, (d.date - ev.e1)::INTEGER AS day_offset, d.revenue::DOUBLE AS daily_sales,
       b.s::DOUBLE / b.n AS baseline_avg, d.revenue::DOUBLE - b.s::DOUBLE / b.n AS uplift_amount,
       CASE WHEN b.n > 0 AND d.revenue * b.n > b.s THEN 1 ELSE 0 END AS above_baseline_flag
FROM daily d JOIN ev ON d.store_id = ev.store_id AND ev.e1 IS NOT NULL
LEFT JOIN base b ON d.store_id = b.store_id
WHERE d.date >= ev.e1 AND d.date < ev.e1 + 60
"""

STORE_EVENT_WEEKLY_RAMP_SQL = f"""WITH {DAILY_CTE}, {CALENDAR_CTE}, {_EVENT_DATES}
SELECT d.store_id, (floor((d.date - ev.e1) / 7) + 1)::BIGINT AS week_number,
       sum(d.revenue)::DOUBLE / count(d.revenue) AS avg_daily_sales, sum(d.revenue)::DOUBLE AS total_weekly_sales
FROM daily d JOIN ev ON d.store_id = ev.store_id AND ev.e1 IS NOT NULL
WHERE d.date >= ev.e1 AND (ev.e2 IS NULL OR ev.e2 <= ev.e1 OR d.date < ev.e2)
GROUP BY 1, 2
"""

STORE_EVENT_VOLUME_VS_BASKET_SQL = f"""{_OWN_DAILY}
SELECT store_id, period_name, period_order, avg(bill_rows)::DOUBLE AS avg_daily_transactions,
       avg(mean_bill) AS avg_bill_value
FROM od GROUP BY 1, 2, 3
"""

STORE_EVENT_DISTRIBUTION_SQL = f"""{_OWN_DAILY}
SELECT store_id, period_name, period_order, count(revenue) AS n_days,
       sum(revenue)::DOUBLE / count(revenue) AS mean_daily_sales,
       quantile_cont(revenue::DOUBLE, 0.5) AS median_daily_sales,
       stddev_samp(revenue::DOUBLE) AS stddev_daily_sales,
       min(revenue)::DOUBLE AS min_daily_sales, max(revenue)::DOUBLE AS max_daily_sales
FROM od GROUP BY 1, 2, 3
"""

STORE_EVENT_WEEKDAY_WEEKEND_SQL = f"""{_OWN_DAILY}
SELECT store_id, period_name, period_order, day_type,
       avg(distinct_bills)::DOUBLE AS avg_daily_transactions,
       sum(revenue)::DOUBLE / count(revenue) AS avg_daily_sales, avg(mean_bill) AS avg_bill_value
FROM od GROUP BY 1, 2, 3, 4
"""

STORE_EVENT_PAYMENT_MIX_SQL = f"""WITH {BILLS_CTE}, {CALENDAR_CTE}, {own_periods_cte('bills')},
counts AS (
    SELECT p.store_id, p.period_name, p.period_order, count(*) AS total,
           count(*) FILTER (WHERE b.sales_type = 'CASH') AS cash,
           count(*) FILTER (WHERE b.sales_type = 'CARD') AS card,
           count(*) FILTER (WHERE b.sales_type = 'SPLIT') AS split
    FROM bills b JOIN periods p ON b.store_id = p.store_id AND b.date = p.date
    GROUP BY 1, 2, 3
)
SELECT store_id, period_name, period_order,
       (((20000 * cash + total) // (2 * total)) / 100)::DECIMAL(5,2) AS cash_pct,
       (((20000 * card + total) // (2 * total)) / 100)::DECIMAL(5,2) AS card_pct,
       (((20000 * split + total) // (2 * total)) / 100)::DECIMAL(5,2) AS split_pct
FROM counts
"""

STORE_EVENT_COUNTERFACTUAL_SQL = f"""WITH {FEATURES_CTE}, {CALENDAR_CTE}, {_EVENT_DATES},
ef AS (
    SELECT f.*, ev.e1 FROM features f JOIN ev ON f.store_id = ev.store_id AND ev.e1 IS NOT NULL
), {fit_cte('f.date < f.e1', features='ef')}
SELECT f.store_id, max(f.e1) AS event_date, max(c.n_train) AS n_train, max(c.intercept) AS intercept,
       max(c.day_index_coef) AS day_index_coef, max(c.is_weekend_coef) AS is_weekend_coef,
       count(*) FILTER (WHERE f.date >= f.e1) AS impact_days,
       CASE WHEN count(*) FILTER (WHERE f.date >= f.e1) = 0 THEN 0.0
            ELSE sum(f.total_amt - (c.intercept + c.day_index_coef * f.day_index
                                    + c.is_weekend_coef * f.is_weekend)) FILTER (WHERE f.date >= f.e1) END
           AS total_uplift
FROM ef f JOIN coef c ON f.store_id = c.store_id
GROUP BY 1
"""

STORE_EVENT_MONTHLY_TREND_SQL = f"""{_OWN_DAILY}
SELECT store_id, date_trunc('month', date)::DATE AS month, period_name, period_order,
       count(*) AS trading_days, sum(revenue)::DOUBLE AS monthly_sales, sum(bill_rows) AS monthly_transactions
FROM od GROUP BY 1, 2, 3, 4
"""

STORE_EVENT_SUMMARY_REPORT_SQL = f"""{_OWN_DAILY},
pay AS (
    SELECT p.store_id, p.period_order, count(*) AS total,
           count(*) FILTER (WHERE b.sales_type = 'CASH') AS cash,
           count(*) FILTER (WHERE b.sales_type = 'CARD') AS card,
           count(*) FILTER (WHERE b.sales_type = 'SPLIT') AS split
    FROM bills b JOIN periods p ON b.store_id = p.store_id AND b.date = p.date
    GROUP BY 1, 2
),
per AS (
    SELECT store_id, period_name, period_order,
           sum(revenue)::DOUBLE / count(revenue) AS avg_daily_sales,
           sum(bill_rows)::DOUBLE / count(*) AS avg_daily_transactions,
           avg(mean_bill) AS avg_bill_value,
           quantile_cont(revenue::DOUBLE, 0.5) AS median_daily_sales,
           stddev_samp(revenue::DOUBLE) AS stddev_daily_sales
    FROM od GROUP BY 1, 2, 3
)
SELECT per.*,
       (((20000 * cash + total) // (2 * total)) / 100)::DECIMAL(5,2) AS cash_pct,
       (((20000 * card + total) // (2 * total)) / 100)::DECIMAL(5,2) AS card_pct,
       (((20000 * split + total) // (2 * total)) / 100)::DECIMAL(5,2) AS split_pct
FROM per JOIN pay ON per.store_id = pay.store_id AND per.period_order = pay.period_order
"""

STORE_EVENT_ACTUAL_VS_BASELINE_SQL = f"""WITH {FEATURES_CTE}, {CALENDAR_CTE},
en AS (
    SELECT store_id,
           max(CASE WHEN event_seq = 1 THEN event_date END) AS e1,
           max(CASE WHEN event_seq = 1 THEN period_name END) AS n1,
           max(CASE WHEN event_seq = 2 THEN event_date END) AS e2,
           max(CASE WHEN event_seq = 2 THEN period_name END) AS n2
    FROM cal GROUP BY 1
),
ef AS (
    SELECT f.*, en.e1, en.n1, en.e2, en.n2 FROM features f JOIN en ON f.store_id = en.store_id AND en.e1 IS NOT NULL
), {fit_cte('f.date < f.e1', features='ef')}
SELECT f.store_id, f.date, f.total_amt,
       CASE WHEN count(*) OVER w = 7 THEN avg(f.total_amt) OVER w END AS trend,
       CASE WHEN f.date >= f.e1
            THEN c.intercept + c.day_index_coef * f.day_index + c.is_weekend_coef * f.is_weekend END
           AS predicted_baseline,
       nullif(concat_ws(', ',
           CASE WHEN f.date = min(CASE WHEN f.date >= f.e1 THEN f.date END) OVER (PARTITION BY f.store_id)
                THEN f.n1 END,
           CASE WHEN f.date = min(CASE WHEN f.date >= f.e2 THEN f.date END) OVER (PARTITION BY f.store_id)
                THEN f.n2 END), '') AS event_marker
FROM ef f JOIN coef c ON f.store_id = c.store_id
WINDOW w AS (PARTITION BY f.store_id ORDER BY f.date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

UPLIFT_BY_EVENT_KIND_SQL = f"""WITH cf AS ({STORE_EVENT_COUNTERFACTUAL_SQL}), {CALENDAR_CTE}
SELECT c.event_kind, s.region, count(*) AS shops, count(cf.total_uplift) AS shops_with_uplift,
       avg(cf.total_uplift) AS mean_total_uplift,
       avg(CASE WHEN cf.impact_days > 0 THEN cf.total_uplift / cf.impact_days END) AS mean_daily_uplift
FROM cf JOIN cal c ON cf.store_id = c.store_id AND c.event_seq = 1
LEFT JOIN stores s ON cf.store_id = s.store_id
GROUP BY 1, 2
"""
