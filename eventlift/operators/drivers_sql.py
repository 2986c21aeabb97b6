"""Reference SQL (DuckDB) for :mod:`eventlift.operators.drivers`, written as plain joins."""

from eventlift.operators.bills_sql import BILLS_CTE, SQL_AMOUNT, SQL_PARSED_DATE
from eventlift.operators.own_events_sql import CALENDAR_CTE, own_periods_cte

GROWTH_DRIVERS_SQL = f"""WITH {BILLS_CTE}, {CALENDAR_CTE}, {own_periods_cte('bills')},
priced AS (
    SELECT b.store_id, b.date, p.period_order, b.amount,
           CASE WHEN sales_type IN ('CASH', 'CARD', 'SPLIT') THEN sales_type ELSE 'OTHER' END AS payment_type
    FROM bills b JOIN periods p ON b.store_id = p.store_id AND b.date = p.date WHERE amount IS NOT NULL
),
spans AS (SELECT store_id, period_order, count(DISTINCT date) AS days FROM priced GROUP BY 1, 2),
pairs AS (
    SELECT a.store_id, a.period_order, a.days AS d2, b.period_order AS previous_order, b.days AS d1
    FROM spans a JOIN spans b ON a.store_id = b.store_id AND b.period_order < a.period_order
    QUALIFY row_number() OVER (PARTITION BY a.store_id, a.period_order ORDER BY b.period_order DESC) = 1
),
typed AS (
    SELECT store_id, period_order, payment_type, count(*) AS n, sum(amount)::DOUBLE / count(*) AS v
    FROM priced GROUP BY 1, 2, 3
),
rated AS (
    SELECT p.store_id, p.period_order, t.payment_type, p.previous_order,
           coalesce(a.n, 0) / d1 AS n1, coalesce(b.n, 0) / d2 AS n2, coalesce(a.v, b.v) AS v1, coalesce(b.v, a.v) AS v2
    FROM pairs p CROSS JOIN (VALUES ('CASH'), ('CARD'), ('SPLIT'), ('OTHER')) t(payment_type)
    LEFT JOIN typed a ON a.store_id = p.store_id AND a.period_order = p.previous_order AND a.payment_type = t.payment_type
    LEFT JOIN typed b ON b.store_id = p.store_id AND b.period_order = p.period_order AND b.payment_type = t.payment_type
    WHERE a.n > 0 OR b.n > 0
)
SELECT store_id, period_order, payment_type, previous_order, n2 * v2 - n1 * v1 AS revenue_change,
       (n2 - n1) * (v1 + v2) / 2 AS from_bills, (v2 - v1) * (n1 + n2) / 2 AS from_bill_value
FROM rated
"""

# Every report worked out on its own, from all lines and records that it knows.
FINDINGS_AS_REPORTED_SQL = f"""
WITH lines AS (
    SELECT store_id, {SQL_PARSED_DATE} AS date, {SQL_AMOUNT} AS amount, ingested_at AT TIME ZONE 'UTC' AS loaded
    FROM pos_export
),
spans AS (SELECT store_id, date_trunc('month', min(loaded)) AS lo, date_trunc('month', max(loaded)) AS hi FROM lines GROUP BY 1),
reports AS (
    SELECT store_id, unnest(range(lo::TIMESTAMP + INTERVAL 1 MONTH, hi::TIMESTAMP + INTERVAL 2 MONTH, INTERVAL 1 MONTH))::DATE AS r
    FROM spans
),
cal AS (
    SELECT p.store_id, r, event_seq, event_date
    FROM reports p JOIN store_events e ON p.store_id = e.store_id AND e.recorded_at AT TIME ZONE 'UTC' < r
    QUALIFY row_number() OVER (PARTITION BY p.store_id, r, event_seq ORDER BY recorded_at DESC, event_id DESC) = 1
),
days AS (
    SELECT p.store_id, r, date, sum(amount) AS revenue, count(*) AS bills
    FROM reports p JOIN lines l ON p.store_id = l.store_id AND loaded < r WHERE date IS NOT NULL GROUP BY 1, 2, 3
),
placed AS (
    SELECT d.store_id, d.r, d.date, any_value(revenue) AS revenue, any_value(bills) AS bills, 1 + count(c.event_date) AS p
    FROM days d LEFT JOIN cal c ON c.store_id = d.store_id AND c.r = d.r AND c.event_date <= d.date GROUP BY 1, 2, 3
),
means AS (
    SELECT store_id, r, sum(bills)::BIGINT AS known_bills,
           sum(revenue) FILTER (WHERE p = 1)::DOUBLE / count(revenue) FILTER (WHERE p = 1) AS m1,
           sum(revenue) FILTER (WHERE p = 2)::DOUBLE / count(revenue) FILTER (WHERE p = 2) AS m2,
           sum(revenue) FILTER (WHERE p = 3)::DOUBLE / count(revenue) FILTER (WHERE p = 3) AS m3
    FROM placed GROUP BY 1, 2
),
dates AS (
    SELECT store_id, r, max(event_date) FILTER (WHERE event_seq = 1) AS e1, max(event_date) FILTER (WHERE event_seq = 2) AS e2
    FROM cal GROUP BY 1, 2
)
SELECT m.store_id, m.r AS report_date, known_bills, e1 AS event1_date, e2 AS event2_date, m1, m2, m3,
       m2 - m1 AS captured, m2 - m3 AS lost, CASE WHEN m2 <> m1 THEN 100.0 * (m3 - m1) / (m2 - m1) END AS retention_pct
FROM means m LEFT JOIN dates d ON m.store_id = d.store_id AND m.r = d.r
"""
