"""Reference SQL (DuckDB) for the period analyses; see :mod:`eventlift.operators.bills_sql`."""

from eventlift.operators.bills_sql import BILLS_CTE, DAILY_CTE, SQL_PERIOD_NAME, SQL_PERIOD_ORDER, sql_round_ratio

PERIOD_DAILY_AVERAGES_SQL = f"""WITH {DAILY_CTE}
SELECT store_id, period_name, period_order,
       sum(revenue)::DOUBLE / count(revenue) AS avg_daily_sales,
       sum(bill_rows)::DOUBLE / count(*) AS avg_daily_transactions
FROM daily GROUP BY 1, 2, 3
"""

PERIOD_MONTHLY_AVERAGES_SQL = f"""WITH {DAILY_CTE},
monthly AS (
    SELECT store_id, period_name, period_order, date_trunc('month', date) AS month,
           sum(revenue) AS revenue, sum(bill_rows) AS bill_rows
    FROM daily GROUP BY 1, 2, 3, 4
)
SELECT store_id, period_name, period_order,
       sum(revenue)::DOUBLE / count(revenue) AS avg_monthly_sales,
       sum(bill_rows)::DOUBLE / count(*) AS avg_monthly_transactions
FROM monthly GROUP BY 1, 2, 3
"""

POST_EVENT_MONTHLY_SQL = f"""WITH {BILLS_CTE}
SELECT store_id, date_trunc('month', date)::DATE AS month, {SQL_PERIOD_NAME} AS period_name,
       sum(amount)::DOUBLE AS monthly_sales
FROM bills WHERE {SQL_PERIOD_ORDER} IN (2, 3)
GROUP BY 1, 2, 3
"""

VOLUME_VS_BASKET_SQL = f"""WITH {DAILY_CTE}
SELECT store_id, period_name, period_order,
       avg(bill_rows)::DOUBLE AS avg_daily_transactions, avg(mean_bill) AS avg_bill_value
FROM daily GROUP BY 1, 2, 3
"""

WEEKDAY_WEEKEND_SQL = f"""WITH {DAILY_CTE}
SELECT store_id, period_name, period_order, day_type,
       avg(distinct_bills)::DOUBLE AS avg_daily_transactions,
       sum(revenue)::DOUBLE / count(revenue) AS avg_daily_sales,
       avg(mean_bill) AS avg_bill_value
FROM daily GROUP BY 1, 2, 3, 4
"""

PERIOD_DISTRIBUTION_SQL = f"""WITH {DAILY_CTE}
SELECT store_id, period_name, period_order,
       sum(revenue)::DOUBLE / count(revenue) AS mean_daily_sales,
       quantile_cont(revenue::DOUBLE, 0.5) AS median_daily_sales,
       stddev_samp(revenue::DOUBLE) AS stddev_daily_sales,
       min(revenue)::DOUBLE AS min_daily_sales, max(revenue)::DOUBLE AS max_daily_sales
FROM daily GROUP BY 1, 2, 3
"""

UPLIFT_CONSISTENCY_SQL = f"""WITH {DAILY_CTE}
SELECT store_id, period_name, period_order,
       sum(revenue)::DOUBLE / count(revenue) AS mean_daily_sales,
       quantile_cont(revenue::DOUBLE, 0.5) AS median_daily_sales,
       min(revenue)::DOUBLE AS min_daily_sales, max(revenue)::DOUBLE AS max_daily_sales
FROM daily GROUP BY 1, 2, 3
"""

PERIOD_VOLATILITY_SQL = f"""WITH {DAILY_CTE}
SELECT store_id, period_name, period_order,
       sum(revenue)::DOUBLE / count(revenue) AS mean_daily_sales,
       stddev_samp(revenue::DOUBLE) AS stddev_daily_sales
FROM daily GROUP BY 1, 2, 3
"""

WEEKLY_RAMP_SQL = f"""WITH {DAILY_CTE}
SELECT store_id, (floor((date - DATE '2025-03-31') / 7) + 1)::BIGINT AS week_number,
       sum(revenue)::DOUBLE / count(revenue) AS avg_daily_sales,
       sum(revenue)::DOUBLE AS total_weekly_sales
FROM daily WHERE date >= DATE '2025-04-01' AND date < DATE '2025-08-01'
GROUP BY 1, 2
"""

PAYMENT_MIX_SQL = f"""WITH {BILLS_CTE},
counts AS (
    SELECT store_id, {SQL_PERIOD_NAME} AS period_name, {SQL_PERIOD_ORDER} AS period_order,
           count(*) AS total,
           count(*) FILTER (WHERE sales_type = 'CASH') AS cash,
           count(*) FILTER (WHERE sales_type = 'CARD') AS card,
           count(*) FILTER (WHERE sales_type = 'SPLIT') AS split
    FROM bills GROUP BY 1, 2, 3
)
SELECT store_id, period_name, period_order,
       (((20000 * cash + total) // (2 * total)) / 100)::DECIMAL(5,2) AS cash_pct,
       (((20000 * card + total) // (2 * total)) / 100)::DECIMAL(5,2) AS card_pct,
       (((20000 * split + total) // (2 * total)) / 100)::DECIMAL(5,2) AS split_pct
FROM counts
"""

REACTION_LAG_SQL = f"""WITH {DAILY_CTE},
baseline AS (
    SELECT store_id, sum(revenue) AS s, count(revenue) AS n
    FROM daily WHERE date >= DATE '2025-01-01' AND date < DATE '2025-04-01'
    GROUP BY 1
)
SELECT d.store_id, d.period_name, d.date, d.revenue::DOUBLE AS daily_sales,
       b.s::DOUBLE / b.n AS baseline_avg,
       d.revenue::DOUBLE - b.s::DOUBLE / b.n AS uplift_amount,
       CASE WHEN b.n > 0 AND d.revenue * b.n > b.s THEN 1 ELSE 0 END AS above_baseline_flag
FROM daily d LEFT JOIN baseline b ON d.store_id = b.store_id
WHERE d.date >= DATE '2025-04-01' AND d.date < DATE '2025-05-31'
"""

_PERIOD_SUMS_CTE = f"""WITH {DAILY_CTE},
sums AS (
    SELECT store_id,
           (sum(revenue) FILTER (WHERE period_order = 1)) * 100 AS c1,
           count(revenue) FILTER (WHERE period_order = 1) AS n1,
           (sum(revenue) FILTER (WHERE period_order = 2)) * 100 AS c2,
           count(revenue) FILTER (WHERE period_order = 2) AS n2,
           (sum(revenue) FILTER (WHERE period_order = 3)) * 100 AS c3,
           count(revenue) FILTER (WHERE period_order = 3) AS n3
    FROM daily GROUP BY 1
)
"""

UPLIFT_RETENTION_SQL = f"""{_PERIOD_SUMS_CTE}
SELECT store_id,
       ({sql_round_ratio('c1', 'n1')})::DOUBLE AS pre_closure_avg_daily_sales,
       ({sql_round_ratio('c2', 'n2')})::DOUBLE AS post_closure_avg_daily_sales,
       ({sql_round_ratio('c3', 'n3')})::DOUBLE AS post_opening_avg_daily_sales,
       ({sql_round_ratio('c2 * n1 - c1 * n2', 'n1 * n2')})::DOUBLE AS uplift_captured_post_closure_avg,
       ({sql_round_ratio('c2 * n3 - c3 * n2', 'n2 * n3')})::DOUBLE AS uplift_lost_post_opening_avg,
       ({sql_round_ratio('10000 * (c3 * n1 - c1 * n3) * n2', '(c2 * n1 - c1 * n2) * n3')})::DOUBLE
           AS retention_percent_post_opening_avg
FROM sums
"""
