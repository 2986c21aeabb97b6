"""Reference SQL (DuckDB) for the reporting views; see :mod:`eventlift.operators.bills_sql`."""

from eventlift.operators.bills_sql import BILLS_CTE, DAILY_CTE, SQL_DAY_TYPE, SQL_PERIOD_NAME, SQL_PERIOD_ORDER

PERIOD_CALENDAR_SQL = f"""WITH {BILLS_CTE}
SELECT DISTINCT store_id, date, {SQL_PERIOD_NAME} AS period_name, {SQL_PERIOD_ORDER} AS period_order
FROM bills
"""

DAILY_METRICS_SQL = f"""WITH {DAILY_CTE}
SELECT store_id, date, revenue::DOUBLE AS daily_revenue, numbered_rows AS daily_transactions FROM daily
"""

DAILY_DAY_TYPE_SQL = f"""WITH {DAILY_CTE}
SELECT store_id, date, day_type, revenue::DOUBLE AS daily_revenue, distinct_bills AS daily_transactions
FROM daily
"""

SALES_ENRICHED_SQL = f"""WITH {BILLS_CTE}
SELECT store_id, batch_id, line_no, date, bill_no, sales_type, amount AS total_amt,
       {SQL_PERIOD_NAME} AS period_name, {SQL_PERIOD_ORDER} AS period_order,
       {SQL_DAY_TYPE} AS day_type, date_trunc('month', date)::DATE AS month
FROM bills
"""

DAILY_SALES_SQL = f"""WITH {DAILY_CTE}
SELECT store_id, date, revenue::DOUBLE AS daily_total_sales, bill_rows AS daily_transaction_count,
       mean_bill AS avg_bill_value
FROM daily
"""

MONTHLY_TREND_SQL = f"""WITH {BILLS_CTE}
SELECT store_id, date_trunc('month', date)::DATE AS month, sum(amount)::DOUBLE AS total_amt_monthly,
       count(*) AS transaction_count
FROM bills GROUP BY 1, 2
"""

TRANSACTION_VALUE_STATS_SQL = f"""WITH {BILLS_CTE}
SELECT store_id, sum(amount)::DOUBLE / count(amount) AS avg_transaction_value,
       min(amount)::DOUBLE AS min_transaction_value, max(amount)::DOUBLE AS max_transaction_value
FROM bills GROUP BY 1
"""
