"""Reference SQL (DuckDB) for bill rows and shop-day rollups, shared by the query checks.

These strings state what the Spark operators compute, written directly from
the definitions over the raw tables (registered as views under their table
names).  Tests run them in DuckDB and compare results with the Spark jobs.
"""

# Day-first date text: 1-2 digit day and month, 4-digit year, hyphens only.
SQL_PARSED_DATE = (
    "CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') "
    "THEN try_strptime(date_text, '%d-%m-%Y')::DATE END"
)

# tot_amt rounded half away from zero to 2 places; NULL from 10^8 up.
SQL_AMOUNT = "CASE WHEN abs(round(tot_amt, 2)) < 100000000 THEN round(tot_amt, 2)::DECIMAL(10,2) END"

SQL_PERIOD_ORDER = "CASE WHEN date < DATE '2025-04-01' THEN 1 WHEN date < DATE '2025-08-01' THEN 2 ELSE 3 END"
SQL_PERIOD_NAME = (
    "CASE WHEN date < DATE '2025-04-01' THEN 'Pre-Closure' "
    "WHEN date < DATE '2025-08-01' THEN 'Post-Closure' ELSE 'Post-Opening' END"
)
SQL_DAY_TYPE = "CASE WHEN isodow(date) IN (6, 7) THEN 'Weekend' ELSE 'Weekday' END"

# Bill rows with a valid date, repeats kept.
BILLS_CTE = f"""
parsed AS (
    SELECT store_id, batch_id, line_no, {SQL_PARSED_DATE} AS date, bill_no, sales_type,
           {SQL_AMOUNT} AS amount
    FROM pos_export
),
bills AS (SELECT * FROM parsed WHERE date IS NOT NULL)
"""

# One row per shop and trading day, with its study period.
DAILY_CTE = f"""{BILLS_CTE},
daily AS (
    SELECT store_id, date, sum(amount) AS revenue, count(*) AS bill_rows,
           count(amount) AS amount_rows, count(bill_no) AS numbered_rows,
           count(DISTINCT bill_no) AS distinct_bills,
           sum(amount)::DOUBLE / count(amount) AS mean_bill,
           {SQL_PERIOD_ORDER} AS period_order, {SQL_PERIOD_NAME} AS period_name,
           {SQL_DAY_TYPE} AS day_type
    FROM bills GROUP BY store_id, date
)
"""


def sql_round_ratio(num: str, den: str) -> str:
    """Hundredths of num/den rounded half away from zero, as DECIMAL(38,2); exact integer arithmetic."""
    n = f"({num})::HUGEINT"
    d = f"({den})::HUGEINT"
    return (
        f"(CASE WHEN {d} <> 0 THEN sign({n}) * sign({d}) * "
        f"((2 * abs({n}) + abs({d})) // (2 * abs({d}))) END)::DECIMAL(38,0) / 100"
    )
