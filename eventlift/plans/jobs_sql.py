"""Reference SQL (DuckDB) for the jobs in :mod:`eventlift.plans.jobs` that write tables."""

from eventlift.operators.analysis_sql import UPLIFT_RETENTION_SQL
from eventlift.operators.bills_sql import DAILY_CTE, SQL_AMOUNT, SQL_PARSED_DATE
from eventlift.operators.counterfactual_sql import FEATURES_CTE, fit_cte

_CANONICAL_CTE = f"""
canon AS (
    SELECT store_id, {SQL_PARSED_DATE} AS date, bill_no, sales_type,
           CASE WHEN abs(round(gross_amt, 2)) < 100000000 THEN round(gross_amt, 2)::DECIMAL(10,2) END AS gross_amt,
           CASE WHEN abs(round(gst_amt, 2)) < 100000000 THEN round(gst_amt, 2)::DECIMAL(10,2) END AS gst_amt,
           {SQL_AMOUNT} AS total_amt
    FROM pos_export
)"""

# Ids: 1..n per shop in (date, bill_no, sales_type, gross, gst, total) order, NULLs last.
EXPORT_INGEST_CLEAN_SQL = f"""WITH {_CANONICAL_CTE}
SELECT store_id,
       row_number() OVER (PARTITION BY store_id ORDER BY date ASC NULLS LAST, bill_no ASC NULLS LAST,
                          sales_type ASC NULLS LAST, gross_amt ASC NULLS LAST, gst_amt ASC NULLS LAST,
                          total_amt ASC NULLS LAST) AS transaction_id,
       date, bill_no, sales_type, gross_amt, gst_amt, total_amt
FROM canon
"""

CLEAN_SALES_CSV_EXPORT_SQL = EXPORT_INGEST_CLEAN_SQL

INFERRED_CSV_LOAD_SQL = f"""WITH {_CANONICAL_CTE}
SELECT store_id, date, total_amt::DOUBLE AS total_amt FROM canon
"""

RETENTION_STUDY_SQL = UPLIFT_RETENTION_SQL

EXPORT_LINE_DEDUP_SQL = """
SELECT DISTINCT store_id, batch_id, line_no, date_text, bill_no, customer_name, sales_type, gross_amt, gst_amt,
       tot_amt, ingested_at AT TIME ZONE 'UTC' AS ingested_at
FROM pos_export
"""

COUNTERFACTUAL_STUDY_SQL = f"""WITH {FEATURES_CTE}, {fit_cte("f.date < DATE '2025-04-01'")},
up AS (
    SELECT f.store_id,
           CASE WHEN count(*) FILTER (WHERE f.date >= DATE '2025-04-01') = 0 THEN 0.0
                ELSE sum(f.total_amt - (c.intercept + c.day_index_coef * f.day_index
                                        + c.is_weekend_coef * f.is_weekend))
                     FILTER (WHERE f.date >= DATE '2025-04-01') END AS total_uplift
    FROM features f JOIN coef c ON f.store_id = c.store_id GROUP BY 1
)
SELECT c.store_id, c.n_train, c.intercept, c.day_index_coef, c.is_weekend_coef, up.total_uplift
FROM coef c JOIN up ON c.store_id = up.store_id
"""

PERIOD_SUMMARY_REPORT_SQL = f"""WITH {DAILY_CTE},
pay AS (
    SELECT store_id, period_order, count(*) AS total,
           count(*) FILTER (WHERE sales_type = 'CASH') AS cash,
           count(*) FILTER (WHERE sales_type = 'CARD') AS card,
           count(*) FILTER (WHERE sales_type = 'SPLIT') AS split
    FROM (SELECT *, CASE WHEN date < DATE '2025-04-01' THEN 1 WHEN date < DATE '2025-08-01' THEN 2 ELSE 3 END
                        AS period_order FROM bills)
    GROUP BY 1, 2
),
per AS (
    SELECT store_id, period_name, period_order,
           sum(revenue)::DOUBLE / count(revenue) AS avg_daily_sales,
           sum(bill_rows)::DOUBLE / count(*) AS avg_daily_transactions,
           avg(mean_bill) AS avg_bill_value,
           quantile_cont(revenue::DOUBLE, 0.5) AS median_daily_sales,
           stddev_samp(revenue::DOUBLE) AS stddev_daily_sales
    FROM daily GROUP BY 1, 2, 3
)
SELECT per.*,
       (((20000 * cash + total) // (2 * total)) / 100)::DECIMAL(5,2) AS cash_pct,
       (((20000 * card + total) // (2 * total)) / 100)::DECIMAL(5,2) AS card_pct,
       (((20000 * split + total) // (2 * total)) / 100)::DECIMAL(5,2) AS split_pct
FROM per JOIN pay ON per.store_id = pay.store_id AND per.period_order = pay.period_order
"""

# Each content as often as the fullest file has it, then the canonical table of these lines.
BILLS_COUNTED_ONCE_SQL = f"""WITH lines AS (SELECT * FROM pos_export),
per_file AS (
    SELECT store_id, date_text, bill_no, customer_name, sales_type, gross_amt, gst_amt, tot_amt, batch_id,
           count(DISTINCT line_no) AS n
    FROM lines GROUP BY ALL
),
fullest AS (SELECT * EXCLUDE (batch_id, n), max(n) AS n FROM per_file GROUP BY ALL),
pos_export AS (SELECT * EXCLUDE n, unnest(range(n)) AS copy FROM fullest)
SELECT * FROM ({EXPORT_INGEST_CLEAN_SQL})
"""

# The nearest dated lines of a file are found by comparing every undated line with all dated ones.
SALES_REPAIR_SQL = f"""
WITH lines AS (
    SELECT DISTINCT store_id, batch_id, line_no, date_text, {SQL_PARSED_DATE} AS read_date, bill_no, sales_type,
           {SQL_AMOUNT.replace("tot_amt", "gross_amt")} AS gross_amt, {SQL_AMOUNT.replace("tot_amt", "gst_amt")} AS gst_amt,
           {SQL_AMOUNT} AS total
    FROM pos_export
),
near AS (
    SELECT a.batch_id, a.line_no, arg_max(b.read_date, b.line_no) FILTER (WHERE b.line_no < a.line_no) AS before,
           arg_min(b.read_date, b.line_no) FILTER (WHERE b.line_no > a.line_no) AS after
    FROM lines a JOIN lines b ON a.batch_id = b.batch_id AND a.store_id = b.store_id
    WHERE a.read_date IS NULL AND b.read_date IS NOT NULL GROUP BY 1, 2
),
dated AS (
    SELECT l.*, CASE WHEN read_date IS NOT NULL THEN read_date WHEN before = after THEN before
                     WHEN regexp_full_match(date_text, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') THEN try_strptime(date_text, '%Y/%m/%d')::DATE END AS date,
           (total IS NULL OR total <= 0) AND gross_amt >= 0 AND gst_amt >= 0 AND gross_amt + gst_amt > 0
               AND gross_amt + gst_amt < 100000000 AS repair
    FROM lines l LEFT JOIN near n ON l.batch_id = n.batch_id AND l.line_no = n.line_no
)
SELECT store_id, batch_id, line_no, date, bill_no, sales_type, gross_amt, gst_amt,
       CASE WHEN repair THEN gross_amt + gst_amt ELSE total END AS total_amt,
       read_date IS NULL AND date IS NOT NULL AS date_repaired, coalesce(repair, false) AS total_repaired
FROM dated
"""
