"""Reference SQL (DuckDB) for the quality checks and export bookkeeping over ``pos_export``."""

from eventlift.operators.bills_sql import SQL_AMOUNT, SQL_PARSED_DATE

DUPLICATE_BILLS_SQL = f"""
SELECT store_id, {SQL_PARSED_DATE} AS date, bill_no, count(*) AS count
FROM pos_export GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

DUPLICATE_LINE_KEYS_SQL = """
SELECT batch_id, line_no, count(*) AS count FROM pos_export GROUP BY 1, 2 HAVING count(*) > 1
"""

DATE_PARSE_FAILURES_SQL = f"""
SELECT store_id, batch_id, line_no, date_text FROM pos_export
WHERE date_text IS NOT NULL AND ({SQL_PARSED_DATE}) IS NULL
"""

UNRECOGNISED_PAYMENT_TYPES_SQL = """
SELECT store_id, sales_type, rows, share FROM (
    SELECT store_id, sales_type, count(*) AS rows,
           count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY store_id) AS share
    FROM pos_export GROUP BY 1, 2
) WHERE sales_type IS NULL OR sales_type NOT IN ('CASH', 'CARD', 'SPLIT')
"""

_OVERFLOW = "abs(round({c}, 2)) >= 100000000"

EXPORT_QUALITY_REPORT_SQL = f"""
WITH p AS (SELECT *, {SQL_PARSED_DATE} AS date FROM pos_export),
pairs AS (
    SELECT store_id, count(*) FILTER (WHERE n > 1) AS duplicate_bill_pairs
    FROM (SELECT store_id, date, bill_no, count(*) AS n FROM p GROUP BY 1, 2, 3) GROUP BY 1
)
SELECT p.store_id, count(*) AS rows,
       count(*) FILTER (WHERE date IS NULL) AS date_nulls,
       count(*) FILTER (WHERE bill_no IS NULL) AS bill_no_nulls,
       count(*) FILTER (WHERE sales_type IS NULL) AS sales_type_nulls,
       count(*) FILTER (WHERE gross_amt IS NULL) AS gross_amt_nulls,
       count(*) FILTER (WHERE gst_amt IS NULL) AS gst_amt_nulls,
       count(*) FILTER (WHERE tot_amt IS NULL) AS total_amt_nulls,
       count(*) FILTER (WHERE tot_amt <= 0 OR gross_amt < 0 OR gst_amt < 0) AS zero_or_negative,
       max(pairs.duplicate_bill_pairs) AS duplicate_bill_pairs,
       count(*) FILTER (WHERE length(sales_type) > 50) AS long_sales_type,
       count(*) FILTER (WHERE {_OVERFLOW.format(c='gross_amt')} OR {_OVERFLOW.format(c='gst_amt')}
                              OR {_OVERFLOW.format(c='tot_amt')}) AS amount_overflow,
       min(date) AS min_date, max(date) AS max_date
FROM p JOIN pairs ON p.store_id = pairs.store_id
GROUP BY 1
"""

RESENT_BILL_DETECTION_SQL = """
SELECT store_id, date_text, bill_no, customer_name, sales_type, gross_amt, gst_amt, tot_amt,
       count(DISTINCT batch_id) AS batches, count(*) AS copies,
       min(ingested_at AT TIME ZONE 'UTC') AS first_ingested_at,
       max(ingested_at AT TIME ZONE 'UTC') AS last_ingested_at
FROM pos_export GROUP BY ALL HAVING count(DISTINCT batch_id) > 1
"""

BATCH_MANIFEST_RECONCILIATION_SQL = """
WITH loaded AS (
    SELECT batch_id, count(*) AS loaded_rows, count(DISTINCT line_no) AS distinct_lines,
           min(store_id) AS line_store
    FROM pos_export GROUP BY 1
)
SELECT coalesce(b.batch_id, l.batch_id) AS batch_id, coalesce(b.store_id, l.line_store) AS store_id,
       b.file_name, b.status, b.declared_rows, coalesce(l.loaded_rows, 0) AS loaded_rows,
       coalesce(l.distinct_lines, 0) AS distinct_lines
FROM export_batches b FULL OUTER JOIN loaded l ON b.batch_id = l.batch_id
WHERE b.declared_rows IS NULL OR b.declared_rows <> coalesce(l.loaded_rows, 0)
"""

LATE_ROW_REPORT_SQL = f"""
WITH d AS (
    SELECT store_id, ((ingested_at AT TIME ZONE 'UTC')::DATE - ({SQL_PARSED_DATE}))::INTEGER AS lateness
    FROM pos_export
)
SELECT store_id, count(*) AS lines, count(*) FILTER (WHERE lateness > 7) AS late_lines,
       max(lateness) AS max_lateness_days,
       (count(*) FILTER (WHERE lateness > 7))::DOUBLE / count(*) AS late_share
FROM d WHERE lateness IS NOT NULL GROUP BY 1
"""

LATE_LINE_RESTATEMENT_SQL = f"""
WITH d AS (
    SELECT store_id, {SQL_PARSED_DATE} AS date, {SQL_AMOUNT} AS amount,
           coalesce((ingested_at AT TIME ZONE 'UTC')::DATE - ({SQL_PARSED_DATE}) <= 7, false) AS on_time
    FROM pos_export
)
SELECT store_id, date, count(*) AS lines, count(*) FILTER (WHERE NOT on_time) AS late_lines,
       sum(amount) FILTER (WHERE on_time)::DOUBLE AS on_time_revenue, sum(amount)::DOUBLE AS final_revenue,
       (coalesce(sum(amount), 0) - coalesce(sum(amount) FILTER (WHERE on_time), 0))::DOUBLE AS restated_revenue
FROM d WHERE date IS NOT NULL GROUP BY 1, 2
"""
