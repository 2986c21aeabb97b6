"""Reference SQL (DuckDB) for the streaming jobs: their final tables once every line has been read."""

from eventlift.operators.analysis_sql import UPLIFT_RETENTION_SQL
from eventlift.operators.bills_sql import SQL_AMOUNT, SQL_PARSED_DATE

# One row per distinct file line: repeated lines are identical copies.
_DISTINCT_LINES = "(SELECT DISTINCT * FROM pos_export)"

INCREMENTAL_EXPORT_INGEST_SQL = f"""
SELECT store_id, batch_id, line_no, {SQL_PARSED_DATE} AS date, bill_no, sales_type,
       CASE WHEN abs(round(gross_amt, 2)) < 100000000 THEN round(gross_amt, 2)::DECIMAL(10,2) END AS gross_amt,
       CASE WHEN abs(round(gst_amt, 2)) < 100000000 THEN round(gst_amt, 2)::DECIMAL(10,2) END AS gst_amt,
       {SQL_AMOUNT} AS total_amt, ingested_at AT TIME ZONE 'UTC' AS ingested_at
FROM {_DISTINCT_LINES}
"""

DAILY_SALES_UPSERT_SQL = f"""
WITH bills AS (
    SELECT store_id, {SQL_PARSED_DATE} AS date, {SQL_AMOUNT} AS amount FROM {_DISTINCT_LINES}
)
SELECT store_id, date, sum(amount)::DOUBLE AS daily_total_sales, count(*) AS daily_transaction_count,
       sum(amount)::DOUBLE / count(amount) AS avg_bill_value
FROM bills WHERE date IS NOT NULL GROUP BY 1, 2
"""

STREAMING_UPLIFT_RETENTION_SQL = UPLIFT_RETENTION_SQL.replace("FROM pos_export", f"FROM {_DISTINCT_LINES}")

BATCH_QUALITY_MONITOR_SQL = f"""
WITH firsts AS (
    SELECT batch_id, store_id FROM (
        SELECT batch_id, store_id,
               row_number() OVER (PARTITION BY batch_id ORDER BY ingested_at, line_no, store_id) AS rn
        FROM pos_export
    ) WHERE rn = 1
)
SELECT p.batch_id, max(f.store_id) AS store_id, count(*) AS lines, count(DISTINCT p.line_no) AS distinct_lines,
       count(*) FILTER (WHERE ({SQL_PARSED_DATE}) IS NULL) AS bad_dates,
       count(*) FILTER (WHERE tot_amt IS NULL) AS null_totals,
       count(*) FILTER (WHERE sales_type IS NOT NULL AND sales_type NOT IN ('CASH', 'CARD', 'SPLIT')) AS other_types,
       min(ingested_at AT TIME ZONE 'UTC') AS first_ingested_at, max(ingested_at AT TIME ZONE 'UTC') AS last_ingested_at
FROM pos_export p JOIN firsts f ON p.batch_id = f.batch_id
GROUP BY 1
"""
