"""Reference SQL (DuckDB) for the published catalog."""

from eventlift.operators.views_sql import DAILY_DAY_TYPE_SQL, DAILY_METRICS_SQL, PERIOD_CALENDAR_SQL, SALES_ENRICHED_SQL
from eventlift.plans.jobs_sql import EXPORT_INGEST_CLEAN_SQL

_OBJECTS = {
    "sales": (EXPORT_INGEST_CLEAN_SQL, "sum(total_amt)"),
    "vw_period": (PERIOD_CALENDAR_SQL, "NULL"),
    "vw_daily_metrics": (DAILY_METRICS_SQL, "sum(daily_revenue)"),
    "vw_daily_weekday_weekend": (DAILY_DAY_TYPE_SQL, "sum(daily_revenue)"),
    "vw_sales_enriched": (SALES_ENRICHED_SQL, "sum(total_amt)"),
}

LASTING_STUDY_CATALOG_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS object_name, store_id, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
       ({revenue})::DOUBLE AS revenue
FROM ({sql}) GROUP BY store_id"""
    for name, (sql, revenue) in _OBJECTS.items()
)
