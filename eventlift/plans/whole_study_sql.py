"""Reference SQL (DuckDB) for the findings of the whole study, put together from the reports' own SQL."""

from eventlift.operators.analysis_sql import (
    PERIOD_DAILY_AVERAGES_SQL,
    REACTION_LAG_SQL,
    UPLIFT_RETENTION_SQL,
    VOLUME_VS_BASKET_SQL,
    WEEKDAY_WEEKEND_SQL,
)
from eventlift.operators.bills_sql import BILLS_CTE
from eventlift.operators.counterfactual_sql import TOTAL_UPLIFT_SQL


def _change(report: str, value: str, where: str = "true") -> str:
    return f"""(SELECT 100 * (b.{value} - a.{value}) / nullif(a.{value}, 0)
     FROM (SELECT * FROM {report} WHERE {where} AND period_order = 1) a
     JOIN (SELECT * FROM {report} WHERE {where} AND period_order = 2) b ON a.store_id = b.store_id
     WHERE a.store_id = s.store_id)"""


STUDY_FINDINGS_SQL = f"""WITH averages AS ({PERIOD_DAILY_AVERAGES_SQL}), basket AS ({VOLUME_VS_BASKET_SQL}),
day_types AS ({WEEKDAY_WEEKEND_SQL}), lag_days AS ({REACTION_LAG_SQL}), retention AS ({UPLIFT_RETENTION_SQL}),
uplift AS ({TOTAL_UPLIFT_SQL}), shops AS (WITH {BILLS_CTE} SELECT DISTINCT store_id FROM bills)
SELECT s.store_id, {_change("averages", "avg_daily_transactions")} AS transactions_change_pct,
    {_change("averages", "avg_daily_sales")} AS sales_change_pct, {_change("basket", "avg_bill_value")} AS bill_change_pct,
    {_change("day_types", "avg_daily_sales", "day_type = 'Weekday'")} AS weekday_change_pct,
    {_change("day_types", "avg_daily_sales", "day_type = 'Weekend'")} AS weekend_change_pct,
    (SELECT min(date) FROM lag_days l WHERE l.store_id = s.store_id AND above_baseline_flag = 1) AS first_day_above,
    r.retention_percent_post_opening_avg AS retention_pct, u.total_uplift
FROM shops s LEFT JOIN retention r ON r.store_id = s.store_id LEFT JOIN uplift u ON u.store_id = s.store_id
"""
