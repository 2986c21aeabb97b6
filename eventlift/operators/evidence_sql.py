"""Reference SQL (DuckDB) for :mod:`eventlift.operators.evidence`, written as plain searches and joins."""

from eventlift.operators.analysis_sql import UPLIFT_RETENTION_SQL
from eventlift.operators.bills_sql import DAILY_CTE
from eventlift.operators.counterfactual_sql import FEATURES_CTE, TOTAL_UPLIFT_SQL, fit_cte
from eventlift.operators.own_events_sql import CALENDAR_CTE

# Every split of every shop, with the squared distances of all its days.
SALES_SHIFT_SEARCH_SQL = f"""WITH {DAILY_CTE}, {CALENDAR_CTE},
days AS (SELECT store_id, date, revenue::DOUBLE AS r FROM daily WHERE revenue IS NOT NULL),
sides AS (
    SELECT a.store_id, a.date AS split, avg(b.r) FILTER (WHERE b.date < a.date) AS m1,
           avg(b.r) FILTER (WHERE b.date >= a.date) AS m2, avg(b.r) AS m
    FROM days a JOIN days b ON a.store_id = b.store_id
    GROUP BY 1, 2
    HAVING count(*) FILTER (WHERE b.date < a.date) >= 60 AND count(*) FILTER (WHERE b.date >= a.date) >= 60
),
rated AS (
    SELECT s.store_id, split, m1, m2, sum((r - CASE WHEN date < split THEN m1 ELSE m2 END) ** 2) AS rest,
           sum((r - m) ** 2) AS spread
    FROM sides s JOIN days d ON s.store_id = d.store_id GROUP BY 1, 2, 3, 4
),
best AS (SELECT * FROM rated QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY rest, split) = 1),
nearest AS (
    SELECT b.store_id, c.event_date FROM best b JOIN cal c ON b.store_id = c.store_id
    QUALIFY row_number() OVER (PARTITION BY b.store_id ORDER BY abs(c.event_date - b.split), c.event_date) = 1
)
SELECT s.store_id, split AS shift_date, m1 AS before_avg, m2 AS after_avg,
       CASE WHEN spread > 0 THEN 1 - rest / spread END AS explained_share,
       n.event_date AS nearest_event_date, (split - n.event_date)::INTEGER AS days_apart
FROM (SELECT DISTINCT store_id FROM daily) s
LEFT JOIN best b ON s.store_id = b.store_id LEFT JOIN nearest n ON s.store_id = n.store_id
"""

# Means of every shop around every event date, then the shops without any event record as controls.
CONTROLLED_UPLIFT_SQL = f"""WITH {DAILY_CTE}, {CALENDAR_CTE},
first_events AS (SELECT store_id, event_date FROM cal WHERE event_seq = 1),
dates AS (SELECT DISTINCT event_date AS d FROM first_events UNION SELECT DISTINCT event_date - 364 FROM first_events),
near AS (
    SELECT store_id, d,
           avg(revenue::DOUBLE) FILTER (WHERE date >= d - 90 AND date < d) AS before,
           avg(revenue::DOUBLE) FILTER (WHERE date >= d AND date < d + 60) AS after
    FROM daily, dates GROUP BY 1, 2
),
controls AS (
    SELECT d, count(*) AS n, sum(after) / nullif(sum(before), 0) AS ratio
    FROM near WHERE before IS NOT NULL AND after IS NOT NULL
      AND store_id NOT IN (SELECT store_id FROM store_events)
    GROUP BY 1
),
own AS (
    SELECT e.store_id, e.event_date, now.before, now.after, coalesce(c.n, 0) AS n, c.ratio,
           past.after / nullif(past.before, 0) AS past_ratio
    FROM first_events e
    JOIN near now ON now.store_id = e.store_id AND now.d = e.event_date
    JOIN near past ON past.store_id = e.store_id AND past.d = e.event_date - 364
    LEFT JOIN controls c ON c.d = e.event_date
)
SELECT store_id, event_date, before AS before_avg, after AS after_avg, n AS control_shops, ratio AS control_ratio,
       past_ratio AS last_year_ratio, after - before * ratio AS uplift_vs_controls,
       after - before * past_ratio AS uplift_vs_last_year
FROM own
"""

# A shop's trial is fitted like a shop of its own.
BASELINE_BACKTEST_SQL = f"""WITH {FEATURES_CTE}, {CALENDAR_CTE},
shops AS (
    SELECT f.store_id, c.event_date, min(f.date) AS first_date
    FROM features f JOIN cal c ON f.store_id = c.store_id AND c.event_seq = 1 GROUP BY 1, 2
),
trials AS (
    SELECT store_id AS shop, k AS trial, event_date - (60 * k)::INTEGER AS trial_date, store_id * 1000 + k AS store_id
    FROM shops, range(0, 1000) r(k) WHERE k = 0 OR event_date - (60 * k)::INTEGER >= first_date + 90
),
trial_days AS (
    SELECT t.store_id, t.trial_date, f.date, f.total_amt, f.day_index, f.is_weekend
    FROM trials t JOIN features f ON f.store_id = t.shop
),
{fit_cte("f.date < f.trial_date", "trial_days")},
tested AS (
    SELECT d.store_id, count(*) AS n, avg(total_amt) AS actual,
           avg(intercept + day_index_coef * day_index + is_weekend_coef * is_weekend) AS predicted
    FROM trial_days d JOIN coef c ON d.store_id = c.store_id
    WHERE date >= trial_date AND date < trial_date + 60 GROUP BY 1
)
SELECT shop AS store_id, trial::INTEGER AS trial, trial_date, n_train, coalesce(n, 0) AS n_test, actual AS mean_actual,
       predicted AS mean_predicted, actual - predicted AS mean_gap
FROM trials t JOIN coef c ON t.store_id = c.store_id LEFT JOIN tested x ON t.store_id = x.store_id
"""

# The bills of a group under one number, then the queries of a single shop.
SEGMENT_EVENT_STUDY_SQL = f"""WITH lines AS (SELECT * FROM pos_export),
members AS (
    SELECT l.store_id AS shop, unnest(['chain', 'region', 'store_format']) AS grain,
           unnest(['all', s.region, s.store_format]) AS segment
    FROM (SELECT DISTINCT store_id FROM lines) l LEFT JOIN stores s ON l.store_id = s.store_id
),
numbered AS (SELECT *, dense_rank() OVER (ORDER BY grain, segment) AS number FROM members),
pos_export AS (
    SELECT lines.* REPLACE (number AS store_id), shop FROM lines JOIN numbered ON lines.store_id = shop
),
retention AS ({UPLIFT_RETENTION_SQL}),
uplift AS ({TOTAL_UPLIFT_SQL}),
selling AS (WITH {DAILY_CTE.replace("SELECT store_id, batch_id", "SELECT shop, store_id, batch_id")}
            SELECT store_id, count(DISTINCT shop) AS shops FROM bills GROUP BY 1)
SELECT n.grain, n.segment, s.shops, r.* EXCLUDE store_id, u.total_uplift
FROM (SELECT DISTINCT grain, segment, number FROM numbered) n
JOIN selling s ON s.store_id = number JOIN retention r ON r.store_id = number JOIN uplift u ON u.store_id = number
"""
