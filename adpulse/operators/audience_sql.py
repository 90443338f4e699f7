"""Reference SQL (DuckDB) for audiences, retention and erased users."""

from __future__ import annotations

from adpulse.operators.metrics_sql import GOLD_BUILD_SQL, SILVER_EVENTS_SQL, TOP_USERS_SQL

# Exact, as the estimates are while two ads have no more than 16,384 users together.
AUDIENCE_OVERLAP_SQL = f"""
WITH silver AS ({SILVER_EVENTS_SQL}),
shown AS (SELECT ad_id, user_id FROM silver WHERE event_type = 'impression'),
leaders AS (SELECT ad_id FROM shown GROUP BY ad_id ORDER BY count(*) DESC, ad_id LIMIT 50),
users AS (SELECT DISTINCT ad_id, user_id FROM shown SEMI JOIN leaders USING (ad_id) WHERE user_id IS NOT NULL),
reach AS (SELECT ad_id, count(user_id) AS n FROM leaders LEFT JOIN users USING (ad_id) GROUP BY ad_id),
shared AS (
    SELECT a.ad_id AS ad_a, b.ad_id AS ad_b, count(*) AS n
    FROM users a JOIN users b ON a.user_id = b.user_id AND a.ad_id < b.ad_id GROUP BY 1, 2
)
SELECT a.ad_id AS ad_a, b.ad_id AS ad_b, a.n AS reach_a, b.n AS reach_b, coalesce(s.n, 0) AS shared_users,
       a.n + b.n - coalesce(s.n, 0) AS combined_users
FROM reach a JOIN reach b ON a.ad_id < b.ad_id LEFT JOIN shared s ON s.ad_a = a.ad_id AND s.ad_b = b.ad_id
"""

# Users of each first day who are active again on a later one.
USER_RETENTION_SQL = f"""
WITH silver AS ({SILVER_EVENTS_SQL}),
active AS (SELECT DISTINCT user_id, event_date FROM silver WHERE user_id IS NOT NULL),
firsts AS (SELECT user_id, min(event_date) AS cohort_date FROM active GROUP BY user_id),
cohorts AS (SELECT cohort_date, count(*) AS cohort_users FROM firsts GROUP BY cohort_date)
SELECT cohort_date, CAST(event_date - cohort_date AS INTEGER) AS days_since, count(*) AS users, cohort_users,
       count(*) / cohort_users AS retention
FROM active JOIN firsts USING (user_id) JOIN cohorts USING (cohort_date)
GROUP BY cohort_date, event_date, cohort_users
"""

# Gold over what is left of the log without its most active users.
USER_ERASURE_SQL = f"""
WITH erased AS ({TOP_USERS_SQL}),
remaining AS (SELECT * FROM ad_log WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM erased))
SELECT * FROM ({GOLD_BUILD_SQL.replace("FROM ad_log", "FROM remaining")})
"""
