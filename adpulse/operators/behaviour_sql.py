"""Plain SQL statements of sessions, double clicks and click attribution.

DuckDB dialect over the stored tables, session time zone UTC; each states
what the DataFrame job in ``behaviour`` returns, and the tests compare them.
"""

from adpulse.operators.metrics_sql import SILVER_EVENTS_SQL

_WITH_SILVER = f"WITH silver AS ({SILVER_EVENTS_SQL})\n"


def _seconds(later: str, earlier: str) -> str:
    return f"(epoch_us({later}) - epoch_us({earlier})) / 1000000.0"


# Sessions: a gap of more than 1,800 seconds since the user's previous event starts one.
USER_SESSIONS_SQL = _WITH_SILVER + f"""
, marked AS (
  SELECT *, CASE WHEN prev_ts IS NULL OR {_seconds('"timestamp"', 'prev_ts')} > 1800
                 THEN 1 ELSE 0 END AS starts
  FROM (
    SELECT user_id, ad_id, event_type, "timestamp", event_id,
           lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp", event_id) AS prev_ts
    FROM silver WHERE user_id IS NOT NULL
  )
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY "timestamp", event_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM marked
)
SELECT user_id, min("timestamp") AS session_start, max("timestamp") AS session_end,
       count(*) AS events, count(*) FILTER (WHERE event_type = 'click') AS clicks,
       count(DISTINCT ad_id) AS ads,
       {_seconds('max("timestamp")', 'min("timestamp")')} AS duration_seconds
FROM numbered GROUP BY user_id, session_no
"""

# Clicks at most five seconds after the previous click of the same user and ad.
DOUBLE_CLICKS_SQL = _WITH_SILVER + f"""
SELECT event_id, user_id, ad_id, "timestamp", prev_event_id,
       {_seconds('"timestamp"', 'prev_ts')} AS gap_seconds
FROM (
  SELECT event_id, user_id, ad_id, "timestamp",
         lag(event_id) OVER w AS prev_event_id, lag("timestamp") OVER w AS prev_ts
  FROM silver WHERE event_type = 'click' AND user_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id, ad_id ORDER BY "timestamp", event_id)
)
WHERE prev_ts IS NOT NULL AND {_seconds('"timestamp"', 'prev_ts')} <= 5
"""

# Each click with the latest impression of its user and ad at most a day before it.
CLICK_ATTRIBUTION_SQL = _WITH_SILVER + f"""
, clicks AS (SELECT * FROM silver WHERE event_type = 'click' AND user_id IS NOT NULL),
imps AS (SELECT * FROM silver WHERE event_type = 'impression' AND user_id IS NOT NULL),
candidates AS (
  SELECT c.event_id AS click_event_id, c.user_id, c.ad_id, c."timestamp" AS click_time,
         i.event_id AS impression_event_id, i."timestamp" AS impression_time,
         row_number() OVER (PARTITION BY c.event_id
                            ORDER BY i."timestamp" DESC NULLS LAST, i.event_id) AS rn
  FROM clicks c LEFT JOIN imps i
    ON i.user_id = c.user_id AND i.ad_id = c.ad_id AND i."timestamp" <= c."timestamp"
   AND i."timestamp" >= c."timestamp" - INTERVAL 86400 SECOND
)
SELECT click_event_id, user_id, ad_id, click_time, impression_event_id, impression_time,
       {_seconds('click_time', 'impression_time')} AS seconds_to_click
FROM candidates WHERE rn = 1
"""
