"""Plain SQL statements of the traffic profile and the hourly anomaly alarm.

DuckDB dialect over the stored tables, session time zone UTC; each states
what the DataFrame job in ``traffic`` returns.
"""

from adpulse.operators.metrics_sql import SILVER_EVENTS_SQL

# Per UTC day from the first to the last arrival day: messages, average and peak rate.
TRAFFIC_PROFILE_SQL = """
WITH buckets AS (
  SELECT date_trunc('minute', "timestamp") AS b, count(*) AS n FROM ad_messages GROUP BY 1
), per_day AS (
  SELECT CAST(b AS DATE) AS day, sum(n) AS messages, max(n) AS peak,
         min(b) FILTER (WHERE n = peak_n) AS peak_start
  FROM (SELECT *, max(n) OVER (PARTITION BY CAST(b AS DATE)) AS peak_n FROM buckets)
  GROUP BY 1
), days AS (
  SELECT CAST(unnest(generate_series(CAST(min(day) AS TIMESTAMP), CAST(max(day) AS TIMESTAMP),
                                     INTERVAL 1 DAY)) AS DATE) AS day
  FROM per_day
)
SELECT d.day, CAST(coalesce(p.messages, 0) AS BIGINT) AS messages,
       coalesce(p.messages, 0) / 86400.0 AS avg_per_second,
       coalesce(p.peak, 0) / 60.0 AS peak_per_second, p.peak_start
FROM days d LEFT JOIN per_day p USING (day)
"""

# Hours whose count is more than three population deviations from the previous 24 hours.
ANOMALY_ALERTS_SQL = f"WITH silver AS ({SILVER_EVENTS_SQL})" + """
, counts AS (
  SELECT date_trunc('hour', "timestamp") AS hour_start, count(*) AS events FROM silver GROUP BY 1
), hours AS (
  SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
  FROM counts
), series AS (
  SELECT h.hour_start, CAST(coalesce(c.events, 0) AS BIGINT) AS events
  FROM hours h LEFT JOIN counts c USING (hour_start)
), windowed AS (
  SELECT hour_start, events,
         count(*) OVER w AS n,
         CAST(sum(events) OVER w AS HUGEINT) AS s1,
         CAST(sum(CAST(events AS HUGEINT) * events) OVER w AS HUGEINT) AS s2
  FROM series
  WINDOW w AS (ORDER BY hour_start ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT hour_start, events, CAST(s1 AS DOUBLE) / 24 AS baseline_mean,
       sqrt(greatest(CAST(s2 AS DOUBLE) / 24 - (CAST(s1 AS DOUBLE) / 24) * (CAST(s1 AS DOUBLE) / 24), 0.0))
         AS baseline_std,
       CASE WHEN events > CAST(s1 AS DOUBLE) / 24 THEN 'high' ELSE 'low' END AS direction
FROM windowed
WHERE n = 24 AND (24 * events - s1) * (24 * events - s1) > 9 * (24 * s2 - s1 * s1)
"""

# Messages per ten-second window of arrival time.
STREAM_TRAFFIC_SQL = """
SELECT to_timestamp(floor(epoch_us("timestamp") / 10000000) * 10) AS window_start,
       count(*) AS messages, count(*) / 10.0 AS per_second
FROM ad_messages GROUP BY 1
"""
