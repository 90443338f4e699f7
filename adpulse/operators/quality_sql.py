"""Plain SQL statements of the duplicate report and the topic audits in ``quality``."""

from adpulse.operators.metrics_sql import blank_sql

# Event ids on two or more bronze rows: copies, distinct rows, time spread, agreement.
DUPLICATE_REPORT_SQL = f"""
WITH ev AS (SELECT * FROM ad_log WHERE NOT {blank_sql('event_id')}),
distinct_rows AS (SELECT event_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM ev) GROUP BY event_id)
SELECT event_id, copies, distinct_rows, first_ts, last_ts,
       (epoch_us(last_ts) - epoch_us(first_ts)) / 1000000.0 AS spread_seconds,
       CASE WHEN distinct_rows = 1 THEN 'exact' ELSE 'differs' END AS kind
FROM (
  SELECT event_id, count(*) AS copies, min("timestamp") AS first_ts, max("timestamp") AS last_ts
  FROM ev GROUP BY event_id HAVING count(*) >= 2
) JOIN distinct_rows USING (event_id)
"""

# Per topic partition: counts, offset range, missing and repeated offsets, out-of-order arrivals.
OFFSET_AUDIT_SQL = """
SELECT topic, partition, count(*) AS messages, count(DISTINCT "offset") AS distinct_offsets,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS repeated,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       count(*) FILTER (WHERE "timestamp" < prev_ts) AS out_of_order
FROM (
  SELECT *, lag("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset", "timestamp") AS prev_ts
  FROM ad_messages
) GROUP BY topic, partition
"""

# The ten keys with the most messages, their share of all messages and of their partition.
KEY_SKEW_SQL = """
WITH per_key AS (
  SELECT key, count(*) AS messages, min(partition) AS partition
  FROM ad_messages WHERE key IS NOT NULL GROUP BY key
), per_partition AS (
  SELECT partition, count(*) AS n FROM ad_messages GROUP BY partition
)
SELECT CAST(row_number() OVER (ORDER BY k.messages DESC, k.key) AS INTEGER) AS rank,
       k.key, k.partition, k.messages,
       k.messages / (SELECT count(*) FROM ad_messages) AS share,
       k.messages / p.n AS partition_share
FROM per_key k JOIN per_partition p USING (partition)
ORDER BY rank LIMIT 10
"""
