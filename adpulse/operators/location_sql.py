"""Plain SQL statements of address placement, /24 activity and bot flags.

DuckDB dialect over the stored tables, session time zone UTC; each states
what the DataFrame job in ``location`` or ``bots`` returns.
"""

from adpulse.operators.metrics_sql import SILVER_EVENTS_SQL, ipv4_octets_sql, trim_sql

_WITH_SILVER = f"WITH silver AS ({SILVER_EVENTS_SQL})\n"


def _ip_number(col: str) -> str:
    o = ipv4_octets_sql(col)
    return (f"(CAST(({o})[1] AS BIGINT) * 16777216 + CAST(({o})[2] AS BIGINT) * 65536"
            f" + CAST(({o})[3] AS BIGINT) * 256 + CAST(({o})[4] AS BIGINT))")


def _placed(source: str, cols: str) -> str:
    return f"""
SELECT {cols}, ip_number, r.country_code, r.region, r.city
FROM (SELECT *, {_ip_number('ip_address')} AS ip_number FROM ({source})) e
LEFT JOIN ip_ranges r ON e.ip_number BETWEEN r.ip_lo AND r.ip_hi
"""


# Every bronze row placed in its address block.
IP_LOCATION_SQL = _placed("SELECT * FROM ad_log", "event_id, ip_address")

# Impressions, clicks, CTR and users per country of the event address.
LOCATION_METRICS_SQL = _WITH_SILVER + f"""
SELECT country_code, impressions, clicks,
       CASE WHEN impressions = 0 THEN NULL ELSE clicks / impressions END AS ctr, users
FROM (
  SELECT country_code,
         count(*) FILTER (WHERE event_type = 'impression') AS impressions,
         count(*) FILTER (WHERE event_type = 'click') AS clicks,
         count(DISTINCT user_id) AS users
  FROM ({_placed('SELECT * FROM silver', 'user_id, event_type')}) GROUP BY country_code
)
"""

# Events, clicks, users and addresses per /24 block and date.
SUBNET_ACTIVITY_SQL = _WITH_SILVER + f"""
SELECT o[1] || '.' || o[2] || '.' || o[3] || '.0/24' AS subnet, event_date,
       count(*) AS events, count(*) FILTER (WHERE event_type = 'click') AS clicks,
       count(DISTINCT user_id) AS users,
       count(DISTINCT o[1] || '.' || o[2] || '.' || o[3] || '.' || o[4]) AS addresses
FROM (SELECT *, {ipv4_octets_sql('ip_address')} AS o FROM silver)
WHERE o IS NOT NULL
GROUP BY 1, event_date
"""

# (address, date) pairs with three or more users, or three or more clicks making half the events.
BOT_IPS_SQL = _WITH_SILVER + f"""
SELECT ip_address, event_date, events, users, clicks,
       users >= 3 AS many_users, clicks >= 3 AND clicks * 2 >= events AS click_heavy
FROM (
  SELECT {trim_sql('ip_address')} AS ip_address, event_date, count(*) AS events,
         count(DISTINCT user_id) AS users, count(*) FILTER (WHERE event_type = 'click') AS clicks
  FROM silver WHERE ip_address IS NOT NULL AND {trim_sql('ip_address')} <> ''
  GROUP BY 1, event_date
)
WHERE users >= 3 OR (clicks >= 3 AND clicks * 2 >= events)
"""

# Per-ad counts with and without events from flagged (address, date) pairs.
BOT_FILTERED_METRICS_SQL = f"WITH flagged AS ({BOT_IPS_SQL})," + f"""
silver AS ({SILVER_EVENTS_SQL}),
marked AS (
  SELECT s.ad_id, s.event_type, f.ip_address IS NOT NULL AS suspect
  FROM silver s LEFT JOIN flagged f
    ON f.ip_address = {trim_sql('s.ip_address')} AND f.event_date = s.event_date
)
SELECT ad_id, impressions, clicks, clean_impressions, clean_clicks,
       CASE WHEN clean_impressions = 0 THEN NULL ELSE clean_clicks / clean_impressions END AS clean_ctr,
       suspect_events / (impressions + clicks) AS suspect_share
FROM (
  SELECT ad_id,
         count(*) FILTER (WHERE event_type = 'impression') AS impressions,
         count(*) FILTER (WHERE event_type = 'click') AS clicks,
         count(*) FILTER (WHERE event_type = 'impression' AND NOT suspect) AS clean_impressions,
         count(*) FILTER (WHERE event_type = 'click' AND NOT suspect) AS clean_clicks,
         count(*) FILTER (WHERE suspect) AS suspect_events
  FROM marked GROUP BY ad_id
)
"""
