"""Plain SQL statements of the delivery metrics, over the stored tables.

Each constant states in standard SQL (DuckDB dialect, tables registered as
views under their stored names, session time zone UTC) what one metric
returns. They are the independent statement of the same rules the
DataFrame code in ``metrics``, ``dedup`` and ``quality`` implements, and
the tests compare the two on the stored tables.
"""

# White space as the silver rules read it: space, tab, LF, CR, FF, VT.
_WS = r"[ \t\n\r\f\v]"


def blank_sql(col: str) -> str:
    return f"({col} IS NULL OR regexp_matches({col}, '^{_WS}*$'))"


def norm_sql(col: str) -> str:
    return f"lower(regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g'))"


# Silver events without URL parts: valid rows, the earliest copy per event id.
SILVER_EVENTS_SQL = f"""
SELECT event_id, user_id, ad_id, {norm_sql('event_type')} AS event_type, site_url,
       CASE WHEN {blank_sql('device_os')} THEN 'unknown'
            WHEN {norm_sql('device_os')} = 'pc' THEN 'desktop'
            WHEN {norm_sql('device_os')} IN ('ios', 'android') THEN 'mobile'
            WHEN {norm_sql('device_os')} = 'tablet' THEN 'tablet'
            ELSE 'other' END AS device_class,
       ip_address, "timestamp", CAST("timestamp" AS DATE) AS event_date
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY event_id
      ORDER BY "timestamp" ASC NULLS LAST, user_id ASC NULLS FIRST, ad_id ASC NULLS FIRST,
               event_type ASC NULLS FIRST, site_url ASC NULLS FIRST, device_os ASC NULLS FIRST,
               ip_address ASC NULLS FIRST) AS rn
  FROM ad_log
  WHERE NOT {blank_sql('event_id')} AND NOT {blank_sql('ad_id')} AND "timestamp" IS NOT NULL
    AND {norm_sql('event_type')} IN ('impression', 'click')
) WHERE rn = 1
"""

_WITH_SILVER = f"WITH silver AS ({SILVER_EVENTS_SQL})\n"

# Impressions and clicks per ad.
AD_COUNTS_SQL = _WITH_SILVER + """
SELECT ad_id,
       count(*) FILTER (WHERE event_type = 'impression') AS impressions,
       count(*) FILTER (WHERE event_type = 'click') AS clicks
FROM silver GROUP BY ad_id
"""

# Per-ad impressions, clicks, CTR, reach and frequency.
AD_METRICS_SQL = _WITH_SILVER + """
SELECT ad_id, impressions, clicks,
       CASE WHEN impressions = 0 THEN NULL ELSE clicks / impressions END AS ctr,
       reach,
       CASE WHEN reach = 0 THEN NULL ELSE impressions / reach END AS frequency
FROM (
  SELECT ad_id,
         count(*) FILTER (WHERE event_type = 'impression') AS impressions,
         count(*) FILTER (WHERE event_type = 'click') AS clicks,
         count(DISTINCT user_id) FILTER (WHERE event_type = 'impression') AS reach
  FROM silver GROUP BY ad_id
)
"""

# Impressions, clicks and CTR per ad and UTC hour.
HOURLY_AD_METRICS_SQL = _WITH_SILVER + """
SELECT hour_start, ad_id, impressions, clicks,
       CASE WHEN impressions = 0 THEN NULL ELSE clicks / impressions END AS ctr
FROM (
  SELECT date_trunc('hour', "timestamp") AS hour_start, ad_id,
         count(*) FILTER (WHERE event_type = 'impression') AS impressions,
         count(*) FILTER (WHERE event_type = 'click') AS clicks
  FROM silver GROUP BY 1, 2
)
"""

# Daily impressions, reach and frequency per ad, for days with impressions.
DAILY_REACH_SQL = _WITH_SILVER + """
SELECT event_date, ad_id, count(*) AS impressions, count(DISTINCT user_id) AS reach,
       CASE WHEN count(DISTINCT user_id) = 0 THEN NULL
            ELSE count(*) / count(DISTINCT user_id) END AS frequency
FROM silver WHERE event_type = 'impression'
GROUP BY event_date, ad_id
"""

# Hourly impressions, exact reach and frequency per ad, for hours with impressions.
HOURLY_REACH_SQL = _WITH_SILVER + """
SELECT date_trunc('hour', "timestamp") AS hour_start, ad_id, count(*) AS impressions,
       count(DISTINCT user_id) AS reach,
       CASE WHEN count(DISTINCT user_id) = 0 THEN NULL
            ELSE count(*) / count(DISTINCT user_id) END AS frequency
FROM silver WHERE event_type = 'impression'
GROUP BY 1, ad_id
"""

# Impressions, clicks, CTR and active days per hour of the day.
HOUR_OF_DAY_CTR_SQL = _WITH_SILVER + """
SELECT CAST(hour("timestamp") AS INTEGER) AS hour_of_day,
       count(*) FILTER (WHERE event_type = 'impression') AS impressions,
       count(*) FILTER (WHERE event_type = 'click') AS clicks,
       CASE WHEN count(*) FILTER (WHERE event_type = 'impression') = 0 THEN NULL
            ELSE count(*) FILTER (WHERE event_type = 'click')
                 / count(*) FILTER (WHERE event_type = 'impression') END AS ctr,
       count(DISTINCT event_date) AS days
FROM silver GROUP BY 1
"""

# Exact daily active users and events.
DAILY_ACTIVE_USERS_SQL = _WITH_SILVER + """
SELECT event_date, count(DISTINCT user_id) AS users, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'impression') AS impressions,
       count(*) FILTER (WHERE event_type = 'click') AS clicks,
       CASE WHEN count(DISTINCT user_id) = 0 THEN NULL
            ELSE count(user_id) / count(DISTINCT user_id) END AS events_per_user
FROM silver GROUP BY event_date
"""

# Ads with clicks and no impression.
CLICKS_WITHOUT_IMPRESSIONS_SQL = _WITH_SILVER + """
SELECT ad_id, count(*) AS clicks, count(DISTINCT user_id) AS users,
       min("timestamp") AS first_click, max("timestamp") AS last_click
FROM silver
WHERE event_type = 'click'
  AND ad_id NOT IN (SELECT ad_id FROM silver WHERE event_type = 'impression')
GROUP BY ad_id
"""

# Number of users per (ad, impressions of that ad by the user).
FREQUENCY_DISTRIBUTION_SQL = _WITH_SILVER + """
SELECT ad_id, k AS impressions_per_user, count(*) AS users
FROM (
  SELECT ad_id, user_id, count(*) AS k
  FROM silver WHERE event_type = 'impression' AND user_id IS NOT NULL
  GROUP BY ad_id, user_id
) GROUP BY ad_id, k
"""

# (date, user, ad) with more than ten impressions that day.
FREQUENCY_CAP_VIOLATIONS_SQL = _WITH_SILVER + """
SELECT event_date, user_id, ad_id, count(*) AS impressions,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM silver WHERE event_type = 'impression' AND user_id IS NOT NULL
GROUP BY event_date, user_id, ad_id
HAVING count(*) > 10
"""

# The ten ads with the most clicks.
TOP_ADS_SQL = _WITH_SILVER + """
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, impressions DESC, ad_id) AS INTEGER) AS rank,
       ad_id, clicks, impressions,
       CASE WHEN impressions = 0 THEN NULL ELSE clicks / impressions END AS ctr
FROM (
  SELECT ad_id,
         count(*) FILTER (WHERE event_type = 'click') AS clicks,
         count(*) FILTER (WHERE event_type = 'impression') AS impressions
  FROM silver GROUP BY ad_id
)
ORDER BY rank LIMIT 10
"""

# The twenty users with the most events.
TOP_USERS_SQL = _WITH_SILVER + """
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS rank,
       user_id, events, clicks, ads, addresses,
       events / (SELECT count(*) FROM silver) AS share
FROM (
  SELECT user_id, count(*) AS events,
         count(*) FILTER (WHERE event_type = 'click') AS clicks,
         count(DISTINCT ad_id) AS ads, count(DISTINCT ip_address) AS addresses
  FROM silver WHERE user_id IS NOT NULL GROUP BY user_id
)
ORDER BY rank LIMIT 20
"""

# Impressions, clicks, CTR and reach per device class.
DEVICE_METRICS_SQL = _WITH_SILVER + """
SELECT device_class, impressions, clicks,
       CASE WHEN impressions = 0 THEN NULL ELSE clicks / impressions END AS ctr, reach
FROM (
  SELECT device_class,
         count(*) FILTER (WHERE event_type = 'impression') AS impressions,
         count(*) FILTER (WHERE event_type = 'click') AS clicks,
         count(DISTINCT user_id) FILTER (WHERE event_type = 'impression') AS reach
  FROM silver GROUP BY device_class
)
"""

# Bronze rows with a non-blank event id, the earliest copy per id.
DEDUP_EVENTS_SQL = f"""
SELECT event_id, user_id, ad_id, event_type, site_url, device_os, ip_address, "timestamp"
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY event_id
      ORDER BY "timestamp" ASC NULLS LAST, user_id ASC NULLS FIRST, ad_id ASC NULLS FIRST,
               event_type ASC NULLS FIRST, site_url ASC NULLS FIRST, device_os ASC NULLS FIRST,
               ip_address ASC NULLS FIRST) AS rn
  FROM ad_log WHERE NOT {blank_sql('event_id')}
) WHERE rn = 1
"""

# Device class of every bronze row.
DEVICE_CLASS_SQL = f"""
SELECT event_id, device_os,
       CASE WHEN {blank_sql('device_os')} THEN 'unknown'
            WHEN {norm_sql('device_os')} = 'pc' THEN 'desktop'
            WHEN {norm_sql('device_os')} IN ('ios', 'android') THEN 'mobile'
            WHEN {norm_sql('device_os')} = 'tablet' THEN 'tablet'
            ELSE 'other' END AS device_class
FROM ad_log
"""

# Requests, failures, response times and bytes per request kind of the send log.
DELIVERY_STATS_SQL = """
SELECT request_type, name, count(*) AS requests, count(exception) AS failures,
       count(exception) / count(*) AS failure_rate,
       min(response_time) AS min_ms, max(response_time) AS max_ms, avg(response_time) AS avg_ms,
       CAST(sum(response_length) AS BIGINT) AS total_length,
       sum(response_length) / count(*) AS avg_length
FROM send_log GROUP BY request_type, name
"""

# The URL rule of the silver layer: scheme://host, optional :port, path, ?query, #fragment.
_URL = r"^([A-Za-z][A-Za-z0-9+.\-]*)://([A-Za-z0-9.\-]+)(:[0-9]+)?(/[^?#]*)?(\?[^#]*)?(#.*)?$"
# Four dot-separated decimal numbers of one to three digits.
_IPV4 = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$"


def trim_sql(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def ipv4_octets_sql(col: str) -> str:
    """SQL list of the four numbers of a valid (trimmed) IPv4 text, else NULL."""
    t = trim_sql(col)
    parts = f"list_transform(string_split({t}, '.'), lambda x: TRY_CAST(x AS INTEGER))"
    return (f"CASE WHEN regexp_matches({t}, '{_IPV4}') AND list_max({parts}) <= 255 "
            f"THEN {parts} END")


def url_parts_sql(source: str) -> str:
    """SQL adding scheme, host, path, query, domain and subdomain to the rows of ``source``."""
    ok = f"(site_url IS NOT NULL AND regexp_matches(site_url, '{_URL}') AND NOT regexp_matches(site_url, '{_WS}'))"
    return f"""
SELECT *,
       CASE WHEN host IS NULL THEN NULL
            WHEN is_ip THEN host
            WHEN n_labels >= 3 AND last2 IN (SELECT suffix FROM domain_suffixes) THEN last3
            ELSE last2 END AS domain
FROM (
  SELECT *, array_to_string(string_split(host, '.')[-2:], '.') AS last2,
         array_to_string(string_split(host, '.')[-3:], '.') AS last3,
         len(string_split(host, '.')) AS n_labels,
         {ipv4_octets_sql('host')} IS NOT NULL AS is_ip
  FROM (
    SELECT *,
           CASE WHEN {ok} THEN lower(regexp_extract(site_url, '{_URL}', 1)) END AS scheme,
           CASE WHEN {ok} THEN lower(regexp_extract(site_url, '{_URL}', 2)) END AS host,
           CASE WHEN {ok} THEN nullif(regexp_extract(site_url, '{_URL}', 4), '') END AS path,
           CASE WHEN {ok} AND regexp_extract(site_url, '{_URL}', 5) <> ''
                THEN substr(regexp_extract(site_url, '{_URL}', 5), 2) END AS query
    FROM ({source})
  )
)
"""


def _with_subdomain(parts: str) -> str:
    return f"""
SELECT *, CASE WHEN length(host) - length(domain) - 1 > 0
               THEN substr(host, 1, length(host) - length(domain) - 1) END AS subdomain
FROM ({parts})
"""


_SILVER_COLUMNS = ("event_id, user_id, ad_id, event_type, site_url, domain, subdomain, device_class, "
                   'ip_address, "timestamp", event_date')

# Silver events with URL parts, in silver column order.
SILVER_SQL = f"SELECT {_SILVER_COLUMNS} FROM ({_with_subdomain(url_parts_sql(SILVER_EVENTS_SQL))})"

_WITH_FULL_SILVER = f"WITH silver AS ({SILVER_SQL})\n"

# Gold counts per date, ad, domain and device class.
GOLD_BUILD_SQL = _WITH_FULL_SILVER + """
SELECT event_date, ad_id, domain, device_class,
       count(*) FILTER (WHERE event_type = 'impression') AS impressions,
       count(*) FILTER (WHERE event_type = 'click') AS clicks
FROM silver GROUP BY event_date, ad_id, domain, device_class
"""

# URL parts of every bronze row.
URL_DOMAIN_SQL = f"""
SELECT event_id, site_url, scheme, host, path, query, domain, subdomain
FROM ({_with_subdomain(url_parts_sql('SELECT * FROM ad_log'))})
"""

# Impressions, clicks, CTR, reach and ads per domain.
DOMAIN_METRICS_SQL = _WITH_FULL_SILVER + """
SELECT domain, impressions, clicks,
       CASE WHEN impressions = 0 THEN NULL ELSE clicks / impressions END AS ctr, reach, ads
FROM (
  SELECT domain,
         count(*) FILTER (WHERE event_type = 'impression') AS impressions,
         count(*) FILTER (WHERE event_type = 'click') AS clicks,
         count(DISTINCT user_id) FILTER (WHERE event_type = 'impression') AS reach,
         count(DISTINCT ad_id) AS ads
  FROM silver GROUP BY domain
)
"""

# The three ads with the most clicks on each domain.
TOP_ADS_PER_DOMAIN_SQL = _WITH_FULL_SILVER + """
SELECT domain, rank, ad_id, clicks, impressions,
       CASE WHEN impressions = 0 THEN NULL ELSE clicks / impressions END AS ctr
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY domain
                                    ORDER BY clicks DESC, impressions DESC, ad_id) AS INTEGER) AS rank
  FROM (
    SELECT domain, ad_id,
           count(*) FILTER (WHERE event_type = 'click') AS clicks,
           count(*) FILTER (WHERE event_type = 'impression') AS impressions
    FROM silver WHERE domain IS NOT NULL GROUP BY domain, ad_id
  )
) WHERE rank <= 3
"""

# Each ad's daily counts next to those of the calendar day before.
AD_DAILY_TREND_SQL = _WITH_SILVER + """
, daily AS (
  SELECT ad_id, event_date,
         count(*) FILTER (WHERE event_type = 'impression') AS impressions,
         count(*) FILTER (WHERE event_type = 'click') AS clicks
  FROM silver GROUP BY ad_id, event_date
)
SELECT d.ad_id, d.event_date, d.impressions, d.clicks,
       coalesce(p.impressions, 0) AS prev_impressions, coalesce(p.clicks, 0) AS prev_clicks,
       d.impressions - coalesce(p.impressions, 0) AS impressions_change,
       d.clicks - coalesce(p.clicks, 0) AS clicks_change
FROM daily d LEFT JOIN daily p
  ON p.ad_id = d.ad_id AND p.event_date = d.event_date - INTERVAL 1 DAY
"""

# Gold summed by (date, domain, device class), (date, domain), date and overall.
AD_BREAKDOWN_SQL = f"WITH gold AS ({GOLD_BUILD_SQL})\n" + """
SELECT CAST(CASE grouping(event_date, domain, device_class)
              WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       event_date, domain, device_class,
       CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
       CASE WHEN sum(impressions) = 0 THEN NULL ELSE sum(clicks) / sum(impressions) END AS ctr
FROM gold
GROUP BY ROLLUP (event_date, domain, device_class)
"""

# The dashboard's per-ad query over gold with the whole date range and all ads.
GOLD_SQL_SQL = f"WITH gold AS ({GOLD_BUILD_SQL})\n" + """
SELECT ad_id, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
       CASE WHEN sum(impressions) = 0 THEN NULL ELSE sum(clicks) / sum(impressions) END AS ctr
FROM gold GROUP BY ad_id
"""
