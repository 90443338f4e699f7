"""Queries against their plain-SQL statements, on stored and odd tables."""

from __future__ import annotations

import os

import pytest

from adpulse.jobs import batch, layers, streams
from adpulse.operators import audience_sql, behaviour_sql, location_sql, quality_sql, traffic_sql
from adpulse.operators import metrics_sql as sql
from tests.compare import assert_same_rows, duckdb_result

CASES = {
    "ad_counts": (batch.ad_counts, sql.AD_COUNTS_SQL, ["ad_log"]),
    "ad_metrics": (batch.ad_metrics, sql.AD_METRICS_SQL, ["ad_log"]),
    "hourly_ad_metrics": (batch.hourly_ad_metrics, sql.HOURLY_AD_METRICS_SQL, ["ad_log"]),
    "daily_reach": (batch.daily_reach, sql.DAILY_REACH_SQL, ["ad_log"]),
    "hourly_reach": (batch.hourly_reach, sql.HOURLY_REACH_SQL, ["ad_log"]),
    "hour_of_day_ctr": (batch.hour_of_day_ctr, sql.HOUR_OF_DAY_CTR_SQL, ["ad_log"]),
    "daily_active_users": (batch.daily_active_users, sql.DAILY_ACTIVE_USERS_SQL, ["ad_log"]),
    "clicks_without_impressions": (
        batch.clicks_without_impressions, sql.CLICKS_WITHOUT_IMPRESSIONS_SQL, ["ad_log"]),
    "frequency_distribution": (batch.frequency_distribution, sql.FREQUENCY_DISTRIBUTION_SQL, ["ad_log"]),
    "frequency_cap_violations": (
        batch.frequency_cap_violations, sql.FREQUENCY_CAP_VIOLATIONS_SQL, ["ad_log"]),
    "top_ads": (batch.top_ads, sql.TOP_ADS_SQL, ["ad_log"]),
    "top_users": (batch.top_users, sql.TOP_USERS_SQL, ["ad_log"]),
    "device_metrics": (batch.device_metrics, sql.DEVICE_METRICS_SQL, ["ad_log"]),
    "dedup_events": (batch.dedup_events, sql.DEDUP_EVENTS_SQL, ["ad_log"]),
    "device_class": (batch.device_class, sql.DEVICE_CLASS_SQL, ["ad_log"]),
    "delivery_stats": (batch.delivery_stats, sql.DELIVERY_STATS_SQL, ["send_log"]),
    "silver_build": (layers.silver_build, sql.SILVER_SQL, ["ad_log", "domain_suffixes"]),
    "gold_build": (layers.gold_build, sql.GOLD_BUILD_SQL, ["ad_log", "domain_suffixes"]),
    "url_domain": (batch.url_domain, sql.URL_DOMAIN_SQL, ["ad_log", "domain_suffixes"]),
    "domain_metrics": (batch.domain_metrics, sql.DOMAIN_METRICS_SQL, ["ad_log", "domain_suffixes"]),
    "top_ads_per_domain": (
        batch.top_ads_per_domain, sql.TOP_ADS_PER_DOMAIN_SQL, ["ad_log", "domain_suffixes"]),
    "ad_daily_trend": (batch.ad_daily_trend, sql.AD_DAILY_TREND_SQL, ["ad_log"]),
    "ad_breakdown": (batch.ad_breakdown, sql.AD_BREAKDOWN_SQL, ["ad_log", "domain_suffixes"]),
    "user_sessions": (batch.user_sessions, behaviour_sql.USER_SESSIONS_SQL, ["ad_log"]),
    "double_clicks": (batch.double_clicks, behaviour_sql.DOUBLE_CLICKS_SQL, ["ad_log"]),
    "click_attribution": (batch.click_attribution, behaviour_sql.CLICK_ATTRIBUTION_SQL, ["ad_log"]),
    "ip_location": (batch.ip_location, location_sql.IP_LOCATION_SQL, ["ad_log", "ip_ranges"]),
    "location_metrics": (batch.location_metrics, location_sql.LOCATION_METRICS_SQL, ["ad_log", "ip_ranges"]),
    "subnet_activity": (batch.subnet_activity, location_sql.SUBNET_ACTIVITY_SQL, ["ad_log"]),
    "bot_ips": (batch.bot_ips, location_sql.BOT_IPS_SQL, ["ad_log"]),
    "bot_filtered_metrics": (batch.bot_filtered_metrics, location_sql.BOT_FILTERED_METRICS_SQL, ["ad_log"]),
    "duplicate_report": (batch.duplicate_report, quality_sql.DUPLICATE_REPORT_SQL, ["ad_log"]),
    "offset_audit": (batch.offset_audit, quality_sql.OFFSET_AUDIT_SQL, ["ad_messages"]),
    "key_skew": (batch.key_skew, quality_sql.KEY_SKEW_SQL, ["ad_messages"]),
    "traffic_profile": (batch.traffic_profile, traffic_sql.TRAFFIC_PROFILE_SQL, ["ad_messages"]),
    "anomaly_alerts": (batch.anomaly_alerts, traffic_sql.ANOMALY_ALERTS_SQL, ["ad_log"]),
    "stream_traffic": (streams.stream_traffic, traffic_sql.STREAM_TRAFFIC_SQL, ["ad_messages"]),
    "audience_overlap": (layers.audience_overlap, audience_sql.AUDIENCE_OVERLAP_SQL, ["ad_log", "domain_suffixes"]),
    "user_retention": (batch.user_retention, audience_sql.USER_RETENTION_SQL, ["ad_log"]),
    "user_erasure": (layers.user_erasure, audience_sql.USER_ERASURE_SQL, ["ad_log", "domain_suffixes"]),
    "gold_sql": (layers.gold_sql, sql.GOLD_SQL_SQL, ["ad_log", "domain_suffixes"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    query, statement, tables = CASES[name]
    assert_same_rows(query(spark, data_dir), duckdb_result(data_dir, statement, tables))
