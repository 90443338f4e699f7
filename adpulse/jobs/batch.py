"""Batch jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.device import device_class as classify_device
from adpulse.functions.url import with_url_parts
from adpulse.jobs import inputs
from adpulse.operators import approx, audience, behaviour, bots, location, metrics, quality, sendlog, traffic
from adpulse.operators.dedup import dedup_events as drop_repeats
from adpulse.plans.layers import gold_build as build_gold


def ad_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions and clicks of every ad."""
    return metrics.ad_counts(inputs.silver_no_url(spark, data_dir))


def ad_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks, CTR, reach and frequency of every ad."""
    return metrics.ad_metrics(inputs.silver_no_url(spark, data_dir))


def hourly_ad_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ad and UTC hour: impressions, clicks, CTR."""
    return metrics.hourly_ad_metrics(inputs.silver_no_url(spark, data_dir))


def daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ad and UTC date: impressions, distinct users, frequency."""
    return metrics.daily_reach(inputs.silver_no_url(spark, data_dir))


def hourly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ad and UTC hour: impressions, exact distinct users, frequency."""
    return metrics.hourly_reach(inputs.silver_no_url(spark, data_dir))


def domain_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site domain: impressions, clicks, CTR, reach and ads."""
    return metrics.domain_metrics(inputs.silver(spark, data_dir))


def device_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device class: impressions, clicks, CTR and reach."""
    return metrics.device_metrics(inputs.silver_no_url(spark, data_dir))


def hour_of_day_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily cycle: counts and CTR per UTC hour of day."""
    return metrics.hour_of_day_ctr(inputs.silver_no_url(spark, data_dir))


def ad_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change of each ad's impressions and clicks."""
    return metrics.ad_daily_trend(inputs.silver_no_url(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact daily active users and events."""
    return metrics.daily_active_users(inputs.silver_no_url(spark, data_dir))


def clicks_without_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ads with clicks but no impressions."""
    return metrics.clicks_without_impressions(inputs.silver_no_url(spark, data_dir))


def frequency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per ad who saw it exactly k times."""
    return metrics.frequency_distribution(inputs.silver_no_url(spark, data_dir))


def frequency_cap_violations(spark: SparkSession, data_dir: str, cap: int = 10) -> DataFrame:
    """(date, user, ad) with more than ``cap`` impressions."""
    return metrics.frequency_cap_violations(inputs.silver_no_url(spark, data_dir), cap)


def top_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten ads with the most clicks."""
    return metrics.top_ads(inputs.silver_no_url(spark, data_dir))


def top_ads_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three ads with most clicks on each domain."""
    return metrics.top_ads_per_domain(inputs.silver(spark, data_dir))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most active users."""
    return metrics.top_users(inputs.silver_no_url(spark, data_dir))


def gold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows computed from silver, without writing them."""
    return build_gold(inputs.silver(spark, data_dir))


def ad_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rolled up by date, domain and device class with subtotals."""
    return metrics.ad_breakdown(gold_rows(spark, data_dir))


def bot_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """(address, date) pairs flagged as bot-like."""
    return bots.bot_ips(inputs.silver_no_url(spark, data_dir))


def bot_filtered_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-ad counts with and without traffic from flagged addresses."""
    silver = inputs.silver_no_url(spark, data_dir)
    return bots.bot_filtered_metrics(silver, bots.bot_ips(silver))


def subnet_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, clicks, users and addresses per /24 block and date."""
    return location.subnet_activity(inputs.silver_no_url(spark, data_dir))


def ip_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze row placed in its address block."""
    return location.ip_location(inputs.bronze(spark, data_dir), inputs.ip_ranges(spark, data_dir))


def location_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks, CTR and users per country."""
    return location.location_metrics(
        inputs.silver_no_url(spark, data_dir), inputs.ip_ranges(spark, data_dir)
    )


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of each user split by thirty idle minutes."""
    return behaviour.user_sessions(inputs.silver_no_url(spark, data_dir))


def double_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated clicks of a user on an ad within five seconds."""
    return behaviour.double_clicks(inputs.silver_no_url(spark, data_dir))


def click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click with the last impression of the same user and ad within a day."""
    return behaviour.click_attribution(inputs.silver_no_url(spark, data_dir))


def approx_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per ad."""
    return approx.approx_reach(inputs.silver_no_url(spark, data_dir))


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated daily active users."""
    return approx.approx_daily_users(inputs.silver_no_url(spark, data_dir))


def heavy_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with at least a thousandth of all events, in one pass."""
    return approx.heavy_users_approx(inputs.silver_no_url(spark, data_dir))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of each first day who come back on later days."""
    return audience.user_retention(inputs.silver_no_url(spark, data_dir))


def event_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable one-percent sample of silver events."""
    return approx.event_sample(inputs.silver(spark, data_dir))


def anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours whose event count departs from the previous 24 hours."""
    return traffic.anomaly_alerts(inputs.silver_no_url(spark, data_dir))


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly events next to the expected value from the daily cycle."""
    return traffic.traffic_forecast(inputs.silver_no_url(spark, data_dir))


def traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average and peak arrival rate of the topic per day."""
    return traffic.traffic_profile(inputs.messages(spark, data_dir))


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly delivery delay between event time and arrival."""
    return quality.arrival_lag(inputs.messages(spark, data_dir))


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages far behind or ahead of their arrival."""
    return quality.late_events(inputs.messages(spark, data_dir))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid and rejected messages per arrival date and reason."""
    return quality.reject_summary(inputs.messages(spark, data_dir))


def offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness of the topic read per partition."""
    return quality.offset_audit(inputs.messages(spark, data_dir))


def key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message keys that dominate the topic."""
    return quality.key_skew(inputs.messages(spark, data_dir))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events received more than once and whether the copies agree."""
    return quality.duplicate_report(inputs.bronze(spark, data_dir))


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows, one per event id (earliest copy)."""
    return drop_repeats(inputs.bronze(spark, data_dir))


def delivery_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, failures, times and bytes of the load generator's sends."""
    return sendlog.delivery_stats(inputs.sends(spark, data_dir))


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and tail response times of sends."""
    return sendlog.latency_quantiles(inputs.sends(spark, data_dir))


def device_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The device class of every bronze row."""
    b = inputs.bronze(spark, data_dir)
    return b.select("event_id", "device_os", classify_device(F.col("device_os")).alias("device_class"))


def url_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheme, host, path, query, domain and subdomain of every bronze row's URL."""
    b = inputs.bronze(spark, data_dir).select("event_id", "site_url")
    parts = with_url_parts(b, inputs.suffixes(spark, data_dir))
    return parts.select("event_id", "site_url", "scheme", "host", "path", "query", "domain", "subdomain")


def silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows computed from bronze, without writing them."""
    return inputs.silver(spark, data_dir)


def user_ip_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users grouped into components linked by shared addresses."""
    from adpulse.operators.graph import user_ip_components as components

    return components(inputs.silver_no_url(spark, data_dir))


def ctr_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click probability of held-out impressions from a model fitted on earlier days."""
    from adpulse.operators.models import ctr_model as fit_and_score

    return fit_and_score(inputs.silver(spark, data_dir))


def bot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses clustered by behaviour, with the click-bot cluster marked."""
    from adpulse.operators.models import bot_clusters as cluster

    return cluster(inputs.silver_no_url(spark, data_dir))
