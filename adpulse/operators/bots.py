"""Bot heuristics: addresses with many users or mostly clicks, and metrics without them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.text import strip_ws

MANY_USERS = 3
CLICK_HEAVY_CLICKS = 3


def _with_ip(silver: DataFrame) -> DataFrame:
    return silver.withColumn("_ip", strip_ws(F.col("ip_address")))


def bot_ips(
    silver: DataFrame, many_users: int = MANY_USERS, min_clicks: int = CLICK_HEAVY_CLICKS
) -> DataFrame:
    """(address, date) pairs with ``many_users`` or more users, or click-heavy.

    Click-heavy: at least ``min_clicks`` clicks making up half the events or
    more. The grouping aggregates partially before the shuffle, so a shared
    address used by a third of the traffic costs one row per task.
    """
    ev = _with_ip(silver).filter(F.col("_ip") != "")
    agg = ev.groupBy(F.col("_ip").alias("ip_address"), "event_date").agg(
        F.count("*").alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(F.col("event_type") == "click").alias("clicks"),
    )
    flagged = agg.select(
        "*",
        (F.col("users") >= many_users).alias("many_users"),
        ((F.col("clicks") >= min_clicks) & (F.col("clicks") * 2 >= F.col("events"))).alias("click_heavy"),
    )
    return flagged.filter(F.col("many_users") | F.col("click_heavy"))


def bot_filtered_metrics(silver: DataFrame, flagged: DataFrame) -> DataFrame:
    """Per-ad counts with and without events from flagged (address, date) pairs.

    Events are first summed per (ad, address, date) so that the join with
    the flags sees at most one row per ad for a busy address, not its events.
    """
    per = _with_ip(silver).groupBy("ad_id", "_ip", "event_date").agg(
        F.count_if(F.col("event_type") == "impression").alias("i"),
        F.count_if(F.col("event_type") == "click").alias("c"),
    )
    flags = flagged.select(F.col("ip_address").alias("_ip"), "event_date", F.lit(True).alias("_bot"))
    joined = per.join(flags, ["_ip", "event_date"], "left")
    clean = F.col("_bot").isNull()
    agg = joined.groupBy("ad_id").agg(
        F.sum("i").alias("impressions"),
        F.sum("c").alias("clicks"),
        F.sum(F.when(clean, F.col("i")).otherwise(0)).alias("clean_impressions"),
        F.sum(F.when(clean, F.col("c")).otherwise(0)).alias("clean_clicks"),
        F.sum(F.when(~clean, F.col("i") + F.col("c")).otherwise(0)).alias("_suspect"),
    )
    return agg.select(
        F.col("ad_id"),
        F.col("impressions").cast("bigint"),
        F.col("clicks").cast("bigint"),
        F.col("clean_impressions").cast("bigint"),
        F.col("clean_clicks").cast("bigint"),
        F.try_divide(F.col("clean_clicks").cast("double"), F.col("clean_impressions").cast("double")).alias(
            "clean_ctr"
        ),
        (F.col("_suspect") / (F.col("impressions") + F.col("clicks"))).alias("suspect_share"),
    )
