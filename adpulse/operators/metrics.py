"""Delivery metrics over silver events: counts, CTR, reach and frequency.

Every function takes silver rows (``event_type`` already ``impression`` or
``click``) and groups with a partial and final hash aggregate, so each key
crosses the shuffle once per map task. Ratios use ``try_divide``, which is
NULL on a zero denominator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def is_impression() -> Column:
    return F.col("event_type") == "impression"


def is_click() -> Column:
    return F.col("event_type") == "click"


def impressions() -> Column:
    return F.count_if(is_impression()).alias("impressions")


def clicks() -> Column:
    return F.count_if(is_click()).alias("clicks")


def ctr(clicks_col: str = "clicks", imps_col: str = "impressions") -> Column:
    """clicks / impressions as double, NULL when there are no impressions."""
    return F.try_divide(F.col(clicks_col).cast("double"), F.col(imps_col).cast("double"))


def reach() -> Column:
    """Distinct non-NULL users among impressions."""
    return F.count_distinct(F.when(is_impression(), F.col("user_id"))).alias("reach")


def ad_counts(silver: DataFrame) -> DataFrame:
    return silver.groupBy("ad_id").agg(impressions(), clicks())


def ad_metrics(silver: DataFrame) -> DataFrame:
    agg = silver.groupBy("ad_id").agg(impressions(), clicks(), reach())
    return agg.select(
        "ad_id",
        "impressions",
        "clicks",
        ctr().alias("ctr"),
        "reach",
        F.try_divide(F.col("impressions").cast("double"), F.col("reach").cast("double")).alias("frequency"),
    )


def hourly_ad_metrics(silver: DataFrame) -> DataFrame:
    agg = silver.groupBy(F.date_trunc("hour", "timestamp").alias("hour_start"), "ad_id").agg(
        impressions(), clicks()
    )
    return agg.select("hour_start", "ad_id", "impressions", "clicks", ctr().alias("ctr"))


def daily_reach(silver: DataFrame) -> DataFrame:
    agg = (
        silver.filter(is_impression())
        .groupBy("event_date", "ad_id")
        .agg(F.count("*").alias("impressions"), F.count_distinct("user_id").alias("reach"))
    )
    return agg.select(
        "event_date",
        "ad_id",
        "impressions",
        "reach",
        F.try_divide(F.col("impressions").cast("double"), F.col("reach").cast("double")).alias("frequency"),
    )


def hourly_reach(silver: DataFrame) -> DataFrame:
    """Per ad and UTC hour with impressions: impressions, exact distinct users, frequency.

    The exact counterpart of the streaming hourly reach estimate.
    """
    agg = (
        silver.filter(is_impression())
        .groupBy(F.date_trunc("hour", "timestamp").alias("hour_start"), "ad_id")
        .agg(F.count("*").alias("impressions"), F.count_distinct("user_id").alias("reach"))
    )
    return agg.select(
        "hour_start",
        "ad_id",
        "impressions",
        "reach",
        F.try_divide(F.col("impressions").cast("double"), F.col("reach").cast("double")).alias("frequency"),
    )


def domain_metrics(silver: DataFrame) -> DataFrame:
    agg = silver.groupBy("domain").agg(
        impressions(), clicks(), reach(), F.count_distinct("ad_id").alias("ads")
    )
    return agg.select("domain", "impressions", "clicks", ctr().alias("ctr"), "reach", "ads")


def device_metrics(silver: DataFrame) -> DataFrame:
    agg = silver.groupBy("device_class").agg(impressions(), clicks(), reach())
    return agg.select("device_class", "impressions", "clicks", ctr().alias("ctr"), "reach")


def hour_of_day_ctr(silver: DataFrame) -> DataFrame:
    agg = silver.groupBy(F.hour("timestamp").alias("hour_of_day")).agg(
        impressions(), clicks(), F.count_distinct("event_date").alias("days")
    )
    return agg.select("hour_of_day", "impressions", "clicks", ctr().alias("ctr"), "days")


def ad_daily_trend(silver: DataFrame) -> DataFrame:
    """Each ad's daily counts next to the calendar day before (0 when absent).

    The previous day comes from a self-join on (ad_id, event_date + 1), so a
    missing day is 0 rather than the last day that had events.
    """
    daily = silver.groupBy("ad_id", "event_date").agg(impressions(), clicks())
    prev = daily.select(
        "ad_id",
        F.date_add("event_date", 1).alias("event_date"),
        F.col("impressions").alias("prev_impressions"),
        F.col("clicks").alias("prev_clicks"),
    )
    joined = daily.join(prev, ["ad_id", "event_date"], "left").fillna(
        0, subset=["prev_impressions", "prev_clicks"]
    )
    return joined.select(
        "ad_id",
        "event_date",
        "impressions",
        "clicks",
        "prev_impressions",
        "prev_clicks",
        (F.col("impressions") - F.col("prev_impressions")).alias("impressions_change"),
        (F.col("clicks") - F.col("prev_clicks")).alias("clicks_change"),
    )


def daily_active_users(silver: DataFrame) -> DataFrame:
    agg = silver.groupBy("event_date").agg(
        F.count_distinct("user_id").alias("users"),
        F.count("*").alias("events"),
        impressions(),
        clicks(),
        F.count("user_id").alias("_user_events"),
    )
    return agg.select(
        "event_date",
        "users",
        "events",
        "impressions",
        "clicks",
        F.try_divide(F.col("_user_events").cast("double"), F.col("users").cast("double")).alias(
            "events_per_user"
        ),
    )


def clicks_without_impressions(silver: DataFrame) -> DataFrame:
    agg = silver.groupBy("ad_id").agg(
        impressions(),
        clicks(),
        F.count_distinct(F.when(is_click(), F.col("user_id"))).alias("users"),
        F.min(F.when(is_click(), F.col("timestamp"))).alias("first_click"),
        F.max(F.when(is_click(), F.col("timestamp"))).alias("last_click"),
    )
    return agg.filter((F.col("impressions") == 0) & (F.col("clicks") > 0)).select(
        "ad_id", "clicks", "users", "first_click", "last_click"
    )


def frequency_distribution(silver: DataFrame) -> DataFrame:
    """Users per (ad, k): how many users saw the ad exactly k times."""
    per_user = (
        silver.filter(is_impression() & F.col("user_id").isNotNull())
        .groupBy("ad_id", "user_id")
        .agg(F.count("*").alias("impressions_per_user"))
    )
    return per_user.groupBy("ad_id", "impressions_per_user").agg(F.count("*").alias("users"))


def frequency_cap_violations(silver: DataFrame, cap: int = 10) -> DataFrame:
    agg = (
        silver.filter(is_impression() & F.col("user_id").isNotNull())
        .groupBy("event_date", "user_id", "ad_id")
        .agg(
            F.count("*").alias("impressions"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
    )
    return agg.filter(F.col("impressions") > cap)


def top_ads(silver: DataFrame, k: int = 10) -> DataFrame:
    """The k ads with most clicks; ties to more impressions, then smaller ad_id.

    Spark plans ``orderBy(...).limit(k)`` as a TakeOrderedAndProject: each
    task keeps its own top k and only those rows reach the final merge.
    """
    per_ad = ad_counts(silver)
    top = per_ad.orderBy(F.desc("clicks"), F.desc("impressions"), F.asc("ad_id")).limit(k)
    w = Window.orderBy(F.desc("clicks"), F.desc("impressions"), F.asc("ad_id"))
    return top.select(
        F.row_number().over(w).alias("rank"), "ad_id", "clicks", "impressions", ctr().alias("ctr")
    )


def top_ads_per_domain(silver: DataFrame, k: int = 3) -> DataFrame:
    """Per domain the k ads with most clicks (ties as in ``top_ads``).

    ``row_number() <= k`` per domain is planned with a partial
    WindowGroupLimit before the shuffle, so a busy domain sends at most k
    rows per task instead of all of its ads.
    """
    per = (
        silver.filter(F.col("domain").isNotNull())
        .groupBy("domain", "ad_id")
        .agg(impressions(), clicks())
    )
    w = Window.partitionBy("domain").orderBy(F.desc("clicks"), F.desc("impressions"), F.asc("ad_id"))
    ranked = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("domain", "rank", "ad_id", "clicks", "impressions", ctr().alias("ctr"))


def top_users(silver: DataFrame, k: int = 20) -> DataFrame:
    total = silver.select(F.count("*")).scalar()
    per = (
        silver.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("events"),
            clicks(),
            F.count_distinct("ad_id").alias("ads"),
            F.count_distinct("ip_address").alias("addresses"),
        )
    )
    top = per.orderBy(F.desc("events"), F.asc("user_id")).limit(k)
    w = Window.orderBy(F.desc("events"), F.asc("user_id"))
    return top.select(
        F.row_number().over(w).alias("rank"),
        "user_id",
        "events",
        "clicks",
        "ads",
        "addresses",
        (F.col("events") / total).alias("share"),
    )


def ad_breakdown(gold: DataFrame) -> DataFrame:
    """Rollup of gold over (event_date, domain, device_class) with levels 0 to 3.

    ``rollup`` expands each gold row into four grouping sets before the
    partial aggregate; ``grouping_id`` tells a subtotal from a NULL domain.
    """
    agg = gold.rollup("event_date", "domain", "device_class").agg(
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    )
    return agg.select(
        level.cast("int").alias("level"),
        "event_date",
        "domain",
        "device_class",
        "impressions",
        "clicks",
        ctr().alias("ctr"),
    )
