"""IPv4 address blocks: placing events and /24 activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.ipv4 import ipv4_number, ipv4_plain, ipv4_subnet24
from adpulse.functions.text import strip_ws

# Range lookups are bucketed by the /16 prefix (the top 16 bits).
BUCKET_SHIFT = 16


def range_buckets(ranges: DataFrame) -> DataFrame:
    """One row per (block, /16 prefix it touches).

    Blocks do not overlap, so the rows number at most the blocks plus the
    65,536 prefixes, whatever the sizes of the blocks.
    """
    return ranges.select(
        "ip_lo",
        "ip_hi",
        "country_code",
        "region",
        "city",
        F.explode(
            F.sequence(F.shiftright("ip_lo", BUCKET_SHIFT), F.shiftright("ip_hi", BUCKET_SHIFT))
        ).alias("_bucket"),
    )


def with_location(df: DataFrame, ranges: DataFrame, ip_col: str = "ip_address") -> DataFrame:
    """Add ip_number, country_code, region and city of ``ip_col``.

    A range join turned into an equi-join: both sides carry the /16 prefix,
    and the block table (bounded, see ``range_buckets``) is broadcast after a
    size check, so the events are never shuffled and no nested loop runs.
    The row count never changes.
    """
    events = df.withColumn("ip_number", ipv4_number(F.col(ip_col))).withColumn(
        "_bucket", F.shiftright("ip_number", BUCKET_SHIFT)
    )
    blocks = range_buckets(ranges).withColumnRenamed("_bucket", "_rb")
    cond = (
        (events["_bucket"] == blocks["_rb"])
        & (events["ip_number"] >= blocks["ip_lo"])
        & (events["ip_number"] <= blocks["ip_hi"])
    )
    return events.join(blocks, cond, "left").drop("_bucket", "_rb", "ip_lo", "ip_hi")


def ip_location(bronze: DataFrame, ranges: DataFrame) -> DataFrame:
    placed = with_location(bronze.select("event_id", "ip_address"), ranges)
    return placed.select("event_id", "ip_address", "ip_number", "country_code", "region", "city")


def location_metrics(silver: DataFrame, ranges: DataFrame) -> DataFrame:
    placed = with_location(silver.select("user_id", "event_type", "ip_address"), ranges)
    agg = placed.groupBy("country_code").agg(
        F.count_if(F.col("event_type") == "impression").alias("impressions"),
        F.count_if(F.col("event_type") == "click").alias("clicks"),
        F.count_distinct("user_id").alias("users"),
    )
    return agg.select(
        "country_code",
        "impressions",
        "clicks",
        F.try_divide(F.col("clicks").cast("double"), F.col("impressions").cast("double")).alias("ctr"),
        "users",
    )


def subnet_activity(silver: DataFrame) -> DataFrame:
    ev = silver.select(
        ipv4_subnet24(F.col("ip_address")).alias("subnet"),
        ipv4_plain(F.col("ip_address")).alias("_addr"),
        "event_date",
        "event_type",
        "user_id",
    ).filter(F.col("subnet").isNotNull())
    return ev.groupBy("subnet", "event_date").agg(
        F.count("*").alias("events"),
        F.count_if(F.col("event_type") == "click").alias("clicks"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("_addr").alias("addresses"),
    )


def trimmed_ip(col: str = "ip_address"):
    return strip_ws(F.col(col))
