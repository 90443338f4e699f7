"""Silver and gold layers.

Silver: valid bronze rows, one per event id (earliest copy), with event type
normalised, domain, subdomain, device class and UTC event date added.
Gold: impressions and clicks per (event_date, ad_id, domain, device_class).
Both are stored partitioned by ``event_date``; a rerun overwrites only the
dates it writes (dynamic partition overwrite), so it replaces, never adds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.device import device_class
from adpulse.functions.text import norm_lower
from adpulse.functions.url import with_url_parts
from adpulse.operators.dedup import earliest_per_event
from adpulse.operators.validate import valid_event_filter
from adpulse.schema import GOLD_COLUMNS, SILVER_COLUMNS


def silver_core(bronze: DataFrame) -> DataFrame:
    """Valid, deduplicated events with device class and date, without URL parts.

    Jobs that never look at the domain use this and skip URL parsing.
    """
    valid = bronze.filter(valid_event_filter())
    kept = earliest_per_event(valid)
    return kept.select(
        "event_id",
        "user_id",
        "ad_id",
        norm_lower(F.col("event_type")).alias("event_type"),
        "site_url",
        device_class(F.col("device_os")).alias("device_class"),
        "ip_address",
        "timestamp",
        F.to_date("timestamp").alias("event_date"),
    )


def shape_silver(core: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add domain and subdomain to ``silver_core`` rows, in silver column order."""
    return with_url_parts(core, suffixes).select(*SILVER_COLUMNS)


def silver_build(bronze: DataFrame, suffixes: DataFrame) -> DataFrame:
    """The silver rows of a bronze table."""
    return shape_silver(silver_core(bronze), suffixes)


def gold_build(silver: DataFrame) -> DataFrame:
    """Impression and click counts per date, ad, domain and device class."""
    return (
        silver.groupBy("event_date", "ad_id", "domain", "device_class")
        .agg(
            F.count_if(F.col("event_type") == "impression").alias("impressions"),
            F.count_if(F.col("event_type") == "click").alias("clicks"),
        )
        .select(*GOLD_COLUMNS)
    )


def write_by_date(df: DataFrame, path: str) -> None:
    """Write a layer partitioned by ``event_date``, replacing only written dates.

    The rebalance hint clusters rows by date, so a task writes few files, and
    lets adaptive execution split a date with many rows over many tasks; a
    plain repartition by date would send a whole day to one task.
    """
    (
        df.hint("rebalance", "event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(path)
    )
