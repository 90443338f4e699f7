"""Small silver-shaped frames built by the tests, and plain-Python helpers."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SILVER_TYPE = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("ad_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("site_url", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("subdomain", T.StringType()),
        T.StructField("device_class", T.StringType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("event_date", T.DateType()),
    ]
)


def ts(text: str) -> datetime:
    """A UTC time from ``YYYY-MM-DD HH:MM:SS[.ffffff]`` text."""
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)


def silver_frame(spark: SparkSession, events: list[tuple]) -> DataFrame:
    """Silver rows from (event_id, user_id, ad_id, event_type, time text, ip) tuples."""
    rows = []
    for event_id, user, ad, kind, when, ip in events:
        t = ts(when) if when else None
        rows.append(
            (event_id, user, ad, kind, "https://www.example.com/", "example.com", "www",
             "desktop", ip, t, t.date() if t else None)
        )
    return spark.createDataFrame(rows, SILVER_TYPE)


def seconds(later: datetime, earlier: datetime) -> float:
    return (later - earlier).total_seconds()


def as_utc(value):
    """Spark returns naive local datetimes for timestamps; the tests run in UTC."""
    if isinstance(value, datetime) and value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value
