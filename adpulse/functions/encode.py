"""Encoding of events as keyed JSON messages, the inverse of ``decode``.

The value is one JSON object with the eight fields in schema order; NULL
fields are left out. The event time is ISO 8601 UTC text with ``+00:00``,
six fraction digits, or none when the fraction is zero.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.schema import EVENT_FIELDS, TEXT_FIELDS

# Event time formats: with microseconds, and for a whole second.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ssxxx"


def iso_time(ts: Column) -> Column:
    """ISO 8601 text of a timestamp in the session time zone (UTC in this package)."""
    whole = F.pmod(F.unix_micros(ts), F.lit(1_000_000)) == 0
    return F.when(whole, F.date_format(ts, ISO_SECONDS)).otherwise(F.date_format(ts, ISO_MICROS))


def event_json(events: DataFrame) -> Column:
    """The JSON text of each event row."""
    fields = [F.col(c) for c in TEXT_FIELDS] + [iso_time(F.col("timestamp")).alias("timestamp")]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})


def encode_json(events: DataFrame) -> DataFrame:
    """Events to messages: ``key`` is the user id's UTF-8 bytes, ``value`` the JSON bytes."""
    return events.select(
        F.col("user_id").cast("binary").alias("key"),
        event_json(events).cast("binary").alias("value"),
    )


__all__ = ["EVENT_FIELDS", "encode_json", "event_json", "iso_time"]
