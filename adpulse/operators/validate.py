"""Validation of decoded messages: valid events and rejects with one reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.text import is_blank, norm_lower
from adpulse.schema import EVENT_FIELDS, EVENT_TYPES

# Reasons in the order they are tested; the first match wins.
REJECT_REASONS = ["malformed", "missing_event_id", "missing_ad_id", "bad_timestamp", "bad_event_type"]


def status_column() -> Column:
    """``valid`` or the first matching reject reason of a decoded event row.

    A payload that is not one JSON object decodes to NULL in all eight
    fields, so "all eight NULL" covers NULL, empty and unreadable payloads.
    """
    all_null = F.coalesce(*[F.col(c).cast("string") for c in EVENT_FIELDS]).isNull()
    return (
        F.when(all_null, "malformed")
        .when(is_blank(F.col("event_id")), "missing_event_id")
        .when(is_blank(F.col("ad_id")), "missing_ad_id")
        .when(F.col("timestamp").isNull(), "bad_timestamp")
        .when(~F.coalesce(norm_lower(F.col("event_type")).isin(*EVENT_TYPES), F.lit(False)), "bad_event_type")
        .otherwise("valid")
    )


def with_status(decoded: DataFrame) -> DataFrame:
    """Add ``status``; valid rows get their event type trimmed and lower-cased."""
    judged = decoded.withColumn("status", status_column())
    return judged.withColumn(
        "event_type",
        F.when(F.col("status") == "valid", norm_lower(F.col("event_type"))).otherwise(F.col("event_type")),
    )


def valid_event_filter() -> Column:
    """The silver validity rule on stored bronze rows."""
    return (
        ~is_blank(F.col("event_id"))
        & ~is_blank(F.col("ad_id"))
        & F.col("timestamp").isNotNull()
        & norm_lower(F.col("event_type")).isin(*EVENT_TYPES)
    )
