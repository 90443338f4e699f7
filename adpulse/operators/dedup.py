"""Removal of repeated events, keeping one row per event id.

The kept row is the earliest by event time (NULL times last), ties broken
by the other fields in schema order, ascending by code point, NULL first.
``row_number() = 1`` over ``event_id`` lets Spark insert a partial
WindowGroupLimit before the shuffle, so repeated ids collapse map-side and
a hot id never lands in one task whole.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.text import is_blank

TIE_BREAK = ["user_id", "ad_id", "event_type", "site_url", "device_os", "ip_address"]


def earliest_per_event(df: DataFrame, tie_break: list[str] | None = None) -> DataFrame:
    """Keep the first row per ``event_id`` in the event order described above."""
    tie_break = TIE_BREAK if tie_break is None else tie_break
    order = [F.col("timestamp").asc_nulls_last()] + [F.col(c).asc_nulls_first() for c in tie_break]
    w = Window.partitionBy("event_id").orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def dedup_events(bronze: DataFrame) -> DataFrame:
    """Bronze rows with a non-blank event id, one per id, rows unchanged."""
    return earliest_per_event(bronze.filter(~is_blank(F.col("event_id"))))
