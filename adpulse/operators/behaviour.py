"""User behaviour over time: sessions, double clicks and click attribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from adpulse.operators.sequence import chunked_lag, time_chunk
from adpulse.session import ensure_checkpoint_dir

SESSION_GAP_SECONDS = 1800
DOUBLE_CLICK_SECONDS = 5
ATTRIBUTION_SECONDS = 86400


def _seconds_between(later: str, earlier: str):
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(1_000_000.0)


def user_sessions(silver: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per user: a new one starts after more than ``gap_seconds`` idle.

    Each hour of a user is cut into parts of a session on its own and summed up per ad, so
    a very active user is spread over many tasks. Only one row for each part is then put
    in order per user, to join the parts that continue across hours.
    """
    ensure_checkpoint_dir(silver.sparkSession)
    part = ["user_id", "_hour", "_part"]

    def opens(before: WindowSpec) -> Column:
        idle = F.unix_micros("session_start") - F.unix_micros(F.lag("session_end").over(before))
        return F.coalesce(idle > gap_seconds * 1_000_000, F.lit(True))

    events = silver.filter(F.col("user_id").isNotNull()).select(
        "user_id", "ad_id", "event_type", F.col("timestamp").alias("session_start"),
        F.col("timestamp").alias("session_end"), time_chunk(F.col("timestamp"), 3600).alias("_hour"),
    )
    in_hour = Window.partitionBy("user_id", "_hour").orderBy("session_start")
    parts = (
        events.withColumn("_opens", opens(in_hour).cast("int"))
        .withColumn("_part", F.sum("_opens").over(in_hour))
        .groupBy(*part, "ad_id")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.count("*").alias("events"),
            F.count_if(F.col("event_type") == "click").alias("clicks"),
        )
        .checkpoint()
    )
    in_order = Window.partitionBy("user_id").orderBy("_hour", "_part")
    starts = (
        parts.groupBy(*part)
        .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"))
        .withColumn("_start", F.when(opens(in_order), F.col("session_start")))
        .select(*part, F.max("_start").over(in_order).alias("session_start"))
    )
    sessions = parts.drop("session_start").join(starts, part).groupBy("user_id", "session_start").agg(
        F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"),
        F.sum("clicks").alias("clicks"),
        F.count_distinct("ad_id").alias("ads"),
    )
    return sessions.select(
        "user_id",
        "session_start",
        "session_end",
        "events",
        "clicks",
        "ads",
        _seconds_between("session_end", "session_start").alias("duration_seconds"),
    )


def double_clicks(silver: DataFrame, within_seconds: int = DOUBLE_CLICK_SECONDS) -> DataFrame:
    """Clicks of a (user, ad) that come at most ``within_seconds`` after the one before."""
    cl = silver.filter((F.col("event_type") == "click") & F.col("user_id").isNotNull()).select(
        "event_id", "user_id", "ad_id", "timestamp"
    )
    chunk = time_chunk(F.col("timestamp"), 3600)
    prev = chunked_lag(
        cl, ["user_id", "ad_id"], ["timestamp", "event_id"], chunk, ["timestamp", "event_id"]
    )
    gap = _seconds_between("timestamp", "prev_timestamp")
    return prev.filter(F.col("prev_timestamp").isNotNull() & (gap <= within_seconds)).select(
        "event_id",
        "user_id",
        "ad_id",
        "timestamp",
        F.col("prev_event_id"),
        gap.alias("gap_seconds"),
    )


def click_attribution(silver: DataFrame, within_seconds: int = ATTRIBUTION_SECONDS) -> DataFrame:
    """Each click with the last impression of the same user and ad before it.

    An as-of join written as sorted passes. Impressions and clicks of a
    (user, ad) are cut into hour slices; inside a slice, rows ordered by time
    (impressions before clicks at equal times) let each click take the last
    impression seen. The latest impression of each earlier slice is carried
    forward through a window over one summary row per slice, so a hot pair
    never lands whole in one task and the look-back is not limited to a day
    boundary. Equal impression times resolve to the smaller event id.
    """
    ev = silver.filter(F.col("user_id").isNotNull() & F.col("event_type").isin("impression", "click"))
    is_imp = F.col("event_type") == "impression"
    rows = ev.select(
        "user_id",
        "ad_id",
        "timestamp",
        F.when(is_imp, 0).otherwise(1).alias("_kind"),
        F.when(is_imp, F.struct(F.col("event_id").alias("id"), F.col("timestamp").alias("ts"))).alias("_imp"),
        F.when(~is_imp, F.col("event_id")).alias("click_event_id"),
        time_chunk(F.col("timestamp"), 3600).alias("_chunk"),
    )
    key = ["user_id", "ad_id"]
    # Within a slice: the last impression at or before each row.
    w = (
        Window.partitionBy(*key, "_chunk")
        .orderBy(F.col("timestamp"), F.col("_kind"), F.col("_imp.id").desc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = rows.withColumn("_local", F.last("_imp", ignorenulls=True).over(w))
    # Across slices: the latest impression of all earlier slices of the pair;
    # the smallest (-time, id) is the latest time, then the smallest id.
    newest = F.when(
        F.col("_kind") == 0,
        F.struct((-F.unix_micros(F.col("_imp.ts"))).alias("neg"), F.col("_imp.id").alias("id"),
                 F.col("_imp.ts").alias("ts")),
    )
    per_slice = rows.groupBy(*key, "_chunk").agg(F.min(newest).alias("_best"))
    wc = Window.partitionBy(*key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_slice.select(*key, "_chunk", F.min("_best").over(wc).alias("_before"))
    clicks = local.filter(F.col("_kind") == 1).join(carried, [*key, "_chunk"], "left")
    last = F.coalesce(
        F.col("_local"),
        F.when(F.col("_before").isNotNull(),
               F.struct(F.col("_before.id").alias("id"), F.col("_before.ts").alias("ts"))),
    )
    joined = clicks.withColumn("_last", last)
    age = (F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("_last.ts"))) / F.lit(1_000_000.0)
    hit = F.col("_last").isNotNull() & (age <= within_seconds)
    return joined.select(
        "click_event_id",
        "user_id",
        "ad_id",
        F.col("timestamp").alias("click_time"),
        F.when(hit, F.col("_last.id")).alias("impression_event_id"),
        F.when(hit, F.col("_last.ts")).alias("impression_time"),
        F.when(hit, age).alias("seconds_to_click"),
    )
