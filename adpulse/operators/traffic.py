"""Traffic series: arrival rates, hourly anomalies and an hour-of-day forecast.

Series here have one row per time bucket, so their size follows the time
span, not the data volume; windows over a whole series are cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_start(ts: Column, seconds: int) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / seconds) * seconds)


def traffic_profile(messages: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Per UTC day from the first to the last arrival day: messages, average
    and peak rate per second, and the start of the earliest peak bucket."""
    per_bucket = messages.groupBy(bucket_start(F.col("timestamp"), bucket_seconds).alias("b")).agg(
        F.count("*").alias("n")
    )
    per_day = per_bucket.groupBy(F.to_date("b").alias("day")).agg(
        F.sum("n").alias("messages"),
        F.max(F.struct(F.col("n"), (-F.unix_micros("b")).alias("neg"))).alias("_peak"),
    )
    span = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    out = days.join(per_day, "day", "left")
    return out.select(
        "day",
        F.coalesce(F.col("messages"), F.lit(0)).cast("bigint").alias("messages"),
        (F.coalesce(F.col("messages"), F.lit(0)) / F.lit(86400.0)).alias("avg_per_second"),
        (F.coalesce(F.col("_peak.n"), F.lit(0)) / F.lit(float(bucket_seconds))).alias("peak_per_second"),
        F.timestamp_micros(-F.col("_peak.neg")).alias("peak_start"),
    )


def hourly_series(events: DataFrame, ahead: int, ts_col: str = "timestamp") -> DataFrame:
    """Events per UTC hour: hours with events and the ``ahead`` hours after each, up to the last.

    Hours further from any event are left out: they are all 0, and so are the
    hours before them, so a single wrong clock does not fill centuries.
    """
    return with_quiet_hours(hourly_counts(events, ts_col), ahead)


def hourly_counts(events: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    return events.groupBy(F.date_trunc("hour", ts_col).alias("hour_start")).agg(F.count("*").alias("events"))


def with_quiet_hours(counts: DataFrame, ahead: int) -> DataFrame:
    """Add hours without events, as ``hourly_series`` says."""
    last = counts.agg(F.max("hour_start").alias("last"))
    after = F.explode(F.sequence(F.lit(0), F.lit(ahead))).alias("after")
    near = counts.select("hour_start", after).select(
        F.timestamp_seconds(F.unix_seconds("hour_start") + 3600 * F.col("after")).alias("hour_start")
    )
    hours = near.distinct().join(last, F.col("hour_start") <= F.col("last")).select("hour_start")
    return hours.join(counts, "hour_start", "left").select(
        "hour_start", F.coalesce("events", F.lit(0)).cast("bigint").alias("events")
    )


def compare_alarms(live: DataFrame, batch: DataFrame, lookback: int = 24) -> DataFrame:
    """Hours that alert in either of two judged series, with what each has for that hour.

    Outside a series its count is 0 and its mean null.
    """
    sides = []
    for name, hours in (("live", live), ("batch", batch)):
        span = hours.agg(F.min("hour_start").alias(f"{name}_first"), F.max("hour_start").alias(f"{name}_last"))
        sides.append((name, span, hours.select(
            "hour_start", F.col("events").alias(f"{name}_events"), F.col("baseline_mean").alias(f"{name}_mean"), F.col("direction").alias(f"{name}_direction")
        )))
    (_, live_span, live), (_, batch_span, batch) = sides
    both = live.join(batch, "hour_start", "full").filter("live_direction is not null or batch_direction is not null")
    both = both.join(live_span).join(batch_span)
    columns = ["hour_start"]
    for name in ("live", "batch"):
        judged = (F.unix_seconds("hour_start") >= F.unix_seconds(f"{name}_first") + 3600 * lookback) & (F.col("hour_start") <= F.col(f"{name}_last"))
        columns += [
            F.coalesce(f"{name}_events", F.lit(0)).cast("long").alias(f"{name}_events"),
            # Hours far from any event are not listed; their mean is 0.
            F.when(judged, F.coalesce(f"{name}_mean", F.lit(0.0))).alias(f"{name}_mean"), f"{name}_direction",
        ]
    return both.select(*columns)


def judged_hours(series: DataFrame, lookback: int = 24, sigmas: int = 3) -> DataFrame:
    """Each hour of a series with the mean and deviation of the ``lookback`` hours before it.

    ``direction`` is ``high`` or ``low`` for an hour more than ``sigmas`` population deviations
    from that mean, else null. The test (m*x - s1)^2 > sigmas^2 * (m*s2 - s1^2) runs in
    decimal(38,0), so it is exact; a flat history alerts on any change. An hour is judged once
    ``lookback`` hours have passed since the first one; before that, its figures are null.
    """
    first = series.agg(F.min("hour_start").alias("first"))
    hour = F.unix_seconds("hour_start") / 3600
    # Hours left out of the series count 0, so sums over a range of hours stay exact.
    w = Window.orderBy(hour.cast("bigint")).rangeBetween(-lookback, -1)
    dec = "decimal(38,0)"
    x = F.col("events").cast(dec)
    s = series.select(
        "hour_start",
        "events",
        F.coalesce(F.sum(x).over(w), F.lit(0)).cast(dec).alias("s1"),
        F.coalesce(F.sum(x * x).over(w), F.lit(0)).cast(dec).alias("s2"),
    ).join(first)
    known = F.unix_seconds("hour_start") >= F.unix_seconds("first") + 3600 * lookback
    m = F.lit(lookback).cast(dec)
    lhs = (m * x - F.col("s1")) * (m * x - F.col("s1"))
    spread = m * F.col("s2") - F.col("s1") * F.col("s1")
    rhs = F.lit(sigmas * sigmas).cast(dec) * spread
    mean = F.col("s1").cast("double") / lookback
    return s.select(
        "hour_start",
        "events",
        F.when(known, mean).alias("baseline_mean"),
        F.when(known, F.sqrt(spread.cast("double")) / lookback).alias("baseline_std"),
        F.when(known & (lhs > rhs), F.when(F.col("events") > mean, "high").otherwise("low")).alias("direction"),
    )


def anomaly_alerts(events: DataFrame, lookback: int = 24, sigmas: int = 3) -> DataFrame:
    """Hours whose number of events departs from the hours before: see ``judged_hours``."""
    return judged_hours(hourly_series(events, lookback), lookback, sigmas).filter("direction is not null")


def traffic_forecast(events: DataFrame, days: int = 7, sigmas: float = 3.0) -> DataFrame:
    """Expected events of each hour from the same hour of day on earlier days.

    forecast is the mean of the same hour on up to ``days`` previous days;
    lower and upper bound it by ``sigmas`` standard deviations; NULL until
    one earlier day exists. An alarm can compare ``events`` with the band
    instead of a flat baseline.
    """
    series = hourly_series(events, 24 * days).withColumn("hour_of_day", F.hour("hour_start"))
    w = Window.partitionBy("hour_of_day").orderBy("hour_start").rowsBetween(-days, -1)
    s = series.select(
        "hour_start",
        "hour_of_day",
        "events",
        F.count("*").over(w).alias("history_days"),
        F.avg("events").over(w).alias("forecast"),
        F.stddev_pop("events").over(w).alias("_sd"),
    )
    return s.select(
        "hour_start",
        "hour_of_day",
        "events",
        F.col("history_days").cast("int").alias("history_days"),
        F.when(F.col("history_days") > 0, F.col("forecast")).alias("forecast"),
        F.when(F.col("history_days") > 0, F.col("forecast") - sigmas * F.col("_sd")).alias("lower"),
        F.when(F.col("history_days") > 0, F.col("forecast") + sigmas * F.col("_sd")).alias("upper"),
        (F.col("events") - F.col("forecast")).alias("residual"),
    )
