"""Approximate aggregates for large logs: reach, daily users, heavy hitters, samples."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ estimates. Small
# cardinalities are counted almost exactly; 1% keeps large ones well
# inside a 5% tolerance at a cost of about 12 KB of state per group.
DEFAULT_RSD = 0.01


def approx_reach(silver: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Impressions (exact) and estimated distinct users (HyperLogLog++) per ad."""
    agg = (
        silver.filter(F.col("event_type") == "impression")
        .groupBy("ad_id")
        .agg(F.count("*").alias("impressions"), F.approx_count_distinct("user_id", rsd).alias("_r"))
    )
    return agg.select("ad_id", "impressions", F.least("_r", "impressions").alias("reach"))


def approx_daily_users(silver: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    agg = silver.groupBy("event_date").agg(
        F.count("*").alias("events"), F.approx_count_distinct("user_id", rsd).alias("_u")
    )
    return agg.select("event_date", "events", F.least("_u", "events").alias("users"))


def heavy_users_approx(silver: DataFrame, phi: float = 0.001, eps: float = 0.0002) -> DataFrame:
    """Users holding at least ``phi`` of all events, with counts within ``eps * N``.

    One pass with mergeable Misra-Gries summaries: each task keeps at most
    ceil(1/eps) counters, Spark sums the summaries per user (a small
    shuffle), and users whose estimate reaches (phi - eps) * N are reported.
    Summed per-task errors stay below eps * N, which gives the guarantee:
    every user at phi * N or more is reported, none below (phi - eps) * N.
    """
    import math

    def _misra_gries(batches: Iterator[pd.DataFrame], capacity: int) -> Iterator[pd.DataFrame]:
        """Misra-Gries summary of one partition with at most ``capacity`` counters.

        Each Arrow batch is counted with pandas and merged into the running
        summary; when more than ``capacity`` keys remain, the (capacity+1)-th
        largest count is subtracted from all and non-positive keys drop. Every
        count is then an underestimate by at most n/(capacity+1) for the n rows
        seen, and memory stays O(capacity + batch).
        """
        summary = pd.Series(dtype="int64")
        for pdf in batches:
            counts = pdf["user_id"].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        if len(summary):
            yield pd.DataFrame({"user_id": summary.index.astype(str), "events": summary.values})

    users = silver.filter(F.col("user_id").isNotNull()).select("user_id")
    n = users.select(F.count("*")).scalar()
    capacity = int(math.ceil(1.0 / eps))
    summaries = users.mapInPandas(
        lambda it: _misra_gries(it, capacity), schema="user_id string, events bigint"
    )
    merged = summaries.groupBy("user_id").agg(F.sum("events").cast("bigint").alias("events"))
    return merged.filter(F.col("events") >= F.lit(phi - eps) * n)


def event_sample(silver: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Rows whose hash of (event_id, seed) falls below ``fraction``.

    The decision depends only on the event id and the seed, so reruns and
    any partitioning keep the same rows.
    """
    bits = 1 << 53
    u = F.pmod(F.xxhash64(F.col("event_id"), F.lit(seed)), F.lit(bits)) / F.lit(float(bits))
    cols = [c for c in silver.columns if c not in ("domain", "subdomain", "device_class")]
    return silver.filter(u < F.lit(fraction)).select(*cols)
