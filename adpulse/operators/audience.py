"""Who an ad reaches: audiences that add up, and users that come back.

Distinct users can't be summed over dates or sites. Gold therefore keeps a theta sketch of
the users behind each of its rows: sketches can be united for any grouping and intersected
between ads. Up to 16,384 users they are exact; beyond that a count is off by about 1 percent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Users that a sketch keeps, as a power of two.
SKETCH_BITS = 14


def audience_gold(silver: DataFrame) -> DataFrame:
    """Gold rows with ``audience``, a sketch of the distinct users who had an impression."""
    shown = F.col("event_type") == "impression"
    # A mark before the id, as sketches pass over empty text.
    user = F.when(shown, F.concat(F.lit("="), F.col("user_id")))
    return silver.groupBy("event_date", "ad_id", "domain", "device_class").agg(
        F.count_if(shown).alias("impressions"),
        F.count_if(F.col("event_type") == "click").alias("clicks"),
        F.theta_sketch_agg(user, F.lit(SKETCH_BITS)).alias("audience"),
    )


def _users(sketch: Column) -> Column:
    return F.theta_sketch_estimate(sketch).cast("long")


def reach(gold: DataFrame, *by: str) -> DataFrame:
    """Impressions and distinct users for any grouping of gold's columns."""
    return gold.groupBy(*by).agg(
        F.sum("impressions").alias("impressions"), _users(F.theta_union_agg("audience", F.lit(SKETCH_BITS))).alias("reach")
    )


def audience_overlap(gold: DataFrame, ads: int = 50) -> DataFrame:
    """Users shared by each two of the ``ads`` with the most impressions, from gold alone.

    Of ads with equally many, the one with the smaller id comes first.
    """
    totals = gold.groupBy("ad_id").agg(F.sum("impressions").alias("impressions")).filter("impressions > 0")
    leading = totals.orderBy(F.desc("impressions"), "ad_id").limit(ads).select("ad_id")
    audiences = gold.join(leading, "ad_id", "left_semi").groupBy("ad_id").agg(F.theta_union_agg("audience", F.lit(SKETCH_BITS)).alias("users"))
    a, b = audiences.toDF("ad_a", "users_a"), audiences.toDF("ad_b", "users_b")
    reach_a, reach_b = _users(F.col("users_a")), _users(F.col("users_b"))
    shared = _users(F.theta_intersection("users_a", "users_b"))
    return a.join(b, F.col("ad_a") < F.col("ad_b")).select(
        "ad_a", "ad_b", reach_a.alias("reach_a"), reach_b.alias("reach_b"), F.least(shared, reach_a, reach_b).alias("shared_users"),
        _users(F.theta_union("users_a", "users_b", F.lit(SKETCH_BITS))).alias("combined_users"),
    )


def user_retention(silver: DataFrame) -> DataFrame:
    """Of the users first seen on a day, how many are active again on each later day.

    Each user is reduced to the set of their active days before anything is counted, so
    the events themselves are grouped only once.
    """
    days = silver.filter("user_id is not null").groupBy("user_id").agg(F.collect_set("event_date").alias("days"))
    active = days.select(F.array_min("days").alias("cohort_date"), F.explode("days").alias("day"))
    counts = active.groupBy("cohort_date", F.date_diff("day", "cohort_date").alias("days_since")).agg(F.count("*").alias("users"))
    cohorts = counts.filter("days_since = 0").select("cohort_date", F.col("users").alias("cohort_users"))
    return counts.join(cohorts, "cohort_date").select(
        "cohort_date", "days_since", "users", "cohort_users", (F.col("users") / F.col("cohort_users")).alias("retention")
    )
