"""Load-test reports over send records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delivery_stats(sends: DataFrame) -> DataFrame:
    """Requests, failures, response times and bytes per (request_type, name)."""
    agg = sends.groupBy("request_type", "name").agg(
        F.count("*").alias("requests"),
        F.count("exception").alias("failures"),
        F.min("response_time").alias("min_ms"),
        F.max("response_time").alias("max_ms"),
        F.avg("response_time").alias("avg_ms"),
        F.sum("response_length").cast("bigint").alias("total_length"),
    )
    return agg.select(
        "request_type",
        "name",
        "requests",
        "failures",
        (F.col("failures") / F.col("requests")).alias("failure_rate"),
        "min_ms",
        "max_ms",
        "avg_ms",
        "total_length",
        (F.col("total_length") / F.col("requests")).alias("avg_length"),
    )


def latency_quantiles(sends: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 95th and 99th percentile response times per request kind.

    ``percentile_approx`` keeps a mergeable quantile summary per group and
    returns values that occur in the data, within 1/accuracy in rank.
    """
    agg = sends.groupBy("request_type", "name").agg(
        F.count("*").alias("requests"),
        F.percentile_approx("response_time", [0.5, 0.95, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "request_type",
        "name",
        "requests",
        F.col("_q")[0].alias("p50_ms"),
        F.col("_q")[1].alias("p95_ms"),
        F.col("_q")[2].alias("p99_ms"),
    )
