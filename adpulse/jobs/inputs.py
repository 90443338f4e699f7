"""Stored inputs of the jobs and the silver rows most of them start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.plans.layers import silver_build, silver_core
from adpulse.schema import ENVELOPE_SCHEMA
from adpulse.session import read_table, use_utc


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "ad_log")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "ad_messages").select(*ENVELOPE_SCHEMA.names)


def sends(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "send_log")


def suffixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "domain_suffixes")


def ip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ip_ranges")


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows with domain and subdomain (needs the suffix table)."""
    return silver_build(bronze(spark, data_dir), suffixes(spark, data_dir))


def silver_no_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows without URL parts, for jobs that never group by domain."""
    return silver_core(bronze(spark, data_dir))
