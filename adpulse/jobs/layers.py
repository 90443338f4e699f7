"""Batch jobs that build, store and serve the layers, and the message codecs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.avro import decode_avro, encode_avro
from adpulse.functions.decode import decode_messages
from adpulse.functions.encode import encode_json
from adpulse.functions.text import norm_lower
from adpulse.jobs import inputs
from adpulse.operators import audience
from adpulse.operators.drift import schema_drift as drift_report
from adpulse.operators.metrics import top_users
from adpulse.operators.validate import status_column
from adpulse.plans import merge, serving
from adpulse.plans.erasure import erase_users
from adpulse.plans.layers import gold_build as gold_rows
from adpulse.plans.layers import silver_core, write_by_date
from adpulse.plans.quarantine import QUARANTINE_SCHEMA, judge_again, quarantine_rows, replay_quarantine
from adpulse.plans.staged import Table
from adpulse.plans.versions import read_all_versions, refresh_version
from adpulse.schema import EVENT_FIELDS, EVENT_SCHEMA, SILVER_COLUMNS
from adpulse.session import new_run_dir
from adpulse.sources.files import names_in
from adpulse.sources.topic import read_topic_files_back, write_topic_files
from adpulse.streaming.ingest import VALIDATED_COLUMNS, validated_rows


def build_silver(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write silver from bronze to ``path`` (by event_date) and return it."""
    merge.write_silver(merge.stored_silver_rows(inputs.bronze(spark, data_dir), inputs.suffixes(spark, data_dir)), path)
    return merge.read_stored_silver(spark, path).select(*SILVER_COLUMNS)


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver table, written below a new run folder and read back."""
    return build_silver(spark, data_dir, new_run_dir(spark, "silver") + "/silver")


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold table, built from silver, written by event_date and read back."""
    run = new_run_dir(spark, "gold")
    silver = build_silver(spark, data_dir, f"{run}/silver")
    merge.write_gold(gold_rows(silver), f"{run}/gold")
    return merge.read_gold(spark, f"{run}/gold")


def gold_versions(spark: SparkSession, data_dir: str, root: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Gold per date in every version, after one refresh for each day on which messages arrived.

    Called again with the same ``root``, it publishes only days that are not there yet.
    """
    root = root or new_run_dir(spark, "versions")
    received = inputs.messages(spark, data_dir).withColumnRenamed("timestamp", "ingest_ts")
    decoded = decode_messages(received, keep=["ingest_ts"]).withColumn("arrived", F.to_date("ingest_ts"))
    valid = f"{new_run_dir(spark, 'arrivals')}/valid"
    decoded.filter(status_column() == "valid").select("arrived", *EVENT_FIELDS).write.partitionBy("arrived").parquet(valid)
    events = spark.read.schema(EVENT_SCHEMA).parquet(valid)
    days = received.select(F.to_date("ingest_ts").alias("day")).distinct().toArrow()["day"].to_pylist()
    suffixes = inputs.suffixes(spark, data_dir)
    for day in sorted(days):
        arrived = F.col("arrived") == F.lit(day)
        refresh_version(spark, root, day.isoformat(), events.filter(arrived), suffixes, fmt)
    sums = [F.sum(c).cast("long").alias(c) for c in ("impressions", "clicks")]
    return read_all_versions(spark, root, "gold", fmt).groupBy(F.to_date("name").alias("as_of"), "event_date").agg(*sums)


def audience_overlap(spark: SparkSession, data_dir: str, ads: int = 50) -> DataFrame:
    """Users shared by the leading ads, from a gold table that keeps audiences."""
    gold = new_run_dir(spark, "audience") + "/gold"
    write_by_date(audience.audience_gold(inputs.silver(spark, data_dir)), gold)
    return audience.audience_overlap(spark.read.parquet(gold), ads)


def user_erasure(spark: SparkSession, data_dir: str, user_ids: list[str] | None = None, root: str | None = None) -> DataFrame:
    """Gold after erasing users, by default the most active ones, from all three layers.

    The layers are built below ``root`` first, unless they are already there.
    """
    root = root or new_run_dir(spark, "erasure")
    log, suffixes = inputs.bronze(spark, data_dir), inputs.suffixes(spark, data_dir)
    bronze = Table("bronze", f"{root}/bronze", "event_date", T.StructType([*EVENT_SCHEMA.fields, T.StructField("event_date", T.DateType())]))
    silver = silver_core(log)
    if not names_in(spark, f"{root}/gold"):
        log.select(*EVENT_FIELDS, F.to_date("timestamp").alias("event_date")).write.mode("overwrite").partitionBy("event_date").parquet(bronze.path)
        merge.write_silver(merge.stored_silver_rows(bronze.read(spark), suffixes), f"{root}/silver")
        silver = merge.read_stored_silver(spark, f"{root}/silver")
        merge.write_gold(gold_rows(silver), f"{root}/gold")
    if user_ids is None:
        # A short list, fixed before the layers that it may come from change.
        user_ids = [r.user_id for r in top_users(silver).select("user_id").collect()]
    users = spark.createDataFrame([(u,) for u in user_ids], "user_id string")
    erase_users(spark, users, bronze, f"{root}/silver", f"{root}/gold", suffixes, f"{root}/stage")
    return merge.read_gold(spark, f"{root}/gold")


def quarantine_replay(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every quarantined message with its old and new status, after the recovered ones moved to silver.

    Silver, gold and quarantine are built from the topic below ``root`` first.
    """
    root = root or new_run_dir(spark, "replay")
    suffixes = inputs.suffixes(spark, data_dir)
    received = inputs.messages(spark, data_dir).withColumnRenamed("timestamp", "ingest_ts")
    decoded = decode_messages(received, keep=["partition", "offset", "ingest_ts", "value"]).withColumn("status", status_column()).persist()
    quarantine = Table("quarantine", f"{root}/quarantine", "arrived", QUARANTINE_SCHEMA)
    quarantine_rows(decoded).write.partitionBy("arrived").parquet(quarantine.path)
    merge.write_silver(merge.stored_silver_rows(decoded.filter("status = 'valid'").select(*EVENT_FIELDS), suffixes), f"{root}/silver")
    merge.write_gold(gold_rows(merge.read_stored_silver(spark, f"{root}/silver")), f"{root}/gold")
    decoded.unpersist()
    report = f"{root}/report"
    judged = judge_again(quarantine.read(spark)).withColumnRenamed("reason", "old_status")
    kind = F.when(F.col("new_status") == "valid", norm_lower(F.col("event_type"))).otherwise(F.col("event_type")).alias("event_type")
    judged.select("partition", "offset", "old_status", "new_status", "event_id", "ad_id", kind, "timestamp").write.parquet(report)
    replay_quarantine(spark, quarantine, f"{root}/silver", f"{root}/gold", suffixes, f"{root}/stage")
    return spark.read.parquet(report)


def gold_sql(spark: SparkSession, data_dir: str, date_from=None, date_to=None, ad_id=None) -> DataFrame:
    """Register silver and gold as SQL views and answer the per-ad range query."""
    silver = inputs.silver(spark, data_dir)
    serving.register_views(silver, gold_rows(silver))
    return serving.ad_range_report(spark, date_from, date_to, ad_id)


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with its status; valid rows and rejects are also stored.

    One pass writes both tables, ``table=valid`` and ``table=quarantine``. Only rejects
    keep their raw value.
    """
    run = new_run_dir(spark, "validated")
    rejected = F.col("status") != "valid"
    judged = validated_rows(inputs.messages(spark, data_dir)).select(
        *VALIDATED_COLUMNS,
        F.when(rejected, F.col("ingest_ts")).alias("ingest_ts"),
        F.when(rejected, F.col("value")).alias("value"),
        F.when(rejected, "quarantine").otherwise("valid").alias("table"),
    )
    judged.write.partitionBy("table").parquet(run)
    return spark.read.schema(judged.schema).parquet(run).select(*VALIDATED_COLUMNS)


def event_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every bronze row as a keyed JSON message; returns the messages read back."""
    path = new_run_dir(spark, "topic") + "/messages"
    write_topic_files(encode_json(inputs.bronze(spark, data_dir)), path)
    return read_topic_files_back(spark, path)


def avro_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze row as Avro bytes and decoded back from them."""
    return decode_avro(encode_avro(inputs.bronze(spark, data_dir)))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level payload fields senders use, against the event schema."""
    return drift_report(inputs.messages(spark, data_dir))

