"""Data-quality reports over the topic and the bronze table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.decode import decode_messages
from adpulse.functions.text import is_blank
from adpulse.operators.sequence import chunked_lag
from adpulse.operators.validate import with_status
from adpulse.schema import EVENT_FIELDS

LATE_SECONDS = 600
AHEAD_SECONDS = 300

# The fields of the fixed event schema, in schema order.
KNOWN_FIELDS = EVENT_FIELDS


def decoded_with_arrival(messages: DataFrame) -> DataFrame:
    """Decoded events with partition, offset and the arrival time ``ingest_ts``."""
    m = messages.withColumnRenamed("timestamp", "ingest_ts")
    return decode_messages(m, keep=["topic", "partition", "offset", "ingest_ts"])


def judged_messages(messages: DataFrame) -> DataFrame:
    """Every message decoded and given a status (valid or a reject reason)."""
    m = messages.withColumnRenamed("timestamp", "ingest_ts")
    return with_status(decode_messages(m, keep=["partition", "offset", "ingest_ts", "value"]))


def _lag_seconds():
    return (F.unix_micros(F.col("ingest_ts")) - F.unix_micros(F.col("timestamp"))) / F.lit(1_000_000.0)


def arrival_lag(messages: DataFrame) -> DataFrame:
    ev = decoded_with_arrival(messages).withColumn("lag", _lag_seconds())
    agg = ev.groupBy(F.date_trunc("hour", "ingest_ts").alias("arrival_hour")).agg(
        F.count("*").alias("messages"),
        F.count("timestamp").alias("timed"),
        F.count_if(F.col("lag") > LATE_SECONDS).alias("late"),
        F.count_if(F.col("lag") < -AHEAD_SECONDS).alias("ahead"),
        F.avg("lag").alias("mean_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"),
    )
    return agg


def late_events(messages: DataFrame) -> DataFrame:
    ev = decoded_with_arrival(messages).filter(F.col("timestamp").isNotNull())
    ev = ev.withColumn("lag_seconds", _lag_seconds())
    kind = F.when(F.col("lag_seconds") > LATE_SECONDS, "late").when(
        F.col("lag_seconds") < -AHEAD_SECONDS, "ahead"
    )
    return ev.withColumn("kind", kind).filter(F.col("kind").isNotNull()).select(
        "partition",
        "offset",
        "event_id",
        F.col("timestamp").alias("event_time"),
        F.col("ingest_ts").alias("arrival_time"),
        "lag_seconds",
        "kind",
    )


def reject_summary(messages: DataFrame) -> DataFrame:
    """Messages per arrival date and status, with each status's share of the date."""
    judged = judged_messages(messages).select(
        F.to_date("ingest_ts").alias("arrival_date"), "status"
    )
    counts = judged.groupBy("arrival_date", "status").agg(F.count("*").alias("messages"))
    w = Window.partitionBy("arrival_date")
    return counts.withColumn("share", F.col("messages") / F.sum("messages").over(w))


def offset_audit(messages: DataFrame, chunk_offsets: int = 1_000_000) -> DataFrame:
    """Counts, offset range, gaps, repeats and out-of-order arrivals per partition.

    Out-of-order needs the previous offset's arrival time; it is found per
    (partition, block of ``chunk_offsets`` offsets), so a hot partition is
    spread over many tasks.
    """
    m = messages.select("topic", "partition", "offset", "timestamp")
    base = m.groupBy("topic", "partition").agg(
        F.count("*").alias("messages"),
        F.count_distinct("offset").alias("distinct_offsets"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    chunk = F.floor(F.col("offset") / F.lit(chunk_offsets)).cast("bigint")
    prev = chunked_lag(m, ["topic", "partition"], ["offset", "timestamp"], chunk, ["timestamp"])
    ooo = prev.groupBy("topic", "partition").agg(
        F.count_if(F.col("timestamp") < F.col("prev_timestamp")).alias("out_of_order")
    )
    out = base.join(ooo, ["topic", "partition"], "left")
    return out.select(
        "topic",
        "partition",
        "messages",
        "distinct_offsets",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("missing"),
        (F.col("messages") - F.col("distinct_offsets")).alias("repeated"),
        "first_ts",
        "last_ts",
        F.coalesce("out_of_order", F.lit(0)).cast("bigint").alias("out_of_order"),
    )


def key_skew(messages: DataFrame, k: int = 10) -> DataFrame:
    """The k keys with most messages and their share of all and of their partition."""
    total = messages.select(F.count("*")).scalar()
    per_key = (
        messages.filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.count("*").alias("messages"), F.min("partition").alias("partition"))
    )
    top = per_key.orderBy(F.desc("messages"), F.asc("key")).limit(k)
    per_partition = messages.groupBy(F.col("partition").alias("_p")).agg(F.count("*").alias("_pm"))
    joined = top.join(per_partition, top["partition"] == per_partition["_p"], "left")
    w = Window.orderBy(F.desc("messages"), F.asc("key"))
    return joined.select(
        F.row_number().over(w).alias("rank"),
        "key",
        "partition",
        "messages",
        (F.col("messages") / total).alias("share"),
        (F.col("messages") / F.col("_pm")).alias("partition_share"),
    )


def duplicate_report(bronze: DataFrame) -> DataFrame:
    """Event ids on two or more rows, with copy counts and whether copies agree."""
    ev = bronze.filter(~is_blank(F.col("event_id")))
    row = F.struct(*[F.col(c) for c in bronze.columns])
    agg = ev.groupBy("event_id").agg(
        F.count("*").alias("copies"),
        F.count_distinct(row).alias("distinct_rows"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    spread = (F.unix_micros("last_ts") - F.unix_micros("first_ts")) / F.lit(1_000_000.0)
    return agg.filter(F.col("copies") >= 2).select(
        "event_id",
        "copies",
        "distinct_rows",
        "first_ts",
        "last_ts",
        spread.alias("spread_seconds"),
        F.when(F.col("distinct_rows") == 1, "exact").otherwise("differs").alias("kind"),
    )
