"""Stateless stream jobs: bronze ingest, raw bronze, preview and validation.

None of them keeps state, so each micro-batch is judged on its own and the
result does not depend on how messages fall into batches. Exactly-once
output comes from the file sink's commit log plus the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adpulse.functions.decode import decode_messages
from adpulse.functions.varying import varying
from adpulse.operators.validate import with_status
from adpulse.schema import EVENT_FIELDS, EVENT_SCHEMA
from adpulse.sources.tables import TRIGGER_INTERVAL, append_table, query_id, write_messages_once

PREVIEW_ROWS = 20
BATCH_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        *EVENT_SCHEMA.fields,
        T.StructField("batch_start", T.TimestampType()),
        T.StructField("batch_id", T.StringType()),
    ]
)


def bronze_rows(messages: DataFrame) -> DataFrame:
    """The eight decoded event fields of every message (nothing dropped)."""
    return decode_messages(messages)


def bronze_raw_rows(messages: DataFrame) -> DataFrame:
    """Decoded fields plus the message as received: partition, offset, arrival, value."""
    m = messages.withColumnRenamed("timestamp", "ingest_ts")
    return decode_messages(m, keep=["partition", "offset", "ingest_ts", "value"])


def validated_rows(messages: DataFrame) -> DataFrame:
    """Every message decoded and given its status, with the raw value kept."""
    m = messages.withColumnRenamed("timestamp", "ingest_ts")
    decoded = decode_messages(m, keep=["partition", "offset", "ingest_ts", "value"])
    return with_status(decoded)


VALIDATED_COLUMNS = ["partition", "offset", *EVENT_FIELDS, "status"]


def ingest_bronze(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    keep_raw: bool = False,
    trigger: str = TRIGGER_INTERVAL,
    available_now: bool = False,
) -> StreamingQuery:
    """Append every message's decoded fields (or raw form) to the bronze table."""
    rows = bronze_raw_rows(messages) if keep_raw else bronze_rows(messages)
    return append_table(rows, path, checkpoint, fmt=fmt, trigger=trigger, available_now=available_now)


def ingest_batches(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = False,
    trigger: str = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Append decoded messages to a bronze table that tells which micro-batch took them and when.

    Each micro-batch is stored in a folder of its own. If a stop falls between storing it and
    recording that, the restarted stream takes the same messages again and replaces the folder.
    """
    rows = decode_messages(messages, keep=["partition", "offset"]).withColumn("batch_start", varying(F.current_timestamp()))

    def store(batch: DataFrame, batch_id: int) -> None:
        write_messages_once(batch, path, query_id(batch), batch_id)

    writer = rows.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """The table of ``ingest_batches``, with ``batch_id`` counting a stream's micro-batches from 0."""
    stored = spark.read.schema(BATCH_SCHEMA).parquet(path)
    number = F.substring_index("batch_id", "-", -1).cast("long")
    return stored.select("partition", "offset", number.alias("batch_id"), "batch_start", *EVENT_FIELDS)


def run_until(query: StreamingQuery, told_to_stop: Callable[[], bool], poll_seconds: float = 1.0) -> None:
    """Let a stream run until it is told to stop, and stop it between two micro-batches.

    An error of the stream is raised. Nothing is lost if the process is killed instead: the
    checkpoint knows where to go on.
    """
    while not told_to_stop():
        if query.awaitTermination(poll_seconds):
            return
    while query.isActive and query.status["isTriggerActive"]:
        query.awaitTermination(0.1)
    query.stop()


def validate_stream(
    messages: DataFrame,
    valid_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = False,
    trigger: str = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Send valid events to one table and rejects (reason and raw value) to quarantine.

    One query writes both outputs from each micro-batch, each message once: neither a
    batch repeated after a failure nor a new checkpoint over the same tables doubles or
    replaces what is stored.
    """
    judged = validated_rows(messages)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        valid = batch.filter(F.col("status") == "valid").select(*VALIDATED_COLUMNS)
        rejects = batch.filter(F.col("status") != "valid").select(
            *VALIDATED_COLUMNS, "ingest_ts", "value"
        )
        write_messages_once(valid, valid_path, query_id(batch), batch_id)
        write_messages_once(rejects, quarantine_path, query_id(batch), batch_id)
        batch.unpersist()

    writer = judged.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def preview_stream(
    messages: DataFrame,
    checkpoint: str,
    show: bool = True,
    rows: int = PREVIEW_ROWS,
    available_now: bool = False,
    trigger: str = TRIGGER_INTERVAL,
) -> tuple[StreamingQuery, list]:
    """Show up to ``rows`` decoded rows of every micro-batch; writes no table.

    Returns the query and a list that receives the shown rows, each with its
    batch id; at most ``rows`` rows per batch reach the driver.
    """
    shown: list = []
    decoded = bronze_rows(messages)

    def show_batch(batch: DataFrame, batch_id: int) -> None:
        head = batch.limit(rows).collect()
        if show:
            print(f"-- batch {batch_id}: {len(head)} rows")
            for r in head:
                print(r)
        shown.extend((batch_id, r) for r in head)

    writer = decoded.writeStream.foreachBatch(show_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start(), shown
