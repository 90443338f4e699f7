"""Stream jobs run over a stored topic, as a bounded replay.

Each job reads the topic folder as a file stream, drains it with
``availableNow`` micro-batches into tables below a new run folder of the
shared checkpoint root, and returns what it wrote. On a cluster the same
streaming functions run continuously against Kafka with a processing-time
trigger; only the source and the trigger differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.jobs import inputs
from adpulse.operators import traffic
from adpulse.plans.layers import shape_silver, silver_core
from adpulse.schema import EVENT_FIELDS, EVENT_SCHEMA, SILVER_COLUMNS
from adpulse.session import new_run_dir, use_utc
from adpulse.sources.tables import read_layer
from adpulse.sources.topic import FILES_PER_TRIGGER, MAX_PER_TRIGGER, deal_topic, read_topic_files, read_whole_topic
from adpulse.streaming import events as ev
from adpulse.streaming import ingest, upkeep
from adpulse.streaming.alarm import JUDGED_HOURS, LOOKBACK, STATE_PARTS, judge_live_hours
from adpulse.plans.versions import read_version

TOPIC_TABLE = "ad_messages.parquet"

KEPT_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
    + list(EVENT_SCHEMA.fields)
    + [T.StructField("event_date", T.DateType())]
)


def topic_stream(spark: SparkSession, data_dir: str, folder: str | None = None, most: int = MAX_PER_TRIGGER) -> DataFrame:
    """The stored topic as a stream in arrival order, with at most ``most`` messages in a micro-batch."""
    use_utc(spark)
    stored = f"{data_dir.rstrip('/')}/{TOPIC_TABLE}"
    if folder is None and inputs.messages(spark, data_dir).count() <= most:
        return read_whole_topic(spark, stored)
    folder = folder or new_run_dir(spark, "topic")
    files = min(FILES_PER_TRIGGER, most)
    deal_topic(spark, stored, folder, most, files)
    return read_topic_files(spark, folder, files)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into an append-only bronze table; returns the table."""
    run = new_run_dir(spark, "bronze")
    _run(ingest.ingest_bronze(topic_stream(spark, data_dir), f"{run}/table", f"{run}/checkpoint",
                              available_now=True))
    return spark.read.schema(EVENT_SCHEMA).parquet(f"{run}/table")


def bronze_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze ingest that keeps partition, offset, arrival time and raw value."""
    run = new_run_dir(spark, "bronze-raw")
    _run(ingest.ingest_bronze(topic_stream(spark, data_dir), f"{run}/table", f"{run}/checkpoint",
                              keep_raw=True, available_now=True))
    return spark.read.parquet(f"{run}/table").select(
        "partition", "offset", "ingest_ts", "value", *EVENT_FIELDS
    )


def capped_ingest(spark: SparkSession, data_dir: str, max_messages: int = MAX_PER_TRIGGER) -> DataFrame:
    """Work off the topic in micro-batches of at most ``max_messages``; returns the bronze table."""
    run = new_run_dir(spark, "capped")
    messages = topic_stream(spark, data_dir, most=max_messages)
    _run(ingest.ingest_batches(messages, f"{run}/table", f"{run}/checkpoint", available_now=True))
    return ingest.read_batches(spark, f"{run}/table").drop("batch_start")


def stream_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events and quarantined rejects of the stream, as one frame."""
    run = new_run_dir(spark, "validate")
    _run(ingest.validate_stream(topic_stream(spark, data_dir), f"{run}/valid", f"{run}/quarantine",
                                f"{run}/checkpoint", available_now=True))
    cols = ingest.VALIDATED_COLUMNS
    valid = spark.read.parquet(f"{run}/valid").select(*cols)
    rejects = spark.read.parquet(f"{run}/quarantine").select(*cols)
    return valid.unionByName(rejects)


def stream_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the preview showed, with their micro-batch number."""
    run = new_run_dir(spark, "preview")
    query, shown = ingest.preview_stream(topic_stream(spark, data_dir), f"{run}/checkpoint",
                                         show=False, available_now=True)
    _run(query)
    schema = T.StructType([T.StructField("batch_id", T.LongType())] + list(EVENT_SCHEMA.fields))
    return spark.createDataFrame([(b, *r) for b, r in shown], schema)


def _kept_events(spark: SparkSession, data_dir: str, run: str, most: int = MAX_PER_TRIGGER) -> str:
    """Run the dedup stream into ``run``/kept; returns that path."""
    counted = ev.counted_events(topic_stream(spark, data_dir, most=most))
    _run(ev.start_first_arrival_dedup(counted, f"{run}/kept", f"{run}/kept-checkpoint", available_now=True))
    return f"{run}/kept"


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """First arrival of each valid event id of the stream."""
    run = new_run_dir(spark, "dedup")
    kept = _kept_events(spark, data_dir, run)
    return spark.read.schema(KEPT_SCHEMA).parquet(kept).select(*ev.DEDUP_COLUMNS)


def _windowed(spark: SparkSession, data_dir: str, name: str, aggregate, keys: list[str],
              span_seconds: int, open_filter) -> DataFrame:
    run = new_run_dir(spark, name)
    kept_path = _kept_events(spark, data_dir, run)
    stream = ev.with_event_watermark(read_layer(spark, kept_path, streaming=True, schema=KEPT_SCHEMA))
    query = ev.start_append(aggregate(stream), f"{run}/sink", f"{run}/checkpoint", available_now=True)
    _run(query)
    wm = ev.final_watermark(query)
    kept = spark.read.schema(KEPT_SCHEMA).parquet(kept_path)
    ev.close_open_windows(spark, f"{run}/sink", f"{run}/closed", kept, aggregate, keys, wm,
                          span_seconds, open_filter(wm))
    return ev.read_windows(spark, f"{run}/sink", f"{run}/closed")


def _start_after(seconds: int):
    return lambda wm: F.col("window_start") + F.expr(f"INTERVAL {seconds} SECONDS") > F.lit(wm)


def stream_ad_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-ad counts in one-minute event-time windows."""
    return _windowed(spark, data_dir, "ad-minutes", ev.minute_ad_counts, ["window_start", "ad_id"],
                     60, _start_after(60))


def stream_sliding_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute totals sliding by one minute."""
    return _windowed(spark, data_dir, "sliding", ev.sliding_totals, ["window_start"], 300,
                     _start_after(300))


def stream_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly impressions and estimated reach per ad."""
    return _windowed(spark, data_dir, "reach", ev.hourly_reach_approx, ["window_start", "ad_id"],
                     3600, _start_after(3600))


def stream_bot_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly windows of addresses whose traffic is mostly clicks."""
    return _windowed(spark, data_dir, "bot-ips", ev.hourly_click_heavy_ips,
                     ["ip_address", "window_start"], 3600, _start_after(3600))


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """User sessions closed after thirty idle minutes."""
    gap = 1800
    run = new_run_dir(spark, "sessions")
    kept_path = _kept_events(spark, data_dir, run)
    stream = ev.with_event_watermark(read_layer(spark, kept_path, streaming=True, schema=KEPT_SCHEMA))
    query = ev.start_append(ev.live_sessions(stream), f"{run}/sink", f"{run}/checkpoint",
                            available_now=True)
    _run(query)
    wm = ev.final_watermark(query)
    kept = spark.read.schema(KEPT_SCHEMA).parquet(kept_path)
    # A session still open may reach back far: take all events of users
    # active within one gap of the watermark, then keep their open sessions.
    recent = kept.filter(F.col("timestamp") > F.lit(wm) - F.expr(f"INTERVAL {gap} SECONDS"))
    users = recent.select("user_id").distinct()
    ev.close_open_windows(
        spark, f"{run}/sink", f"{run}/closed", kept.join(users, "user_id", "left_semi"),
        ev.live_sessions, ["user_id", "session_start"], wm, 10**9,
        F.col("session_end") + F.expr(f"INTERVAL {gap} SECONDS") > F.lit(wm),
    )
    return ev.read_windows(spark, f"{run}/sink", f"{run}/closed")


def stream_anomaly_alerts(spark: SparkSession, data_dir: str, most: int = MAX_PER_TRIGGER) -> DataFrame:
    """Hours with an alarm, raised on the live stream or by the batch rule over the same messages.

    Hours that are still open when the stored topic ends are judged from the kept events.
    """
    run = new_run_dir(spark, "alerts")
    kept_path = _kept_events(spark, data_dir, run, most)
    stream = ev.with_event_watermark(read_layer(spark, kept_path, streaming=True, schema=KEPT_SCHEMA))
    _run(ev.start_append(judge_live_hours(stream), f"{run}/live", f"{run}/checkpoint", available_now=True, state_parts=STATE_PARTS))
    judged = spark.read.schema(JUDGED_HOURS).parquet(f"{run}/live")
    last = judged.agg(F.max("hour_start")).first()[0]
    events = spark.read.schema(KEPT_SCHEMA).parquet(kept_path)
    if last is not None:
        events = events.filter(F.date_trunc("hour", "timestamp") > F.lit(last))
    counts = judged.select("hour_start", "events").unionByName(traffic.hourly_counts(events))
    closed = traffic.judged_hours(traffic.with_quiet_hours(counts, LOOKBACK)).select(*judged.columns)
    live = closed if last is None else judged.unionByName(closed.filter(F.col("hour_start") > F.lit(last)))
    silver = silver_core(ingest.bronze_rows(inputs.messages(spark, data_dir)))
    return traffic.compare_alarms(live, traffic.judged_hours(traffic.hourly_series(silver, LOOKBACK)))


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows built continuously from the kept events of the stream."""
    run = new_run_dir(spark, "stream-silver")
    kept_path = _kept_events(spark, data_dir, run)
    stream = read_layer(spark, kept_path, streaming=True, schema=KEPT_SCHEMA)
    from adpulse.functions.device import device_class
    from adpulse.functions.text import norm_lower

    core = stream.select(
        "event_id", "user_id", "ad_id", norm_lower(F.col("event_type")).alias("event_type"), "site_url",
        device_class(F.col("device_os")).alias("device_class"), "ip_address", "timestamp", "event_date",
    )
    silver = shape_silver(core, inputs.suffixes(spark, data_dir))
    _run(ev.start_append(silver, f"{run}/silver", f"{run}/checkpoint", available_now=True,
                         partition_by=["event_date"]))
    return spark.read.parquet(f"{run}/silver").select(*SILVER_COLUMNS)


def stream_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per ten-second arrival window."""
    run = new_run_dir(spark, "traffic")
    _run(upkeep.traffic_stream(topic_stream(spark, data_dir), f"{run}/partials", f"{run}/checkpoint",
                               available_now=True))
    return upkeep.traffic_windows(spark, f"{run}/partials")


def stream_gold_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold kept current by merging each micro-batch into silver and gold."""
    run = new_run_dir(spark, "gold-merge")
    _run(upkeep.gold_merge_stream(topic_stream(spark, data_dir), inputs.suffixes(spark, data_dir),
                                  f"{run}/layers", f"{run}/checkpoint", available_now=True))
    return read_version(spark, f"{run}/layers", "gold")


def layers_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Bring raw bronze, quarantine, silver and gold under ``root`` up to date.

    Runs two bounded queries: topic to raw bronze, then new raw bronze rows
    to quarantine, silver and gold. Calling it again with the same ``root``
    picks up only what arrived since; with no ``root`` a new folder is used.
    """
    root = root or new_run_dir(spark, "layers")
    messages = topic_stream(spark, data_dir, f"{root}/topic")
    _run(ingest.ingest_bronze(messages, f"{root}/bronze", f"{root}/bronze-checkpoint",
                              keep_raw=True, available_now=True))
    raw_schema = spark.read.parquet(f"{root}/bronze").schema
    raw = spark.readStream.schema(raw_schema).parquet(f"{root}/bronze")
    _run(upkeep.refresh_stream(raw, inputs.suffixes(spark, data_dir), f"{root}/layers", f"{root}/quarantine",
                               f"{root}/refresh-checkpoint", available_now=True))
    return read_version(spark, f"{root}/layers", "gold")
