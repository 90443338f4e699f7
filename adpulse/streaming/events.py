"""Stateful stream jobs over the counted events of the topic.

The stream rule shared by these jobs: each message is decoded and judged
as in validation and only valid events count; an event stamped more than
``AHEAD_SECONDS`` after its arrival is set aside (a wrong sender clock would
otherwise drag the watermark forward); the watermark trails the greatest
event time seen by ``DELAY``. Spark advances the watermark between
micro-batches, so it never passes the rule's watermark and only late rows
can be dropped.

State is bounded by the watermark: windows and sessions are evicted once
the watermark passes them (for large state configure the RocksDB state
store provider on the cluster). Repeated event ids are removed against the
kept-events table itself, looking back only to the watermark horizon.

A stream never ends by itself, so windows still open when a bounded replay
stops are closed by ``close_open_windows``: the same aggregation runs as a
batch job over the stored kept events beyond the final watermark, and only
windows not yet written are appended.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adpulse.functions.varying import varying
from adpulse.sources.tables import query_id
from adpulse.streaming.ingest import validated_rows

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
AHEAD_SECONDS = 300
DELAY = "10 minutes"
DEDUP_COLUMNS = ["partition", "offset", "event_id", "user_id", "ad_id", "event_type", "timestamp"]
KEPT_COLUMNS = [
    "partition", "offset", "ingest_ts", "event_id", "user_id", "ad_id", "event_type",
    "site_url", "device_os", "ip_address", "timestamp", "event_date",
]


def counted_events(messages: DataFrame) -> DataFrame:
    """Valid events not stamped too far ahead of their arrival."""
    judged = validated_rows(messages).filter(F.col("status") == "valid")
    ahead = F.col("timestamp") > F.col("ingest_ts") + F.expr(f"INTERVAL {AHEAD_SECONDS} SECONDS")
    return judged.filter(~ahead).withColumn("event_date", F.to_date("timestamp"))


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class Progress(NamedTuple):
    """Greatest event and arrival time that a dedup stream has met, in microseconds."""

    event: int | None = None
    arrival: int | None = None


def _furthest(*stages: Progress) -> Progress:
    return Progress(*(max((x for x in times if x is not None), default=None) for times in zip(*stages, strict=True)))


def _read_mark(spark: SparkSession, path: str) -> Progress | None:
    """The progress stored in a commit mark, if the mark exists."""
    p, fs = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return Progress(**json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
    finally:
        stream.close()


def _write_mark(spark: SparkSession, path: str, progress: Progress) -> None:
    """Write a commit mark under another name first, so that it is there whole or not at all."""
    p, fs = _fs_path(spark, path)
    draft, _ = _fs_path(spark, f"{path}.draft")
    out = fs.create(draft, True)
    try:
        out.write(bytearray(json.dumps(progress._asdict()).encode("utf-8")))
    finally:
        out.close()
    fs.rename(draft, p)


def _progress_of_others(spark: SparkSession, commits: str, query_id: str) -> Progress:
    """How far streams with other checkpoints have come in the same table."""
    p, fs = _fs_path(spark, commits)
    found = [Progress()]
    for folder in fs.listStatus(p) if fs.exists(p) else []:
        if folder.getPath().getName() == query_id:
            continue
        names = [f.getPath().getName() for f in fs.listStatus(folder.getPath())]
        last = max((int(n) for n in names if n.isdigit()), default=None)
        if last is not None:
            found.append(_read_mark(spark, f"{folder.getPath().toString()}/{last}"))
    return _furthest(*found)


def _recent_batches(spark: SparkSession, commits: str, end: int, since: int, known: dict[int, Progress]) -> list[int]:
    """Batches before ``end`` that may hold events from ``since`` on. Progress never falls, so older marks need no look.

    ``known`` keeps marks from call to call.
    """
    recent = []
    for number in range(end - 1, -1, -1):
        if number not in known:
            known[number] = _read_mark(spark, f"{commits}/{number}") or Progress()
        if known[number].event is None or known[number].event < since:
            break
        recent.append(number)
    for number in known.keys() - {*recent}:
        del known[number]
    return recent


def _kept_ids(spark: SparkSession, path: str, since: int | None, batches: list[str] | None = None) -> DataFrame | None:
    """Event ids kept with an event time from ``since`` on; only those dates are listed and read.

    Where ``batches`` names the micro-batches that may hold such events, only their files are.
    """
    p, fs = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    first = "" if since is None else (EPOCH + dt.timedelta(microseconds=since)).date().isoformat()
    folders = [f.getPath() for f in fs.listStatus(p) if f.getPath().getName().startswith("event_date=")]
    found = [f.toString() for f in folders if f.getName().removeprefix("event_date=") >= first]
    if batches is not None:
        found = [f"{date}/batch_id={batch}" for date in found for batch in batches]
        found = [folder for folder in found if fs.exists(_fs_path(spark, folder)[0])]
    if not found:
        return None
    kept = spark.read.schema("event_id string, timestamp timestamp").option("basePath", path).parquet(*found)
    return (kept if since is None else kept.filter(F.col("timestamp") >= varying(F.timestamp_micros(F.lit(since))))).select("event_id")


def start_first_arrival_dedup(
    counted: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool,
    trigger: str = "10 seconds",
    delay_seconds: int = 600,
) -> StreamingQuery:
    """Keep the first arrival of each event id in a table partitioned by event date.

    Each micro-batch keeps, per event id, its earliest arrival (message time,
    then partition, then offset), and drops ids already kept with an event
    time inside the watermark horizon (the greatest event time of earlier
    batches minus ``delay_seconds``); that lookup reads only what the batches
    since the horizon have kept, so the work per batch stays bounded, however many
    batches a day has. An id whose kept copy lies behind the horizon may be kept again.

    Batch ``n`` of query ``q`` is written below ``event_date=D/batch_id=q-n``
    through a staging folder and then marked in ``_commits/q/n`` with the
    progress so far; a replayed batch that is already marked writes nothing,
    so a restart neither loses nor doubles rows. The query's id belongs to its
    checkpoint. A new checkpoint over an existing table may therefore read old
    messages again: until it has passed the last arrival that earlier queries
    met, ids are looked up in the whole table, and only new ones are added.
    """
    spark = counted.sparkSession
    marks: dict[int, Progress] = {}

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        query = query_id(batch)
        commits = f"{path}/_commits"
        if _read_mark(spark, f"{commits}/{query}/{batch_id}") is not None:
            return
        others = _progress_of_others(spark, commits, query)
        before = _furthest(others, _read_mark(spark, f"{commits}/{query}/{batch_id - 1}") or Progress())
        batch = batch.select(*KEPT_COLUMNS)
        read_before = False
        if others.arrival is not None:
            batch = batch.persist()
            oldest = batch.agg(F.min(F.unix_micros("ingest_ts"))).first()[0]
            read_before = oldest is not None and oldest <= others.arrival
        # Noted while the events are written, so that the messages are decoded once and not kept in between.
        newest = Observation()
        met = batch.observe(newest, F.max(F.unix_micros("timestamp")).alias("event"), F.max(F.unix_micros("ingest_ts")).alias("arrival"))
        order = Window.partitionBy("event_id").orderBy("ingest_ts", "partition", "offset")
        first = met.withColumn("_rn", F.row_number().over(order)).filter("_rn = 1").drop("_rn")
        horizon = None if read_before or before.event is None else before.event - delay_seconds * 1_000_000
        recent = None
        if horizon is not None and others == Progress():
            recent = [f"{query}-{n}" for n in _recent_batches(spark, f"{commits}/{query}", batch_id, horizon, marks)]
        kept = _kept_ids(spark, path, horizon, recent)
        if kept is not None:
            first = first.join(kept, "event_id", "left_anti")
        stage = f"{path}/_stage-{batch_id}-{uuid.uuid4().hex[:12]}"
        first.select(*KEPT_COLUMNS).write.partitionBy("event_date").parquet(stage)
        stage_p, fs = _fs_path(spark, stage)
        for status in fs.listStatus(stage_p):
            name = status.getPath().getName()
            if not status.isDirectory() or not name.startswith("event_date="):
                continue
            target_p, _ = _fs_path(spark, f"{path}/{name}/batch_id={query}-{batch_id}")
            if not fs.exists(target_p):
                fs.mkdirs(target_p.getParent())
                fs.rename(status.getPath(), target_p)
        fs.delete(stage_p, True)
        _write_mark(spark, f"{commits}/{query}/{batch_id}", _furthest(before, Progress(**newest.get)))
        batch.unpersist()

    writer = counted.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def with_event_watermark(events: DataFrame, delay: str = DELAY) -> DataFrame:
    return events.withWatermark("timestamp", delay)


def minute_ad_counts(events: DataFrame, size: str = "1 minute") -> DataFrame:
    """Impressions and clicks per ad in tumbling event-time windows."""
    agg = events.groupBy(F.window("timestamp", size).alias("w"), "ad_id").agg(
        F.count_if(F.col("event_type") == "impression").alias("impressions"),
        F.count_if(F.col("event_type") == "click").alias("clicks"),
    )
    return agg.select(F.col("w.start").alias("window_start"), "ad_id", "impressions", "clicks")


def sliding_totals(events: DataFrame, size: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    """Impressions, clicks and CTR in sliding event-time windows."""
    agg = events.groupBy(F.window("timestamp", size, slide).alias("w")).agg(
        F.count_if(F.col("event_type") == "impression").alias("impressions"),
        F.count_if(F.col("event_type") == "click").alias("clicks"),
    )
    return agg.select(
        F.col("w.start").alias("window_start"),
        "impressions",
        "clicks",
        F.try_divide(F.col("clicks").cast("double"), F.col("impressions").cast("double")).alias("ctr"),
    )


def hourly_reach_approx(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Impressions and estimated distinct users per ad and event-time hour."""
    agg = (
        events.filter(F.col("event_type") == "impression")
        .groupBy(F.window("timestamp", "1 hour").alias("w"), "ad_id")
        .agg(F.count("*").alias("impressions"), F.approx_count_distinct("user_id", rsd).alias("_r"))
    )
    return agg.select(
        F.col("w.start").alias("window_start"), "ad_id", "impressions",
        F.least("_r", "impressions").alias("reach"),
    )


def hourly_click_heavy_ips(events: DataFrame, min_clicks: int = 3) -> DataFrame:
    """Addresses whose hour of traffic holds at least ``min_clicks`` clicks and half clicks."""
    ip = F.btrim(F.col("ip_address"), F.lit(" \t\n\r\f\u000b"))
    agg = (
        events.withColumn("ip_address", ip)
        .filter(F.col("ip_address").isNotNull() & (F.col("ip_address") != ""))
        .groupBy("ip_address", F.window("timestamp", "1 hour").alias("w"))
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("event_type") == "click").alias("clicks"),
        )
    )
    flagged = agg.filter((F.col("clicks") >= min_clicks) & (F.col("clicks") * 2 >= F.col("events")))
    return flagged.select("ip_address", F.col("w.start").alias("window_start"), "events", "clicks")


def live_sessions(events: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Per-user sessions that end after ``gap`` without events.

    Events are merged into sessions before they are shuffled, so a very active user
    sends few rows to the task that holds their state.
    """
    events.sparkSession.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    agg = (
        events.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", F.session_window("timestamp", gap).alias("s"))
        .agg(
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("session_end"),
            F.count("*").alias("events"),
            F.count_if(F.col("event_type") == "click").alias("clicks"),
        )
    )
    return agg.select("user_id", "session_start", "session_end", "events", "clicks")


def start_append(df: DataFrame, path: str, checkpoint: str, available_now: bool,
                 trigger: str = "10 seconds", partition_by: list[str] | None = None,
                 state_parts: int | None = None) -> StreamingQuery:
    """Append a stream to a table. ``state_parts`` splits the state of one that keeps little into fewer parts than usual."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    conf, parts = df.sparkSession.conf, "spark.sql.shuffle.partitions"
    usual = conf.get(parts)
    conf.set(parts, state_parts or usual)
    try:
        return writer.start(path)  # takes the settings as they are now
    finally:
        conf.set(parts, usual)


def final_watermark(query: StreamingQuery) -> dt.datetime:
    """The event-time watermark the query reached (epoch start if none)."""
    utc = dt.timezone.utc
    epoch = dt.datetime(1970, 1, 1, tzinfo=utc)
    marks = []
    for p in query.recentProgress or []:
        wm = (p.get("eventTime") or {}).get("watermark")
        if wm:
            marks.append(dt.datetime.strptime(wm[:19], "%Y-%m-%dT%H:%M:%S").replace(tzinfo=utc))
    return max(marks) if marks else epoch


def _read_if_any(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # a folder without data files yet
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return None


def close_open_windows(
    spark: SparkSession,
    sink_path: str,
    closed_path: str,
    kept_events: DataFrame,
    aggregate,
    keys: list[str],
    open_after: dt.datetime,
    lookback_seconds: int,
    still_open,
) -> None:
    """Write the windows still open at the end of a bounded input to ``closed_path``.

    ``kept_events`` is the stored kept-events table; only events newer than
    ``open_after - lookback_seconds`` (the span of one window) can belong to
    an open window, and the date filter prunes older partitions.
    ``still_open`` is a predicate on the aggregated rows; rows already in the
    sink or in ``closed_path`` are left out, so closing twice adds nothing.
    They go to their own folder because a streaming sink's folder is read
    through its commit log, which would not list files written beside it.
    """
    since = open_after - dt.timedelta(seconds=lookback_seconds)
    recent = kept_events.filter(
        (F.col("event_date") >= F.lit(since.date())) & (F.col("timestamp") > F.lit(since))
    )
    rows = aggregate(recent).filter(still_open)
    for path in (sink_path, closed_path):
        written = _read_if_any(spark, path)
        if written is not None:
            rows = rows.join(written.select(*keys), keys, "left_anti")
    rows.write.mode("append").parquet(closed_path)


def read_windows(spark: SparkSession, sink_path: str, closed_path: str) -> DataFrame:
    """The windows a stream wrote, together with those closed at the end of its input."""
    sink = spark.read.parquet(sink_path)
    closed = _read_if_any(spark, closed_path)
    return sink if closed is None else sink.unionByName(closed)
