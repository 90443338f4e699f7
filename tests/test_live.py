"""Streams that run while messages arrive: the live alarm, capped batches, stops and restarts."""

from __future__ import annotations

import datetime as dt
import glob
import os
import time

import pytest
from pyspark.sql import functions as F

from adpulse.functions.decode import decode_messages
from adpulse.jobs import inputs, streams
from adpulse.operators.traffic import compare_alarms, hourly_series, judged_hours
from adpulse.schema import EVENT_FIELDS
from adpulse.session import new_run_dir
from adpulse.sources.topic import deal_topic, read_topic_files
from adpulse.streaming.alarm import JUDGED_HOURS, judge_live_hours
from adpulse.streaming.ingest import ingest_batches, read_batches, run_until
from tests.rows import ts

START = ts("2025-05-05 00:00:00")


def traffic(spark, counts, first=0):
    """Made-up events: ``counts[h]`` of them in hour ``first + h``."""
    times = [(START + dt.timedelta(hours=first + h, seconds=7 * k),) for h, n in enumerate(counts) for k in range(n)]
    return spark.createDataFrame(times, "timestamp timestamp").coalesce(1)


def test_live_alarms_rise_while_the_stream_runs(spark):
    run = new_run_dir(spark, "test-alarm")
    steady = [10 + h % 3 for h in range(30)]
    # A spike, a steady day, silence from one portion to the next, and a day after a long gap.
    portions = [(0, [*steady, 60, 11, 12]), (33, [11] * 26), (62, [12] * 5), (140, [3, 3]), (170, [1])]
    seen = []
    for first, counts in portions:
        traffic(spark, counts, first).write.mode("append").parquet(f"{run}/events")
        events = spark.readStream.schema("timestamp timestamp").parquet(f"{run}/events").withWatermark("timestamp", "10 minutes")
        query = (
            judge_live_hours(events).writeStream.format("parquet").option("checkpointLocation", f"{run}/c")
            .trigger(availableNow=True).start(f"{run}/live")
        )
        query.awaitTermination()  # each portion restarts the stream
        seen.append(spark.read.schema(JUDGED_HOURS).parquet(f"{run}/live").filter("direction is not null").count())
    live = spark.read.schema(JUDGED_HOURS).parquet(f"{run}/live")
    got = sorted(map(tuple, live.collect()))
    every = judged_hours(hourly_series(spark.read.parquet(f"{run}/events"), 24))
    closed = every.filter(F.col("hour_start") < F.lit(START + dt.timedelta(hours=170))).select("hour_start", "events", "baseline_mean", "direction")
    assert got == sorted(map(tuple, closed.collect()))
    assert len({r[0] for r in got}) == len(got)
    assert seen[0] == 1 and seen[-1] > seen[0]
    quiet = [r for r in got if r[1] == 0 and r[3] == "low"]
    assert quiet, "silence raises an alarm"


def test_alarms_of_both_sides_stand_side_by_side(spark):
    live, batch = traffic(spark, [5] * 30), traffic(spark, [5] * 29 + [9, 1])
    found = compare_alarms(*(judged_hours(hourly_series(e, 24)) for e in (live, batch))).collect()
    assert [(r.live_events, r.live_mean, r.live_direction, r.batch_events, r.batch_direction) for r in sorted(found)] == [
        (5, 5.0, None, 9, "high"), (0, None, None, 1, "low"),
    ]


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def positions(frame):
    return sorted(map(tuple, frame.select("partition", "offset").collect()))


def test_alerts_job_judges_stream_and_table(spark, odd_dir):
    found = streams.stream_anomaly_alerts(spark, odd_dir, most=300).collect()
    silver = streams.silver_core(decode_messages(inputs.messages(spark, odd_dir)))
    batch = judged_hours(hourly_series(silver, 24)).filter("direction is not null").collect()
    assert {(r.hour_start, r.batch_events, r.batch_direction) for r in found if r.batch_direction} == {(r.hour_start, r.events, r.direction) for r in batch}
    assert all(r.live_direction or r.batch_direction for r in found)


def test_capped_batches_hold_every_message_once(spark, odd_dir):
    wanted = decode_messages(inputs.messages(spark, odd_dir), keep=["partition", "offset"])
    found = streams.capped_ingest(spark, odd_dir, max_messages=150)
    sizes = {r.batch_id: r["count"] for r in found.groupBy("batch_id").count().collect()}
    assert sorted(sizes) == list(range(len(sizes))) and len(sizes) > 1 and max(sizes.values()) <= 150
    columns = ["partition", "offset", *EVENT_FIELDS]
    assert found.count() == wanted.count() and found.select(columns).exceptAll(wanted.select(columns)).isEmpty()


def test_stop_between_storing_a_batch_and_recording_it(spark, odd_dir):
    run = new_run_dir(spark, "test-unrecorded")
    deal_topic(spark, f"{odd_dir}/ad_messages.parquet", f"{run}/topic", most=200)

    def ingest():
        ingest_batches(read_topic_files(spark, f"{run}/topic"), f"{run}/table", f"{run}/c", available_now=True).awaitTermination()
        return read_batches(spark, f"{run}/table")

    once = positions(ingest())
    last = max(glob.glob(f"{run}/c/commits/[0-9]*"), key=lambda p: int(p.rsplit("/", 1)[1]))
    for path in (last, f"{os.path.dirname(last)}/.{os.path.basename(last)}.crc"):  # as if the process had been killed just before
        os.remove(path)
    assert positions(ingest()) == once == positions(inputs.messages(spark, odd_dir))
    assert positions(ingest()) == once


def test_triggered_stream_takes_what_arrives_until_it_is_told_to_stop(spark, odd_dir):
    run = new_run_dir(spark, "test-trigger")
    deal_topic(spark, f"{odd_dir}/ad_messages.parquet", f"{run}/all", most=inputs.messages(spark, odd_dir).count() // 3 + 1)
    waiting = sorted(glob.glob(f"{run}/all/*.parquet"))
    os.makedirs(f"{run}/topic")
    query = ingest_batches(read_topic_files(spark, f"{run}/topic"), f"{run}/table", f"{run}/c", trigger="2 seconds")
    expected, deadline = len(waiting), time.time() + 120

    def told():
        stored = len(glob.glob(f"{run}/table/batch_id=*/_SUCCESS"))
        if waiting and stored == expected - len(waiting):
            name = waiting.pop(0)
            os.rename(name, f"{run}/topic/{os.path.basename(name)}")
        return stored == expected or time.time() > deadline

    run_until(query, told, 0.2)
    assert not query.isActive and query.exception() is None
    stored = read_batches(spark, f"{run}/table")
    assert positions(stored) == positions(inputs.messages(spark, odd_dir))
    starts = [r[0] for r in stored.groupBy("batch_id").agg(F.min("batch_start"), F.max("batch_start")).orderBy("batch_id").select("min(batch_start)").collect()]
    assert stored.groupBy("batch_id").agg(F.count_distinct("batch_start").alias("n")).filter("n > 1").isEmpty()
    assert len(starts) == expected and all((b - a).total_seconds() > 1 for a, b in zip(starts[1:], starts[2:]))


def test_micro_batches_share_compiled_code(spark, odd_dir):
    metrics = getattr(spark._jvm.org.apache.spark.metrics.source, "CodegenMetrics$").__getattr__("MODULE$")
    streams.capped_ingest(spark, odd_dir, max_messages=100).count()
    before = metrics.METRIC_COMPILATION_TIME().getCount()
    stored = streams.capped_ingest(spark, odd_dir, max_messages=100)
    batches = stored.agg({"batch_id": "max"}).first()[0] + 1
    assert batches > 5
    assert metrics.METRIC_COMPILATION_TIME().getCount() - before < batches
