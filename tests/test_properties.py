"""Laws across the jobs: empty input, idempotence, complete validation, plan shapes, batching."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from adpulse.functions.decode import decode_messages
from adpulse.jobs import inputs
from adpulse.operators import metrics
from adpulse.operators.dedup import dedup_events
from adpulse.operators.location import ip_location
from adpulse.operators.validate import with_status
from adpulse.schema import ENVELOPE_SCHEMA, EVENT_FIELDS
from adpulse.session import new_run_dir
from tests.rows import SILVER_TYPE, ts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_metrics_of_empty_input_are_empty(spark):
    empty = spark.createDataFrame([], SILVER_TYPE)
    for job in (metrics.ad_counts, metrics.ad_metrics, metrics.hourly_ad_metrics, metrics.daily_reach,
                metrics.top_ads, metrics.top_users, metrics.frequency_distribution):
        assert job(empty).count() == 0, job.__name__


def test_dedup_is_idempotent(spark, data_root):
    bronze = inputs.bronze(spark, os.path.join(data_root, "odd"))
    once = dedup_events(bronze)
    twice = dedup_events(once)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))
    assert once.count() == once.select("event_id").distinct().count()


def test_valid_and_rejected_rows_make_up_the_input(spark, data_root):
    messages = inputs.messages(spark, os.path.join(data_root, "odd"))
    judged = with_status(decode_messages(messages, keep=["partition", "offset"]))
    counts = {r.status: r["count"] for r in judged.groupBy("status").count().collect()}
    assert sum(counts.values()) == messages.count()
    assert set(counts) <= {"valid", "malformed", "missing_event_id", "missing_ad_id", "bad_timestamp",
                           "bad_event_type"}
    assert judged.filter(F.col("status").isNull()).count() == 0


def test_json_path_stays_in_the_jvm_and_address_lookup_has_no_nested_loop(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    decode_plan = _plan(with_status(decode_messages(inputs.messages(spark, data_dir))))
    assert "Python" not in decode_plan
    location_plan = _plan(ip_location(inputs.bronze(spark, data_dir), inputs.ip_ranges(spark, data_dir)))
    assert "NestedLoopJoin" not in location_plan and "Cartesian" not in location_plan
    assert "BroadcastHashJoin" in location_plan


def _message(partition, offset, arrival, payload):
    # Made-up topic messages for the test.
    value = json.dumps(payload).encode()
    return (payload.get("user_id", "").encode(), value, "ad-events", partition, offset, ts(arrival), 0)


def test_a_copy_in_a_later_micro_batch_is_not_kept_again(spark):
    from adpulse.jobs.streams import KEPT_SCHEMA
    from adpulse.sources.topic import read_topic_files
    from adpulse.streaming import events as ev

    base = {"user_id": "u1", "ad_id": "a1", "event_type": "impression", "site_url": "https://x.com",
            "device_os": "pc", "ip_address": "1.1.1.1"}
    first = [
        _message(0, 0, "2025-05-10 10:00:00", {**base, "event_id": "e1", "timestamp": "2025-05-10T10:00:00Z"}),
        _message(0, 1, "2025-05-10 10:00:01", {**base, "event_id": "e2", "timestamp": "2025-05-10T10:00:01Z"}),
        _message(1, 0, "2025-05-10 10:00:02", {**base, "event_id": "e1", "ad_id": "other",
                                                "timestamp": "2025-05-10T10:00:00Z"}),
    ]
    second = [
        # The same id again, later, with other fields; and a new event.
        _message(0, 2, "2025-05-10 10:05:00", {**base, "event_id": "e1", "ad_id": "again",
                                                "timestamp": "2025-05-10T10:00:00Z"}),
        _message(0, 3, "2025-05-10 10:05:01", {**base, "event_id": "e3", "timestamp": "2025-05-10T10:05:00Z"}),
    ]
    run = new_run_dir(spark, "test-two-batches")
    spark.createDataFrame(first, ENVELOPE_SCHEMA).coalesce(1).write.parquet(f"{run}/topic/a")
    spark.createDataFrame(second, ENVELOPE_SCHEMA).coalesce(1).write.parquet(f"{run}/topic/b")
    stream = read_topic_files(spark, f"{run}/topic/*")
    query = ev.start_first_arrival_dedup(ev.counted_events(stream), f"{run}/kept", f"{run}/checkpoint",
                                         available_now=True)
    query.awaitTermination()
    assert len([p for p in query.recentProgress if p["numInputRows"] > 0]) == 2
    kept = spark.read.schema(KEPT_SCHEMA).parquet(f"{run}/kept").collect()
    assert sorted((r.event_id, r.partition, r.offset, r.ad_id) for r in kept) == [
        ("e1", 0, 0, "a1"), ("e2", 0, 1, "a1"), ("e3", 0, 3, "a1"),
    ]
    assert all(set(EVENT_FIELDS) <= set(r.asDict()) for r in kept)


def test_a_new_checkpoint_over_a_kept_table_adds_only_new_events(spark):
    from adpulse.jobs.streams import KEPT_SCHEMA
    from adpulse.sources.topic import read_topic_files
    from adpulse.streaming import events as ev

    def event(offset, minute, event_id, event_minute=None):
        stamp = f"2025-05-10T10:{minute if event_minute is None else event_minute:02}:00Z"
        fields = {"event_id": event_id, "ad_id": "a1", "event_type": "click", "timestamp": stamp}
        return _message(0, offset, f"2025-05-10 10:{minute:02}:00", fields)

    run = new_run_dir(spark, "test-new-checkpoint")
    # The copy of e1 arrives when the first one is long behind the horizon of a replay in small steps.
    old = [event(0, 0, "e1"), event(1, 30, "e2"), event(2, 31, "e1", 0)]
    new = [event(3, 32, "e3"), event(4, 33, "e2", 30), event(5, 50, "e4")]
    spark.createDataFrame(old, ENVELOPE_SCHEMA).coalesce(1).write.parquet(f"{run}/short/a")
    for place, message in enumerate(old + new):
        spark.createDataFrame([message], ENVELOPE_SCHEMA).coalesce(1).write.parquet(f"{run}/long/{place}")
    for topic in ("short", "long", "long"):
        stream = read_topic_files(spark, f"{run}/{topic}/*")
        ev.start_first_arrival_dedup(ev.counted_events(stream), f"{run}/kept", new_run_dir(spark, "checkpoint"),
                                     available_now=True).awaitTermination()
        kept = sorted((r.event_id, r.offset) for r in spark.read.schema(KEPT_SCHEMA).parquet(f"{run}/kept").collect())
        assert kept == [("e1", 0), ("e2", 1)] + ([("e3", 3), ("e4", 5)] if topic == "long" else [])
