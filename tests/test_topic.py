"""Topic settings, published messages and arrival reports, on small rows built here."""

from __future__ import annotations

import json
import os
from types import SimpleNamespace

from adpulse.functions.decode import decode_messages
from adpulse.jobs import inputs, layers
from adpulse.operators.quality import arrival_lag, late_events
from adpulse.schema import ENVELOPE_SCHEMA, EVENT_FIELDS
from adpulse.session import new_run_dir
from adpulse.sources.topic import deal_topic, read_kafka_topic, read_topic_files, write_kafka_topic
from tests.rows import as_utc, ts


class Recorder:
    """Stands in for Spark's reader or writer and records what it is told; no broker is needed."""

    def __init__(self):
        self.options = {}

    def format(self, name):
        self.options["format"] = name
        return self

    def option(self, name, value):
        self.options[name] = value
        return self

    def load(self):
        return self.options

    def save(self):
        self.options["saved"] = True


def test_kafka_source_options():
    told = read_kafka_topic(SimpleNamespace(readStream=Recorder()), "host:9092", "clicks", options={"minPartitions": "40"})
    assert told == {
        "format": "kafka", "kafka.bootstrap.servers": "host:9092", "subscribe": "clicks", "startingOffsets": "earliest",
        "failOnDataLoss": "true", "maxOffsetsPerTrigger": "50000", "minPartitions": "40",
    }


def test_kafka_sink_options():
    writer = Recorder()
    write_kafka_topic(SimpleNamespace(select=lambda *columns: SimpleNamespace(write=writer)), "host:9092", "clicks")
    assert writer.options.pop("saved")
    assert writer.options == {
        "format": "kafka", "kafka.bootstrap.servers": "host:9092", "topic": "clicks", "kafka.acks": "all",
        "kafka.linger.ms": "5", "kafka.compression.type": "lz4", "kafka.delivery.timeout.ms": "120000",
    }


def test_published_messages_decode_to_the_log_and_keep_users_together(spark, data_root):
    odd = os.path.join(data_root, "odd")
    published = layers.event_publish(spark, odd)
    decoded = decode_messages(published).select(*EVENT_FIELDS)
    assert sorted(map(repr, decoded.collect())) == sorted(map(repr, inputs.bronze(spark, odd).select(*EVENT_FIELDS).collect()))
    places = {}
    for r in published.collect():
        assert places.setdefault(r.key, r.partition) == r.partition and 0 <= r.partition < 10
    assert len(set(places.values())) > 1


def _messages(spark):
    # Made-up messages: on time, at both limits, late, ahead, and without a readable time.
    stamps = ["10:00:00", "09:50:00", "09:49:59", "10:05:00", "10:05:01", "noon"]
    rows = [
        (b"u", json.dumps({"event_id": f"e{i}", "timestamp": f"2025-05-10T{stamp}Z"}).encode(), "ad-events", 0, i,
         ts("2025-05-10 10:00:00"), 0)
        for i, stamp in enumerate(stamps)
    ]
    rows.append((b"u", b"not json", "ad-events", 0, 9, ts("2025-05-10 12:30:00"), 0))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_late_events_lists_only_messages_beyond_the_limits(spark):
    got = {r.offset: (r.event_id, r.lag_seconds, r.kind) for r in late_events(_messages(spark)).collect()}
    assert got == {2: ("e2", 601.0, "late"), 4: ("e4", -301.0, "ahead")}


def test_arrival_lag_counts_each_hour(spark):
    got = {as_utc(r.arrival_hour): tuple(r)[1:] for r in arrival_lag(_messages(spark)).collect()}
    mean = (0 + 600 + 601 - 300 - 301) / 5
    assert got == {
        ts("2025-05-10 10:00:00"): (6, 5, 1, 1, mean, 601.0),
        ts("2025-05-10 12:00:00"): (1, 0, 0, 0, None, None),
    }


def test_many_tasks_share_a_full_micro_batch(spark, data_root):
    run, small = new_run_dir(spark, "test-dealt"), os.path.join(data_root, "sf0.001")
    deal_topic(spark, f"{small}/ad_messages.parquet", f"{run}/topic", most=40, files=4)
    seen = []
    stream = read_topic_files(spark, f"{run}/topic", files=4).writeStream.option("checkpointLocation", f"{run}/c")
    stream.foreachBatch(lambda batch, _: seen.append((batch.count(), batch.rdd.getNumPartitions()))).trigger(availableNow=True).start().awaitTermination()
    total = inputs.messages(spark, small).count()
    assert sum(n for n, _ in seen) == total and max(n for n, _ in seen) <= 40
    assert len(seen) <= -(-total // 40) + 1
    assert all(tasks > 1 for n, tasks in seen if n > 10)
