"""Stream jobs replayed over a stored topic give what the batch jobs give."""

from __future__ import annotations

import os

import pytest

from adpulse.functions.decode import decode_messages
from adpulse.jobs import inputs, layers, streams
from adpulse.plans.layers import gold_build, silver_build
from adpulse.schema import EVENT_FIELDS, GOLD_COLUMNS
from adpulse.session import new_run_dir


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def test_bronze_stream_keeps_every_message_decoded(spark, odd_dir):
    batch = decode_messages(inputs.messages(spark, odd_dir))
    assert _rows(streams.bronze_ingest(spark, odd_dir), EVENT_FIELDS) == _rows(batch, EVENT_FIELDS)


def test_stream_validation_equals_batch_validation(spark, odd_dir):
    cols = ["partition", "offset", *EVENT_FIELDS, "status"]
    assert _rows(streams.stream_validate(spark, odd_dir), cols) == _rows(
        layers.validate_events(spark, odd_dir), cols
    )


def test_layers_refresh_equals_a_batch_rebuild_and_repeats_safely(spark, odd_dir):
    bronze = decode_messages(inputs.messages(spark, odd_dir))
    expected = _rows(gold_build(silver_build(bronze, inputs.suffixes(spark, odd_dir))), GOLD_COLUMNS)
    root = new_run_dir(spark, "test-refresh")
    assert _rows(streams.layers_refresh(spark, odd_dir, root), GOLD_COLUMNS) == expected
    assert _rows(streams.layers_refresh(spark, odd_dir, root), GOLD_COLUMNS) == expected
    assert _rows(streams.stream_gold_merge(spark, odd_dir), GOLD_COLUMNS) == expected


def _replay(spark, data_dir):
    """The stream rule replayed in plain Python over the validated messages.

    Returns (must, every): ``must`` maps each event id that has to be counted
    to the fields of its first arrival; ``every`` lists the fields of all
    valid arrivals that are not set aside, copies and late ones included.
    """
    from datetime import timedelta

    from adpulse.streaming.ingest import validated_rows

    rows = validated_rows(inputs.messages(spark, data_dir)).filter("status = 'valid'").select(
        "ingest_ts", "partition", "offset", "event_id", "user_id", "ad_id", "event_type", "timestamp"
    ).collect()
    rows.sort(key=lambda r: (r.ingest_ts, r.partition, r.offset))
    must, every, seen = {}, [], set()
    newest = None
    for r in rows:
        if r.timestamp > r.ingest_ts + timedelta(seconds=300):
            continue
        late = newest is not None and r.timestamp < newest - timedelta(seconds=600)
        every.append(r)
        if r.event_id not in seen:
            seen.add(r.event_id)
            if not late:
                must[r.event_id] = r
        newest = r.timestamp if newest is None else max(newest, r.timestamp)
    return must, every


def _minute(t):
    return t.replace(second=0, microsecond=0)


def _ad_window(r):
    return [(_minute(r.timestamp), r.ad_id)]


def _sliding_windows(r):
    from datetime import timedelta

    return [_minute(r.timestamp) - timedelta(minutes=k) for k in range(5)]


def _check_bounds(got, low, high):
    for key, (lo_i, lo_c) in low.items():
        assert key in got, key
    for key, (i, c) in got.items():
        lo_i, lo_c = low.get(key, (0, 0))
        hi_i, hi_c = high.get(key, (0, 0))
        assert lo_i <= i <= hi_i and lo_c <= c <= hi_c, (key, (i, c), (lo_i, lo_c), (hi_i, hi_c))


def _count(events, keys_of):
    out = {}
    for r in events:
        for key in keys_of(r):
            i, c = out.get(key, (0, 0))
            out[key] = (i + (r.event_type == "impression"), c + (r.event_type == "click"))
    return out


def test_windowed_stream_counts_stay_within_the_late_event_bounds(spark, odd_dir):
    must, every = _replay(spark, odd_dir)
    got = {(r.window_start, r.ad_id): (r.impressions, r.clicks)
           for r in streams.stream_ad_metrics(spark, odd_dir).collect()}
    _check_bounds(got, _count(must.values(), _ad_window), _count(every, _ad_window))

    got = {r.window_start: (r.impressions, r.clicks)
           for r in streams.stream_sliding_metrics(spark, odd_dir).collect()}
    _check_bounds(got, _count(must.values(), _sliding_windows), _count(every, _sliding_windows))


def test_stream_dedup_keeps_the_first_arrival_of_every_counted_event(spark, odd_dir):
    must, every = _replay(spark, odd_dir)
    kept = streams.stream_dedup(spark, odd_dir).collect()
    positions = {(r.partition, r.offset) for r in kept}
    for event in must.values():
        assert (event.partition, event.offset) in positions, event.event_id
    allowed = {r.event_id for r in every}
    assert {r.event_id for r in kept} <= allowed


def test_stream_sessions_cover_every_counted_event(spark, odd_dir):
    from collections import defaultdict

    must, every = _replay(spark, odd_dir)
    sessions = defaultdict(list)
    for r in streams.stream_sessions(spark, odd_dir).collect():
        sessions[r.user_id].append(r)
    for user, rows in sessions.items():
        rows.sort(key=lambda r: r.session_start)
        for a, b in zip(rows, rows[1:]):
            assert a.session_end < b.session_start, user
    arrivals = defaultdict(list)
    for r in every:
        if r.user_id is not None:
            arrivals[r.user_id].append(r.timestamp)
    for user, rows in sessions.items():
        for s in rows:
            inside = [t for t in arrivals[user] if s.session_start <= t <= s.session_end]
            assert 1 <= s.events <= len(inside), (user, s)
    for event in must.values():
        if event.user_id is None:
            continue
        assert any(s.session_start <= event.timestamp <= s.session_end for s in sessions[event.user_id]), \
            event.event_id


def test_replayed_dedup_batches_write_nothing_twice(spark, odd_dir):
    from adpulse.jobs.streams import KEPT_SCHEMA, topic_stream
    from adpulse.streaming import events as ev

    run = new_run_dir(spark, "test-dedup-replay")
    for checkpoint in ("first", "second"):
        # The second query has lost the first one's progress, so it reads all
        # messages again over the same table.
        query = ev.start_first_arrival_dedup(
            ev.counted_events(topic_stream(spark, odd_dir)), f"{run}/kept", f"{run}/{checkpoint}",
            available_now=True,
        )
        query.awaitTermination()
        kept = spark.read.schema(KEPT_SCHEMA).parquet(f"{run}/kept")
        if checkpoint == "first":
            once = _rows(kept, ["partition", "offset", "event_id"])
    assert _rows(kept, ["partition", "offset", "event_id"]) == once
    assert kept.count() == kept.select("event_id").distinct().count()


def _hour_window(r):
    return [(r.timestamp.replace(minute=0, second=0, microsecond=0), r.ad_id)]


def test_stream_reach_counts_stay_within_the_late_event_bounds(spark, odd_dir):
    must, every = _replay(spark, odd_dir)
    low = _count([r for r in must.values() if r.event_type == "impression"], _hour_window)
    high = _count([r for r in every if r.event_type == "impression"], _hour_window)
    rows = streams.stream_reach_approx(spark, odd_dir).collect()
    got = {(r.window_start, r.ad_id): (r.impressions, 0) for r in rows}
    _check_bounds(got, low, high)
    # Reach counts distinct users, so impressions without a user can leave it at 0.
    assert all(0 <= r.reach <= r.impressions for r in rows)


def test_stream_silver_equals_the_silver_rows_of_the_kept_events(spark, odd_dir):
    kept = {r.event_id: r for r in streams.stream_dedup(spark, odd_dir).collect()}
    rows = streams.stream_silver(spark, odd_dir).collect()
    assert len(rows) == len(kept)
    for r in rows:
        source = kept[r.event_id]
        assert (r.user_id, r.ad_id, r.event_type, r.timestamp) == (
            source.user_id, source.ad_id, source.event_type, source.timestamp
        )
        assert r.device_class is not None


def test_click_heavy_addresses_by_hour(spark):
    from datetime import timedelta

    from adpulse.streaming.events import hourly_click_heavy_ips
    from tests.rows import ts

    noon = ts("2025-05-10 12:00:00")
    # Made-up traffic: address, minutes after noon, clicks, impressions.
    traffic = [("10.0.0.1", 0, 3, 3), (" 10.0.0.2", 5, 2, 0), ("10.0.0.3", 9, 3, 4), ("10.0.0.1", 61, 2, 0), (None, 1, 9, 0), (" ", 1, 9, 0)]
    rows = [
        (ip, kind, noon + timedelta(minutes=at))
        for ip, at, clicks, shown in traffic
        for kind in ["click"] * clicks + ["impression"] * shown
    ]
    frame = spark.createDataFrame(rows, "ip_address string, event_type string, timestamp timestamp")
    found = [(r.ip_address, r.events, r.clicks) for r in hourly_click_heavy_ips(frame).collect()]
    assert found == [("10.0.0.1", 6, 3)]


def test_dedup_looks_up_only_batches_within_the_horizon(spark, monkeypatch):
    import json
    from datetime import timedelta

    from adpulse.schema import ENVELOPE_SCHEMA
    from adpulse.sources.topic import deal_topic, read_topic_files
    from adpulse.streaming import events as ev
    from tests.rows import ts

    # Made-up messages of one day: an event every hour, and a copy of each five minutes later.
    rows = []
    for hour in range(6):
        for minute in (0, 5):
            at = ts("2025-05-10 10:00:00") + timedelta(hours=hour, minutes=minute)
            event = {"event_id": f"e{hour}", "ad_id": "a", "event_type": "click", "timestamp": at.isoformat()}
            rows.append((None, json.dumps(event).encode(), "ad-events", 0, len(rows), at, 0))
    run = new_run_dir(spark, "test-horizon")
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(f"{run}/stored")
    deal_topic(spark, f"{run}/stored", f"{run}/topic", most=1)
    looked_up, find = [], ev._kept_ids

    def note(*args):
        kept = find(*args)
        looked_up.append({file.rsplit("/", 2)[1] for file in kept.inputFiles()} if kept else set())
        return kept

    monkeypatch.setattr(ev, "_kept_ids", note)
    ev.start_first_arrival_dedup(ev.counted_events(read_topic_files(spark, f"{run}/topic")), f"{run}/kept", f"{run}/c", available_now=True).awaitTermination()
    kept = spark.read.parquet(f"{run}/kept")
    assert sorted(r.offset for r in kept.collect()) == [0, 2, 4, 6, 8, 10]
    assert len(looked_up) == 12 and max(map(len, looked_up)) <= 1


def test_a_stream_with_little_state_splits_it_into_few_parts(spark):
    from adpulse.streaming.events import start_append, with_event_watermark
    from tests.rows import ts

    run = new_run_dir(spark, "test-state-parts")
    spark.createDataFrame([(ts("2025-05-10 10:00:00"),)], "timestamp timestamp").write.parquet(f"{run}/events")
    events = with_event_watermark(spark.readStream.schema("timestamp timestamp").parquet(f"{run}/events"))
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    query = start_append(events.groupBy("timestamp").count(), f"{run}/sink", f"{run}/c", available_now=True, state_parts=2)
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual
