"""Odd payloads, long chains, repeated merges and other edges of the jobs.

All messages and rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from adpulse.functions.decode import decode_messages
from adpulse.functions.url import with_url_parts
from adpulse.jobs import streams
from adpulse.operators.drift import schema_drift
from adpulse.operators.graph import user_ip_components
from adpulse.operators.traffic import anomaly_alerts
from adpulse.operators.validate import with_status
from adpulse.schema import EVENT_FIELDS, EVENT_SCHEMA
from adpulse.session import new_run_dir
from adpulse.sources.topic import deal_topic, read_topic_files

NOON = dt.datetime(2025, 5, 10, 12, tzinfo=dt.timezone.utc)


def decoded(spark, *payloads):
    rows = spark.createDataFrame([(i, p.encode()) for i, p in enumerate(payloads)], "n int, value binary")
    out = decode_messages(rows, keep=["n"]).withColumn("micros", F.unix_micros("timestamp"))
    return [r.asDict() for r in out.orderBy("n").collect()]


@pytest.mark.parametrize(
    "payload",
    ['{"event_id": "a"} xyz', '{"event_id": "a"}{"event_id": "b"}', "{'event_id': 'a'}", '{"event_id": NaN}', "[1]", "1", "", "null",
     '{"event_id": "a"}]', '{"event_id": "a"}}', '{"event_id": "a"}],[{"event_id": "b"}', '{"event_id": "a"},"event":{"event_id": "b"}'],
)
def test_payloads_that_are_not_one_object(spark, payload):
    assert not any(v for k, v in decoded(spark, payload)[0].items() if k != "n")


def test_numbers_and_times(spark):
    rows = decoded(
        spark,
        '{"event_id": 12345678901234567890123.75, "user_id": 123, "ad_id": true, "site_url": {"b": 1, "a": [2]}, "timestamp": 1746871200.5}',
        '{"timestamp": "12:30:00"}',
        '{"timestamp": "2025-05-10T10:00:00 Asia/Seoul"}',
        '{"timestamp": "2025-05-10T19:00:00+09:00"}',
        '{"timestamp": "2025-05-10T10:00:00"}',
        '{"timestamp": "2025-02-31T10:00:00Z"}',
        '{"timestamp": true, "event_id": null}',
    )
    assert [rows[0][c] for c in ("event_id", "user_id", "ad_id", "site_url")] == ["12345678901234567890123.75", "123", "true", '{"b":1,"a":[2]}']
    ten = 1746871200_000000
    assert [r["micros"] for r in rows] == [ten + 500_000, None, None, ten, ten, None, None]


def test_payloads_are_parsed_once_whatever_uses_the_fields(spark):
    made = spark.createDataFrame([(b'{"event_id": "a"}',)], "value binary")
    plan = with_status(decode_messages(made)).filter("status = 'valid'")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 2


def test_missing_event_type_is_rejected(spark):
    row = [("e", "u", "a", None, None, None, None, NOON)]
    assert with_status(spark.createDataFrame(row, EVENT_SCHEMA)).first().status == "bad_event_type"


def test_long_query_text_stays_whole(spark):
    url = spark.range(1).select(F.concat(F.lit("http://a.test/?"), F.repeat(F.lit("x"), 2_000_000)).alias("site_url"))
    suffixes = spark.createDataFrame([("co.test",)], "suffix string")
    assert with_url_parts(url, suffixes).select(F.length("query")).first()[0] == 2_000_000


def test_long_chain_of_users_settles(spark):
    # The two smallest ids stand at opposite ends of the chain.
    names = ["u0000", *[f"u{i:04}" for i in range(2, 300)], "u0001"]
    rows = [(u, f"10.0.{k // 250}.{k % 250}") for i, u in enumerate(names) for k in (i, i + 1)]
    found = user_ip_components(spark.createDataFrame(rows, "user_id string, ip_address string")).collect()
    assert {(r.component, r.component_users) for r in found} == {("u0000", 300)}


def test_drift_counts_any_number_and_name(spark):
    payloads = ['{"a": %s}' % ("9" * 5000), '{"\\ud800": 1}', '{"a": NaN}']
    rows = spark.createDataFrame([(p.encode(),) for p in payloads], "value binary")
    assert {(r.field, r.messages) for r in schema_drift(rows).collect()} == {("a", 1), ("?", 1)}


def test_alerts_with_a_wrong_clock(spark):
    hours = [NOON + dt.timedelta(hours=h) for h in range(30) for _ in range(5)]
    times = [dt.datetime(1, 1, 2, tzinfo=dt.timezone.utc), *hours, dt.datetime(9999, 12, 30, tzinfo=dt.timezone.utc)]
    seconds = [(int((t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds()),) for t in times]
    events = spark.createDataFrame(seconds, "s long").select(F.timestamp_seconds("s").alias("timestamp"))
    found = {r.s: (r.events, r.direction) for r in anomaly_alerts(events).withColumn("s", F.unix_seconds("hour_start")).collect()}
    assert found[seconds[1][0]] == (5, "high")
    assert found[seconds[-1][0] // 3600 * 3600] == (1, "high")


def event(key, at, ad="a"):
    return key, "u", ad, "click", "http://x.test/", "pc", "10.0.0.1", at


def test_capped_batches_of_a_folder_and_a_file(spark, small_dir):
    run = new_run_dir(spark, "topic-test")
    stored = spark.read.parquet(f"{small_dir}/ad_messages.parquet")
    stored.repartition(3).write.parquet(f"{run}/data/ad_messages.parquet")
    deal_topic(spark, f"{run}/data/ad_messages.parquet", f"{run}/dealt", most=100)
    sizes, last = [], []

    def note(batch, _):
        row = batch.agg(F.count("*"), F.min(F.unix_micros("timestamp")), F.max(F.unix_micros("timestamp"))).first()
        sizes.append(row[0])
        assert not last or row[1] >= last[-1]
        last.append(row[2])

    read_topic_files(spark, f"{run}/dealt").writeStream.foreachBatch(note).option("checkpointLocation", f"{run}/c").trigger(availableNow=True).start().awaitTermination()
    assert sum(sizes) == stored.count()
    assert max(sizes) <= 100
    whole, folder = streams.bronze_ingest(spark, small_dir), streams.bronze_ingest(spark, f"{run}/data")
    assert whole.count() == stored.count()
    assert folder.exceptAll(whole).isEmpty()


def test_bronze_goes_on_where_it_stopped(spark, small_dir):
    from adpulse.streaming.ingest import ingest_bronze

    run = new_run_dir(spark, "restart-test")
    deal_topic(spark, f"{small_dir}/ad_messages.parquet", f"{run}/all", most=120)
    files = sorted(f for f in os.listdir(f"{run}/all") if f.endswith(".parquet"))
    os.makedirs(f"{run}/topic")
    for part in (files[:2], files[2:]):
        for name in part:
            shutil.copy2(f"{run}/all/{name}", f"{run}/topic/{name}")
        query = ingest_bronze(read_topic_files(spark, f"{run}/topic"), f"{run}/bronze", f"{run}/c", available_now=True)
        query.awaitTermination()
    found = spark.read.schema(EVENT_SCHEMA).parquet(f"{run}/bronze")
    wanted = decode_messages(spark.read.parquet(f"{small_dir}/ad_messages.parquet"))
    assert found.count() == wanted.count()
    assert found.select(*EVENT_FIELDS).exceptAll(wanted).isEmpty()

