"""Avro and JSON encodings: exact round trips, and the payload field report."""

from __future__ import annotations

import json
import re

from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.avro import decode_avro, encode_avro
from adpulse.functions.decode import PLAIN_PATTERN, decode_messages
from adpulse.functions.encode import encode_json
from adpulse.jobs import inputs
from adpulse.operators.drift import payload_fields, schema_drift
from adpulse.schema import EVENT_FIELDS, EVENT_SCHEMA
from adpulse.streaming.events import counted_events
from adpulse.streaming.ingest import validated_rows
from tests.rows import ts

# Made-up events for the test: NULL fields, empty and non-ASCII text, long
# text, times before 1970, with and without a fraction of a second.
ODD_EVENTS = [
    ("e1", "u1", "a1", "impression", "https://www.example.com/a?b=c", "iOS", "1.2.3.4",
     ts("2025-05-10 09:59:00")),
    ("e2", None, None, None, None, None, None, None),
    ("", "", "", "", "", "", "", ts("1969-12-31 23:59:59.999999")),
    ("é漢字🙂", "ü" * 300, "a" * 5000, "CLICK ", " http://x.y ", "pc", " 10.0.0.1 ",
     ts("2025-05-10 09:59:00.000001")),
    (None, None, None, None, None, None, None, ts("1900-01-01 00:00:00")),
    ("e6", "u6", "a6", "click", "h", "tablet", "256.1.1.1", ts("2262-04-11 23:47:16.854775")),
]


def _events(spark):
    return spark.createDataFrame(ODD_EVENTS, EVENT_SCHEMA)


def test_avro_round_trip_is_exact(spark):
    events = _events(spark)
    back = decode_avro(encode_avro(events)).select(*EVENT_FIELDS)
    assert sorted(back.collect(), key=str) == sorted(events.collect(), key=str)


def test_avro_bytes_follow_the_binary_encoding(spark):
    # One event with all fields set: union index 1, zig-zag lengths, UTF-8.
    row = [("e", "u", "a", "click", "s", "d", "i", ts("1970-01-01 00:00:00.000001"))]
    got = encode_avro(spark.createDataFrame(row, EVENT_SCHEMA)).first().avro
    text = b"".join(b"\x02\x02" + c.encode() for c in ["e", "u", "a"])
    text += b"\x02\x0a" + b"click" + b"".join(b"\x02\x02" + c.encode() for c in ["s", "d", "i"])
    assert bytes(got) == text + b"\x02\x02"
    null_row = [(None,) * 8]
    got = encode_avro(spark.createDataFrame(null_row, EVENT_SCHEMA)).first().avro
    assert bytes(got) == b"\x00" * 8


def test_json_messages_decode_back_to_the_events(spark):
    events = _events(spark)
    messages = encode_json(events)
    keys = {bytes(r.key) if r.key is not None else None for r in messages.collect()}
    assert keys == {None if u is None else u.encode() for u in [e[1] for e in ODD_EVENTS]}
    back = decode_messages(messages).select(*EVENT_FIELDS)
    assert sorted(back.collect(), key=str) == sorted(events.collect(), key=str)


def test_json_payload_leaves_out_null_fields(spark):
    messages = encode_json(_events(spark)).collect()
    texts = [bytes(m.value).decode() for m in messages]
    assert '{"timestamp":"1900-01-01T00:00:00+00:00"}' in texts
    first = json.loads(next(t for t in texts if '"e1"' in t))
    assert list(first) == EVENT_FIELDS
    assert first["timestamp"] == "2025-05-10T09:59:00+00:00"


def test_payload_fields_keep_repeated_names_and_kinds():
    # Made-up payloads: repeated keys, wrong kinds, not JSON, not an object.
    assert payload_fields(b'{"a": 1, "a": "x", "b": null, "c": {"d": 1}}') == {
        "a": {"number", "string"}, "b": {"null"}, "c": {"object"}
    }
    assert payload_fields(b"[1, 2]") == {}
    assert payload_fields(b"not json") == {}
    assert payload_fields(b"\xff\xfe") == {}
    assert payload_fields(None) == {}
    assert payload_fields(b"{}") == {}


def test_schema_drift_counts_messages_per_field(spark):
    values = [b'{"event_id": "1", "extra": 1}', b'{"event_id": 2, "event_id": "3"}', b"oops", None,
              b'{"Event_ID": "x"}']
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("value", T.BinaryType())]))
    got = {r.field: (r.messages, r.known, list(r.kinds)) for r in schema_drift(df).collect()}
    assert got == {
        "event_id": (2, True, ["number", "string"]),
        "extra": (1, False, ["number"]),
        "Event_ID": (1, False, ["string"]),
    }



def test_generated_decoding_code_is_small_enough_to_be_compiled(spark, small_dir, capsys):
    messages = inputs.messages(spark, small_dir)
    for decoded in (decode_messages(messages), validated_rows(messages), counted_events(messages)):
        decoded.explain("codegen")
        sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
        # The JVM interprets longer methods, which takes twice the time.
        assert sizes and max(sizes) <= 8000


def test_plain_payloads_are_told_apart_and_decode_alike(spark):
    # Made-up payloads, some of them broken on purpose: (payload, is it plain, its event id).
    payloads = [
        ('{"event_id": "e1", "timestamp": "2025-05-10T09:59:00Z"}', True, "e1"),
        (' {"event_id": "e2", "site_url": null}\n', True, "e2"),
        ('{"event_id": "' + "x" * 200_000 + '"}', True, "x" * 200_000),
        ('{"event_id": "e3"', False, None),
        ('{"event_id": "e3",}', True, None),
        ('{"event_id": 12345678901234567890123}', False, "12345678901234567890123"),
        ('{"event_id": "e4", "timestamp": 1746871140}', False, "e4"),
        ('{"event_id": "e5"} {"event_id": "e6"}', False, None),
        ('{"event_id": "e5"}] x', False, None),
        ('{"event_id": "a\\"b"}', False, 'a"b'),
        ('{"event_id": "{e7}"}', False, "{e7}"),
        (None, None, None),
    ]
    rows = [(n, None if text is None else text.encode()) for n, (text, *_) in enumerate(payloads)]
    messages = spark.createDataFrame(rows, "n int, value binary")
    plain = messages.select("n", F.col("value").cast("string").rlike(PLAIN_PATTERN)).collect()
    assert [is_plain for _, is_plain in sorted(plain)] == [is_plain for _, is_plain, _ in payloads]
    found = {r.n: r for r in decode_messages(messages, keep=["n"]).collect()}
    assert [found[n].event_id for n in range(len(payloads))] == [event_id for *_, event_id in payloads]
    assert [n for n, r in found.items() if r.timestamp is not None] == [0, 6]
