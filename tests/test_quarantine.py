"""Messages that a wider reading of field names brings back from quarantine."""

from __future__ import annotations

import os

import pytest

from adpulse.functions.decode import decode_messages
from adpulse.plans.layers import gold_build, silver_build
from adpulse.plans.quarantine import judge_again
from adpulse.plans.staged import Table

REST = '"ad_id": "a", "event_type": "click", "timestamp": "2025-05-10T12:00:00Z"'


def test_other_spellings_are_read_if_the_name_is_missing(spark):
    payloads = {  # made-up messages
        '{"EVENT_ID": "e1", %s}' % REST: ("valid", "e1"),
        ' \n{"Event_Id": "small", "EVENT_ID": "first", %s}' % REST: ("valid", "first"),
        '{"EVENT_ID": "other", "event_id": null, %s}' % REST: ("missing_event_id", None),
        '{"EVENT_ID": 12345678901234567890, %s}' % REST: ("valid", "12345678901234567890"),
        '{"EVENT_ID": "a\\"b$1", %s}' % REST: ("valid", 'a"b$1'),
        '{"EVENT_ID": "e", %s} more' % REST: ("malformed", None),
        '{"EVENTİD": "e", %s}' % REST: ("missing_event_id", None),
        "not json": ("malformed", None),
        "[1]": ("malformed", None),
    }
    rows = spark.createDataFrame([(k, p.encode()) for k, p in enumerate(payloads)], "k int, value binary")
    got = {r.k: (r.new_status, r.event_id) for r in judge_again(rows).collect()}
    assert [got[k] for k in range(len(payloads))] == list(payloads.values())
    assert judge_again(spark.createDataFrame([(None,)], "value binary")).first().new_status == "malformed"


def rows(frame, columns):
    return sorted((tuple(r) for r in frame.select(*columns).collect()), key=repr)
