"""Sessions, double clicks and click attribution against plain-Python versions."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import pytest

from adpulse.operators.behaviour import click_attribution, double_clicks, user_sessions
from tests.rows import as_utc, seconds, silver_frame, ts

# Hand-made events: gaps just under, at and over the limits, equal times,
# hour and day borders, a NULL user and one very active user.
EVENTS = [
    ("e01", "u1", "a1", "impression", "2025-05-10 09:59:00", "1.1.1.1"),
    ("e02", "u1", "a1", "click", "2025-05-10 09:59:03", "1.1.1.1"),
    ("e03", "u1", "a1", "click", "2025-05-10 09:59:08", "1.1.1.1"),
    ("e04", "u1", "a1", "click", "2025-05-10 10:00:10", "1.1.1.1"),
    ("e05", "u1", "a2", "impression", "2025-05-10 10:30:10", "1.1.1.1"),
    ("e06", "u1", "a2", "click", "2025-05-10 11:00:10", "1.1.1.1"),
    ("e07", "u1", "a2", "click", "2025-05-10 11:30:11", "1.1.1.1"),
    ("e08", "u2", "a1", "impression", "2025-05-10 23:50:00", "2.2.2.2"),
    ("e09", "u2", "a1", "impression", "2025-05-10 23:50:00", "2.2.2.2"),
    ("e10", "u2", "a1", "click", "2025-05-11 00:10:00", "2.2.2.2"),
    ("e11", "u2", "a1", "click", "2025-05-11 23:55:00", "2.2.2.2"),
    ("e12", "u2", "a1", "click", "2025-05-12 00:10:01", "2.2.2.2"),
    ("e13", None, "a1", "click", "2025-05-10 10:00:00", "3.3.3.3"),
    ("e14", None, "a1", "click", "2025-05-10 10:00:01", "3.3.3.3"),
    ("e15", "u3", "a3", "click", "2025-05-10 12:00:00", "4.4.4.4"),
    ("e16", "u3", "a3", "click", "2025-05-10 12:00:00", "4.4.4.4"),
    ("e17", "u3", "a3", "click", "2025-05-10 12:00:05", "4.4.4.4"),
    ("e18", "u3", "a3", "impression", "2025-05-10 12:00:05", "4.4.4.4"),
    ("e19", "u4", "a4", "click", "2025-05-10 08:00:00", "5.5.5.5"),
]
# A busy user spread over many hours, with 29- and 31-minute gaps.
_BUSY_START = ts("2025-05-13 00:00:00")
for i in range(60):
    minute = i * 29 if i < 30 else 30 * 29 + (i - 29) * 31
    when = _BUSY_START + timedelta(minutes=minute)
    EVENTS.append(
        (f"b{i:03d}", "busy", "a9", "impression" if i % 3 else "click",
         when.strftime("%Y-%m-%d %H:%M:%S"), "9.9.9.9")
    )


def _events():
    out = []
    for e in EVENTS:
        out.append(dict(event_id=e[0], user_id=e[1], ad_id=e[2], event_type=e[3], timestamp=ts(e[4])))
    return out


def _expected_sessions(gap=1800):
    by_user = defaultdict(list)
    for e in _events():
        if e["user_id"] is not None:
            by_user[e["user_id"]].append(e)
    result = set()
    for user, evs in by_user.items():
        evs.sort(key=lambda e: (e["timestamp"], e["event_id"]))
        groups = []
        for e in evs:
            if not groups or seconds(e["timestamp"], groups[-1][-1]["timestamp"]) > gap:
                groups.append([])
            groups[-1].append(e)
        for g in groups:
            start, end = g[0]["timestamp"], g[-1]["timestamp"]
            result.add((user, start, end, len(g), sum(e["event_type"] == "click" for e in g),
                        len({e["ad_id"] for e in g}), seconds(end, start)))
    return result


def test_user_sessions_match_plain_python(spark):
    got = user_sessions(silver_frame(spark, EVENTS)).collect()
    rows = {
        (r.user_id, as_utc(r.session_start), as_utc(r.session_end), r.events, r.clicks, r.ads,
         r.duration_seconds)
        for r in got
    }
    assert len(rows) == len(got)
    assert rows == _expected_sessions()


def test_double_clicks_match_plain_python(spark):
    clicks = defaultdict(list)
    for e in _events():
        if e["event_type"] == "click" and e["user_id"] is not None:
            clicks[(e["user_id"], e["ad_id"])].append(e)
    expected = set()
    for evs in clicks.values():
        evs.sort(key=lambda e: (e["timestamp"], e["event_id"]))
        for prev, cur in zip(evs, evs[1:]):
            gap = seconds(cur["timestamp"], prev["timestamp"])
            if gap <= 5:
                expected.add((cur["event_id"], prev["event_id"], gap))
    got = double_clicks(silver_frame(spark, EVENTS)).collect()
    assert {(r.event_id, r.prev_event_id, r.gap_seconds) for r in got} == expected
    assert ("e03", "e02", 5.0) in expected and ("e17", "e16", 5.0) in expected


def test_click_attribution_matches_plain_python(spark):
    evs = [e for e in _events() if e["user_id"] is not None]
    expected = set()
    for c in evs:
        if c["event_type"] != "click":
            continue
        before = [
            i for i in evs
            if i["event_type"] == "impression" and i["user_id"] == c["user_id"]
            and i["ad_id"] == c["ad_id"] and i["timestamp"] <= c["timestamp"]
        ]
        # The latest impression wins; at equal times the smaller event id.
        best = min(before, key=lambda i: (-i["timestamp"].timestamp(), i["event_id"]), default=None)
        if best is not None and seconds(c["timestamp"], best["timestamp"]) <= 86400:
            expected.add((c["event_id"], best["event_id"], seconds(c["timestamp"], best["timestamp"])))
        else:
            expected.add((c["event_id"], None, None))
    got = click_attribution(silver_frame(spark, EVENTS)).collect()
    assert len(got) == len(expected)
    assert {(r.click_event_id, r.impression_event_id, r.seconds_to_click) for r in got} == expected
    # Past midnight the day before is still searched; past a day nothing is found.
    assert ("e10", "e08", 1200.0) in expected
    assert ("e12", None, None) in expected


@pytest.mark.parametrize("gap", [60, 1740, 1800, 1860])
def test_session_gap_is_a_parameter(spark, gap):
    got = user_sessions(silver_frame(spark, EVENTS), gap_seconds=gap).collect()
    assert {
        (r.user_id, as_utc(r.session_start), r.events) for r in got
    } == {(s[0], s[1], s[3]) for s in _expected_sessions(gap)}
