"""Packing keeps every token once; revisits find the latest earlier response."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adpulse.llm.packing import best_fit, pack
from adpulse.llm.revisits import resolve_revisits

LENGTHS = (16, 32, 64)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=80))
def test_every_piece_is_packed_once(sizes):
    bins = best_fit(np.array(sizes, dtype=np.int64), LENGTHS)
    assert sorted(p for _, places in bins for p in places) == list(range(len(sizes)))
    for length, places in bins:
        used = sum(sizes[p] for p in places)
        assert length == min(x for x in LENGTHS if x >= used)


def test_gaps_are_filled():
    sizes = np.random.default_rng(1).integers(1, 65, 4000)
    bins = best_fit(sizes, LENGTHS)
    assert sizes.sum() / sum(length for length, _ in bins) > 0.98


def test_documents_come_back_whole(documents, prose):
    texts = [prose(n) for n in (1, 5, 40, 400)] + [None, "", "é"] * 3
    docs = documents(texts)
    rows = pack(docs.unionByName(docs), lengths=LENGTHS, group=20).collect()
    pieces = sorted((d, s, n) for r in rows for d, s, n in zip(r.doc_ids, r.starts, r.tokens, strict=True))
    wanted = []
    for i, text in enumerate(texts):
        size = len((text or "").encode()) + 1
        wanted += 2 * [(i, s, min(64, size - s)) for s in range(0, size, 64)]
    assert pieces == sorted(wanted)
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert all(r.n_tokens == sum(r.tokens) <= r.length for r in rows)
    assert pack(docs.limit(0)).collect() == []
    assert pack(docs, tokens=F.lit(0)).collect() == []


RECORD = "record_id long, record_type string, url string, captured_at timestamp, status int, headers map<string,string>, refers_to string"
START = dt.datetime(2025, 5, 5, tzinfo=dt.timezone.utc)


def record(number, kind, url, hours, status=None, **headers):
    at = None if hours is None else START + dt.timedelta(hours=hours)
    return number, kind, url, at, status or (200 if kind == "response" else 304), {k.replace("_", "-"): v for k, v in headers.items()} or None, "clash"


def test_revisits(spark):
    page = "http://www.Example.org:80/a/?b=2&a=1&utm_source=x#top"
    rows = [
        record(1, "response", page, 0, ETag='"1"', Content_Type="text/html", Date="mon"),
        record(2, "revisit", "https://example.org/a?a=1&b=2", 1, etag='W/"1"', Date="tue", Content_Length="0"),
        record(3, "response", page, 2, status=404, ETag='"9"'),
        record(4, "revisit", page, 100, ETag='"1"'),
        record(5, "response", page, 101, ETag='"2"', Last_Modified="may"),
        record(6, "revisit", page, 102, ETag='"1"'),
        record(7, "revisit", page, 103, Last_Modified="may"),
        record(8, "revisit", page, 0),
        record(9, "revisit", None, 5), record(10, "revisit", page, None), record(11, "revisit", "http://other.org/", 5),
        record(12, "revisit", page, 200),
    ]
    got = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, RECORD)).collect()}
    assert {k: (r.refers_to, r.outcome) for k, r in got.items()} == {
        2: (1, "resolved"), 4: (1, "resolved"), 6: (None, "changed"), 7: (5, "resolved"), 8: (None, "missing"),
        9: (None, "missing"), 10: (None, "missing"), 11: (None, "missing"), 12: (5, "resolved"),
    }
    assert got[2].status == 200
    assert got[2].headers == {"etag": 'W/"1"', "content-type": "text/html", "date": "tue"}
    assert got[6].status == 304


def test_revisits_equal_a_plain_search(spark):
    draw = random.Random(6)
    rows = [record(i, draw.choice(["response", "revisit"]), draw.choice(["http://a/", "http://b/"]), draw.randrange(200)) for i in range(300)]
    for r in resolve_revisits(spark.createDataFrame(rows, RECORD)).collect():
        own = rows[r.record_id]
        earlier = [(x[3], x[0]) for x in rows if x[1] == "response" and x[2] == own[2] and x[3] < own[3]]
        assert r.refers_to == (max(earlier)[1] if earlier else None)
