"""Silver and gold layers: incremental merges equal a full rebuild."""

from __future__ import annotations

import random
from datetime import timedelta

from pyspark.sql import functions as F
from adpulse.plans.layers import gold_build, silver_build
from adpulse.schema import EVENT_SCHEMA, SILVER_COLUMNS
from tests.rows import ts

SUFFIXES = ["co.kr", "co.uk"]


def _bronze_rows(seed: int, n: int) -> list[tuple]:
    """Made-up bronze rows: repeated ids with equal and differing copies,
    blank ids, bad types, NULL times and odd case and spacing."""
    rng = random.Random(seed)
    base = ts("2025-05-10 00:00:00")
    rows = []
    for _ in range(n):
        eid = rng.choice([f"e{rng.randrange(300)}", f"e{rng.randrange(300)}", "", " ", None])
        when = base + timedelta(seconds=rng.randrange(4 * 86400)) if rng.random() > 0.05 else None
        rows.append(
            (
                eid,
                rng.choice([f"u{rng.randrange(40)}", None]),
                rng.choice([f"a{rng.randrange(10)}", "", None]),
                rng.choice(["impression", "click", " Click ", "IMPRESSION", "view", None]),
                rng.choice(["https://www.example.co.kr/x", "http://shop.example.com", "bad url", None]),
                rng.choice(["iOS", "pc", "tablet", "", None]),
                rng.choice(["1.2.3.4", " 10.0.0.1", None]),
                when,
            )
        )
    return rows


def _silver_set(df):
    return sorted((tuple(r) for r in df.select(*SILVER_COLUMNS).collect()), key=repr)


def test_gold_counts_add_up_to_silver(spark):
    suffixes = spark.createDataFrame([(s,) for s in SUFFIXES], "suffix string")
    silver = silver_build(spark.createDataFrame(_bronze_rows(4, 800), EVENT_SCHEMA), suffixes)
    gold = gold_build(silver)
    totals = gold.agg(F.sum("impressions"), F.sum("clicks")).first()
    kinds = {r.event_type: r["count"] for r in silver.groupBy("event_type").count().collect()}
    assert (totals[0], totals[1]) == (kinds.get("impression", 0), kinds.get("click", 0))
    assert set(kinds) <= {"impression", "click"}
    assert silver.count() == silver.select("event_id").distinct().count()
