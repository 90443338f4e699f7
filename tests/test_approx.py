"""Approximate answers against exact ones: reach, daily users, heavy hitters, quantiles, sample."""

from __future__ import annotations

import os
import random
from datetime import timedelta

from pyspark.sql import functions as F

from adpulse.jobs import batch, inputs
from adpulse.operators.approx import approx_reach, event_sample, heavy_users_approx
from adpulse.operators.metrics import reach
from adpulse.operators.sendlog import latency_quantiles
from tests.rows import silver_frame, ts


def test_approx_reach_is_close_to_exact(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    silver = inputs.silver_no_url(spark, data_dir)
    exact = {r.ad_id: r.reach for r in silver.groupBy("ad_id").agg(reach().alias("reach")).collect()}
    got = {r.ad_id: r.reach for r in approx_reach(silver).collect()}
    assert set(got) <= set(exact)
    # Every ad reaching a user is estimated within a few percent; an ad whose
    # impressions all lack a user reaches nobody.
    seen = [a for a, n in exact.items() if n >= 1]
    assert set(seen) <= set(got)
    assert max(abs(got[a] - exact[a]) / exact[a] for a in seen) <= 0.05
    assert all(got[a] == 0 for a in set(got) - set(seen))


def test_approx_daily_users_is_close_to_exact(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    exact = {r.event_date: (r.users, r.events) for r in batch.daily_active_users(spark, data_dir).collect()}
    got = {r.event_date: (r.users, r.events) for r in batch.approx_daily_users(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for day, (users, events) in got.items():
        assert events == exact[day][1]
        assert abs(users - exact[day][0]) <= 0.05 * exact[day][0] + 1


def test_heavy_users_keep_every_true_heavy_hitter(spark):
    rng = random.Random(21)
    start = ts("2025-05-01 00:00:00")
    rows = []
    # Made-up traffic: three users with 3%, 1.5% and 0.2% of the events, a
    # long tail, and NULL users that must not count.
    for i in range(20000):
        r = rng.random()
        user = "hot" if r < 0.03 else "warm" if r < 0.045 else "edge" if r < 0.047 else f"t{rng.randrange(5000)}"
        when = (start + timedelta(seconds=i)).strftime("%Y-%m-%d %H:%M:%S")
        rows.append((f"e{i}", None if i % 97 == 0 else user, "a", "impression", when, "1.1.1.1"))
    silver = silver_frame(spark, rows).repartition(7)
    exact = {r.user_id: r["count"] for r in silver.filter("user_id IS NOT NULL").groupBy("user_id").count().collect()}
    n = sum(exact.values())
    phi, eps = 0.001, 0.0002
    got = {r.user_id: r.events for r in heavy_users_approx(silver, phi, eps).collect()}
    for user, count in exact.items():
        if count >= phi * n:
            assert user in got, user
        if user in got:
            assert count - eps * n <= got[user] <= count
            assert count >= (phi - eps) * n


def test_latency_quantiles_are_within_rank_error(spark):
    rng = random.Random(4)
    values = [rng.expovariate(1 / 40.0) for _ in range(5000)]
    sends = spark.createDataFrame(
        [("POST", "send", v, 100, None) for v in values],
        "request_type string, name string, response_time double, response_length bigint, exception string",
    )
    row = latency_quantiles(sends).first()
    ordered = sorted(values)
    for q, got in ((0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)):
        rank = ordered.index(got) / len(ordered)
        assert abs(rank - q) <= 0.002


def test_event_sample_is_repeatable_and_near_one_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    silver = inputs.silver(spark, data_dir)
    first = {r.event_id for r in event_sample(silver).collect()}
    again = {r.event_id for r in event_sample(silver.repartition(13)).collect()}
    assert first == again
    total = silver.count()
    assert abs(len(first) - 0.01 * total) <= 4 * (0.01 * total) ** 0.5
    other_seed = {r.event_id for r in event_sample(silver, seed=99).collect()}
    assert other_seed != first
    assert silver.filter(F.col("event_id").isin(list(first))).count() == len(first)
