"""Traffic series: the hour-of-day forecast against a flat baseline, and the alarm on a spike."""

from __future__ import annotations

import math
import random
from datetime import timedelta

from adpulse.operators.traffic import anomaly_alerts, traffic_forecast
from tests.rows import silver_frame, ts


def _cycle_events(days: int = 10, spike_at: int | None = None):
    """Made-up traffic with a strong daily cycle and mild noise; one hour can be a spike."""
    rng = random.Random(8)
    start = ts("2025-05-01 00:00:00")
    rows = []
    n = 0
    for h in range(days * 24):
        hour = h % 24
        expected = 20 + 15 * math.sin(2 * math.pi * hour / 24)
        count = max(0, int(expected + rng.gauss(0, 1.5)))
        if spike_at is not None and h == spike_at:
            count *= 6
        for _ in range(count):
            when = start + timedelta(hours=h, seconds=rng.randrange(3600))
            rows.append((f"e{n}", f"u{n % 50}", "a", "impression", when.strftime("%Y-%m-%d %H:%M:%S"), "1.1.1.1"))
            n += 1
    return rows


def test_forecast_beats_a_flat_baseline_on_later_days(spark):
    out = traffic_forecast(silver_frame(spark, _cycle_events())).collect()
    later = [r for r in out if r.history_days >= 3]
    assert later
    mean = sum(r.events for r in out) / len(out)
    forecast_error = sum(abs(r.events - r.forecast) for r in later) / len(later)
    flat_error = sum(abs(r.events - mean) for r in later) / len(later)
    assert forecast_error < 0.3 * flat_error, (forecast_error, flat_error)
    assert all(r.lower <= r.forecast <= r.upper for r in later)
    assert all(r.forecast is None for r in out if r.history_days == 0)


def test_alarm_fires_on_a_spike_and_stays_quiet_otherwise(spark):
    spike = 7 * 24 + 5
    alerts = anomaly_alerts(silver_frame(spark, _cycle_events(spike_at=spike))).collect()
    start = ts("2025-05-01 00:00:00")
    spike_hour = start + timedelta(hours=spike)
    hours = {a.hour_start.replace(tzinfo=start.tzinfo): a.direction for a in alerts}
    assert hours.get(spike_hour) == "high"
    # The daily cycle itself stays inside three deviations of the previous day.
    assert len(hours) == 1
