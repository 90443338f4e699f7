"""The hourly traffic alarm on a live stream.

Hours are counted under the watermark. Once it passes an hour's end, that hour is judged
against the 24 before it, also when it had no event at all: a stateful processor sets a
timer for the end of the next hour, so silence raises an alarm as well. What it keeps is
one count for each of the last 24 hours.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

HOUR_MS = 3_600_000
LOOKBACK = 24
SIGMAS = 3
# The state is a count for each open hour and one series; every part of it costs a Python worker in each micro-batch.
STATE_PARTS = 4
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
JUDGED_HOURS = "hour_start timestamp, events long, baseline_mean double, direction string"


class HourlyAlarm(StatefulProcessor):
    """Judges each closed hour once, in order, and returns it with the mean of its past."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("hours", "first long, hour long, counts string")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        """Take the counts of closed hours; timers judge them."""
        new = {int(start.timestamp() * 1000): int(n) for part in rows for start, n in zip(part["hour_start"], part["events"], strict=True)}
        if self.state.exists():
            first, hour, counts = self._load()
        else:
            first, hour, counts = min(new), min(new), {}
            self.handle.registerTimer(first + HOUR_MS)
        self.state.update((min(first, *new), min(hour, *new), json.dumps(counts | new)))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        """Judge all hours that have closed, in order, and wake up at the end of the next one."""
        first, hour, counts = self._load()
        closed, judged = timerValues.getCurrentWatermarkInMs(), []
        while hour + HOUR_MS <= closed:
            past = [counts.get(hour - k * HOUR_MS, 0) for k in range(1, LOOKBACK + 1)]
            if hour in counts or any(past):
                judged.append(self._judge(hour, counts.get(hour, 0), past if hour >= first + LOOKBACK * HOUR_MS else None))
                hour += HOUR_MS
            else:  # nothing happened for a day: go on with the next event, if there is one
                hour = min([h for h in counts if h > hour], default=closed - closed % HOUR_MS)
        kept = {h: n for h, n in counts.items() if h >= hour - LOOKBACK * HOUR_MS}
        self.state.update((first, hour, json.dumps(kept)))
        self.handle.registerTimer(hour + HOUR_MS)
        if judged:
            yield pd.DataFrame(judged, columns=["hour_start", "events", "baseline_mean", "direction"])

    def close(self) -> None:
        pass

    def _load(self) -> tuple[int, int, dict[int, int]]:
        """The first hour of the series, the next one to judge, and the counts since a day before it."""
        first, hour, counts = self.state.get()
        return first, hour, {int(h): n for h, n in json.loads(counts).items()}

    @staticmethod
    def _judge(hour: int, events: int, past: list[int] | None) -> tuple:
        start = pd.Timestamp(hour, unit="ms")
        if past is None:
            return start, events, None, None
        total, squares = sum(past), sum(n * n for n in past)
        apart = LOOKBACK * events - total
        alarm = apart**2 > SIGMAS**2 * (LOOKBACK * squares - total**2)
        return start, events, total / LOOKBACK, ("high" if apart > 0 else "low") if alarm else None


def judge_live_hours(events: DataFrame) -> DataFrame:
    """All closed hours of a stream with a watermark on ``timestamp``, those with an alarm marked."""
    events.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    hours = events.groupBy(F.window("timestamp", "1 hour").alias("hour")).agg(F.count("*").alias("events"))
    hours = hours.select(F.lit("all").alias("series"), F.window_time("hour").alias("closed"), F.col("hour.start").alias("hour_start"), "events")
    return hours.groupBy("series").transformWithStateInPandas(
        HourlyAlarm(), outputStructType=JUDGED_HOURS, outputMode="Append", timeMode="EventTime"
    )
