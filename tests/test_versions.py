"""Versions of the layers, erasure of users and staged changes, with stops at every step."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.jobs import inputs, layers
from adpulse.plans import staged
from adpulse.plans.erasure import erase_users
from adpulse.plans.layers import gold_build, silver_build
from adpulse.plans.staged import Table
from adpulse.schema import EVENT_SCHEMA, GOLD_COLUMNS, SILVER_COLUMNS
from adpulse.session import new_run_dir
from tests.test_layers import SUFFIXES


class Stopped(Exception):
    """Stands for a process that is killed at some step."""


def rows(frame, columns):
    return sorted((tuple(r) for r in frame.select(*columns).collect()), key=repr)


@pytest.fixture
def suffixes(spark):
    return spark.createDataFrame([(s,) for s in SUFFIXES], "suffix string")


def expected(spark, suffixes, received):
    silver = silver_build(spark.createDataFrame(received, EVENT_SCHEMA), suffixes)
    return rows(silver, SILVER_COLUMNS), rows(gold_build(silver), GOLD_COLUMNS)


def test_gold_versions_follow_the_days_of_arrival(spark, data_root):
    odd = os.path.join(data_root, "odd")
    root = new_run_dir(spark, "test-days")
    got = rows(layers.gold_versions(spark, odd, root), ["as_of", "event_date", "impressions", "clicks"])
    received = inputs.messages(spark, odd)
    days = sorted({r[0] for r in received.select(F.to_date("timestamp")).collect()})
    for day in (days[0], days[len(days) // 2], days[-1]):
        bronze = layers.decode_messages(received.filter(F.to_date("timestamp") <= F.lit(day)))
        gold = gold_build(silver_build(bronze, inputs.suffixes(spark, odd))).groupBy("event_date").agg(F.sum("impressions"), F.sum("clicks"))
        assert [r[1:] for r in got if r[0] == day] == sorted(map(tuple, gold.collect()), key=repr)
    assert {r[0] for r in got} == set(days)
    assert rows(layers.gold_versions(spark, odd, root), ["as_of", "event_date", "impressions", "clicks"]) == got


def stored_users(root):
    """Users in any Parquet file below a folder, read without Spark."""
    found = set()
    for folder, _, names in os.walk(root):
        for name in names:
            if name.endswith(".parquet") and "user_id" in pq.read_schema(f"{folder}/{name}").names:
                found |= set(pq.ParquetFile(f"{folder}/{name}").read(["user_id"])["user_id"].to_pylist())
    return found


def erase(spark, root, bronze, suffixes, users):
    frame = spark.createDataFrame([(u,) for u in users], "user_id string")
    return erase_users(spark, frame, bronze, f"{root}/silver", f"{root}/gold", suffixes, f"{root}/stage")


def lone_day(user, event="alone"):
    return event, user, "a1", "click", None, "pc", None, dt.datetime(2025, 6, 1, 12, tzinfo=dt.timezone.utc)
