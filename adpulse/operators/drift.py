"""Schema drift: which top-level fields senders really put into payloads.

Each payload is scanned once per Arrow batch (Python's JSON reader keeps
repeated names and the kind of every value, which Spark's JSON functions
either reject or hide); the scan emits one small row per (message, field)
and Spark does the counting, so the work spreads over all tasks.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.schema import EVENT_FIELDS

_FIELD_KINDS = pa.schema([pa.field("field", pa.string()), pa.field("kinds", pa.list_(pa.string()))])


def json_kind(value) -> str:
    """The JSON kind of a decoded value."""
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, float)):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


def _not_json(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def payload_fields(value: bytes | None) -> dict[str, set[str]]:
    """Field name to the kinds of its values, for a payload holding one JSON object.

    Anything else (not UTF-8, not JSON, not an object) gives no fields.
    """
    if value is None:
        return {}
    try:
        text = value.decode("utf-8")
        # Only the kind of a number counts, so one of any length can be a float.
        pairs = json.loads(text, object_pairs_hook=lambda kv: ("__pairs__", kv), parse_int=float, parse_constant=_not_json)
    except (UnicodeDecodeError, ValueError, RecursionError):
        return {}
    if not (isinstance(pairs, tuple) and pairs and pairs[0] == "__pairs__"):
        return {}
    fields: dict[str, set[str]] = {}
    for name, val in pairs[1]:
        kind = "object" if isinstance(val, tuple) and val and val[0] == "__pairs__" else json_kind(val)
        fields.setdefault(name, set()).add(kind)
    return fields


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names: list[str] = []
        kinds: list[list[str]] = []
        for value in batch.column("value").to_pylist():
            for name, ks in payload_fields(value).items():
                names.append(name.encode("utf-8", "replace").decode("utf-8"))
                kinds.append(sorted(ks))
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array(kinds, pa.list_(pa.string()))], schema=_FIELD_KINDS
        )


def schema_drift(messages: DataFrame) -> DataFrame:
    """One row per top-level payload field: messages carrying it, known, kinds."""
    pairs = messages.select("value").mapInArrow(_scan, schema="field string, kinds array<string>")
    agg = pairs.groupBy("field").agg(
        F.count("*").alias("messages"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("kinds")))).alias("kinds"),
    )
    return agg.select(
        "field", "messages", F.col("field").isin(*EVENT_FIELDS).alias("known"), "kinds"
    )
