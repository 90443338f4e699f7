"""Avro binary encoding of the flat event record, without header or fingerprint.

Record schema: the eight fields in order; each text field is the union
[null, string], the event time the union [null, long timestamp-micros].
A union writes its branch index (0 for null, 1 for a value) as a zig-zag
varint, a string its byte length as a zig-zag varint and then its UTF-8
bytes, a long its zig-zag varint.

Encoding is built from Spark expressions (bit shifts, hex, binary concat),
so it runs inside whole-stage code generation. Decoding walks variable
length fields one after another, which SQL expressions cannot express
without repeating work, so it runs per Arrow batch in ``mapInArrow``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.schema import EVENT_FIELDS, TEXT_FIELDS

# A long needs at most ten 7-bit groups.
_MAX_VARINT_BYTES = 10

AVRO_SCHEMA_JSON = (
    '{"type":"record","name":"AdEvent","fields":['
    + ",".join(f'{{"name":"{c}","type":["null","string"]}}' for c in TEXT_FIELDS)
    + ',{"name":"timestamp","type":["null",{"type":"long","logicalType":"timestamp-micros"}]}]}'
)


def _zigzag(v: Column) -> Column:
    return F.shiftleft(v, 1).bitwiseXOR(F.shiftright(v, 63))


def _varint_hex(z: Column) -> Column:
    """Hex text of the varint bytes of an (unsigned) zig-zag value."""
    pieces = []
    for i in range(_MAX_VARINT_BYTES):
        rest = F.shiftrightunsigned(z, 7 * i)
        more = F.shiftrightunsigned(z, 7 * (i + 1)) != 0
        byte = rest.bitwiseAND(F.lit(0x7F)).bitwiseOR(F.when(more, F.lit(0x80)).otherwise(F.lit(0)))
        piece = F.lpad(F.hex(byte), 2, "0")
        pieces.append(piece if i == 0 else F.when(rest != 0, piece).otherwise(F.lit("")))
    return F.concat(*pieces)


def _null_or(value_bytes: Column, is_null: Column) -> Column:
    return F.when(is_null, F.unhex(F.lit("00"))).otherwise(value_bytes)


def avro_value(events: DataFrame) -> Column:
    """The Avro bytes of each event row."""
    parts = []
    for c in TEXT_FIELDS:
        text = F.col(c).cast("binary")
        length = F.octet_length(F.col(c)).cast("long")
        head = F.unhex(F.concat(F.lit("02"), _varint_hex(_zigzag(length))))
        parts.append(_null_or(F.concat(head, text), F.col(c).isNull()))
    micros = F.unix_micros(F.col("timestamp"))
    ts = F.unhex(F.concat(F.lit("02"), _varint_hex(_zigzag(micros))))
    parts.append(_null_or(ts, F.col("timestamp").isNull()))
    return F.concat(*parts)


def encode_avro(events: DataFrame) -> DataFrame:
    """Events with their Avro bytes in column ``avro``."""
    return events.select(avro_value(events).alias("avro"), *EVENT_FIELDS)


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    shift = 0
    acc = 0
    while True:
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
    return (acc >> 1) ^ -(acc & 1), pos


def _decode_record(buf: bytes) -> list:
    pos = 0
    out: list = []
    for _ in TEXT_FIELDS:
        branch, pos = _read_long(buf, pos)
        if branch == 0:
            out.append(None)
            continue
        n, pos = _read_long(buf, pos)
        out.append(buf[pos : pos + n].decode("utf-8"))
        pos += n
    branch, pos = _read_long(buf, pos)
    if branch == 0:
        out.append(None)
    else:
        micros, pos = _read_long(buf, pos)
        out.append(micros)
    if pos != len(buf):
        raise ValueError("trailing bytes after an Avro event record")
    return out


_DECODED = pa.schema(
    [pa.field("avro", pa.binary())]
    + [pa.field(c, pa.string()) for c in TEXT_FIELDS]
    + [pa.field("_micros", pa.int64())]
)


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch.column("avro").to_pylist()
        rows = [_decode_record(v) if v is not None else [None] * len(EVENT_FIELDS) for v in values]
        cols = [pa.array(values, pa.binary())] + [
            pa.array([r[i] for r in rows], _DECODED.field(i + 1).type) for i in range(len(EVENT_FIELDS))
        ]
        yield pa.RecordBatch.from_arrays(cols, schema=_DECODED)


def decode_avro(messages: DataFrame, col: str = "avro") -> DataFrame:
    """Decode ``col`` back into the eight event fields, keeping the bytes."""
    raw = messages.select(F.col(col).alias("avro"))
    ddl = "avro binary, " + ", ".join(f"{c} string" for c in TEXT_FIELDS) + ", _micros bigint"
    decoded = raw.mapInArrow(_decode_batches, schema=ddl)
    return decoded.select(
        "avro", *TEXT_FIELDS, F.timestamp_micros(F.col("_micros")).alias("timestamp")
    )
