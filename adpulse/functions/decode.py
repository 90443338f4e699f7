"""Decoding of topic messages into typed events.

Rules: field names match exactly; unknown fields are ignored; a missing or
JSON-null field is NULL; a number, boolean, object or array in a text field
keeps its JSON text; the event time is ISO 8601 (with ``Z``, an offset, or
no zone meaning UTC) or a JSON number of epoch seconds, anything else NULL.
A payload that is NULL, empty or not one JSON object gives NULL everywhere:
text after the object, single quotes and ``NaN`` are not JSON. All of it runs
in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.schema import EVENT_FIELDS, TEXT_FIELDS


def payload_text(value: Column) -> Column:
    """The payload bytes read as UTF-8 text."""
    return value.cast("string")


STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$"
# One object of quoted texts without brackets, backslashes or, outside of quotes, digits: it has no
# number and ends where its only brace closes. What repeats never backtracks, so long texts need no stack.
PLAIN_PATTERN = r'^\s*+\{(?:[^"0-9\[\]{}]*+"[^"\\\[\]{}]*+")*+[^"0-9\[\]{}]*+\}\s*+$'
NUMBER_KINDS = ("BIGINT", "DECIMAL", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")


def _is_number(value: Column) -> Column:
    return F.substring_index(F.schema_of_variant(value), "(", 1).isin(*NUMBER_KINDS)


def _event_time(text: Column, value: Column) -> Column:
    """ISO 8601 text or epoch seconds as an instant; anything else is NULL."""
    seconds = F.try_variant_get(value, "$", "decimal(38,6)")
    micros = (seconds * 1_000_000).cast("decimal(38,0)").try_cast("bigint")
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp")).when(_is_number(value), F.timestamp_micros(micros))


def _once(df: DataFrame, keep: list[str], **columns: Column) -> DataFrame:
    """``keep`` and new columns, each worked out once per row.

    Spark puts the expression of a plain column wherever the column is used, filters
    included, and would parse a payload again for each use. It doesn't look through ``inline``.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def decode_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Envelopes to events: the eight fields, after the envelope columns in ``keep``.

    The message ``timestamp`` clashes with the event's, so keep it under
    another name first (for example with ``ingest_ts``).

    A payload is read twice: its fields as text, and as variants, which keep long numbers
    exact. Once it stands in a list and once in an object, as the parser passes over what
    follows the closing bracket: no text after a payload can close both. Most payloads hold
    quoted texts only, without numbers or inner brackets: those are read as text alone.
    """
    keep = keep or []
    as_text = ", ".join(f"`{name}`: string" for name in EVENT_FIELDS)
    as_variant = ", ".join(f"`{name}`: variant" for name in EVENT_FIELDS)
    text, plain = F.col("_text"), F.col("_plain")
    read = payload_text(F.col("value"))
    parsed = _once(messages, keep, _text=read, _plain=F.coalesce(read.rlike(PLAIN_PATTERN), F.lit(False)))
    parsed = _once(
        parsed,
        [*keep, "_plain"],
        _listed=F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<struct<{as_text}>>", STRICT),
        _held=F.when(~plain, F.from_json(F.concat(F.lit('{"event":'), text, F.lit("}")), f"struct<event: struct<{as_variant}>>", STRICT)),
    )
    # In a step of its own: the JVM runs code of more than 8,000 bytes in one method without compiling it.
    held = F.when(F.size("_listed") == 1, F.col("_held.event"))
    is_event = (F.size("_listed") == 1) & (F.col("_plain") | held.isNotNull())
    parsed = _once(parsed, keep, _texts=F.when(is_event, F.get("_listed", F.lit(0))), _values=held)
    texts, values = F.col("_texts"), F.col("_values")
    fields = {
        name: F.when(values.isNotNull() & _is_number(values[name]), F.to_json(values[name])).otherwise(texts[name]) for name in TEXT_FIELDS
    }
    return _once(parsed, keep, **fields, timestamp=_event_time(texts["timestamp"], values["timestamp"]))
