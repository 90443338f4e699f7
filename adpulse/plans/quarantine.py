"""Judge quarantined messages again after accepting other spellings of field names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.decode import decode_messages, payload_text
from adpulse.operators.validate import status_column
from adpulse.plans.merge import STORED_SILVER_SCHEMA, changed_rows, refresh_gold, stored_silver_rows
from adpulse.plans.staged import Change, Table, change_tables, in_partitions
from adpulse.schema import EVENT_FIELDS

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Rejected messages as received, by the day on which they arrived.
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("reason", T.StringType()),
        T.StructField("arrived", T.DateType()),
    ]
)


def quarantine_rows(judged: DataFrame) -> DataFrame:
    """Rejects among validated messages, as the quarantine table stores them."""
    rejects = judged.filter("status <> 'valid'")
    return rejects.select("partition", "offset", "ingest_ts", "value", F.col("status").alias("reason"), F.to_date("ingest_ts").alias("arrived"))


def with_known_names(value: Column) -> Column:
    """The payload with fields added that it has only under another spelling (``EVENT_ID``).

    Spellings differ in ASCII case alone; of several, the smallest by code point counts.
    Fields under their own name stay as they are, as does what is no JSON object.
    """
    text = payload_text(value)
    names, values = F.json_object_keys(text), F.from_json(text, "map<string, variant>")

    def missing(field: str) -> Column:
        """The field as JSON under its own name, if only another spelling is there."""
        other = F.array_min(F.filter(names, lambda name: F.translate(name, UPPER, LOWER) == field))
        found = F.when(~F.array_contains(names, field), other)
        item = F.coalesce(F.to_json(F.element_at(values, found)), F.lit("null"))
        return F.when(found.isNotNull(), F.concat(F.lit(f'"{field}":'), item, F.lit(","))).otherwise("")

    extra, rest = F.concat(*map(missing, EVENT_FIELDS)), F.regexp_replace(text, r"^[ \t\n\r]*\{", "")
    return F.when(extra != "", F.concat(F.lit("{"), extra, rest).cast("binary")).otherwise(value)


def judge_again(quarantined: DataFrame) -> DataFrame:
    """Add ``new_status`` and the event fields as they are decoded now."""
    renamed = quarantined.withColumnRenamed("value", "raw").withColumn("value", with_known_names(F.col("raw")))
    kept = [c for c in quarantined.columns if c != "value"]
    decoded = decode_messages(renamed, keep=[*kept, "raw"]).withColumn("new_status", status_column())
    return decoded.withColumnRenamed("raw", "value")


def replay_quarantine(spark: SparkSession, quarantine: Table, silver_path: str, gold_path: str, suffixes: DataFrame, stage: str) -> bool:
    """Move messages that are valid now from quarantine to silver, and bring gold in line.

    The others stay in quarantine under the reason that they have now. Both tables change
    together: after a stop, the next run completes the move. Tells if anything changed.
    """
    silver = Table("silver", silver_path, "event_date", STORED_SILVER_SCHEMA)
    held: list[DataFrame] = []

    def plan() -> dict[str, Change]:
        judged = judge_again(quarantine.read(spark)).persist()
        kept = silver.read(spark).filter("event_id is not null")
        recovered = stored_silver_rows(judged.filter("new_status = 'valid'").select(*EVENT_FIELDS), suffixes)
        changes = changed_rows(kept, recovered).persist()
        held.extend([judged, changes])
        days = judged.filter("new_status <> reason").select("arrived").distinct()
        staying = judged.filter("new_status <> 'valid'").withColumn("reason", F.col("new_status"))
        touched = changes.select("event_date").union(changes.select("replaces").filter("replaces is not null")).distinct()
        others = in_partitions(kept, touched).join(changes.select("event_id"), "event_id", "left_anti")
        return {
            "quarantine": Change(days, in_partitions(staying, days)),
            "silver": Change(touched, others.select(*kept.columns).unionByName(changes.select(*kept.columns))),
        }

    def gold(touched: DataFrame) -> None:
        refresh_gold(spark, silver_path, gold_path, [r[0] for r in touched.collect()])

    changed = change_tables(spark, stage, [quarantine, silver], plan, gold)
    for frame in held:
        frame.unpersist()
    return changed
