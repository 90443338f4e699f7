"""Erase users from bronze, silver and gold on their request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.plans.merge import STORED_SILVER_SCHEMA, refresh_gold, stored_silver_rows
from adpulse.plans.staged import Change, Table, change_tables, in_partitions


def erase_users(
    spark: SparkSession, users: DataFrame, bronze: Table, silver_path: str, gold_path: str, suffixes: DataFrame, stage: str
) -> bool:
    """Remove every row of ``users`` (column ``user_id``, exact text) from all three layers.

    Only partitions that hold such rows are rewritten. If silver had kept a user's copy of an
    event, the next valid copy that is left in bronze takes its place, as a new build would
    have it. Rows without a user stay. Erasing unknown users, or the same again, changes
    nothing; a run that was stopped is completed by the next one. Tells if anything changed.
    """
    users = users.filter("user_id is not null").select("user_id").distinct().persist()
    users.count()  # Spark then knows how few they are and sends them to the layers, which need no shuffle.
    held = [users]
    silver = Table("silver", silver_path, "event_date", STORED_SILVER_SCHEMA)

    def plan() -> dict[str, Change]:
        received, kept = bronze.read(spark), silver.read(spark).filter("event_id is not null")
        hit = received.join(users, "user_id", "left_semi").select(bronze.by).distinct()
        remaining = received.join(users, "user_id", "left_anti")
        lost = kept.join(users, "user_id", "left_semi").select("event_id", "event_date").persist()
        back = stored_silver_rows(remaining.join(lost, "event_id", "left_semi"), suffixes).persist()
        held.extend([lost, back])
        touched = lost.select("event_date").union(back.select("event_date")).distinct()
        staying = in_partitions(kept, touched).join(users, "user_id", "left_anti")
        return {
            "bronze": Change(hit, in_partitions(received, hit).join(users, "user_id", "left_anti")),
            "silver": Change(touched, staying.select(*kept.columns).unionByName(back)),
        }

    def gold(touched: DataFrame) -> None:
        refresh_gold(spark, silver_path, gold_path, [r[0] for r in touched.collect()])

    changed = change_tables(spark, stage, [bronze, silver], plan, gold)
    for frame in held:
        frame.unpersist()
    return changed
