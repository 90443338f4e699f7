"""Number the rows of sorted groups without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.components import saved


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``place``, the 0-based position of each row within its group.

    Rows are sorted over the whole cluster by ``group`` (never null) and ``order``, so a
    large group lies in several partitions. What the partitions before hold of a group is
    known from one small row for each group and partition.
    """
    ordered = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ordered = saved(ordered.withColumn("_at", F.monotonically_increasing_id()), "ordered")
    ordered = ordered.withColumn("_part", F.shiftright("_at", 33))
    runs = ordered.groupBy(group, "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    place = F.col("_at") - F.col("_first") + F.col("_before")
    return ordered.join(runs, [group, "_part"]).select(*rows.columns, place.alias("place"))
