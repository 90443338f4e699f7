"""Change several stored tables so that a stop part way is completed by running again.

All new contents are worked out and staged first, while the tables are untouched. Then the
changed partitions are replaced one table after the other. A mark tells that the stage is
complete, another that all tables are done. Whoever runs the job after a stop finds the
first without the second and repeats the replacing, which gives the same tables again.
Afterwards the stage is emptied, so it keeps no copy of any row.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.sources.files import names_in, write_text

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


class Table(NamedTuple):
    """A Parquet table below ``path``, partitioned by the column ``by``."""

    name: str
    path: str
    by: str
    schema: T.StructType

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path).select(*self.schema.names)


class Change(NamedTuple):
    """All rows that the partitions in ``touched`` (one column) will have."""

    touched: DataFrame
    rows: DataFrame


def in_partitions(rows: DataFrame, touched: DataFrame) -> DataFrame:
    """Rows of the given partitions, the one without a value included.

    There is one value for each partition, so the list is as short as the table's folder.
    """
    by = touched.columns[0]
    values = [r[0] for r in touched.distinct().collect()]
    found = F.col(by).isin([v for v in values if v is not None])
    return rows.filter(found | F.col(by).isNull() if None in values else found)


def staged_rows(spark: SparkSession, stage: str, table: Table) -> DataFrame:
    """What the touched partitions will hold, in the order in which it was staged.

    Rows were staged file by file from the table, so each task meets few partitions and can
    write them as they are: nothing needs to be shuffled to keep the number of files low.
    """
    return spark.read.schema(table.schema).parquet(f"{stage}/{table.name}/rows")


def _replace(spark: SparkSession, stage: str, table: Table) -> None:
    rows = staged_rows(spark, stage, table)
    touched = spark.read.schema(T.StructType([table.schema[table.by]])).parquet(f"{stage}/{table.name}/touched")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(table.by).parquet(table.path)
    # Spark leaves partitions alone for which there is no row.
    written = {r[0] for r in rows.select(table.by).distinct().collect()}
    nothing = spark.createDataFrame([], T.StructType([f for f in table.schema if f.name != table.by]))
    for value in {r[0] for r in touched.collect()} - written:
        nothing.write.mode("overwrite").parquet(f"{table.path}/{table.by}={NO_VALUE if value is None else value}")


def change_tables(
    spark: SparkSession,
    stage: str,
    tables: list[Table],
    plan: Callable[[], dict[str, Change]],
    afterwards: Callable[[DataFrame], None] | None = None,
) -> bool:
    """Replace partitions of ``tables`` by what ``plan`` returns for each; tells if anything changed.

    ``afterwards`` gets the touched partitions of the last table, to bring what depends on it
    in line; it is repeated after a stop and must bear that. An earlier change that was stopped
    is completed first. ``stage`` belongs to these tables, and one change runs at a time.
    """

    def marks(kind: str) -> int:
        return sum(name.startswith(kind) for name in names_in(spark, f"{stage}/marks"))

    def complete() -> None:
        for table in tables:
            _replace(spark, stage, table)
        if afterwards:
            last = tables[-1]
            afterwards(spark.read.schema(T.StructType([last.schema[last.by]])).parquet(f"{stage}/{last.name}/touched"))
        # Marked first: replacing again from an emptied stage would lose rows. The next change overwrites what is left.
        write_text(spark, f"{stage}/marks/done-{marks('done'):08}", "")
        for table in tables:
            spark.createDataFrame([], table.schema).write.mode("overwrite").parquet(f"{stage}/{table.name}/rows")

    if marks("ready") > marks("done"):
        complete()
    changes = plan()
    for table in tables:
        change = changes[table.name]
        change.touched.distinct().write.mode("overwrite").parquet(f"{stage}/{table.name}/touched")
        change.rows.select(*table.schema.names).write.mode("overwrite").parquet(f"{stage}/{table.name}/rows")
    if all(spark.read.parquet(f"{stage}/{table.name}/touched").isEmpty() for table in tables):
        return False
    write_text(spark, f"{stage}/marks/ready-{marks('ready'):08}", "")
    complete()
    return True
