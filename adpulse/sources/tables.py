"""Stored layer tables: append a stream to a table, read a layer back.

The table format is a parameter. ``parquet`` needs nothing beyond Spark;
``delta`` needs the Delta Lake package on the cluster. Paths are any Hadoop
file-system URI (object stores included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# Trigger interval of the continuous ingest.
TRIGGER_INTERVAL = "10 seconds"


def append_table(
    df: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    trigger: str | None = TRIGGER_INTERVAL,
    available_now: bool = False,
    partition_by: list[str] | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start appending a streaming DataFrame to a table.

    The checkpoint holds the read offsets and the sink's commit log, so a
    restart resumes after the last committed micro-batch and a batch that
    was written but not committed is written again without doubling rows.
    ``available_now`` drains what is there in capped micro-batches and stops.
    """
    writer = (
        df.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start(path)


def query_id(batch: DataFrame) -> str:
    """The id of the stream that a micro-batch belongs to; it is kept in the checkpoint."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def write_messages_once(rows: DataFrame, path: str, query: str, batch_id: int) -> None:
    """Store a micro-batch's messages in a folder of their own, ``batch_id=<query>-<number>``.

    A repeated micro-batch replaces its folder. A stream with a new checkpoint may read
    messages again that an earlier stream stored in the same table: those are left out, by
    partition and offset. Only offsets from the batch's first one on are looked up.
    """
    spark = rows.sparkSession
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    others = [f"{path}/{n}" for n in names if n.startswith("batch_id=") and not n.startswith(f"batch_id={query}-")]
    first = rows.agg(F.min("offset")).first()[0] if others else None
    if first is not None:
        stored = spark.read.schema("partition int, offset long").parquet(*others).filter(F.col("offset") >= first)
        rows = rows.join(stored, ["partition", "offset"], "left_anti").select(*rows.columns)
    rows.write.mode("overwrite").parquet(f"{path}/batch_id={query}-{batch_id}")


def read_layer(spark: SparkSession, path: str, fmt: str = "parquet", streaming: bool = False,
               schema=None) -> DataFrame:
    """Read one layer as the input of the next, as a batch or as a stream.

    A streaming read of a Parquet folder needs its schema; it is taken from
    the stored files when not given.
    """
    if streaming:
        reader = spark.readStream.format(fmt)
        if schema is None and fmt == "parquet":
            schema = spark.read.parquet(path).schema
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(path)
    return spark.read.format(fmt).load(path)
