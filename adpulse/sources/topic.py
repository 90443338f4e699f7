"""The event topic: read it as a stream, publish events to it.

On a cluster the topic is a Kafka topic. The same jobs run against a folder
of Parquet files with the Kafka source's columns (key, value, topic,
partition, offset, timestamp, timestampType), which is how a replayed or
archived topic is stored; every downstream step sees identical columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.schema import ENVELOPE_SCHEMA

# Intake cap per micro-batch (messages), so a backlog is drained in steps
# that each fit one trigger interval.
MAX_PER_TRIGGER = 50_000
# Files that hold a micro-batch of a stored topic, so that as many tasks decode it.
FILES_PER_TRIGGER = 8
BATCHES_PER_RANGE = 4
TOPIC = "ad-events"
TOPIC_PARTITIONS = 10


def read_kafka_topic(
    spark: SparkSession,
    servers: str,
    topic: str = TOPIC,
    max_per_trigger: int | None = MAX_PER_TRIGGER,
    starting_offsets: str = "earliest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic from the earliest offset on first start.

    ``maxOffsetsPerTrigger`` caps every micro-batch; after a restart the
    checkpoint, not ``startingOffsets``, decides where reading resumes.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def deal_topic(spark: SparkSession, path: str, folder: str, most: int = MAX_PER_TRIGGER, files: int = 1) -> None:
    """Write a stored topic (one file or a folder of them) as files for ``read_topic_files``.

    Messages are put in arrival order and no ``files`` files hold more than ``most``, since a
    file source can cap its intake by files only. Only the last file of a sorted range may hold
    fewer than the others, so ranges of several micro-batches keep the number of micro-batches
    close to the least possible. Files are stamped in that order,
    because the source takes the oldest first. Called again with the same folder, it
    adds the messages that have arrived since.
    """
    stored = spark.read.schema(ENVELOPE_SCHEMA).parquet(path).select(*ENVELOPE_SCHEMA.names)
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    earlier: set[str] = set()
    if fs.exists(where):
        message = ["topic", "partition", "offset"]
        dealt = spark.read.schema(ENVELOPE_SCHEMA).parquet(folder).select(*message)
        stored = stored.join(dealt, message, "left_anti").select(*ENVELOPE_SCHEMA.names)
        earlier = {f.getPath().getName() for f in fs.listStatus(where)}
        if stored.isEmpty():
            return
    order = ["timestamp", "partition", "offset"]
    parts = max(1, -(-stored.count() // (BATCHES_PER_RANGE * most)))
    (
        stored.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .write.mode("append")
        .option("maxRecordsPerFile", most // files)
        .parquet(folder)
    )
    dealt_now = [f.getPath() for f in fs.listStatus(where) if f.getPath().getName() not in earlier]
    dealt_now.sort(key=lambda p: p.getName())
    start = fs.getFileStatus(where).getModificationTime() - 1000 * len(dealt_now)
    for place, file in enumerate(dealt_now):
        fs.setTimes(file, start + 1000 * place, -1)


def read_topic_files(spark: SparkSession, folder: str, files: int = 1) -> DataFrame:
    """Stream a folder written by ``deal_topic``, ``files`` files for each micro-batch."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).option("maxFilesPerTrigger", files)
    return reader.parquet(folder).select(*ENVELOPE_SCHEMA.names)


def read_whole_topic(spark: SparkSession, path: str) -> DataFrame:
    """Stream a stored topic (a file or a folder) as it is, all of it in one micro-batch.

    For topics with no more messages than a micro-batch may have: nothing needs to be dealt out.
    """
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(where).isFile():
        # A file source reads folders only.
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder).select(*ENVELOPE_SCHEMA.names)
    return reader.parquet(path).select(*ENVELOPE_SCHEMA.names)


def key_partition(key_col: str = "key", partitions: int = TOPIC_PARTITIONS):
    """Partition of a message by its key: equal keys always share a partition.

    Kafka's own partitioner hashes keys differently; only the co-location of
    one key's messages is promised, not a particular partition number.
    A NULL key hashes to a fixed value, so keyless messages also stay together.
    """
    return F.pmod(F.xxhash64(F.col(key_col)), F.lit(partitions)).cast("int")


def write_kafka_topic(
    messages: DataFrame,
    servers: str,
    topic: str = TOPIC,
    options: dict[str, str] | None = None,
) -> None:
    """Publish ``key``/``value`` rows to Kafka, batched and compressed.

    The Kafka sink waits for every send's acknowledgement and fails the task
    on a failed delivery, so a lost message fails the job instead of
    vanishing; Spark's task retry then sends the partition again.
    """
    writer = (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("kafka.acks", "all")
        .option("kafka.linger.ms", "5")
        .option("kafka.compression.type", "lz4")
        .option("kafka.delivery.timeout.ms", "120000")
    )
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def write_topic_files(messages: DataFrame, path: str, partitions: int = TOPIC_PARTITIONS) -> None:
    """Store ``key``/``value`` rows as a topic folder, one sub-folder per partition.

    Rows are shuffled once, clustered by partition number so each task writes
    few files; adaptive execution splits a partition that holds a large share
    of the messages (one hot key) over several tasks. The write is a single job: Spark's commit protocol makes a
    failed task's files invisible, so a message is written once or the job
    fails.
    """
    out = messages.select("key", "value").withColumn("partition", key_partition("key", partitions))
    (
        out.hint("rebalance", "partition")
        .write.mode("errorifexists")
        .partitionBy("partition")
        .parquet(path)
    )


def read_topic_files_back(spark: SparkSession, path: str) -> DataFrame:
    """Messages of a topic folder written by ``write_topic_files``."""
    return spark.read.parquet(path).select("key", "value", F.col("partition").cast("int"))
