"""File topics: a folder of Parquet files with topic rows.

A file topic stands in for a Kafka topic where no broker is at hand, and
serves as a durable hand-off between jobs.  Publishing appends files through
Spark's commit protocol, so a task retry never publishes a row twice.  A
streaming reader lists new files; its checkpoint records which files it has
read, which plays the part of committed offsets: a restart resumes after
the last file, and a reader with a fresh checkpoint replays from the start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import utc_instant
from tidewater.session import parallelism
from tidewater.sources.topics import TOPIC_COLUMNS, TOPIC_SCHEMA
from tidewater.streaming.sinks import AppendTable


# The end-of-input control message.
END_PARTITION = -1
END_TIME = "9000-01-01 00:00:00"


def without_control(df: DataFrame) -> DataFrame:
    """Drop end-of-input control messages."""
    return df.where(F.col("kafka_partition") != END_PARTITION)


def heartbeats(spark: SparkSession, per_second: int = 1) -> DataFrame:
    """An endless stream of control messages.  Joined to a topic by union,
    it keeps micro-batches and watermarks going while the topic is quiet."""
    beats = spark.readStream.format("rate").option("rowsPerSecond", per_second).option("numPartitions", 1).load()
    return beats.select(F.lit(END_PARTITION).cast("int").alias("kafka_partition"), F.col("value").alias("msg_offset"),
                        F.col("timestamp").alias("msg_ts"), F.lit(None).cast("string").alias("value"))


class FileTopic:
    def __init__(self, spark: SparkSession, path: str, schema: str = TOPIC_SCHEMA):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def publish(self, rows: DataFrame, max_rows_per_file: int | None = None) -> None:
        """Append topic rows (kafka_partition, msg_offset, msg_ts, value).
        ``max_rows_per_file`` bounds the rows a reader takes per file, and so
        per micro-batch when it reads one file per trigger."""
        if self.schema == TOPIC_SCHEMA:
            rows = rows.select(*TOPIC_COLUMNS)
        writer = rows.write.mode("append")
        if max_rows_per_file:
            writer = writer.option("maxRecordsPerFile", max_rows_per_file)
        writer.parquet(self.path)

    def publish_values(self, values: DataFrame, value: str = "value", partitions: int | None = None) -> None:
        """Publish keyless messages: each row's ``value`` becomes one message.
        A message's partition is the task that writes it and its offset a
        position within that task's output, as a producer without keys
        spreads messages.  Offsets go on after those published before."""
        df = values.select(F.col(value).cast("string").alias("value"))
        if partitions:
            df = df.repartition(partitions)
        pid = F.spark_partition_id()
        local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
        rows = df.withColumn("_mid", F.monotonically_increasing_id()).select(
            pid.alias("kafka_partition"), local.alias("msg_offset"),
            F.current_timestamp().alias("msg_ts"), "value")
        try:
            ends = self.read().groupBy("kafka_partition").agg((F.max("msg_offset") + 1).alias("_next"))
            rows = rows.join(F.broadcast(ends), "kafka_partition", "left").withColumn(
                "msg_offset", F.col("msg_offset") + F.coalesce("_next", F.lit(0)))
        except AnalysisException:
            pass  # nothing is published yet
        self.publish(rows)

    def close(self) -> None:
        """Mark the end of input with a control message whose time lies far
        in the future.  Event-time watermarks then pass every open window,
        so windowed jobs emit their last windows, as a bounded source does
        when it ends.  The control message has partition -1 and a NULL
        value; jobs treat it like any other row whose value is NULL."""
        marker = self.spark.range(1).select(
            F.lit(END_PARTITION).cast("int").alias("kafka_partition"),
            F.lit(-1).cast("bigint").alias("msg_offset"),
            utc_instant(END_TIME).alias("msg_ts"),
            F.lit(None).cast("string").alias("value"))
        self.publish(marker)

    def read(self) -> DataFrame:
        """Everything published so far, as a batch frame."""
        return self.spark.read.schema(self.schema).option("recursiveFileLookup", "true").parquet(self.path)

    def read_stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """A streaming frame of topic rows."""
        reader = self.spark.readStream.schema(self.schema).option("recursiveFileLookup", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(self.path)


class PublishedTopic(AppendTable):
    """A file topic that a stream publishes to, each input message once.

    A message comes with the ``key`` of the input it was made from.  Its
    partition follows from that key and its offset from the batch's number
    and its place in the batch, so a batch that is delivered again is either
    known and skipped, or published under the same offsets.  Inputs that an
    earlier batch published are left out.  One stream publishes to a topic;
    offsets rise from batch to batch, with gaps."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], partitions: int | None = None, **options):
        super().__init__(spark, path, key, **options)
        self.partitions = partitions or parallelism(spark)

    def _finished(self, rows: DataFrame, batch_id: int) -> DataFrame:
        place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
        return rows.repartition(self.partitions, *self.key).sortWithinPartitions(*self.key).select(
            *self.key, F.spark_partition_id().alias("kafka_partition"),
            (F.lit(batch_id << 33) + place).alias("msg_offset"), F.current_timestamp().alias("msg_ts"), "value")

    def messages(self) -> FileTopic:
        """The topic, for readers."""
        return FileTopic(self.spark, f"{self.path}/data")
