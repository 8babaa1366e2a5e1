"""Message topics as DataFrames.

A topic row has four columns: ``kafka_partition``, ``msg_offset``,
``msg_ts`` (producer time) and ``value`` (the message text).  The pair
(kafka_partition, msg_offset) names one message; a consumer that restarts
may read a message again, so readers offer :func:`distinct_messages`.

Topics come from Kafka (``format("kafka")``, needs the Kafka connector on
the class path), from a topic dump stored as a table, or from a file topic
(see :mod:`tidewater.streaming.topics`).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import parallelism

TOPIC_SCHEMA = "kafka_partition INT, msg_offset BIGINT, msg_ts TIMESTAMP, value STRING"
TOPIC_COLUMNS = ["kafka_partition", "msg_offset", "msg_ts", "value"]
MESSAGE_KEY = ["kafka_partition", "msg_offset"]

# Options of Kafka consumers and producers that Spark's Kafka source and
# sink manage themselves and reject when passed through.
_MANAGED_BY_SPARK = {"auto.offset.reset", "key.deserializer", "value.deserializer", "key.serializer",
                     "value.serializer", "enable.auto.commit", "group.id"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table stored as ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks (default: the
    cluster's parallelism) before CPU-heavy decoding.

    A large input already has more file splits than cores and is returned
    as is; a small file (one Parquet row group is one task) is dealt
    round-robin so that parsing uses every core."""
    want = min_partitions or parallelism(df.sparkSession)
    try:
        have = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df if have >= want else df.repartition(want)


def distinct_messages(df: DataFrame, key: Iterable[str] = MESSAGE_KEY) -> DataFrame:
    """One row per message.

    Rows equal in ``key`` are copies of one message (a re-read after a
    consumer restart) and are equal in every column, so every column of
    ``df`` must be a function of the message (its decode, a filter on it).
    Copies are then whole-row duplicates, and a plain ``distinct`` removes
    them with a hash aggregate and a map-side step, where de-duplicating on
    the key alone would need a sort-based ``first`` per column.

    Apply it after narrowing the rows (decoding, filtering): the shuffle
    then moves fewer bytes."""
    cols = set(df.columns)
    missing = [k for k in key if k not in cols]
    if missing:
        raise ValueError(f"message key columns missing: {missing}")
    return df.distinct()


def kafka_options(client_options: Mapping[str, str]) -> dict[str, str]:
    """Pass Kafka client settings (servers, SASL, SSL, ...) through to
    Spark's Kafka source under the ``kafka.`` prefix, leaving out the ones
    Spark manages itself."""
    out = {}
    for k, v in client_options.items():
        if k.removeprefix("kafka.") in _MANAGED_BY_SPARK:
            continue
        out[k if k.startswith("kafka.") else f"kafka.{k}"] = v
    return out


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Kafka source rows to topic rows; the value is read as UTF-8 text."""
    return df.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"),
        F.col("value").cast("string").alias("value"),
    )


def read_kafka(spark: SparkSession, topic: str, client_options: Mapping[str, str],
               starting: str = "earliest", streaming: bool = True, min_partitions: int | None = None,
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Read a Kafka topic as topic rows.

    ``starting`` is used on a fresh start only; a streaming query resumes
    from the offsets in its checkpoint.  A topic has few partitions (six
    here), so offset ranges are split into at least ``min_partitions``
    tasks (default: the cluster's parallelism) and decoding uses every
    core.  ``max_offsets_per_trigger`` bounds a micro-batch."""
    reader = spark.readStream if streaming else spark.read
    reader = reader.format("kafka").option("subscribe", topic).option("startingOffsets", starting)
    reader = reader.option("minPartitions", str(min_partitions or parallelism(spark)))
    if streaming and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in kafka_options(client_options).items():
        reader = reader.option(k, v)
    return from_kafka_rows(reader.load())


def write_kafka(values: DataFrame, topic: str, client_options: Mapping[str, str], value: str = "value") -> None:
    """Publish a column as keyless Kafka messages (batch write).  Set
    ``enable.idempotence`` in the client options so producer retries do not
    duplicate messages."""
    writer = values.select(F.col(value).cast("string").alias("value")).write.format("kafka").option("topic", topic)
    for k, v in kafka_options(client_options).items():
        writer = writer.option(k, v)
    writer.save()


def read_topic(spark: SparkSession, data_dir: str, name: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """A topic dump stored as a table, as topic rows.

    Client ``options`` are accepted for interface parity with
    :func:`read_kafka`; they never change which rows are read."""
    _ = kafka_options(options or {})
    return read_table(spark, data_dir, name).select(*TOPIC_COLUMNS)
