"""Topic-level jobs: reading, copies, offsets, counters and rebalancing.

These work on any of the five topic tables (``telemetry_msgs``,
``shopping_lines``, ``monitoring_msgs``, ``station_reports``,
``counter_msgs``), whose rows are (kafka_partition, msg_offset, msg_ts,
value).
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.inventory import json_fields
from tidewater.functions.time import processing_time
from tidewater.operators import generators
from tidewater.operators.ordered import next_value, with_row_index
from tidewater.sources.topics import MESSAGE_KEY, TOPIC_COLUMNS, distinct_messages, read_table, read_topic, spread

TOPIC_TABLES = ["telemetry_msgs", "shopping_lines", "monitoring_msgs", "station_reports", "counter_msgs"]


def topic_value_read(spark: SparkSession, data_dir: str, topic: str = "counter_msgs",
                     client_options: Mapping[str, str] | None = None) -> DataFrame:
    """Each message once, value unchanged, with partition, offset and time."""
    return distinct_messages(read_topic(spark, data_dir, topic, client_options))


def _all_topics(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    frames = [read_table(spark, data_dir, t).select(F.lit(t).alias("topic"), *columns) for t in TOPIC_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def replay_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages present more than once in a topic table, with the copy count."""
    rows = _all_topics(spark, data_dir, MESSAGE_KEY)
    counts = rows.groupBy("topic", *MESSAGE_KEY).agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") > 1)


def offset_range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: offset range, distinct offsets, holes, time range."""
    rows = _all_topics(spark, data_dir, ["kafka_partition", "msg_offset", "msg_ts"])
    per_offset = rows.groupBy("topic", *MESSAGE_KEY).agg(F.min("msg_ts").alias("t0"), F.max("msg_ts").alias("t1"))
    agg = per_offset.groupBy("topic", "kafka_partition").agg(
        F.min("msg_offset").alias("min_offset"), F.max("msg_offset").alias("max_offset"),
        F.count(F.lit(1)).alias("messages"), F.min("t0").alias("first_ts"), F.max("t1").alias("last_ts"))
    return agg.select("topic", "kafka_partition", "min_offset", "max_offset", "messages",
                      (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing"),
                      "first_ts", "last_ts")


JSON_TOPICS = ["telemetry_msgs", "monitoring_msgs", "station_reports", "brand_change_msgs"]


def field_inventory(messages: DataFrame) -> DataFrame:
    """Fields of JSON messages ``(topic, kafka_partition, msg_offset, msg_ts,
    value)`` with their types: in how many messages they occur, and when first
    and last.

    Most messages of a topic have the same set of fields, so messages are
    counted by set before the sets are taken apart."""
    read = messages.select("topic", *MESSAGE_KEY, "msg_ts", json_fields("value").alias("fields"))
    sets = distinct_messages(read).groupBy("topic", "fields").agg(
        F.count(F.lit(1)).alias("messages"), F.min("msg_ts").alias("first_ts"), F.max("msg_ts").alias("last_ts"))
    return sets.select("topic", "messages", "first_ts", "last_ts", F.inline("fields")).groupBy("topic", "path", "type").agg(
        F.sum("messages").alias("messages"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))


def topic_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of the JSON topics, declared in a schema or not, so that a
    changed message format is noticed."""
    frames = [spread(read_table(spark, data_dir, t)).select(F.lit(t).alias("topic"), *TOPIC_COLUMNS) for t in JSON_TOPICS]
    return field_inventory(reduce(DataFrame.unionByName, frames))


COUNTER_PATTERN = r"^element-([0-9]+)\z"


def counter_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of counter numbers missing between the least and greatest seen."""
    msgs = read_table(spark, data_dir, "counter_msgs")
    digits = F.regexp_extract("value", COUNTER_PATTERN, 1)
    ok = F.col("value").rlike(COUNTER_PATTERN)
    n = F.when(ok, digits.try_cast("bigint"))
    nums = msgs.select(n.alias("n")).where(F.col("n").isNotNull()).distinct()
    scanned = next_value(nums, "n", "next_n")
    gaps = scanned.where(F.col("next_n") - F.col("n") > 1)
    return gaps.select((F.col("n") + 1).alias("gap_start"), (F.col("next_n") - 1).alias("gap_end"),
                       (F.col("next_n") - F.col("n") - 1).alias("missing"))


def counter_generate(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    """Counter strings element-0 .. element-(n-1); n defaults to ten times the
    distinct counter messages."""
    if n is None:
        n = 10 * distinct_messages(read_table(spark, data_dir, "counter_msgs").select(*MESSAGE_KEY)).count()
    return generators.counter(spark, n)


def processing_time_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each counter message with the time it was processed."""
    msgs = distinct_messages(read_table(spark, data_dir, "counter_msgs").select(*MESSAGE_KEY, "value"))
    return msgs.withColumn("pts", processing_time())


def rebalance_exact(df: DataFrame, n: int) -> DataFrame:
    """Spread rows over ``n`` partitions whose sizes differ by at most one.

    Rows take consecutive global positions (see ``with_row_index``) and go
    to partition ``position mod n``.  Hash partitioning is steered by a key
    chosen per target partition: the smallest integer whose hash lands
    there."""
    spark = df.sparkSession
    indexed = with_row_index(df, "_pos")
    probe = spark.range(0, 64 * n).select(F.col("id").alias("k"), F.pmod(F.hash("id"), F.lit(n)).alias("p"))
    keys = {p: k for p, k in probe.groupBy("p").agg(F.min("k").alias("k")).collect()}
    if len(keys) < n:
        raise ValueError("no hash key found for some partition")
    # The key must have the probed type: the hash of an INT differs from
    # that of the same BIGINT.
    key_of = F.get(F.array(*[F.lit(keys[p]).cast("bigint") for p in range(n)]), F.pmod("_pos", F.lit(n)).cast("int"))
    return indexed.withColumn("_k", key_of).repartition(n, "_k").drop("_pos", "_k")


def messages_rebalance(spark: SparkSession, data_dir: str, n: int = 8, topic: str = "telemetry_msgs") -> DataFrame:
    """Every row of a topic, unchanged, spread evenly over ``n`` partitions."""
    return rebalance_exact(read_table(spark, data_dir, topic).select(*TOPIC_COLUMNS), n)


def echo_lines(msgs: DataFrame, prefix: str = "says ") -> DataFrame:
    """Non-null values behind a fixed prefix, ended by a line feed."""
    return msgs.where(F.col("value").isNotNull()).select(
        *MESSAGE_KEY, F.concat(F.lit(prefix), F.col("value"), F.lit("\n")).alias("line"))


# ---------------------------------------------------------------------------
# Equivalent SQL for DuckDB (tables registered as views under their names), used as a check.

TOPIC_VALUE_READ_SQL = "SELECT DISTINCT kafka_partition, msg_offset, msg_ts, value FROM counter_msgs"

_ALL_TOPICS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS topic, kafka_partition, msg_offset, msg_ts FROM {t}" for t in TOPIC_TABLES)

REPLAY_COPY_REPORT_SQL = f"""
SELECT topic, kafka_partition, msg_offset, count(*) AS copies FROM ({_ALL_TOPICS_SQL})
GROUP BY ALL HAVING count(*) > 1
"""

OFFSET_RANGE_REPORT_SQL = f"""
SELECT topic, kafka_partition, min(msg_offset) AS min_offset, max(msg_offset) AS max_offset,
       count(DISTINCT msg_offset) AS messages,
       max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS missing,
       min(msg_ts) AS first_ts, max(msg_ts) AS last_ts
FROM ({_ALL_TOPICS_SQL}) GROUP BY topic, kafka_partition
"""

COUNTER_GAP_REPORT_SQL = """
WITH n AS (
  SELECT DISTINCT TRY_CAST(regexp_extract(value, '^element-([0-9]+)$', 1) AS BIGINT) AS n
  FROM counter_msgs WHERE regexp_full_match(value, 'element-[0-9]+')),
s AS (SELECT n, lead(n) OVER (ORDER BY n) AS next_n FROM n WHERE n IS NOT NULL)
SELECT n + 1 AS gap_start, next_n - 1 AS gap_end, next_n - n - 1 AS missing FROM s WHERE next_n - n > 1
"""

TOPIC_ECHO_PREFIX_SQL = """
SELECT DISTINCT kafka_partition, msg_offset, 'says ' || value || chr(10) AS line
FROM counter_msgs WHERE value IS NOT NULL
"""

MESSAGES_REBALANCE_SQL = "SELECT kafka_partition, msg_offset, msg_ts, value FROM telemetry_msgs"

TOPIC_RESUME_AFTER_STOP_SQL = """
SELECT DISTINCT kafka_partition, msg_offset,
       CASE WHEN msg_ts < TIMESTAMPTZ '2026-03-05 12:00:00+00' THEN 1 ELSE 2 END AS run
FROM counter_msgs
"""

TOPIC_EARLIEST_REPLAY_SQL = """
SELECT r.run, m.kafka_partition, m.msg_offset, m.value
FROM (SELECT DISTINCT kafka_partition, msg_offset, value FROM counter_msgs) m, (VALUES (1), (2)) AS r(run)
"""

APPEND_REPLAY_SAFE_SQL = "SELECT DISTINCT kafka_partition, msg_offset, value FROM counter_msgs"

