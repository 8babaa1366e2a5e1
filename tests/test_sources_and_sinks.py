"""Readers, topics and the dimension cache."""

from __future__ import annotations
from pyspark.sql import functions as F

from tidewater.operators.lookup import rows_for
from tidewater.operators.ordered import exact_kth_smallest
from tidewater.session import run_dir
from tidewater.sources.topics import kafka_options, spread
from tidewater.streaming import jobs
from tidewater.streaming.jobs import DimensionCache
from tidewater.streaming.sinks import AppendTable, KeyedTable
from tidewater.streaming.topics import FileTopic, without_control


def test_keys_of_a_batch_reach_the_dimension(spark):
    path = f"{run_dir(spark, 'test_rows_for')}/dim"
    spark.range(100).select(F.col("id").cast("string").alias("vin"), F.col("id").alias("brand")).write.parquet(path)
    dim, events = spark.read.parquet(path), spark.createDataFrame([("7",), ("7",), ("gone",), (None,)], "vin string")
    found = rows_for(dim, events, "vin")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(vin, [" in plan and [r.brand for r in found.collect()] == [7]
    assert rows_for(dim, events, "vin", most=1).count() == 100 and rows_for(dim, events.limit(0), "vin").count() == 0


def test_kafka_options_pass_through_with_prefix():
    opts = kafka_options({"bootstrap.servers": "b:9092", "security.protocol": "SASL_SSL",
                          "sasl.kerberos.service.name": "kafka", "auto.offset.reset": "earliest", "key.serializer": "x",
                          "kafka.ssl.truststore.location": "/t", "value.deserializer": "x"})
    assert opts == {"kafka.bootstrap.servers": "b:9092", "kafka.security.protocol": "SASL_SSL",
                    "kafka.sasl.kerberos.service.name": "kafka", "kafka.ssl.truststore.location": "/t"}


def test_spread_only_small_inputs(spark):
    small = spark.range(0, 10, 1, 1)
    assert spread(small, 4).rdd.getNumPartitions() == 4
    big = spark.range(0, 10, 1, 6)
    assert spread(big, 4).rdd.getNumPartitions() == 6


def test_publish_values_names_each_message_once(spark):
    topic = FileTopic(spark, f"{run_dir(spark, 'test_publish')}/topic")
    topic.publish_values(spark.range(0, 500, 1, 5).select(F.col("id").cast("string").alias("value")))
    topic.close()
    rows = without_control(topic.read()).collect()
    assert sorted(int(r.value) for r in rows) == list(range(500))
    assert len({(r.kafka_partition, r.msg_offset) for r in rows}) == 500
    assert topic.read().count() == 501


def test_dimension_cache_reloads_after_ttl(spark):
    loads = []

    def loader():
        loads.append(1)
        return spark.range(3)

    cache = DimensionCache(loader, ttl_s=3600, max_rows=10)
    cache.get()
    cache.get()
    assert len(loads) == 1 and cache.reloads == 1
    cache.ttl_s = 0
    cache.get()
    assert len(loads) == 2
    big = DimensionCache(lambda: spark.range(20), ttl_s=3600, max_rows=10)
    big.get()
    big.get()
    assert big.reloads == 0


def test_kth_smallest_with_repeats(spark):
    values = [5, 5, 5, 1, 9, 9, 2]
    df = spark.createDataFrame([(v,) for v in values], "x bigint")
    assert [exact_kth_smallest(df, "x", k) for k in range(1, 8)] == sorted(values)
    assert exact_kth_smallest(df, "x", 8) is None


def test_kafka_rows_become_topic_rows(spark):
    import datetime as dt

    from tidewater.functions import telemetry as T
    from tidewater.sources.topics import TOPIC_COLUMNS, from_kafka_rows
    # Rows shaped like Spark's Kafka source; the message is made up for the test.
    kafka = spark.createDataFrame(
        [(None, bytearray(b'{"vin":"V1","ts":5}'), "telemetry", 3, 42, dt.datetime(2026, 3, 2), 0),
         (None, None, "telemetry", 3, 43, dt.datetime(2026, 3, 2), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    rows = from_kafka_rows(kafka)
    assert rows.columns == TOPIC_COLUMNS
    decoded = {r.msg_offset: (r.kind, r.vin, r.ts) for r in T.decode(rows).collect()}
    assert decoded == {42: ("object", "V1", 5), 43: ("null_value", None, None)}


def test_offsets_go_on_across_publishes_and_fresh_checkpoints_load_everything(spark):
    run = run_dir(spark, "test_fresh_checkpoint")
    topic = FileTopic(spark, f"{run}/topic")
    table = AppendTable(spark, f"{run}/table", ["kafka_partition", "msg_offset"])
    for turn in range(2):
        topic.publish_values(spark.range(turn * 10, turn * 10 + 10), "id", partitions=2)
        jobs.run(topic.read_stream(), f"{run}/checkpoint-{turn}", jobs.results_handler(table, console=False))
    assert topic.read().select("kafka_partition", "msg_offset").distinct().count() == 20
    assert sorted(int(r.value) for r in table.read().collect()) == list(range(20))


def test_table_follows_the_log_and_not_the_clock(spark):
    run = run_dir(spark, "test_log_order")

    def largest(current, batch):
        rows = batch if current is None else current.unionByName(batch)
        return rows.groupBy("k").agg(F.max("v").alias("v"))

    table = KeyedTable(spark, run, largest, combine=lambda rows: largest(None, rows), compact_every=3)
    for batch in range(4):
        table.merge(spark.range(1).select(F.col("id").alias("k"), F.lit(batch).alias("v")), batch)
    # As if each writer's clock had been behind the one before.
    log = [r.asDict() for r in spark.read.json(table.log_path).collect()]
    for entry in log:
        entry["committed_at"] = f"2026-01-0{9 - entry['seq']}T00:00:00.000Z"
    spark.createDataFrame(log).write.json(f"{run}/late")
    again = KeyedTable(spark, run, largest, combine=lambda rows: largest(None, rows))
    again.log_path = f"{run}/late"
    assert [b for b, _ in again.applied()] == [0, 1, 2, 3]
    assert [tuple(r) for r in again.read().collect()] == [(0, 3)]
