"""Streams that publish, copies of changing tables, and windows of arrival
time.  Messages and rows are made up where they aren't read from the test
tables."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F
from tidewater.session import run_dir
from tidewater.streaming import jobs
from tidewater.streaming.sinks import AppendTable
from tidewater.streaming.topics import FileTopic, PublishedTopic


def content(topic):
    return sorted((r.kafka_partition, r.msg_offset, r.value) for r in topic.messages().read().collect())


def test_a_batch_delivered_again_publishes_nothing(spark):
    path = run_dir(spark, "test_published")
    batches = [spark.range(a, b).select("id", F.concat(F.lit("m"), "id").alias("value")) for a, b in ((0, 50), (40, 90))]
    topic = PublishedTopic(spark, f"{path}/a", ["id"], partitions=3)
    for number, batch in enumerate(batches):
        topic.append(batch.union(batch), number, "stream")
    before = content(topic)
    assert sorted(v for *_, v in before) == sorted(f"m{i}" for i in range(90)) and len({k[:2] for k in before}) == 90
    PublishedTopic(spark, f"{path}/a", ["id"], partitions=3).append(batches[1], 1, "stream")
    assert content(topic) == before

    # The first batch was written but not logged when its job was lost: the same messages come again.
    repeated = PublishedTopic(spark, f"{path}/b", ["id"], partitions=3)
    for _ in range(2):
        repeated.append(batches[0], 0, "stream")
        repeated._log = []
    assert len(content(repeated)) == 100 and len(set(content(repeated))) == 50


def test_windows_are_kept_in_rocksdb(spark, small_dir):
    run = run_dir(spark, "test_state")
    topic = FileTopic(spark, f"{run}/topic")
    topic.publish(spark.read.parquet(f"{small_dir}/shopping_lines.parquet"))
    query = jobs.run(jobs.window_threshold_stream(topic.read_stream()), f"{run}/cp",
                     jobs.results_handler(AppendTable(spark, f"{run}/t", ["window_start", "name"]), console=False))
    operators = [o for p in query.recentProgress for o in p["stateOperators"]]
    assert operators and all(any(m.startswith("rocksdb") for m in o["customMetrics"]) for o in operators)
