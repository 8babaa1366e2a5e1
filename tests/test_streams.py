"""Streaming jobs end to end: results equal the one-pass answer, restarts
and redeliveries change nothing.  Input lines below are made up for the
tests where they are not read from the test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tidewater.plans import monitoring, telemetry
from tidewater.session import run_dir
from tidewater.streaming import jobs
from tidewater.streaming.sinks import AppendTable, KeyedTable
from tidewater.streaming.topics import FileTopic


def test_window_threshold_fixture(spark):
    # Made-up lines: u2 reaches exactly 120 (not above), u3 is male, and the
    # line at 120 s closes the first window.
    lines = [(0, "u1,female,60"), (10, "u2,female,120"), (20, "u3,male,500"), (119, "u1,female,61"),
             (120, "u3,male,1")]
    rows = spark.createDataFrame([(0, i, t, v) for i, (t, v) in enumerate(lines)],
                                 "kafka_partition int, msg_offset bigint, s long, value string")
    # Times count from 2026-03-02 00:00:00 UTC, a window boundary; the
    # epoch itself would sit on the initial watermark.
    rows = rows.select("kafka_partition", "msg_offset", F.timestamp_seconds(F.col("s") + 1772409600).alias("msg_ts"),
                       "value")
    run = run_dir(spark, "test_window_fixture")
    topic = FileTopic(spark, f"{run}/topic")
    topic.publish(rows)
    results = AppendTable(spark, f"{run}/results", ["window_start", "name"])
    jobs.run(jobs.window_threshold_stream(topic.read_stream(), "2 minutes", 120, "0 seconds"), f"{run}/cp",
             jobs.results_handler(results, console=False))
    got = [(r.name, r.shoppingTime, r.text) for r in results.read().collect()]
    assert got == [("u1", 121, "name: u1  sexy: female  shoppingTime: 121")]


def test_only_lines_of_closed_windows_are_late(spark):
    # Made-up lines, one list per micro-batch.  After 130 s the window up to
    # 120 s is closed and that up to 240 s is open.
    batches = [[(10, "u1,female,100"), (230, "u1,female,100")], [(150, "u1,female,70"), (20, "u1,female,70")], [(500, "u2,male,1")]]
    run = run_dir(spark, "test_late_lines")
    topic = FileTopic(spark, f"{run}/topic")
    table = AppendTable(spark, f"{run}/results", ["window_start", "name"])
    dropped = 0
    for i, lines in enumerate(batches):
        rows = spark.createDataFrame([(i, k, s, v) for k, (s, v) in enumerate(lines)], "p int, o long, s long, value string")
        topic.publish(rows.select(F.col("p").alias("kafka_partition"), F.col("o").alias("msg_offset"),
                                  F.timestamp_seconds(F.col("s") + 1772409600).alias("msg_ts"), "value"))
        stream = jobs.window_threshold_stream(topic.read_stream(), "2 minutes", 90, "0 seconds")
        dropped += sum(d for _, _, d in jobs.run_counted(stream, f"{run}/cp", jobs.results_handler(table, console=False)))
    assert dropped == 1
    assert sorted(r.shoppingTime for r in table.read().collect()) == [100, 170]


def test_sinks_ignore_a_redelivered_batch(spark):
    run = run_dir(spark, "test_sinks")
    table = AppendTable(spark, f"{run}/append", ["k"])
    batch = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "k int, v string")
    table.append(batch, 0)
    table.append(batch, 0)
    table.append(spark.createDataFrame([(2, "b"), (3, "c")], "k int, v string"), 1)
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a"), (2, "b"), (3, "c")]
    fresh = AppendTable(spark, f"{run}/append", ["k"])
    fresh.append(batch, 0)
    assert fresh.read().count() == 3

    def keep_max(cur, b):
        rows = b if cur is None else cur.unionByName(b)
        return rows.groupBy("k").agg(F.max("v").alias("v"))

    keyed = KeyedTable(spark, f"{run}/keyed", keep_max)
    keyed.merge(batch, 0)
    first = sorted(keyed.read().collect())
    keyed.merge(batch, 0)
    keyed.merge(batch, 7, source="redelivery")
    assert sorted(keyed.read().collect()) == first


def test_append_fails_after_retries(spark):
    run = run_dir(spark, "test_retries")
    table = AppendTable(spark, f"{run}/t", ["k"], retries=2, backoff_s=0.01)
    bad = spark.createDataFrame([("x",)], "k string").select(F.raise_error("write failed").alias("k"))
    with pytest.raises(Exception):
        table.append(bad, 0)
    assert not table.is_applied(0)


def test_fail_on_bad_stops_the_stream(spark):
    # Made-up envelopes: one readable, one truncated.
    rows = spark.createDataFrame(
        [(0, 0, '{"value":[{"name":"a"}]}'), (0, 1, '{"value":[{"na')],
        "kafka_partition int, msg_offset bigint, value string").withColumn("msg_ts", F.current_timestamp())
    run = run_dir(spark, "test_fail_on_bad")
    topic = FileTopic(spark, f"{run}/topic")
    topic.publish(rows)
    table = AppendTable(spark, f"{run}/table", ["kafka_partition", "msg_offset"])
    rejects = AppendTable(spark, f"{run}/rejects", ["kafka_partition", "msg_offset"])
    with pytest.raises(Exception) as err:
        jobs.run(topic.read_stream(), f"{run}/cp",
                 jobs.envelope_load_handler(table, rejects, console=False, fail_on_bad=True))
    assert "offset 1" in str(err.value)
    assert table.read() is None
