"""Jobs that write to a database, against a stand-in that keeps its rows in
memory and follows the statements' meaning.  Rows are made up."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter
from tidewater.streaming import jobs
from tidewater.streaming.jdbc import JdbcSink, JdbcTarget


class StandIn:
    """A database with one table; each call of ``connect`` may fail first."""

    def __init__(self, target, order=(), failures=0):
        self.target, self.order, self.failures = target, order, failures
        self.rows, self.log, self.staged, self.attempts, self.answer = {}, set(), [], 0, None

    def connect(self):
        self.attempts += 1
        if self.attempts <= self.failures:
            raise ConnectionError("no connection")
        return self

    cursor = commit = rollback = close = lambda self: self

    def execute(self, sql, values=()):
        if sql.startswith("SELECT 1 FROM tidewater_batches"):
            self.answer = (1,) if values in self.log else None
        elif sql.startswith("INSERT INTO tidewater_batches"):
            self.log.add(values)
        else:
            for row in self.staged:
                key = tuple(row[c] for c in self.target.key)
                if key not in self.rows or (sql.startswith("MERGE") and self.rank(row) > self.rank(self.rows[key])):
                    self.rows[key] = row

    def rank(self, row):
        return [(row[c] is not None, row[c] if row[c] is not None else 0) for c in self.order]

    def fetchone(self):
        return self.answer


@pytest.fixture
def database(monkeypatch):
    def make(key, columns, **options):
        target = JdbcTarget("jdbc:x", "t", key, columns)
        standin = StandIn(target, **options)
        monkeypatch.setattr(DataFrameWriter, "jdbc", lambda self, url, table, mode, properties: standin.staged.__setitem__(
            slice(None), [r.asDict() for r in self._df.collect()]))
        return target, standin
    return make


def messages(spark, *values):
    rows = [(0, i, datetime(2026, 3, 2), json.dumps(v) if isinstance(v, dict) else v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "kafka_partition int, msg_offset long, msg_ts timestamp, value string")


def test_append_retries_and_ignores_a_repeated_batch(spark, database):
    target, db = database(["kafka_partition", "msg_offset"], ["kafka_partition", "msg_offset", "value"], failures=5)
    sink = JdbcSink(target, db.connect, "loader", backoff_s=0)
    handle = jobs.record_messages(sink)
    handle(messages(spark, "a", "b"), 0)
    assert db.attempts == 6 and len(db.rows) == 2
    db.rows.clear()  # shows that the repeated batch runs no statement
    handle(messages(spark, "a", "b"), 0)
    assert db.rows == {} and db.log == {("loader", 0)}

    db.attempts, db.failures = 0, 6
    with pytest.raises(ConnectionError):
        handle(messages(spark, "c"), 1)
    assert db.attempts == 6 and db.log == {("loader", 0)}


def test_status_job_keeps_the_latest_row(spark, database):
    target, db = database(["vin"], jobs.STATUS_COLUMNS, order=jobs.LATEST_ORDER)
    brands = spark.createDataFrame([(1, "A", "red"), (2, "A", "blue")], "id long, vin string, brand_name string")
    handle = jobs.status_upsert_handler(jobs.status_database(target, db.connect, query_id="status"), lambda: brands)
    handle(messages(spark, {"vin": "A", "ts": 5, "num": 1}, {"vin": "B", "ts": 1}, "not json"), 0)
    handle(messages(spark, {"vin": "A", "ts": 4, "num": 9}, {"vin": "B", "ts": 2}), 1)
    assert {k[0]: (r["ts"], r["brand_name"]) for k, r in db.rows.items()} == {"A": (5, "blue"), "B": (2, None)}
