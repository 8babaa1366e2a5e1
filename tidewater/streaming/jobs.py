"""Streaming jobs.

Each job takes a streaming frame of topic rows (from Kafka or a file topic)
and sinks, and returns a started ``StreamingQuery``.  Progress lives in the
checkpoint folder: a restarted query resumes after the last committed batch
with its state (open windows, duplicate keys) restored.  Sinks are
replay-safe (:mod:`tidewater.streaming.sinks`), so a batch delivered again
after a failure changes nothing.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions import delimited as D
from tidewater.functions import envelope as E
from tidewater.functions import telemetry as T
from tidewater.operators import changelog as C
from tidewater.operators.latest import changed_by_step, latest_by_key
from tidewater.operators.lookup import lookup_join, rows_for
from tidewater.session import parallelism
from tidewater.sources.topics import MESSAGE_KEY
from tidewater.streaming.console import print_rows
from tidewater.streaming.jdbc import JdbcSink, JdbcTarget
from tidewater.streaming.sinks import AppendTable, KeyedTable
from tidewater.streaming.topics import PublishedTopic, heartbeats, without_control

AUTO = -1

#: Open windows and message keys live in RocksDB on each executor's disk, in
#: a bounded share of its memory; a batch saves only what it changed.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for as long as a query takes to start, which copies them."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start(df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
          available_now: bool = True, processing_time_s: str | None = None,
          output_mode: str = "append", partitions: int | None = AUTO) -> StreamingQuery:
    """Start ``df`` with a ``foreachBatch`` handler.  ``available_now`` reads
    what is available and stops; otherwise the query runs on a
    processing-time trigger.

    ``partitions`` sets the shuffle partitions of the query, which also fix
    its number of state partitions for the life of the checkpoint: by
    default the cluster's parallelism, so every core holds a share of the
    state; None keeps the session setting."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time_s:
        writer = writer.trigger(processingTime=processing_time_s)
    settings = dict(STATE_STORE)
    if partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(parallelism(df.sparkSession) if partitions == AUTO else partitions)
    with _settings(df.sparkSession, settings):
        return writer.start()


def run(df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None], **kw) -> StreamingQuery:
    """Start and wait until the available input is processed."""
    q = start(df, checkpoint, handler, **kw)
    q.awaitTermination()
    return q


class LateRows(Exception):
    """Raised when a job that must count every row met rows of closed windows."""


def run_counted(df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None], **kw) -> list[tuple[int, int, int]]:
    """Like :func:`run`, and returns each micro-batch's id, input rows and
    rows dropped as late.  A query remembers only its last updates, so they
    are collected while it runs."""
    q, seen, done = start(df, checkpoint, handler, **kw), {}, False
    while not done:
        done = q.awaitTermination(1)
        for p in q.recentProgress:
            dropped = sum(o.get("numRowsDroppedByWatermark", 0) for o in p.get("stateOperators") or [])
            seen[int(p["batchId"])] = (int(p["batchId"]), int(p["numInputRows"]), int(dropped))
    return sorted(seen.values())


def run_without_loss(df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None], **kw) -> None:
    """Like :func:`run`, and fails if a row was dropped as late."""
    if late := sum(dropped for _, _, dropped in run_counted(df, checkpoint, handler, **kw)):
        raise LateRows(f"{late} rows came after their window had closed; allow more lateness")


class BadRecords(Exception):
    """Raised by a handler told to fail on undecodable messages."""


def fail_if_any(bad: DataFrame, what: str) -> None:
    """Stop the stream when ``bad`` holds a row, naming one of them."""
    first = bad.limit(1).collect()
    if first:
        r = first[0]
        raise BadRecords(f"{what}: message at partition {r['kafka_partition']}, offset {r['msg_offset']}")


# --- topic readers ---------------------------------------------------------

def record_messages(table: AppendTable | JdbcSink, extra: dict | None = None, text: str | None = None,
                    console: bool = False, source: str = "") -> Callable[[DataFrame, int], None]:
    """foreachBatch handler: append topic rows (without control messages)
    to ``table`` and optionally print a text column.  ``source`` names the
    stream in the table's batch log."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = without_control(batch)
        if extra:
            rows = rows.select("*", *[c.alias(n) for n, c in extra.items()])
        rows = rows.persist()
        try:
            added = table.append(rows, batch_id, source)
            if console and text:
                print_rows(added, text)
        finally:
            rows.unpersist()
    return handle


def numbered_batches_handler(table: AppendTable, number: str = "batch") -> Callable[[DataFrame, int], None]:
    """foreachBatch handler for rows that carry the ``number`` of a batch:
    the batches are appended to ``table`` and logged one by one, however
    many of them a micro-batch holds.  It holds them whole."""
    def handle(rows: DataFrame, _: int) -> None:
        rows = rows.persist()
        try:
            numbers = sorted(r[0] for r in rows.select(number).distinct().collect())
            table.append_all(rows.drop(number), numbers)
        finally:
            rows.unpersist()
    return handle


# --- windowed threshold ----------------------------------------------------

def in_windows(lines: DataFrame, time_col: str, width: str, lateness: str) -> DataFrame:
    """Lines with their tumbling window ``w``, copies of a message removed.
    A line is dropped as late only if its window has closed: the window's
    end, not the line's time, is held against the watermark."""
    stamped = lines.withWatermark(time_col, lateness).withColumn("w", F.window(time_col, width))
    return stamped.dropDuplicates(["w", *MESSAGE_KEY])


def window_threshold_stream(source: DataFrame, width: str = "2 minutes", threshold: int = 120,
                            lateness: str = "0 seconds") -> DataFrame:
    """Windows and names of female shoppers whose summed shopping time in a
    tumbling window of message time exceeds ``threshold``.

    Every row, valid or not, reaches the watermark: the gender test and the
    validity test sit inside the sum, not in a filter that the optimizer
    would move below the watermark."""
    parsed = D.parse_lines(source, keep=["kafka_partition", "msg_offset", "msg_ts"])
    counted = F.when(F.col("sexy") == "female", F.col("shoppingTime").cast("bigint"))
    agg = in_windows(parsed, "msg_ts", width, lateness).groupBy("w", "name").agg(F.sum(counted).alias("shoppingTime"))
    out = agg.where(F.col("shoppingTime") > threshold)
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "name",
                      F.lit("female").alias("sexy"), "shoppingTime",
                      D.render_shopper(F.col("name"), F.lit("female"), F.col("shoppingTime")).alias("text"))


def arrival_windows_stream(source: DataFrame, width: str) -> DataFrame:
    """Sums per name and gender in tumbling windows of arrival time, stamped
    on the processing clock with a watermark 1 ms behind it.

    Heartbeats keep the clock going, so a window closes soon after its end
    even if no further line comes.  Each row counts, so ``source`` holds each
    message once (see :func:`republish_handler`)."""
    beating = source.unionByName(heartbeats(source.sparkSession))
    lines = D.parse_lines(beating, keep=list(MESSAGE_KEY)).withColumn("arrival", F.current_timestamp())
    agg = lines.withWatermark("arrival", "1 millisecond").groupBy(F.window("arrival", width).alias("w"), "name", "sexy").agg(
        F.sum(F.col("shoppingTime").cast("bigint")).alias("total"), F.count("shoppingTime").alias("lines"))
    return agg.where(F.col("lines") > 0).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "name", "sexy", "total", "lines")


def run_until_quiet(df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None], quiet_s: float) -> None:
    """Run a query with heartbeats until its watermark is ``quiet_s`` past
    the last micro-batch that read something else, then stop it."""
    q, last = start(df, checkpoint, handler, available_now=False, processing_time_s="500 milliseconds"), None
    try:
        while q.isActive:
            time.sleep(0.2)
            for p in q.recentProgress:
                read = sum(s["numInputRows"] for s in p["sources"] if not s["description"].startswith("Rate"))
                at = datetime.fromisoformat(p["timestamp"])
                last = max(last or at, at) if read or last is None else last
                mark = p["eventTime"].get("watermark")
                if mark and (datetime.fromisoformat(mark) - last).total_seconds() >= quiet_s:
                    return
        q.awaitTermination()
    finally:
        q.stop()


def line_rejects_stream(source: DataFrame) -> DataFrame:
    """Malformed lines with their error (control messages excluded)."""
    errors = D.parse_columns(F.col("value"))["error"]
    rows = without_control(source).select("kafka_partition", "msg_offset", "msg_ts", "value", errors.alias("error"))
    return rows.where(F.col("error").isNotNull())


def results_handler(table: AppendTable | JdbcSink, text: str | None = "text", console: bool = True):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            added = table.append(batch, batch_id)
            if console and text:
                print_rows(added, text)
        finally:
            batch.unpersist()
    return handle


# --- status upsert -----------------------------------------------------------

LATEST_ORDER = ["ts", "num", "msg_ts", "kafka_partition", "msg_offset"]
STATUS_COLUMNS = ["vin", "brand_name", "f1", "f2", "ts", "num", "msg_ts", "kafka_partition", "msg_offset"]


def status_reducer(current: DataFrame | None, batch_rows: DataFrame) -> DataFrame:
    """Latest row per vin over the table and a batch of enriched rows."""
    rows = batch_rows if current is None else current.unionByName(batch_rows)
    return latest_by_key(rows, ["vin"], LATEST_ORDER, [c for c in STATUS_COLUMNS if c != "vin"])


def status_combine(rows: DataFrame) -> DataFrame:
    """Latest row per vin over a union of reduced status rows."""
    return status_reducer(None, rows)


STATUS_FIELDS = ["f1", "f2", "f3"]


def decoded_status(batch: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """A batch of telemetry, decoded once: ``kind``, the status fields, and
    the text (``value``) of messages that aren't JSON objects; ``keep``
    names further columns of the batch."""
    d = T.decode(without_control(batch).withColumn("raw", F.col("value")), keep=[*MESSAGE_KEY, "msg_ts", "raw", *keep])
    return d.select(*keep, *MESSAGE_KEY, "msg_ts", "kind", F.when(F.col("kind") != "object", F.col("raw")).alias("value"), "num", "ts",
                    "vin", *[F.col(f"statusKeyValueMap.{f}").alias(f) for f in STATUS_FIELDS])


def latest_status(decoded: DataFrame) -> DataFrame:
    """The latest message per vin within a decoded batch."""
    return latest_by_key(_of_vehicles(decoded), ["vin"], LATEST_ORDER, [c for c in FLAT_COLUMNS if c != "vin"])


def _of_vehicles(decoded: DataFrame) -> DataFrame:
    return decoded.where((F.col("kind") == "object") & F.col("vin").isNotNull())


def with_brand(latest: DataFrame, dimension: DataFrame) -> DataFrame:
    """Latest rows with their brand (highest dimension id) as the dimension
    stands now.  Both sides are already dealt by vin."""
    return latest.join(brands_by_vin(dimension), "vin", "left").select(*STATUS_COLUMNS)


def enrich_status(batch: DataFrame, dimension: DataFrame) -> DataFrame:
    """A batch of messages as the rows that the status table merges."""
    return with_brand(latest_status(decoded_status(batch)), dimension)


def enrich_status_steps(batches: DataFrame, dimension: DataFrame, step: str) -> DataFrame:
    """The rows that each batch of messages, numbered by ``step``, puts into
    the status table when the batches are merged one after another."""
    changed = changed_by_step(_of_vehicles(decoded_status(batches, [step])), ["vin"], LATEST_ORDER, step,
                              [c for c in FLAT_COLUMNS if c != "vin"])
    return with_brand(changed, dimension)


def brands_by_vin(dimension: DataFrame) -> DataFrame:
    """One brand per vin: that of the dimension row with the highest id."""
    return latest_by_key(dimension.where(F.col("vin").isNotNull()), ["vin"], ["id"], ["brand_name"])


FLAT_COLUMNS = ["vin", "f1", "f2", "f3", "ts", "num", "msg_ts", "kafka_partition", "msg_offset"]


def flat_status(batch: DataFrame) -> DataFrame:
    """Decoded messages with a vin, status fields flattened, latest per vin
    within the batch."""
    return latest_status(decoded_status(batch)).select(*FLAT_COLUMNS)


def flat_status_reducer(current: DataFrame | None, batch_rows: DataFrame) -> DataFrame:
    rows = batch_rows if current is None else current.unionByName(batch_rows)
    return latest_by_key(rows, ["vin"], LATEST_ORDER, [c for c in FLAT_COLUMNS if c != "vin"])


def flat_status_combine(rows: DataFrame) -> DataFrame:
    return flat_status_reducer(None, rows)


def telemetry_rejects(decoded: DataFrame) -> DataFrame:
    """The messages of a decoded batch that aren't JSON objects."""
    return decoded.where(F.col("kind") != "object").select(*MESSAGE_KEY, "msg_ts", "value", F.col("kind").alias("reason"))


def status_upsert_handler(table: KeyedTable | JdbcSink, dimension_loader: Callable[[], DataFrame],
                          rejects: AppendTable | None = None, fail_on_bad: bool = False):
    """foreachBatch handler of the status upsert: bad messages to
    ``rejects`` (or, with ``fail_on_bad``, the stream stops at the first
    one), enriched latest rows merged into ``table``.  The dimension is
    loaded per batch, so a batch sees the dimension as it stands when the
    batch runs and later changes never revise earlier rows.  Only the
    brands of the batch's vehicles are read, and messages are decoded once."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decoded_status(batch).persist()
        latest = latest_status(decoded).persist()
        try:
            if fail_on_bad:
                fail_if_any(telemetry_rejects(decoded), "undecodable telemetry")
            if rejects is not None:
                rejects.append(telemetry_rejects(decoded), batch_id)
            table.merge(with_brand(latest, rows_for(dimension_loader(), latest, "vin")), batch_id)
        finally:
            latest.unpersist()
            decoded.unpersist()
    return handle


# --- publishing ------------------------------------------------------------------

#: Names the input message in what is published for it.
SOURCE_KEY = ["source_partition", "source_offset"]


def republish_handler(topic: PublishedTopic):
    """foreachBatch handler: messages unchanged to another topic, those read
    more than once only the first time."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        source = [F.col(a).alias(b) for a, b in zip(MESSAGE_KEY, SOURCE_KEY, strict=True)]
        topic.append(without_control(batch).select(*source, "value"), batch_id)
    return handle


ENRICHED_DDL = "vin STRING, brand_name STRING, f1 STRING, f2 INT, ts BIGINT, num BIGINT"
REJECTED_DDL = "raw STRING"


def enrich_publish_handler(enriched: PublishedTopic, rejected: PublishedTopic, dimension_loader: Callable[[], DataFrame]):
    """foreachBatch handler: each message with the brand of its vehicle to
    the topic ``enriched``, as JSON, and messages that aren't JSON objects
    to ``rejected``.  The batch is decoded once for both."""
    source = [F.col(a).alias(b) for a, b in zip(MESSAGE_KEY, SOURCE_KEY, strict=True)]

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decoded_status(batch).persist()
        try:
            good = decoded.where(F.col("kind") == "object")
            joined = lookup_join(good, brands_by_vin(rows_for(dimension_loader(), good, "vin")), ["vin"])
            fields = [c.split()[0] for c in ENRICHED_DDL.split(", ")]
            enriched.append(joined.select(*source, F.to_json(F.struct(*MESSAGE_KEY, *fields)).alias("value")), batch_id)
            rejected.append(telemetry_rejects(decoded).select(
                *source, F.to_json(F.struct(*MESSAGE_KEY, F.col("value").alias("raw"))).alias("value")), batch_id)
        finally:
            decoded.unpersist()
    return handle


# --- dimension cache -----------------------------------------------------------

class DimensionCache:
    """A dimension held in executor memory and reloaded after ``ttl_s``.

    A dimension above ``max_rows`` is not cached: every batch reads it
    afresh.  Loading counts the rows once per reload."""

    def __init__(self, loader: Callable[[], DataFrame], ttl_s: float = 60.0, max_rows: int = 5000):
        self.loader = loader
        self.ttl_s = ttl_s
        self.max_rows = max_rows
        self._frame: DataFrame | None = None
        self._loaded_at = 0.0
        self.reloads = 0

    def get(self) -> DataFrame:
        now = time.monotonic()
        if self._frame is not None and now - self._loaded_at < self.ttl_s:
            return self._frame
        if self._frame is not None:
            self._frame.unpersist()
            self._frame = None
        fresh = self.loader()
        if fresh.limit(self.max_rows + 1).count() > self.max_rows:
            return fresh
        self._frame = fresh.persist()
        self._loaded_at = now
        self.reloads += 1
        return self._frame


def lookup_handler(table: AppendTable | JdbcSink, cache: DimensionCache):
    """foreachBatch handler: decoded messages left-joined to every
    dimension row with their vin, appended to ``table``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        d = T.decode(without_control(batch), keep=list(MESSAGE_KEY))
        d = d.where(F.col("kind") == "object").select(*MESSAGE_KEY, "vin")
        dim = cache.get().select("vin", "id", "brand_name")
        table.append(lookup_join(d, dim, ["vin"]).select(*MESSAGE_KEY, "vin", "id", "brand_name"), batch_id)
    return handle


# --- change replication -------------------------------------------------------

def replica_handler(table: KeyedTable | JdbcSink):
    """foreachBatch handler merging a batch of raw changes into keyed state."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id)
    return handle


def replica_table(spark: SparkSession, path: str, compact_every: int = 8) -> KeyedTable:
    """Keyed replica state: one row per id ever touched, deleted markers
    kept; merged on read, so a batch costs what the batch holds."""
    return KeyedTable(spark, path, C.merge_state, combine=C.combine_states, compact_every=compact_every)


def status_table(spark: SparkSession, path: str, compact_every: int = 8) -> KeyedTable:
    """Keyed status table (latest enriched row per vin), merged on read."""
    return KeyedTable(spark, path, status_reducer, combine=status_combine, compact_every=compact_every)


def flat_status_table(spark: SparkSession, path: str, compact_every: int = 8) -> KeyedTable:
    """Keyed flattened status table (latest row per vin), merged on read."""
    return KeyedTable(spark, path, flat_status_reducer, combine=flat_status_combine, compact_every=compact_every)


def status_database(target: JdbcTarget, connect: Callable[[], object], **options) -> JdbcSink:
    """As :func:`status_table`, in a database table with ``STATUS_COLUMNS``."""
    return JdbcSink(target, connect, reducer=status_reducer, order=LATEST_ORDER, **options)


def replica_database(target: JdbcTarget, connect: Callable[[], object], **options) -> JdbcSink:
    """As :func:`replica_table`, in a database table with the changelog's ``STATE_COLUMNS``."""
    return JdbcSink(target, connect, reducer=C.merge_state, order=["last_seq"], **options)


def kept_changes_handler(changes: KeyedTable, rejects: AppendTable, decode: Callable[[DataFrame], DataFrame]):
    """foreachBatch handler: readable changes to ``changes``, others but
    NULL to ``rejects``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = decode(without_control(batch)).persist()
        try:
            rejects.append(rows.where(~F.col("reason").isin("ok", "null_value")).select(*MESSAGE_KEY, "value", "reason"), batch_id)
            changes.merge(rows.where(F.col("reason") == "ok"), batch_id)
        finally:
            rows.unpersist()
    return handle


# --- envelopes ------------------------------------------------------------------

def envelope_load_handler(table: AppendTable | JdbcSink, rejects: AppendTable, console: bool = True,
                          printed: AppendTable | None = None, fail_on_bad: bool = False):
    """foreachBatch handler: readable envelopes to ``table`` (printed as
    labelled text), unreadable ones to ``rejects`` (or, with
    ``fail_on_bad``, the stream stops at the first one, loading nothing of
    the batch).  The batch is computed once and shared by both sinks."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        u = E.unwrap(without_control(batch), keep=["kafka_partition", "msg_offset", "msg_ts"]).persist()
        try:
            if fail_on_bad:
                fail_if_any(u.where(~F.col("ok")), "unreadable envelope")
            good = u.where(F.col("ok")).select(*MESSAGE_KEY, *E.MONITORING_FIELDS)
            table.append(good, batch_id)
            rejects.append(u.where(~F.col("ok")).select(*MESSAGE_KEY, "msg_ts", "reason"), batch_id)
            if console:
                shown = good.select(*MESSAGE_KEY, E.render_record(*[F.col(f) for f in E.MONITORING_FIELDS]).alias("text"))
                print_rows(shown, "text")
                if printed is not None:
                    printed.append(shown, batch_id)
        finally:
            u.unpersist()
    return handle


def station_load_handler(table: AppendTable | JdbcSink, rejects: AppendTable):
    def handle(batch: DataFrame, batch_id: int) -> None:
        d = E.decode_station(without_control(batch), keep=["kafka_partition", "msg_offset", "msg_ts"]).persist()
        try:
            table.append(d.where(F.col("ok")).select(*MESSAGE_KEY, *[c for c, _ in E.STATION_COLUMNS]), batch_id)
            rejects.append(d.where(F.size("problems") > 0).select(*MESSAGE_KEY, "msg_ts", "problems"), batch_id)
        finally:
            d.unpersist()
    return handle


PREVIEW_SQL = """
SELECT kafka_partition, msg_offset, num, ts, vin, statusKeyValueMap,
       CASE WHEN ts BETWEEN -62135596800000 AND 253402300799999
            THEN timestamp_seconds((ts - pmod(ts, 1000)) div 1000) END AS rowtime,
       current_timestamp() AS pts
FROM {view}
"""


def preview_stream(source: DataFrame, view: str) -> DataFrame:
    """Telemetry as a typed table with whole-second event time and the
    processing time of its micro-batch, as a continuous SQL query over the
    decoded stream registered as the temporary view ``view``."""
    d = T.decode(without_control(source), keep=list(MESSAGE_KEY)).where(F.col("kind") == "object")
    d.createOrReplaceTempView(view)
    return source.sparkSession.sql(PREVIEW_SQL.format(view=view))
