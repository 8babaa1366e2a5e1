"""Replay-safe table sinks for ``foreachBatch``.

``foreachBatch`` delivers a micro-batch at least once: after a failure or
restart the same batch id may arrive again.  Both sinks here record the
batch ids they have applied in a commit log beside the data; a batch whose
id is already logged is skipped, and a batch that failed half way is
written again from scratch.  Data folders are immutable once logged, and
the log entry is written by one Spark job commit, so readers see a batch
either whole or not at all.  Many small batches can be written at once:
they share a data folder and one commit, and each has a log entry.

``AppendTable`` adds rows whose key the table does not hold yet.
``KeyedTable`` keeps one row per key and merges each batch with a reducer,
either by writing a new version or, for large tables, by appending deltas
that readers combine (merge on read) with periodic compaction; every
reducer used here is associative and idempotent, so applying a batch twice
gives the same table.

On a database, the same protocol is a staging table plus one transaction
that merges it and records the batch id (see :mod:`tidewater.streaming.jdbc`).
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "source STRING, batch_id BIGINT, data STRING, committed_at TIMESTAMP, kind STRING, seq BIGINT"


def stream_name(spark: SparkSession) -> str:
    """The id of the streaming query that runs this thread, else ''.

    The id is kept in the query's checkpoint: a restarted stream has the
    same one, and a stream with a fresh checkpoint, whose batch ids start
    again at 0, has another."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or ""


def retry(action: Callable[[], None], retries: int, backoff_s: float) -> None:
    """Run ``action``; after a failure, again up to ``retries`` times, each
    time after twice the wait.  The last failure is raised."""
    for attempt in range(retries + 1):
        try:
            action()
            return
        except Exception:
            if attempt == retries:
                raise
            time.sleep(backoff_s * (2 ** attempt))


class _Logged:
    """A folder of immutable data folders plus a log of applied batches.

    One writer per table: the writer keeps the log in memory after reading
    it once (one small row per batch) and extends it as it commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log_path = f"{self.path}/_batches"
        self._log: list[tuple[str, int, str, str]] | None = None

    def _entries(self) -> list[tuple[str, int, str, str]]:
        if self._log is None:
            try:
                df = self.spark.read.schema(LOG_SCHEMA).json(self.log_path)
                rows = sorted(df.collect(), key=lambda r: r.seq)  # clocks can step back between writers
                self._log = [(r.source or "", r.batch_id, r.data, r.kind or "base") for r in rows]
            except AnalysisException:
                self._log = []
        return self._log

    def applied(self) -> list[tuple[int, str]]:
        """(batch id, data folder) of every applied batch, in commit order."""
        return [(b, d) for _, b, d, _ in self._entries()]

    def sources(self) -> list[str]:
        """The stream of every applied batch, in commit order."""
        return [s for s, *_ in self._entries()]

    def is_applied(self, batch_id: int, source: str = "") -> bool:
        """Whether batch ``batch_id`` of stream ``source`` is in the log.
        Batch ids count per stream, so each stream has a name of its own."""
        return any(s == source and b == batch_id for s, b, _, _ in self._entries())

    def _unknown(self, batch_ids: Iterable[int], source: str) -> list[int]:
        """Those of the stream's batches that are not in the log."""
        known = {b for s, b, _, _ in self._entries() if s == source}
        return [b for b in batch_ids if b not in known]

    def _record(self, batch_ids: Sequence[int], data: str, source: str = "", kind: str = "base") -> None:
        """Log batches whose rows are in the folder ``data``, in one commit."""
        first = len(self._entries())
        entries = self.spark.createDataFrame([(source, b, data, kind, first + i) for i, b in enumerate(batch_ids)],
                                             "source STRING, batch_id BIGINT, data STRING, kind STRING, seq BIGINT")
        entries.select("source", "batch_id", "data", F.current_timestamp().alias("committed_at"), "kind", "seq") \
            .coalesce(1).write.mode("append").json(self.log_path)
        self._entries().extend((source, b, data, kind) for b in batch_ids)


class AppendTable(_Logged):
    """An append-only table with a unique key."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], retries: int = 5,
                 backoff_s: float = 0.2, seen_key: Sequence[str] | None = None):
        """``key`` is unique in the table.  ``seen_key`` (default ``key``)
        names a source message: rows of a message the table already holds
        are not added again, even when one message gives several rows."""
        super().__init__(spark, path)
        self.key = list(key)
        self.seen_key = list(seen_key) if seen_key else list(key)
        self.retries = retries
        self.backoff_s = backoff_s

    def read(self, schema=None) -> DataFrame | None:
        """The table, or None before the first batch.  A known ``schema``
        spares reading every folder's footers."""
        folders = list(dict.fromkeys(d for _, d in self.applied()))
        if not folders:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*folders)

    def append(self, batch: DataFrame, batch_id: int, source: str = "") -> DataFrame:
        """Add the batch's rows whose key is new and return them; skip an
        applied batch of the same source, by default the running stream, and
        return what it added then.  A failed write is retried ``retries``
        times, then the job fails."""
        source = source or stream_name(self.spark)
        for known, applied, folder, _ in self._entries():
            if (known, applied) == (source, batch_id):
                return self.spark.read.schema(batch.schema).parquet(folder)
        return self._add(batch, [batch_id], source)

    def append_all(self, batches: DataFrame, batch_ids: Iterable[int], source: str = "") -> None:
        """Add the new rows of many batches in one write, retried as in
        :meth:`append`, and log each batch.  Does nothing if all are applied."""
        source = source or stream_name(self.spark)
        if unknown := self._unknown(batch_ids, source):
            self._add(batches, unknown, source)

    def _add(self, batch: DataFrame, batch_ids: Sequence[int], source: str) -> DataFrame:
        rows = batch.dropDuplicates(self.key)
        current = self.read(rows.schema)
        if current is not None:
            current = self._within_batch_range(current, rows)
            rows = rows.join(current.select(*self.seen_key).distinct(), self.seen_key, "left_anti")
        rows = self._finished(rows, batch_ids[0])
        folder = f"{self.path}/data/batch={batch_ids[0]}-{uuid.uuid4().hex[:8]}"
        retry(lambda: rows.write.mode("overwrite").parquet(folder), self.retries, self.backoff_s)
        self._record(batch_ids, folder, source)
        return self.spark.read.schema(rows.schema).parquet(folder)

    def _finished(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """New rows as they are stored."""
        return rows

    _RANGED = ("tinyint", "smallint", "int", "bigint", "timestamp", "date")

    def _within_batch_range(self, current: DataFrame, rows: DataFrame) -> DataFrame:
        """Stored rows that can share a key with the batch: those inside the
        batch's [min, max] of each numeric key column.  The filter reaches
        the Parquet scan, where file and row-group statistics skip earlier
        batches of an ordered stream (one small aggregate job)."""
        ranged = [c for c, t in rows.dtypes if c in self.seen_key and t in self._RANGED]
        if not ranged:
            return current
        bounds = rows.agg(*[F.min(c).alias(f"lo_{c}") for c in ranged],
                          *[F.max(c).alias(f"hi_{c}") for c in ranged]).first()
        for c in ranged:
            lo, hi = bounds[f"lo_{c}"], bounds[f"hi_{c}"]
            if lo is None:
                continue
            current = current.where(F.col(c).between(F.lit(lo), F.lit(hi)))
        return current


class KeyedTable(_Logged):
    """A table with one row per key, merged batch by batch with a reducer.

    Without ``combine`` each batch writes a whole new version (the reducer
    applied to the current version and the batch): simple, O(table) per
    batch, fine for small keyed targets.

    With ``combine`` (a function reducing a union of reduced rows, which
    the associativity of the reducers allows) the table is merged on read:
    each batch is reduced on its own and appended as a delta, O(batch);
    readers combine the last full version with the deltas after it; every
    ``compact_every`` batches the deltas are folded into a new full
    version, which bounds the work of a read."""

    def __init__(self, spark: SparkSession, path: str, reducer: Callable[[DataFrame | None, DataFrame], DataFrame],
                 retries: int = 5, backoff_s: float = 0.2,
                 combine: Callable[[DataFrame], DataFrame] | None = None, compact_every: int = 8):
        super().__init__(spark, path)
        self.reducer = reducer
        self.retries = retries
        self.backoff_s = backoff_s
        self.combine = combine
        self.compact_every = compact_every
        self._schema = None

    def _since_base(self) -> list[str]:
        folders: dict[str, None] = {}
        for _, _, data, kind in self._entries():
            if kind == "base":
                folders = {}
            folders[data] = None
        return list(folders)

    def read(self, schema=None) -> DataFrame | None:
        """The current table, or None before the first batch.  The writer
        remembers the schema it last wrote and skips footer reads."""
        if not self._entries():
            return None
        schema = schema or self._schema
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        if self.combine is None:
            return reader.parquet(self.applied()[-1][1])
        folders = self._since_base()
        rows = reader.parquet(*folders)
        return rows if self._entries()[-1][3] == "base" else self.combine(rows)

    def _write(self, rows: DataFrame, batch_ids: Sequence[int], source: str, kind: str) -> None:
        folder = f"{self.path}/v/batch={batch_ids[0]}-{uuid.uuid4().hex[:8]}"
        retry(lambda: rows.write.mode("overwrite").parquet(folder), self.retries, self.backoff_s)
        self._record(batch_ids, folder, source, kind)
        self._schema = rows.schema

    def merge(self, batch: DataFrame, batch_id: int, source: str = "") -> None:
        """Merge a batch; skip an applied batch of the same source, by
        default the running stream."""
        source = source or stream_name(self.spark)
        if self.is_applied(batch_id, source):
            return
        if self.combine is None:
            self._write(self.reducer(self.read(), batch), [batch_id], source, "base")
            return
        delta = self.reducer(None, batch)
        pending = self._since_base()
        if pending and len(pending) + 1 >= self.compact_every:
            schema = self._schema or delta.schema
            everything = self.spark.read.schema(schema).parquet(*pending).unionByName(delta)
            self._write(self.combine(everything), [batch_id], source, "base")
        else:
            self._write(delta, [batch_id], source, "delta" if pending else "base")

    def merge_all(self, changed: DataFrame, batch_ids: Iterable[int], source: str = "") -> None:
        """Merge many batches in one write and log each.  ``changed`` holds
        the rows that each batch puts into the table when they are merged in
        turn (see :func:`tidewater.operators.latest.changed_by_step`); the
        table needs ``combine``.  Does nothing if all batches are applied."""
        source = source or stream_name(self.spark)
        if unknown := self._unknown(batch_ids, source):
            self._write(changed, unknown, source, "delta")
