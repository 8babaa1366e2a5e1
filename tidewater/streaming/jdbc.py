"""Replay-safe database sinks for ``foreachBatch``.

Each micro-batch is first reduced on the executors (one row per key), then
written in parallel to a staging table with Spark's JDBC writer (rows go in
statement batches of ``batchsize``).  One transaction on the driver then
merges the staging table into the target and records (query id, batch id)
in a batch log; a batch already in the log is skipped, so a redelivered or
retried batch changes nothing.  A failed write is tried again a few times.

:class:`JdbcSink` has the methods of the tables in
:mod:`tidewater.streaming.sinks`, so every job can write to a database
instead.  How often it writes is the stream's trigger interval.

Statements are built per dialect: ANSI ``MERGE`` (Derby, SQL Server,
Oracle, DB2), PostgreSQL ``ON CONFLICT`` and a MySQL joined ``UPDATE``.
The transaction runs on a DB-API style connection from a caller-supplied
factory.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tidewater.operators.latest import latest_by_key
from tidewater.streaming.sinks import retry, stream_name

DIALECTS = ("ansi", "postgresql", "mysql")


@dataclass
class JdbcTarget:
    url: str
    table: str
    key: Sequence[str]
    columns: Sequence[str]
    properties: Mapping[str, str] = field(default_factory=dict)
    dialect: str = "ansi"
    log_table: str = "tidewater_batches"
    batch_size: int = 1000

    @property
    def stage(self) -> str:
        return f"{self.table}_stage"


def _on(key: Sequence[str], a: str, b: str) -> str:
    return " AND ".join(f"{a}.{k} = {b}.{k}" for k in key)


def insert_new_sql(t: JdbcTarget) -> str:
    """Insert staged rows whose key the target does not hold."""
    cols = ", ".join(t.columns)
    src = ", ".join(f"s.{c}" for c in t.columns)
    return (f"INSERT INTO {t.table} ({cols}) SELECT {src} FROM {t.stage} s "
            f"WHERE NOT EXISTS (SELECT 1 FROM {t.table} t WHERE {_on(t.key, 't', 's')})")


def _newer(order: Sequence[str], old: str, new: str) -> str:
    """Condition that row ``new`` comes after ``old``; NULLs are lowest."""
    column, *rest = order
    above = f"{new}.{column} > {old}.{column} OR ({old}.{column} IS NULL AND {new}.{column} IS NOT NULL)"
    if not rest:
        return f"({above})"
    same = f"({new}.{column} = {old}.{column} OR ({old}.{column} IS NULL AND {new}.{column} IS NULL))"
    return f"({above} OR ({same} AND {_newer(rest, old, new)}))"


def upsert_sql(t: JdbcTarget, order: Sequence[str] = ()) -> list[str]:
    """Statements that insert or overwrite staged rows by key.  With
    ``order``, columns of the target, a staged row replaces a stored one
    only when it comes after it."""
    if missing := set(order) - set(t.columns):
        raise ValueError(f"{t.table} must keep the order columns: {sorted(missing)}")
    cols = list(t.columns)
    others = [c for c in cols if c not in t.key]
    if t.dialect == "postgresql":
        sets = ", ".join(f"{c} = EXCLUDED.{c}" for c in others)
        guard = f" WHERE {_newer(order, t.table, 'EXCLUDED')}" if order else ""
        return [f"INSERT INTO {t.table} ({', '.join(cols)}) SELECT {', '.join(cols)} FROM {t.stage} "
                f"ON CONFLICT ({', '.join(t.key)}) DO UPDATE SET {sets}{guard}"]
    if t.dialect == "mysql":
        # The condition of a joined update is tested before any column changes.
        sets = ", ".join(f"t.{c} = s.{c}" for c in others)
        guard = f" WHERE {_newer(order, 't', 's')}" if order else ""
        return [f"UPDATE {t.table} t JOIN {t.stage} s ON {_on(t.key, 't', 's')} SET {sets}{guard}", insert_new_sql(t)]
    guard = f" AND {_newer(order, 't', 's')}" if order else ""
    sets = ", ".join(f"{c} = s.{c}" for c in others)
    values = ", ".join(f"s.{c}" for c in cols)
    return [f"MERGE INTO {t.table} t USING {t.stage} s ON {_on(t.key, 't', 's')} "
            f"WHEN MATCHED{guard} THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) VALUES ({values})"]


def log_sql(t: JdbcTarget) -> tuple[str, str]:
    """Statements that look up and record (query id, batch id)."""
    return (f"SELECT 1 FROM {t.log_table} WHERE query_id = ? AND batch_id = ?",
            f"INSERT INTO {t.log_table} (query_id, batch_id) VALUES (?, ?)")


class JdbcSink:
    """Applies staged batches to a database target in one transaction each.

    ``merge`` reduces a batch with ``reducer``, as :class:`KeyedTable
    <tidewater.streaming.sinks.KeyedTable>` does, and orders rows of a key by
    ``order``.  Batches are logged under ``query_id``, by default the id of
    the running stream."""

    def __init__(self, target: JdbcTarget, connect: Callable[[], object], query_id: str = "",
                 reducer: Callable[[DataFrame | None, DataFrame], DataFrame] | None = None, order: Sequence[str] = (),
                 retries: int = 5, backoff_s: float = 0.2):
        self.target = target
        self.connect = connect
        self.query_id = query_id
        self.reducer = reducer
        self.order = list(order)
        self.retries = retries
        self.backoff_s = backoff_s

    def _stage(self, rows: DataFrame) -> None:
        props = dict(self.target.properties)
        props["batchsize"] = str(self.target.batch_size)
        rows.write.option("truncate", "true").jdbc(self.target.url, self.target.stage, mode="overwrite",
                                                   properties=props)

    def _transaction(self, batch_id: int, statements: Sequence[str], query_id: str) -> None:
        conn = self.connect()
        try:
            cur = conn.cursor()
            seen, record = log_sql(self.target)
            cur.execute(seen, (query_id, batch_id))
            if cur.fetchone() is None:
                for sql in statements:
                    cur.execute(sql)
                cur.execute(record, (query_id, batch_id))
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()

    def _apply(self, rows: DataFrame, batch_id: int, statements: Sequence[str], source: str) -> None:
        query_id = source or self.query_id or stream_name(rows.sparkSession)

        def once() -> None:
            self._stage(rows)
            self._transaction(batch_id, statements, query_id)

        retry(once, self.retries, self.backoff_s)

    def append(self, rows: DataFrame, batch_id: int, source: str = "") -> DataFrame:
        """Rows with new keys; replaying a batch adds nothing.  Returns the
        batch's rows, one for each key."""
        rows = rows.dropDuplicates(list(self.target.key))
        self._apply(rows.select(*self.target.columns), batch_id, [insert_new_sql(self.target)], source)
        return rows

    def upsert(self, rows: DataFrame, batch_id: int, order: Sequence[str], source: str = "") -> None:
        """The latest row per key (by ``order``, NULLs lowest) overwrites the
        stored one if it comes after it; the target keeps all of ``order``."""
        statements = upsert_sql(self.target, order)
        latest = latest_by_key(rows, list(self.target.key), list(order),
                               [c for c in self.target.columns if c not in self.target.key])
        self._apply(latest.select(*self.target.columns), batch_id, statements, source)

    def apply_changes(self, state_rows: DataFrame, batch_id: int, source: str = "") -> None:
        """Keyed change state (see ``tidewater.operators.changelog``), merged
        by ``last_seq``.  The target keeps ``last_seq`` and ``deleted``: a
        deleted key stays as a marked row, so that an older change can't
        bring it back, and readers take the rows where ``deleted`` is 0."""
        if "deleted" not in self.target.columns:
            raise ValueError(f"{self.target.table} must keep the column deleted")
        statements = upsert_sql(self.target, ["last_seq"])
        rows = state_rows.withColumn("deleted", state_rows["deleted"].cast("int")).select(*self.target.columns)
        self._apply(rows, batch_id, statements, source)

    def merge(self, batch: DataFrame, batch_id: int, source: str = "") -> None:
        """Merge a batch of a job that keeps a row for each key."""
        rows = batch if self.reducer is None else self.reducer(None, batch)
        if "deleted" in rows.columns:
            self.apply_changes(rows, batch_id, source)
        else:
            self.upsert(rows, batch_id, self.order, source)
