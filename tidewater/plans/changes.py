"""Change-feed jobs: normalisation, reports and replicas.

Input table: ``record_changes`` with ``seq, op, before, after, source_ts,
arrived_at``; rows equal in ``seq`` are copies of one change.  Replicas are
the result of applying changes in ascending ``seq`` whatever their arrival
order: ``r`` and ``c`` store ``after`` under ``after.id``; ``u`` removes
``before.id`` and stores ``after``; ``d`` removes ``before.id``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import hour_start, utc_date
from tidewater.operators import changelog as C
from tidewater.operators.ordered import exact_kth_smallest, previous_value
from tidewater.session import run_dir
from tidewater.sources.topics import read_table
from tidewater.streaming.tables import create_table
from tidewater.streaming.tables import insert_by_position as insert_by_position_into


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.distinct_changes(read_table(spark, data_dir, "record_changes"))


def change_event_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat row per change, key changes split into a delete and an update."""
    return C.normalize(changes(spark, data_dir)).select(*C.NORMALIZED_COLUMNS)


def changelog_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per change with its kind and row values (``before`` for d)."""
    ch = changes(spark, data_dir)
    row = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    return ch.select("seq", "op", *[row[f].alias(f) for f in C.ROW_FIELDS], "source_ts")


def change_op_daily_counts(spark: SparkSession, data_dir: str, late_after_s: int = 60) -> DataFrame:
    """Changes per UTC day of commit time and kind, with key changes and
    late arrivals."""
    ch = changes(spark, data_dir)
    late = (F.unix_micros("arrived_at") - F.unix_micros("source_ts")) > late_after_s * 1_000_000
    return ch.groupBy(utc_date(F.col("source_ts")).alias("day"), "op").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(C.is_key_change(), True)).alias("key_changes"),
        F.count(F.when(late, True)).alias("late"),
    )


def replica_state(spark: SparkSession, data_dir: str, up_to_seq: int | None = None) -> DataFrame:
    """Keyed state after the changes (up to ``up_to_seq``): one row per id
    ever touched, with its last seq and a deleted marker."""
    ch = read_table(spark, data_dir, "record_changes")
    if up_to_seq is not None:
        ch = ch.where(F.col("seq") <= up_to_seq)
    return C.merge_state(None, ch)


def changelog_to_current_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table the change log leaves, with the seq that stored each row."""
    return C.current_table(replica_state(spark, data_dir))


def replica_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id ever touched: last seq, deleted marker, and the stored row."""
    return replica_state(spark, data_dir).select(*C.STATE_COLUMNS)


def median_seq(spark: SparkSession, data_dir: str) -> int | None:
    """Lower median of the distinct seq values, computed exactly."""
    seqs = read_table(spark, data_dir, "record_changes").select("seq").distinct()
    n = seqs.count()
    return exact_kth_smallest(seqs, "seq", (n + 1) // 2)


def replica_as_of_seq(spark: SparkSession, data_dir: str, seq: int | None = None) -> DataFrame:
    """The replica right after change ``seq`` (default: the lower median)."""
    if seq is None:
        seq = median_seq(spark, data_dir)
    state = replica_state(spark, data_dir, up_to_seq=seq)
    return C.current_table(state).select(*C.ROW_FIELDS)


def orphan_delete_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deletes and updates whose ``before.id`` the replica does not hold
    just before them."""
    ch = changes(spark, data_dir)
    norm = C.normalize(ch, extra={"change_op": F.col("op"), "before_id": F.col("before.id")})
    # The touch that reads before.id: the delete row of a d or key change,
    # or the store row of an update that keeps its key.
    same_key_update = (F.col("op") == "u") & (F.col("part") == 1)
    t = norm.where(F.col("id").isNotNull()).select(
        "id", "seq", "part", (F.col("op") == "d").alias("deleted"), "op", "change_op", "before_id")
    checks = (F.col("change_op").isin("d", "u") & (F.col("id") == F.col("before_id"))
              & ((F.col("part") == 0) | (F.col("change_op") == "d") | same_key_update))
    t = t.withColumn("checks", F.coalesce(checks, F.lit(False)))
    scanned = previous_value(t, ["id"], ["seq", "part"], "deleted", "prev_deleted")
    orphan = scanned.where(F.col("checks") & F.coalesce(F.col("prev_deleted"), F.lit(True)))
    return orphan.select("seq", F.col("change_op").alias("op"), "id")


def record_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each record with the range of changes and times in
    which it was valid, kept as a table below the shared folder."""
    ch = changes(spark, data_dir)
    before, after = F.col("before.id"), F.col("after.id")
    removed = F.when(F.col("op").isin("u", "d") & before.isNotNull() & ~((F.col("op") == "u") & before.eqNullSafe(after)),
                     F.struct(before.alias("id"), F.lit(False).alias("stored")))
    stored = F.when((F.col("op") != "d") & after.isNotNull(), F.struct(after.alias("id"), F.lit(True).alias("stored")))
    touched = ch.select("seq", F.struct("seq", "source_ts").alias("change"), "after",
                        F.inline(F.array_compact(F.array(removed, stored))))
    # Read backwards, the previous change of an id is its next one.
    back = touched.withColumn("back", F.bitwise_not("seq"))
    versions = previous_value(back, ["id"], ["back"], "change", "next").where("stored").select(
        "id", F.col("seq").alias("from_seq"), F.col("next.seq").alias("to_seq"),
        F.col("change.source_ts").alias("valid_from"), F.col("next.source_ts").alias("valid_to"),
        "after.text", "after.title", "after.type")
    table = run_dir(spark, "record_version_history")
    versions.write.parquet(table)
    return spark.read.schema(versions.schema).parquet(table)


def record_daily_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net changes of the table per UTC day of commit time, each day written
    as an export of its own (a folder ``day=...`` below the shared folder).
    Applying the days in order to an empty table gives the current one."""
    flat = C.normalize(read_table(spark, data_dir, "record_changes"))
    deltas = C.net_changes(flat, utc_date(F.col("source_ts"))).withColumnRenamed("period", "day")
    exports = run_dir(spark, "record_daily_deltas")
    # Even files, a large day in several.
    deltas.hint("rebalance", "day").write.partitionBy("day").parquet(exports)
    return spark.read.schema(deltas.schema).parquet(exports).select(*deltas.columns)


def replica_drift_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the source, and rows that the replica lacked, still had or had
    in an old state, at the end of each UTC hour with a commit or an arrival."""
    behind = C.drift(read_table(spark, data_dir, "record_changes"), hour_start)
    return behind.select((F.col("period") + F.expr("INTERVAL 1 HOUR")).alias("hour_end"), "source_rows", "missing", "extra", "outdated")


def snapshot_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows with columns named unlike the target's."""
    ch = changes(spark, data_dir).where(F.col("op") == "r")
    return ch.select(F.col("after.id").alias("a"), F.col("after.text").alias("b"),
                     F.col("after.title").alias("c"), F.col("after.type").alias("d"))


def insert_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows inserted into an existing target table by position;
    the target read back."""
    name = f"replica_{uuid.uuid4().hex[:12]}"
    create_table(spark, name, "id BIGINT, text STRING, title STRING, type STRING", run_dir(spark, name))
    insert_by_position_into(snapshot_query(spark, data_dir), name)
    return spark.table(name)


# ---------------------------------------------------------------------------
# Equivalent SQL for DuckDB (tables registered as views under their names), used as a check.

CHANGES_NORMALIZED_SQL = """
ch AS (
  SELECT * FROM record_changes QUALIFY row_number() OVER (PARTITION BY seq ORDER BY arrived_at) = 1),
flagged AS (
  SELECT *, coalesce(op = 'u' AND before.id <> after.id, false) AS key_change,
         (op = 'u' AND before.id IS NOT NULL AND before.id IS DISTINCT FROM after.id) AS leaves_key
  FROM ch),
norm AS (
  SELECT seq, 1 AS part, op, after.id AS id, struct_extract(after, 'text') AS text,
         struct_extract(after, 'title') AS title, struct_extract(after, 'type') AS type, source_ts,
         op AS change_op, before.id AS before_id
  FROM flagged WHERE op <> 'd' AND NOT leaves_key
  UNION ALL
  SELECT seq, 1, 'd', before.id, NULL, NULL, NULL, source_ts, op, before.id FROM flagged WHERE op = 'd'
  UNION ALL
  SELECT seq, 0, 'd', before.id, NULL, NULL, NULL, source_ts, op, before.id FROM flagged WHERE leaves_key
  UNION ALL
  SELECT seq, 1, 'u', after.id, struct_extract(after, 'text'), struct_extract(after, 'title'),
         struct_extract(after, 'type'), source_ts, op, before.id
  FROM flagged WHERE leaves_key),
last_touch AS (
  SELECT * FROM norm WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, part DESC) = 1)
"""

CHANGE_EVENT_NORMALIZE_SQL = f"""
WITH {CHANGES_NORMALIZED_SQL}
SELECT seq, part, op, id, text, title, type, source_ts FROM norm
"""

CHANGELOG_PREVIEW_SQL = """
WITH ch AS (
  SELECT * FROM record_changes QUALIFY row_number() OVER (PARTITION BY seq ORDER BY arrived_at) = 1)
SELECT seq, op,
  CASE WHEN op = 'd' THEN before.id ELSE after.id END AS id,
  CASE WHEN op = 'd' THEN struct_extract(before, 'text') ELSE struct_extract(after, 'text') END AS text,
  CASE WHEN op = 'd' THEN struct_extract(before, 'title') ELSE struct_extract(after, 'title') END AS title,
  CASE WHEN op = 'd' THEN struct_extract(before, 'type') ELSE struct_extract(after, 'type') END AS type,
  source_ts
FROM ch
"""

CHANGE_OP_DAILY_COUNTS_SQL = f"""
WITH {CHANGES_NORMALIZED_SQL}
SELECT CAST(to_timestamp(floor(epoch(source_ts) / 86400) * 86400) AS DATE) AS day, op, count(*) AS changes,
       count(*) FILTER (WHERE key_change) AS key_changes,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(source_ts) > 60000000) AS late
FROM flagged GROUP BY 1, 2
"""

CHANGELOG_TO_CURRENT_TABLE_SQL = f"""
WITH {CHANGES_NORMALIZED_SQL}
SELECT id, text, title, type, seq FROM last_touch WHERE op <> 'd'
"""

RECORD_REPLICA_SYNC_SQL = f"""
WITH {CHANGES_NORMALIZED_SQL}
SELECT id, text, title, type FROM last_touch WHERE op <> 'd'
"""

REPLICA_APPLY_CHANGES_SQL = f"""
WITH {CHANGES_NORMALIZED_SQL}
SELECT id, CASE WHEN op <> 'd' THEN text END AS text, CASE WHEN op <> 'd' THEN title END AS title,
       CASE WHEN op <> 'd' THEN type END AS type, seq AS last_seq, op = 'd' AS deleted
FROM last_touch
"""

REPLICA_AS_OF_SEQ_SQL = f"""
WITH {CHANGES_NORMALIZED_SQL},
cut AS (SELECT quantile_disc(seq, 0.5) AS s FROM (SELECT DISTINCT seq FROM record_changes)),
upto AS (
  SELECT * FROM norm WHERE id IS NOT NULL AND seq <= (SELECT s FROM cut)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, part DESC) = 1)
SELECT id, text, title, type FROM upto WHERE op <> 'd'
"""

ORPHAN_DELETE_REPORT_SQL = f"""
WITH {CHANGES_NORMALIZED_SQL},
scanned AS (
  SELECT *, lag(op = 'd') OVER (PARTITION BY id ORDER BY seq, part) AS prev_deleted
  FROM norm WHERE id IS NOT NULL)
SELECT seq, change_op AS op, id FROM scanned
WHERE change_op IN ('d', 'u') AND id = before_id
  AND (part = 0 OR change_op = 'd' OR (op = 'u' AND part = 1))
  AND coalesce(prev_deleted, true)
"""

INSERT_BY_POSITION_SQL = """
WITH ch AS (
  SELECT * FROM record_changes QUALIFY row_number() OVER (PARTITION BY seq ORDER BY arrived_at) = 1)
SELECT after.id AS id, struct_extract(after, 'text') AS text, struct_extract(after, 'title') AS title,
       struct_extract(after, 'type') AS type
FROM ch WHERE op = 'r'
"""

RECORD_VERSION_HISTORY_SQL = """
WITH c AS (SELECT * FROM record_changes QUALIFY row_number() OVER (PARTITION BY seq ORDER BY arrived_at) = 1),
touched AS (
  SELECT seq, source_ts, after.id AS id, true AS stored, after FROM c WHERE op <> 'd' AND after.id IS NOT NULL
  UNION ALL
  SELECT seq, source_ts, before.id, false, NULL FROM c
  WHERE before.id IS NOT NULL AND (op = 'd' OR (op = 'u' AND before.id IS DISTINCT FROM after.id))),
ranged AS (SELECT *, lead(seq) OVER w AS to_seq, lead(source_ts) OVER w AS valid_to FROM touched
           WINDOW w AS (PARTITION BY id ORDER BY seq))
SELECT id, seq AS from_seq, to_seq, source_ts AS valid_from, valid_to, after.text AS text, after.title AS title, after.type AS type
FROM ranged WHERE stored
"""

RECORD_DAILY_DELTAS_SQL = f"""
WITH {CHANGES_NORMALIZED_SQL},
t AS (SELECT CAST(to_timestamp(floor(epoch(source_ts) / 86400) * 86400) AS DATE) AS day, id, seq,
             {{'there': op <> 'd', 'text': text, 'title': title, 'type': type}} AS r
      FROM norm WHERE id IS NOT NULL),
ends AS (
  SELECT d.day, t.id, arg_max(r, seq) FILTER (WHERE t.day < d.day) AS old, arg_max(r, seq) AS new
  FROM (SELECT DISTINCT day FROM t) d JOIN t ON t.day <= d.day GROUP BY d.day, t.id),
named AS (
  SELECT *, CASE WHEN new.there AND NOT coalesce(old.there, false) THEN 'c'
                 WHEN old.there AND NOT new.there THEN 'd'
                 WHEN old.there AND new.there AND old IS DISTINCT FROM new THEN 'u' END AS op
  FROM ends)
SELECT day, id, op, new.text AS text, new.title AS title, new.type AS type FROM named WHERE op IS NOT NULL
"""

REPLICA_DRIFT_HOURLY_SQL = f"""
WITH {CHANGES_NORMALIZED_SQL},
hours AS (
  SELECT DISTINCT to_timestamp(floor(epoch(t) / 3600) * 3600 + 3600) AS hour_end
  FROM (SELECT source_ts AS t FROM record_changes UNION ALL SELECT arrived_at FROM record_changes)),
t AS (SELECT n.id, n.seq, epoch(n.source_ts) AS committed, epoch(ch.arrived_at) AS arrived,
             {{'there': n.op <> 'd', 'text': n.text, 'title': n.title, 'type': n.type}} AS r
      FROM norm n JOIN ch USING (seq) WHERE n.id IS NOT NULL),
ends AS (
  SELECT h.hour_end, t.id, arg_max(r, seq) FILTER (WHERE committed < epoch(h.hour_end)) AS s,
         arg_max(r, seq) FILTER (WHERE arrived < epoch(h.hour_end)) AS p
  FROM hours h LEFT JOIN t ON least(committed, arrived) < epoch(h.hour_end) GROUP BY h.hour_end, t.id),
kept AS (SELECT *, coalesce(s.there, false) AS in_source, coalesce(p.there, false) AS in_replica FROM ends)
SELECT hour_end, count(*) FILTER (WHERE in_source) AS source_rows,
       count(*) FILTER (WHERE in_source AND NOT in_replica) AS missing,
       count(*) FILTER (WHERE in_replica AND NOT in_source) AS extra,
       count(*) FILTER (WHERE in_source AND in_replica AND s IS DISTINCT FROM p) AS outdated
FROM kept GROUP BY hour_end
"""
