"""Brand dimension kept from change messages.

Input table: ``brand_change_msgs``, topic rows whose value is a change of
the dimension as JSON: ``op`` (``r`` snapshot read, ``c`` insert, ``u``
update, ``d`` delete), ``pos`` (its position; higher is later), ``ts_ms``
(commit time) and the row ``before`` and ``after`` it, with ``id``, ``vin``
and ``brand_name``.  Of changes with the same position the first message
counts, by partition and offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import json as J
from tidewater.functions.time import hour_number
from tidewater.operators.latest import latest_by_key
from tidewater.operators.ordered import previous_value
from tidewater.plans.telemetry import LATEST_ORDER, TELEMETRY_DECODED_SQL, decoded_objects
from tidewater.session import written
from tidewater.sources.topics import MESSAGE_KEY, read_table, spread

CHANGE_COLUMNS = ["op", "pos", "ts_ms", "before_id", "after_id", "vin", "brand_name"]
CHANGE_DDL = "pos BIGINT, op STRING, ts_ms BIGINT, before_id BIGINT, after_id BIGINT, vin STRING, brand_name STRING"


def decode_changes(msgs: DataFrame) -> DataFrame:
    """Each message with its change and ``reason``: 'ok', 'null_value',
    'not_json', 'not_object' or 'bad_change'."""
    parsed = msgs.select(*MESSAGE_KEY, "msg_ts", "value", J.parse(F.col("value")).alias("_v"))
    v = F.col("_v")
    op, pos = J.get_string(v, "$.op"), J.get_bigint(v, "$.pos")
    before, after = J.get_bigint(v, "$.before.id"), J.get_bigint(v, "$.after.id")
    kind = J.message_kind(F.col("value"), v)
    complete = pos.isNotNull() & ((op.isin("r", "c", "u") & after.isNotNull()) | ((op == "d") & before.isNotNull()))
    reason = F.when(kind != "object", kind).when(complete, "ok").otherwise("bad_change")
    return J.select_once(parsed, [*MESSAGE_KEY, "msg_ts", "value"], {
        "reason": reason, "op": op, "pos": pos, "ts_ms": J.get_bigint(v, "$.ts_ms"), "before_id": before, "after_id": after,
        "vin": J.get_string(v, "$.after.vin"), "brand_name": J.get_string(v, "$.after.brand_name")})


def first_by_position(changes: DataFrame) -> DataFrame:
    """One change per position.  Reducing results together with further
    changes gives the same as reducing all changes at once."""
    payload = [*MESSAGE_KEY, *[c for c in CHANGE_COLUMNS if c != "pos"]]
    first = F.min_by(F.struct(*payload), F.struct(*MESSAGE_KEY)).alias("_first")
    return changes.groupBy("pos").agg(first).select("pos", "_first.*")


def touched_ids(changes: DataFrame) -> DataFrame:
    """A row for each id that a change stores or removes."""
    def touch(key: str, stored: bool):
        return F.struct(F.col(key).alias("id"), F.lit(stored).alias("stored"),
                        *[F.when(F.lit(stored), F.col(c)).alias(c) for c in ("vin", "brand_name")])

    removes = F.col("op").isin("u", "d") & F.col("before_id").isNotNull()
    moved = (F.col("op") == "d") | (F.col("before_id") != F.col("after_id"))
    both = F.array(F.when(removes & moved, touch("before_id", False)), F.when(F.col("op") != "d", touch("after_id", True)))
    return changes.select("pos", "ts_ms", F.inline(F.array_compact(both)))


def replica(changes: DataFrame) -> DataFrame:
    """The dimension after all ``changes``, one for each position."""
    last = latest_by_key(touched_ids(changes), ["id"], ["pos"], ["vin", "brand_name", "pos", "stored"])
    return last.where("stored").drop("stored")


def dimension_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version ``(vin, id, brand_name, valid_from, valid_to)`` of the
    dimension's rows that name a vehicle.

    A version is valid from its change until the next one of the same id, by
    commit time and position."""
    messages = decode_changes(spread(read_table(spark, data_dir, "brand_change_msgs")))
    changes = first_by_position(messages.where((F.col("reason") == "ok") & F.col("ts_ms").isNotNull()))
    # Read backwards, the previous change of an id is its next one.
    back = touched_ids(changes).withColumns({"back_ts": F.bitwise_not("ts_ms"), "back_pos": F.bitwise_not("pos")})
    return previous_value(back, ["id"], ["back_ts", "back_pos"], "ts_ms", "valid_to").where(
        F.col("stored") & F.col("vin").isNotNull()).select(
        "vin", "id", "brand_name", F.col("ts_ms").alias("valid_from"), "valid_to")


def dimension_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each telemetry message with the brands that its vehicle had at the
    message's event time, whatever changed later."""
    versions = dimension_versions(spark, data_dir).withColumnRenamed("vin", "_vin")
    telemetry = decoded_objects(spark, data_dir, "vin", "ts")
    valid = (F.col("ts") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("ts") < F.col("valid_to")))
    return telemetry.join(versions, (F.col("vin") == F.col("_vin")) & valid, "left").drop("_vin")


def fleet_status_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles per brand and status at the end of every hour with telemetry,
    silent vehicles included.

    A vehicle is looked at only in hours in which its own status or brand
    changes, where it leaves one group and enters another; the groups' sizes
    are these steps summed up.  So nothing holds a row per vehicle and hour,
    and a window holds at most one row per hour."""
    messages = decoded_objects(spark, data_dir, "vin", "ts", "num", "msg_ts", F.col("statusKeyValueMap.f1").alias("f1"), distinct=False)
    messages = messages.where(F.col("vin").isNotNull() & F.col("ts").isNotNull()).withColumn("hour", hour_number("ts"))
    latest = written(latest_by_key(messages, ["vin", "hour"], LATEST_ORDER, ["f1"]), "fleet_latest")
    # Versions that an hour's end can show.
    versions = dimension_versions(spark, data_dir).select(
        "vin", "id", "brand_name", hour_number("valid_from").alias("begin"), hour_number("valid_to").alias("end")).where(
        F.col("end").isNull() | (F.col("begin") < F.col("end")))

    by_hour = Window.partitionBy("vin").orderBy("hour")
    bounds = versions.select("vin", F.explode(F.array_compact(F.array("begin", "end"))).alias("hour"), F.lit(None).alias("status"))
    looks = latest.select("vin", "hour", F.struct("f1").alias("status")).unionByName(bounds).groupBy("vin", "hour").agg(
        F.max("status").alias("status")).withColumn("status", F.last("status", ignorenulls=True).over(by_hour))
    shown = (F.col("hour") >= F.col("begin")) & (F.col("end").isNull() | (F.col("hour") < F.col("end")))
    branded = looks.where(F.col("status").isNotNull()).join(
        versions.withColumnRenamed("vin", "_vin"), (F.col("vin") == F.col("_vin")) & shown, "left").groupBy(
        "vin", "hour", "status").agg(F.max_by("brand_name", "id").alias("brand_name"))
    groups = branded.select("vin", "hour", F.struct("brand_name", "status.f1").alias("new")).withColumn("old", F.lag("new").over(by_hour))
    moves = F.array_compact(F.array(
        F.struct("new.*", F.lit(1).alias("step")),
        F.when(F.col("old").isNotNull(), F.struct("old.*", F.lit(-1).alias("step")))))
    steps = written(groups.where(~F.col("new").eqNullSafe(F.col("old"))).select("hour", F.inline(moves)).groupBy(
        "hour", "brand_name", "f1").agg(F.sum("step").alias("step")), "fleet_steps")

    # Hours with telemetry are numbered from 0; a step counts from the next such hour on.
    hours = latest.select("hour", F.lit(1).alias("sent")).unionByName(steps.select("hour", F.lit(0).alias("sent"))).groupBy("hour").agg(
        F.max("sent").alias("sent"))
    hours = hours.select("hour", "sent", (F.sum("sent").over(Window.orderBy("hour")) - F.col("sent")).alias("slot"),
                         F.sum("sent").over(Window.partitionBy()).alias("slots"))
    by_slot = Window.partitionBy("brand_name", "f1").orderBy("slot")
    sizes = steps.join(hours, "hour").groupBy("brand_name", "f1", "slot", "slots").agg(F.sum("step").alias("step")).select(
        "brand_name", "f1", "slot", F.sum("step").over(by_slot).alias("vehicles"),
        F.coalesce(F.lead("slot").over(by_slot), F.col("slots")).alias("next"))
    lasting = sizes.where((F.col("vehicles") > 0) & (F.col("slot") < F.col("next"))).select(
        "brand_name", "f1", "vehicles", F.explode(F.sequence("slot", F.col("next") - 1)).alias("slot"))
    return lasting.join(hours.where("sent = 1").select("slot", "hour"), "slot").select("hour", "brand_name", "f1", "vehicles")


BRAND_CHANGES_SQL = """
msgs_of_brands AS (
  SELECT kafka_partition, msg_offset, value FROM brand_change_msgs
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'),
fields AS (
  SELECT kafka_partition, msg_offset,
    CASE WHEN json_type(value, '$.op') = 'VARCHAR' THEN json_extract_string(value, '$.op') END AS op,
    CASE WHEN json_type(value, '$.pos') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(value, '$.pos') AS BIGINT) END AS pos,
    CASE WHEN json_type(value, '$.ts_ms') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(value, '$.ts_ms') AS BIGINT) END AS ts_ms,
    CASE WHEN json_type(value, '$.before.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(value, '$.before.id') AS BIGINT) END AS before_id,
    CASE WHEN json_type(value, '$.after.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(value, '$.after.id') AS BIGINT) END AS after_id,
    CASE WHEN json_type(value, '$.after.vin') = 'VARCHAR' THEN json_extract_string(value, '$.after.vin') END AS vin,
    CASE WHEN json_type(value, '$.after.brand_name') = 'VARCHAR' THEN json_extract_string(value, '$.after.brand_name') END AS brand_name
  FROM msgs_of_brands),
brand_changes AS (
  SELECT * FROM fields
  WHERE pos IS NOT NULL AND ((op IN ('r', 'c', 'u') AND after_id IS NOT NULL) OR (op = 'd' AND before_id IS NOT NULL)) {also}
  QUALIFY row_number() OVER (PARTITION BY pos ORDER BY kafka_partition, msg_offset) = 1),
touched AS (
  SELECT pos, ts_ms, after_id AS id, true AS stored, vin, brand_name FROM brand_changes WHERE op <> 'd'
  UNION ALL
  SELECT pos, ts_ms, before_id, false, NULL, NULL FROM brand_changes
  WHERE before_id IS NOT NULL AND (op = 'd' OR (op = 'u' AND before_id <> after_id)))"""

CHANGE_MESSAGE_REPLICA_SQL = f"""
WITH {BRAND_CHANGES_SQL.format(also="")},
last AS (SELECT * FROM touched QUALIFY row_number() OVER (PARTITION BY id ORDER BY pos DESC) = 1)
SELECT id, vin, brand_name, pos FROM last WHERE stored
"""

DIMENSION_CHANGE_HISTORY_SQL = f"""
WITH {TELEMETRY_DECODED_SQL}, {BRAND_CHANGES_SQL.format(also="AND ts_ms IS NOT NULL")},
versions AS (SELECT *, lead(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms, pos) AS valid_to FROM touched)
SELECT d.kafka_partition, d.msg_offset, d.vin, d.ts, v.id, v.brand_name, v.ts_ms AS valid_from, v.valid_to
FROM decoded d LEFT JOIN versions v
  ON v.stored AND d.vin = v.vin AND d.ts >= v.ts_ms AND (v.valid_to IS NULL OR d.ts < v.valid_to)
"""

FLEET_STATUS_HOURLY_SQL = f"""
WITH {TELEMETRY_DECODED_SQL}, {BRAND_CHANGES_SQL.format(also="AND ts_ms IS NOT NULL")},
sent AS (SELECT *, (ts - (ts % 3600000 + 3600000) % 3600000) // 3600000 AS hour FROM decoded WHERE vin IS NOT NULL AND ts IS NOT NULL),
hours AS (SELECT DISTINCT hour FROM sent),
status AS (
  SELECT h.hour, s.vin, s.f1 FROM hours h JOIN sent s ON s.hour <= h.hour
  QUALIFY row_number() OVER (PARTITION BY h.hour, s.vin ORDER BY s.ts DESC, s.num DESC NULLS LAST, s.msg_ts DESC,
                             s.kafka_partition DESC, s.msg_offset DESC) = 1),
held AS (
  SELECT h.hour, t.* FROM hours h JOIN touched t ON t.ts_ms < (h.hour + 1) * 3600000
  QUALIFY row_number() OVER (PARTITION BY h.hour, t.id ORDER BY t.ts_ms DESC, t.pos DESC) = 1),
brand AS (
  SELECT hour, vin, brand_name FROM held WHERE stored AND vin IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY hour, vin ORDER BY id DESC) = 1)
SELECT s.hour, b.brand_name, s.f1, count(*) AS vehicles
FROM status s LEFT JOIN brand b ON s.hour = b.hour AND s.vin = b.vin GROUP BY s.hour, b.brand_name, s.f1
"""
