"""Water-monitoring and station-report jobs.

Input tables: ``monitoring_msgs`` (envelopes ``{"value":[{five strings}]}``)
and ``station_reports`` (envelopes whose element holds 22 typed fields).
Only element 0 of an envelope's array is loaded.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import envelope as E
from tidewater.functions import json as J
from tidewater.functions.time import utc_date
from tidewater.functions.telemetry import millis_to_timestamp
from tidewater.operators import generators
from tidewater.sources.topics import MESSAGE_KEY, distinct_messages, read_table, spread

KEEP = ["kafka_partition", "msg_offset", "msg_ts"]


def unwrapped_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct monitoring message with reason, ok, elements and fields."""
    return distinct_messages(E.unwrap(spread(read_table(spark, data_dir, "monitoring_msgs")), keep=KEEP))


def readable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct readable envelopes; the filter runs before de-duplication."""
    u = E.unwrap(spread(read_table(spark, data_dir, "monitoring_msgs")), keep=KEEP)
    return distinct_messages(u.where(F.col("ok")))


def monitoring_envelope_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element 0 of each envelope as five strings, with a readability flag."""
    u = unwrapped_messages(spark, data_dir)
    return u.select(*MESSAGE_KEY, "ok", *E.MONITORING_FIELDS)


def envelope_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per first reason the envelope cannot be read ('ok' if it can)."""
    u = unwrapped_messages(spark, data_dir)
    return u.groupBy("reason").agg(F.count(F.lit(1)).alias("messages"))


def monitoring_daily_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded records per UTC day of message time and water source."""
    r = readable_records(spark, data_dir)
    return r.groupBy(utc_date(F.col("msg_ts")).alias("day"), "name").agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("elements") > 1, True)).alias("extra_elements"))


def monitoring_envelope_wrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unwrapped records wrapped back into valid envelope JSON."""
    r = readable_records(spark, data_dir)
    return r.select(*MESSAGE_KEY, E.wrap(*[F.col(f) for f in E.MONITORING_FIELDS]).alias("json"))


def monitoring_record_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unwrapped records as labelled text."""
    r = readable_records(spark, data_dir)
    return r.select(*MESSAGE_KEY, E.render_record(*[F.col(f) for f in E.MONITORING_FIELDS]).alias("text"))


def monitoring_type_window_counts(spark: SparkSession, data_dir: str, width: str = "60 minutes") -> DataFrame:
    """Records per water source and manual type in windows of entry time."""
    r = readable_records(spark, data_dir).where(F.col("entry_time").rlike(r"^[0-9]+\z"))
    millis = F.col("entry_time").try_cast("bigint")
    r = r.select(millis_to_timestamp(millis).alias("t"), "name", "name_manual_type").where(F.col("t").isNotNull())
    agg = r.groupBy(F.window("t", width).alias("w"), "name", "name_manual_type").agg(
        F.count(F.lit(1)).alias("records"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "name", "name_manual_type", "records")


def frequent_values(spark: SparkSession, data_dir: str, field: str, k: int = 4) -> list[str]:
    """The ``k`` most frequent non-null values of an element-0 field, by
    descending count, ties by text (a distributed top-k)."""
    r = readable_records(spark, data_dir).where(F.col(field).isNotNull())
    top = r.groupBy(field).count().orderBy(F.col("count").desc(), F.col(field)).limit(k)
    return [row[0] for row in top.collect()]


def monitoring_generate(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = 0,
                        names: list[str] | None = None, types: list[str] | None = None) -> DataFrame:
    """Synthetic monitoring records drawn from the most frequent real values."""
    if n is None:
        n = 10 * unwrapped_messages(spark, data_dir).count()
    names = names or frequent_values(spark, data_dir, "name")
    types = types or frequent_values(spark, data_dir, "name_manual_type")
    return generators.monitoring(spark, n, names, types, seed)


def decoded_station_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_messages(E.decode_station(spread(read_table(spark, data_dir, "station_reports")), keep=KEEP))


def station_report_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable station reports as typed rows."""
    d = decoded_station_reports(spark, data_dir).where(F.col("ok"))
    return d.select(*MESSAGE_KEY, *[c for c, _ in E.STATION_COLUMNS])


def station_report_daily_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monitoring point and UTC day of entry time: loaded reports, the
    least, greatest and mean assessment level, and reports marked black.
    Reports without an entry time or point code are left out."""
    d = decoded_station_reports(spark, data_dir).where(F.col("ok"))
    d = d.where(F.col("point_code").isNotNull() & F.col("entry_time").isNotNull())
    return d.groupBy("point_code", utc_date(F.col("entry_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("assessment_level").alias("min_level"),
        F.max("assessment_level").alias("max_level"),
        F.avg("assessment_level").alias("avg_level"),
        F.count(F.when(F.col("is_black") == 1, True)).alias("black_reports"),
    )


def station_report_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station reports with a bad envelope or fields failing their type."""
    d = decoded_station_reports(spark, data_dir)
    return d.where(F.size("problems") > 0).select(*MESSAGE_KEY, "problems")


# ---------------------------------------------------------------------------
# Equivalent SQL for DuckDB (tables registered as views under their names), used as a check.

def _field_text(path: str) -> str:
    return (f"CASE json_type(value, '{path}') WHEN 'VARCHAR' THEN json_extract_string(value, '{path}') "
            f"WHEN 'NULL' THEN NULL ELSE CAST(json_extract(value, '{path}') AS VARCHAR) END")


POINT_TEXTS, PLACE = ["point_name", "region_code"], ["latitude", "longitude"]
REGISTER_DDL = ("point_code STRING, point_name STRING, region_code STRING, latitude DOUBLE, longitude DOUBLE, reports BIGINT, "
                "last_report TIMESTAMP")


def point_reports(msgs: DataFrame) -> DataFrame:
    """The monitoring point that each station report names, and what it says of it."""
    parsed = msgs.select(*KEEP, J.parse(F.col("value")).alias("_v"))
    first = J.field(F.col("_v"), "$.value[0]")
    known = J.is_object(F.col("_v")) & J.is_array(J.field(F.col("_v"), "$.value")) & J.is_object(first)
    return J.select_once(parsed, KEEP, {
        "point_code": F.when(known, J.get_string(first, "$.point_code")),
        **{c: J.get_string(first, f"$.{c}") for c in POINT_TEXTS},
        **{c: J.get_double(first, f"$.{c}") for c in PLACE}}).where("point_code IS NOT NULL")


def register_points(reports: DataFrame) -> DataFrame:
    """A register of the points in ``reports``, each message once.  A known
    value comes with the message that it is from, so that registers can be
    combined."""
    def known(columns: list[str]) -> Column:
        given = reduce(and_, [F.col(c).isNotNull() for c in columns])
        return F.max(F.when(given, F.struct(F.struct("msg_ts", *MESSAGE_KEY).alias("sent"), *columns)))

    return reports.groupBy("point_code").agg(*[known([c]).alias(c) for c in POINT_TEXTS], known(PLACE).alias("place"),
                                             F.count(F.lit(1)).alias("reports"), F.max("msg_ts").alias("last_report"))


def combine_registers(registers: DataFrame) -> DataFrame:
    """One register from several of different messages."""
    latest = [F.max(c).alias(c) for c in (*POINT_TEXTS, "place")]
    return registers.groupBy("point_code").agg(*latest, F.sum("reports").alias("reports"), F.max("last_report").alias("last_report"))


def shown_register(register: DataFrame) -> DataFrame:
    return register.select("point_code", *[F.col(f"{c}.{c}").alias(c) for c in POINT_TEXTS], *[f"place.{c}" for c in PLACE],
                           "reports", "last_report")


def monitoring_point_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each monitoring point's last known name, region and coordinates.  A
    report that lacks a field leaves the known value as it is."""
    reports = distinct_messages(point_reports(spread(read_table(spark, data_dir, "station_reports"))))
    return shown_register(register_points(reports))


MONITORING_UNWRAPPED_SQL = f"""
mon AS (
  SELECT * FROM monitoring_msgs
  QUALIFY row_number() OVER (PARTITION BY kafka_partition, msg_offset ORDER BY msg_ts) = 1),
classified AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN NOT json_valid(value) THEN 'not_json'
         WHEN json_type(value) <> 'OBJECT' THEN 'not_object'
         WHEN coalesce(json_type(value, '$.value'), '') <> 'ARRAY' THEN 'no_array'
         WHEN json_array_length(value, '$.value') = 0 THEN 'empty_array'
         WHEN json_type(value, '$.value[0]') <> 'OBJECT' THEN 'first_not_object'
         ELSE 'ok' END AS reason
  FROM mon),
unwrapped AS (
  SELECT kafka_partition, msg_offset, msg_ts, reason, reason = 'ok' AS ok,
    CASE WHEN reason = 'ok' THEN json_array_length(value, '$.value') END AS elements,
    CASE WHEN reason = 'ok' THEN {_field_text('$.value[0].name')} END AS name,
    CASE WHEN reason = 'ok' THEN {_field_text('$.value[0].entry_time')} END AS entry_time,
    CASE WHEN reason = 'ok' THEN {_field_text('$.value[0].name_manual_type')} END AS name_manual_type,
    CASE WHEN reason = 'ok' THEN {_field_text('$.value[0].remark')} END AS remark,
    CASE WHEN reason = 'ok' THEN {_field_text('$.value[0].update_time')} END AS update_time
  FROM classified),
readable AS (SELECT * FROM unwrapped WHERE ok)
"""

MONITORING_ENVELOPE_UNWRAP_SQL = f"""
WITH {MONITORING_UNWRAPPED_SQL}
SELECT kafka_partition, msg_offset, ok, name, entry_time, name_manual_type, remark, update_time FROM unwrapped
"""

MONITORING_ENVELOPE_LOAD_SQL = f"""
WITH {MONITORING_UNWRAPPED_SQL}
SELECT kafka_partition, msg_offset, name, entry_time, name_manual_type, remark, update_time FROM readable
"""

ENVELOPE_ERROR_COUNTS_SQL = f"""
WITH {MONITORING_UNWRAPPED_SQL}
SELECT reason, count(*) AS messages FROM unwrapped GROUP BY reason
"""

MONITORING_DAILY_LOAD_COUNTS_SQL = f"""
WITH {MONITORING_UNWRAPPED_SQL}
SELECT CAST(to_timestamp(floor(epoch(msg_ts) / 86400) * 86400) AS DATE) AS day, name,
       count(*) AS records, count(*) FILTER (WHERE elements > 1) AS extra_elements
FROM readable GROUP BY 1, 2
"""

MONITORING_RECORD_RENDER_SQL = f"""
WITH {MONITORING_UNWRAPPED_SQL}
SELECT kafka_partition, msg_offset,
  '{{name=''' || coalesce(name, 'null') || ''', entry_time=''' || coalesce(entry_time, 'null')
  || ''', name_manual_type=''' || coalesce(name_manual_type, 'null') || ''', remark=''' || coalesce(remark, 'null')
  || ''', update_time=''' || coalesce(update_time, 'null') || '''}}' AS text
FROM readable
"""

MONITORING_TYPE_WINDOW_COUNTS_SQL = f"""
WITH {MONITORING_UNWRAPPED_SQL},
timed AS (
  SELECT name, name_manual_type, TRY_CAST(entry_time AS BIGINT) AS t FROM readable
  WHERE regexp_full_match(entry_time, '[0-9]+'))
SELECT to_timestamp(floor(t / 3600000) * 3600) AS window_start,
       to_timestamp(floor(t / 3600000) * 3600 + 3600) AS window_end,
       name, name_manual_type, count(*) AS records
FROM timed WHERE t IS NOT NULL GROUP BY 1, 2, 3, 4
"""

FAN_OUT_TWO_SINKS_SQL = f"""
WITH {MONITORING_UNWRAPPED_SQL}
SELECT s.sink, r.kafka_partition, r.msg_offset
FROM readable r, (VALUES ('table'), ('console')) AS s(sink)
"""

TOPIC_VALUE_WRITE_SQL = """
WITH mon AS (
  SELECT * FROM monitoring_msgs
  QUALIFY row_number() OVER (PARTITION BY kafka_partition, msg_offset ORDER BY msg_ts) = 1)
SELECT value, count(*) AS n FROM mon WHERE value IS NOT NULL GROUP BY value
"""

TOPIC_TAIL_SQL = """
SELECT DISTINCT kafka_partition, msg_offset, value FROM monitoring_msgs
"""

MONITORING_POINT_REGISTRY_SQL = """
WITH m AS (
  SELECT kafka_partition, msg_offset, msg_ts, json_extract(value, '$.value[0]') AS r FROM station_reports
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.value') = 'ARRAY'
    AND json_type(value, '$.value[0]') = 'OBJECT' AND json_type(value, '$.value[0].point_code') = 'VARCHAR'
  QUALIFY row_number() OVER (PARTITION BY kafka_partition, msg_offset ORDER BY msg_ts) = 1),
f AS (
  SELECT r->>'$.point_code' AS point_code, msg_ts, (msg_ts, kafka_partition, msg_offset) AS sent,
    CASE WHEN json_type(r, '$.point_name') = 'VARCHAR' THEN r->>'$.point_name' END AS point_name,
    CASE WHEN json_type(r, '$.region_code') = 'VARCHAR' THEN r->>'$.region_code' END AS region_code,
    CASE WHEN json_type(r, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(r, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN {'a': CAST(r->>'$.latitude' AS DOUBLE), 'b': CAST(r->>'$.longitude' AS DOUBLE)} END AS place
  FROM m)
SELECT point_code, arg_max(point_name, sent) AS point_name, arg_max(region_code, sent) AS region_code,
       arg_max(place, sent).a AS latitude, arg_max(place, sent).b AS longitude, count(*) AS reports, max(msg_ts) AS last_report
FROM f GROUP BY point_code
"""
