"""Vehicle telemetry jobs: decode, quarantine, latest status, brand
enrichment and telemetry reports.

Input tables: ``telemetry_msgs`` (topic rows whose value is vehicle status
JSON) and ``vin_brands`` (``id, vin, brand_name``, a database dimension).
Vins are compared byte for byte.  One vin may send a large share of all
messages, so per-vin work uses aggregates with a map-side step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import telemetry as T
from tidewater.functions.time import hour_start
from tidewater.operators import sketches
from tidewater.operators.latest import latest_by_key
from tidewater.operators.lookup import lookup_join
from tidewater.operators.ordered import previous_value
from tidewater.session import written
from tidewater.sources.dimensions import read_ranges
from tidewater.sources.topics import MESSAGE_KEY, distinct_messages, read_table, spread

# Order of "latest": event time, then sender counter (NULLs lowest in
# both), then message time and position.
LATEST_ORDER = ["ts", "num", "msg_ts", "kafka_partition", "msg_offset"]


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with its decode: kind, num, ts, vin, status (copies kept)."""
    msgs = spread(read_table(spark, data_dir, "telemetry_msgs"))
    return T.decode(msgs, keep=["kafka_partition", "msg_offset", "msg_ts"])


def decoded_objects(spark: SparkSession, data_dir: str, *columns: str | Column, distinct: bool = True) -> DataFrame:
    """Messages whose value is a JSON object, decoded, with the message key
    and the given ``columns`` (default: every decoded column and msg_ts).

    One row per message unless ``distinct`` is False (for results that
    copies cannot change, such as the latest row per key, which saves a
    shuffle).  Copies are removed after narrowing to ``columns``: the
    optimizer cannot prune columns below a ``distinct``, so the shuffle
    carries only what the query reads."""
    d = decoded_messages(spark, data_dir).where(F.col("kind") == "object").drop("kind")
    if columns:
        d = d.select(*MESSAGE_KEY, *columns)
    return distinct_messages(d) if distinct else d


def _status(field: str) -> Column:
    return F.col(f"statusKeyValueMap.{field}").alias(field)


def telemetry_json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed telemetry rows; undecodable messages are left to
    :func:`telemetry_quarantine`."""
    return decoded_objects(spark, data_dir, *T.DECODED_COLUMNS)


def telemetry_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that are not JSON objects, with the reason and raw value."""
    msgs = spread(read_table(spark, data_dir, "telemetry_msgs"))
    bad = T.decode(msgs.withColumn("raw", F.col("value")), keep=[*MESSAGE_KEY, "msg_ts", "raw"])
    bad = bad.where(F.col("kind") != "object").select(
        *MESSAGE_KEY, "msg_ts", F.col("raw").alias("value"), F.col("kind").alias("reason"))
    return distinct_messages(bad)


def status_fields_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status struct fields as top-level columns."""
    d = decoded_objects(spark, data_dir, "vin", _status("f1"), _status("f2"), _status("f3"))
    return d.select(*MESSAGE_KEY, "vin", "f1", "f2", "f3")


def _flat_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened status rows with a vin.  Copies are kept: they are equal
    rows, so the latest row per vin is the same with or without them."""
    d = decoded_objects(spark, data_dir, distinct=False).where(F.col("vin").isNotNull())
    return d.select(*MESSAGE_KEY, "msg_ts", "num", "ts", "vin",
                    *[F.col(f"statusKeyValueMap.{f}").alias(f) for f in ("f1", "f2", "f3")])


def latest_status_by_vin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest decoded message per vin by (ts, num, msg_ts, partition, offset)."""
    latest = latest_by_key(_flat_status(spark, data_dir), ["vin"], LATEST_ORDER,
                           ["kafka_partition", "msg_offset", "num", "ts", "f1", "f2", "f3"])
    return latest


def brand_by_vin(spark: SparkSession, data_dir: str) -> DataFrame:
    """One brand per vin: that of the dimension row with the highest id."""
    dim = read_table(spark, data_dir, "vin_brands").where(F.col("vin").isNotNull())
    return latest_by_key(dim, ["vin"], ["id"], ["brand_name"])


def status_upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed status table: latest status fields and order values per vin."""
    latest = latest_by_key(_flat_status(spark, data_dir), ["vin"], LATEST_ORDER, ["f1", "f2", "f3", "ts", "num"])
    return latest


def vehicle_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's latest status with its brand, keyed by vin."""
    latest = latest_by_key(_flat_status(spark, data_dir), ["vin"], LATEST_ORDER, ["f1", "f2", "ts", "num"])
    enriched = lookup_join(latest, brand_by_vin(spark, data_dir), ["vin"])
    return enriched.select("vin", "brand_name", "f1", "f2", "ts", "num")


def brand_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles per brand and latest status word."""
    table = vehicle_status_upsert(spark, data_dir)
    return table.groupBy("brand_name", "f1").agg(F.count(F.lit(1)).alias("vehicles"))


def brand_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decoded message joined to every dimension row with its vin."""
    msgs = decoded_objects(spark, data_dir, "vin")
    dim = read_table(spark, data_dir, "vin_brands").select("vin", "id", "brand_name")
    return lookup_join(msgs, dim, ["vin"]).select(*MESSAGE_KEY, "vin", "id", "brand_name")


def brand_dimension_read(spark: SparkSession, data_dir: str, parts: int = 8) -> DataFrame:
    """The brand dimension read in ``parts`` parallel ranges of its id."""
    return read_ranges(read_table(spark, data_dir, "vin_brands").select("id", "vin", "brand_name"), "id", parts)


def ambiguous_brand_vins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vins with more than one dimension row, and the row the upsert uses."""
    dim = read_table(spark, data_dir, "vin_brands").where(F.col("vin").isNotNull())
    agg = dim.groupBy("vin").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("brand_name").alias("brands"),
        F.max("id").alias("chosen_id"),
        F.max_by("brand_name", "id").alias("chosen_brand"),
    )
    return agg.where(F.col("rows") >= 2)


def unmatched_telemetry_vins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vins that send telemetry but have no dimension row."""
    d = decoded_objects(spark, data_dir, "vin", "ts").where(F.col("vin").isNotNull())
    per_vin = d.groupBy("vin").agg(
        F.count(F.lit(1)).alias("messages"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    dim_vins = read_table(spark, data_dir, "vin_brands").select("vin").where(F.col("vin").isNotNull())
    return per_vin.join(dim_vins, "vin", "left_anti")


def vin_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per vin (NULL vin as one group), with event-time range."""
    d = decoded_objects(spark, data_dir, "vin", "ts", F.col("statusKeyValueMap").isNotNull().alias("has_status"))
    return d.groupBy("vin").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("has_status"), True)).alias("with_status"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def broker_time_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message time beside event time, and the delay between them."""
    d = decoded_objects(spark, data_dir, "vin", "ts", "msg_ts").where(F.col("ts").isNotNull())
    return d.select(*MESSAGE_KEY, "vin", "ts", "msg_ts",
                    (F.unix_millis("msg_ts") - F.col("ts")).alias("delay_ms"))


def telemetry_rowtime_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-second event time of each message."""
    d = decoded_objects(spark, data_dir, "ts").where(F.col("ts").isNotNull())
    return d.select(*MESSAGE_KEY, "ts", T.rowtime_seconds(F.col("ts")).alias("rowtime"))


def late_telemetry_report(spark: SparkSession, data_dir: str, late_after_ms: int = 60_000) -> DataFrame:
    """Per hour of message time: messages, how many arrived later than
    ``late_after_ms`` after their event time, and the greatest delay."""
    d = decoded_objects(spark, data_dir, "ts", "msg_ts").where(F.col("ts").isNotNull())
    delay = F.unix_millis("msg_ts") - F.col("ts")
    return d.groupBy(hour_start(F.col("msg_ts")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(delay > late_after_ms, True)).alias("late"),
        F.max(delay).alias("max_delay_ms"),
    )


def vin_sensor_window_stats(spark: SparkSession, data_dir: str, width: str = "10 minutes") -> DataFrame:
    """Per vin and tumbling window of event time: f3 summary."""
    d = decoded_objects(spark, data_dir, "vin", "ts", _status("f3"))
    d = d.where(F.col("vin").isNotNull() & F.col("ts").isNotNull())
    d = d.select("vin", T.millis_to_timestamp(F.col("ts")).alias("event_time"), "f3")
    agg = d.groupBy("vin", F.window("event_time", width).alias("w")).agg(
        F.count(F.lit(1)).alias("messages"), F.count("f3").alias("readings"),
        F.avg("f3").alias("avg_f3"), F.min("f3").alias("min_f3"), F.max("f3").alias("max_f3"))
    return agg.select("vin", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "messages", "readings", "avg_f3", "min_f3", "max_f3")


def hourly_distinct_vins_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of event time: exact messages and estimated distinct vins."""
    d = decoded_objects(spark, data_dir, "vin", "ts").where(F.col("vin").isNotNull() & F.col("ts").isNotNull())
    hour = hour_start(T.millis_to_timestamp(F.col("ts")))
    return d.groupBy(hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"), sketches.approx_distinct(F.col("vin")).alias("vins"))


def heavy_hitter_vins_approx(spark: SparkSession, data_dir: str, phi: float = 0.01) -> DataFrame:
    """Vins sending more than ``phi`` of all messages, with their counts.

    Per-vin counts are aggregated map-side before the shuffle, so they cost
    one row per vin and task; with exact counts every vin above ``phi`` is
    reported and none below it."""
    d = decoded_objects(spark, data_dir, "vin").where(F.col("vin").isNotNull())
    counts = written(d.groupBy("vin").agg(F.count(F.lit(1)).alias("messages")), "vin_message_counts")
    total = counts.agg(F.sum("messages")).first()[0] or 0
    return counts.where(F.col("messages") > F.lit(phi * total))


def sensor_quantiles_by_status_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per status word: readings and approximate median and 95th percentile of f3."""
    d = decoded_objects(spark, data_dir, _status("f1"), _status("f3")).where(F.col("f3").isNotNull())
    agg = d.groupBy("f1").agg(F.count(F.lit(1)).alias("readings"),
                              sketches.approx_quantiles(F.col("f3"), [0.5, 0.95]).alias("q"))
    return agg.select("f1", "readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def telemetry_status_transitions(spark: SparkSession, data_dir: str, width_ms: int = 1000) -> DataFrame:
    """Per vin, how often each status word follows another, in event-time
    order (ts, then num with NULLs first, message time and position);
    messages without a vin or ts are left out.

    The previous message of a vin is found with a bucketed scan over ts:
    one window group holds one vin's messages of ``width_ms`` milliseconds,
    so a vin sending a large share of all messages is still spread over
    many tasks."""
    d = decoded_objects(spark, data_dir, "vin", "ts", "num", "msg_ts",
                        F.struct(F.col("statusKeyValueMap.f1").alias("f1")).alias("status"))
    d = d.where(F.col("vin").isNotNull() & F.col("ts").isNotNull())
    scanned = previous_value(d, ["vin"], ["ts", "num", "msg_ts", *MESSAGE_KEY], "status", "prev", width=width_ms)
    pairs = scanned.where(F.col("prev").isNotNull()).select(
        "vin", F.col("prev.f1").alias("from_f1"), F.col("status.f1").alias("to_f1"))
    return pairs.groupBy("vin", "from_f1", "to_f1").agg(F.count(F.lit(1)).alias("transitions"))


def vehicle_status_time(spark: SparkSession, data_dir: str, width_ms: int = 1000) -> DataFrame:
    """How long each vehicle spent in each status: a message's status holds
    until the vehicle's next message, in the order of
    :func:`telemetry_status_transitions`; the last one holds for no time."""
    d = decoded_objects(spark, data_dir, "vin", "ts", "num", "msg_ts", _status("f1"))
    d = d.where(F.col("vin").isNotNull() & F.col("ts").isNotNull()).withColumn("status", F.struct("f1", "ts"))
    scanned = previous_value(d, ["vin"], ["ts", "num", "msg_ts", *MESSAGE_KEY], "status", "prev", width=width_ms)
    begun = F.struct("f1", F.lit(0).cast("bigint").alias("millis"))
    ended = F.struct(F.col("prev.f1").alias("f1"), (F.col("ts") - F.col("prev.ts")).alias("millis"))
    spans = F.array_compact(F.array(begun, F.when(F.col("prev").isNotNull(), ended)))
    return scanned.select("vin", F.inline(spans)).groupBy("vin", "f1").agg(F.sum("millis").alias("millis"))


def retry_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values sent more than once at different offsets of one partition.

    Values can be kilobytes long, and finding repeats means grouping all of
    them.  The first pass groups 64-bit hashes of the values instead; only
    messages whose (partition, hash) occurs at two or more offsets - the
    rare candidates - are then grouped by their full text, which makes the
    answer exact even if two values share a hash."""
    msgs = read_table(spark, data_dir, "telemetry_msgs").select(*MESSAGE_KEY, "value")
    msgs = msgs.where(F.col("value").isNotNull() & (F.col("value") != "")).withColumn("h", F.xxhash64("value"))
    hashed = distinct_messages(msgs.select(*MESSAGE_KEY, "h"))
    candidates = hashed.groupBy("kafka_partition", "h").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    candidates = written(candidates.select("kafka_partition", "h"), "repeated_values")
    repeated = lookup_join(msgs, candidates, ["kafka_partition", "h"], how="left_semi")
    exact = distinct_messages(repeated.select(*MESSAGE_KEY, "value"))
    agg = exact.groupBy("kafka_partition", "value").agg(
        F.count(F.lit(1)).alias("offsets"), F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"))
    return agg.where(F.col("offsets") >= 2)


def telemetry_json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded rows encoded back to compact JSON, keys in alphabetical order."""
    d = decoded_objects(spark, data_dir, *T.DECODED_COLUMNS)
    return d.select(*MESSAGE_KEY, T.encode(F.col("num"), F.col("ts"), F.col("vin"),
                                           F.col("statusKeyValueMap")).alias("json"))


# ---------------------------------------------------------------------------
# Equivalent SQL for DuckDB (tables registered as views under their names), used as a check.

TELEMETRY_DECODED_SQL = """
msgs AS (
  SELECT * FROM telemetry_msgs
  QUALIFY row_number() OVER (PARTITION BY kafka_partition, msg_offset ORDER BY msg_ts) = 1),
objs AS (
  SELECT * FROM msgs
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'),
decoded AS (
  SELECT kafka_partition, msg_offset, msg_ts,
    CASE WHEN json_type(value, '$.num') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(value, '$.num') AS BIGINT) END AS num,
    CASE WHEN json_type(value, '$.ts') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(value, '$.ts') AS BIGINT) END AS ts,
    CASE WHEN json_type(value, '$.vin') = 'VARCHAR' THEN json_extract_string(value, '$.vin') END AS vin,
    coalesce(json_type(value, '$.statusKeyValueMap') = 'OBJECT', false) AS has_status,
    CASE WHEN json_type(value, '$.statusKeyValueMap') = 'OBJECT'
          AND json_type(value, '$.statusKeyValueMap.f1') = 'VARCHAR'
         THEN json_extract_string(value, '$.statusKeyValueMap.f1') END AS f1,
    CASE WHEN json_type(value, '$.statusKeyValueMap') = 'OBJECT'
          AND json_type(value, '$.statusKeyValueMap.f2') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(value, '$.statusKeyValueMap.f2') AS INTEGER) END AS f2,
    CASE WHEN json_type(value, '$.statusKeyValueMap') = 'OBJECT'
          AND json_type(value, '$.statusKeyValueMap.f3') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN TRY_CAST(json_extract_string(value, '$.statusKeyValueMap.f3') AS DOUBLE) END AS f3
  FROM objs)
"""

TELEMETRY_JSON_DECODE_SQL = f"""
WITH {TELEMETRY_DECODED_SQL}
SELECT kafka_partition, msg_offset, num, ts, vin,
  CASE WHEN has_status THEN {{'f1': f1, 'f2': f2, 'f3': f3}} END AS statusKeyValueMap
FROM decoded
"""

TELEMETRY_QUARANTINE_SQL = """
WITH msgs AS (
  SELECT * FROM telemetry_msgs
  QUALIFY row_number() OVER (PARTITION BY kafka_partition, msg_offset ORDER BY msg_ts) = 1),
k AS (
  SELECT kafka_partition, msg_offset, msg_ts, value,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN NOT json_valid(value) THEN 'not_json'
         WHEN json_type(value) <> 'OBJECT' THEN 'not_object' END AS reason
  FROM msgs)
SELECT * FROM k WHERE reason IS NOT NULL
"""

STATUS_FIELDS_FLATTEN_SQL = f"""
WITH {TELEMETRY_DECODED_SQL}
SELECT kafka_partition, msg_offset, vin, f1, f2, f3 FROM decoded
"""

LATEST_STATUS_BY_VIN_SQL = f"""
WITH {TELEMETRY_DECODED_SQL}
SELECT vin, kafka_partition, msg_offset, num, ts, f1, f2, f3 FROM decoded
WHERE vin IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vin ORDER BY ts DESC NULLS LAST, num DESC NULLS LAST,
                           msg_ts DESC, kafka_partition DESC, msg_offset DESC) = 1
"""

STATUS_UPSERT_BY_KEY_SQL = f"""
WITH {TELEMETRY_DECODED_SQL}
SELECT vin, f1, f2, f3, ts, num FROM decoded
WHERE vin IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vin ORDER BY ts DESC NULLS LAST, num DESC NULLS LAST,
                           msg_ts DESC, kafka_partition DESC, msg_offset DESC) = 1
"""

VEHICLE_STATUS_UPSERT_SQL = f"""
WITH {TELEMETRY_DECODED_SQL},
latest AS (
  SELECT vin, f1, f2, ts, num FROM decoded WHERE vin IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY vin ORDER BY ts DESC NULLS LAST, num DESC NULLS LAST,
                             msg_ts DESC, kafka_partition DESC, msg_offset DESC) = 1),
brand AS (
  SELECT vin, brand_name FROM vin_brands WHERE vin IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY vin ORDER BY id DESC) = 1)
SELECT l.vin, b.brand_name, l.f1, l.f2, l.ts, l.num FROM latest l LEFT JOIN brand b ON l.vin = b.vin
"""

BRAND_STATUS_COUNTS_SQL = f"""
WITH t AS ({VEHICLE_STATUS_UPSERT_SQL})
SELECT brand_name, f1, count(*) AS vehicles FROM t GROUP BY brand_name, f1
"""

BRAND_LOOKUP_JOIN_SQL = f"""
WITH {TELEMETRY_DECODED_SQL}
SELECT d.kafka_partition, d.msg_offset, d.vin, b.id, b.brand_name
FROM decoded d LEFT JOIN vin_brands b ON d.vin = b.vin
"""

AMBIGUOUS_BRAND_VINS_SQL = """
SELECT vin, count(*) AS rows, count(DISTINCT brand_name) AS brands, max(id) AS chosen_id,
       arg_max_null(brand_name, id) AS chosen_brand
FROM vin_brands WHERE vin IS NOT NULL GROUP BY vin HAVING count(*) >= 2
"""

UNMATCHED_TELEMETRY_VINS_SQL = f"""
WITH {TELEMETRY_DECODED_SQL}
SELECT vin, count(*) AS messages, min(ts) AS first_ts, max(ts) AS last_ts
FROM decoded WHERE vin IS NOT NULL AND vin NOT IN (SELECT vin FROM vin_brands WHERE vin IS NOT NULL)
GROUP BY vin
"""

VIN_MESSAGE_COUNTS_SQL = f"""
WITH {TELEMETRY_DECODED_SQL}
SELECT vin, count(*) AS messages, count(*) FILTER (WHERE has_status) AS with_status,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM decoded GROUP BY vin
"""

BROKER_TIME_COLUMN_SQL = f"""
WITH {TELEMETRY_DECODED_SQL}
SELECT kafka_partition, msg_offset, vin, ts, msg_ts, epoch_ms(msg_ts) - ts AS delay_ms
FROM decoded WHERE ts IS NOT NULL
"""

TELEMETRY_ROWTIME_SECONDS_SQL = f"""
WITH {TELEMETRY_DECODED_SQL}
SELECT kafka_partition, msg_offset, ts, to_timestamp(floor(ts / 1000)) AS rowtime
FROM decoded WHERE ts IS NOT NULL
"""

LATE_TELEMETRY_REPORT_SQL = f"""
WITH {TELEMETRY_DECODED_SQL}
SELECT to_timestamp(floor(epoch(msg_ts) / 3600) * 3600) AS hour_start, count(*) AS messages,
       count(*) FILTER (WHERE epoch_ms(msg_ts) - ts > 60000) AS late,
       max(epoch_ms(msg_ts) - ts) AS max_delay_ms
FROM decoded WHERE ts IS NOT NULL GROUP BY 1
"""

VIN_SENSOR_WINDOW_STATS_SQL = f"""
WITH {TELEMETRY_DECODED_SQL}
SELECT vin, to_timestamp(floor(ts / 600000) * 600) AS window_start,
       to_timestamp(floor(ts / 600000) * 600 + 600) AS window_end,
       count(*) AS messages, count(f3) AS readings, avg(f3) AS avg_f3, min(f3) AS min_f3, max(f3) AS max_f3
FROM decoded WHERE vin IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2, 3
"""

RETRY_DUPLICATE_REPORT_SQL = """
WITH msgs AS (
  SELECT * FROM telemetry_msgs
  QUALIFY row_number() OVER (PARTITION BY kafka_partition, msg_offset ORDER BY msg_ts) = 1)
SELECT kafka_partition, value, count(*) AS offsets, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM msgs WHERE value IS NOT NULL AND value <> ''
GROUP BY kafka_partition, value HAVING count(*) >= 2
"""

BRAND_DIMENSION_READ_SQL = "SELECT id, vin, brand_name FROM vin_brands"

TELEMETRY_STATUS_TRANSITIONS_SQL = f"""
WITH {TELEMETRY_DECODED_SQL},
s AS (
  SELECT vin, f1, lag(f1) OVER w AS from_f1, row_number() OVER w AS rn FROM decoded
  WHERE vin IS NOT NULL AND ts IS NOT NULL
  WINDOW w AS (PARTITION BY vin ORDER BY ts ASC NULLS FIRST, num ASC NULLS FIRST, msg_ts ASC NULLS FIRST,
               kafka_partition ASC NULLS FIRST, msg_offset ASC NULLS FIRST))
SELECT vin, from_f1, f1 AS to_f1, count(*) AS transitions FROM s WHERE rn > 1 GROUP BY vin, from_f1, f1
"""

VEHICLE_STATUS_TIME_SQL = f"""
WITH {TELEMETRY_DECODED_SQL},
s AS (
  SELECT vin, f1, lead(ts) OVER (PARTITION BY vin ORDER BY ts, num ASC NULLS FIRST, msg_ts, kafka_partition, msg_offset) - ts AS held
  FROM decoded WHERE vin IS NOT NULL AND ts IS NOT NULL)
SELECT vin, f1, CAST(coalesce(sum(held), 0) AS BIGINT) AS millis FROM s GROUP BY vin, f1
"""
