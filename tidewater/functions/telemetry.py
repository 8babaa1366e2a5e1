"""Vehicle telemetry messages: JSON decode, encode and event time.

A telemetry message is a JSON object
``{"num": N, "statusKeyValueMap": {"f1": S, "f2": I, "f3": D}, "ts": EPOCH_MS, "vin": V}``.
Decoding is strict about JSON types: a field that is absent, null or of
another JSON type decodes to NULL, and the status struct is NULL unless it
is a JSON object.  Unknown fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import json as J

STATUS_DDL = "struct<f1:string,f2:int,f3:double>"
DECODED_COLUMNS = ["num", "ts", "vin", "statusKeyValueMap"]


def status_struct(s: Column) -> Column:
    """The typed status of the members of a status object."""
    return F.when(
        s.isNotNull(),
        F.struct(J.as_string(s["f1"]).alias("f1"), J.as_int(s["f2"]).alias("f2"), J.as_double(s["f3"]).alias("f3")),
    )


def decode(df: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Decode telemetry JSON.

    Returns ``keep`` columns (default: every input column but ``value``),
    ``kind`` (see :func:`tidewater.functions.json.message_kind`) and the
    decoded ``num``, ``ts``, ``vin`` and ``statusKeyValueMap``; decoded
    columns are NULL unless ``kind = 'object'``.
    """
    keep = [c for c in df.columns if c != value] if keep is None else keep
    parsed = df.select(*keep, F.col(value).alias("_value"), J.parse(F.col(value)).alias("_v"))
    v, m = F.col("_v"), F.col("_members")
    opened = parsed.select(*keep, J.message_kind(F.col("_value"), v).alias("_kind"), J.members(v, DECODED_COLUMNS).alias("_members"),
                           J.members(v, ["f1", "f2", "f3"], "$.statusKeyValueMap").alias("_status"))
    return J.select_once(opened, keep, {
        "kind": F.col("_kind"),
        "num": J.as_bigint(m["num"]),
        "ts": J.as_bigint(m["ts"]),
        "vin": J.as_string(m["vin"]),
        "statusKeyValueMap": status_struct(F.col("_status")),
    })


def encode(num: Column, ts: Column, vin: Column, status: Column) -> Column:
    """Compact JSON with keys in alphabetical order; NULL fields are left out."""
    return F.to_json(
        F.struct(num.alias("num"), status.alias("statusKeyValueMap"), ts.alias("ts"), vin.alias("vin"))
    )


# Bounds of Spark's TIMESTAMP in whole seconds (years 0001 to 9999).
_MIN_SECONDS = -62135596800
_MAX_SECONDS = 253402300799


def rowtime_seconds(ts_millis: Column) -> Column:
    """Whole-second UTC instant of epoch milliseconds, milliseconds dropped
    (floor division); NULL outside the TIMESTAMP range."""
    secs = (ts_millis - F.pmod(ts_millis, F.lit(1000))) / F.lit(1000)
    secs = secs.cast("bigint")
    return F.when(secs.between(_MIN_SECONDS, _MAX_SECONDS), F.timestamp_seconds(secs))


def millis_to_timestamp(ts_millis: Column) -> Column:
    """UTC instant of epoch milliseconds; NULL outside the TIMESTAMP range."""
    ok = ts_millis.between(_MIN_SECONDS * 1000, _MAX_SECONDS * 1000)
    return F.when(ok, F.timestamp_millis(ts_millis))
