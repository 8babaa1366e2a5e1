"""Water-monitoring envelopes ``{"value": [{...}, ...]}``.

Only element 0 of the ``value`` array is read.  An envelope is readable when
the message is a JSON object whose ``value`` is a non-empty array with an
object as element 0.  Monitoring records carry five strings; station
reports carry 22 typed fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import json as J

MONITORING_FIELDS = ["name", "entry_time", "name_manual_type", "remark", "update_time"]

ENVELOPE_REASONS = ("null_value", "not_json", "not_object", "no_array", "empty_array", "first_not_object", "ok")


def envelope_reason(value: Column, v: Column) -> Column:
    """First reason an envelope cannot be read, or 'ok'."""
    kind = J.message_kind(value, v)
    arr = J.field(v, "$.value")
    first = J.field(v, "$.value[0]")
    return (
        F.when(kind != "object", kind)
        .when(~J.is_array(arr), F.lit("no_array"))
        .when(first.isNull(), F.lit("empty_array"))
        .when(~J.is_object(first), F.lit("first_not_object"))
        .otherwise(F.lit("ok"))
    )


def unwrap(df: DataFrame, value: str = "value", keep: list[str] | None = None,
           fields: list[str] | None = None) -> DataFrame:
    """Add ``reason``, ``ok``, ``elements`` (array length) and the text of
    each field of element 0.  A JSON string gives its decoded text, a number
    its literal text, an absent or null field NULL.  Fields are NULL unless ok."""
    keep = [c for c in df.columns if c != value] if keep is None else keep
    fields = MONITORING_FIELDS if fields is None else fields
    parsed = df.select(*keep, F.col(value).alias("_value"), J.parse(F.col(value)).alias("_v"))
    v = F.col("_v")
    reason = envelope_reason(F.col("_value"), v)
    ok = reason == "ok"
    first = J.field(J.parse_literal(F.col("_value"), v), "$.value[0]")
    texts = J.let(first, lambda r: F.struct(*[J.get_text(r, f"$.{f}").alias(f) for f in fields]))
    cols = {"reason": reason, "ok": ok,
            "elements": F.when(ok, F.array_size(F.try_variant_get(v, "$.value", "array<variant>")))}
    cols.update({f: F.when(ok, texts[f]) for f in fields})
    return J.select_once(parsed, keep, cols)


def wrap(*fields: Column) -> Column:
    """``{"value":[{...}]}`` as valid JSON; NULL fields are left out."""
    return F.to_json(F.struct(F.array(F.struct(*fields)).alias("value")))


def render_record(name: Column, entry_time: Column, name_manual_type: Column,
                  remark: Column, update_time: Column) -> Column:
    """Labelled text in the layout of the record class; NULL prints as null."""
    return F.format_string(
        "{name='%s', entry_time='%s', name_manual_type='%s', remark='%s', update_time='%s'}",
        name, entry_time, name_manual_type, remark, update_time,
    )


# Station report fields by target type, in table order.
STATION_COLUMNS = [
    ("name_wave", "string"), ("code_wave", "int"), ("name_monitor_type", "string"),
    ("code_monitor_type", "int"), ("name_manual_type", "string"), ("code_manual_type", "int"),
    ("assessment_level", "int"), ("is_black", "int"), ("remark", "string"), ("point_name", "string"),
    ("point_code", "string"), ("monitor_mode", "string"), ("system_source", "string"),
    ("region_code", "string"), ("latitude", "double"), ("longitude", "double"),
    ("ywdwtyshxydm", "string"), ("sbdwtyshxydm", "string"), ("entry_time", "timestamp"),
    ("update_time", "timestamp"), ("rksj", "timestamp"), ("ywsj", "string"),
]

DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _station_int(f: Column) -> tuple[Column, Column]:
    t = J.json_type(f)
    text = F.try_variant_get(f, "$", "string")
    from_int = F.when(t == "BIGINT", F.try_variant_get(f, "$", "int"))
    digits = F.when((t == "STRING") & text.rlike(r"^[0-9]+\z"), text)
    from_text = F.when(F.length(F.regexp_replace(digits, "^0+(?=[0-9])", "")) <= 10, digits.cast("bigint"))
    from_text = F.when(from_text <= 2**31 - 1, from_text.cast("int"))
    valid_form = (t == "BIGINT") | ((t == "STRING") & text.rlike(r"^[0-9]+\z"))
    return F.coalesce(from_int, from_text), valid_form


def _station_double(f: Column) -> tuple[Column, Column]:
    num = J.is_number(f)
    return F.when(num, F.try_variant_get(f, "$", "double")), num


def _station_timestamp(f: Column) -> tuple[Column, Column]:
    text = F.when(J.json_type(f) == "STRING", F.try_variant_get(f, "$", "string"))

    def instant(t: Column) -> Column:
        g = [F.substring(t, at, n).cast("int") for at, n in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]
        # make_timestamp reads second 60 as the next minute; a real time stops at 59.
        return F.when(
            t.rlike(DATETIME_PATTERN) & (g[5] <= 59),
            F.try_make_timestamp(g[0], g[1], g[2], g[3], g[4], g[5].cast("decimal(16,6)"), F.lit("UTC")),
        )

    ts = J.let(text, instant)
    return ts, ts.isNotNull()


def _station_field(f: Column, kind: str) -> Column:
    """A field's typed ``value``, and whether it is ``bad``: present and
    non-null, but of another type."""
    if kind == "string":
        return F.struct(J.as_text(f).alias("value"), F.lit(False).alias("bad"))
    value, valid = {"int": _station_int, "double": _station_double, "timestamp": _station_timestamp}[kind](f)
    present = J.json_type(f).isNotNull() & (J.json_type(f) != "VOID")
    return F.struct(value.alias("value"), (present & ~F.coalesce(valid, F.lit(False))).alias("bad"))


def decode_station(df: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Add ``ok``, typed station fields (NULL unless ok) and ``problems``."""
    keep = [c for c in df.columns if c != value] if keep is None else keep
    parsed = df.select(*keep, F.col(value).alias("_value"), J.parse(F.col(value)).alias("_v"))
    # Each step is computed once: the record's fields, their types, the result.
    names = [n for n, _ in STATION_COLUMNS]
    opened = J.select_once(parsed, keep, {
        "_ok": envelope_reason(F.col("_value"), F.col("_v")) == "ok",
        "_first": J.members(F.col("_v"), names, "$.value[0]")})
    typed = J.select_once(opened, [*keep, "_ok"], {f"_{n}": _station_field(F.col("_first")[n], kind) for n, kind in STATION_COLUMNS})
    problems = F.array_sort(F.array_compact(F.array(*[F.when(F.col(f"_{n}.bad"), F.lit(n)) for n in names])))
    ok = F.col("_ok")
    return J.select_once(typed, keep, {
        "ok": ok, **{n: F.when(ok, F.col(f"_{n}.value")) for n in names},
        "problems": F.when(ok, problems).otherwise(F.array(F.lit("bad_envelope")))})
