"""Strict JSON access on top of Spark's VARIANT type.

A message is parsed once with ``try_parse_json``; fields are then read from
the binary variant.  Spark's casts are lenient (a number casts to a string,
a quoted number casts to an integer), so each typed getter first checks the
JSON type of the field with ``schema_of_variant`` and yields NULL when the
field is absent, JSON null, or of another JSON type.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space: space, tab, line feed, carriage return.
_WS = " \t\n\r"
_MARK = "~end~"


def select_once(df, keep: list[str], cols: dict[str, Column]):
    """``df.select(*keep, *cols)`` with the new columns computed exactly once.

    The optimizer pushes a filter through a projection by copying the
    projected expressions into the filter, which would parse each message
    a second time.  Emitting the columns from a one-element ``inline``
    keeps filters on them above the point where they are computed."""
    packed = F.struct(*[c.alias(n) for n, c in cols.items()])
    return df.select(*keep, F.inline(F.array(packed)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def parse(value: Column) -> Column:
    """VARIANT of a JSON text, NULL when the text is NULL or not valid JSON.

    The parser stops after the first value and ignores what follows, so the
    text is parsed as the first of two array elements; the second, a marker,
    is in its place only if the text is one whole value.  Objects with a
    repeated key need ``spark.sql.variant.allowDuplicateKeys``."""
    def first(pair: Column) -> Column:
        whole = F.try_variant_get(pair, "$[1]", "string") == _MARK
        return F.when(whole & F.try_variant_get(pair, "$[2]", "variant").isNull(), F.variant_get(pair, "$[0]", "variant"))

    # Within the lambda the parsed text is a variable, so it is parsed once.
    return let(F.try_parse_json(F.concat(F.lit("["), value, F.lit(f',"{_MARK}"]'))), first)


# A number outside of strings, and what lies between it and the one before.
# Possessive, so that long texts need no stack.
_NUMBER = r'\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)'
# Numbers that VARIANT writes differently: fractions, exponents, minus zero, over 18 digits.
_REWRITTEN = r"[0-9][.eE]|-0|[0-9]{19}"


def parse_literal(value: Column, v: Column) -> Column:
    """``v``, the VARIANT of the JSON text ``value``, with each number as a
    string that holds its literal text."""
    quoted = F.regexp_replace(value, _NUMBER, r'$1"$2"')
    return F.when(v.isNotNull() & value.rlike(_REWRITTEN), F.try_parse_json(quoted)).otherwise(v)


def json_type(v: Column) -> Column:
    """Spark type name of a VARIANT: STRING, BIGINT, DOUBLE, DECIMAL(p,s),
    BOOLEAN, VOID (JSON null), OBJECT<...> or ARRAY<...>; NULL when absent."""
    return F.schema_of_variant(v)


def field(v: Column, path: str) -> Column:
    """The VARIANT at a JSON path, NULL when absent."""
    return F.variant_get(v, path, "variant")


def members(v: Column, names: Sequence[str], path: str = "$") -> Column:
    """The named members of the JSON object at ``path`` as a struct of
    VARIANTs, read in one pass over the object; NULL where there is none."""
    return F.try_variant_get(v, path, "struct<" + ", ".join(f"{n}: variant" for n in names) + ">")


def is_object(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("ARRAY"), F.lit(False))


def is_number(v: Column) -> Column:
    t = json_type(v)
    return t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def get_string(v: Column, path: str) -> Column:
    """A JSON string field as its decoded text, else NULL."""
    return as_string(field(v, path))


def as_string(f: Column) -> Column:
    """As :func:`get_string`, of a VARIANT."""
    return F.when(json_type(f) == "STRING", F.try_variant_get(f, "$", "string"))


def get_text(v: Column, path: str) -> Column:
    """A field as text: a string decoded, any other non-null JSON value
    rendered as text (numbers as their digits); absent or null gives NULL."""
    return as_text(field(v, path))


def as_text(f: Column) -> Column:
    """As :func:`get_text`, of a VARIANT."""
    t = json_type(f)
    return F.when(t.isNotNull() & (t != "VOID"), F.try_variant_get(f, "$", "string"))


def get_bigint(v: Column, path: str) -> Column:
    """A JSON integer in the 64-bit range, else NULL."""
    return as_bigint(field(v, path))


def as_bigint(f: Column) -> Column:
    """As :func:`get_bigint`, of a VARIANT."""
    return F.when(json_type(f) == "BIGINT", F.try_variant_get(f, "$", "bigint"))


def get_int(v: Column, path: str) -> Column:
    """A JSON integer in the 32-bit range, else NULL."""
    return as_int(field(v, path))


def as_int(f: Column) -> Column:
    """As :func:`get_int`, of a VARIANT."""
    return F.when(json_type(f) == "BIGINT", F.try_variant_get(f, "$", "int"))


def get_double(v: Column, path: str) -> Column:
    """Any JSON number as DOUBLE, else NULL."""
    return as_double(field(v, path))


def as_double(f: Column) -> Column:
    """As :func:`get_double`, of a VARIANT."""
    return F.when(is_number(f), F.try_variant_get(f, "$", "double"))


def message_kind(value: Column, v: Column) -> Column:
    """Why a message is or is not a JSON object: 'null_value', 'not_json',
    'not_object' or 'object'.

    A valid JSON text that starts with a brace is an object, so the check
    needs no walk over the parsed value."""
    t = F.trim(value, F.lit(_WS))
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(v.isNull(), F.lit("not_json"))
        .when(t.startswith("{"), F.lit("object"))
        .otherwise(F.lit("not_object"))
    )
