"""Which fields a JSON text has, and of which types.

VARIANT doesn't keep whether a number was written with a fraction, so each
text is read by Python's JSON decoder in Arrow batches.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER, _DECIMAL = object(), object()


def _refuse(constant: str):
    raise ValueError(f"{constant} is no JSON value")


_DECODER = json.JSONDecoder(parse_int=lambda _: _INTEGER, parse_float=lambda _: _DECIMAL, parse_constant=_refuse)


def _type(value) -> str:
    if value is _INTEGER:
        return "integer"
    if value is _DECIMAL:
        return "decimal"
    if value is None:
        return "null"
    return {dict: "object", list: "array", str: "string", bool: "boolean"}[type(value)]


def typed_paths(text: str | None) -> list[dict[str, str]] | None:
    """The distinct paths of a JSON text with the types found there, sorted.

    ``$`` is the whole value; ``.name`` follows for a field of an object and
    ``[]`` for an element of an array.  If an object repeats a name, the last
    value counts.  NULL for NULL, for text that isn't JSON and for values
    nested deeper than the decoder can follow (some thousand levels)."""
    try:
        todo = [("$", _DECODER.decode(text))] if text is not None else []
    except (ValueError, RecursionError):
        return None
    found = set()
    while todo:
        path, value = todo.pop()
        found.add((path, _type(value)))
        if isinstance(value, dict):
            todo.extend((f"{path}.{name}", inner) for name, inner in value.items())
        elif isinstance(value, list):
            todo.extend((f"{path}[]", inner) for inner in value)
    # Half of a surrogate pair, which JSON can name, is no character.
    return [{"path": p.encode("utf-8", "replace").decode(), "type": t} for p, t in sorted(found)] or None


def json_fields(value: str) -> Column:
    """:func:`typed_paths` of a column of texts."""
    return F.udf(typed_paths, "array<struct<path:string,type:string>>", useArrow=True)(value)
