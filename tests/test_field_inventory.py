"""Fields and types of JSON messages."""

from __future__ import annotations

import datetime as dt

from tidewater.functions.inventory import typed_paths
from tidewater.plans.topics import field_inventory


def paths(text):
    found = typed_paths(text)
    return found if found is None else {(f["path"], f["type"]) for f in found}


def test_paths_and_types():
    assert paths('{"a": [1, 2.0, {"b c": null}], "A": true, "\\u00e9": "x", "n": -0, "e": 1e3}') == {
        ("$", "object"), ("$.a", "array"), ("$.a[]", "integer"), ("$.a[]", "decimal"), ("$.a[]", "object"),
        ("$.a[].b c", "null"), ("$.A", "boolean"), ("$.é", "string"), ("$.n", "integer"), ("$.e", "decimal")}
    assert paths('{"a": 1, "a": {"b": 2}}') == {("$", "object"), ("$.a", "object"), ("$.a.b", "integer")}
    assert paths("[]") == {("$", "array")} and paths(" null ") == {("$", "null")}
    assert paths("9" * 5000) == {("$", "integer")}
    assert paths('{"\\ud800": 1}') == {("$", "object"), ("$.?", "integer")}


def test_what_is_not_json():
    for text in (None, "", "ping", "NaN", '{"a": Infinity}', '{"a": 1', "{'a': 1}", "1 2", "[" * 1_000_000):
        assert paths(text) is None


def test_messages_count_once(spark):
    """Made-up messages: a copy, another key order, a field of two types."""
    t = [dt.datetime(2026, 3, 2, h) for h in range(5)]
    rows = [("a", 0, 0, t[1], '{"x": 1, "y": [true, false]}'), ("a", 0, 0, t[1], '{"x": 1, "y": [true, false]}'),
            ("a", 1, 0, t[0], '{"y": [], "x": 2}'), ("a", 0, 1, t[3], '{"x": "1"}'), ("a", 0, 2, t[4], "ping"),
            ("a", 0, 3, t[4], None), ("b", 0, 0, t[2], "7")]
    found = field_inventory(spark.createDataFrame(rows, "topic string, kafka_partition int, msg_offset long, msg_ts timestamp, value string"))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("a", "$", "object", 3, t[0], t[3]), ("a", "$.x", "integer", 2, t[0], t[1]), ("a", "$.x", "string", 1, t[3], t[3]),
        ("a", "$.y", "array", 2, t[0], t[1]), ("a", "$.y[]", "boolean", 1, t[1], t[1]), ("b", "$", "integer", 1, t[2], t[2])]
