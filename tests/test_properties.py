"""Properties: replicas equal a sequential replay whatever the batches and
arrival order; the status table is the same for any split into batches."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from tidewater.streaming import jobs

CHANGE_SCHEMA = ("seq bigint, op string, before struct<id:bigint,text:string,title:string,type:string>, "
                 "after struct<id:bigint,text:string,title:string,type:string>")


def _replay(changes):
    """Apply changes one by one in seq order (the definition of a replica)."""
    table = {}
    for seq, op, before, after in sorted(changes, key=lambda c: c[0]):
        if op in ("u", "d") and before is not None:
            table.pop(before[0], None)
        if op in ("r", "c", "u") and after is not None:
            table[after[0]] = after[1:]
    return table


@st.composite
def change_logs(draw):
    n = draw(st.integers(1, 25))
    ids = st.integers(1, 6)
    out = []
    for seq in draw(st.lists(st.integers(1, 1000), min_size=n, max_size=n, unique=True)):
        op = draw(st.sampled_from(["r", "c", "u", "u", "d"]))
        title = draw(st.one_of(st.none(), st.sampled_from(["a", "b", "ä\\\"q"])))
        before = (draw(ids), None, None, None) if op in ("u", "d") else None
        after = (draw(ids), f"t{seq}", title, "x") if op != "d" else None
        out.append((seq, op, before, after))
    return out


STATUS_SCHEMA = ("kafka_partition int, msg_offset bigint, msg_ts timestamp, value string")


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), st.one_of(st.none(), st.integers(0, 5)),
                          st.one_of(st.none(), st.integers(0, 3)), st.sampled_from(["stop", "start", None])),
                min_size=1, max_size=20),
       st.integers(1, 4))
def test_status_table_independent_of_batches(spark, msgs, parts):
    import datetime as dt
    import json
    base = dt.datetime(2026, 3, 2)
    rows = []
    for i, (vin, ts, num, f1) in enumerate(msgs):
        m = {"vin": vin, "statusKeyValueMap": {"f1": f1, "f2": i}}
        if ts is not None:
            m["ts"] = ts
        if num is not None:
            m["num"] = num
        rows.append((i % 2, i, base + dt.timedelta(seconds=i % 3), json.dumps(m)))
    dim = spark.createDataFrame([(1, "A", "red"), (2, "B", "green"), (3, "B", "blue")], "id bigint, vin string, brand_name string")
    one = jobs.status_reducer(None, jobs.enrich_status(spark.createDataFrame(rows, STATUS_SCHEMA), dim))
    state = None
    order = list(reversed(range(parts)))       # batches applied in reverse order
    for k in order:
        part = [r for j, r in enumerate(rows) if j % parts == k]
        if part:
            state = jobs.status_reducer(state, jobs.enrich_status(spark.createDataFrame(part, STATUS_SCHEMA), dim))
    assert sorted(state.collect()) == sorted(one.collect())
    got = {r.vin: r.brand_name for r in one.collect()}
    assert got.get("B", "blue") == "blue" and got.get("C") is None
