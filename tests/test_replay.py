"""Replicas and change reports against changes applied one by one in plain
Python, on tables with nulls, copies, late arrivals and updates without a
new id."""

from __future__ import annotations

import datetime as dt

import pytest

from tidewater.operators.latest import changed_by_step
from tidewater.plans import changes


@pytest.fixture(scope="module")
def log(spark, odd_dir):
    """The distinct changes by position."""
    rows = spark.read.parquet(f"{odd_dir}/record_changes.parquet").distinct().collect()
    return sorted(rows, key=lambda r: r.seq)


def replay(log):
    """The table as {id: (seq, text, title, type)}, every id's last change as
    {id: (seq, deleted)}, and the removals that found no row."""
    table, last, orphans = {}, {}, []
    for c in log:
        old, new = (r.id if r is not None else None for r in (c.before, c.after))
        if c.op in ("u", "d") and old is not None:
            if old not in table:
                orphans.append((c.seq, c.op, old))
            table.pop(old, None)
            last[old] = (c.seq, True)
        if c.op != "d" and new is not None:
            table[new] = (c.seq, c.after.text, c.after.title, c.after.type)
            last[new] = (c.seq, False)
    return table, last, orphans


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def wanted(table):
    return sorted(((i, *row[1:]) for i, row in table.items()), key=repr)


def test_replica_at_a_position(spark, odd_dir, log):
    middle = log[(len(log) - 1) // 2].seq
    assert rows(changes.replica_as_of_seq(spark, odd_dir), "id", "text", "title", "type") == wanted(
        replay([c for c in log if c.seq <= middle])[0])


def test_removals_without_a_row(spark, odd_dir, log):
    assert rows(changes.orphan_delete_report(spark, odd_dir), "seq", "op", "id") == sorted(replay(log)[2], key=repr)


def test_flat_changes(spark, odd_dir, log):
    flat = []
    for c in log:
        old, new = (r.id if r is not None else None for r in (c.before, c.after))
        if c.op == "d" or (c.op == "u" and old is not None and old != new):
            flat.append((c.seq, int(c.op == "d"), "d", old, None))
        if c.op != "d":
            flat.append((c.seq, 1, c.op, new, c.after.text if c.after is not None else None))
    assert rows(changes.change_event_normalize(spark, odd_dir), "seq", "part", "op", "id", "text") == sorted(flat, key=repr)


def table_at(log, time, column):
    return {i: row[1:] for i, row in replay([c for c in log if c[column] < time])[0].items()}


def test_net_changes_of_each_day(spark, odd_dir, log):
    """Each day against two replays, and all days applied in order."""
    deltas = changes.record_daily_deltas(spark, odd_dir).collect()
    wanted_deltas = set()
    for day in {c.source_ts.date() for c in log}:
        start = dt.datetime.combine(day, dt.time())
        old, new = table_at(log, start, "source_ts"), table_at(log, start + dt.timedelta(days=1), "source_ts")
        wanted_deltas |= {(day, i, "u" if i in old else "c", *new[i]) for i in new if old.get(i) != new[i]}
        wanted_deltas |= {(day, i, "d", None, None, None) for i in old if i not in new}
    assert len(deltas) == len(wanted_deltas) and {tuple(r) for r in deltas} == wanted_deltas
    table = {}
    for d in sorted(deltas, key=lambda r: r.day):
        table.pop(d.id, None)
        if d.op != "d":
            table[d.id] = (d.text, d.title, d.type)
    assert table == {i: row[1:] for i, row in replay(log)[0].items()}


def test_drift_of_each_hour(spark, odd_dir, log):
    found = {r.hour_end: tuple(r)[1:] for r in changes.replica_drift_hourly(spark, odd_dir).collect()}
    hours = {t.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1) for c in log for t in (c.source_ts, c.arrived_at)}
    assert set(found) == hours
    for end in hours:
        source, replica = table_at(log, end, "source_ts"), table_at(log, end, "arrived_at")
        both = source.keys() & replica.keys()
        assert found[end] == (len(source), len(source.keys() - both), len(replica.keys() - both),
                              sum(source[i] != replica[i] for i in both))
    assert found[max(hours)][1:] == (0, 0, 0)


def test_a_step_changes_only_what_is_newer(spark):
    steps = [(0, "a", 5), (0, "a", 3), (1, "a", 4), (1, "b", None), (2, "a", 5), (3, "a", 9), (3, "b", 1)]
    df = spark.createDataFrame(steps, "step int, k string, n int")
    assert rows(changed_by_step(df, ["k"], ["n"], "step", ["n"]), "step", "k", "n") == [
        (0, "a", 5), (1, "b", None), (3, "a", 9), (3, "b", 1)]
