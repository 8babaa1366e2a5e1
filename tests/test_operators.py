"""Operators against brute-force versions on small frames built here."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from tidewater.operators import generators
from tidewater.operators.latest import latest_by_key
from tidewater.operators.ordered import (exact_kth_smallest, next_value, previous_value, prior_max,
                                         with_row_index)
from tidewater.plans.topics import rebalance_exact


def _random_rows(seed=7, n=400, span=5000):
    rnd = random.Random(seed)
    rows, used = [], set()
    for _ in range(n):
        g = rnd.choice([0, 0, 0, 1, 2])          # group 0 is hot
        o = rnd.randrange(0, span)
        if (g, o) in used:
            continue
        used.add((g, o))
        rows.append((g, o, rnd.choice([None, rnd.randrange(100)])))
    return rows


@pytest.mark.parametrize("span,width", [(5000, 64), (2 ** 62, 1 << 16)])
def test_prior_max_matches_brute_force(spark, span, width):
    rows = _random_rows(span=span)
    df = spark.createDataFrame(rows, "g int, o bigint, v int")
    got = {(r.g, r.o): r.pm for r in prior_max(df, ["g"], "o", "v", "pm", width=width).collect()}
    for g, o, _ in rows:
        earlier = [v for g2, o2, v in rows if g2 == g and o2 < o and v is not None]
        assert got[(g, o)] == (max(earlier) if earlier else None)


@pytest.mark.parametrize("span,width", [(5000, 50), (2 ** 62, 1 << 16)])
def test_previous_value_matches_brute_force(spark, span, width):
    rows = _random_rows(seed=3, span=span)
    df = spark.createDataFrame(rows, "g int, o bigint, v int")
    got = {(r.g, r.o): r.pv for r in previous_value(df, ["g"], ["o"], "v", "pv", width=width).collect()}
    for g, o, _ in rows:
        earlier = sorted((o2, v) for g2, o2, v in rows if g2 == g and o2 < o)
        assert got[(g, o)] == (earlier[-1][1] if earlier else None)


def test_next_value_matches_brute_force(spark):
    rnd = random.Random(5)
    dense = set(rnd.randrange(0, 10_000) for _ in range(300))
    sparse = set(rnd.randrange(-(2 ** 62), 2 ** 62) for _ in range(200))
    for values, width in ((dense, 128), (sparse, 1 << 16), (dense | sparse, 1 << 16)):
        values = sorted(values)
        df = spark.createDataFrame([(v,) for v in values], "n bigint")
        got = {r.n: r.nx for r in next_value(df, "n", "nx", width=width).collect()}
        for a, b in zip(values, values[1:] + [None]):
            assert got[a] == b


def test_exact_kth_smallest(spark):
    values = [random.Random(11).randrange(-(10 ** 12), 10 ** 12) for _ in range(501)]
    df = spark.createDataFrame([(v,) for v in values], "x bigint")
    s = sorted(values)
    for k in (1, 2, 251, 500, 501):
        assert exact_kth_smallest(df, "x", k, bits_per_pass=4) == s[k - 1]


def test_row_index_and_exact_rebalance(spark):
    df = spark.range(0, 1003, 1, 7).withColumnRenamed("id", "x")
    idx = with_row_index(df, "i").collect()
    assert sorted(r.i for r in idx) == list(range(1003))
    out = rebalance_exact(df, 5)
    sizes = [r[1] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
    assert sorted(r.x for r in out.collect()) == list(range(1003))


def test_latest_by_key_puts_nulls_lowest(spark):
    rows = [("a", None, 5, 1), ("a", 3, None, 2), ("a", 3, 1, 3), ("b", None, None, 4), ("b", None, 2, 5)]
    df = spark.createDataFrame(rows, "k string, ts bigint, num bigint, tag int")
    got = {r.k: r.tag for r in latest_by_key(df, ["k"], ["ts", "num"], ["tag"]).collect()}
    assert got == {"a": 3, "b": 5}


def _change(seq, op, before_id=None, after=None, before_only_id=False):
    before = None
    if before_id is not None:
        before = (before_id, None, None, None) if before_only_id else (before_id, "old", "t", "x")
    return (seq, op, before, after)


def test_generators_do_not_depend_on_partitioning(spark):
    a = generators.telemetry(spark, 2000, ["v1", "v2", "v3", "v4"], seed=3, partitions=1).drop("ts")
    b = generators.telemetry(spark, 2000, ["v1", "v2", "v3", "v4"], seed=3, partitions=13).drop("ts")
    assert sorted(a.collect()) == sorted(b.collect())
    counts = {r.f1: r["count"] for r in a.groupBy(F.col("statusKeyValueMap.f1").alias("f1")).count().collect()}
    assert set(counts) == set(generators.TELEMETRY_STATUS_WORDS) and min(counts.values()) > 400
    c = generators.counter(spark, 25, partitions=4).collect()
    assert [r.value for r in sorted(c)] == [f"element-{i}" for i in range(25)]
