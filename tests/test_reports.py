"""Approximate reports against exact answers, and queries whose result is
a property rather than a fixed table."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck
from tidewater.plans import changes, monitoring, telemetry, topics


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _check_distinct(got: dict, exact: dict):
    assert set(got) == set(exact)
    for k, (n, d) in exact.items():
        g_n, g_d = got[k]
        assert g_n == n
        assert g_d == d if d < 100 else abs(g_d - d) <= 0.05 * d


def test_hourly_distinct_vins(spark, data_dir):
    got = {r.hour_start: (r.messages, r.vins) for r in telemetry.hourly_distinct_vins_approx(spark, data_dir).collect()}
    sql = "WITH " + telemetry.TELEMETRY_DECODED_SQL + """
        SELECT to_timestamp(floor(ts / 3600000) * 3600) AS h, count(*), count(DISTINCT vin)
        FROM decoded WHERE vin IS NOT NULL AND ts IS NOT NULL GROUP BY 1"""
    exact = {h.replace(tzinfo=None): (n, d) for h, n, d in duck(data_dir).execute(sql).fetchall()}
    _check_distinct(got, exact)


def _rank_ok(values: list, v, q: float) -> bool:
    """Some occurrence of v has a 1-based ascending rank within 1% of
    ceil(q * n) (at least one position)."""
    n = len(values)
    target = math.ceil(q * n)
    tol = max(1, 0.01 * n)
    positions = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(p - target) <= tol for p in positions)


def test_sensor_quantiles(spark, data_dir):
    rows = telemetry.sensor_quantiles_by_status_approx(spark, data_dir).collect()
    sql = "WITH " + telemetry.TELEMETRY_DECODED_SQL + " SELECT f1, f3 FROM decoded WHERE f3 IS NOT NULL"
    groups = {}
    for f1, f3 in duck(data_dir).execute(sql).fetchall():
        groups.setdefault(f1, []).append(f3)
    assert {r.f1 for r in rows} == set(groups)
    for r in rows:
        values = sorted(groups[r.f1])
        assert r.readings == len(values)
        assert _rank_ok(values, r.p50, 0.5) and _rank_ok(values, r.p95, 0.95)


def test_heavy_hitters(spark, data_dir):
    got = {r.vin: r.messages for r in telemetry.heavy_hitter_vins_approx(spark, data_dir).collect()}
    sql = "WITH " + telemetry.TELEMETRY_DECODED_SQL + " SELECT vin, count(*) FROM decoded WHERE vin IS NOT NULL GROUP BY vin"
    exact = dict(duck(data_dir).execute(sql).fetchall())
    n = sum(exact.values())
    for vin, c in exact.items():
        if c > 0.01 * n:
            assert vin in got
        if c < 0.009 * n:
            assert vin not in got
    for vin, c in got.items():
        assert abs(c - exact[vin]) <= 0.001 * n


def test_brand_dimension_read_in_ranges(spark, data_dir):
    got = sorted(telemetry.brand_dimension_read(spark, data_dir, parts=7).collect(), key=repr)
    assert [tuple(r) for r in got] == sorted(duck(data_dir).execute("SELECT id, vin, brand_name FROM vin_brands")
                                             .fetchall(), key=repr)


def test_insert_by_position(spark, small_dir):
    df = changes.insert_by_position(spark, small_dir)
    assert df.columns == ["id", "text", "title", "type"]
    want = sorted(duck(small_dir).execute(changes.INSERT_BY_POSITION_SQL).fetchall(), key=repr)
    assert sorted((tuple(r) for r in df.collect()), key=repr) == want


def test_messages_rebalance(spark, small_dir):
    out = topics.messages_rebalance(spark, small_dir, n=6)
    sizes = [r[1] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 6 and max(sizes) - min(sizes) <= 1
    want = sorted(duck(small_dir).execute(topics.MESSAGES_REBALANCE_SQL).fetchall(), key=repr)
    got = sorted((tuple(r) for r in out.collect()), key=repr)
    assert [(a, b, d) for a, b, _, d in got] == [(a, b, d) for a, b, _, d in want]


def test_processing_time_stamp(spark, small_dir):
    before = spark.sql("SELECT current_timestamp()").first()[0]
    rows = topics.processing_time_stamp(spark, small_dir).collect()
    after = spark.sql("SELECT current_timestamp()").first()[0]
    assert len({r.pts for r in rows}) == 1 and before <= rows[0].pts <= after


def test_station_daily_levels_brute_force(spark, data_dir):
    loaded = monitoring.station_report_load(spark, data_dir).collect()
    want = {}
    for r in loaded:
        if r.point_code is None or r.entry_time is None:
            continue
        k = (r.point_code, r.entry_time.date())
        want.setdefault(k, []).append(r)
    got = {(r.point_code, r.day): r for r in monitoring.station_report_daily_levels(spark, data_dir).collect()}
    assert set(got) == set(want)
    for k, rows in want.items():
        levels = [r.assessment_level for r in rows if r.assessment_level is not None]
        g = got[k]
        assert g.reports == len(rows) and g.black_reports == sum(1 for r in rows if r.is_black == 1)
        assert (g.min_level, g.max_level) == ((min(levels), max(levels)) if levels else (None, None))
        assert (g.avg_level is None and not levels) or abs(g.avg_level - sum(levels) / len(levels)) < 1e-9
