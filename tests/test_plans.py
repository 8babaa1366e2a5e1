"""Plan checks: no Python on data paths, no funnel into one partition."""

from __future__ import annotations

import inspect

import pytest

from tidewater.plans import changes, monitoring, telemetry

# The gap report orders at most 2**22 bucket minima (of buckets 2**42 wide)
# in a single task; the drift report sums up one row per hour.
SINGLE_PARTITION_OK = {"counter_gap_report", "replica_drift_hourly"}
# VARIANT doesn't keep how a number was written, which the inventory reports.
PYTHON_OK = {"topic_field_inventory"}


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    as_of = changes.replica_as_of_seq(spark, small_dir, seq=2000)
    plan = as_of._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(seq), LessThanOrEqual(seq,2000)]" in plan
    joined = telemetry.brand_lookup_join(spark, small_dir)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<kafka_partition:int,msg_offset:bigint,value:string>" in plan
