"""Queries over empty tables return empty results instead of failing."""

from __future__ import annotations

import pytest

from tidewater.plans import brands, changes, monitoring, telemetry, topics
from tidewater.session import run_dir

TABLES = ["telemetry_msgs", "shopping_lines", "monitoring_msgs", "station_reports", "counter_msgs",
          "vin_brands", "brand_change_msgs", "record_changes"]

QUERIES = [telemetry.vehicle_status_upsert, telemetry.heavy_hitter_vins_approx, telemetry.telemetry_status_transitions,
           telemetry.retry_duplicate_report, telemetry.brand_dimension_read,
           monitoring.station_report_daily_levels,
           changes.replica_as_of_seq, changes.orphan_delete_report, topics.counter_gap_report,
           topics.messages_rebalance,
           
           
           brands.dimension_change_history,
           changes.record_version_history, monitoring.monitoring_point_registry,
           telemetry.vehicle_status_time, brands.fleet_status_hourly, changes.record_daily_deltas,
           changes.replica_drift_hourly, topics.topic_field_inventory]


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir):
    path = run_dir(spark, "test_empty_tables")
    for t in TABLES:
        spark.read.parquet(f"{small_dir}/{t}.parquet").limit(0).coalesce(1).write.parquet(f"{path}/{t}.parquet")
    return path


@pytest.mark.parametrize("query", QUERIES, ids=[f"{q.__module__.split('.')[-1]}.{q.__name__}" for q in QUERIES])
def test_empty_tables_give_empty_results(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0
