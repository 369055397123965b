"""Plan shape: filters reach the scan, partitions are pruned, the hot path stays in the JVM."""

import os

from pyspark.sql import functions as F

from tidewatch.plans import flood_risk, metrics, readings
from tidewatch.plans.common import Tables
from tidewatch.session import work_path


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_region_lookup_pushes_filter_to_scan(spark, data_root):
    df = metrics.region_metrics_lookup(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(region), EqualTo(region,Meruna)]" in text


def test_hour_lookup_reads_only_requested_partitions(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    path = work_path(spark, "metrics_v1")
    metrics.migrate(spark, Tables(spark, root).sensor_metrics, path)
    rows = metrics.read_migrated(spark, path).where(
        (F.col("region") == "Meruna") & F.col("month").between("2025-05", "2025-05") & F.col("hour").between("2025-05-01 00", "2025-05-31 23")
    )
    text = plan_text(rows)
    assert "PartitionFilters: [" in text and "region" in text.split("PartitionFilters: [")[1].split("]")[0]
    assert "month" in text.split("PartitionFilters: [")[1].split("]")[0]


def test_recompute_has_no_python_evaluation_and_prunes_columns(spark, data_root):
    df = flood_risk.scored_windows(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "batch_id" not in text.split("ReadSchema: struct<")[1].split(">")[0]


def test_region_map_is_broadcast(spark, data_root):
    df = readings.route_readings_to_zones(spark, os.path.join(data_root, "sf0.001"))
    assert "BroadcastHashJoin" in plan_text(df) or "BroadcastExchange" in plan_text(df)


def test_migration_rerun_changes_nothing(spark, data_root):
    root = os.path.join(data_root, "odd")
    path = work_path(spark, "metrics_v1")
    v0 = Tables(spark, root).sensor_metrics
    metrics.migrate(spark, v0, path)
    first = sorted(map(repr, metrics.read_migrated(spark, path).collect()))
    metrics.migrate(spark, v0, path)
    assert sorted(map(repr, metrics.read_migrated(spark, path).collect())) == first
    assert len(first) == v0.count()
