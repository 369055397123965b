"""Upkeep of written tables: compaction, archiving, repair of quarantined messages, verified exports."""

import json
import os

import pytest
from pyspark.sql import functions as F
from tidewatch.plans import metrics
from tidewatch.plans.common import Tables
from tidewatch.schemas import V1_COLUMNS
from tidewatch.sources import avro
from tidewatch.sources.keyed import upsert


def data_files(folder):
    return [f for _, _, files in os.walk(folder) for f in files if f.endswith(".parquet")]


def rows(df):
    return sorted(map(repr, df.select(*V1_COLUMNS).collect()))


def test_compaction_makes_fewer_files_with_equal_rows(spark, data_root, scratch):
    v0 = Tables(spark, os.path.join(data_root, "sf0.001")).sensor_metrics
    metrics.migrate(spark, v0, f"{scratch}/daily", metrics.DAILY_PARTITIONS)
    daily = metrics.read_migrated(spark, f"{scratch}/daily", metrics.DAILY_PARTITIONS)
    compact = metrics.rewrite_by_month(daily)
    assert len(data_files(compact)) < len(data_files(f"{scratch}/daily"))
    assert rows(metrics.read_migrated(spark, compact)) == rows(daily)


def test_migration_writes_other_formats(spark, data_root, scratch):
    v0 = Tables(spark, os.path.join(data_root, "odd")).sensor_metrics
    metrics.migrate(spark, v0, f"{scratch}/parquet")
    for _ in range(2):
        metrics.migrate(spark, v0, f"{scratch}/orc", file_format="orc", options={"compression": "zstd"})
    assert rows(metrics.read_migrated(spark, f"{scratch}/orc", file_format="orc")) == rows(metrics.read_migrated(spark, f"{scratch}/parquet"))


def test_archiving_again_moves_nothing(spark, data_root, scratch):
    metrics.migrate(spark, Tables(spark, os.path.join(data_root, "sf0.001")).sensor_metrics, f"{scratch}/live")
    metrics.publish_table(spark, "archive_test", f"{scratch}/live")
    whole = spark.table("archive_test").count()
    seen = []
    for _ in range(2):
        metrics.archive_old_metrics(spark, "archive_test", f"{scratch}/archive")
        seen.append((rows(spark.table("archive_test")), rows(metrics.read_migrated(spark, f"{scratch}/archive", file_format="orc"))))
    spark.sql("DROP VIEW archive_test")
    assert seen[0] == seen[1]
    assert len(seen[0][0]) + len(seen[0][1]) == whole and all(map(len, seen[0]))


def test_changed_avro_rows_are_noticed(spark, data_root, scratch):
    readings = Tables(spark, os.path.join(data_root, "sf0.001")).sensor_readings
    changed = readings.withColumn("temperature", F.when(F.col("sensor_id") == 1000, F.lit(1.5).cast("float")).otherwise(F.col("temperature")))
    avro.export(changed, f"{scratch}/avro", f"{scratch}/rejects")
    with pytest.raises(RuntimeError):
        avro.verify(spark, readings, f"{scratch}/avro")


def test_upserts_keep_rows_without_a_region(spark, scratch):
    for rows in ([(None, "a", 1), ("x", "a", 2)], [(None, "b", 3)], [(None, "a", 4), ("y", None, 5)]):
        upsert(spark, spark.createDataFrame(rows, "region string, hour string, n int"), f"{scratch}/t", ["region", "hour"], ["region"])
    found = spark.read.schema("hour string, n int, region string").parquet(f"{scratch}/t").select("region", "hour", "n")
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(None, "a", 4), (None, "b", 3), ("x", "a", 2), ("y", None, 5)], key=str)
