"""Streams account for every message, however the topic partitions and files arrive."""

import os

import pytest
from pyspark.sql import functions as F

from tidewatch.plans import lateness, metrics, readings
from tidewatch.session import work_path
from tidewatch.sources.tables import read_table


@pytest.fixture(scope="module")
def lagging_root(spark, data_root, tmp_path_factory):
    """The messages as a folder of three files, one topic-partition range after the other, days of message time repeating."""
    root = str(tmp_path_factory.mktemp("lagging"))
    rows = read_table(spark, f"{data_root}/sf0.01", "reading_messages")
    for low in (0, 10, 20):
        part = rows.where(F.col("msg_partition").between(low, low + 9)).coalesce(1)
        part.write.mode("append").parquet(f"{root}/reading_messages.parquet")
    return root


def _messages(spark, root):
    return read_table(spark, root, "reading_messages").select("msg_partition", "msg_offset").distinct().count()


def test_no_alert_gives_an_empty_table(spark, data_root, tmp_path):
    quiet = read_table(spark, f"{data_root}/sf0.001", "metric_updates").withColumn("flood_risk", F.lit(0.0).cast("float"))
    quiet.write.parquet(f"{tmp_path}/metric_updates.parquet")
    assert metrics.stream_flood_alerts(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize(
    ("job", "table", "checkpoint"),
    [
        (readings.stream_sensor_outages, "sensor_readings", "checkpoints/outages"),
        (metrics.stream_upsert_metric_updates, "metric_updates", "checkpoints/upsert_stream"),
        (lateness.lateness_profile_stream, "reading_messages", "checkpoints/lateness_profile"),
        (metrics.stream_flood_alerts, "metric_updates", "checkpoints/alert_stream"),
    ],
)
def test_many_small_files_make_one_micro_batch(spark, data_root, tmp_path, job, table, checkpoint):
    rows = read_table(spark, f"{data_root}/sf0.001", table).limit(40)
    rows.repartition(5).write.parquet(f"{tmp_path}/{table}.parquet")
    folder = work_path(spark, checkpoint, fresh=False).removeprefix("file:")
    before = set(os.listdir(folder)) if os.path.exists(folder) else set()
    job(spark, str(tmp_path))
    (run,) = set(os.listdir(folder)) - before
    batches = [n for path, _, names in os.walk(f"{folder}/{run}") if path.endswith("/commits") for n in names if n.isdigit()]
    assert batches == ["0"]


def test_outages_do_not_depend_on_the_order_of_small_files(spark, tmp_path):
    heard = spark.createDataFrame([(1, 40), (2, 40), (1, 2), (2, 30), (2, 20), (2, 10), (None, 41)], "sensor_id int, batch_id long")
    for low, high in ((40, 41), (20, 30), (0, 10)):
        heard.where(F.col("batch_id").between(low, high)).coalesce(1).write.mode("append").parquet(f"{tmp_path}/sensor_readings.parquet")
    found = readings.stream_sensor_outages(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in found] == [(1, 2, 20, 40)]
