"""Erasure of sensors, fires confirmed by neighbours, and single readings' shares of a risk, on small made-up rows."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tidewatch.operators.attribution import risk_shares
from tidewatch.operators.wildfires import confirmations
from tidewatch.plans.readings import erase_sensor_data
from tidewatch.sources.tables import table_path

NOON = dt.datetime(2025, 6, 2, 12)


def test_erased_rows_are_gone_and_others_unchanged(spark, scratch):
    # Made-up payloads: valid, quoted, truncated and near misses.
    payloads = ['{"sensor_id":3,"a":1}', '{"sensor_id" : "3"}', '{"x":1,"sensor_id":3', '{"sensor_id":\n3 ', '{"sensor_id":33}', '{"sensor_id":-3}', '{"id":3}', "", None]
    root, target = f"{scratch}/landed", f"{scratch}/clean"
    messages = spark.createDataFrame([(i, None if p is None else p.encode()) for i, p in enumerate(payloads + payloads[4:5])], "msg_offset long, payload binary")
    messages.write.parquet(table_path(root, "reading_messages"))
    readings = spark.createDataFrame([(3, "a"), (3, "a"), (4, "b"), (4, "b"), (None, "c")], "sensor_id int, extra string")
    readings.write.parquet(table_path(root, "sensor_readings"))

    first = erase_sensor_data(spark, root, [3, 9], target).collect()
    assert sorted(map(tuple, first)) == [(3, 2, 4), (9, 0, 0)]
    kept = spark.read.parquet(table_path(target, "reading_messages"))
    assert sorted(r.msg_offset for r in kept.collect()) == [4, 5, 6, 7, 8, 9]
    left = spark.read.parquet(table_path(target, "sensor_readings"))
    assert sorted(map(str, left.collect())) == sorted(map(str, readings.where("sensor_id IS NULL OR sensor_id = 4").collect()))
    again = erase_sensor_data(spark, target, [3, 9], f"{scratch}/again").collect()
    assert sorted(map(tuple, again)) == [(3, 0, 0), (9, 0, 0)]


def test_neighbours_confirm_across_the_date_line_and_a_pole(spark):
    def at(sensor, seconds, lat, lon):
        return sensor, NOON + dt.timedelta(seconds=seconds), lat, lon

    rows = [
        at(1, 0, 0.0, 179.95), at(2, 900, 0.0, -179.95), at(3, 901, 0.0, -179.95),  # 11 km apart; the last a second too late for 1
        at(1, 60, 0.0, 179.95), at(1, 0, 0.0, 179.95),  # its own further spikes never count
        at(4, 0, 89.95, 10.0), at(5, -900, 89.95, -170.0),  # 11 km over the pole
        at(6, 0, 40.0, 10.0), at(7, 0, 40.19, 10.0),  # 21 km
    ]
    found = confirmations(spark.createDataFrame(rows, "sensor_id int, event_time timestamp, latitude float, longitude float"))
    got = sorted((r.sensor_id, int((r.event_time - NOON).total_seconds()), r.n_confirming) for r in found.collect())
    assert got == [(1, 0, 1), (1, 0, 1), (1, 60, 2), (2, 900, 2), (3, 901, 2), (4, 0, 1), (5, -900, 1), (6, 0, 0), (7, 0, 0)]


def test_risk_without_a_reading_forgets_its_odd_values(spark):
    rows = [(0, 20.0), (1, float("nan")), (2, 30.0), (3, float("inf"))]
    readings = spark.createDataFrame(rows, "id int, temperature float").select(
        "*", F.lit(50.0).cast("float").alias("humidity"), F.lit(1013.0).cast("float").alias("pressure"), F.lit("a").alias("region"),
        F.when(F.col("id") < 3, F.lit(NOON)).otherwise(F.lit(NOON + dt.timedelta(minutes=5))).alias("event_time"), F.lit("sent").alias("timestamp"),
    )
    rain = spark.createDataFrame([("a", "2025-06-02 12", 10.0, NOON)], "region string, hour string, rainfall_mm double, reported_at timestamp")
    got = {r.id: r for r in risk_shares(readings, rain).collect()}
    assert all(math.isnan(got[i].flood_risk) for i in range(3))
    assert math.isclose(got[1].risk_without, 1 / (1 + math.exp(4 + 0.1 - 2 - 0.8)))
    assert math.isnan(got[0].risk_without) and got[3].risk_without is None and got[3].flood_risk == 1.0
    assert got[3].timestamp == "2025-06-02 12:05:00" and got[0].rainfall_reported_at == NOON
