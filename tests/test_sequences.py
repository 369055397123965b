"""Per-sensor sequences split into buckets and chunks equal one unsplit window; positions equal row_number."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewatch.operators.ordering import position_desc
from tidewatch.operators.sensors import silent_gaps, temperature_spikes
from tidewatch.schemas import LANDED_READING


def made_up_readings(spark, n=600, seed=11):
    """A busy sensor and a quiet one, with spikes, repeats, gaps and bad rows (made up for the test)."""
    rnd = random.Random(seed)
    base = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)
    rows, t = [], 0
    for i in range(n):
        t += rnd.choice([5, 30, 60, 600, 1200, 4000])
        sensor = 1 if i % 5 else 2
        temp = 20 + rnd.gauss(0, 1) + (25 if rnd.random() < 0.03 else 0)
        ts = (base + dt.timedelta(seconds=t)).strftime("%Y-%m-%d %H:%M:%S")
        arrival = base + dt.timedelta(seconds=t + rnd.randint(0, 300))
        row = (sensor, float(temp), 50.0, 1000.0, ts, "Meruna", (1.0, 2.0), arrival, t // 60)
        rows.append(row)
        if rnd.random() < 0.05:
            rows.append(row)
    rows += [(1, float("nan"), 1.0, 1.0, ts, "Meruna", None, arrival, 1), (None, 20.0, 1.0, 1.0, ts, "x", None, arrival, 1),
             (1, 21.0, 1.0, 1.0, "2025-06-02T00:00:00", "x", None, arrival, 1)]
    return spark.createDataFrame(rows, LANDED_READING)


def brute_spikes(df):
    clean = df.where(F.col("sensor_id").isNotNull() & ~F.isnan("temperature") & F.col("timestamp").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9:]{8}$")).dropDuplicates()
    clean = clean.withColumn("event_time", F.to_timestamp("timestamp"))
    w = Window.partitionBy("sensor_id").orderBy("event_time", "arrival_time", "temperature").rowsBetween(-12, -1)
    t = F.col("temperature").cast("double")
    s = clean.select("sensor_id", "event_time", "arrival_time", "temperature", F.count(t).over(w).alias("n"),
                     F.avg(t).over(w).alias("m"), F.stddev_samp(t).over(w).alias("sd"))
    s = s.where((F.col("n") == 12) & (F.col("sd") > 0)).withColumn("z", (t - F.col("m")) / F.col("sd"))
    return sorted((r.sensor_id, r.event_time, round(r.z, 9)) for r in s.where(F.abs("z") > 3).collect())


def test_spikes_with_small_chunks_equal_one_window(spark):
    df = made_up_readings(spark)
    want = brute_spikes(df)
    assert want
    for chunk in (12, 13, 50, 100_000):
        got = sorted((r.sensor_id, r.event_time, round(r.z, 9)) for r in temperature_spikes(df, chunk_rows=chunk).collect())
        assert got == want, chunk


def test_gaps_across_hour_buckets_equal_one_lag(spark):
    df = made_up_readings(spark)
    ev = df.where(F.col("sensor_id").isNotNull() & F.col("timestamp").rlike("^[0-9-]{10} [0-9:]{8}$")).select(
        "sensor_id", F.to_timestamp("timestamp").alias("e")).distinct()
    lag = F.lag("e").over(Window.partitionBy("sensor_id").orderBy("e"))
    pairs = ev.select("sensor_id", lag.alias("a"), F.col("e").alias("b")).where(F.col("a").isNotNull())
    want = sorted((r.sensor_id, r.a, r.b) for r in pairs.where(F.unix_seconds("b") - F.unix_seconds("a") > 900).collect())
    got = sorted((r.sensor_id, r.gap_start, r.gap_end) for r in silent_gaps(df).collect())
    assert got == want and want


def test_position_desc_equals_row_number(spark):
    rows = [(r, f"2025-0{1 + d % 5}-{10 + d % 17:02d} {h:02d}:00:00") for r in ("a", "b") for d in range(40) for h in range(0, 24, 7)]
    df = spark.createDataFrame(rows, "region string, timestamp string").distinct()
    got = position_desc(df, ["region"], "timestamp", F.substring("timestamp", 1, 10))
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("region").orderBy(F.desc("timestamp"))))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
