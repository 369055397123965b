"""Streaming jobs on file streams: late-data drops, restarts, replays and idempotent sinks.

All readings and messages here are made up for the tests.
"""

import json
import os
import time

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tidewatch.plans.metrics import stored
from tidewatch.schemas import ENVELOPE, RAINFALL, V1_KEY, V1_LAYOUT, V1_STORED
from tidewatch.sources.keyed import in_range, read_keyed, upsert
from tidewatch.streaming.flood_risk import flood_risk_stream

# Late-data trace for one region: (batch, [(event time, temperature), ...]).
TRACE = [
    [("08:00:00", 30), ("08:04:59", 32), ("08:05:00", 40)],
    [("08:19:00", 20)],
    [("08:19:30", 22)],
    [("08:01:00", 34)],
    [("08:21:00", 25)],
    [("08:02:00", 36)],
    [("08:03:00", 60), ("08:06:00", 42)],
]
EXPECTED = {"2025-04-01 08:00:00": 33.0, "2025-04-01 08:05:00": 41.0, "2025-04-01 08:15:00": 21.0, "2025-04-01 08:20:00": 25.0}


def payload(ts, temp, region="Meruna"):
    body = {"sensor_id": 1, "temperature": temp, "humidity": 50.0, "pressure": 1000.0,
            "timestamp": f"2025-04-01 {ts}", "region": region, "location": {"latitude": 1.0, "longitude": 2.0}}
    return json.dumps(body).encode()


def write_batches(folder, batches, schema, start=0):
    """One Parquet file per micro-batch, with rising modification times."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches, start=start):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
        stamp = time.time() - 10_000 + i
        os.utime(path, (stamp, stamp))


ENVELOPE_ARROW = pa.schema([("msg_partition", pa.int32()), ("msg_offset", pa.int64()),
                            ("msg_time", pa.timestamp("us", tz="UTC")), ("topic", pa.string()), ("payload", pa.binary())])


def trace_envelopes():
    out, offset = [], 0
    for k, batch in enumerate(TRACE):
        rows = []
        for ts, temp in batch:
            rows.append({"msg_partition": 0, "msg_offset": offset, "topic": "t", "payload": payload(ts, temp),
                         "msg_time": pd.Timestamp("2025-04-01 09:00:00", tz="UTC") + pd.Timedelta(minutes=k)})
            offset += 1
        out.append(rows)
    return out


def rain_table(spark):
    import datetime as dt

    at = dt.datetime(2025, 4, 1, 9, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([("Meruna", "2025-04-01 08", 4.0, at)], RAINFALL)


def table_means(spark, path):
    rows = read_keyed(spark, path, V1_STORED).collect()
    return {r["timestamp"]: round(r["avg_temperature"], 4) for r in rows}


def test_upsert_twice_equals_once(spark, scratch, data_root):
    from tidewatch.plans.common import Tables
    from tidewatch.operators.metrics import compact_updates

    rows = stored(compact_updates(Tables(spark, os.path.join(data_root, "odd")).metric_updates))
    path = f"{scratch}/v1"
    upsert(spark, rows.where("batch_id < 1440"), path, V1_KEY, V1_LAYOUT)
    upsert(spark, rows.where("batch_id >= 1440"), path, V1_KEY, V1_LAYOUT)
    once = sorted(map(tuple, read_keyed(spark, path, V1_STORED).collect()), key=repr)
    upsert(spark, rows.where("batch_id >= 1440"), path, V1_KEY, V1_LAYOUT)
    twice = sorted(map(tuple, read_keyed(spark, path, V1_STORED).collect()), key=repr)
    assert once == twice
    assert len(once) == rows.count()


READING_ARROW = pa.schema([
    ("sensor_id", pa.int32()), ("temperature", pa.float32()), ("humidity", pa.float32()), ("pressure", pa.float32()),
    ("timestamp", pa.string()), ("region", pa.string()),
    ("location", pa.struct([("latitude", pa.float32()), ("longitude", pa.float32())])),
    ("arrival_time", pa.timestamp("us", tz="UTC")), ("batch_id", pa.int64()),
])


def reading(sensor, ts, temp, arrival_s, batch):
    return {"sensor_id": sensor, "temperature": temp, "humidity": 1.0, "pressure": 2.0, "timestamp": ts, "region": "Meruna",
            "location": {"latitude": 1.0, "longitude": 2.0},
            "arrival_time": pd.Timestamp("2025-06-02 00:00:00", tz="UTC") + pd.Timedelta(seconds=arrival_s), "batch_id": batch}


UPDATE_ARROW = pa.schema([("region", pa.string()), ("hour", pa.string()), ("timestamp", pa.string()),
                          ("avg_temperature", pa.float32()), ("avg_humidity", pa.float32()), ("avg_pressure", pa.float32()),
                          ("flood_risk", pa.float32()), ("batch_id", pa.int64()), ("emitted_at", pa.timestamp("us", tz="UTC"))])


def update(ts, risk, batch, second):
    return {"region": "Meruna", "hour": ts[:13], "timestamp": ts, "avg_temperature": 1.0, "avg_humidity": 2.0, "avg_pressure": 3.0,
            "flood_risk": risk, "batch_id": batch, "emitted_at": pd.Timestamp("2025-06-02 00:00:00", tz="UTC") + pd.Timedelta(seconds=second)}


def test_alerts_look_up_only_the_days_of_new_windows(spark, scratch):
    days = spark.range(9).selectExpr("id", "concat('2025-06-0', id + 1) AS day")
    days.write.partitionBy("day").parquet(f"{scratch}/stored")
    found = in_range(spark.read.schema(days.schema).parquet(f"{scratch}/stored"), days.where("id IN (3, 5)"), ["day"])
    assert sorted(r["id"] for r in found.collect()) == [3, 4, 5]
    assert len({f for r in found.select("_metadata.file_path").collect() for f in r}) == 3
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "2025-06-04" in plan.split("PartitionFilters: ")[1].split("PushedFilters")[0]


def test_flood_risk_job_resumes_to_the_same_table(spark, scratch, data_root):
    """The stored messages arrive in two parts, those of the second day after a stop."""
    import shutil

    from tidewatch.plans import flood_risk

    source = os.path.join(data_root, "odd")
    messages = pq.read_table(f"{source}/reading_messages.parquet")
    first_day = pc.less(messages["msg_time"].cast(pa.timestamp("us", tz="UTC")), pd.Timestamp("2025-06-03", tz="UTC"))
    parts = [messages.filter(first_day), messages.filter(pc.invert(first_day))]
    os.makedirs(f"{scratch}/in/reading_messages.parquet")
    shutil.copy(f"{source}/rainfall_hourly.parquet", f"{scratch}/in/")
    for i, part in enumerate(parts):
        pq.write_table(part, f"{scratch}/in/reading_messages.parquet/part-{i}.parquet")
        resumed = flood_risk.flood_risk_stream(spark, f"{scratch}/in", folder=f"{scratch}/work")
    rows = lambda df: sorted(map(repr, df.collect()))
    assert rows(resumed) == rows(flood_risk.flood_risk_stream(spark, source))


def test_rainfall_corrections_between_batches_are_used(spark, scratch):
    import datetime as dt

    folder, rain = f"{scratch}/in", f"{scratch}/rain"
    table, ckpt = f"{scratch}/v1", f"{scratch}/ckpt"
    at = lambda hour: dt.datetime(2025, 4, 1, hour, tzinfo=dt.timezone.utc)
    read_rain = lambda: spark.read.schema(RAINFALL).parquet(rain)
    spark.createDataFrame([("Meruna", "2025-04-01 08", 4.0, at(9))], RAINFALL).write.parquet(rain)
    write_batches(folder, trace_envelopes()[:1], ENVELOPE_ARROW)
    envelopes = spark.readStream.schema(ENVELOPE).option("maxFilesPerTrigger", 1).parquet(folder)
    query = flood_risk_stream(spark, envelopes, read_rain, ["Meruna"], table, ckpt, available_now=False)
    try:
        query.processAllAvailable()
        before = {r.timestamp: r.flood_risk for r in read_keyed(spark, table, V1_STORED).collect()}
        spark.createDataFrame([("Meruna", "2025-04-01 08", 90.0, at(10))], RAINFALL).write.mode("append").parquet(rain)
        write_batches(folder, trace_envelopes()[1:2], ENVELOPE_ARROW, start=1)
        query.processAllAvailable()
    finally:
        query.stop()
    after = {r.timestamp: r.flood_risk for r in read_keyed(spark, table, V1_STORED).collect()}
    assert max(after.values()) > max(before.values()) + 0.5
