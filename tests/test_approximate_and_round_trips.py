"""Approximate jobs within their stated error; exports and messages read back exactly."""

import math
import os

from frames import duck
from tidewatch.plans import lateness, readings
from tidewatch.plans.common import Tables

QS = [0.5, 0.95, 0.99, 0.999]
NAMES = ["median_lateness", "p95_lateness", "p99_lateness", "p999_lateness"]


def rank_ok(values, q, got):
    """got is a value whose rank range meets |r - ceil(q n)| <= n / 10000."""
    n = len(values)
    target, tol = math.ceil(q * n), n / 10000
    lo = sum(1 for v in values if v < got) + 1
    hi = sum(1 for v in values if v <= got)
    return hi >= lo and lo - tol <= target <= hi + tol


def lateness_values(con):
    return [r[0] for r in con.execute("""
        SELECT CAST(floor(epoch(arrival_time)) AS BIGINT) - CAST(epoch(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S')) AS BIGINT)
        FROM sensor_readings
        WHERE regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
          AND try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') IS NOT NULL""").fetchall()]


def test_sketch_percentiles_within_rank_error(spark, data_root):
    for scale in ("sf0.01", "odd"):
        root = os.path.join(data_root, scale)
        values = lateness_values(duck(root))
        row = lateness.lateness_percentiles(spark, root).collect()[0]
        for q, name in zip(QS, NAMES):
            assert rank_ok(values, q, row[name]), (scale, name, row[name])


def test_stream_percentiles_within_rank_error(spark, data_root):
    root = os.path.join(data_root, "odd")
    con = duck(root)
    from tidewatch.plans.sql import load

    exact = con.execute(load("lateness_profile_stream")).fetchone()
    got = lateness.lateness_profile_stream(spark, root).collect()[0]
    for i, name in enumerate(NAMES):
        assert got[name] is not None
        assert abs(got[name] - exact[i]) <= max(60, abs(exact[i]) * 0.05), name


def test_active_sensors_within_15_percent(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    from tidewatch.plans.sql import load

    exact = {(r[0], r[1]): (r[2], r[3]) for r in duck(root).execute(load("approx_active_sensors")).fetchall()}
    got = {(r.region, r.hour): (r.n_readings, r.approx_sensors) for r in readings.approx_active_sensors(spark, root).collect()}
    assert got.keys() == exact.keys()
    for k, (n, approx) in got.items():
        assert n == exact[k][0]
        assert abs(approx - exact[k][1]) <= 0.15 * exact[k][1], k


def test_avro_rejects_plus_exported_equal_input(spark, data_root, scratch):
    from tidewatch.sources import avro

    readings = Tables(spark, os.path.join(data_root, "odd")).sensor_readings
    avro.export(readings, f"{scratch}/avro", f"{scratch}/rejects")
    exported = avro.read_back(spark, f"{scratch}/avro").count()
    rejected = spark.read.parquet(f"{scratch}/rejects")
    assert rejected.count() > 0
    assert exported + rejected.count() == readings.count()
    assert rejected.where(avro.meets_contract()).count() == 0
