"""Column functions: strict event time, quality rules, keyed tokens, region-name normalisation."""

import hashlib
import hmac

from pyspark.sql import functions as F
from tidewatch.functions.time import event_time, hour_of_text, lateness_seconds
from tidewatch.operators.readings import is_clean, out_of_range


def test_event_time_accepts_only_the_wire_format(spark):
    texts = {
        "2025-06-02 08:04:59": True,
        "2025-06-02T08:04:59": False,
        "2025-06-02 08:04:59Z": False,
        "2025-06-02 08:04:59.5": False,
        "2025-6-2 8:04:59": False,
        "2025-06-31 00:00:00": False,
        "2025-06-02 24:00:00": False,
        " 2025-06-02 08:04:59": False,
        "": False,
        None: False,
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.ok for r in df.select("t", event_time("t").isNotNull().alias("ok")).collect()}
    assert got == texts


def test_event_time_is_utc_and_lateness_floors_arrival(spark):
    df = spark.createDataFrame([("2025-06-02 00:00:00",)], "t string").select(
        F.unix_seconds(event_time("t")).alias("s"),
        lateness_seconds(F.to_timestamp(F.lit("2025-06-02 00:00:59.999")), event_time("t")).alias("late"),
        hour_of_text("t").alias("h"),
    )
    r = df.collect()[0]
    assert (r.s, r.late, r.h) == (1748822400, 59, "2025-06-02 00")


def test_temperature_rule_bounds(spark):
    values = [-50.0, 70.0, -50.25, 70.25, float("nan"), None, -999.0, 20.0]
    df = spark.createDataFrame([(v,) for v in values], "temperature float")
    got = [(r.o, r.c) for r in df.select(out_of_range().alias("o"), is_clean("temperature").alias("c")).collect()]
    assert got == [(False, True), (False, True), (True, False), (True, False), (True, False), (False, False), (True, False), (False, True)]


def test_window_partials_merge_into_window_means(spark, data_root):
    import os

    from tidewatch.operators import readings as rd
    from tidewatch.operators.windows import merge_partials, window_averages, window_partials
    from tidewatch.plans.common import Tables

    t = Tables(spark, os.path.join(data_root, "odd"))
    merged = merge_partials(window_partials(rd.counted(t.sensor_readings, t.region_zones)))
    direct = window_averages(t.sensor_readings).join(t.region_zones.select("region"), "region")

    def rows(df):
        out = []
        for r in df.select("region", "window_start", "n_readings", "avg_temperature", "avg_humidity", "avg_pressure").collect():
            out.append(tuple(x if not isinstance(x, float) else (None if x != x else round(x, 6)) for x in r))
        return sorted(out, key=repr)

    assert rows(merged) == rows(direct)
