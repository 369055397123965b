"""Properties of the watermark replay on made-up readings."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewatch.operators.watermark import accepted_means, batch_calendar, batch_groups, mark_late
from tidewatch.operators.windows import window_means, with_window

BASE = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)


def frame(spark, rows):
    schema = "region string, event_time timestamp, temperature float, humidity float, pressure float, batch long"
    return spark.createDataFrame(rows, schema)


def replayed(df):
    groups = batch_groups(with_window(df), F.col("batch"))
    kept = groups.where(F.col("window_start").isNotNull())
    marked = mark_late(kept.join(batch_calendar(groups), "batch"), ("region",))
    return {(r.region, r.window_start): (r.n_readings, round(r.avg_temperature, 6)) for r in accepted_means(marked).collect()}


def direct(df):
    out = window_means(with_window(df), ["region", "window_start"])
    return {(r.region, r.window_start): (r.n_readings, round(r.avg_temperature, 6)) for r in out.collect()}


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 7200), st.integers(-20, 40)), min_size=1, max_size=40),
    st.lists(st.integers(1, 6), min_size=1, max_size=10),
)
def test_in_order_stream_drops_nothing_however_split(spark, readings, cuts):
    """Readings arriving in event-time order are never late, wherever the batch boundaries fall."""
    ordered = sorted(readings, key=lambda r: r[1])
    rows, i, batch = [], 0, 0
    while i < len(ordered):
        size = cuts[batch % len(cuts)]
        for region, sec, temp in ordered[i : i + size]:
            rows.append((region, BASE + dt.timedelta(seconds=sec), float(temp), 50.0, 1000.0, batch))
        i, batch = i + size, batch + 1
    df = frame(spark, rows)
    assert replayed(df) == direct(df)


def test_row_older_than_two_batches_of_progress_is_dropped(spark):
    rows = [
        ("A", BASE, 1.0, 1.0, 1.0, 0),
        ("A", BASE + dt.timedelta(minutes=40), 2.0, 1.0, 1.0, 1),
        ("A", BASE + dt.timedelta(minutes=41), 3.0, 1.0, 1.0, 2),
        ("A", BASE + dt.timedelta(minutes=1), 9.0, 1.0, 1.0, 3),
    ]
    got = replayed(frame(spark, rows))
    assert got[("A", BASE.replace(tzinfo=None))] == (1, 1.0)


def test_batch_of_only_untimed_rows_still_counts_as_a_batch(spark):
    """The drop test looks two micro-batches back, counting batches whose rows all lack a valid time."""
    rows = [
        ("A", BASE + dt.timedelta(minutes=40), 1.0, 1.0, 1.0, 0),
        ("A", None, 5.0, 1.0, 1.0, 1),
        ("A", BASE + dt.timedelta(minutes=1), 9.0, 1.0, 1.0, 2),
    ]
    got = replayed(frame(spark, rows))
    assert (BASE.replace(tzinfo=None)) not in {w for _, w in got}
