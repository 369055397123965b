"""Ranges of received offsets, the intake cap, and metrics refreshed run by run.

All messages here are made up for the tests.
"""

import os
import random
import shutil

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tidewatch.plans import flood_risk
from tidewatch.streaming import offsets


@pytest.mark.parametrize("block", [4, 1 << 20])
def test_ranges_recognise_every_message_seen_before(spark, monkeypatch, block):
    monkeypatch.setattr(offsets, "BLOCK", block)
    draw, seen, rows = random.Random(block), set(), []
    ranges = spark.createDataFrame([], offsets.RANGES)
    for _ in range(4):
        batch = [(draw.randrange(2), draw.randrange(60)) for _ in range(25)]
        df = spark.createDataFrame([(*m, "x") for m in batch], "msg_partition int, msg_offset long, payload string")
        new = [tuple(r)[:2] for r in offsets.unseen(df, ranges).collect()]
        assert sorted(new) == sorted(set(batch) - seen)
        seen |= set(batch)
        rows += batch
        kept = offsets.joined(ranges.unionByName(offsets.ranges_of(df))).collect()
        ranges = spark.createDataFrame(kept, offsets.RANGES)
        covered = [(r["msg_partition"], i) for r in kept for i in range(r["first_offset"], r["last_offset"] + 1)]
        assert sorted(covered) == sorted(seen) and sum(r["n_rows"] for r in kept) == len(rows)
        assert all((r["msg_partition"], r["last_offset"] + 1) not in seen for r in kept)


def envelopes(first, n, partition=0):
    at = pd.Timestamp("2025-04-01 09:00:00", tz="UTC")
    return pa.table({
        "msg_partition": pa.array([partition] * n, pa.int32()), "msg_offset": range(first, first + n),
        "msg_time": pa.array([at] * n, pa.timestamp("us", tz="UTC")), "topic": ["t"] * n, "payload": pa.array([None, b"{", *[b"x"] * (n - 2)], pa.binary()),
    })


def test_refreshed_metrics_do_not_depend_on_how_messages_are_split(spark, scratch, data_root):
    """Two halves in the wrong order, the second with copies of the first, and a run without news."""
    source = os.path.join(data_root, "odd")
    stored = pq.read_table(f"{source}/reading_messages.parquet")
    half = stored.num_rows // 2
    os.makedirs(f"{scratch}/in/reading_messages.parquet")
    for name in ("rainfall_hourly", "region_zones"):
        shutil.copy(f"{source}/{name}.parquet", f"{scratch}/in/")
    rows = lambda df: sorted(map(repr, df.collect()))
    for i, part in enumerate([stored.slice(half), stored.slice(0, half + 500)]):
        pq.write_table(part, f"{scratch}/in/reading_messages.parquet/part-{i}.parquet")
        refreshed = rows(flood_risk.refresh_flood_risk_metrics(spark, f"{scratch}/in", f"{scratch}/work"))
    files = lambda: {f for _, _, found in os.walk(f"{scratch}/work") for f in found}
    before = files()
    assert rows(flood_risk.refresh_flood_risk_metrics(spark, f"{scratch}/in", f"{scratch}/work")) == refreshed
    assert files() == before
    once = rows(flood_risk.refresh_flood_risk_metrics(spark, source))
    assert len(refreshed) == len(once) and sum(a != b for a, b in zip(refreshed, once)) <= len(once) // 100  # last digits of sums
