"""Stream landed readings onward without repeats and resends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.sources.keyed import in_range, table_exists
from tidewatch.streaming.common import EPOCH, read_epochs, run, write_epoch
from tidewatch.streaming.metrics import first_per_key

IDENTITY = ["sensor_id", "timestamp"]
STREAM_ORDER = ["batch_id", "arrival_time"]
_DAY = "_day"
_NO_DAY = "none"  # of texts that do not begin with a date


def dedup_stream(spark: SparkSession, readings: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the first arrival of each (sensor_id, timestamp); later copies are dropped however late.

    Rows lacking either identity field pass through once each. The output
    is partitioned by the day text of the timestamp; identities already written
    are looked up in the folders between the batch's first and last day. Each
    epoch replaces its own earlier attempt, so restarts neither lose nor
    repeat rows.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        day = F.when(F.col("timestamp").rlike(r"^\d{4}-\d{2}-\d{2}"), F.substring("timestamp", 1, 10)).otherwise(_NO_DAY)
        batch = batch.withColumn(_DAY, day)
        keyed = batch.where(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull())
        passthrough = batch.where(F.col("sensor_id").isNull() | F.col("timestamp").isNull())
        first = first_per_key(keyed, [*IDENTITY, _DAY], STREAM_ORDER)
        if table_exists(spark, out_path):
            stored = read_epochs(first, out_path).where((F.col(EPOCH) < epoch) & F.col("sensor_id").isNotNull())
            dated = in_range(stored, keyed.where(F.col(_DAY) != _NO_DAY), [_DAY])
            seen = dated.union(stored.where(F.col(_DAY) == _NO_DAY)).select(*IDENTITY, _DAY)
            first = first.join(seen, [*IDENTITY, _DAY], "left_anti")
        write_epoch(first.unionByName(passthrough), out_path, epoch, [_DAY])

    return run(readings, checkpoint, write, available_now=available_now)
