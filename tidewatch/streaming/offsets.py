"""The messages received so far, kept as ranges of offsets.

A message is known by its topic partition and offset, and a partition hands out
offsets one by one. A few ranges therefore tell which messages have come, however
long ago: they grow with the gaps, not with the messages. A copy that arrives
years later is still recognised, and a gap that stays shows a lost message.

The offsets of a batch are looked at in blocks of ``BLOCK``, so a long backlog of
one partition is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.streaming.common import Versions, run

BLOCK = 1 << 20
RANGES = "msg_partition int, first_offset long, last_offset long, n_rows long"


def joined(ranges: DataFrame, *within: str) -> DataFrame:
    """Ranges that overlap or follow each other as one, with the rows of all; separately for each value of ``within``."""
    order = Window.partitionBy("msg_partition", *within).orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.coalesce(F.col("first_offset") > reached + 1, F.lit(True)).cast("int")
    runs = ranges.withColumn("_gap", gap).withColumn("_run", F.sum("_gap").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("msg_partition", *within, "_run").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), F.sum("n_rows").alias("n_rows")
    ).select("msg_partition", "first_offset", "last_offset", "n_rows")


def ranges_of(messages: DataFrame) -> DataFrame:
    """The ranges of offsets that ``messages`` hold, with their number of rows, copies included."""
    rows = messages.groupBy("msg_partition", "msg_offset").agg(F.count(F.lit(1)).alias("n_rows"))
    single = rows.select("msg_partition", F.col("msg_offset").alias("first_offset"), F.col("msg_offset").alias("last_offset"), "n_rows")
    return joined(joined(single.withColumn("_block", F.expr(f"first_offset div {BLOCK}")), "_block"))


def unseen(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """One row for each of ``messages`` whose offset no range covers.

    Messages and the ranges that reach into their blocks are put in one order of
    offsets, so each message only needs the rows before it.
    """
    cut = messages.withColumn("_block", F.expr(f"msg_offset div {BLOCK}"))
    start = F.col("_block") * BLOCK
    known = (
        cut.select("msg_partition", "_block")
        .distinct()
        .join(ranges, "msg_partition")
        .where((F.col("first_offset") < start + BLOCK) & (F.col("last_offset") >= start))
        .select("msg_partition", "_block", F.greatest("first_offset", start).alias("msg_offset"), F.col("last_offset").alias("_until"))
    )
    order = Window.partitionBy("msg_partition", "_block").orderBy("msg_offset", F.desc_nulls_last("_until"))
    rows = cut.unionByName(known, allowMissingColumns=True).withColumns({
        "_covered": F.max("_until").over(order.rowsBetween(Window.unboundedPreceding, 0)),
        "_before": F.lag(F.when(F.col("_until").isNull(), F.col("msg_offset"))).over(order),
    })
    new = F.coalesce(F.col("msg_offset") > F.col("_covered"), F.lit(True)) & ~F.col("msg_offset").eqNullSafe(F.col("_before"))
    return rows.where(F.col("_until").isNull() & new).select(*messages.columns)


def received(spark: SparkSession, path: str) -> Versions:
    """The ranges kept under ``path``."""
    return Versions(spark, path, RANGES)


def each_once(
    spark: SparkSession, ranges_path: str, write: Callable[[DataFrame, int], None]
) -> Callable[[DataFrame, int], None]:
    """A batch function that hands ``write`` only messages that have not come before.

    The ranges are brought up to date last. If ``write`` fails, the batch is run
    again with the same messages.
    """
    ranges = received(spark, ranges_path)

    def run_batch(batch: DataFrame, epoch: int) -> None:
        before = ranges.before(epoch)
        write(unseen(batch, before), epoch)
        ranges.write(joined(before.unionByName(ranges_of(batch))), epoch)

    return run_batch


def offset_stream(spark: SparkSession, envelopes: DataFrame, ranges_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the ranges of all offsets received, without the messages."""
    return run(envelopes.select("msg_partition", "msg_offset"), checkpoint, each_once(spark, ranges_path, lambda new, epoch: None), available_now=available_now)


def audit(ranges: DataFrame) -> DataFrame:
    """Every unbroken run of offsets with its copies and the number of offsets missing before it."""
    before = F.lag("last_offset").over(Window.partitionBy("msg_partition").orderBy("first_offset"))
    length = F.col("last_offset") - F.col("first_offset") + 1
    return ranges.select(
        "msg_partition", "first_offset", "last_offset", (F.col("n_rows") - length).alias("n_copies"), (F.col("first_offset") - before - 1).alias("missing_before")
    )
