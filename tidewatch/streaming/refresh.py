"""Scored window metrics kept up to date from new messages alone.

Each micro-batch validates the messages that have not come before, adds up their
values per region and window, and stores these sums under its epoch. A window's
means follow from its sums over all epochs, so only the sums of changed windows
are read again, never a message. Changed windows are scored and upserted.

What counts as too late is a rule of its own. Rules keep what they need to know
about earlier batches, a few rows per region, in the same folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.functions.time import WINDOW_MINUTES
from tidewatch.operators.readings import routed
from tidewatch.operators.validation import validate
from tidewatch.operators.watermark import WATERMARK_DELAY_MINUTES, accepted_means, batch_calendar, batch_groups, mark_late
from tidewatch.operators.windows import to_metrics, with_window
from tidewatch.schemas import V1_KEY, V1_LAYOUT
from tidewatch.sources.keyed import in_range, upsert
from tidewatch.streaming.common import EPOCH, Versions, read_epochs, run, write_epoch
from tidewatch.streaming.offsets import each_once

#: Takes a batch's validated messages (folder, epoch) and gives the groups of window sums to count.
Rule = Callable[[DataFrame, str, int], DataFrame]


def everything(zones: DataFrame) -> Rule:
    """Count all readings of mapped regions, however late."""
    return lambda checked, folder, epoch: routed(batch_groups(with_window(checked), F.lit(epoch)), zones)


def watermark_by_minute(regions: Sequence[str], shared: bool) -> Rule:
    """Count what a stream with a micro-batch per minute of broker time accepts for ``regions``.

    One watermark per region or one for all. Of earlier minutes only the latest
    event time is kept.
    """

    def accept(checked: DataFrame, folder: str, epoch: int) -> DataFrame:
        region = F.when(F.col("region").isin(list(regions)), F.col("region"))
        groups = batch_groups(with_window(checked.withColumn("region", region)), F.date_trunc("minute", "msg_time"))
        progress = groups.groupBy("region", "batch").agg(F.max("_max_event").alias("_max_event"))
        write_epoch(progress, f"{folder}/progress", epoch)
        earlier = read_epochs(progress, f"{folder}/progress").where(F.col(EPOCH) < epoch).drop(EPOCH)
        rows = groups.unionByName(earlier, allowMissingColumns=True)
        timed = rows.where("region IS NOT NULL AND _max_event IS NOT NULL").join(batch_calendar(rows), "batch")
        return mark_late(timed, () if shared else ("region",)).where("_n > 0 AND NOT dropped")

    return accept


def own_limits(spark: SparkSession, zones: DataFrame, delay_minutes: int = WATERMARK_DELAY_MINUTES) -> Rule:
    """Count readings of mapped regions unless their window ended ``delay_minutes`` before the region's newest event.

    Newest among the messages with an earlier broker time, so the size of batches
    doesn't matter as long as they come in that order. Between batches a region
    keeps its newest event times up to and at its last message.
    """

    def accept(checked: DataFrame, folder: str, epoch: int) -> DataFrame:
        progress = Versions(spark, f"{folder}/progress", "region string, batch timestamp, _max_event timestamp")
        groups = routed(batch_groups(with_window(checked.where("is_valid")), F.col("msg_time")), zones)
        rows = groups.unionByName(progress.before(epoch), allowMissingColumns=True).withColumn("_minute", F.date_trunc("minute", "batch"))
        # The newest event before a minute, then before a message inside it: no task orders a whole region.
        per_minute = rows.groupBy("region", "_minute").agg(F.max("_max_event").alias("_newest"))
        minutes = Window.partitionBy("region").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
        inside = Window.partitionBy("region", "_minute").orderBy(F.unix_micros("batch")).rangeBetween(Window.unboundedPreceding, -1)
        known = per_minute.select("region", "_minute", F.max("_newest").over(minutes).alias("_earlier"))
        newest = F.greatest("_earlier", F.max("_max_event").over(inside))
        limit = newest - F.make_dt_interval(mins=F.lit(delay_minutes))
        late = F.coalesce(F.col("window_start") + F.make_dt_interval(mins=F.lit(WINDOW_MINUTES)) <= limit, F.lit(False))
        marked = rows.join(known, ["region", "_minute"]).withColumn("dropped", late)

        last = rows.groupBy("region").agg(F.max("batch").alias("_last"))
        ends = rows.join(last, "region").groupBy("region", (F.col("batch") == F.col("_last")).alias("_at_end"))
        progress.write(ends.agg(F.max("batch").alias("batch"), F.max("_max_event").alias("_max_event")).drop("_at_end"), epoch)
        return marked.where("_n > 0 AND NOT dropped")

    return accept


def refresh_stream(
    spark: SparkSession, envelopes: DataFrame, read_rain: Callable[[], DataFrame], rule: Rule, folder: str, available_now: bool = True
) -> StreamingQuery:
    """Bring the tables of ``folder`` up to date: ``messages`` (valid and rejected ones) and ``metrics_v1``.

    A batch that is run again replaces what it wrote before. Batches without a
    new message leave all tables as they are.
    """

    def write(new: DataFrame, epoch: int) -> None:
        checked = validate(new).withColumn("payload", F.when(~F.col("is_valid"), F.col("payload")))
        write_epoch(checked, f"{folder}/messages", epoch, ["is_valid"])
        sums = rule(read_epochs(checked, f"{folder}/messages").where(F.col(EPOCH) == epoch), folder, epoch)
        sums = sums.groupBy("region", "window_start").agg(*[F.sum(c).alias(c) for c in sums.columns if c.startswith(("_n", "_s_", "_c_"))])
        write_epoch(sums.withColumn("day", F.to_date("window_start").cast("string")), f"{folder}/window_sums", epoch, ["day"])
        stored = read_epochs(sums.withColumn("day", F.lit("")), f"{folder}/window_sums").where(F.col(EPOCH) <= epoch)
        changed = stored.where(F.col(EPOCH) == epoch).select("region", "window_start", "day")
        if changed.isEmpty():
            return
        touched = in_range(stored, changed, ["day"]).join(changed, ["region", "window_start", "day"], "left_semi")
        rows = to_metrics(accepted_means(touched.withColumn("dropped", F.lit(False))), read_rain())
        upsert(spark, rows.withColumn("day", F.substring("hour", 1, 10)), f"{folder}/metrics_v1", V1_KEY, V1_LAYOUT)

    return run(envelopes, f"{folder}/checkpoint", each_once(spark, f"{folder}/received", write), available_now=available_now)
