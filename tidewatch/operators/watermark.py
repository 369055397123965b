"""Late-data drops of an event-time watermark, replayed exactly in one batch job.

A Structured Streaming aggregate with ``withWatermark(event_time, delay)``
drops a row in micro-batch k when its window ended at or before the
watermark of the previous batch: the latest event time seen up to batch k-2,
minus the delay. Which rows drop therefore depends on batch boundaries. Given
the batch each row arrived in, the rule can be replayed in batch, so a
stream's history can be audited, or its final table rebuilt, without running
thousands of micro-batches.

All rows of one (region, window, batch) share the verdict, so the replay
first pre-aggregates rows to that grain with a map-side combined aggregate.
Everything after that step (the batch calendar, running maxima, verdicts,
running means) works on those groups, whose number follows regions x
windows x batches, not the number of readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.time import WINDOW_MINUTES

WATERMARK_DELAY_MINUTES = 15
MEASURES = ["temperature", "humidity", "pressure"]


def batch_groups(rows: DataFrame, batch: Column) -> DataFrame:
    """Pre-aggregate rows per (region, window_start, batch).

    ``rows`` carry event_time and window_start (NULL for rows without a valid
    time); they are kept so that every batch of the stream is seen. Each
    group holds its row count, latest event time and per-measure sums and
    counts (a NaN makes the sum NaN, as it makes the mean NaN).
    """
    aggs = [F.count(F.lit(1)).alias("_n"), F.max("event_time").alias("_max_event")]
    for m in MEASURES:
        aggs += [F.sum(F.col(m).cast("double")).alias(f"_s_{m}"), F.count(m).alias(f"_c_{m}")]
    return rows.groupBy("region", "window_start", batch.alias("batch")).agg(*aggs)


def batch_calendar(groups: DataFrame) -> DataFrame:
    """Distinct batches and their 0-based position ``batch_index`` in the stream.

    One row per micro-batch: its size follows the stream's duration, so the
    ordering window runs over a small table.
    """
    keys = groups.select("batch").distinct()
    return keys.withColumn("batch_index", F.dense_rank().over(Window.orderBy("batch")) - 1)


def progress_two_back(groups: DataFrame, scope: Sequence[str] = ("region",)) -> DataFrame:
    """Per scope and batch k: the latest event time seen in batches up to k-2 (NULL before batch 2)."""
    scope = list(scope)
    per_batch = groups.groupBy(*scope, "batch_index").agg(F.max("_max_event").alias("_batch_max"))
    upto_two_back = Window.partitionBy(*scope).orderBy("batch_index").rangeBetween(Window.unboundedPreceding, -2)
    return per_batch.select(*scope, "batch_index", F.max("_batch_max").over(upto_two_back).alias("_progress"))


def mark_late(
    groups: DataFrame,
    scope: Sequence[str] = ("region",),
    delay_minutes: int = WATERMARK_DELAY_MINUTES,
    window_minutes: int = WINDOW_MINUTES,
    name: str = "dropped",
) -> DataFrame:
    """Flag the groups the watermark drops; ``groups`` need window_start, batch_index and _max_event.

    ``scope`` lists the columns one watermark is shared over: ("region",)
    models one query per region, () one query for all regions in ``groups``.
    """
    scope = list(scope)
    window_end = F.col("window_start") + F.expr(f"INTERVAL {window_minutes} MINUTES")
    watermark = F.col("_progress") - F.expr(f"INTERVAL {delay_minutes} MINUTES")
    return (
        groups.join(progress_two_back(groups, scope), [*scope, "batch_index"], "inner")
        .withColumn(name, F.coalesce(window_end <= watermark, F.lit(False)))
        .drop("_progress")
    )


def delay_tradeoff(groups: DataFrame, delays: Sequence[int], window_minutes: int = WINDOW_MINUTES) -> DataFrame:
    """For each candidate delay: readings dropped, windows emitted, and windows revised by later batches.

    The stream's progress (latest event time up to batch k-2) does not depend
    on the delay, so it is computed once; each group is then judged under
    every delay by a generator, not a join.
    """
    window_end = F.col("window_start") + F.expr(f"INTERVAL {window_minutes} MINUTES")
    judged = groups.join(progress_two_back(groups), ["region", "batch_index"], "inner")
    judged = judged.select("*", F.explode(F.array(*[F.lit(d) for d in delays])).alias("delay_minutes"))
    watermark = F.col("_progress") - F.make_interval(mins=F.col("delay_minutes"))
    judged = judged.withColumn("_dropped", F.coalesce(window_end <= watermark, F.lit(False)))
    per_window = judged.groupBy("delay_minutes", "region", "window_start").agg(
        F.sum("_n").alias("_rows"),
        F.sum(F.when(F.col("_dropped"), F.col("_n")).otherwise(0)).alias("_dropped_rows"),
        F.count_if(~F.col("_dropped")).alias("_emissions"),
    )
    return per_window.groupBy("delay_minutes").agg(
        F.sum("_rows").alias("n_readings"),
        F.sum("_dropped_rows").alias("n_dropped"),
        F.count_if(F.col("_emissions") > 0).alias("n_windows"),
        F.count_if(F.col("_emissions") > 1).alias("n_revised_windows"),
        F.sum("_emissions").alias("n_emissions"),
    ).withColumn("delay_minutes", F.col("delay_minutes").cast("int"))


def accepted_means(marked: DataFrame) -> DataFrame:
    """Window means and counts over the accepted groups of each (region, window)."""
    kept = marked.where(~F.col("dropped"))
    aggs = [F.sum("_n").alias("n_readings")]
    for m in MEASURES:
        aggs.append((F.sum(f"_s_{m}") / F.sum(f"_c_{m}")).alias(f"avg_{m}"))
    return kept.groupBy("region", "window_start").agg(*aggs)


def revision_log(marked: DataFrame, value: str = "temperature") -> DataFrame:
    """The change log an update-mode window aggregate emits, one row per window and batch.

    Each batch in which a window gains an accepted row re-emits it with the
    count and mean over all its accepted rows so far: running sums of the
    group partials along the batches of each window.
    """
    kept = marked.where(~F.col("dropped"))
    upto = Window.partitionBy("region", "window_start").orderBy("batch_index").rowsBetween(Window.unboundedPreceding, 0)
    n_values = F.sum(f"_c_{value}").over(upto)
    return kept.select(
        "region",
        "window_start",
        F.col("batch").alias("batch_id"),
        F.sum("_n").over(upto).alias("n_readings"),
        F.when(n_values > 0, F.sum(f"_s_{value}").over(upto) / n_values).alias(f"avg_{value}"),
    )
