"""Arrival lateness: how far behind event time readings reach the landing job.

Lateness is a clock (arrival or broker time) minus the event time, in whole
seconds; it is not clamped, so events stamped ahead of their arrival give
negative values. The profile guides the watermark delay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.time import lateness_seconds
from tidewatch.operators.readings import timed

# Percentiles the lateness profile reports, and their output names.
PROFILE = [(0.5, "median_lateness"), (0.95, "p95_lateness"), (0.99, "p99_lateness"), (0.999, "p999_lateness")]
# Candidate watermark delays in minutes and the share of events they must cover.
CANDIDATE_DELAYS = [5, 10, 15, 20, 25, 30]
COVERAGE_TARGET = 0.95


def with_lateness(readings: DataFrame, clock: str = "arrival_time") -> DataFrame:
    """Readings with a valid event time and their ``lateness`` in seconds."""
    return timed(readings).withColumn("lateness", lateness_seconds(clock, "event_time"))


def approx_profile(lateness: DataFrame, accuracy: int = 50_000) -> DataFrame:
    """One row of approximate percentiles, from one shared sketch.

    ``percentile_approx`` returns an input value whose rank is within
    N / ``accuracy`` of the exact one; the sketch is merged map-side, so the
    pass is a single partial + final aggregate.
    """
    qs = F.array(*[F.lit(q) for q, _ in PROFILE])
    sketch = F.percentile_approx("lateness", qs, accuracy)
    return lateness.agg(sketch.alias("_p")).select(
        *[F.col("_p")[i].cast("bigint").alias(name) for i, (_, name) in enumerate(PROFILE)]
    )


def discrete_percentile(col: str, q: float) -> Column:
    """Exact discrete percentile: the smallest value L with at least q * n values <= L.

    The aggregate keeps a count per distinct value and merges map-side, so
    its state follows the number of distinct lateness seconds, not rows.
    """
    return F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY {col})")


def exact_profile(lateness: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Exact p50 / p95 / p99 / p99.9 of lateness and the row count, per ``group``."""
    aggs = [F.count(F.lit(1)).alias("n_readings")] + [
        discrete_percentile("lateness", q).cast("bigint").alias(name) for q, name in PROFILE
    ]
    return lateness.groupBy(*group).agg(*aggs)


def profile_of_counts(counts: DataFrame, *group: str) -> DataFrame:
    """The exact profile from a table of ``lateness`` seconds and how often each occurs (``n``), per ``group``.

    The value of rank ceil(q * n) is the first whose running count reaches it.
    """
    upto = Window.partitionBy(*group).orderBy("lateness").rangeBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumns({"_rank": F.sum("n").over(upto), "_all": F.sum("n").over(Window.partitionBy(*group))})
    reached = lambda q: F.col("_rank") * 1000 >= F.col("_all") * round(q * 1000)
    return ranked.groupBy(*group).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_readings"), *[F.min(F.when(reached(q), F.col("lateness"))).alias(name) for q, name in PROFILE]
    )


def minute_histogram(lateness: DataFrame) -> DataFrame:
    """Readings per whole lateness minute (floor, so -1 holds -60..-1 s) and the cumulative share.

    The histogram has one row per occurring minute, a size set by the spread
    of lateness rather than the volume; the running share is a window over it.
    """
    hist = lateness.groupBy(F.floor(F.col("lateness") / 60).cast("bigint").alias("lateness_minute")).agg(
        F.count(F.lit(1)).alias("n_readings")
    )
    upto = Window.orderBy("lateness_minute").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    return hist.select(
        "lateness_minute",
        "n_readings",
        (F.sum("n_readings").over(upto) / F.sum("n_readings").over(everything)).alias("cumulative_share"),
    )


def watermark_coverage(
    lateness: DataFrame, delays: Sequence[int] = CANDIDATE_DELAYS, target: float = COVERAGE_TARGET
) -> DataFrame:
    """Share of readings each candidate delay covers, and the smallest delay meeting ``target``.

    One aggregate counts all delays at once; negative lateness is covered.
    """
    shares = lateness.agg(
        *[F.try_divide(F.count_if(F.col("lateness") <= d * 60), F.count(F.lit(1))).alias(f"d{d}") for d in delays]
    )
    rows = shares.select(
        F.explode(
            F.array(*[F.struct(F.lit(d).alias("delay_minutes"), F.col(f"d{d}").alias("coverage")) for d in delays])
        ).alias("r")
    ).select("r.delay_minutes", "r.coverage")
    best = F.min(F.when(F.col("coverage") >= target, F.col("delay_minutes"))).over(Window.partitionBy())
    return rows.select(
        "delay_minutes",
        "coverage",
        F.coalesce(F.col("delay_minutes") == best, F.lit(False)).alias("recommended"),
    )


def clock_skew(lateness: DataFrame) -> DataFrame:
    """Sensors with readings stamped ahead of arrival; such readings push watermarks forward."""
    ahead = F.col("lateness") < 0
    return (
        lateness.groupBy("sensor_id")
        .agg(
            F.count_if(ahead).alias("n_ahead"),
            F.max(F.when(ahead, -F.col("lateness"))).alias("max_ahead_seconds"),
            F.count(F.lit(1)).alias("n_readings"),
        )
        .where(F.col("n_ahead") > 0)
    )
