"""Five-minute window aggregates of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.risk import flood_risk
from tidewatch.functions.time import WINDOW_MINUTES, hour_of_text, time_label, window_start
from tidewatch.operators.rainfall import attach_rainfall
from tidewatch.operators.readings import timed
from tidewatch.schemas import V1_COLUMNS

MEASURES = ["temperature", "humidity", "pressure"]


def with_window(df: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Add ``window_start`` of the epoch-aligned window [start, start + minutes)."""
    return df.withColumn("window_start", window_start("event_time", minutes))


def window_means(df: DataFrame, keys: list[str]) -> DataFrame:
    """Means of the three measures and the row count per ``keys``.

    Means are doubles over the float values; NULLs are skipped and one NaN
    makes the mean NaN. Weighted by reading, not by sensor. The hash
    aggregate combines map-side, which absorbs a busy region.
    """
    return df.groupBy(*keys).agg(
        *[F.avg(m).alias(f"avg_{m}") for m in MEASURES],
        F.count(F.lit(1)).alias("n_readings"),
    )


def to_metrics(windows: DataFrame, rain: DataFrame) -> DataFrame:
    """Window means (region, window_start, avg_*) as scored v1 rows.

    The key texts come from the window start; rainfall is the hour's latest
    report; risk is computed from the double means and only then narrowed.
    """
    keyed = windows.withColumn("timestamp", time_label("window_start")).withColumn("hour", hour_of_text("timestamp"))
    scored = attach_rainfall(keyed, rain).withColumn("flood_risk", flood_risk())
    return scored.select(
        *[F.col(c).cast("float").alias(c) if c.startswith("avg_") or c == "flood_risk" else F.col(c) for c in V1_COLUMNS]
    )


def window_averages(readings: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Per region text (as sent) and window: the three means and the reading count."""
    rows = with_window(timed(readings).where(F.col("region").isNotNull()), minutes)
    out = window_means(rows, ["region", "window_start"])
    return out.select(
        "region",
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {minutes} MINUTES")).alias("window_end"),
        "avg_temperature",
        "avg_humidity",
        "avg_pressure",
        "n_readings",
    )


def window_partials(counted_rows: DataFrame, by: str = "batch_id") -> DataFrame:
    """Mergeable partial sums per region, window and ``by`` (the landing batch).

    Summing a window's partials over ``by`` and dividing sum by count gives
    the window mean exactly as the single-pass aggregate does, so edge sites
    can pre-aggregate and a central job can merge.
    """
    rows = with_window(counted_rows)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for m in MEASURES:
        aggs += [F.sum(F.col(m).cast("double")).alias(f"sum_{m}"), F.count(m).alias(f"n_{m}")]
    return rows.groupBy("region", "window_start", by).agg(*aggs)


def merge_partials(partials: DataFrame) -> DataFrame:
    """Combine partials into window means (the inverse of ``window_partials``)."""
    aggs = [F.sum("n_rows").alias("n_readings")]
    for m in MEASURES:
        aggs += [(F.sum(f"sum_{m}") / F.sum(f"n_{m}")).alias(f"avg_{m}")]
    return partials.groupBy("region", "window_start").agg(*aggs)


def window_calendar(zones: DataFrame, start: str, end: str, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Every (region, window_start) of the map within [start, end), UTC texts; one generator per region."""
    step = F.expr(f"INTERVAL {minutes} MINUTES")
    first = F.to_timestamp(F.lit(start))
    last = F.to_timestamp(F.lit(end)) - step
    return zones.select("region", F.explode(F.sequence(first, last, step)).alias("window_start"))


def coverage_gaps(counted_rows: DataFrame, zones: DataFrame, start: str, end: str) -> DataFrame:
    """Mapped regions' windows in [start, end) that hold no reading at all."""
    covered = with_window(counted_rows).select("region", "window_start").distinct()
    return window_calendar(zones, start, end).join(covered, ["region", "window_start"], "left_anti")
