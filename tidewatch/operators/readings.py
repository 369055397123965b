"""Reading-level operators: event time, region routing and data-quality rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.time import event_time

# Plausible temperature range in °C; both bounds are valid readings.
MIN_TEMPERATURE = -50.0
MAX_TEMPERATURE = 70.0


def with_event_time(readings: DataFrame, text: str = "timestamp") -> DataFrame:
    """Add ``event_time``, the strictly parsed timestamp (NULL when malformed)."""
    return readings.withColumn("event_time", event_time(text))


def timed(readings: DataFrame) -> DataFrame:
    """Readings with a valid event time; repeats are kept."""
    return with_event_time(readings).where(F.col("event_time").isNotNull())


def region_map(zones: DataFrame, *cols: str) -> DataFrame:
    """The region map to join with: region plus ``cols``. Spark broadcasts it while it is small."""
    return zones.select("region", *cols)


def routed(readings: DataFrame, zones: DataFrame, *cols: str) -> DataFrame:
    """Readings whose region equals a mapped region exactly, with the map's ``cols``.

    No trimming, case folding or Unicode normalisation: a region the map
    does not spell exactly gets no job. The map is broadcast, so a region
    holding a large share of readings causes no join skew.
    """
    return readings.join(region_map(zones, *cols), "region", "inner")


def unrouted(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Readings the region map does not route, NULL regions included."""
    return readings.join(region_map(zones), "region", "left_anti")


def counted(readings: DataFrame, zones: DataFrame, *cols: str) -> DataFrame:
    """Readings with a valid event time and an exactly mapped region."""
    return routed(timed(readings), zones, *cols)


def is_clean(t: Column | str) -> Column:
    """Temperature present, not NaN and within the plausible range."""
    t = F.col(t) if isinstance(t, str) else t
    return t.isNotNull() & ~F.isnan(t) & t.between(MIN_TEMPERATURE, MAX_TEMPERATURE)


def clean(t: Column | str) -> Column:
    """The value when clean, else NULL (for aggregates over clean values)."""
    t = F.col(t) if isinstance(t, str) else t
    return F.when(is_clean(t), t)


def finite(c: Column | str) -> Column:
    """The value when present and not NaN, else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def out_of_range(t: Column | str = "temperature") -> Column:
    """Quality rule: temperature NaN or outside [-50, 70]. NULL is not a violation."""
    t = F.col(t) if isinstance(t, str) else t
    return F.coalesce(F.isnan(t) | (t < MIN_TEMPERATURE) | (t > MAX_TEMPERATURE), F.lit(False))


def missing_sensor(c: str = "sensor_id") -> Column:
    """Quality rule: the sensor id is a critical field and must be present."""
    return F.col(c).isNull()


def quality_flags(readings: DataFrame) -> DataFrame:
    """Every reading, unchanged, with one boolean per rule. Rows are flagged, never dropped."""
    return readings.withColumn("temperature_out_of_range", out_of_range()).withColumn(
        "missing_sensor_id", missing_sensor()
    )


def quality_totals() -> list[Column]:
    """Rule totals as aggregate columns, for an observation on the flagged rows."""
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("temperature_out_of_range")).alias("n_out_of_range"),
        F.count_if(F.col("missing_sensor_id")).alias("n_missing_sensor_id"),
    ]
