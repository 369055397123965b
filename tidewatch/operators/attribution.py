"""What each reading contributes to the flood risk of its window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.risk import FEATURES, flood_risk
from tidewatch.functions.time import hour_of_text, time_label
from tidewatch.operators.rainfall import latest_reports
from tidewatch.operators.windows import MEASURES, with_window

#: Values that a sum cannot give back once they are in it.
LASTING = ("NaN", "Infinity", "-Infinity")


def _lasting(measure: str) -> list[Column]:
    """For each lasting value, 1 where the measure has it."""
    return [F.col(measure).cast("double").eqNullSafe(F.lit(float(v))).cast("long") for v in LASTING]


def _ordinary(measure: str) -> Column:
    value = F.col(measure).cast("double")
    return F.when(~value.isin(*map(float, LASTING)), value).otherwise(0.0)


def _mean_of_others(measure: str) -> Column:
    """Mean of a window's other readings: the window's sum less the reading's own value."""
    mean = (F.col(f"_sum_{measure}") - _ordinary(measure)) / F.nullif(F.col("_n") - 1, F.lit(0))
    for value, own in zip(LASTING, _lasting(measure)):
        mean += F.when(F.col(f"_{value}_{measure}") > own, float(value)).otherwise(0.0)
    return mean


def risk_shares(readings: DataFrame, rain: DataFrame) -> DataFrame:
    """``readings`` with their window's key, its ``flood_risk`` and ``risk_without`` the reading.

    Readings have an event time and all three measures. Windows are summed up
    once, and each reading is taken out of the sums again, so a busy window is
    never compared reading by reading. ``risk_without`` is NULL for the only
    reading of a window; both are NULL without a known rainfall.
    ``rainfall_reported_at`` names the report used.
    """
    rows = with_window(readings)
    sums = [F.count(F.lit(1)).alias("_n")]
    for m in MEASURES:
        sums += [F.avg(m).alias(f"avg_{m}"), F.sum(_ordinary(m)).alias(f"_sum_{m}")]
        sums += [F.sum(found).alias(f"_{value}_{m}") for value, found in zip(LASTING, _lasting(m))]
    windows = rows.groupBy("region", "window_start").agg(*sums)
    windows = windows.withColumn("_timestamp", time_label("window_start")).withColumn("hour", hour_of_text("_timestamp"))
    reports = latest_reports(rain).select(
        "region", "hour", F.col("rainfall_mm").alias("rainfall"), F.col("reported_at").alias("rainfall_reported_at")
    )
    joined = rows.join(windows.join(reports, ["region", "hour"], "left"), ["region", "window_start"])
    without = flood_risk(*[_mean_of_others(m) for m in MEASURES], FEATURES[-1])
    return joined.withColumns({"timestamp": F.col("_timestamp"), "flood_risk": flood_risk(), "risk_without": without}).select(
        *readings.columns, "hour", "flood_risk", "risk_without", "rainfall_reported_at"
    )
