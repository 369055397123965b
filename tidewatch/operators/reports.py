"""Region, zone and hour reports over counted readings (valid time, mapped region)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.time import hour_label
from tidewatch.operators.readings import clean, finite, missing_sensor, out_of_range


def _hour(df: DataFrame) -> DataFrame:
    return df.withColumn("hour", hour_label("event_time"))


def _subtotals(counted_rows: DataFrame, *sums: Column) -> DataFrame:
    """Sums by zone, region and hour with subtotals. Only hourly sums, not readings, are copied to the levels."""
    hourly = _hour(counted_rows).groupBy("zone", "region", "hour").agg(F.count(F.lit(1)).alias("n_readings"), *sums)
    return hourly.rollup("zone", "region", "hour").agg(*[F.sum(c).alias(c) for c in hourly.columns[3:]])


def quality_error_rates(counted_rows: DataFrame) -> DataFrame:
    """Quality-rule counts and error rate by zone, region and hour with subtotals (a rollup)."""
    bad_t, no_id = out_of_range(), missing_sensor()
    counts = {"n_out_of_range": bad_t, "n_missing_sensor": no_id, "_bad": bad_t | no_id}
    levels = _subtotals(counted_rows, *[F.count_if(c).alias(name) for name, c in counts.items()])
    return levels.withColumn("error_rate", F.try_divide("_bad", "n_readings")).where("n_readings > 0").drop("_bad")


def zone_region_hour_rollup(counted_rows: DataFrame) -> DataFrame:
    """Readings and clean-temperature mean by zone, region and hour with subtotals."""
    t = clean("temperature")
    levels = _subtotals(counted_rows, F.count(t).alias("n_clean"), F.sum(t.cast("double")).alias("_sum"))
    return levels.withColumn("avg_temperature", F.try_divide("_sum", "n_clean")).drop("_sum")


def hourly_region_summary(counted_rows: DataFrame) -> DataFrame:
    """Per region and event hour: readings, distinct sensors, clean-temperature range and means."""
    t = clean("temperature")
    return _hour(counted_rows).groupBy("region", "hour").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_distinct("sensor_id").alias("n_sensors"),
        F.min(t).alias("min_temperature"),
        F.max(t).alias("max_temperature"),
        F.avg(t).alias("avg_temperature"),
        F.avg(finite("humidity")).alias("avg_humidity"),
    )


def daily_region_trends(counted_rows: DataFrame) -> DataFrame:
    """Daily means per region and the change of mean temperature from the calendar day before.

    The day-over-day step is a window over the aggregated days of a region.
    """
    daily = counted_rows.groupBy("region", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.avg(clean("temperature")).alias("avg_temperature"),
        F.avg(finite("humidity")).alias("avg_humidity"),
        F.avg(finite("pressure")).alias("avg_pressure"),
    )
    w = Window.partitionBy("region").orderBy("day")
    prev_day, prev_t = F.lag("day").over(w), F.lag("avg_temperature").over(w)
    return daily.withColumn(
        "temperature_change",
        F.when(prev_day == F.date_sub("day", 1), F.col("avg_temperature") - prev_t),
    )
