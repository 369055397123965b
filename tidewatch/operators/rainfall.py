"""Hourly rainfall: collapse corrected reports and attach them to windows.

Reports can be corrected later, repeated, or carry NULL (unknown, not zero).
The latest report of a region-hour wins; on a tie of report time the larger
value wins, NULL ranking lowest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_reports(rain: DataFrame) -> DataFrame:
    """One row per (region, hour): the latest correction and the number of reports.

    ``max`` of (reported_at, rainfall_mm) is one hash aggregate; struct order
    puts a NULL value below any number on a tie of report time.
    """
    return rain.groupBy("region", "hour").agg(
        F.max(F.struct("reported_at", "rainfall_mm")).alias("_l"),
        F.count(F.lit(1)).alias("n_reports"),
    ).select("region", "hour", F.col("_l.rainfall_mm").alias("rainfall_mm"), F.col("_l.reported_at").alias("reported_at"), "n_reports")


def attach_rainfall(windows: DataFrame, rain: DataFrame) -> DataFrame:
    """Add ``rainfall`` (and ``has_report``) to rows keyed by region and hour.

    A left join after aggregation: every window stays exactly once, since
    reports are first collapsed to one per key. Both sides are aggregates,
    so the shuffle moves window counts, not readings.
    """
    latest = latest_reports(rain).select("region", "hour", F.col("rainfall_mm").alias("rainfall"), F.lit(True).alias("has_report"))
    return windows.join(latest, ["region", "hour"], "left").withColumn(
        "has_report", F.coalesce(F.col("has_report"), F.lit(False))
    )


def rainfall_coverage(windows_with_rain: DataFrame) -> DataFrame:
    """Per region: windows, windows with no report, windows whose latest report is NULL."""
    return windows_with_rain.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_windows"),
        F.count_if(~F.col("has_report")).alias("n_no_report"),
        F.count_if(F.col("has_report") & F.col("rainfall").isNull()).alias("n_null_rainfall"),
    )


def report_latency(rain: DataFrame) -> DataFrame:
    """Per region: how long after an hour ends its rainfall is first reported and last corrected.

    Delays are seconds from the end of the reported hour; an hour is
    corrected when it has reports at more than one time. Percentiles are
    exact (smallest delay with at least q of the hours at or below it).
    """
    hour_end = F.try_to_timestamp(F.concat(F.col("hour"), F.lit(":00:00")), F.lit("yyyy-MM-dd HH:mm:ss")) + F.expr("INTERVAL 1 HOUR")
    per_hour = rain.where(F.col("hour").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}$")).groupBy("region", "hour").agg(
        F.min("reported_at").alias("_first"),
        F.max("reported_at").alias("_last"),
        F.count_distinct("reported_at").alias("_times"),
        F.count(F.lit(1)).alias("_reports"),
        F.first(hour_end).alias("_end"),
    ).where(F.col("_end").isNotNull())
    first = F.unix_seconds("_first") - F.unix_seconds("_end")
    last = F.unix_seconds("_last") - F.unix_seconds("_end")
    per_hour = per_hour.select("region", "_times", "_reports", first.alias("first_delay"), last.alias("last_delay"))
    return per_hour.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.sum("_reports").alias("n_reports"),
        F.count_if(F.col("_times") > 1).alias("n_corrected_hours"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY first_delay)").cast("bigint").alias("p50_first_delay_seconds"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY first_delay)").cast("bigint").alias("p95_first_delay_seconds"),
        F.max("last_delay").alias("max_last_delay_seconds"),
    )
