"""Jobs that profile arrival lateness and audit the watermark's late-data drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import lateness as lt
from tidewatch.operators import readings as rd
from tidewatch.operators.watermark import batch_calendar, batch_groups, delay_tradeoff, mark_late, revision_log
from tidewatch.operators.windows import with_window
from tidewatch.plans.common import Tables
from tidewatch.session import work_path
from tidewatch.sources.tables import BATCH_BYTES, stream_table
from tidewatch.streaming.common import drain
from tidewatch.streaming.lateness import SUMMARY, summary_stream
from tidewatch.streaming.lateness import lateness_profile_stream as start_lateness_stream


def lateness_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50 / p95 / p99 / p99.9 of lateness over all landed readings, one pass."""
    return lt.approx_profile(lt.with_lateness(Tables(spark, root).sensor_readings))


def lateness_profile_daily(spark: SparkSession, root: str) -> DataFrame:
    """Exact (discrete) lateness percentiles over all landed readings."""
    return lt.exact_profile(lt.with_lateness(Tables(spark, root).sensor_readings))


def lateness_from_summaries(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Exact lateness percentiles per zone and day of arrival, answered from hourly summaries alone.

    Readings that came since the last call with the same ``folder`` are summarised
    first; earlier ones are not read again.
    """
    zones = Tables(spark, root).region_zones
    folder = folder or work_path(spark, "lateness_summaries")
    drain(summary_stream(stream_table(spark, root, "sensor_readings"), f"{folder}/summaries", f"{folder}/checkpoint"))
    summaries = rd.routed(spark.read.schema(SUMMARY).parquet(f"{folder}/summaries"), zones, "zone")
    counts = summaries.groupBy("zone", F.to_date("hour").alias("day"), "lateness").agg(F.sum("n").alias("n"))
    return lt.profile_of_counts(counts, "zone", "day")


def lateness_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Exact lateness percentiles per mapped region: each region's stream has its own watermark."""
    t = Tables(spark, root)
    rows = rd.routed(lt.with_lateness(t.sensor_readings), t.region_zones)
    return lt.exact_profile(rows, ["region"])


def lateness_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Exact lateness percentiles per processing zone: the delay a zone-wide query would need."""
    t = Tables(spark, root)
    rows = rd.routed(lt.with_lateness(t.sensor_readings), t.region_zones, "zone")
    return lt.exact_profile(rows, ["zone"])


def lateness_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Readings per whole lateness minute and the cumulative share, to read the coverage of any delay."""
    return lt.minute_histogram(lt.with_lateness(Tables(spark, root).sensor_readings))


def clock_skew_report(spark: SparkSession, root: str) -> DataFrame:
    """Sensors with readings stamped ahead of their arrival, which would push a watermark forward."""
    return lt.clock_skew(lt.with_lateness(Tables(spark, root).sensor_readings))


def watermark_tuning_report(spark: SparkSession, root: str) -> DataFrame:
    """Coverage of each candidate delay (5 to 30 minutes) and the smallest one covering 95% of readings."""
    return lt.watermark_coverage(lt.with_lateness(Tables(spark, root).sensor_readings))


def lateness_profile_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the running-percentile stream over the landed messages and return its summary row."""
    Tables(spark, root)
    envelopes = stream_table(spark, root, "reading_messages", max_bytes_per_trigger=BATCH_BYTES)
    summary = work_path(spark, "lateness_summary")
    drain(start_lateness_stream(envelopes, summary, work_path(spark, "checkpoints", "lateness_profile")))
    return spark.read.parquet(summary)


def _counted_groups(spark: SparkSession, root: str) -> DataFrame:
    """Counted readings pre-aggregated per (region, window, landing batch), with the batch's stream position.

    Micro-batch k is the k-th distinct landing batch_id of all readings. The
    groups are written once: calendar, progress and verdicts all start from
    them, and the readings are scanned a single time.
    """
    t = Tables(spark, root)
    grouped = batch_groups(with_window(rd.with_event_time(t.sensor_readings)), F.col("batch_id"))
    path = work_path(spark, "batch_groups")
    grouped.write.parquet(path)
    groups = spark.read.schema(grouped.schema).parquet(path)
    counted = rd.routed(groups.where(F.col("window_start").isNotNull()), t.region_zones)
    return counted.join(batch_calendar(groups), "batch")


def _replayed(spark: SparkSession, root: str, scope: tuple[str, ...]) -> DataFrame:
    """Landing-batch groups of counted readings, flagged where the watermark drops them."""
    return mark_late(_counted_groups(spark, root), scope)


def watermark_revision_cost(spark: SparkSession, root: str) -> DataFrame:
    """Per candidate delay: readings dropped, windows emitted, and windows later batches revise.

    A short delay drops more late readings; a long one keeps windows open
    and re-emits them more often. Read next to the coverage report.
    """
    return delay_tradeoff(_counted_groups(spark, root), lt.CANDIDATE_DELAYS)


def watermark_drop_report(spark: SparkSession, root: str) -> DataFrame:
    """Per region and window: readings a 15-minute, per-region watermark would silently drop."""
    marked = _replayed(spark, root, ("region",))
    return marked.groupBy("region", "window_start").agg(
        F.sum("_n").alias("n_readings"),
        F.sum(F.when(~F.col("dropped"), F.col("_n")).otherwise(0)).alias("n_accepted"),
        F.sum(F.when(F.col("dropped"), F.col("_n")).otherwise(0)).alias("n_dropped"),
    )


def window_revision_log(spark: SparkSession, root: str) -> DataFrame:
    """The update-mode change log of window means, replayed from the landing batches."""
    return revision_log(_replayed(spark, root, ("region",)))


def shared_watermark_loss_report(spark: SparkSession, root: str) -> DataFrame:
    """Per region: drops under its own watermark versus one watermark shared by all regions."""
    own = _replayed(spark, root, ("region",))
    both = mark_late(own, (), name="dropped_shared")
    return both.groupBy("region").agg(
        F.sum("_n").alias("n_readings"),
        F.sum(F.when(F.col("dropped"), F.col("_n")).otherwise(0)).alias("n_dropped_own"),
        F.sum(F.when(F.col("dropped_shared"), F.col("_n")).otherwise(0)).alias("n_dropped_shared"),
    )
