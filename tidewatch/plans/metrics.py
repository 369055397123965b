"""Jobs over the stored metrics: the keyed table, its change log, serving queries, alerts, migration."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.time import TIME_FORMAT
from tidewatch.operators import metrics as mt
from tidewatch.operators.comparison import departures
from tidewatch.operators.ordering import position_desc
from tidewatch.operators.readings import region_map
from tidewatch.plans.common import Tables
from pyspark.sql.types import StringType, StructField, StructType

from tidewatch.schemas import METRICS_V1, V1_COLUMNS, V1_KEY, V1_LAYOUT, V1_STORED
from tidewatch.session import work_path
from tidewatch.sources.keyed import read_keyed, table_exists, upsert, write_keyed, writers
from tidewatch.sources.tables import BATCH_BYTES, stream_table
from tidewatch.streaming.common import drain, read_epochs
from tidewatch.streaming.metrics import alert_stream, deliver_stream, upsert_stream

# The migrated history is sparse (a few windows per region and day), so it is
# laid out by region and month; a folder per (region, hour) would hold one or
# two rows. Compaction brings tables with daily folders to the same layout.
MIGRATED_PARTITIONS = ("region", "month")
DAILY_PARTITIONS = ("region", "day")
# Folder columns of a period are prefixes of the hour text.
PERIODS = {"month": 7, "day": 10}
# The live metrics table keeps this many days; older rows go to the archive.
RETENTION_DAYS = 90
# Change-log batches before this one form the stored table the upsert example starts from.
UPSERT_SPLIT_BATCH = 1440
LOOKUP_REGION = "Meruna"
LOOKUP_HOURS = ("2025-05-01 00", "2025-05-31 23")


def _day_bucket() -> F.Column:
    return F.substring("timestamp", 1, 10)


def stored(rows: DataFrame) -> DataFrame:
    """v1 rows with the ``day`` folder column of the job layout."""
    return rows.select(*V1_COLUMNS).withColumn("day", F.substring("hour", 1, 10))


def read_v1(spark: SparkSession, path: str) -> DataFrame:
    """A job-written v1 table, as its logical columns."""
    return read_keyed(spark, path, V1_STORED).select(*V1_COLUMNS)


def scan_metrics_table(spark: SparkSession, root: str) -> DataFrame:
    """The whole v0 table with its declared schema; values unchanged."""
    return Tables(spark, root).sensor_metrics


def compact_metric_updates(spark: SparkSession, root: str) -> DataFrame:
    """Latest write of each window key from the change log."""
    return mt.compact_updates(Tables(spark, root).metric_updates)


def upsert_metric_updates(spark: SparkSession, root: str, split_batch: int = UPSERT_SPLIT_BATCH) -> DataFrame:
    """Build the keyed table from early change-log batches, then upsert the later ones into it."""
    updates = Tables(spark, root).metric_updates
    target = mt.compact_updates(updates.where(F.col("batch_id") < split_batch)).select(*V1_COLUMNS)
    new = mt.compact_updates(updates.where(F.col("batch_id") >= split_batch)).select(*V1_COLUMNS)
    path = work_path(spark, "metrics_v1")
    write_keyed(stored(target), path, V1_LAYOUT)
    upsert(spark, stored(new), path, V1_KEY, V1_LAYOUT)
    return read_v1(spark, path)


def stream_upsert_metric_updates(spark: SparkSession, root: str) -> DataFrame:
    """Stream the change log into the keyed table; each key ends at its latest write."""
    Tables(spark, root)
    path = work_path(spark, "metrics_v1")
    updates = stream_table(spark, root, "metric_updates", max_bytes_per_trigger=BATCH_BYTES)
    updates = updates.withColumn("day", F.substring("hour", 1, 10))
    drain(upsert_stream(spark, updates, path, work_path(spark, "checkpoints", "upsert_stream"), V1_LAYOUT))
    return spark.read.parquet(path).select(*V1_COLUMNS)


def deliver_metrics_to_keyed_store(
    spark: SparkSession, root: str, file_format: str = "parquet", options: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream changed windows into a store that replaces rows by key, and return all that it received.

    ``file_format`` and ``options`` name the store, such as a database connector's.
    By default a Parquet folder takes its place and keeps every row sent.
    """
    Tables(spark, root)
    options = options or {"path": work_path(spark, "delivered_metrics")}
    updates = stream_table(spark, root, "metric_updates")
    drain(deliver_stream(updates, work_path(spark, "checkpoints", "deliver_metrics"), file_format, options))
    return spark.read.format(file_format).options(**options).load().select("batch_id", *V1_COLUMNS)


def region_metrics_lookup(spark: SparkSession, root: str, region: str = LOOKUP_REGION) -> DataFrame:
    """One region's stored metrics, newest first (the filter reaches the Parquet scan)."""
    rows = Tables(spark, root).sensor_metrics.where(F.col("region") == region)
    rows = rows.select("region", "timestamp", "avg_temperature", "flood_risk")
    return position_desc(rows, ["region"], "timestamp", _day_bucket())


def order_newest_first(spark: SparkSession, root: str) -> DataFrame:
    """Every stored row with its position, newest first within its region, in that order."""
    v0 = Tables(spark, root).sensor_metrics
    out = position_desc(v0, ["region"], "timestamp", _day_bucket())
    return out.select(*v0.columns, "position").orderBy("region", "position")


def in_periods(rows: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """v1 rows with the folder columns of a layout: the region, and the month or day of the hour."""
    return rows.select(*V1_COLUMNS, *[F.substring("hour", 1, PERIODS[c]).alias(c) for c in partition_cols if c in PERIODS])


def migrate(
    spark: SparkSession,
    v0: DataFrame,
    v1_path: str,
    partition_cols: Sequence[str] = MIGRATED_PARTITIONS,
    file_format: str = "parquet",
    options: Mapping[str, str] = {},
) -> None:
    """Copy v0 into v1 (adding the hour key) by upsert: v0 stays as it is, and a re-run changes nothing."""
    upsert(spark, in_periods(mt.to_v1(v0), partition_cols), v1_path, V1_KEY, partition_cols, None, file_format, options)


def read_migrated(
    spark: SparkSession,
    path: str,
    partition_cols: Sequence[str] = MIGRATED_PARTITIONS,
    file_format: str = "parquet",
    options: Mapping[str, str] = {},
) -> DataFrame:
    """The migrated v1 table with the folder column of its period."""
    periods = [StructField(c, StringType()) for c in partition_cols if c in PERIODS]
    return read_keyed(spark, path, StructType(METRICS_V1.fields + periods), file_format, options)


def migrate_metrics_v1(spark: SparkSession, root: str) -> DataFrame:
    """Migrate the stored v0 table to v1 and return the v1 table."""
    path = work_path(spark, "metrics_v1")
    migrate(spark, Tables(spark, root).sensor_metrics, path)
    return read_migrated(spark, path).select(*V1_COLUMNS)


def verify_metrics_migration(spark: SparkSession, root: str) -> DataFrame:
    """Migrate, then compare v0 with v1 per region."""
    v0 = Tables(spark, root).sensor_metrics
    path = work_path(spark, "metrics_v1")
    migrate(spark, v0, path)
    return mt.verify_migration(v0, read_migrated(spark, path))


def metrics_v1_hour_lookup(
    spark: SparkSession, root: str, region: str = LOOKUP_REGION, hours: tuple[str, str] = LOOKUP_HOURS
) -> DataFrame:
    """A region's v1 metrics over a range of hours, newest first.

    The hour range also bounds the month folders, so the scan reads only the
    requested region's folders for those months.
    """
    path = work_path(spark, "metrics_v1")
    migrate(spark, Tables(spark, root).sensor_metrics, path)
    months = F.col("month").between(hours[0][:7], hours[1][:7])
    rows = read_migrated(spark, path).where((F.col("region") == region) & months & F.col("hour").between(*hours))
    return position_desc(rows.select(*V1_COLUMNS), ["region"], "timestamp", _day_bucket())


def compact_metrics_partitions(spark: SparkSession, root: str, table: str = "metrics_v1") -> DataFrame:
    """Rewrite a v1 table with daily folders into one file per region and month, then repoint the catalog name.

    The new layout is written to a new location while readers keep using the
    old one; a single catalog operation then switches the name ``table``
    (a view over the files) to the new location. Rows and values are unchanged.
    """
    source = work_path(spark, "metrics_v1")
    migrate(spark, Tables(spark, root).sensor_metrics, source, DAILY_PARTITIONS)
    publish_table(spark, table, rewrite_by_month(read_migrated(spark, source, DAILY_PARTITIONS)))
    return spark.table(table)


def rewrite_by_month(rows: DataFrame) -> str:
    """Write v1 rows to a new location, one file per region and month with the newest first; return its path."""
    target = work_path(rows.sparkSession, "metrics_v1_by_month")
    laid_out = in_periods(rows, MIGRATED_PARTITIONS).repartition(writers(rows), *MIGRATED_PARTITIONS)
    ordered = laid_out.sortWithinPartitions(*MIGRATED_PARTITIONS, F.col("timestamp").desc())
    ordered.write.partitionBy(*MIGRATED_PARTITIONS).parquet(target)
    return target


def archive_old_metrics(
    spark: SparkSession,
    table: str,
    archive_path: str,
    days: int = RETENTION_DAYS,
    file_format: str = "orc",
    options: Mapping[str, str] = {},
) -> None:
    """Move rows over ``days`` days older than the newest from the published v1 ``table`` to an archive.

    Old rows are upserted into the archive and compared with it; only then is
    ``table`` pointed at files without them. A run that stops before that leaves
    the live table whole, and the next run completes the move. When nothing is
    old, nothing is written.
    """
    live = spark.table(table)
    age = F.date_diff(F.lit(live.agg(F.max(F.to_date(mt.window_time()))).scalar()), F.to_date(mt.window_time()))
    old = live.where(age > days)
    if old.isEmpty():
        return
    upsert(spark, in_periods(old, MIGRATED_PARTITIONS), archive_path, V1_KEY, MIGRATED_PARTITIONS, None, file_format, options)
    archived = read_migrated(spark, archive_path, MIGRATED_PARTITIONS, file_format, options).select(*V1_COLUMNS)
    if not old.exceptAll(archived).isEmpty():
        raise RuntimeError(f"the archive at {archive_path} differs from the rows to move; {table} keeps them")
    publish_table(spark, table, rewrite_by_month(live.where(F.coalesce(age <= days, F.lit(True)))))


def archive_metrics_history(
    spark: SparkSession, root: str, table: str = "metrics_live", file_format: str = "orc", options: Mapping[str, str] = {"compression": "zstd"}
) -> DataFrame:
    """Migrate the stored metrics, move those over 90 days old to an archive, and return both with their tier."""
    source, archive = work_path(spark, "metrics_v1"), work_path(spark, "metrics_archive")
    migrate(spark, Tables(spark, root).sensor_metrics, source)
    publish_table(spark, table, source)
    archive_old_metrics(spark, table, archive, RETENTION_DAYS, file_format, options)
    live = spark.table(table).withColumn("tier", F.lit("live"))
    if not table_exists(spark, archive, file_format):
        return live
    archived = read_migrated(spark, archive, MIGRATED_PARTITIONS, file_format, options).select(*V1_COLUMNS)
    return live.unionByName(archived.withColumn("tier", F.lit("archive")))


def publish_table(spark: SparkSession, name: str, path: str) -> None:
    """Point the catalog name ``name`` at the v1 files under ``path`` in one catalog operation.

    The view casts every column to its declared type, whatever partition
    discovery infers from the folder names.
    """
    cols = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in METRICS_V1.fields)
    change = "ALTER" if spark.catalog.tableExists(name) else "CREATE"  # altered in place, the view is never missing
    spark.sql(f"{change} VIEW {name} AS SELECT {cols} FROM parquet.`{path}`")


def localize_metric_times(spark: SparkSession, root: str) -> DataFrame:
    """Stored UTC window times shown in each mapped region's local wall-clock time."""
    t = Tables(spark, root)
    rows = t.sensor_metrics.join(region_map(t.region_zones, "time_zone"), "region", "inner")
    local = F.from_utc_timestamp(F.try_to_timestamp("timestamp", F.lit(TIME_FORMAT)), F.col("time_zone"))
    return rows.select(
        "region",
        "timestamp",
        "time_zone",
        F.date_format(local, TIME_FORMAT).alias("local_timestamp"),
        "avg_temperature",
        "flood_risk",
    )


def current_risk_map(spark: SparkSession, root: str) -> DataFrame:
    """Every mapped region's current flood risk, its change within the hour and its age, for the live map."""
    t = Tables(spark, root)
    return mt.current_risk(t.metric_updates, t.region_zones)


def departure_from_normal(spark: SparkSession, root: str) -> DataFrame:
    """How far each region's current hours depart from what its stored history has at that hour of day."""
    t = Tables(spark, root)
    return departures(mt.compact_updates(t.metric_updates), t.sensor_metrics)


def alert_threshold_report(spark: SparkSession, root: str) -> DataFrame:
    """Hits, false alarms and misses of alert thresholds from 10% to 90%, and the one with the best balance."""
    t = Tables(spark, root)
    return mt.threshold_skill(mt.latest_scored(t.metric_updates), t.flood_labels)


def flood_warning_lead_times(spark: SparkSession, root: str) -> DataFrame:
    """Per observed flood: its first alert and how long before the flood began it was raised."""
    t = Tables(spark, root)
    return mt.warning_lead_times(t.flood_labels, t.metric_updates)


def emission_latency_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per region: seconds from a window's end to its first written row (p50, p95, max), the alerting latency."""
    return mt.emission_latency(Tables(spark, root).metric_updates)


def revision_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per window key: emissions, first and last batch, and how far late revisions moved temperature and risk."""
    return mt.revision_impact(Tables(spark, root).metric_updates)


def flood_alerts(spark: SparkSession, root: str, threshold: float = mt.ALERT_THRESHOLD) -> DataFrame:
    """Current windows at or above the alert threshold, with their zone when the region is mapped."""
    t = Tables(spark, root)
    current = mt.alerts(mt.compact_updates(t.metric_updates), threshold)
    return current.join(region_map(t.region_zones, "zone"), "region", "left").select(*V1_KEY, "zone", "flood_risk")


def flood_alert_episodes(spark: SparkSession, root: str, threshold: float = mt.ALERT_THRESHOLD) -> DataFrame:
    """Each region's runs of back-to-back alerting windows, with start, end, length and peak risk."""
    current = mt.alerts(mt.compact_updates(Tables(spark, root).metric_updates), threshold)
    return mt.alert_episodes(current)


def top_risk_windows(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest-risk current windows of each UTC day, ties by region and time."""
    return mt.top_risk_windows(mt.compact_updates(Tables(spark, root).metric_updates))


def daily_risk_history(spark: SparkSession, root: str) -> DataFrame:
    """Per region and UTC day of the stored v0 history: windows, scored windows, mean and peak risk, mean temperature."""
    return mt.daily_risk(Tables(spark, root).sensor_metrics)


def stream_flood_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the change log and append one alert per window at its first crossing."""
    columns = Tables(spark, root).metric_updates.select(*V1_KEY, "batch_id", "emitted_at", "flood_risk")
    path = work_path(spark, "flood_alerts")
    updates = stream_table(spark, root, "metric_updates", max_bytes_per_trigger=BATCH_BYTES)
    drain(alert_stream(spark, updates, path, work_path(spark, "checkpoints", "alert_stream")))
    return read_epochs(columns, path).select(*columns.columns)
