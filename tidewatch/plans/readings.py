"""Jobs over landed sensor readings: window means, quality, routing, fleet health."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import readings as rd
from tidewatch.operators import reports, sensors, windows
from tidewatch.operators.curation import write_curated
from tidewatch.operators.erasure import erase, stated_ids
from tidewatch.operators.wildfires import confirmations
from tidewatch.plans.common import Tables
from tidewatch.session import work_path
from tidewatch.sources.tables import BATCH_BYTES, stream_table, table_path
from tidewatch.streaming.common import drain
from tidewatch.streaming.outages import EVENTS, outage_stream, outages

# The span the coverage report checks, UTC.
COVERAGE_SPAN = ("2025-06-02 00:00:00", "2025-06-04 00:00:00")
# Key of the keyed sensor tokens in published readings.
TOKEN_KEY = "demo-key"
# Sensors named in the privacy request.
ERASED_SENSORS = (3, 7, 1010, 424242)


def window_averages(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature, humidity and pressure per region text and 5-minute window."""
    return windows.window_averages(Tables(spark, root).sensor_readings)


def mergeable_window_partials(spark: SparkSession, root: str) -> DataFrame:
    """Sums and counts per mapped region, window and landing batch; they merge into exact means."""
    t = Tables(spark, root)
    return windows.window_partials(rd.counted(t.sensor_readings, t.region_zones))


def window_coverage_gaps(spark: SparkSession, root: str, span: tuple[str, str] = COVERAGE_SPAN) -> DataFrame:
    """Mapped regions' 5-minute windows in the span that hold no reading."""
    t = Tables(spark, root)
    in_span = t.sensor_readings.where(F.col("timestamp").between(*span))  # as text, so the scan can skip other days
    return windows.coverage_gaps(rd.counted(in_span, t.region_zones), t.region_zones, *span)


def quality_rule_flags(spark: SparkSession, root: str) -> DataFrame:
    """Flag every reading against the quality rules; write them and total the rules in the same pass."""
    flagged = rd.quality_flags(Tables(spark, root).sensor_readings)
    totals = Observation("quality_rules")
    path = work_path(spark, "quality_flags")
    flagged.observe(totals, *rd.quality_totals()).write.parquet(path)
    logging.getLogger(__name__).info("quality rule totals: %s", totals.get)
    return spark.read.schema(flagged.schema).parquet(path)


def quality_error_rates(spark: SparkSession, root: str) -> DataFrame:
    """Quality-rule counts and error rate by zone, region and hour, with subtotals at each level."""
    t = Tables(spark, root)
    return reports.quality_error_rates(rd.counted(t.sensor_readings, t.region_zones, "zone"))


def route_readings_to_zones(spark: SparkSession, root: str) -> DataFrame:
    """Readings with their processing zone; unrouted readings are written aside."""
    t = Tables(spark, root)
    rd.unrouted(t.sensor_readings, t.region_zones).write.parquet(work_path(spark, "unrouted_readings"))
    return rd.routed(t.sensor_readings, t.region_zones, "zone").select(*t.sensor_readings.columns, "zone")


def curate_readings(spark: SparkSession, root: str) -> DataFrame:
    """The table analyses read: every real reading once, mapped and cleaned; the rest is quarantined with reasons."""
    t = Tables(spark, root)
    return write_curated(spark, t.sensor_readings, t.region_zones, work_path(spark, "curated_readings"))


def unrouted_region_report(spark: SparkSession, root: str) -> DataFrame:
    """Region texts the map does not route, with counts and arrival span.

    Readings are aggregated per region text first; the anti-join then runs
    on distinct texts only.
    """
    t = Tables(spark, root)
    per_text = t.sensor_readings.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("arrival_time").alias("first_arrival"),
        F.max("arrival_time").alias("last_arrival"),
    )
    return rd.unrouted(per_text, t.region_zones)


def hourly_region_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per mapped region and event hour: readings, distinct sensors, clean-temperature range and means."""
    t = Tables(spark, root)
    return reports.hourly_region_summary(rd.counted(t.sensor_readings, t.region_zones))


def daily_region_trends(spark: SparkSession, root: str) -> DataFrame:
    """Daily means per mapped region and the change of clean mean temperature from the day before."""
    t = Tables(spark, root)
    return reports.daily_region_trends(rd.counted(t.sensor_readings, t.region_zones))


def zone_region_hour_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Readings and clean-temperature mean by zone, region and hour, with subtotals at each level."""
    t = Tables(spark, root)
    return reports.zone_region_hour_rollup(rd.counted(t.sensor_readings, t.region_zones, "zone"))


def region_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Region texts that miss the map only by case, surrounding blanks or Unicode form, with their map name."""
    t = Tables(spark, root)
    return sensors.name_variants(t.sensor_readings, t.region_zones)


def sensor_region_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Sensors whose readings name two or more regions after normalising the text."""
    return sensors.region_conflicts(Tables(spark, root).sensor_readings)


def temperature_spike_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Clean readings more than three trailing standard deviations from the sensor's previous 12 readings."""
    return sensors.temperature_spikes(Tables(spark, root).sensor_readings)


def confirm_heat_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Sudden temperature rises, each with the number of nearby sensors that rose within 15 minutes of it."""
    spikes = sensors.temperature_spikes(Tables(spark, root).sensor_readings, sensors.TRAILING_READINGS, sensors.SPIKE_Z, sensors.CHUNK_ROWS, "location")
    placed = spikes.where(F.col("z") > sensors.SPIKE_Z).select("*", "location.*")
    placed = placed.where(rd.finite("latitude").isNotNull() & rd.finite("longitude").isNotNull())
    return confirmations(placed).select("sensor_id", "event_time", "arrival_time", "temperature", "z", "n_confirming")


def erase_sensor_data(spark: SparkSession, root: str, sensor_ids: Sequence[int] = ERASED_SENSORS, folder: str | None = None) -> DataFrame:
    """Write readings and raw messages without the given sensors to ``folder``, and report the rows removed.

    Later jobs take ``folder`` as their table root. The old files are the caller's
    to delete; nothing of the erased rows is copied.
    """
    folder = folder or work_path(spark, "erased")
    Tables(spark, root)
    sources = {
        "sensor_readings": F.array(F.col("sensor_id").cast("string")),
        "reading_messages": stated_ids(),
    }
    report = spark.createDataFrame([(i,) for i in sorted(set(sensor_ids))], "sensor_id int")
    for name, owners in sources.items():
        rows = spark.read.parquet(table_path(root, name))
        removed = erase(spark, rows, owners, sensor_ids, table_path(folder, name))
        column = name.split("_")[1] + "_removed"
        report = report.join(removed.withColumnRenamed("removed", column), "sensor_id", "left").fillna(0, [column])
    return report


def silent_sensor_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stretches over 15 minutes between a sensor's consecutive distinct event times."""
    return sensors.silent_gaps(Tables(spark, root).sensor_readings)


def stream_sensor_outages(spark: SparkSession, root: str) -> DataFrame:
    """Run the outage stream over the landed readings; one row per silence of more than 15 minutes."""
    readings = Tables(spark, root).sensor_readings
    events = work_path(spark, "sensor_outages")
    drain(outage_stream(stream_table(spark, root, "sensor_readings", max_bytes_per_trigger=BATCH_BYTES), events, work_path(spark, "checkpoints", "outages")))
    return outages(spark.read.schema(EVENTS).parquet(events), readings)


def sensor_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor: volume, event span, rows with a bad time, rule faults, region texts, last arrival."""
    return sensors.activity_summary(Tables(spark, root).sensor_readings)


def duplicate_reading_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct readings, exact re-landed repeats and later resends."""
    return sensors.duplicate_profile(Tables(spark, root).sensor_readings)


def anonymize_locations(spark: SparkSession, root: str, key: str = TOKEN_KEY) -> DataFrame:
    """Readings with keyed sensor tokens and positions coarsened to a 0.1-degree grid."""
    return sensors.anonymize(Tables(spark, root).sensor_readings, key)


def sensor_grid_map(spark: SparkSession, root: str) -> DataFrame:
    """Readings, sensors and clean means per one-degree cell and event hour."""
    return sensors.grid_map(Tables(spark, root).sensor_readings)


def approx_active_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct sensors per mapped region and event hour, with exact reading counts."""
    t = Tables(spark, root)
    return sensors.active_sensors(rd.counted(t.sensor_readings, t.region_zones))


def sensor_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and day: how far its clean temperatures sit from its region's hourly mean."""
    t = Tables(spark, root)
    return sensors.drift(rd.counted(t.sensor_readings, t.region_zones))
