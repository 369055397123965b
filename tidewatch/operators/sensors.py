"""Fleet-health operators: per-sensor anomalies, silences, activity and identity problems.

A few gateways send far more than other sensors, so nothing here sorts a
whole sensor in one task: per-sensor sequences are cut into time buckets,
and what crosses a bucket edge is carried by a small per-bucket summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.text import hmac_sha256_hex, region_key
from tidewatch.functions.time import epoch_seconds, hour_label
from tidewatch.operators.readings import clean, finite, is_clean, out_of_range, timed, with_event_time
from tidewatch.schemas import READING_FIELDS

# A reading is a spike when it lies this many trailing standard deviations
# from the mean of the same sensor's previous TRAILING_READINGS readings.
TRAILING_READINGS = 12
SPIKE_Z = 3.0
# A sensor is silent when consecutive event times lie more than this apart.
SILENCE_SECONDS = 900
# Rows per chunk when a sensor's sequence is split for the trailing window.
CHUNK_ROWS = 100_000
BUCKET_SECONDS = 3600


def sequence_ordinal(rows: DataFrame, key: str, order: list[str], time_col: str = "event_time") -> DataFrame:
    """Add ``ordinal``: 1, 2, ... along ``order`` within each ``key``, computed without one task per key.

    Rows are ranked within (key, hour bucket) and shifted by the counts of the
    earlier buckets, which come from a small per-(key, bucket) table.
    """
    b = rows.withColumn("_bucket", F.floor(epoch_seconds(time_col) / BUCKET_SECONDS))
    counts = b.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(key, "_bucket").orderBy(*order)
    ranked = b.withColumn("_rank", F.row_number().over(within))
    out = ranked.join(offsets, [key, "_bucket"], "inner")
    return out.withColumn("ordinal", F.col("_offset") + F.col("_rank")).drop("_bucket", "_rank", "_offset")


def temperature_spikes(
    readings: DataFrame, trailing: int = TRAILING_READINGS, z: float = SPIKE_Z, chunk_rows: int = CHUNK_ROWS, *others: str
) -> DataFrame:
    """Readings far from the same sensor's trailing mean.

    Each sensor's clean readings (exact repeats once) are numbered in event
    order, cut into chunks of ``chunk_rows``, and the last ``trailing`` rows of
    each chunk are copied into the next one. A trailing window inside each
    chunk then sees exactly the previous ``trailing`` readings, and a busy
    sensor spreads over many tasks. ``chunk_rows`` must be at least ``trailing``.
    ``others`` names further columns of the readings to keep.
    """
    if chunk_rows < trailing:
        raise ValueError("chunk_rows must be at least the trailing window")
    rows = (
        timed(readings)
        .where(F.col("sensor_id").isNotNull() & is_clean("temperature"))
        .dropDuplicates([*READING_FIELDS, "arrival_time", "batch_id"])
        .select("sensor_id", "event_time", "arrival_time", "temperature", *others)
    )
    numbered = sequence_ordinal(rows, "sensor_id", ["event_time", "arrival_time", "temperature"])
    pos = F.col("ordinal") - 1
    home = numbered.withColumn("_chunk", F.floor(pos / chunk_rows)).withColumn("_home", F.lit(True))
    halo = (
        numbered.where(pos % chunk_rows >= chunk_rows - trailing)
        .withColumn("_chunk", F.floor(pos / chunk_rows) + 1)
        .withColumn("_home", F.lit(False))
    )
    w = Window.partitionBy("sensor_id", "_chunk").orderBy("ordinal").rowsBetween(-trailing, -1)
    t = F.col("temperature").cast("double")
    stats = home.unionByName(halo).select(
        "sensor_id",
        "event_time",
        "arrival_time",
        "temperature",
        *others,
        "_home",
        F.count(t).over(w).alias("_n"),
        F.avg(t).over(w).alias("trailing_mean"),
        F.stddev_samp(t).over(w).alias("trailing_std"),
    )
    scored = stats.where(F.col("_home") & (F.col("_n") == trailing) & (F.col("trailing_std") > 0)).withColumn(
        "z", (F.col("temperature").cast("double") - F.col("trailing_mean")) / F.col("trailing_std")
    )
    return scored.where(F.abs("z") > z).select("sensor_id", "event_time", "arrival_time", "temperature", "trailing_mean", "trailing_std", "z", *others)


def silent_gaps(readings: DataFrame, silence_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """Stretches longer than ``silence_seconds`` between a sensor's consecutive distinct event times.

    Event times are compared inside (sensor, hour) buckets first. Only the ends of
    buckets and of gaps go on to the comparison across a sensor's buckets, a few
    rows an hour, so a busy sensor is never sorted in one task.
    """
    times = timed(readings).where(F.col("sensor_id").isNotNull()).select("sensor_id", "event_time").distinct()
    times = times.withColumn("_bucket", F.floor(epoch_seconds("event_time") / BUCKET_SECONDS))
    bucket, sensor = (Window.partitionBy(*keys).orderBy("event_time") for keys in (["sensor_id", "_bucket"], ["sensor_id"]))
    gap = epoch_seconds("event_time") - epoch_seconds("gap_start")
    inside = times.withColumns({"gap_start": F.lag("event_time").over(bucket), "_next": F.lead("event_time").over(bucket)})
    ends = inside.where(F.col("gap_start").isNull() | F.col("_next").isNull() | (gap > silence_seconds))
    gaps = ends.withColumn("gap_start", F.coalesce("gap_start", F.lag("event_time").over(sensor)))
    return gaps.select("sensor_id", "gap_start", F.col("event_time").alias("gap_end"), gap.alias("gap_seconds")).where(F.col("gap_seconds") > silence_seconds)


def activity_summary(readings: DataFrame) -> DataFrame:
    """Per sensor: volume, event span, rows with a bad time, rule faults, region texts, last arrival."""
    rows = with_event_time(readings).where(F.col("sensor_id").isNotNull())
    return rows.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.count_if(F.col("event_time").isNull()).alias("n_bad_time"),
        F.count_if(out_of_range()).alias("n_out_of_range"),
        F.count_distinct("region").alias("n_region_texts"),
        F.max("arrival_time").alias("last_arrival"),
    )


def region_conflicts(readings: DataFrame) -> DataFrame:
    """Sensors whose readings name two or more regions after normalising the text.

    Readings are counted per (sensor, region text) first; only these pairs go
    through the normaliser.
    """
    pairs = readings.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id", "region").agg(F.count(F.lit(1)).alias("_n"))
    named = pairs.withColumn("_norm", region_key("region"))
    sensors = named.groupBy("sensor_id").agg(F.sort_array(F.collect_set("_norm")).alias("regions"), F.sum("_n").alias("n_readings"))
    return sensors.select("sensor_id", F.size("regions").cast("bigint").alias("n_regions"), "regions", "n_readings").where("n_regions >= 2")


def name_variants(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Region texts that miss the map only by case, blanks or Unicode form, with their map name."""
    texts = readings.where(F.col("region").isNotNull()).groupBy("region").agg(F.count(F.lit(1)).alias("n_readings"))
    unmatched = texts.join(zones.select("region"), "region", "left_anti")
    keyed = unmatched.withColumn("norm", region_key("region"))
    canon = zones.select(F.col("region").alias("canonical_region")).withColumn("norm", region_key("canonical_region"))
    unique = canon.groupBy("norm").agg(F.count(F.lit(1)).alias("_n"), F.first("canonical_region").alias("canonical_region")).where(F.col("_n") == 1)
    return keyed.join(unique, "norm", "inner").select(
        F.col("region").alias("region_text"), "canonical_region", "n_readings"
    )


def duplicate_profile(readings: DataFrame) -> DataFrame:
    """Rows, distinct readings, exact re-landed repeats and later resends.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN. Two
    aggregation levels: distinct full rows, then distinct readings.
    """
    full = readings.groupBy(*readings.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_reading = full.groupBy(*READING_FIELDS).agg(F.count(F.lit(1)).alias("_versions"), F.sum("_copies").alias("_rows"))
    totals = per_reading.agg(
        F.sum("_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_readings"), F.sum("_versions").alias("_full")
    )
    return totals.select(
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        "n_readings",
        F.coalesce(F.col("n_rows") - F.col("_full"), F.lit(0)).cast("bigint").alias("n_exact_repeats"),
        F.coalesce(F.col("_full") - F.col("n_readings"), F.lit(0)).cast("bigint").alias("n_resends"),
    )


def anonymize(readings: DataFrame, key: str) -> DataFrame:
    """Readings with keyed sensor tokens and positions coarsened to a 0.1-degree grid."""

    def cell(c: str):
        return F.floor(F.col(f"location.{c}").cast("double") * 10) / 10

    return readings.select(
        hmac_sha256_hex(F.col("sensor_id").cast("string"), key).alias("sensor_token"),
        "timestamp",
        "region",
        "temperature",
        "humidity",
        "pressure",
        cell("latitude").alias("lat_cell"),
        cell("longitude").alias("lon_cell"),
    )


def grid_map(readings: DataFrame) -> DataFrame:
    """Readings per one-degree cell and event hour, with sensors and clean means."""
    rows = timed(readings).where(F.col("location.latitude").isNotNull() & F.col("location.longitude").isNotNull())
    return rows.groupBy(
        F.floor("location.latitude").cast("int").alias("cell_lat"),
        F.floor("location.longitude").cast("int").alias("cell_lon"),
        hour_label("event_time").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_distinct("sensor_id").alias("n_sensors"),
        F.avg(clean("temperature")).alias("avg_temperature"),
        F.avg(finite("humidity")).alias("avg_humidity"),
    )


def active_sensors(counted_rows: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct sensors per region and event hour (HyperLogLog++), exact row counts."""
    rows = counted_rows.where(F.col("sensor_id").isNotNull())
    return rows.groupBy("region", hour_label("event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.approx_count_distinct("sensor_id", rsd).alias("approx_sensors")
    )


# A sensor-day whose mean offset from its region reaches this many °C is drifting.
DRIFT_DEGREES = 2.0


def drift(counted_rows: DataFrame, threshold: float = DRIFT_DEGREES) -> DataFrame:
    """Per sensor and UTC day: mean offset of its clean temperatures from its peers in the region.

    Peers are the other sensors of the same region and hour. Both sides are
    pre-aggregated first: per (region, hour) the sum and count of all clean
    readings, per (sensor, region, hour) the sensor's own. The peer mean is
    (region sum - own sum) / (region count - own count), and a group's offset
    sum is own sum - own count * peer mean, so the join and everything after
    it run on aggregates. Hours where a sensor has no peers do not count.
    """
    rows = counted_rows.where(F.col("sensor_id").isNotNull() & is_clean("temperature")).withColumn(
        "hour", hour_label("event_time")
    )
    t = F.col("temperature").cast("double")
    regional = rows.groupBy("region", "hour").agg(F.sum(t).alias("_rs"), F.count(F.lit(1)).alias("_rn"))
    own = rows.groupBy("sensor_id", "region", "hour").agg(F.sum(t).alias("_s"), F.count(F.lit(1)).alias("_n"))
    joined = own.join(regional, ["region", "hour"]).where(F.col("_rn") > F.col("_n"))
    peer_mean = (F.col("_rs") - F.col("_s")) / (F.col("_rn") - F.col("_n"))
    joined = joined.withColumn("_offset", F.col("_s") - F.col("_n") * peer_mean)
    out = joined.groupBy("sensor_id", F.substring("hour", 1, 10).cast("date").alias("day")).agg(
        F.sum("_n").alias("n_readings"),
        (F.sum("_offset") / F.sum("_n")).alias("mean_offset"),
    )
    return out.withColumn("drifting", F.abs("mean_offset") >= threshold)
