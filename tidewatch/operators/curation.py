"""The curated readings table: each real reading once, mapped to its region, with cleaned values.

Resent and re-landed rows collapse to one reading with its first arrival and row
count. Readings without a sensor, a real event time or a known region go to
quarantine with their reasons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.text import region_key
from tidewatch.functions.time import event_time
from tidewatch.operators.readings import clean, finite
from tidewatch.schemas import READING_FIELDS

CURATED = [
    "sensor_id", "event_time", "region", "zone", "temperature", "humidity", "pressure", "latitude", "longitude", "first_arrival", "n_rows",
]


def region_texts(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """(text, mapped_region, zone) for every region text that names a mapped region, exactly or after normalising.

    Only distinct texts are normalised. If several map names are equal after
    that, the first in code-point order is taken.
    """
    texts = readings.where("region IS NOT NULL").select(F.col("region").alias("text")).distinct()
    exact = texts.join(zones.select(F.col("region").alias("text"), F.struct("region", "zone").alias("_exact")), "text", "left")
    names = zones.withColumn("_key", region_key("region")).groupBy("_key").agg(F.min(F.struct("region", "zone")).alias("_alike"))
    found = exact.withColumn("_key", region_key("text")).join(names, "_key", "left").withColumn("_m", F.coalesce("_exact", "_alike"))
    return found.where("_m IS NOT NULL").select("text", F.col("_m.region").alias("mapped_region"), F.col("_m.zone").alias("zone"))


def curate(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Every distinct reading with ``accepted``, the curated columns, the texts as sent and the reasons of a rejection."""
    place = [F.col("location.latitude").alias("latitude"), F.col("location.longitude").alias("longitude")]
    fields = [c for c in READING_FIELDS if c != "location"]
    distinct = (
        readings.select(*fields, *place, "arrival_time")
        .groupBy(*fields, "latitude", "longitude")
        .agg(F.min("arrival_time").alias("first_arrival"), F.count(F.lit(1)).alias("n_rows"))
    )
    mapped = distinct.withColumnRenamed("region", "text").join(region_texts(readings, zones), "text", "left")
    checks = {
        "missing sensor_id": F.col("sensor_id").isNull(),
        "timestamp is not yyyy-MM-dd HH:mm:ss UTC": event_time().isNull(),
        "unknown region": F.col("mapped_region").isNull(),
    }
    reasons = F.filter(F.array(*[F.when(c, reason) for reason, c in checks.items()]), lambda x: x.isNotNull())
    judged = mapped.withColumns({"reasons": reasons, "event_time": event_time()}).withColumn("accepted", F.size("reasons") == 0)
    values = {"temperature": clean("temperature"), "humidity": finite("humidity"), "pressure": finite("pressure")}
    cleaned = {c: F.when(F.col("accepted"), value).when(~F.col("accepted"), F.col(c)) for c, value in values.items()}
    return judged.withColumns(cleaned).withColumnRenamed("mapped_region", "region").select(*CURATED, "timestamp", F.col("text").alias("region_text"), "reasons", "accepted")


def write_curated(spark: SparkSession, readings: DataFrame, zones: DataFrame, path: str) -> DataFrame:
    """Write accepted and rejected readings to the two folders of ``path``; return the accepted ones.

    Raises unless both folders together hold every distinct reading.
    """
    judged = curate(readings, zones)
    judged.write.partitionBy("accepted").parquet(path)
    written = spark.read.schema(judged.schema).parquet(path)
    fields = [F.col(c) for c in READING_FIELDS if c != "location"]
    distinct = readings.select(*fields, "location.latitude", "location.longitude").distinct().count()
    if written.count() != distinct:
        raise RuntimeError(f"{path} does not hold all {distinct} distinct readings")
    return written.where("accepted").select(*CURATED)
