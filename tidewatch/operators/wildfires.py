"""Sudden temperature rises that nearby sensors confirm: a likely fire, not a faulty sensor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.time import epoch_seconds

EARTH_RADIUS_KM = 6371.0
NEAR_KM = 20.0
NEAR_SECONDS = 900


def _on_sphere() -> dict[str, Column]:
    """Kilometres from the Earth's centre along three axes, for ``latitude`` and ``longitude``.

    In space there is no edge at the 180th meridian and no narrowing at the poles.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    flat = F.cos(lat) * EARTH_RADIUS_KM
    return {"x": flat * F.cos(lon), "y": flat * F.sin(lon), "z_axis": F.sin(lat) * EARTH_RADIUS_KM}


def distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Great-circle distance between two positions in degrees (haversine)."""
    a1, a2 = F.radians(lat1), F.radians(lat2)
    across = F.sin((a2 - a1) / 2) ** 2 + F.cos(a1) * F.cos(a2) * F.sin((F.radians(lon2) - F.radians(lon1)) / 2) ** 2
    return F.asin(F.sqrt(F.least(F.lit(1.0), across))) * (2 * EARTH_RADIUS_KM)


def confirmations(spikes: DataFrame, near_km: float = NEAR_KM, near_seconds: int = NEAR_SECONDS) -> DataFrame:
    """``spikes`` (sensor_id, event_time, latitude, longitude, ...) with ``n_confirming``.

    That is the number of other sensors with a spike at most ``near_seconds`` away
    in time and ``near_km`` in space. Spikes meet only in shared cubes of space
    and spans of time. A sensor's spikes of one place and span are reduced to the
    first and last: for the span before a spike's own only the last matters, for
    the span after it only the first. So a sensor that sends without pause adds
    no more than a quiet one.
    """
    places = ["latitude", "longitude"]
    side = 2 * near_km
    at = spikes.select("sensor_id", epoch_seconds("event_time").alias("second"), *[F.col(p).cast("double").alias(p) for p in places]).distinct()
    at = at.withColumn("span", F.floor(F.col("second") / near_seconds)).withColumns(_on_sphere())
    axes = ["x", "y", "z_axis"]

    others = at.groupBy(F.col("sensor_id").alias("other"), "span", *[F.col(p).alias(f"other_{p}") for p in places]).agg(
        F.min("second").alias("first"), F.max("second").alias("last"), *[F.first(F.floor(F.col(a) / side)).alias(a) for a in axes]
    )
    reach = near_km + 0.001  # a metre more, so that rounding hides no cube
    asking = at.withColumn("span", F.explode(F.sequence(F.col("span") - 1, F.col("span") + 1)))
    for a in axes:
        asking = asking.withColumn(a, F.explode(F.sequence(F.floor((F.col(a) - reach) / side), F.floor((F.col(a) + reach) / side))))
    near = asking.join(others, ["span", *axes]).where(
        (F.col("other") != F.col("sensor_id"))
        & (F.col("last") >= F.col("second") - near_seconds)
        & (F.col("first") <= F.col("second") + near_seconds)
        & (distance_km(*places, "other_latitude", "other_longitude") <= near_km)
    )
    spike = ["sensor_id", "second", *places]
    found = near.select(*spike, "other").distinct().groupBy(*spike).agg(F.count(F.lit(1)).alias("n_confirming"))
    keyed = spikes.withColumn("second", epoch_seconds("event_time")).withColumns({p: F.col(p).cast("double") for p in places})
    return keyed.join(found, spike, "left").withColumn("n_confirming", F.coalesce("n_confirming", F.lit(0).cast("long"))).select(
        *spikes.columns, "n_confirming"
    )
