"""Alerts for silent sensors, raised while the silence lasts and closed when the sensor returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.streaming.common import Versions, run, write_epoch

SILENT_MINUTES = 15
EVENTS = "sensor_id int, last_batch_id long, resumed_batch_id long"
HEARD = "sensor_id int, batch_id long, raised boolean"


def silences(heard: DataFrame, silent_minutes: int) -> DataFrame:
    """Each sensor's silences of over ``silent_minutes``, and the batch that heard it last (``resumed_batch_id`` NULL).

    ``heard`` has the batches of each sensor. The row that an earlier call left has
    ``raised`` set; what came before it is settled.
    """
    sensor = Window.partitionBy("sensor_id")
    once = heard.groupBy("sensor_id", "batch_id").agg(F.max("raised").alias("raised"))
    steps = once.withColumns({
        "resumed_batch_id": F.lead("batch_id").over(sensor.orderBy("batch_id")),
        "_settled": F.max(F.when(F.col("raised").isNotNull(), F.col("batch_id"))).over(sensor),
    })
    silent = F.col("resumed_batch_id").isNull() | (F.col("resumed_batch_id") - F.col("batch_id") > silent_minutes)
    return steps.where(silent & F.coalesce(F.col("batch_id") >= F.col("_settled"), F.lit(True))).drop("_settled")


def outage_stream(
    readings: DataFrame, events_path: str, checkpoint: str, silent_minutes: int = SILENT_MINUTES, available_now: bool = True
) -> StreamingQuery:
    """Append an event when a sensor falls silent and another when it is heard again.

    ``batch_id`` counts minutes of arrival and serves as the clock. Between
    micro-batches a row per sensor is kept: the batch that heard it last and
    whether its alert is out. The newest batch of all sensors shows who is due,
    so an alert doesn't wait for the sensor's next reading.
    """
    newest = Versions(readings.sparkSession, f"{checkpoint}/heard", HEARD)

    def write(batch: DataFrame, epoch: int) -> None:
        heard = batch.where("sensor_id IS NOT NULL AND batch_id IS NOT NULL").select("sensor_id", "batch_id")
        found = silences(newest.before(epoch).unionByName(heard, allowMissingColumns=True), silent_minutes).persist()
        try:
            open_ended = F.col("resumed_batch_id").isNull()
            due = F.col("batch_id") + silent_minutes < F.lit(found.agg(F.max("batch_id")).first()[0])
            events = found.where(~open_ended | (due & ~F.coalesce("raised", F.lit(False))))
            write_epoch(events.select("sensor_id", F.col("batch_id").alias("last_batch_id"), "resumed_batch_id"), events_path, epoch)
            newest.write(found.where(open_ended).select("sensor_id", "batch_id", due.alias("raised")), epoch)
        finally:
            found.unpersist()

    return run(readings, checkpoint, write, available_now=available_now)


def outages(events: DataFrame, batches: DataFrame, silent_minutes: int = SILENT_MINUTES) -> DataFrame:
    """One row per outage, with the first of the stream's ``batches`` (batch_id) in which it could be noticed."""
    ordered = Window.orderBy("batch_id")  # one row per minute of arrival
    calendar = batches.select("batch_id").distinct().withColumn("_before", F.lag("batch_id").over(ordered))
    since = F.sequence(F.coalesce(F.col("_before") + 1, F.col("batch_id")), "batch_id")
    minutes = calendar.select(F.col("batch_id").alias("detected_batch_id"), F.explode(since).alias("_from"))
    found = events.groupBy("sensor_id", "last_batch_id").agg(F.max("resumed_batch_id").alias("resumed_batch_id"))
    noticed = found.join(minutes, F.col("last_batch_id") + silent_minutes + 1 == F.col("_from"))
    return noticed.select("sensor_id", "last_batch_id", "detected_batch_id", "resumed_batch_id")
