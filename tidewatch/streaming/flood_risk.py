"""The flood-risk stream: messages -> 5-minute window means -> rainfall -> risk -> keyed table.

One query per region reproduces one watermark per region; passing several
regions shares one watermark, so a busy region can close a slow region's
windows. Validation runs before the watermark, since a far-future timestamp
would otherwise push it forward.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.functions.risk import flood_risk
from tidewatch.functions.time import WINDOW_MINUTES, hour_of_text, time_label
from tidewatch.operators.rainfall import attach_rainfall
from tidewatch.operators.validation import validate
from tidewatch.schemas import V1_COLUMNS, V1_KEY, V1_LAYOUT
from tidewatch.sources.keyed import upsert
from tidewatch.streaming.common import run

WATERMARK_DELAY = "15 minutes"


def window_metrics_stream(
    envelopes: DataFrame, regions: Sequence[str], delay: str = WATERMARK_DELAY, minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Streaming window means of valid readings of ``regions`` under an event-time watermark.

    In update mode each micro-batch emits the windows it changed. Rows whose
    window closed before the previous batch's watermark are dropped.
    """
    readings = validate(envelopes).where(F.col("is_valid") & F.col("region").isin(list(regions)))
    return (
        readings.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", f"{minutes} minutes"), "region")
        .agg(
            F.avg("temperature").alias("avg_temperature"),
            F.avg("humidity").alias("avg_humidity"),
            F.avg("pressure").alias("avg_pressure"),
        )
    )


def score_windows(windows: DataFrame, rain: DataFrame) -> DataFrame:
    """Windows as v1 metrics rows: key texts, rainfall of the hour, risk, float measures."""
    labelled = windows.select(
        "region",
        time_label("window.start").alias("timestamp"),
        "avg_temperature",
        "avg_humidity",
        "avg_pressure",
    ).withColumn("hour", hour_of_text("timestamp"))
    scored = attach_rainfall(labelled, rain).withColumn("flood_risk", flood_risk())
    return scored.select(*[F.col(c).cast("float") if c.startswith("avg_") or c == "flood_risk" else F.col(c) for c in V1_COLUMNS])


def flood_risk_stream(
    spark: SparkSession,
    envelopes: DataFrame,
    read_rain: Callable[[], DataFrame],
    regions: Sequence[str],
    table_path: str,
    checkpoint: str,
    partition_cols: Sequence[str] = V1_LAYOUT,
    delay: str = WATERMARK_DELAY,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; every changed window is upserted into the keyed v1 table.

    ``envelopes`` must hold each message once (the topic itself, or the
    landed table). ``read_rain`` opens the rainfall table anew at each batch,
    since a DataFrame keeps the file list it was made with; corrections that
    arrived by then are used. Invalid messages are left out here;
    ``validation.quarantine_stream`` keeps them.
    """
    windows = window_metrics_stream(envelopes, regions, delay)

    def write(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()  # the changed windows of this batch, read more than once
        try:
            if batch.isEmpty():  # watermark-only batches change no window
                return
            rows = score_windows(batch, read_rain()).withColumn("day", F.substring("hour", 1, 10))
            upsert(spark, rows, table_path, V1_KEY, partition_cols)
        finally:
            batch.unpersist()

    return run(windows, checkpoint, write, output_mode="update", available_now=available_now)
