"""Continuously validate the reading stream into valid and quarantine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.operators.validation import validate
from tidewatch.streaming.common import run, write_epoch
from tidewatch.streaming.offsets import each_once


def quarantine_stream(envelopes: DataFrame, quarantine_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each rejected message with its raw payload and reasons (file sink, exactly once).

    Runs beside a job that only uses the valid messages of the same source.
    """
    return run(validate(envelopes).where("NOT is_valid"), checkpoint, sink_path=quarantine_path, available_now=available_now)


def validate_stream(envelopes: DataFrame, valid_path: str, quarantine_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Split each micro-batch into typed valid readings and rejected messages with raw payload and reasons.

    Both tables are written per epoch, so a replayed batch replaces its own
    earlier attempt: no loss and no duplicates across restarts. Copies of earlier
    messages are left out.
    """

    def write(new: DataFrame, epoch: int) -> None:
        checked = validate(new).withColumn("payload", F.when(~F.col("is_valid"), F.col("payload"))).persist()
        try:
            write_epoch(checked.where("is_valid").drop("payload"), valid_path, epoch)
            write_epoch(checked.where("NOT is_valid"), quarantine_path, epoch)
        finally:
            checked.unpersist()

    return run(envelopes, checkpoint, each_once(envelopes.sparkSession, f"{checkpoint}/received", write), available_now=available_now)
