"""Land the reading topic as a raw, replayable table of envelopes.

Envelopes are copied byte for byte, broken payloads included, so every later
job can be re-run from the landed table. A message is identified by
(msg_partition, msg_offset); copies of one message land once, however late they
come, and a lagging topic partition or a backfill lands completely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidewatch.schemas import ENVELOPE
from tidewatch.streaming.common import run, write_epoch
from tidewatch.streaming.offsets import each_once


def land(envelopes: DataFrame, landed_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each new message once to the landed Parquet table, in a folder per micro-batch.

    The intake cap is set on the source (``maxOffsetsPerTrigger`` for Kafka,
    ``rows_per_batch`` for files); it changes batch count, never rows.
    """

    def write(new: DataFrame, epoch: int) -> None:
        write_epoch(new.select(*ENVELOPE.names), landed_path, epoch)

    return run(envelopes, checkpoint, each_once(envelopes.sparkSession, f"{checkpoint}/received", write), available_now=available_now)
