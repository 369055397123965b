"""Running lateness percentiles over the message stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from tidewatch.functions.time import event_time, lateness_seconds
from tidewatch.operators.lateness import PROFILE, profile_of_counts, with_lateness
from tidewatch.streaming.common import Versions, run, write_epoch
from tidewatch.streaming.offsets import each_once

SUMMARY = "region string, hour timestamp, lateness long, n long"
_TIME_ONLY = StructType([StructField("timestamp", StringType()), StructField("_corrupt", StringType())])
_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}


def message_lateness(envelopes: DataFrame) -> DataFrame:
    """Broker time minus event time of each message whose payload carries a valid timestamp.

    Only the timestamp field is parsed; other fields do not matter here, but
    the payload must be a well-formed JSON object. The one-element explode
    keeps the parse from being copied into the pushed-down filter.
    """
    parsed = F.from_json(F.col("payload").cast("string"), _TIME_ONLY, _OPTIONS)
    ts = F.when(F.col("_p._corrupt").isNull(), F.col("_p.timestamp"))
    rows = envelopes.select("*", F.explode(F.array(parsed)).alias("_p"))
    rows = rows.withColumn("event_time", event_time(ts)).where(F.col("event_time").isNotNull())
    return rows.select(lateness_seconds("msg_time", "event_time").alias("lateness"))


def summary_stream(readings: DataFrame, summary_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append hourly lateness summaries: how many readings of a region arrived how many seconds late.

    Lateness spreads over a few thousand seconds at most, so a summary stays small
    however many readings it covers, and summaries add up for any span and area.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        late = with_lateness(batch).where("region IS NOT NULL")
        counts = late.groupBy("region", F.date_trunc("hour", "arrival_time").alias("hour"), "lateness").agg(F.count(F.lit(1)).alias("n"))
        write_epoch(counts, summary_path, epoch)

    return run(readings, checkpoint, write, available_now=available_now)


def lateness_profile_stream(envelopes: DataFrame, summary_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep one running row of p50 / p95 / p99 / p99.9 since the query started.

    Between batches only a count per second of lateness is kept. The summary table
    is replaced after every batch.
    """
    spark = envelopes.sparkSession
    counts = Versions(spark, f"{checkpoint}/lateness", "lateness long, n long")

    def write(new: DataFrame, epoch: int) -> None:
        added = message_lateness(new).groupBy("lateness").agg(F.count(F.lit(1)).alias("n"))
        counts.write(counts.before(epoch).union(added).groupBy("lateness").agg(F.sum("n").alias("n")), epoch)
        profile = profile_of_counts(counts.before(epoch + 1)).select(*[name for _, name in PROFILE])
        profile.coalesce(1).write.mode("overwrite").parquet(summary_path)

    return run(envelopes, checkpoint, each_once(spark, f"{checkpoint}/received", write), available_now=available_now)
