"""Topic envelopes: publish readings as messages, subscribe to the reading topic.

Messages carry no key, so there is no per-sensor order on the topic. The
live transport is Kafka; the same envelope columns can be landed as files,
which is how streams are replayed and tested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.schemas import READING, READING_FIELDS


def encode_readings(readings: DataFrame) -> DataFrame:
    """One unkeyed message per reading: ``value`` = UTF-8 JSON of the seven fields.

    NULL fields are omitted; NaN is written as the JSON token NaN, which the
    reading schema parses back to NaN.
    """
    value = F.to_json(F.struct(*[F.col(c) for c in READING_FIELDS]))
    return readings.select(F.lit(None).cast("binary").alias("key"), value.cast("binary").alias("value"))


def decode_messages(messages: DataFrame, value: str = "value") -> DataFrame:
    """Parse message values with the fixed reading schema and flatten one level."""
    return messages.select(F.from_json(F.col(value).cast("string"), READING).alias("r")).select("r.*")


def publish(messages: DataFrame, servers: str | None, topic: str, path: str | None = None) -> None:
    """Write messages to the topic (Kafka) or, with ``path``, to envelope files."""
    if path is not None:
        messages.withColumn("topic", F.lit(topic)).write.mode("append").parquet(path)
        return
    messages.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()


def subscribe(spark: SparkSession, servers: str, topic: str, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The reading topic as a stream of envelopes, named as the landed table names them.

    ``max_offsets_per_trigger`` caps intake per micro-batch across partitions
    (rate x partitions x trigger seconds).
    """
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        "topic",
        F.col("value").alias("payload"),
    )
