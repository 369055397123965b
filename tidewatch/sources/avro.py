"""Avro files under the reading contract.

The reading contract makes every field required. Rows with any NULL field
(location and both coordinates included) fail it and are written to a reject
output instead; the timestamp text itself is not checked here.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.schemas import READING, READING_FIELDS

# Spark's Avro file source, addressed by class so it works where the short
# name is not registered.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

READING_AVRO_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "SensorReading",
        "namespace": "tidewatch",
        "fields": [
            {"name": "sensor_id", "type": "int"},
            {"name": "temperature", "type": "float"},
            {"name": "humidity", "type": "float"},
            {"name": "pressure", "type": "float"},
            {"name": "timestamp", "type": "string"},
            {"name": "region", "type": "string"},
            {
                "name": "location",
                "type": {
                    "type": "record",
                    "name": "Location",
                    "fields": [{"name": "latitude", "type": "float"}, {"name": "longitude", "type": "float"}],
                },
            },
        ],
    }
)


def meets_contract() -> Column:
    """True when every required field is present."""
    ok = F.col("location.latitude").isNotNull() & F.col("location.longitude").isNotNull()
    for c in READING_FIELDS:
        ok = ok & F.col(c).isNotNull()
    return ok


def export(readings: DataFrame, path: str, reject_path: str) -> None:
    """Write passing readings as Avro with the reading schema, rejects as Parquet."""
    tagged = readings.withColumn("_ok", meets_contract())
    tagged.where("_ok").select(*READING_FIELDS).write.format(AVRO_FORMAT).option(
        "avroSchema", READING_AVRO_SCHEMA
    ).mode("overwrite").save(path)
    tagged.where(~F.col("_ok")).drop("_ok").write.mode("overwrite").parquet(reject_path)


def verify(spark: SparkSession, readings: DataFrame, path: str) -> None:
    """Raise unless the exported files hold exactly the passing ``readings``, repeats included.

    Rows are counted and two different hashes of them summed, so each side is
    one pass and nothing is shuffled but the sums.
    """

    def digest(rows: DataFrame):
        sums = [F.sum(h(*READING_FIELDS).cast("decimal(20,0)")) for h in (F.xxhash64, F.hash)]
        return rows.agg(F.count(F.lit(1)), *sums).first()

    if digest(readings.where(meets_contract())) != digest(read_back(spark, path)):
        raise RuntimeError(f"the files under {path} differ from the exported readings")


def read_back(spark: SparkSession, path: str) -> DataFrame:
    """Read exported readings with the reading schema."""
    return spark.read.format(AVRO_FORMAT).option("avroSchema", READING_AVRO_SCHEMA).schema(READING).load(path)
