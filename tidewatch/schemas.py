"""Declared schemas. Schemas are fixed in code and never inferred from data."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LOCATION = StructType(
    [StructField("latitude", FloatType()), StructField("longitude", FloatType())]
)

# The reading contract: seven fields, location nested.
READING = StructType(
    [
        StructField("sensor_id", IntegerType()),
        StructField("temperature", FloatType()),
        StructField("humidity", FloatType()),
        StructField("pressure", FloatType()),
        StructField("timestamp", StringType()),
        StructField("region", StringType()),
        StructField("location", LOCATION),
    ]
)
READING_FIELDS = [f.name for f in READING.fields]

# Readings as landed by the micro-batch landing job.
LANDED_READING = StructType(
    READING.fields
    + [StructField("arrival_time", TimestampType()), StructField("batch_id", LongType())]
)

# Raw topic envelope as landed.
ENVELOPE = StructType(
    [
        StructField("msg_partition", IntegerType()),
        StructField("msg_offset", LongType()),
        StructField("msg_time", TimestampType()),
        StructField("topic", StringType()),
        StructField("payload", BinaryType()),
    ]
)

REGION_ZONES = StructType(
    [
        StructField("region", StringType()),
        StructField("zone", StringType()),
        StructField("time_zone", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
    ]
)

RAINFALL = StructType(
    [
        StructField("region", StringType()),
        StructField("hour", StringType()),
        StructField("rainfall_mm", DoubleType()),
        StructField("reported_at", TimestampType()),
    ]
)

FLOOD_LABELS = StructType(
    [
        StructField("region", StringType()),
        StructField("hour", StringType()),
        StructField("flooded", IntegerType()),
    ]
)

MEASURES = ["avg_temperature", "avg_humidity", "avg_pressure", "flood_risk"]

# Metrics table v0: key (region, timestamp), timestamp = window start text.
METRICS_V0 = StructType(
    [StructField("region", StringType()), StructField("timestamp", StringType())]
    + [StructField(m, FloatType()) for m in MEASURES]
)
V0_KEY = ["region", "timestamp"]

# Metrics table v1: the hour (yyyy-MM-dd HH) joins the key.
METRICS_V1 = StructType(
    [
        StructField("region", StringType()),
        StructField("hour", StringType()),
        StructField("timestamp", StringType()),
    ]
    + [StructField(m, FloatType()) for m in MEASURES]
)
V1_KEY = ["region", "hour", "timestamp"]
V1_COLUMNS = [f.name for f in METRICS_V1.fields]

# Physical layout of keyed v1 tables written by jobs: one folder per region and
# UTC day (the first 10 characters of the hour). A folder per (region, hour)
# would hold at most 12 windows, far too small for Parquet files.
V1_LAYOUT = ("region", "day")
V1_STORED = StructType(METRICS_V1.fields + [StructField("day", StringType())])

# Change log of window emissions (v1 rows plus the emitting batch).
METRIC_UPDATES = StructType(
    METRICS_V1.fields
    + [StructField("batch_id", LongType()), StructField("emitted_at", TimestampType())]
)

# Validated message: typed reading fields flattened, plus verdict and reasons.
VALIDATED_MESSAGE = StructType(
    [
        StructField("msg_partition", IntegerType()),
        StructField("msg_offset", LongType()),
        StructField("is_valid", BooleanType()),
        StructField("sensor_id", IntegerType()),
        StructField("temperature", FloatType()),
        StructField("humidity", FloatType()),
        StructField("pressure", FloatType()),
        StructField("timestamp", StringType()),
        StructField("region", StringType()),
        StructField("latitude", FloatType()),
        StructField("longitude", FloatType()),
        StructField("event_time", TimestampType()),
        StructField("reasons", ArrayType(StringType())),
    ]
)

TABLES = {
    "reading_messages": ENVELOPE,
    "sensor_readings": LANDED_READING,
    "region_zones": REGION_ZONES,
    "rainfall_hourly": RAINFALL,
    "flood_labels": FLOOD_LABELS,
    "sensor_metrics": METRICS_V0,
    "metric_updates": METRIC_UPDATES,
}
