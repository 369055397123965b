"""tidewatch: climate-sensor analytics on Spark.

Readings arrive as JSON messages on a topic, are validated and averaged per
region in 5-minute event-time windows that tolerate late data, enriched with
hourly rainfall and scored for flood risk. The results live in a keyed metrics
table. Around that core the package measures how late events arrive (to choose
the watermark), keeps data-quality and fleet reports, and migrates or compacts
stored metrics.

Layout:
  functions/  column expressions (time parsing, risk formula, text, hashing)
  sources/    table readers, envelope/Avro I/O, the keyed-table upsert sink
  operators/  DataFrame -> DataFrame transforms, batch and streaming alike
  streaming/  Structured Streaming jobs with checkpoints
  plans/      end-to-end jobs taking (spark, table_root)
"""

__version__ = "0.1.0"
