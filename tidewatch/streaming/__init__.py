"""Structured Streaming jobs. Each takes a streaming DataFrame (Kafka topic or file
replay), writes through a checkpointed sink and can resume after a stop."""
