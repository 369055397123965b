"""Readers and writers: landed tables, topic envelopes, Avro files, the keyed metrics table."""
