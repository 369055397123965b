"""Shared plumbing of the end-to-end jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.session import ensure_utc
from tidewatch.sources.tables import read_table


class Tables:
    """Lazy access to the landed tables under one root, in a UTC session."""

    def __init__(self, spark: SparkSession, root: str):
        ensure_utc(spark)
        self.spark, self.root = spark, root

    def __getattr__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
