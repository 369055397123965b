"""Read the landed tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.schemas import TABLES

#: File bytes of a micro-batch: enough work to outweigh what each batch costs anyway, little enough to sort on a few executors.
BATCH_BYTES = 1 << 30


def table_path(root: str, name: str) -> str:
    """The file of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch scan of one table under ``root`` with its declared schema (never inferred)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def stream_table(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """The same table read as a file stream.

    The table may be one file or a folder of part files: the file source takes
    a single file only as the match of a pattern, so the path ends in one.
    ``max_files_per_trigger`` or ``max_bytes_per_trigger`` bounds each micro-batch.
    The second makes the number of batches follow the volume, however many files hold it.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(table_path(root, name)[:-1] + "[t]")
