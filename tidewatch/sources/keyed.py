"""The keyed metrics table on files: last write wins, upserts by partition rewrite.

A key-value store replaces a row when the same key is written again. On files
(Parquet, or another format of Spark with its options) the same contract is kept by (1) collapsing writes to the latest per
key with one hash aggregate and (2) rewriting only the partitions that new
keys touch, after merging them with the rows already there.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.session import work_path


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple, kept whole.

    ``max`` over a struct that leads with the ordering columns is a plain hash
    aggregate with a map-side partial step, so a hot key is combined before
    the shuffle instead of being sorted in one task. Ties on ``order`` are
    broken by the remaining columns, which makes the choice deterministic.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_latest")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*[F.col(c) if c in keys else F.col(f"_latest.{c}").alias(c) for c in df.columns])


def read_keyed(spark: SparkSession, path: str, schema, file_format: str = "parquet", options: Mapping[str, str] = {}) -> DataFrame:
    """Read a keyed table with a declared schema, so partition values keep their types."""
    return spark.read.format(file_format).options(**options).schema(schema).load(path)


def table_exists(spark: SparkSession, path: str, file_format: str = "parquet") -> bool:
    """Whether a table has been written at ``path``."""
    try:
        spark.read.format(file_format).load(path).schema
        return True
    except Exception as err:  # missing path or empty folder
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise


def writers(df: DataFrame) -> int:
    """Number of write tasks: the session's shuffle partitions.

    Given explicitly, so adaptive execution does not coalesce a small table
    into one task that would then write every folder alone.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def write_keyed(
    df: DataFrame, path: str, partition_cols: Sequence[str], file_format: str = "parquet", options: Mapping[str, str] = {}
) -> None:
    """Replace the partitions present in ``df`` (dynamic overwrite); others stay.

    Rows are hashed by the partition columns, so each folder gets one file.
    """
    (
        df.repartition(writers(df), *partition_cols)
        .write.format(file_format)
        .options(**options)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .save(path)
    )


def in_range(stored: DataFrame, new_rows: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """``stored`` between the first and last value that ``new_rows`` has of each partition column, and at NULL if it has that.

    The ends become literals in the plan, so folders outside are not read.
    """
    ends = new_rows.agg(*[f(c) for c in partition_cols for f in (F.min, F.max, lambda c: F.count_if(F.col(c).isNull()))]).first()
    for c, low, high, nulls in zip(partition_cols, ends[::3], ends[1::3], ends[2::3]):
        inside = F.col(c).between(low, high)
        stored = stored.where(inside | F.col(c).isNull() if nulls else inside)
    return stored


def matched(rows: DataFrame, others: DataFrame, columns: Sequence[str], how: str) -> DataFrame:
    """Semi or anti join on ``columns`` where NULL equals NULL."""
    others = others.select(*[F.col(c).alias(f"_of_{c}") for c in columns])
    return rows.join(others, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in columns]), how)


def _delete(spark: SparkSession, path: str) -> None:
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    location.getFileSystem(spark._jsc.hadoopConfiguration()).delete(location, True)


def upsert(
    spark: SparkSession,
    new_rows: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_cols: Sequence[str],
    version: Sequence[str] | None = None,
    file_format: str = "parquet",
    options: Mapping[str, str] = {},
) -> None:
    """Upsert ``new_rows`` into the partitioned table at ``path``.

    Without ``version`` a new row replaces the stored row of its key. With
    ``version`` (columns stored in the table) the greater version wins, so
    replaying older writes cannot roll a key back. Only partitions holding a
    new key are read and rewritten; rows of other keys there are kept. The
    merged partitions are staged to the checkpoint folder first, which cuts
    the lineage back to the files being replaced; the copy there goes once they
    are written. Upserting the same rows
    twice leaves the table unchanged.
    """
    keys, partition_cols = list(keys), list(partition_cols)
    if version:
        new_rows = latest_per_key(new_rows, keys, version)
    else:
        new_rows = new_rows.dropDuplicates(keys)
    if not table_exists(spark, path, file_format):
        write_keyed(new_rows, path, partition_cols, file_format, options)
        return
    # New rows are keyed metrics (aggregates), used three times below; keep
    # them so the upstream aggregation runs once.
    new_rows = new_rows.persist()
    try:
        columns = new_rows.columns
        stored = read_keyed(spark, path, new_rows.schema, file_format, options).select(*columns)
        stored = in_range(stored, new_rows, partition_cols)
        touched = new_rows.select(*partition_cols).distinct()
        stored_touched = matched(stored, touched, partition_cols, "left_semi")
        if version:
            merged = latest_per_key(stored_touched.unionByName(new_rows), keys, version)
        else:
            kept = matched(stored_touched, new_rows, keys, "left_anti")
            merged = kept.unionByName(new_rows)
        staged = work_path(spark, "staging")
        merged.write.parquet(staged)
    finally:
        new_rows.unpersist()
    write_keyed(spark.read.schema(merged.schema).parquet(staged), path, partition_cols, file_format, options)
    _delete(spark, staged)
