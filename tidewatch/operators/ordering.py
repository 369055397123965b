"""Positions in a descending order per group, without sorting a group in one task.

A ``row_number`` window partitioned by region would put a whole region in one
task, and one region may hold a third of all rows. Instead rows are split by
a coarse bucket of the ordering value (the day of a timestamp), ranked within
(group, bucket), and shifted by the row counts of the later buckets. The
bucket counts form a small table, one row per group and bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def position_desc(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    bucket: Column,
    name: str = "position",
) -> DataFrame:
    """Add ``name`` = 1 for the greatest ``order`` value in each group, counting up.

    ``bucket`` must be monotone in ``order`` (a greater value never falls in a
    smaller bucket). Equal ``order`` values get distinct positions in an
    unspecified order.
    """
    group = list(group)
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    later = Window.partitionBy(*group).orderBy(F.col("_bucket").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(*group, "_bucket", F.coalesce(F.sum("_n").over(later), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*group, "_bucket").orderBy(F.col(order).desc())
    ranked = b.withColumn("_rank", F.row_number().over(within))
    joined = ranked.join(offsets, [*group, "_bucket"], "inner")
    return joined.withColumn(name, (F.col("_offset") + F.col("_rank")).cast("int")).drop(
        "_bucket", "_rank", "_offset"
    )
