"""Erase sensors from landed tables after a privacy request."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A sensor id as a payload states it, quoted or not. It also matches in payloads that are no valid JSON.
STATED_ID = r'"sensor_id"\s*:\s*("?)(-?[0-9]+)\1(?=[,}\s]|\z)'


def stated_ids(payload: str = "payload") -> Column:
    """All sensor ids that a raw message names, as texts; none for a NULL payload."""
    return F.coalesce(F.regexp_extract_all(F.col(payload).cast("string"), F.lit(STATED_ID), F.lit(2)), F.array().cast("array<string>"))


def erase(spark: SparkSession, rows: DataFrame, owners: Column, ids: Sequence[int], path: str) -> DataFrame:
    """Write ``rows`` that belong to none of ``ids`` to the new table ``path``; return (sensor_id, removed).

    ``owners`` gives the ids that a row belongs to, as texts. Nothing else about a
    row changes. An error is raised unless kept and removed rows add up to the input.
    """
    asked = F.array(*[F.lit(str(i)) for i in ids]).cast("array<string>")
    hits = F.array_intersect(owners, asked)
    rows.where(F.size(hits) == 0).write.parquet(path)
    removed = rows.select(hits.alias("ids")).where(F.size("ids") > 0).groupBy("ids").agg(F.count(F.lit(1)).alias("n")).persist()
    try:
        gone = removed.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        kept, given = spark.read.parquet(path).count(), rows.count()
        if kept + gone != given:
            raise RuntimeError(f"{path}: {kept} rows kept and {gone} removed, but {given} given")
        per_id = removed.select(F.explode("ids").alias("id"), "n").groupBy(F.col("id").cast("int").alias("sensor_id")).agg(F.sum("n").alias("removed"))
        return spark.createDataFrame(per_id.collect(), "sensor_id int, removed long")  # one row for each requested id at most
    finally:
        removed.unpersist()
