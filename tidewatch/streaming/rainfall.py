"""Rescore stored windows as rainfall reports and their corrections come in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.functions.risk import flood_risk
from tidewatch.schemas import V1_KEY, V1_LAYOUT, V1_STORED
from tidewatch.sources.keyed import in_range, read_keyed, upsert
from tidewatch.streaming.common import EPOCH, read_epochs, run, write_epoch

#: One row per window and report: the risk before and after it.
RESCORED = "region string, hour string, timestamp string, reported_at timestamp, rainfall double, previous_risk float, flood_risk float"


def _rescored(windows: DataFrame, reports: DataFrame, log: DataFrame, epoch: int) -> DataFrame:
    """The windows of the reported hours after each report that is not in the log yet, with their averages.

    A batch that is run again may find its own scores in the table. What the
    windows had before then stands in the rows that it logged the first time.
    """
    earlier, own = log.where(F.col(EPOCH) < epoch), log.where(F.col(EPOCH) == epoch)
    last = earlier.groupBy(*V1_KEY).agg(F.max_by(F.struct("flood_risk"), "reported_at").alias("_last"))
    first = own.groupBy(*V1_KEY).agg(F.min_by(F.struct("previous_risk"), "reported_at").alias("_first"))
    known = (
        F.when(F.col("_last").isNotNull(), F.col("_last.flood_risk"))
        .when(F.col("_first").isNotNull(), F.col("_first.previous_risk"))
        .otherwise(F.col("stored_risk"))
    )
    rows = (
        windows.withColumnRenamed("flood_risk", "stored_risk")
        .join(reports, ["region", "hour"])
        .join(earlier.select(*V1_KEY, "reported_at"), [*V1_KEY, "reported_at"], "left_anti")
        .join(last, V1_KEY, "left")
        .join(first, V1_KEY, "left")
        .withColumn("flood_risk", flood_risk().cast("float"))
    )
    order = Window.partitionBy(*V1_KEY).orderBy("reported_at")
    before = F.when(F.row_number().over(order) == 1, known).otherwise(F.lag("flood_risk").over(order))
    return rows.withColumn("previous_risk", before).drop("_last", "_first", "stored_risk")


def rescoring_stream(
    spark: SparkSession, reports: DataFrame, table_path: str, log_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Upsert the windows of each reported region and hour with their new risk, and log every change.

    Only folders of reported regions and days are read and rewritten. Reports
    come in the order of ``reported_at``; copies of one change nothing.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        new = batch.groupBy("region", "hour", "reported_at").agg(F.max("rainfall_mm").alias("rainfall"))
        new = new.withColumn("day", F.substring("hour", 1, 10))
        empty = spark.createDataFrame([], f"{RESCORED}, day string")
        if epoch == 0:
            write_epoch(empty, log_path, -1, ["day"])  # makes the folder
        log = in_range(read_epochs(empty, log_path), new, ["day"])
        windows = in_range(read_keyed(spark, table_path, V1_STORED), new, V1_LAYOUT)
        write_epoch(_rescored(windows, new.drop("day"), log, epoch).select(*empty.columns), log_path, epoch, ["day"])
        logged = in_range(read_epochs(empty, log_path), new, ["day"]).where(F.col(EPOCH) == epoch)
        latest = logged.groupBy(*V1_KEY).agg(F.max_by(F.struct("flood_risk"), "reported_at").alias("_new"))
        rescored = windows.drop("flood_risk").join(latest, V1_KEY).withColumn("flood_risk", F.col("_new.flood_risk"))
        if not logged.isEmpty():
            upsert(spark, rescored.select(*V1_STORED.names), table_path, V1_KEY, V1_LAYOUT)

    return run(reports, checkpoint, write, available_now=available_now)
