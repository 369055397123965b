"""Compare window metrics: stored with recomputed ones, current with historical ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.readings import finite
from tidewatch.schemas import V1_KEY

MEANS = ["avg_temperature", "avg_humidity", "avg_pressure"]
#: Means further apart than this differ; less comes from the order of summing.
TOLERANCE = 0.01
OUTCOMES = ["matching", "differing", "missing", "extra"]


def _differs(a: Column, b: Column, tolerance: float) -> Column:
    """Whether two values are further apart than ``tolerance``, or NULL or NaN on one side alone."""
    apart = F.abs(a.cast("double") - b.cast("double")) > tolerance  # NaN counts as greater than any number
    return ~a.eqNullSafe(b) & F.coalesce(apart, F.lit(True))


def compare_windows(stored: DataFrame, recomputed: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Every window of either side once: its key, both sides' metrics and the ``outcome``.

    ``missing`` windows are only recomputed, ``extra`` ones only stored. Flood risk
    is listed but not compared, since rainfall is corrected after a window is written.
    """
    values = [*MEANS, "flood_risk"]
    left, right = (
        rows.select(*V1_KEY, F.struct(*values).alias(side)) for rows, side in ((stored, "stored"), (recomputed, "recomputed"))
    )
    differing = F.lit(False)
    for m in MEANS:
        differing |= _differs(F.col("stored")[m], F.col("recomputed")[m], tolerance)
    outcome = (
        F.when(F.col("stored").isNull(), "missing").when(F.col("recomputed").isNull(), "extra").when(differing, "differing").otherwise("matching")
    )
    return left.join(right, V1_KEY, "full").withColumn("outcome", outcome)


def outcomes_by_day(compared: DataFrame) -> DataFrame:
    """Per region and UTC day, how many windows had each outcome."""
    day = F.substring("timestamp", 1, 10).alias("day")
    return compared.groupBy("region", day).agg(*[F.count_if(F.col("outcome") == o).alias(f"n_{o}") for o in OUTCOMES])


def departures(current: DataFrame, history: DataFrame) -> DataFrame:
    """Per region and hour of ``current``: its mean measures less those of the same hour of day in ``history``.

    Both sides are averaged before they meet. NULL and NaN values don't count; a
    side without any value gives a NULL departure.
    """
    clock = F.substring("timestamp", 12, 2).alias("_clock")
    normal = history.groupBy("region", clock).agg(F.count(F.lit(1)).alias("n_history"), *[F.avg(finite(m)).alias(f"_{m}") for m in MEANS])
    now = current.groupBy("region", "hour").agg(*[F.avg(finite(m)).alias(m) for m in MEANS])
    joined = now.withColumn("_clock", F.substring("hour", 12, 2)).join(normal, ["region", "_clock"], "left")
    return joined.select(
        "region",
        "hour",
        F.coalesce("n_history", F.lit(0).cast("long")).alias("n_history"),
        *[(F.col(m) - F.col(f"_{m}")).alias(m.removeprefix("avg_") + "_departure") for m in MEANS],
    )
